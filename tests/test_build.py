"""Tests for building and publishing the star schema."""

import json
import math
from dataclasses import replace
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from starmart.plans import expected_sql, job
from starmart.plans.erasure import erase_customers
from starmart.plans.facts import (
    FACT_COLUMNS,
    CustomerMatch,
    sales_fact,
    get_sales_from_star,
    join_dimension_attributes,
)
from starmart.plans.job import (
    Destination,
    IncompleteStarError,
    Stage,
    StarRejectedError,
    publish,
    read_star,
)
from starmart.plans.lifecycle import build_status_snapshots
from starmart.plans.model import Dimension
from starmart.plans.queries import star_sample
from starmart.plans.retail import DIMENSIONS, build_sales_star, retail_model
from starmart.plans.routes import add_route_dimension
from starmart.plans.sample import is_sampled, write_buyer_sample
from starmart.quality.gate import quality_report
from starmart.quality.reconciliation import audit_star
from starmart.quality.rules import NotNull
from starmart.sources.locations import SourceFormat
from starmart.sources.schemas import FEED_SCHEMAS, SOURCE_SCHEMAS
from starmart.storage import files
from starmart.storage.scratch import Scratch
from tests import shop
from tests.support import (
    Stop,
    to_multiset,
    get_data_file_mtimes,
    run_sql,
    get_scanned_columns,
    stopping_after,
    table,
)


@pytest.fixture
def destination(tmp_path) -> Destination:
    return Destination.below(str(tmp_path), quarantine=True)


@pytest.mark.parametrize(
    ("match", "rows", "revenue"),
    [(CustomerMatch.ADDRESS, 7, 65), (CustomerMatch.PERSON, 9, 85)],
)
def test_only_person_match_duplicates_items_of_multi_address_customers(
    sources, match, rows, revenue
):
    star = retail_model(match=match).build(sources)
    enriched_sales = join_dimension_attributes(star).collect()
    assert tuple(star["fact_sales"].columns) == FACT_COLUMNS
    assert (len(enriched_sales), sum(sale.price or 0 for sale in enriched_sales)) == (
        rows,
        revenue,
    )
    assert to_multiset(
        sales_fact(sources | star, match, attributes=True)
    ) == to_multiset(enriched_sales)


def test_gate_failure_reports_all_failed_rules_and_preserves_existing_output(
    sources, destination, tmp_path
):
    published = publish(retail_model(), sources, destination)
    assert to_multiset(
        published.quarantined["fact_sales"].select("reason")
    ) == to_multiset([["unknown_product"], ["bad_status"]])
    mtimes_before = get_data_file_mtimes(tmp_path)
    with pytest.raises(
        StarRejectedError, match="foreign_key on fact_sales.product_key: 1"
    ) as exc_info:
        publish(retail_model(), sources, replace(destination, quarantine=None))
    assert [(rule.rule_no, rule.violations) for rule in exc_info.value.failures] == [
        (11, 1),
        (12, 1),
        (13, 1),
    ]
    assert exc_info.value.built_rows["fact_sales"] == 7
    assert get_data_file_mtimes(tmp_path) == mtimes_before


def test_gate_scans_fact_table_once_without_calling_count(sources, destination):
    scans, original_enforce = [], job.enforce

    def record_scans(report_df) -> None:
        scans.extend(get_scanned_columns(report_df))
        original_enforce(report_df)

    with (
        patch.object(job, "enforce", record_scans),
        patch.object(type(sources["orders"]), "count") as mock_count,
        pytest.raises(StarRejectedError),
    ):
        publish(retail_model(), sources, replace(destination, quarantine=None))
    assert [columns for name, columns in scans if name == "fact_sales"] == [
        {"product_key"}
    ]
    mock_count.assert_not_called()


@pytest.mark.parametrize("quarantine", [False, True])
def test_write_time_counts_match_stored_tables(spark, sources, tmp_path, quarantine):
    def add_duplicates_and_null_row(df):
        return df.union(df).union(table(spark, df.schema, [[None] * len(df.columns)]))

    dirty_sources = {
        name: add_duplicates_and_null_row(df) for name, df in sources.items()
    }
    model = retail_model()
    destination = Destination.below(str(tmp_path), quarantine)
    published = publish(replace(model, rules=[]), dirty_sources, destination)
    row_counts = {name: df.count() for name, df in published.star.items()}
    not_null_rules = [
        NotNull("orders", "order_id"),
        *(NotNull("fact_sales", column) for column in FACT_COLUMNS),
    ]
    strict_model = replace(
        model, rules=[*model.rules, NotNull("dim_customer", "geo_key"), *not_null_rules]
    )
    with pytest.raises(StarRejectedError) as exc_info:
        publish(strict_model, dirty_sources, destination)
    expected_failures_df = quality_report(
        dirty_sources | published.star, strict_model.gate_rules
    ).filter("NOT passed")
    assert to_multiset(exc_info.value.failures) == to_multiset(expected_failures_df)
    assert {row.table_name for row in exc_info.value.failures} == {
        "orders",
        "dim_customer",
        "fact_sales",
    }
    assert published.written_rows == exc_info.value.built_rows == row_counts


@pytest.mark.parametrize("quarantine", [False, True])
def test_empty_sources_publish_an_empty_star(sources, tmp_path, quarantine):
    empty_sources = job.write_tables(
        {name: df.limit(0) for name, df in sources.items()}, f"{tmp_path}/sources"
    )
    empty_sources["geolocation"] = sources["geolocation"].limit(0)
    published = publish(
        retail_model(), empty_sources, Destination.below(str(tmp_path), quarantine)
    )
    assert published.written_rows == dict.fromkeys(retail_model().table_names, 0)


def test_interrupted_publish_is_unreadable_until_rerun(spark, sources, destination):
    def crash_before_fact_write(stage: Stage) -> None:
        if stage is Stage.WRITE_FACTS:
            raise Stop

    model = retail_model()
    expected = {
        name: to_multiset(df)
        for name, df in publish(model, sources, destination).star.items()
    }
    with pytest.raises(Stop):
        publish(
            model,
            {name: df.limit(1) for name, df in sources.items()},
            destination,
            crash_before_fact_write,
        )
    with pytest.raises(IncompleteStarError):
        read_star(spark, model, destination.output)
    publish(
        model, {name: df.repartition(3) for name, df in sources.items()}, destination
    )
    assert {
        name: to_multiset(df)
        for name, df in read_star(spark, model, destination.output).items()
    } == expected


@pytest.mark.parametrize(
    "source_format", [SourceFormat.CSV, SourceFormat.CSV_BY_HEADER, SourceFormat.ZIP]
)
def test_end_to_end_build_from_files(spark, tmp_path, destination, source_format):
    source_files = {
        name.replace("orders", "purchases"): text
        for name, text in shop.CLEAN_FILES.items()
    }
    (tmp_path / "delivery.zip").write_bytes(shop.build_zip_archive(source_files))
    for name, text in source_files.items():
        (tmp_path / name).write_text(text)
    paths = str(tmp_path), destination.output, destination.profile
    published = build_sales_star(
        spark,
        *paths,
        source_format=source_format,
        file_names={"orders": "purchases.csv"},
    )
    assert to_multiset(
        get_sales_from_star(published.star).select(
            "price", "freight", "category", "customer_city"
        )
    ) == to_multiset(
        [
            (10.5, 1.0, "Bed Bath Table", 'alpha, "old"\ntown'),
            (20.5, None, "Bed Bath Table", "beta"),
        ]
    )
    lines = [
        line
        for part in tmp_path.glob("profile/fact_sales/*.json")
        for line in part.read_text().splitlines()
    ]
    freight_profile = {
        "column_name": "freight",
        "count": 1,
        "mean": 1,
        "stddev": None,
        "min": 1,
        "max": 1,
    }
    assert freight_profile in map(json.loads, lines)


def test_unreadable_archives_are_reported_in_profile_or_rejection_error(
    spark, feeds, tmp_path, destination
):
    feeds["source_archives"].write.parquet(f"{tmp_path}/archives")
    paths = f"{tmp_path}/archives", destination.output, destination.profile
    assert (
        build_sales_star(spark, *paths, source_format=SourceFormat.ARCHIVE_TABLE)
        .star["fact_sales"]
        .count()
        == 2
    )
    assert to_multiset(
        spark.read.json(f"{destination.profile}/unreadable_archives").select(
            "archive_id"
        )
    ) == to_multiset([[-2], [-3]])
    with pytest.raises(StarRejectedError) as exc_info:
        build_sales_star(
            spark, *paths, ["delivered"], source_format=SourceFormat.ARCHIVE_TABLE
        )
    assert to_multiset(
        exc_info.value.unreadable_archives.select("archive_id")
    ) == to_multiset([[-2], [-3]])


def test_missing_source_fails_the_run(spark, tmp_path, destination):
    with pytest.raises(AnalysisException, match="customers.csv"):
        build_sales_star(spark, str(tmp_path), destination.output, destination.profile)
    assert not any(tmp_path.iterdir())


@pytest.mark.parametrize(
    ("changes", "complaint"),
    [
        ({"dimensions": []}, "at least one dimension"),
        (
            {"dimensions": [*DIMENSIONS, Dimension("orders", "key", dict)]},
            "more than once",
        ),
        ({"dimensions": DIMENSIONS[::-1]}, "not declared before it"),
        ({"rules": [NotNull("fact_returns", "price")]}, "not declared"),
    ],
)
def test_invalid_model_is_rejected(changes, complaint):
    with pytest.raises(ValueError, match=complaint):
        replace(retail_model(), **changes)


def test_adding_dimension_preserves_existing_data(spark, sources, destination):
    fact_rows = to_multiset(
        publish(retail_model(), sources, destination).star["fact_sales"]
    )
    dim_mtimes = {
        path: mtime
        for path, mtime in get_data_file_mtimes(destination.output).items()
        if "/dim_" in path
    }
    extended_star = add_route_dimension(spark, destination.output)
    assert to_multiset(extended_star["dim_route"].drop("route_key")) == to_multiset(
        [(1000, 1000, 0.0)]
    )
    assert to_multiset(extended_star["fact_sales"].drop("route_key")) == fact_rows
    assert dim_mtimes.items() <= get_data_file_mtimes(destination.output).items()


@pytest.mark.parametrize(
    ("owner", "step"), [(job, "write_tables"), (files, "move_data_files")]
)
def test_crash_while_adding_dimension_preserves_fact_rows(
    spark, sources, tmp_path, owner, step
):
    fact_rows = to_multiset(
        job.write_star_unchecked(retail_model(), sources, str(tmp_path))["fact_sales"]
    )
    with stopping_after(owner, step):
        add_route_dimension(spark, str(tmp_path))
    if step == "write_tables":
        assert (
            to_multiset(read_star(spark, retail_model(), str(tmp_path))["fact_sales"])
            == fact_rows
        )
    assert (
        to_multiset(
            add_route_dimension(spark, str(tmp_path))["fact_sales"].drop("route_key")
        )
        == fact_rows
    )


def test_erasure_removes_customer_identifiers_from_all_files(spark, sources, tmp_path):
    customers = job.write_star_unchecked(retail_model(), sources, str(tmp_path))[
        "dim_customer"
    ].collect()
    erased_ids = {
        "u1",
        *(row.customer_key for row in customers if row.customer_unique_id == "u1"),
    }
    requests_df = table(
        spark, "customer_unique_id string", [["u1"], ["u1"], [None], ["stranger"]]
    )
    for _ in range(2):
        star = erase_customers(spark, str(tmp_path), requests_df)
        assert to_multiset(star["dim_customer"]) == to_multiset(
            row for row in customers if row.customer_unique_id != "u1"
        )
        anonymized_df = join_dimension_attributes(star).filter(
            "customer_key IS NOT NULL AND customer_unique_id IS NULL"
        )
        assert (
            to_multiset(anonymized_df.select("order_id")) == {("o1",): 2}
            and star["fact_sales"].count() == 7
        )
    stored_rows = (
        row
        for path in get_data_file_mtimes(tmp_path)
        for row in pq.read_table(path).to_pylist()
    )
    assert len(erased_ids) == 3 and all(
        erased_ids.isdisjoint(row.values()) for row in stored_rows
    )


def test_audit_checks_all_four_foreign_keys_in_one_scan(sources, tmp_path):
    star = job.write_star_unchecked(retail_model(), sources, str(tmp_path))
    with patch.object(
        Scratch, "keep", autospec=True, side_effect=Scratch.keep
    ) as mock_keep:
        audit_df = audit_star(star)
    queries = [audit_df, *(call.args[1] for call in mock_keep.call_args_list)]
    assert [name for query in queries for name, _ in get_scanned_columns(query)].count(
        "fact_sales"
    ) == 2


def test_audit_checks_each_key_against_its_dimension_and_counts_orphan_rows_once(spark):
    sales = [
        (1, 2, 3, 4, 0.1),
        (None,) * 5,
        *[(2, 2, 3, 4, 0.2)] * 2,
        (9, 9, 9, 9, 1.0),
        (1, None, 3, 5, None),
    ]
    star = {
        "dim_geography": table(spark, "geo_key long", [[5], [None]]),
        "dim_customer": table(
            spark, "customer_key long, geo_key long", [(2, 5), (2, 1), (None, None)]
        ),
        "dim_product": table(spark, "product_key long", [[1], [1]]),
        "dim_seller": table(
            spark, "seller_key long, geo_key long", [(3, 1), (3, 1), (6, 7)]
        ),
        "dim_date": table(spark, "date_key int", [[4]]),
        "fact_sales": table(
            spark,
            "product_key long, customer_key long, seller_key long, date_key int, price double",
            sales,
        ),
    }

    def run_audit(tables) -> dict[str, tuple]:
        return {row.table_name: row[1:] for row in audit_star(tables).collect()}

    assert run_audit(star) == {
        "dim_geography": (2, 0, None),
        "dim_customer": (3, 1, None),
        "dim_product": (2, 0, None),
        "dim_seller": (3, 3, None),
        "dim_date": (1, 0, None),
        "fact_sales": (6, 4, 1.5),
    }
    assert run_audit(star | {"dim_date": star["dim_date"].limit(0)})["fact_sales"] == (
        6,
        5,
        1.5,
    )
    assert run_audit({name: df.limit(0) for name, df in star.items()})[
        "fact_sales"
    ] == (0, 0, 0)
    assert run_audit({"dim_date": star["dim_date"]}) == {"dim_date": (1, 0, None)}


def test_snapshots_include_open_orders_without_updates(spark):
    day1, day2, day3 = (shop.at(f"2024-01-0{day}") for day in (1, 2, 3))
    orders = [
        ("idle", None, "shipped", day1),
        ("moving", None, "shipped", day2),
        ("undated", None, "shipped", None),
    ]
    updates = [(1, "moving", None, "delivered", day2, False, day3, day3)]
    tables = table(spark, SOURCE_SCHEMAS["orders"], orders), table(
        spark, FEED_SCHEMAS["order_updates"], updates
    )
    actual = [
        (day.day, status, count)
        for day, status, count in build_status_snapshots(*tables).collect()
    ]
    assert sorted(actual) == [
        (1, "shipped", 1),
        (2, "shipped", 2),
        (3, "delivered", 1),
        (3, "shipped", 1),
    ]


class TestSample:
    def test_includes_all_or_no_sales_per_customer(self, spark, exports):
        columns, sales = run_sql(exports, expected_sql.SALES)
        id_index = columns.index("customer_unique_id")
        sample = star_sample(spark, exports).collect()
        all_ids, sampled_ids = (
            {sale[id_index] for sale in rows} - {None} for rows in (sales, sample)
        )
        assert (
            abs(len(sampled_ids) - len(all_ids) / 10)
            <= 1.2 * math.sqrt(len(all_ids)) + 1
        )
        assert to_multiset(sample) == to_multiset(
            sale for sale in sales if sale[id_index] in sampled_ids
        )

    def test_higher_rate_produces_superset(self, spark):
        empty, small, large, full = (
            to_multiset(spark.range(500).filter(is_sampled("id", rate)))
            for rate in (0, 0.1, 0.3, 1)
        )
        assert empty < small < large < full
        assert (len(empty), len(full)) == (0, 500)

    def test_output_contains_exactly_the_referenced_dimension_rows(
        self, sources, tmp_path
    ):
        audit_rows = audit_star(
            write_buyer_sample(retail_model().build(sources), str(tmp_path), rate=1)
        ).collect()
        dim_counts = {
            "dim_geography": 1,
            "dim_customer": 2,
            "dim_product": 3,
            "dim_seller": 2,
            "dim_date": 2,
        }
        assert {row.table_name: row.row_count for row in audit_rows} == dim_counts | {
            "fact_sales": 5
        }
        assert {row.dangling_rows for row in audit_rows} == {0}
