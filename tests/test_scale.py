"""Test query plans for skewed data and tables that are too large to broadcast."""

import re
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from starmart.incremental.stars import AppendOnlyStar
from starmart.operators.joins import may_match
from starmart.operators.keys import with_dimension_key, with_surrogate_key
from starmart.plans.erasure import erase_customers
from starmart.plans.facts import CustomerMatch, keyed_orders, get_sales_from_star
from starmart.plans.job import write_star_unchecked
from starmart.plans.queries import star_export_portuguese
from starmart.plans.retail import retail_model, sales_of
from starmart.profiling.measures import find_z_score_outliers
from starmart.reports.queries import sales_by_quarter_category
from starmart.sources.csv_files import read_chunks
from starmart.sources.queries import scan_csv_by_header
from starmart.storage.merges import MergeTable
from starmart.storage.scratch import Scratch, materialize
from starmart.storage.sinks import write_table
from tests.support import (
    to_multiset,
    get_data_file_mtimes,
    get_final_plan,
    settings,
    get_shuffle_columns,
    get_shuffle_row_counts,
    table,
)

# Scale Spark's size thresholds down to match the test data.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
}


@pytest.fixture
def hot_items(spark, sources):
    skewed_df = spark.range(0, 30_000, numPartitions=6).selectExpr(
        "'o1'", "int(id)", "'p1'", "'s1'", "id / 100", "1D"
    )
    return sources["order_items"].union(skewed_df)


def get_skew_join_keys(plan: str) -> set[str]:
    return set(re.findall(r"Join\(skew=true\) \[coalesce\((?:_twin_)?(\w+)#", plan))


@pytest.mark.parametrize(
    "build", [sales_of, lambda sources: retail_model().build(sources)["fact_sales"]]
)
def test_skew_join_applies_to_order_product_and_seller_keys(
    spark, sources, hot_items, build
):
    with settings(spark, LARGE_SCALE_CONF):
        plan = get_final_plan(build(sources | {"order_items": hot_items}))
    assert get_skew_join_keys(plan) == {"order_id", "product_id", "seller_id"}
    assert "Broadcast" not in plan


def test_skew_join_applies_when_joining_group_statistics(spark, hot_items):
    with settings(spark, LARGE_SCALE_CONF):
        assert get_skew_join_keys(
            get_final_plan(find_z_score_outliers(hot_items, "price", "seller_id"))
        ) == {"seller_id"}


def test_dimension_key_lookup_avoids_shuffle(spark):
    df = materialize(
        spark.range(30_000).select(F.md5(F.col("id").cast("string")).alias("person"))
    )
    dimension = materialize(with_surrogate_key(df, "key"))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "20k"}):
        assert "Exchange hashpartitioning" not in get_final_plan(
            with_dimension_key(df, dimension, "key")
        )


def test_report_uses_predicate_pushdown_and_column_pruning(spark, exports):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_final_plan(sales_by_quarter_category(spark, exports))
    assert "EqualTo(order_status,delivered)" in plan
    assert not re.search(
        "order_item_id|customer_city|product_description_lenght|geolocation", plan
    )
    assert not re.search("Python|Cartesian|NestedLoop|SinglePartition", plan)


def test_csv_parsing_avoids_python_udfs(spark, exports):
    assert not re.search(
        "Python|Arrow|Pandas", get_final_plan(scan_csv_by_header(spark, exports))
    )


def test_only_csv_lines_around_quoted_newline_are_shuffled(spark, tmp_path):
    body = "1,x\n" * 8 + '2,"two\nlines"\n' + "3,y\n" * 989
    (tmp_path / "rows.csv").write_text(f"a,b\n{body}")
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        chunks = read_chunks(
            spark, {"rows": str(tmp_path)}, Scratch(spark), lines_per_run=10
        )
    assert sum(get_shuffle_row_counts(chunks)) in (1, 2)
    assert "".join(sorted(row.piece for row in chunks.collect())) == f"\n{body}"


def test_key_filter_has_low_false_positive_rate_with_millions_of_keys(spark):
    candidates = may_match(
        spark.range(-100_000, 100_000),
        spark.range(3_000_000),
        "id",
        key_count=3_000_000,
    )
    true_positives, false_positives = candidates.selectExpr(
        "count_if(id >= 0)", "count_if(id < 0)"
    ).first()
    assert true_positives == 100_000 and false_positives < 2000


def test_append_avoids_materializing_facts_and_sales_join_customers_last(
    spark, sources, tmp_path
):
    star = AppendOnlyStar(spark, str(tmp_path))
    star.dimensions.create(sources)
    with patch.object(
        Scratch, "keep", autospec=True, side_effect=Scratch.keep
    ) as keep_spy:
        star.append(1, sources)
    assert not any(
        "order_id" in call.args[1].columns for call in keep_spy.call_args_list
    )
    with settings(spark, LARGE_SCALE_CONF):
        shuffles = get_shuffle_columns(get_sales_from_star(star.read()))
    assert shuffles and not any(
        {"order_id", "customer_unique_id", "seller_key"} <= columns
        for columns in shuffles
    )


def test_merge_table_read_avoids_shuffling_unchanged_rows(spark, tmp_path):
    merge_table = MergeTable(spark, str(tmp_path), ["key"])
    unchanged = [(key, "old") for key in range(1, 5000)]
    merge_table.create(
        table(spark, "key long, value string", [(None, "old"), (0, "old"), *unchanged])
    )
    merge_table.upsert(
        table(spark, "key int, value string", [(None, "new"), (0, "new")])
    )
    with settings(spark, LARGE_SCALE_CONF):
        assert 0 < sum(get_shuffle_row_counts(merge_table.read())) < 50
    assert to_multiset(merge_table.read()) == to_multiset(
        [(None, "new"), (0, "new"), *unchanged]
    )


def test_items_resolve_surrogate_keys_before_joining_orders(spark, sources):
    with settings(spark, LARGE_SCALE_CONF):
        shuffles = get_shuffle_columns(retail_model().build(sources)["fact_sales"])
    item_shuffles = {
        frozenset(columns & {"product_id", "seller_id", "order_status"})
        for columns in shuffles
        if "price" in columns
    }
    assert item_shuffles == {
        frozenset(ids) for ids in (["product_id", "seller_id"], ["seller_id"], [])
    }


def test_rewritten_star_uses_zstd_unless_session_sets_codec(spark, sources, tmp_path):
    def get_codecs(folder: str) -> set[str]:
        footers = map(pq.read_metadata, get_data_file_mtimes(tmp_path / folder))
        return {
            footer.row_group(0).column(0).compression
            for footer in footers
            if footer.num_rows
        }

    write_star_unchecked(retail_model(), sources, str(tmp_path / "star"))
    erase_customers(
        spark,
        str(tmp_path / "star"),
        table(spark, "customer_unique_id string", [["u1"]]),
    )
    with settings(spark, {"spark.sql.parquet.compression.codec": "gzip"}):
        write_table(sources["orders"], str(tmp_path / "chosen"))
    assert (get_codecs("star"), get_codecs("chosen")) == ({"ZSTD"}, {"GZIP"})


def test_orders_matched_by_person_are_shuffled_without_customer_unique_id(
    spark, sources
):
    tables = sources | retail_model().build_dimensions(sources)
    with settings(spark, LARGE_SCALE_CONF):
        shuffles = get_shuffle_columns(keyed_orders(tables, CustomerMatch.PERSON))
    assert shuffles and not any(
        {"order_id", "customer_unique_id"} <= columns for columns in shuffles
    )


def test_sales_export_joins_customers_after_sellers(spark, exports):
    sales = star_export_portuguese(spark, exports)
    with settings(spark, LARGE_SCALE_CONF):
        shuffles = get_shuffle_columns(sales)
    assert shuffles and not any(
        {"id_vendedor", "id_negocio_cliente"} <= columns for columns in shuffles
    )
