"""Tests for quality-gated incremental loads into the star schema. The invalid archives are synthetic."""

import re
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest

from starmart.incremental.gated import QualityGatedStar, build_delivery_rules
from starmart.incremental.queries import star_incremental_gated
from starmart.plans.expected_sql import ACCEPTED_STATUSES, DIM_GEOGRAPHY, SALES
from starmart.sources.schemas import FEED_SCHEMAS, SOURCE_SCHEMAS
from starmart.storage.merges import MergeTable
from starmart.storage.scratch import Scratch
from tests import shop
from tests.support import (
    make_arrow_table,
    to_multiset,
    get_data_file_mtimes,
    get_final_plan,
    run_sql,
    stopping_after,
    table,
)
from tests.test_sources import parse_archive

SALES_WITH_FAILED_RULE = f"""
SELECT min(CASE WHEN product_id IS NULL THEN 11 WHEN order_status NOT IN {ACCEPTED_STATUSES} THEN 12
                WHEN price < 0 THEN 13 WHEN customer_unique_id IS NULL THEN 14 WHEN seller_id IS NULL THEN 15
                WHEN purchase_date IS NULL THEN 16 END) OVER (), * FROM ({SALES})"""


def delivery(archive_id: int, latitude: str, old: str = "", new: str = "") -> tuple:
    members = {
        name: text.replace("-23.5", latitude).replace(old, new)
        for name, text in shop.CLEAN_FILES.items()
    }
    return (
        archive_id,
        "delivery.zip",
        shop.at("2024-01-01"),
        shop.build_zip_archive(members),
    )


def test_loads_only_accepted_archives_exactly_once(spark, tmp_path):
    batch1 = [delivery(1, "-20")]
    invalid = [
        delivery(3, "5", "10.5", "-1"),
        delivery(4, "5", "\nw1,", "\nw2,"),
        shop.ROWS["source_archives"][1],
    ]
    batch1, batch2 = (
        table(spark, FEED_SCHEMAS["source_archives"], rows)
        for rows in (batch1, [*batch1, delivery(2, "-30"), *invalid])
    )
    star = QualityGatedStar(spark, str(tmp_path), build_delivery_rules())
    star.load(1, batch1)
    products = to_multiset(star.read()["dim_product"])
    mtimes = get_data_file_mtimes(tmp_path)
    with stopping_after(MergeTable, "upsert"):
        star.load(2, batch2)
    assert [star.load(2, batch2), star.load(2, batch2)] == [True, False]
    with pytest.raises(ValueError, match="comes after"):
        star.load(0, batch1)

    tables = star.read()
    assert to_multiset(tables["fact_sales"].select("archive_id")) == {(1,): 2, (2,): 2}
    assert to_multiset(tables["dim_geography"]) == to_multiset(
        [(1000, -25, -46.5, 1000)]
    )
    assert (
        to_multiset(tables["dim_product"]) == products
        and mtimes.items() <= get_data_file_mtimes(tmp_path).items()
    )
    rejected_df = star.refused_archives.read().select("archive_id", "failed_rule_no")
    assert dict(rejected_df.collect()) == {3: 13, 4: 11, -2: None}


def test_sales_match_reference_sql_per_archive(spark, exports, tmp_path):
    def query_sources(sources: dict, sql: str) -> list[tuple]:
        for name, schema in SOURCE_SCHEMAS.items():
            pq.write_table(
                make_arrow_table(schema, sources.get(name, [])),
                tmp_path / f"raw_{name}.parquet",
            )
        return run_sql(str(tmp_path), sql)[1]

    expected, points = [], []
    for archive in pq.read_table(f"{exports}/source_archives.parquet").to_pylist():
        sources = parse_archive(archive["content"]) or {}
        sales = query_sources(sources, SALES_WITH_FAILED_RULE)
        expected += [(archive["archive_id"], *sale) for sale in sales]
        points += [] if sales and sales[0][0] else sources.get("geolocation", [])
    coords = {
        row[0]: row[1:3]
        for row in query_sources({"geolocation": points}, DIM_GEOGRAPHY)
    } | {None: (None, None)}

    actual = star_incremental_gated(spark, exports).collect()
    assert to_multiset(sale[:-2] for sale in actual) == to_multiset(expected)
    for sale in actual:
        assert sale[-2:] == pytest.approx(
            coords[None if sale.failed_rule_no else sale.customer_zip_prefix]
        )


def test_unbounded_tables_are_not_broadcast(spark, tmp_path):
    plans, original_keep = [], Scratch.keep

    def record_plan(scratch, df, **options):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_keep(scratch, df, **options)

    star = QualityGatedStar(spark, str(tmp_path), build_delivery_rules())
    with patch.object(Scratch, "keep", record_plan):
        star.load(
            1, table(spark, FEED_SCHEMAS["source_archives"], [delivery(1, "-20")])
        )
    broadcast_joins = re.findall(
        r"BroadcastHashJoin .*", "\n".join([*plans, get_final_plan(star.all_sales())])
    )
    assert plans and all(
        "_filter_row" in join or "date_key" in join for join in broadcast_joins
    )
