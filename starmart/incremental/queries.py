"""Incremental jobs that process the change feeds in an export directory.

Jobs write to a new directory under ``spark.checkpoint.dir`` and return rows read back from that output.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from starmart.incremental import histories
from starmart.incremental.changes import split_into_batches, get_latest_changes
from starmart.incremental.gated import QualityGatedStar, build_delivery_rules
from starmart.incremental.orders import (
    OrderStore,
    apply_order_changes,
    changes_to_orders,
)
from starmart.incremental.products import CurrentProducts
from starmart.incremental.stars import MonthPartitionedStar
from starmart.incremental.summary import DailySummary
from starmart.operators.joins import semi_join
from starmart.plans.facts import get_sales_from_sources
from starmart.plans.retail import ORDER_STATUSES, with_dimension_members
from starmart.quality.reconciliation import diff_sales
from starmart.sources.exports import read_feed, read_source, read_sources
from starmart.storage.scratch import materialize, new_scratch_path
from starmart.storage.sinks import write_table


def _get_batches_with_replay(
    spark: SparkSession, data_dir: str, feed: str, time_col: str = "exported_at"
) -> list[tuple[int, DataFrame]]:
    """Return a feed's numbered batches in order, replaying the last one to simulate at-least-once delivery."""
    batches = list(
        enumerate(split_into_batches(read_feed(spark, data_dir, feed), time=time_col))
    )
    return [*batches, batches[-1]]


def orders_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the orders table and merge the change feed into it, batch by batch."""
    orders = OrderStore(spark, new_scratch_path(spark, "orders"))
    orders.load(read_source(spark, data_dir, "orders"))
    for _, batch in _get_batches_with_replay(spark, data_dir, "order_updates"):
        orders.merge(batch)
    return orders.read()


def sales_summary_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a daily sales summary and refresh it incrementally for each batch of order changes."""
    summary = DailySummary(spark, new_scratch_path(spark, "summary"))
    summary.load(
        read_source(spark, data_dir, "orders"),
        read_source(spark, data_dir, "order_items"),
    )
    for batch_id, batch in _get_batches_with_replay(spark, data_dir, "order_updates"):
        summary.refresh(batch, batch_id)
    return summary.read()


def fact_month_backfill(
    spark: SparkSession,
    data_dir: str,
    first: date = date(2024, 1, 1),
    last: date = date(2024, 6, 1),
) -> DataFrame:
    """Load a month-partitioned fact table, backfill a range of months from corrected orders, and return its totals."""
    sources = read_sources(spark, data_dir)
    star = MonthPartitionedStar(spark, new_scratch_path(spark, "monthly_star"))
    star.load(sources)
    corrected_orders = apply_order_changes(
        sources["orders"], read_feed(spark, data_dir, "order_updates")
    )
    star.backfill(sources | {"orders": corrected_orders}, first, last)
    return star.totals()


def star_incremental_gated(
    spark: SparkSession,
    data_dir: str,
    accepted_statuses: Sequence[str] = ORDER_STATUSES,
) -> DataFrame:
    """Ingest the archives that pass the quality gate, in three loads and a replay, and return all their sales."""
    star = QualityGatedStar(
        spark,
        new_scratch_path(spark, "gated_star"),
        build_delivery_rules(accepted_statuses),
    )
    for load_no, archives in _get_batches_with_replay(
        spark, data_dir, "source_archives", "received_at"
    ):
        star.load(load_no, archives)
    return star.all_sales()


def star_run_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales that differ between a build from the exported orders and one from the corrected orders."""
    tables = with_dimension_members(read_sources(spark, data_dir))
    updates = read_feed(spark, data_dir, "order_updates")
    # Orders absent from the feed have identical sales in both builds, so the diff can skip them.
    old_orders = semi_join(tables["orders"], updates, "order_id")
    new_orders = changes_to_orders(get_latest_changes(updates, "order_id"))
    return diff_sales(
        get_sales_from_sources(tables | {"orders": old_orders}),
        get_sales_from_sources(tables | {"orders": new_orders}),
    )


def dim_product_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the product dimension and upsert each batch of changes (SCD type 1), preserving surrogate keys."""
    products = CurrentProducts(
        spark,
        new_scratch_path(spark, "dim_product"),
        read_source(spark, data_dir, "translation"),
    )
    products.load(read_source(spark, data_dir, "products"))
    for _, batch in _get_batches_with_replay(spark, data_dir, "product_updates"):
        products.merge(batch)
    products.check_keys()
    return products.read().selectExpr(
        "product_id",
        "category",
        "photo_count",
        "last_update_id",
        "origin <> 'catalog' AS inserted",
        "product_key",
    )


def late_product_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map sales of late-arriving products to placeholders, resolve those from the feed, and report their status."""
    output_dir = new_scratch_path(spark, "late_products")
    items = read_source(spark, data_dir, "order_items")
    products = CurrentProducts(
        spark, f"{output_dir}/dim_product", read_source(spark, data_dir, "translation")
    )
    products.load(read_source(spark, data_dir, "products"), sold=items)
    stored_items = write_table(products.key_items(items), f"{output_dir}/order_items")
    products.merge(read_feed(spark, data_dir, "product_updates"))
    return products.placeholders(stored_items)


def dim_product_scd2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD type 2 history of each product's category and photo count, merging each batch of changes."""
    history = histories.ProductHistory(
        spark, new_scratch_path(spark, "product_history")
    )
    history.load(read_source(spark, data_dir, "products"))
    for _, batch in _get_batches_with_replay(spark, data_dir, "product_updates"):
        history.merge(batch)
    return history.read()


def dim_customer_scd2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the SCD type 2 history of each customer's shipping addresses."""
    history = histories.address_history(
        **read_sources(spark, data_dir, "orders", "customers")
    )
    return write_table(history, new_scratch_path(spark, "address_history"))


def fact_point_in_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each sale to the product version valid at purchase time, and include the current category."""
    items, orders, products = read_sources(
        spark, data_dir, "order_items", "orders", "products"
    ).values()
    versions = materialize(
        histories.product_versions(
            products, read_feed(spark, data_dir, "product_updates")
        )
    )
    return histories.sales_as_of_purchase(items, orders, versions)
