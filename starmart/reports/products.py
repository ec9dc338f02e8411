"""Product performance reports and market basket analysis."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.money import from_cents
from starmart.operators.components import with_component
from starmart.operators.joins import join_null_safe
from starmart.operators.ordered import (
    top_n_per_group,
    with_range_bucket,
    with_running_sums,
)
from starmart.operators.pairs import find_frequent_pairs
from starmart.reports import measures
from starmart.reports.measures import delivered
from starmart.storage.scratch import materialize


def rank_top_products(sales: DataFrame, count: int = 10) -> DataFrame:
    """Return the top ``count`` products by delivered revenue per year and category, breaking ties by lowest ID."""
    product_sales = (
        delivered(sales, "product_id", "purchase_date")
        .groupBy(measures.purchase_year(), "category", "product_id")
        .agg(measures.item_count(), measures.revenue())
    )
    top_products = top_n_per_group(
        product_sales, ["year", "category"], [F.desc("revenue"), "product_id"], count
    )
    return top_products.select(
        "year", "category", "position", "product_id", "item_count", "revenue"
    )


def classify_products_abc(
    sales: DataFrame, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Assign ABC classes to products with positive delivered revenue, by the revenue share of higher-ranked products.

    The ranking is parallelized over range buckets of the sort order.
    """
    products = (
        delivered(sales, "product_id")
        .groupBy("product_id")
        .agg(measures.revenue_cents())
        .filter("cents > 0")
    )
    sort_cols = ["descending", "product_id"]
    bucketed = with_range_bucket(
        products.withColumn("descending", -F.col("cents")), sort_cols, "stretch"
    )
    running_sums = {"products_before": F.lit(1), "cents_before": "cents"}
    ranked = with_running_sums(
        bucketed, [], sort_cols, F.col("stretch"), running_sums, {"all_cents": "cents"}
    )
    preceding, total = (
        F.col(name).cast("decimal(19, 0)") for name in ("cents_before", "all_cents")
    )
    abc_class = (
        F.when(preceding * 100 < total * a_percent, "A")
        .when(preceding * 100 < total * b_percent, "B")
        .otherwise("C")
    )
    return ranked.select(
        "product_id",
        from_cents("cents").alias("revenue"),
        F.expr("products_before + 1 AS position"),
        F.expr("(cents_before + cents) / all_cents AS cumulative_share"),
        abc_class.alias("abc_class"),
    )


def summarize_by_photo_count(sales: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Aggregate product counts, unsold products, delivered items and revenue by category and photo count."""
    join_keys = ["product_id", "category", "photo_count"]
    product_sales = (
        delivered(sales, "product_id")
        .groupBy(*join_keys)
        .agg(measures.item_count(), measures.revenue_cents())
    )
    products = join_null_safe(
        dim_product.filter(F.isnotnull("product_id")), product_sales, join_keys, "left"
    )
    summary = products.groupBy("category", "photo_count").agg(
        F.count("*").alias("product_count"),
        F.count_if(F.isnull("item_count")).alias("unsold_products"),
        F.zeroifnull(F.sum("item_count")).alias("item_count"),
        from_cents(F.sum("cents")).alias("revenue"),
    )
    return summary.withColumn(
        "items_per_product", F.col("item_count") / F.col("product_count")
    )


def to_basket_items(items: DataFrame) -> DataFrame:
    """Select each item's order and product IDs as ``basket`` and ``item``, dropping rows where either is null."""
    valid_items = items.filter("order_id IS NOT NULL AND product_id IS NOT NULL")
    return valid_items.selectExpr("order_id AS basket", "product_id AS item")


def compute_pair_affinity(items: DataFrame) -> DataFrame:
    """Return product pairs that co-occur in at least two orders, with confidence in both directions and lift."""
    return find_frequent_pairs(to_basket_items(items)).selectExpr(
        "item_a AS product_a",
        "item_b AS product_b",
        "shared AS pair_orders",
        "baskets_a AS orders_a",
        "baskets_b AS orders_b",
        "shared / baskets_a AS confidence_ab",
        "shared / baskets_b AS confidence_ba",
        "double(shared) * all_baskets / (double(baskets_a) * baskets_b) AS lift",
    )


def find_product_families(items: DataFrame) -> DataFrame:
    """Find connected components of the co-purchase graph, whose edges link products sharing at least two orders."""
    edges = materialize(
        find_frequent_pairs(to_basket_items(items)).select("item_a", "item_b")
    )
    endpoints = edges.select(F.explode(F.array("item_a", "item_b")).alias("product_id"))
    degrees = endpoints.groupBy("product_id").agg(F.count("*").alias("link_count"))
    products = (
        items.select("product_id")
        .dropna()
        .distinct()
        .join(degrees, "product_id", "left")
        .fillna(0)
    )
    return with_component(products, "product_id", edges).selectExpr(
        "product_id",
        "component AS group_id",
        "component_size AS group_size",
        "link_count",
    )
