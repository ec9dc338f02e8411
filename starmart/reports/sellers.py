"""Seller performance reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.money import from_cents, to_cents
from starmart.operators.ordered import exact_median
from starmart.reports import measures
from starmart.storage.scratch import materialize


def build_scorecard(sales: DataFrame) -> DataFrame:
    """Compute sales volume, distinct buyers, delivered revenue, median price and cancellation rate per seller."""
    columns = [
        "seller_id",
        "order_id",
        "customer_unique_id",
        "order_status",
        "price",
        "purchase_date",
    ]
    seller_sales = materialize(sales.filter(F.isnotnull("seller_id")).select(*columns))
    status = F.col("order_status")
    orders = seller_sales.groupBy("seller_id", "order_id").agg(
        measures.item_count(),
        F.sum(F.when(status == "delivered", to_cents("price"))).alias("cents"),
        F.some(status == "canceled").alias("canceled"),
        F.min("purchase_date").alias("first_sale"),
        F.max("purchase_date").alias("last_sale"),
    )
    seller_metrics = orders.groupBy("seller_id").agg(
        F.sum("item_count").alias("item_count"),
        F.count("*").alias("order_count"),
        from_cents(F.sum("cents")).alias("delivered_revenue"),
        (F.count_if("canceled") / F.count("*")).alias("canceled_share"),
        F.min("first_sale").alias("first_sale"),
        F.max("last_sale").alias("last_sale"),
    )
    buyer_counts = seller_sales.groupBy("seller_id").agg(
        F.count_distinct("customer_unique_id").alias("buyer_count")
    )
    median_prices = exact_median(seller_sales, ["seller_id"], "price", "median_price")
    return (
        seller_metrics.join(buyer_counts, "seller_id")
        .join(median_prices, "seller_id", "left")
        .select(
            "seller_id",
            "item_count",
            "order_count",
            "buyer_count",
            "delivered_revenue",
            "median_price",
            "canceled_share",
            "first_sale",
            "last_sale",
        )
    )
