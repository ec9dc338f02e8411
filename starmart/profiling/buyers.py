"""Approximate distinct buyer counts from compact, stored sketches that can be merged to any aggregation level."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# 2**14 registers give a sketch of at most 16 KB with a standard error of 0.8%.
SKETCH_PRECISION = 14


def buyer_sketches(
    orders: DataFrame, customers: DataFrame, precision: int = SKETCH_PRECISION
) -> DataFrame:
    """Return one HyperLogLog ``sketch`` of distinct buyers per ``month`` and ``customer_state``."""
    month = F.trunc(F.to_date("order_purchase_timestamp"), "month").alias("month")
    purchases = orders.select("customer_id", month).dropna()
    buyers = customers.select(
        "customer_id", "customer_state", "customer_unique_id"
    ).dropna()
    grouped = purchases.join(buyers, "customer_id").groupBy("month", "customer_state")
    return grouped.agg(
        F.hll_sketch_agg("customer_unique_id", precision).alias("sketch")
    )


def roll_up_buyers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct ``buyers`` per month and state, per month, per state and overall."""
    level = F.get(
        F.lit(["month_state", "month", "state", "all"]), F.grouping_id().cast("int")
    )
    estimates = sketches.cube("month", "customer_state").agg(
        level.alias("level"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("buyers"),
    )
    return estimates.select("level", "month", "customer_state", "buyers")
