"""The delivered-sales filter and the measures shared by the reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.money import money_sum, to_cents


def delivered(sales: DataFrame, *non_null_cols: str) -> DataFrame:
    """Filter sales to delivered orders with no nulls in ``non_null_cols``."""
    condition = F.col("order_status") == "delivered"
    for name in non_null_cols:
        condition &= F.isnotnull(name)
    return sales.filter(condition)


def item_count() -> Column:
    """Count the units sold."""
    return F.count("*").alias("item_count")


def order_count() -> Column:
    """Count distinct orders."""
    return F.count_distinct("order_id").alias("order_count")


def revenue() -> Column:
    """Sum item prices as ``revenue``."""
    return money_sum("price").alias("revenue")


def revenue_cents() -> Column:
    """Sum item prices as ``cents``, for subtotals that will be aggregated further."""
    return F.sum(to_cents("price")).alias("cents")


def freight() -> Column:
    """Sum freight charges."""
    return money_sum("freight").alias("freight")


def purchase_month() -> Column:
    """Truncate the purchase date to the first day of its ``month``."""
    return F.trunc("purchase_date", "month").alias("month")


def purchase_year() -> Column:
    """Extract the ``year`` from the purchase date."""
    return F.year("purchase_date").alias("year")
