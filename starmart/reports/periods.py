"""Sales reports by time period."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.money import from_cents, to_cents
from starmart.operators.subtotals import cube_with_distinct_counts
from starmart.plans.retail import ORDER_STATUSES
from starmart.reports import measures
from starmart.reports.measures import delivered


def summarize_by_quarter_and_category(sales: DataFrame) -> DataFrame:
    """Aggregate the item count, revenue and freight of delivered sales by year, quarter and category."""
    return (
        delivered(sales, "purchase_date", "category")
        .groupBy(
            measures.purchase_year(),
            F.quarter("purchase_date").alias("quarter"),
            "category",
        )
        .agg(measures.item_count(), measures.revenue(), measures.freight())
    )


def cube(sales: DataFrame) -> DataFrame:
    """Build a cube of all sales over year, category and customer state, with exact distinct counts.

    ``rolled_up`` is the grouping ID (year = 4, category = 2, state = 1); it distinguishes subtotals from null values.
    """
    totals = cube_with_distinct_counts(
        sales.select("*", measures.purchase_year()),
        dimensions=["year", "category", "customer_state"],
        distinct={"order_count": "order_id", "buyer_count": "customer_unique_id"},
        sums={"item_count": F.lit(1), "cents": to_cents("price")},
    )
    output_cols = [
        "rolled_up",
        "year",
        "category",
        "customer_state",
        "item_count",
        "order_count",
        "buyer_count",
    ]
    return totals.select(*output_cols, from_cents("cents").alias("revenue"))


def compute_monthly_growth(sales: DataFrame) -> DataFrame:
    """Compute monthly delivered revenue per category, with prior-month, prior-year and year-to-date figures."""
    monthly = (
        delivered(sales, "category", "purchase_date")
        .groupBy("category", measures.purchase_month())
        .agg(measures.revenue_cents())
    )
    month_window = Window.partitionBy("category").orderBy(
        F.year("month") * 12 + F.month("month")
    )
    ytd_window = Window.partitionBy("category", F.year("month")).orderBy("month")
    growth = monthly.select(
        "category",
        "month",
        from_cents("cents").alias("revenue"),
        from_cents(F.sum("cents").over(month_window.rangeBetween(-1, -1))).alias(
            "previous_month_revenue"
        ),
        from_cents(F.sum("cents").over(month_window.rangeBetween(-12, -12))).alias(
            "previous_year_revenue"
        ),
        from_cents(F.sum("cents").over(ytd_window)).alias("year_to_date_revenue"),
    )
    previous_year_revenue = F.col("previous_year_revenue")
    return growth.withColumn(
        "year_ratio",
        F.when(previous_year_revenue > 0, F.col("revenue") / previous_year_revenue),
    )


def compute_rolling_metrics_by_state(
    sales: DataFrame, window_days: int = 28
) -> DataFrame:
    """Compute delivered revenue and distinct buyers over the trailing ``window_days``, per state and day with sales.

    Each purchase opens an active interval that ends when it leaves the window or at the buyer's next purchase.
    Emitting +1 at the start and -1 at the end turns the exact distinct count into a running sum.
    """
    purchases = (
        delivered(sales, "customer_state", "purchase_date")
        .groupBy(
            "customer_state",
            "customer_unique_id",
            F.unix_date("purchase_date").alias("bought"),
        )
        .agg(measures.revenue_cents())
    )
    next_purchase = F.lead("bought").over(
        Window.partitionBy("customer_state", "customer_unique_id").orderBy("bought")
    )
    daily_deltas = (
        purchases.withColumn(
            "expired", F.least(F.col("bought") + window_days, next_purchase)
        )
        .selectExpr(
            "customer_state",
            "stack(2, bought, 1, cents, expired, -1, NULL) AS (day, buyers, cents)",
        )
        .groupBy("customer_state", "day")
        .agg(F.sum("buyers").alias("buyers"), F.sum("cents").alias("cents"))
    )
    day_window = Window.partitionBy("customer_state").orderBy("day")
    rolling_metrics = daily_deltas.select(
        "customer_state",
        F.date_from_unix_date("day").alias("purchase_date"),
        from_cents("cents").alias("revenue"),
        from_cents(
            F.sum("cents").over(day_window.rangeBetween(1 - window_days, 0))
        ).alias(f"revenue_{window_days}d"),
        F.sum("buyers").over(day_window).alias(f"buyers_{window_days}d"),
        F.isnotnull("cents").alias("has_sales"),
    )
    return rolling_metrics.filter("has_sales").drop("has_sales")


def summarize_by_weekday(sales: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Aggregate delivered orders and revenue by year and weekday, and average revenue over days with any order."""
    day_counts = dim_date.groupBy("year", "weekday").agg(
        F.count("*").alias("day_count")
    )
    weekday_sales = (
        delivered(sales, "purchase_date")
        .groupBy(measures.purchase_year(), F.dayname("purchase_date").alias("weekday"))
        .agg(measures.order_count(), measures.revenue())
    )
    summary = day_counts.join(weekday_sales, ["year", "weekday"], "left").fillna(0)
    return summary.withColumn("revenue_per_day", F.col("revenue") / F.col("day_count"))


def pivot_monthly_revenue_by_status(
    sales: DataFrame, statuses: Sequence[str] = ORDER_STATUSES
) -> DataFrame:
    """Pivot monthly order value into one column per status, plus ``other``, ``missing`` and ``total``."""
    status = F.col("order_status")
    conditions = {name: status == name for name in statuses}
    conditions |= {
        "other": ~status.isin(*statuses),
        "missing": status.isNull(),
        "total": F.lit(True),
    }
    return (
        sales.select(
            measures.purchase_month(), status, to_cents("price").alias("cents")
        )
        .groupBy("month")
        .agg(
            *(
                from_cents(F.sum(F.when(cond, F.col("cents")))).alias(name)
                for name, cond in conditions.items()
            )
        )
    )
