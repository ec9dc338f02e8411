"""Customer behavior reports. Buyers are identified by ``customer_unique_id``, regardless of shipping address."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.money import from_cents, money_sum
from starmart.operators.ordered import value_ranks
from starmart.reports import measures
from starmart.reports.measures import delivered
from starmart.storage.scratch import materialize

RFM_MEASURES = ("recency_days", "frequency", "monetary")


def compute_cohort_retention(sales: DataFrame) -> DataFrame:
    """Compute monthly retention and revenue per cohort, defined by the month of a buyer's first delivered purchase."""
    cohort_activity = (
        delivered(sales, "customer_unique_id", "purchase_date")
        .groupBy("customer_unique_id", measures.purchase_month())
        .agg(measures.revenue_cents())
        .withColumn(
            "cohort_month",
            F.min("month").over(Window.partitionBy("customer_unique_id")),
        )
        .groupBy(
            "cohort_month",
            F.months_between("month", "cohort_month").cast("int").alias("months_since"),
        )
        .agg(
            F.count("*").alias("active_buyers"),
            from_cents(F.sum("cents")).alias("revenue"),
        )
    )
    # Every buyer is active in the cohort's first month, so the maximum active count is the cohort size.
    cohort_size = F.max("active_buyers").over(Window.partitionBy("cohort_month"))
    retention = cohort_activity.withColumns(
        {"cohort_size": cohort_size, "retention": F.col("active_buyers") / cohort_size}
    )
    return retention.select(
        "cohort_month",
        "months_since",
        "cohort_size",
        "active_buyers",
        "retention",
        "revenue",
    )


def compute_rfm_measures(sales: DataFrame) -> DataFrame:
    """Return each buyer's ``recency_days``, ``frequency`` and ``monetary`` value over their delivered purchases.

    Recency is relative to the latest purchase date across all buyers.
    """
    buyers = materialize(
        delivered(sales, "customer_unique_id", "purchase_date")
        .groupBy("customer_unique_id")
        .agg(
            F.max("purchase_date").alias("last_purchase"),
            F.count_distinct("order_id").alias("frequency"),
            money_sum("price").alias("monetary"),
        )
    )
    recency = F.datediff(
        buyers.select(F.max("last_purchase")).scalar(), "last_purchase"
    )
    return buyers.withColumn("recency_days", recency).select(
        "customer_unique_id", *RFM_MEASURES
    )


def compute_rfm_scores(sales: DataFrame, num_levels: int = 5) -> DataFrame:
    """Score each buyer from 1 to ``num_levels`` per RFM measure, by the fraction of buyers ranked strictly lower.

    Only the score thresholds are collected, which avoids a global sort of the buyers.
    """
    buyers = compute_rfm_measures(sales)
    metrics = {
        "r_score": -F.col("recency_days"),
        "f_score": F.col("frequency"),
        "m_score": F.col("monetary"),
    }
    metric_values = buyers.select(
        *(metric.cast("double").alias(name) for name, metric in metrics.items())
    )
    thresholds = (
        value_ranks(
            metric_values.unpivot([], None, "score", "merit"), ["score"], "merit"
        )
        .groupBy(
            "score",
            F.expr(f"rows_below * {num_levels} DIV rows_in_all + 1").alias("level"),
        )
        .agg(F.min("merit").alias("least_merit"))
        .collect()
    )

    def build_score_column(name: str) -> Column:
        score = F.lit(1)
        for threshold in sorted(row for row in thresholds if row.score == name):
            score = F.when(
                metrics[name] >= threshold.least_merit, threshold.level
            ).otherwise(score)
        return score

    return buyers.withColumns({name: build_score_column(name) for name in metrics})
