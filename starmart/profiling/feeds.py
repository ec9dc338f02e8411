"""Change feed latency profiling."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.dates import seconds_between
from starmart.operators.ordered import exact_median
from starmart.sources.schemas import LATENESS_THRESHOLD
from starmart.storage.scratch import materialize


def profile_export_lag(
    feed: DataFrame, lateness_threshold: timedelta = LATENESS_THRESHOLD
) -> DataFrame:
    """Profile a feed's export lag and duplicate deliveries per export ``month``.

    This shows how long a period must stay open for late-arriving changes. Each ``update_id`` is counted once.
    """
    month = F.trunc(F.to_date("exported_at"), "month").alias("month")
    lag = seconds_between(F.col("changed_at"), F.col("exported_at")).alias("lag")
    updates = materialize(
        feed.groupBy("update_id", month, lag).count().drop("update_id")
    )
    totals = updates.groupBy("month").agg(
        F.count("*").alias("updates"),
        F.sum(F.col("count") - 1).alias("copies"),
        F.count_if(F.col("lag") > lateness_threshold.total_seconds()).alias(
            "late_updates"
        ),
        F.max("lag").alias("max_lag_seconds"),
    )
    return totals.join(
        exact_median(updates, ["month"], "lag", "median_lag_seconds"), "month"
    )
