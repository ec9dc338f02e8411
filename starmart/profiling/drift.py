"""Drift and anomaly detection for measure profiles, category distributions and daily volume."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.profiling.measures import measure_profile


class ProfileHistory:
    """Measure profiles of monthly loads, stored as JSON partitioned by month."""

    _SCHEMA = "column_name string, count long, mean double, stddev double, min double, max double, month date"

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def save(self, df: DataFrame, date_column: str, measures: Sequence[str]) -> None:
        """Profile ``df`` by month of ``date_column``, overwriting only the partitions for those months."""
        with_month = df.filter(F.isnotnull(date_column)).withColumn(
            "month", F.trunc(date_column, "month")
        )
        writer = measure_profile(with_month, measures, by=["month"]).write.partitionBy(
            "month"
        )
        writer.option("partitionOverwriteMode", "dynamic").json(
            self.path, "overwrite", ignoreNullFields=False
        )

    def drift(self, tolerance: float = 0.2) -> DataFrame:
        """Compare each saved profile with the most recent earlier one.

        ``drifted`` is true if the mean changed by more than ``tolerance`` times the previous standard deviation.
        It is null if there is nothing to compare or the previous values were all equal.
        """
        history = self.spark.read.schema(self._SCHEMA).json(self.path)
        month_window = Window.partitionBy("column_name").orderBy("month")
        with_previous = history.select(
            "month",
            *history.drop("month").columns,
            F.lag("mean").over(month_window).alias("previous_mean"),
            F.lag("stddev").over(month_window).alias("previous_stddev"),
        )
        mean_shift = F.abs(F.col("mean") - F.col("previous_mean"))
        return with_previous.withColumn(
            "drifted", mean_shift > tolerance * F.nullifzero("previous_stddev")
        )


def quarterly_mix_drift(
    df: DataFrame, date_column: str, category_column: str
) -> DataFrame:
    """Compare each quarter's category distribution with the previous calendar quarter's, where both have rows.

    ``stability_index`` is the population stability index (PSI), with additive smoothing of 0.5 per category
    to keep it finite when categories appear or disappear.
    """
    counts = (
        df.dropna(subset=[date_column, category_column])
        .groupBy(F.trunc(date_column, "quarter").alias("start"), category_column)
        .count()
    )
    stacked_counts = counts.selectExpr(
        category_column,
        "stack(2, start, count, 0L, add_months(start, 3), 0L, count) AS (quarter, now, before)",
    )
    paired_counts = stacked_counts.groupBy("quarter", category_column).agg(
        F.sum("now").alias("now"), F.sum("before").alias("before")
    )
    quarter_window = Window.partitionBy("quarter")
    current_share, previous_share = (
        (F.col(name) + 0.5) / F.sum(F.col(name) + 0.5).over(quarter_window)
        for name in ("now", "before")
    )
    return (
        paired_counts.withColumn(
            "shift",
            (current_share - previous_share) * F.log(current_share / previous_share),
        )
        .groupBy("quarter")
        .agg(
            F.sum("now").alias("item_count"),
            F.sum("before").alias("previous_item_count"),
            F.count("*").alias("category_count"),
            F.sum("shift").alias("stability_index"),
            F.count_if(F.col("before") == 0).alias("new_categories"),
            F.count_if(F.col("now") == 0).alias("lost_categories"),
        )
        .filter("item_count > 0 AND previous_item_count > 0")
    )


def detect_order_volume_anomalies(
    orders: DataFrame, baseline_days: int = 28, z_threshold: float = 3.0
) -> DataFrame:
    """Compare each calendar day's distinct order count with a rolling baseline of the preceding ``baseline_days``.

    Days without orders count as 0. A day more than ``z_threshold`` standard deviations above or below the
    baseline mean is a ``spike`` or a ``drop``; a day without a full baseline is ``unknown``.
    """
    order_dates = orders.select(
        "order_id", F.to_date("order_purchase_timestamp").alias("day")
    ).dropna()
    daily_counts = order_dates.groupBy("day").agg(
        F.count_distinct("order_id").alias("orders")
    )
    calendar = order_dates.selectExpr(
        "min(day) AS first", "max(day) AS last"
    ).selectExpr("posexplode(sequence(first, last)) AS (day_no, date)")
    # Replicate each day's count to every date whose baseline window includes it.
    exploded_counts = daily_counts.selectExpr(
        "*", f"explode(sequence(0, {baseline_days})) AS age"
    )
    rolling_sums = exploded_counts.groupBy(F.date_add("day", "age").alias("date")).agg(
        F.expr("sum(orders) FILTER (WHERE age = 0) AS order_count"),
        F.expr("sum(double(orders)) FILTER (WHERE age > 0) AS total"),
        F.expr("sum(double(orders) * orders) FILTER (WHERE age > 0) AS squares"),
    )
    has_baseline = F.col("day_no") >= baseline_days
    baseline_total = F.col("total")
    order_count = F.col("order_count")
    variance_numerator = F.abs(
        baseline_days * F.col("squares") - baseline_total * baseline_total
    )
    mean = F.when(has_baseline, baseline_total / baseline_days)
    stddev = F.when(
        has_baseline, F.sqrt(variance_numerator / (baseline_days * (baseline_days - 1)))
    )
    anomaly_label = (
        F.when(~has_baseline, "unknown")
        .when(order_count > mean + z_threshold * stddev, "spike")
        .when(order_count < mean - z_threshold * stddev, "drop")
        .otherwise("normal")
    )
    daily_stats = calendar.join(rolling_sums, "date", "left").fillna(0)
    return daily_stats.select(
        "date",
        "order_count",
        mean.alias("baseline_mean"),
        stddev.alias("baseline_stddev"),
        anomaly_label.alias("verdict"),
    )
