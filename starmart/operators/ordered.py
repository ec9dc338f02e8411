"""Skew-tolerant window and ranking calculations over ordered groups.

A plain window sorts an entire group in one task. These operators split each group into *buckets*:
contiguous ranges of its sort order, such as the hours of a time series. Windows run within a bucket,
and values that cross buckets are computed from a table with one summary row per bucket.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.dates import epoch_seconds
from starmart.operators.joins import join_null_safe
from starmart.storage.scratch import materialize


def with_running_sums(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    bucket: Column,
    prefix_sums: Mapping[str, Column | str],
    group_totals: Mapping[str, Column | str] | None = None,
) -> DataFrame:
    """Add per-group running sums, excluding the current row, and group totals.

    Args:
        group_by: Grouping columns. Nulls form their own group; pass no columns to use the whole table.
        order_by: Columns that sort each group in ascending order. There must be no ties.
        bucket: Expression that is non-decreasing in that order and has bounded cardinality.
        prefix_sums: Maps output names to values summed over the preceding rows. The first row gets 0.
        group_totals: Maps output names to values summed over the whole group.
    """
    sums = {**prefix_sums, **(group_totals or {})}
    bucket_keys = [*group_by, "_span"]
    df = df.withColumn("_span", bucket)
    group_window = Window.partitionBy(*group_by)
    prior_buckets = group_window.orderBy("_span").rowsBetween(
        Window.unboundedPreceding, -1
    )
    prior_rows = (
        Window.partitionBy(*bucket_keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    bucket_totals = df.groupBy(*bucket_keys).agg(
        *(F.sum(expr).alias(col) for col, expr in sums.items())
    )
    offsets = {
        col: F.sum(col).over(prior_buckets if col in prefix_sums else group_window)
        for col in sums
    }
    running = {
        col: F.zeroifnull(col) + F.zeroifnull(F.sum(prefix_sums[col]).over(prior_rows))
        for col in prefix_sums
    }
    return (
        join_null_safe(df, bucket_totals.withColumns(offsets), bucket_keys)
        .withColumns(running)
        .drop("_span")
    )


def with_next_value(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    bucket: Column,
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add the next row's ``value_col``, which must be non-null, within each group; see ``with_running_sums``."""
    window = Window.partitionBy(*group_by, "_span").orderBy(*order_by)
    # Only the last rows of a group's buckets share one task. The rest already have a lead value and keep it.
    boundary_window = Window.partitionBy(
        *group_by, F.when(F.isnotnull(output_col), F.col("_span"))
    ).orderBy("_span")
    return (
        df.withColumn("_span", bucket)
        .withColumns(
            {
                output_col: F.lead(value_col).over(window),
                "_opening": F.first(value_col).over(window),
            }
        )
        .withColumn(
            output_col, F.coalesce(output_col, F.lead("_opening").over(boundary_window))
        )
        .drop("_span", "_opening")
    )


def time_bucket(timestamp_col: str) -> Column:
    """Assign timezone-naive timestamps to 15-minute buckets, so even a one-day spike is spread over many tasks."""
    return F.floor(epoch_seconds(timestamp_col) / 900)


def magnitude_bucket(value_col: str) -> Column:
    """Assign values to log-scale buckets about 3% wide; fewer than 50,000 buckets cover all doubles."""
    return F.rint(F.signum(value_col) * F.log1p(F.abs(value_col)) * 32)


def with_range_bucket(
    df: DataFrame, order_by: Sequence[str], bucket_col: str
) -> DataFrame:
    """Range-partition rows into buckets of roughly equal size and add the bucket ID.

    Range boundaries are sampled and would differ between evaluations, so the result is materialized.
    """
    return materialize(
        df.repartitionByRange(*order_by).withColumn(bucket_col, F.spark_partition_id())
    )


def value_ranks(df: DataFrame, group_by: Sequence[str], column: str) -> DataFrame:
    """Return each group's distinct non-null values with the row counts that determine their rank.

    ``rows_at`` counts rows with that value, ``rows_below`` rows with a smaller value and
    ``rows_in_all`` rows with any non-null value. Only distinct values are shuffled and sorted.
    """
    counts = (
        df.filter(F.isnotnull(column))
        .groupBy(*group_by, column)
        .agg(F.count("*").alias("rows_at"))
    )
    bucket = magnitude_bucket(column)
    return with_running_sums(
        counts,
        group_by,
        [column],
        bucket,
        {"rows_below": "rows_at"},
        {"rows_in_all": "rows_at"},
    )


def exact_median(
    df: DataFrame, group_by: Sequence[str], column: str, output_col: str
) -> DataFrame:
    """Return the exact median of each group with non-null values, averaging the middle two for even counts.

    Spark's built-in median holds a whole group in memory. This ranks distinct values by bucket instead.
    """
    middle = value_ranks(df, group_by, column).filter(
        "rows_in_all BETWEEN 2 * rows_below AND 2 * (rows_below + rows_at)"
    )
    return middle.groupBy(*group_by).agg(F.avg(column).alias(output_col))


def max_row_per_key(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Keep the row with the highest ``order_by`` values per key. Nulls sort lowest; other columns break ties.

    Uses an aggregation rather than a window, so a hot key is reduced to one row per task before the shuffle.
    """
    other_cols = [name for name in df.columns if name not in (*key_cols, *order_by)]
    max_rows = df.groupBy(*key_cols).agg(
        F.max(F.struct(*order_by, *other_cols)).alias("_winner")
    )
    return max_rows.select(*key_cols, "_winner.*").select(*df.columns)


def top_n_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Keep the first ``n`` rows per group with their ``position``; Spark pushes the limit below the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn("position", row_number).filter(F.col("position") <= n)
