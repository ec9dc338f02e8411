"""Descriptive statistics of numeric columns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.operators.joins import join_skew_aware
from starmart.storage.scratch import materialize

PERCENTS = (1, 25, 50, 75, 95, 99)


def sample_stddev(column: Column | str) -> Column:
    """Return a sample standard deviation aggregate that is exactly 0 for constant values, regardless of partitioning."""
    is_constant = (F.count(column) > 1) & (F.max(column) - F.min(column) == 0)
    return F.when(is_constant, 0.0).otherwise(F.stddev_samp(column))


def summary_aggregates(column: Column) -> list[Column]:
    """Return ``count``, ``mean``, ``stddev``, ``min`` and ``max`` aggregates over the non-null values."""
    column = column.cast("double")
    return [
        F.count(column).alias("count"),
        F.avg(column).alias("mean"),
        sample_stddev(column).alias("stddev"),
        F.min(column).alias("min"),
        F.max(column).alias("max"),
    ]


def measure_profile(
    df: DataFrame, measures: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return one row of statistics per ``column_name``, and per group if ``by`` is given, in a single scan."""
    profiles = (
        F.struct(F.lit(name).alias("column_name"), *summary_aggregates(F.col(name)))
        for name in measures
    )
    return (
        df.groupBy(*by)
        .agg(F.array(*profiles).alias("profiles"))
        .select(*by, F.inline("profiles"))
    )


def summary_by_statistic(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Return the ``measure_profile`` statistics transposed: one row per ``statistic`` and one column per measure."""
    profiles = df.agg(
        *(F.struct(*summary_aggregates(F.col(name))).alias(name) for name in measures)
    )
    statistic_structs = (
        F.struct(
            F.lit(statistic).alias("statistic"),
            *(F.col(name)[statistic].alias(name) for name in measures),
        )
        for statistic in profiles.schema[0].dataType.names
    )
    return profiles.select(F.inline(F.array(*statistic_structs)))


def approximate_percentiles(
    df: DataFrame,
    measures: Sequence[str],
    by: Sequence[str] = (),
    percents: Sequence[int] = PERCENTS,
    accuracy: int = 5000,
) -> DataFrame:
    """Return an approximate percentile ``value`` per group, ``column_name`` and ``percent``, with an exact ``value_count``.

    Each returned value occurs in the data and has a rank error of at most ``value_count / accuracy``.
    Groups are summarised in mergeable sketches whose size grows very slowly with the row count.
    """
    fractions = [percent / 100 for percent in percents]
    sketches = (
        F.struct(
            F.lit(name).alias("column_name"),
            F.count(name).alias("value_count"),
            F.percentile_approx(F.col(name).cast("double"), fractions, accuracy).alias(
                "values"
            ),
        )
        for name in measures
    )
    exploded_percentiles = F.explode(
        F.map_from_arrays(F.lit(list(percents)), "values")
    ).alias("percent", "value")
    return (
        df.groupBy(*by)
        .agg(F.array(*sketches).alias("sketches"))
        .select(*by, F.inline("sketches"))
        .select("*", exploded_percentiles)
        .select(*by, "column_name", "percent", "value_count", "value")
    )


def find_z_score_outliers(
    df: DataFrame, measure: str, by: str, limit: float = 3.0
) -> DataFrame:
    """Return rows more than ``limit`` standard deviations from their group mean, excluding null group keys.

    Adds ``<by>_mean``, ``<by>_stddev`` and ``z_score``. The statistics are aggregated and joined back
    because a window function would shuffle an entire group into a single task.
    """
    mean_column = f"{by}_mean"
    stddev_column = f"{by}_stddev"
    group_stats = df.groupBy(by).agg(
        F.avg(measure).alias(mean_column), sample_stddev(measure).alias(stddev_column)
    )
    z_score = F.try_divide(F.col(measure) - F.col(mean_column), stddev_column)
    scored = join_skew_aware(df, materialize(group_stats), by).withColumn(
        "z_score", z_score
    )
    return scored.filter(F.abs("z_score") > limit)
