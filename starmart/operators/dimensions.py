"""Builders for three kinds of dimension table: distinct attributes, means per code, and calendar dates."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.dates import date_key
from starmart.operators.keys import integer_key, with_surrogate_key


def build_attribute_dimension(df: DataFrame, key_col: str) -> DataFrame:
    """Deduplicate rows, treating nulls as equal, and add a surrogate key as ``key_col``."""
    return with_surrogate_key(df, key_col)


def build_mean_dimension(
    df: DataFrame, code_col: str, mean_cols: Mapping[str, str], key_col: str
) -> DataFrame:
    """Return one row per integer code, including null, with ``key_col`` and a mean per ``{alias: column}`` entry."""
    averaged = df.groupBy(code_col).agg(
        *(F.avg(column).alias(name) for name, column in mean_cols.items())
    )
    return averaged.withColumn(key_col, integer_key(code_col))


def build_date_dimension(
    df: DataFrame, timestamp_col: str, *group_cols: str
) -> DataFrame:
    """Return one row per group and distinct date in ``timestamp_col``, with date parts and ``date_key``."""
    dates = (
        df.select(*group_cols, F.to_date(timestamp_col).alias("date"))
        .filter(F.isnotnull("date"))
        .distinct()
    )
    return dates.select(
        *group_cols,
        "date",
        F.year("date").alias("year"),
        F.month("date").alias("month"),
        F.dayofmonth("date").alias("day"),
        F.quarter("date").alias("quarter"),
        F.dayname("date").alias("weekday"),
        date_key("date").alias("date_key"),
    )
