"""Column-level table profiling."""

from collections.abc import Mapping, Sequence
from itertools import starmap

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    DateType,
    StringType,
    StructField,
    TimestampNTZType,
)

from starmart.operators.joins import lookup_dimension, union_all
from starmart.table_sets import Tables

_COLUMN_KEY = ["table_name", "column_name"]
_STATISTICS = ["min", "max", "mean", "stddev"]


def _aggregate_per_column(
    table_name: str, df: DataFrame, aggregates: Mapping[str, str]
) -> DataFrame:
    """Evaluate each column's SQL ``aggregates`` in a single scan and return one row per column."""
    structs_sql = ", ".join(f"struct({agg_sql})" for agg_sql in aggregates.values())
    per_column = F.map_from_arrays(
        F.lit(list(aggregates)), F.expr(f"array({structs_sql})")
    )
    aggregated = df.select(
        F.lit(table_name).alias("table_name"), per_column.alias("per_column")
    )
    return aggregated.selectExpr(
        "table_name", "explode(per_column) AS (column_name, result)"
    ).select(*_COLUMN_KEY, "result.*")


def _counts(table_name: str, table: DataFrame) -> DataFrame:
    """Derive each column's row, null and distinct counts from its value frequencies."""
    quoted_columns = [f"`{name}`" for name in table.columns]
    value_counts = table.groupingSets(
        [[column] for column in quoted_columns], *quoted_columns
    ).agg(F.count("*").alias("_rows"))
    row_count_sql = f"nvl(sum(_rows), 0) DIV {len(quoted_columns)}"
    count_exprs = (
        f"{row_count_sql} AS row_count, {row_count_sql} - nvl(sum(_rows) FILTER (WHERE {column} IS NOT NULL), 0) AS null_count, "
        f"count({column}) AS distinct_count"
        for column in quoted_columns
    )
    return _aggregate_per_column(
        table_name, value_counts, dict(zip(table.columns, count_exprs))
    )


def _numeric_measure_sql(field: StructField) -> str:
    """Return SQL that converts a field to a double: length for strings and binary, epoch seconds for times, else a cast."""
    match field.dataType:
        case StringType() | BinaryType():
            return f"double(length(`{field.name}`))"
        case TimestampNTZType() | DateType():
            return f"double(bigint(`{field.name}` - TIMESTAMP_NTZ '1970-01-01'))"
        case _:
            return f"double(`{field.name}`)"


def _compute_statistics(table_name: str, table: DataFrame) -> DataFrame:
    stat_exprs = (
        ", ".join(
            f"{name}({_numeric_measure_sql(field)}) AS {name}" for name in _STATISTICS
        )
        for field in table.schema
    )
    return _aggregate_per_column(
        table_name, table, dict(zip(table.columns, stat_exprs))
    )


def compute_column_counts(tables: Tables) -> DataFrame:
    """Return each column's ``row_count``, ``null_count`` and exact ``distinct_count``, even for empty tables."""
    return union_all(starmap(_counts, tables.items()))


def profile_columns(tables: Tables) -> DataFrame:
    """Return the output of ``compute_column_counts`` plus ``min``, ``max``, ``mean`` and sample ``stddev``.

    Strings are profiled by length in code points, and dates and timestamps as whole epoch seconds. The statistics
    use a separate scan to avoid shuffling their aggregation buffers with every distinct value.
    """
    return compute_column_counts(tables).join(
        union_all(starmap(_compute_statistics, tables.items())), _COLUMN_KEY
    )


def find_heavy_hitters(
    tables: Tables, columns: Mapping[str, Sequence[str]], min_percent: float = 1.0
) -> DataFrame:
    """Return the values that account for at least ``min_percent`` of their column's non-null ``total_rows``.

    These are the hot keys that cause join skew. The first scan finds a small candidate set with no false negatives,
    and the second computes each candidate's exact ``value_rows``, so the long tail of rare values is never shuffled.
    """

    def count_candidates(table_name: str, column: str) -> DataFrame:
        values = (
            tables[table_name]
            .select(F.col(column).alias("value"))
            .filter("value IS NOT NULL")
        )
        candidates = values.freqItems(["value"], min_percent / 200).selectExpr(
            "explode(value_freqItems) AS value"
        )
        # There are at most 200 / min_percent candidates. All other values are counted in a single null group.
        counts = (
            lookup_dimension(values, F.broadcast(candidates), "value")
            .groupBy("value")
            .count()
        )
        labeled_counts = counts.select(
            F.lit(table_name), F.lit(column), F.col("value").cast("string"), "count"
        )
        return labeled_counts.toDF(*_COLUMN_KEY, "key_value", "value_rows")

    counts = union_all(
        count_candidates(table_name, column)
        for table_name, column_names in columns.items()
        for column in column_names
    )
    total_rows = F.sum("value_rows").over(Window.partitionBy(*_COLUMN_KEY))
    with_totals = counts.select(
        *_COLUMN_KEY, "key_value", total_rows.alias("total_rows"), "value_rows"
    )
    return with_totals.filter(
        F.isnotnull("key_value")
        & (F.col("value_rows") * 100 >= F.col("total_rows") * min_percent)
    )
