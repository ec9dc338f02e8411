"""Functional dependency profiling, used to discover candidate keys and hierarchies for dimensions."""

import math
from collections.abc import Iterator, Mapping, Sequence
from itertools import combinations, permutations

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from starmart.operators.joins import union_all
from starmart.table_sets import Tables

# Each row yields one combination per column and per column pair, each using about 100 bytes of task memory.
COMBINATIONS_PER_TASK = 1_000_000
# A value is hot if its row count exceeds this fraction of the average rows per task.
_HOT_VALUE_THRESHOLD = 0.1

_PAIR_KEY = ["table_name", "determinant", "dependent"]
_INTEGER_TYPES = ("tinyint", "smallint", "int")
# xxHash64 is invertible for a single value of 64 bits or fewer, so hashes of these types never collide.
_FIXED_WIDTH_TYPES = (
    "boolean",
    "float",
    "double",
    "date",
    "timestamp",
    "timestamp_ntz",
)


def _digest(value: Column) -> Column:
    return F.when(value.isNotNull(), F.xxhash64(value))


def _profile_string_columns(tables: Tables) -> dict[str, dict[str, Row]]:
    """Collect statistics for the string columns of each non-empty table.

    ``rows`` is the row count and ``most_rows`` is the frequency of the most common value, including null.
    ``ambiguous`` is true if the column has a hash collision.
    """
    string_stats = {name: {} for name in tables}
    string_columns = [
        (name, column)
        for name, table in tables.items()
        for column, dtype in table.dtypes
        if dtype == "string"
    ]
    if not string_columns:
        return string_stats
    values = union_all(
        tables[name].selectExpr(f"{index} AS column_no", f"`{column}` AS text")
        for index, (name, column) in enumerate(string_columns)
    )
    summaries = (
        values.groupBy("column_no", "text")
        .agg(F.count("*").alias("rows"))
        .groupBy("column_no", _digest(F.col("text")))
        .agg(F.sum("rows").alias("rows"), F.count("*").alias("texts"))
        .groupBy("column_no")
        .agg(
            F.sum("rows").alias("rows"),
            F.max("rows").alias("most_rows"),
            F.expr("max(texts) > 1 AS ambiguous"),
        )
    )
    for summary in summaries.collect():
        name, column = string_columns[summary.column_no]
        string_stats[name][column] = summary
    return string_stats


def _with_digests(table: DataFrame, string_stats: Mapping[str, Row]) -> DataFrame:
    """Replace values with 64-bit hashes in columns known to be collision-free. Integers are cast to long instead."""
    collision_columns = {
        column for column, summary in string_stats.items() if summary.ambiguous
    }

    def encode_column(column: str, dtype: str) -> Column:
        value = F.col(f"`{column}`")
        if dtype in _INTEGER_TYPES:
            return value.cast("long")
        if dtype in _FIXED_WIDTH_TYPES or (
            dtype == "string" and column not in collision_columns
        ):
            return _digest(value)
        return value

    return table.select(
        *(encode_column(column, dtype).alias(column) for column, dtype in table.dtypes)
    )


def _count_combinations(
    table: DataFrame, string_stats: Mapping[str, Row], value_fields: Mapping[str, str]
) -> DataFrame:
    """Count ``rows`` per value combination of each column pair, and per single value (with a null ``second``).

    ``first`` and ``second`` each consist of a column index and a value stored in the field for its data type.
    A table with too many combinations for one task is repartitioned by each string column without hot values in turn,
    so that column's combinations need no further shuffle. If there is no such column, it is repartitioned round-robin.
    """
    columns = table.columns
    dtypes = dict(table.dtypes)
    row_count = (
        next(iter(string_stats.values())).rows if string_stats else table.count()
    )
    num_partitions = math.ceil(
        row_count * math.comb(len(columns) + 1, 2) / COMBINATIONS_PER_TASK
    )
    unskewed_columns = [
        column
        for column in columns
        if column in string_stats
        and string_stats[column].most_rows * num_partitions
        <= _HOT_VALUE_THRESHOLD * row_count
    ]

    def build_fields(prefix: str, column: str | None) -> Iterator[Column]:
        yield F.lit(None if column is None else columns.index(column)).cast(
            "int"
        ).alias(f"{prefix}_no")
        for field, dtype in value_fields.items():
            yield (
                F.col(f"`{column}`") if dtypes.get(column) == dtype else F.lit(None)
            ).alias(f"{prefix}_{field}")

    combination_dfs = []
    if num_partitions > 1 and unskewed_columns:
        for column in unskewed_columns:
            table = table.repartition(num_partitions, f"`{column}`")
            second_structs = (
                F.struct(*build_fields("second", other))
                for other in [*table.drop(column).columns, None]
            )
            combination_dfs.append(
                table.select(
                    *build_fields("first", column), F.inline(F.array(*second_structs))
                )
            )
            table = table.drop(column)
    elif num_partitions > 1:
        table = table.repartition(num_partitions)
    if table.columns:
        remaining_pairs = (
            F.struct(*build_fields("first", a), *build_fields("second", b))
            for a, b in combinations([*table.columns, None], 2)
        )
        combination_dfs.append(table.select(F.inline(F.array(*remaining_pairs))))
    return union_all(
        df.groupBy(*df.columns).agg(F.count("*").alias("rows"))
        for df in combination_dfs
    )


def _count_pair_frequencies(
    name: str,
    table: DataFrame,
    string_stats: Mapping[str, Row],
    pair_ids: Mapping[tuple, int],
    dtypes: Sequence[str],
) -> DataFrame:
    """Count ``rows`` for each ``single`` value and each repeated value pair in a single scan.

    Each count is emitted for every column pair it applies to, with the non-null determinant in the field for its type.
    Values that occur once cannot conflict, so they are set to null and aggregate into one row before the next shuffle.
    """
    columns = table.columns
    value_fields = {f"value_{index}": dtype for index, dtype in enumerate(dtypes)}
    pair_id_matrix = F.lit(
        [[pair_ids.get((name, a, b)) for b in columns] for a in columns]
    )

    def build_directed_pair(determinant: str, dependent: str) -> Column:
        determinant_pair_ids = F.get(pair_id_matrix, f"{determinant}_no")
        matching_pair_ids = F.when(F.col("single"), determinant_pair_ids).otherwise(
            F.array(F.get(determinant_pair_ids, f"{dependent}_no"))
        )
        return F.struct(
            matching_pair_ids.alias("pair_nos"),
            *(F.col(f"{determinant}_{field}").alias(field) for field in value_fields),
        )

    return (
        _count_combinations(table, string_stats, value_fields)
        .withColumn("single", F.isnull("second_no"))
        .filter("single OR rows > 1")
        .select(
            "single",
            "rows",
            F.inline(
                F.array(
                    build_directed_pair("first", "second"),
                    build_directed_pair("second", "first"),
                )
            ),
        )
        .dropna("all", subset=list(value_fields))
        .select(F.explode("pair_nos").alias("pair_no"), "single", "rows", *value_fields)
        .dropna(subset="pair_no")
        .withColumns(
            {field: F.when(F.col("rows") > 1, F.col(field)) for field in value_fields}
        )
    )


def profile_functional_dependencies(tables: Tables) -> DataFrame:
    """Measure the functional dependency ``determinant`` -> ``dependent`` for every ordered column pair in each table.

    ``checked_rows`` counts rows with a non-null determinant and ``value_count`` counts its distinct values.
    ``violating_rows`` is the minimum number of rows to remove for the dependency to hold, treating a null dependent
    as a value. ``strength`` is the fraction of checked rows that would remain, or null if none were checked.

    All counts are exact. Every step pre-aggregates before shuffling by value, so a hot value shuffles only a few rows.
    Strings are shuffled once to check for hash collisions, so their hashes can replace them in every column pair.
    """
    tables = {name: table for name, table in tables.items() if len(table.columns) > 1}
    string_stats = _profile_string_columns(tables)
    tables = {
        name: _with_digests(table, string_stats[name]) for name, table in tables.items()
    }
    pairs = (
        (name, *pair)
        for name, table in tables.items()
        for pair in permutations(table.columns, 2)
    )
    pair_ids = {pair: pair_id for pair_id, pair in enumerate(pairs)}
    dtypes = sorted({dtype for table in tables.values() for _, dtype in table.dtypes})
    frequencies = union_all(
        _count_pair_frequencies(name, table, string_stats[name], pair_ids, dtypes)
        for name, table in tables.items()
    )
    pair_metrics = (
        frequencies.groupBy(*frequencies.drop("rows", "single").columns)
        .agg(
            F.expr("sum(rows) FILTER (WHERE single) AS rows"),
            F.count_if("single").alias("value_count"),
            F.expr(
                "greatest(count_if(single), max(rows) FILTER (WHERE NOT single)) AS agreeing"
            ),
        )
        .groupBy("pair_no")
        .agg(
            F.sum("rows").alias("checked_rows"),
            F.sum("value_count").alias("value_count"),
            F.expr("count_if(agreeing < rows) AS conflicting_values"),
            F.expr("sum(rows - agreeing) AS violating_rows"),
        )
    )
    pair_structs = (
        F.struct(*map(F.lit, (pair_id, *pair))) for pair, pair_id in pair_ids.items()
    )
    all_pairs = (
        pair_metrics.sparkSession.range(1)
        .select(F.inline(F.array(*pair_structs)))
        .toDF("pair_no", *_PAIR_KEY)
    )
    profile = all_pairs.join(pair_metrics, "pair_no", "left").drop("pair_no").fillna(0)
    return profile.withColumn(
        "strength", 1 - F.try_divide("violating_rows", "checked_rows")
    )
