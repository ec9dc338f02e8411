"""Join and union helpers shared by the other operators.

Only a size-bounded Bloom filter is explicitly broadcast. For other joins, Spark broadcasts a side when
its runtime size allows, and otherwise splits skewed partitions during the join.
"""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.storage.scratch import materialize

# Default Bloom filter size, as rows and longs per row: 1 MB in total.
FILTER_ROWS, FILTER_ROW_LONGS = 1 << 13, 16
# When the key count is known, the filter scales to 16 bits per key, capped at 32 MB.
FILTER_ROW_KEYS, MAX_FILTER_ROWS = 64, 1 << 18


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def _join_key_aliases(columns: Iterable[str]) -> dict[str, str]:
    return {name: f"_twin_{name}" for name in columns}


def _null_safe_condition(aliases: dict[str, str]) -> Column:
    return F.expr(
        " AND ".join(f"`{name}` <=> `{alias}`" for name, alias in aliases.items())
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on shared columns using null-safe equality, keeping the left side's join keys."""
    aliases = _join_key_aliases(on)
    return left.join(
        right.withColumnsRenamed(aliases), _null_safe_condition(aliases), how
    ).drop(*aliases.values())


def join_skew_aware(
    left: DataFrame, right: DataFrame, on: str, how: str = "inner"
) -> DataFrame:
    """Join on a shared column so that Spark can always split skewed partitions. Null keys never match.

    Spark only optimizes a skewed join if no other operator relies on its shuffles. A join next to an
    aggregation on the same key would share that shuffle, sending a hot key to a single task. A null-safe
    comparison is partitioned by different expressions, which prevents this.
    """
    return join_null_safe(left, right.filter(f"`{on}` IS NOT NULL"), [on], how)


def disable_broadcast(rows: DataFrame) -> DataFrame:
    """Hint that the next join should be a sort-merge join, so that neither side is collected for a broadcast."""
    return rows.hint("merge")


def _filter_by_keys(
    rows: DataFrame, keys: DataFrame, on: Sequence[str], how: str, key_count: int
) -> DataFrame:
    key_hash = "xxhash64(" + ", ".join(f"`{name}`" for name in on) + ")"
    num_blocks = min(max(FILTER_ROWS, key_count // FILTER_ROW_KEYS), MAX_FILTER_ROWS)
    block_index = F.expr(f"shiftrightunsigned({key_hash}, 32) % {num_blocks}")
    word_index = f"int(shiftright({key_hash}, 18) & {FILTER_ROW_LONGS - 1})"
    mask = " | ".join(
        f"shiftleft(1L, int(shiftright({key_hash}, {shift}) & 63))"
        for shift in (0, 6, 12)
    )
    bits = keys.select(
        block_index.alias("_filter_row"),
        F.expr(f"{word_index} AS place"),
        F.expr(f"{mask} AS bits"),
    )
    words = ", ".join(
        f"bit_or(if(place = {i}, bits, 0L))" for i in range(FILTER_ROW_LONGS)
    )
    bloom_filter = bits.groupBy("_filter_row").agg(
        F.expr(f"array({words}) AS _filter_longs")
    )
    might_contain = (block_index == F.col("_filter_row")) & F.expr(
        f"(~_filter_longs[{word_index}] & ({mask})) = 0"
    )
    return rows.join(F.broadcast(bloom_filter), might_contain, how)


def may_match(
    rows: DataFrame, keys: DataFrame, *on: str, key_count: int = 0
) -> DataFrame:
    """Keep every row whose join key occurs in ``keys``, plus some false positives, without shuffling the rows.

    Use this before a join with far fewer keys to avoid shuffling most rows. By default the keys go into a
    blocked Bloom filter of at most 1 MB: the false positive rate is about 4% at a million keys and
    approaches 100% at many millions. The join columns must have the same types on both sides.

    Args:
        key_count: Number of keys. If given, the filter is sized to match, up to 32 MB.
    """
    return _filter_by_keys(rows, keys, on, "left_semi", key_count)


def cannot_match(
    rows: DataFrame, keys: DataFrame, *on: str, key_count: int = 0
) -> DataFrame:
    """Keep exactly the rows that ``may_match`` filters out."""
    return _filter_by_keys(rows, keys, on, "left_anti", key_count)


def semi_join(rows: DataFrame, right: DataFrame, on: str) -> DataFrame:
    """Keep rows whose non-null join key occurs in ``right``, whose keys are deduplicated to limit skew."""
    return join_skew_aware(rows, right.select(on).distinct(), on, "left_semi")


def anti_join(rows: DataFrame, right: DataFrame, on: str) -> DataFrame:
    """Keep rows whose join key is null or absent from ``right``, whose keys are deduplicated to limit skew."""
    return join_skew_aware(rows, right.select(on).distinct(), on, "left_anti")


def lookup_dimension(rows: DataFrame, dimension: DataFrame, on: str) -> DataFrame:
    """Replace a business key with the columns of the matching dimension members.

    Unmatched rows are kept with nulls in all dimension columns, including ``on``. Multiple matches
    produce one row each. Skew is handled as in ``join_skew_aware``.

    Args:
        on: Business key column, with the same name in both tables. Null keys never match.
    """
    aliases = _join_key_aliases([on])
    members = dimension.filter(f"`{on}` IS NOT NULL")
    return (
        rows.withColumnsRenamed(aliases)
        .join(members, _null_safe_condition(aliases), "left")
        .drop(*aliases.values())
    )


def repeat_per_match(rows: DataFrame, dimension: DataFrame, on: str) -> DataFrame:
    """Fan out rows as ``lookup_dimension`` would and drop ``on``, without adding any dimension columns.

    Only duplicate business keys are joined. They are materialized so that Spark knows their size and can
    broadcast them even when the full dimension is too large, which avoids shuffling all rows.
    """
    duplicate_keys = (
        dimension.groupBy(on).count().filter(f"count > 1 AND `{on}` IS NOT NULL")
    )
    exploded_keys = duplicate_keys.selectExpr(
        f"explode(array_repeat(`{on}`, int(count))) AS `{on}`"
    )
    return lookup_dimension(rows, materialize(exploded_keys), on).drop(on)


def count_orphans(
    rows: DataFrame,
    column: str,
    parent: DataFrame,
    parent_key: str,
    scope_cols: Sequence[str] = (),
) -> DataFrame:
    """Return each ``missing_value`` of ``column`` that is absent from the parent, with its ``orphan_rows`` count.

    Null always counts as missing. Values are aggregated before the join, reducing a hot key to one row.

    Args:
        scope_cols: Additional non-null join columns on which a row and its parent must match.
    """
    counts = rows.groupBy(*scope_cols, F.col(column).alias("missing_value")).agg(
        F.count("*").alias("orphan_rows")
    )
    parent_keys = parent.select(
        *scope_cols, F.col(parent_key).alias("missing_value")
    ).distinct()
    return counts.join(parent_keys, [*scope_cols, "missing_value"], "left_anti")


def flag_orphans(
    rows: DataFrame, column: str, orphans: DataFrame, flag_col: str
) -> DataFrame:
    """Add a boolean ``flag_col`` indicating whether ``column`` appears in the output of ``count_orphans``.

    There are far fewer orphans than parent keys, so Spark can usually broadcast them and avoid shuffling the rows.
    """
    orphan_flags = orphans.select(
        F.col("missing_value").alias(column), F.lit(True).alias(flag_col)
    )
    return join_null_safe(rows, orphan_flags, [column], "left").withColumn(
        flag_col, F.isnotnull(flag_col)
    )
