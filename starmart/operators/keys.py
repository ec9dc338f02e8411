"""Unique, deterministic surrogate keys, assigned without a global sort.

Each member's grain is hashed to a block of 256 key values. Almost every block holds a single member,
which gets the first value. With billions of members some hashes do collide; those members get
consecutive values in the block, ordered by grain. Keys are therefore independent of row order and
partitioning, and task retries produce the same keys.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.operators.joins import (
    join_null_safe,
    semi_join,
    may_match,
    disable_broadcast,
)
from starmart.storage.scratch import materialize

BLOCK_MASK = 0x7FFF_FFFF_FFFF_FF00


def _get_block_id(key: Column) -> Column:
    return key.bitwiseAND(BLOCK_MASK)


def _hash_to_block_id(grain: Sequence[str]) -> Column:
    # xxhash64 skips nulls, so without the null flags ("a", null) would always collide with (null, "a").
    return _get_block_id(F.xxhash64(*grain, *map(F.isnull, grain)))


def with_surrogate_key(
    members: DataFrame, key: str, grain: Sequence[str] | None = None
) -> DataFrame:
    """Deduplicate rows and add a unique 64-bit surrogate ``key``.

    Distinct rows must be unique on ``grain`` (all columns by default). Grouping by block removes
    duplicates and assigns keys in a single shuffle.
    """
    grain = grain or members.columns
    distinct_members = F.sort_array(
        F.collect_set(F.struct(*grain, *members.drop(*grain).columns))
    ).alias("members")
    blocks = members.groupBy(_hash_to_block_id(grain).alias("block")).agg(
        distinct_members
    )
    slots = blocks.select("block", F.posexplode("members").alias("slot", "member"))
    return slots.select("member.*", (F.col("block") + F.col("slot")).alias(key)).select(
        *members.columns, key
    )


def with_stable_key(
    members: DataFrame, key: str, grain: Sequence[str], existing: DataFrame
) -> DataFrame:
    """Add a surrogate ``key``, reusing keys from ``existing`` and assigning unused keys to new members.

    Only existing rows that share a block with an incoming member are used, so ``members`` is read three times.
    """
    incoming = members.withColumns(
        {"_block": _hash_to_block_id(grain), "_asks": F.lit(True)}
    )
    existing_keys = existing.select(
        *grain, key, _get_block_id(F.col(key)).alias("_block")
    )
    same_block_keys = semi_join(
        may_match(existing_keys, incoming, "_block"),
        disable_broadcast(incoming),
        "_block",
    )
    window = Window.partitionBy("_block").orderBy(*grain)
    assigned_key_exprs = {
        "_own": F.max(key).over(
            window.rangeBetween(Window.currentRow, Window.currentRow)
        ),
        "_highest": F.max(key).over(
            window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        ),
    }
    new_key = F.coalesce("_highest", F.col("_block") - 1) + F.count_if(
        F.isnull("_own")
    ).over(window)
    return (
        incoming.unionByName(same_block_keys, allowMissingColumns=True)
        .withColumns(assigned_key_exprs)
        .filter("_asks")
        .select(*members.columns, F.coalesce("_own", new_key).alias(key))
    )


def with_dimension_key(rows: DataFrame, dimension: DataFrame, key: str) -> DataFrame:
    """Add the surrogate ``key`` to rows known to exist in a dimension whose non-key columns form its grain.

    The block ID can be computed from the row itself, so only the rare members whose key is not their
    block's first value need a join. Neither the rows nor the dimension are shuffled.
    """
    grain = dimension.drop(key).columns
    collisions = materialize(dimension.filter(F.col(key) != _get_block_id(F.col(key))))
    return join_null_safe(rows, collisions, grain, "left").withColumn(
        key, F.coalesce(key, _hash_to_block_id(grain))
    )


def integer_key(code_col: str) -> Column:
    """Use a 32-bit code as a dimension key, mapping null to a sentinel outside the 32-bit range."""
    return F.coalesce(F.col(code_col).cast("long"), F.lit(1 << 32))


def integer_pair_key(high_col: str, low_col: str) -> Column:
    """Pack two non-null 32-bit codes into one 64-bit key."""
    return F.shiftleft(F.col(high_col).cast("long"), 32) + F.col(low_col).cast(
        "long"
    ).bitwiseAND(0xFFFF_FFFF)
