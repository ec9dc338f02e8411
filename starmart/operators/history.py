"""Slowly changing dimensions (SCD Type 2): building versions from snapshots, and point-in-time lookups."""

from collections.abc import Sequence
from itertools import count, takewhile

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.operators.ordered import time_bucket
from starmart.storage.scratch import materialize

FAN_OUT = 32


def _collapse_runs_per_span(timeline: DataFrame, key_col: str) -> DataFrame:
    """Collapse consecutive duplicate states within each key and time bucket, independently of other buckets."""
    bucket_window = Window.partitionBy(key_col, "_span").orderBy("valid_from")
    full_bucket_window = bucket_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    runs = timeline.withColumn(
        "_repeats", F.equal_null("_state", F.lag("_state").over(bucket_window))
    ).filter("NOT _repeats")
    return runs.withColumns(
        {
            "_run_no": F.row_number().over(bucket_window),
            "valid_to": F.lead("valid_from").over(bucket_window),
            "_runs": F.count("*").over(full_bucket_window),
            "_closing_state": F.last("_state").over(full_bucket_window),
        }
    )


def _link_adjacent_spans(runs: DataFrame, key_col: str) -> DataFrame:
    """Annotate the first run of each time bucket with context from the key's other buckets.

    Adds whether it repeats the previous bucket's last state, the version number offset, and the start of the
    next version after the bucket.
    """
    # Only a key's first runs share a window partition. The others pass through, partitioned by their own bucket.
    runs = runs.withColumn("_apart", F.expr("if(_run_no > 1, _span, NULL)"))
    window = Window.partitionBy(key_col, "_apart").orderBy("valid_from")
    repeats_previous = (F.col("_run_no") == 1) & F.equal_null(
        "_state", F.lag("_closing_state").over(window)
    )
    return runs.withColumn("_repeats", repeats_previous).withColumns(
        {
            "_offset": F.expr("sum(_runs - int(_repeats))").over(window)
            - F.col("_runs"),
            "_next_opening": F.expr(
                "lead(if(_repeats, valid_to, valid_from)) IGNORE NULLS"
            ).over(window),
        }
    )


def build_scd2_versions(
    snapshots: DataFrame, key_col: str, time_col: str, tracked_cols: Sequence[str]
) -> DataFrame:
    """Collapse consecutive identical snapshots into SCD Type 2 versions.

    ``snapshots`` must have one row per ``key_col`` and non-null ``time_col``. A key's first snapshot starts a
    version, as does any change in ``tracked_cols``; the comparison is null-safe.
    For a given key, no task needs more than one ``time_bucket`` of rows, or one row per bucket.

    Returns the key, ``version_no``, the tracked columns, ``valid_from``, ``valid_to`` and ``is_current``.
    """
    timeline = snapshots.select(
        key_col, time_col, time_bucket(time_col), F.struct(*tracked_cols)
    ).toDF(key_col, "valid_from", "_span", "_state")
    bucket_window = Window.partitionBy(key_col, "_span").orderBy("valid_from")
    numbered = _link_adjacent_spans(
        _collapse_runs_per_span(timeline, key_col), key_col
    ).withColumns(
        {
            "version_no": (
                F.first("_offset").over(bucket_window) + F.col("_run_no")
            ).cast("int"),
            "valid_to": F.coalesce(
                "valid_to", F.first("_next_opening").over(bucket_window)
            ),
        }
    )
    return numbered.filter("NOT _repeats").select(
        key_col,
        "version_no",
        "_state.*",
        "valid_from",
        "valid_to",
        F.isnull("valid_to").alias("is_current"),
    )


def _narrow_version_range(
    probe: DataFrame,
    versions: DataFrame,
    key_col: str,
    time_col: str,
    width: int,
    fan_out: int,
) -> DataFrame:
    """Narrow each row's ``_slot`` to the child range of ``width`` versions that covers its timestamp."""
    version_index = F.col("version_no").cast("long") - 1
    range_starts = versions.filter(
        (version_index % width == 0) & (version_index % (width * fan_out) > 0)
    )
    slots = range_starts.groupBy(
        key_col, F.floor(version_index / (width * fan_out)).alias("_slot")
    )
    boundaries = materialize(slots.agg(F.collect_set("valid_from").alias("_borders")))
    child_index = F.zeroifnull(
        F.array_size(F.filter("_borders", lambda boundary: boundary <= F.col(time_col)))
    )
    joined = probe.join(boundaries, [key_col, "_slot"], "left")
    return joined.withColumn("_slot", F.col("_slot") * fan_out + child_index).drop(
        "_borders"
    )


def as_of_lookup(
    df: DataFrame,
    versions: DataFrame,
    key_col: str,
    time_col: str,
    columns: Sequence[str],
    timeless: Sequence[str] = (),
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Add the ``columns`` of the version valid at each row's ``time_col``, or nulls if there is none.

    A plain range join would compare every row of a key with every version of it. Instead, each row descends a search
    tree over the version numbers, one join per level, and is then compared with at most ``fan_out`` versions, however
    skewed their timestamps are. The levels index only histories longer than that, and one in ``fan_out`` versions.

    Args:
        versions: The result of ``build_scd2_versions``. It is read more than once.
        timeless: Columns that are constant across a key's versions, added regardless of the row's timestamp.
        fan_out: Branching factor of the search tree. It does not affect the result.
    """
    if fan_out < 2:
        raise ValueError("fan_out must be at least 2.")
    max_versions = versions.agg(F.max("version_no")).first()[0] or 0
    widths = takewhile(
        lambda width: width < max_versions, (fan_out**level for level in count(1))
    )
    probe = df.withColumn("_slot", F.lit(0).cast("long"))
    for width in reversed(list(widths)):
        probe = _narrow_version_range(
            probe, versions, key_col, time_col, width, fan_out
        )
    candidates = versions.select(
        F.col(key_col).alias("_key"),
        F.expr(f"(version_no - 1) DIV {fan_out} AS _leaf"),
        F.struct(
            *dict.fromkeys(
                ["version_no", "valid_from", "valid_to", *columns, *timeless]
            )
        ).alias("_version"),
    )
    version = F.col("_version")
    has_started = F.col(time_col) >= version.valid_from
    has_ended = (F.col(time_col) >= version.valid_to).eqNullSafe(True)
    # A row with no valid version still joins to the first version, to get the timeless columns.
    version_matches = (
        (F.col("_slot") == F.col("_leaf"))
        & (has_started | (version.version_no == 1))
        & ~has_ended
    )
    return probe.join(
        candidates, (F.col(key_col) == F.col("_key")) & version_matches, "left"
    ).select(
        *df.columns,
        *(F.when(has_started, version[name]).alias(name) for name in columns),
        *(version[name].alias(name) for name in timeless),
    )
