"""Comparison of two tables as multisets."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def multiset_diff(old: DataFrame, new: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the combinations of ``columns`` whose ``old_rows`` and ``new_rows`` counts differ.

    The comparison is null-safe. Both tables go through a single aggregation, with no join.
    """
    combined = old.select(*columns, F.lit(True).alias("is_old")).union(
        new.select(*columns, F.lit(False))
    )
    counts = combined.groupBy(*columns).agg(
        F.count_if("is_old").alias("old_rows"),
        F.count_if(~F.col("is_old")).alias("new_rows"),
    )
    return counts.filter("old_rows <> new_rows")
