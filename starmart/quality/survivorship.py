"""Deduplication of source tables by business key, to prevent join fan-out from duplicating sales."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from starmart.operators.ordered import max_row_per_key
from starmart.table_sets import Tables


def deduplicate_by_completeness(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Keep the row with the most non-null values per key, breaking ties by greatest value in column order.

    Rows with a null in any key column are all kept, since they may represent different entities.
    """
    key_not_null = " AND ".join(f"`{column}` IS NOT NULL" for column in key_cols)
    non_null_count = " + ".join(f"int(`{column}` IS NOT NULL)" for column in df.columns)
    deduplicated_df = max_row_per_key(
        df.filter(key_not_null).selectExpr("*", f"{non_null_count} AS _filled"),
        key_cols,
        ["_filled"],
    )
    return deduplicated_df.drop("_filled").union(df.filter(f"NOT ({key_not_null})"))


def deduplicate_sources(
    sources: Tables, keys: Mapping[str, Sequence[str]]
) -> dict[str, DataFrame]:
    """Apply ``deduplicate_by_completeness`` to every source that has a key."""
    return {
        name: deduplicate_by_completeness(df, keys[name]) if name in keys else df
        for name, df in sources.items()
    }
