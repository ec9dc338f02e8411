"""Subtotals with exact distinct counts."""

from collections.abc import Mapping, Sequence
from itertools import compress, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _sort_order(dimensions: list[str], subset: list[str]) -> tuple[str, ...]:
    """Return a sort order prefixed by ``subset``, preferring rotations because each covers several grouping sets."""
    rotations = [
        dimensions[start:] + dimensions[:start] for start in range(len(dimensions))
    ]
    return next(
        tuple(order)
        for order in [*rotations, subset]
        if set(order[: len(subset)]) == set(subset)
    )


def _flag_first_cells(cells: DataFrame, dimensions: list[str]) -> DataFrame:
    """Add a ``first_<n>`` flag per grouping set, true for exactly one cell per ID in each subtotal."""
    subsets = [
        list(compress(dimensions, mask))
        for mask in product((True, False), repeat=len(dimensions))
    ]
    sort_orders = sorted({_sort_order(dimensions, subset) for subset in subsets})
    lag_exprs = (
        f"lag(struct({', '.join(order)})) OVER (PARTITION BY id, kind ORDER BY {', '.join(order)}) AS previous_{i}"
        for i, order in enumerate(sort_orders)
    )

    def build_flag_sql(subset: list[str]) -> str:
        lag_col = f"previous_{sort_orders.index(_sort_order(dimensions, subset))}"
        return " OR ".join(
            [
                f"{lag_col} IS NULL",
                *(f"{lag_col}.{name} IS DISTINCT FROM {name}" for name in subset),
            ]
        )

    flag_exprs = (
        f"{build_flag_sql(subset)} AS first_{i}" for i, subset in enumerate(subsets)
    )
    return cells.selectExpr("*", *lag_exprs).selectExpr(*cells.columns, *flag_exprs)


def cube_with_distinct_counts(
    df: DataFrame,
    dimensions: Sequence[str],
    distinct: Mapping[str, str],
    sums: Mapping[str, Column],
) -> DataFrame:
    """Aggregate by every subset of ``dimensions``, returning the ``grouping_id`` as ``rolled_up``.

    A plain ``cube`` shuffles each row once per grouping set and distinct count. Instead, this partitions
    the distinct cells by ID and flags one for each subtotal the ID appears in. The flags are additive,
    so only the per-cell totals fan out. An ID has at most as many cells as the result has rows,
    regardless of its input row count.

    Args:
        distinct: Maps output names to the columns to count distinct values of. All must have the same type.
        sums: Maps output names to the expressions to sum.
    """
    exploded_ids = df.select(
        *dimensions,
        *(expr.alias(name) for name, expr in sums.items()),
        F.posexplode(F.array(*distinct.values())).alias("kind", "id"),
    )
    # Sum only the rows for the first ID column, to avoid double counting after the explode.
    cells = exploded_ids.groupBy("kind", "id", *dimensions).agg(
        *(F.sum(F.when(F.col("kind") == 0, F.col(name))).alias(name) for name in sums)
    )
    levels = range(2 ** len(dimensions))
    sum_aggs = [F.sum(name).alias(name) for name in sums]
    flag_counts = (
        F.expr(
            f"count(id) FILTER (WHERE kind = {kind} AND first_{level}) AS {name}_{level}"
        )
        for kind, name in enumerate(distinct)
        for level in levels
    )
    count_aggs = (
        F.get(
            F.array(*(F.sum(f"{name}_{level}") for level in levels)),
            F.grouping_id().cast("int"),
        ).alias(name)
        for name in distinct
    )
    cell_totals = (
        _flag_first_cells(cells, list(dimensions))
        .groupBy(*dimensions)
        .agg(*sum_aggs, *flag_counts)
    )
    totals = cell_totals.cube(*dimensions).agg(
        F.grouping_id().cast("int").alias("rolled_up"), *sum_aggs, *count_aggs
    )
    return totals.select("rolled_up", *dimensions, *sums, *distinct)
