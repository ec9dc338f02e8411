"""Per-group geometric medians, computed in a few passes over the points.

Each pass aggregates a group into the cells of a polar grid around its current centre. Cell size grows
with distance from the centre, so the cell count is bounded regardless of group size. Weiszfeld's algorithm
then runs on the cell centroids instead of the points. Replacing points with their centroid never increases
the sum of distances, so the cells also give a lower bound on the optimal sum. A group has converged once
the total distance from its centre is within tolerance of that bound.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.operators.joins import union_all
from starmart.storage.scratch import materialize

CELL_WIDTH = 0.05
MIN_DISTANCE = 1e-6
GRADIENT_TOLERANCE = 1e-4
MAX_ITERATIONS = 20_000
MAX_PASSES = 40


class MedianConvergenceError(ArithmeticError):
    """Raised when a median cannot be verified to be within tolerance."""


def _weiszfeld(cells_col: str) -> Column:
    """Solve for the median of weighted cells, returning its offset ``dx``, ``dy`` and a ``lower_bound``."""

    @F.arrow_udf("dx double, dy double, lower_bound double")
    def solve(groups: pa.Array) -> pa.Array:
        weight, x, y = (column.to_numpy() for column in groups.flatten().flatten())
        points, sizes = x + 1j * y, groups.value_lengths().to_numpy()
        median = np.zeros(len(groups), complex)
        lower_bound = np.zeros(len(groups))
        active = np.arange(len(groups))
        for _ in range(MAX_ITERATIONS):
            if not len(active):
                break
            offset = points - np.repeat(median[active], sizes)
            distance = np.abs(offset)
            coeff = weight / np.maximum(distance, MIN_DISTANCE)
            neg_gradient, coeff_sum, total_weight, total_distance, smoothed_distance = (
                np.add.reduceat(term, np.cumsum(sizes) - sizes)
                for term in (
                    coeff * offset,
                    coeff,
                    weight,
                    weight * distance,
                    coeff * distance**2,
                )
            )
            # The objective is convex, and its minimum lies within twice the mean distance of the current estimate.
            gradient_norm = np.abs(neg_gradient) / total_weight
            lower_bound[active] = smoothed_distance - 2 * gradient_norm * total_distance
            median[active] += neg_gradient / coeff_sum
            unconverged = gradient_norm > GRADIENT_TOLERANCE
            mask = np.repeat(unconverged, sizes)
            active, sizes, points, weight = (
                active[unconverged],
                sizes[unconverged],
                points[mask],
                weight[mask],
            )
        return pa.StructArray.from_arrays(
            [median.real, median.imag, lower_bound], ["dx", "dy", "lower_bound"]
        )

    return solve(cells_col)


def _evaluate_centres(points: DataFrame, centres: DataFrame) -> DataFrame:
    offsets = points.join(centres, "group").selectExpr(
        "*", "x - cx AS dx", "y - cy AS dy", "hypot(dx, dy) AS distance"
    )
    ring = F.floor(F.log1p(F.col("distance") / MIN_DISTANCE) / CELL_WIDTH)
    sector = F.floor(F.atan2("dy", "dx") / CELL_WIDTH)
    cells = offsets.groupBy("group", "cx", "cy", ring, sector).agg(
        F.expr("struct(count(*) AS weight, avg(dx) AS x, avg(dy) AS y) AS cell"),
        F.sum("distance").alias("distance"),
    )
    groups = cells.groupBy("group", "cx", "cy").agg(
        F.sum("cell.weight").alias("point_count"),
        F.sum("distance").alias("total_distance"),
        F.sort_array(F.collect_list("cell")).alias("cells"),
    )
    return groups.withColumn("solution", _weiszfeld("cells")).drop("cells")


def geometric_median(
    df: DataFrame,
    group_col: str,
    x_col: str,
    y_col: str,
    rel_tol: float = 9e-4,
    abs_tol_per_point: float = 5e-5,
) -> DataFrame:
    """Return the ``point_count``, median coordinates and ``total_distance`` to the median for each non-null group.

    The total distance exceeds the optimum by at most the fraction ``rel_tol`` plus ``abs_tol_per_point`` per point.

    Raises:
        MedianConvergenceError: If any group has not converged after ``MAX_PASSES`` passes.
    """
    points = (
        df.select(group_col, F.col(x_col).cast("double"), F.col(y_col).cast("double"))
        .toDF("group", "x", "y")
        .dropna()
    )
    centres = points.groupBy("group").agg(
        F.avg("x").alias("cx"), F.avg("y").alias("cy")
    )
    centres = materialize(centres)
    max_total_distance = (
        F.col("solution.lower_bound") * (1 + rel_tol)
        + F.col("point_count") * abs_tol_per_point
    )
    is_converged = F.col("total_distance") <= max_total_distance
    results = []
    for _ in range(MAX_PASSES):
        evaluated = materialize(_evaluate_centres(points, centres))
        results.append(evaluated.filter(is_converged))
        centres = evaluated.filter(~is_converged).selectExpr(
            "group", "cx + solution.dx AS cx", "cy + solution.dy AS cy"
        )
        if centres.isEmpty():
            break
    else:
        raise MedianConvergenceError(
            f"No median of {group_col} {centres.first().group} meets the tolerance."
        )
    medians = union_all(results).select(
        "group", "point_count", "cx", "cy", "total_distance"
    )
    return medians.toDF(group_col, "point_count", x_col, y_col, "total_distance")
