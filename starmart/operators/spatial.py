"""Geospatial radius and nearest-neighbor joins.

Positions are indexed in a 3D grid whose cell size is the search radius, and only positions in the same or
adjacent cells are compared. A 3D grid needs no special handling for the poles or the antimeridian.

Points have ``latitude`` and ``longitude`` columns; sites have ``site_latitude`` and ``site_longitude``.
"""

import math
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.geo import EARTH_RADIUS_KM, great_circle_km, to_cartesian
from starmart.operators.ordered import max_row_per_key

TASKS_PER_CELL = 8

_CELL_KEY = ["radius_km", "_x", "_y", "_z"]
_NEIGHBOR_OFFSETS = ", ".join(
    f"({x}, {y}, {z})" for x, y, z in product((-1, 0, 1), repeat=3)
)


def _with_grid_cell(df: DataFrame, lat_col: str, lng_col: str) -> DataFrame:
    coords = to_cartesian(lat_col, lng_col)
    return df.withColumns(
        {f"_{axis}": F.floor(km / F.col("radius_km")) for axis, km in coords.items()}
    )


def _join_neighbor_cells(
    points: DataFrame, sites: DataFrame, num_salts: int
) -> DataFrame:
    """Join points to sites in the same or adjacent cells of each ``radius_km`` grid, salting to reduce skew."""
    probes = (
        _with_grid_cell(points, "latitude", "longitude")
        .selectExpr("*", f"inline(array({_NEIGHBOR_OFFSETS})) AS (_dx, _dy, _dz)")
        .withColumns({f"_{axis}": F.expr(f"_{axis} + _d{axis}") for axis in "xyz"})
        .withColumn("_salt", F.pmod(F.hash("latitude", "longitude"), F.lit(num_salts)))
    )
    salted_sites = _with_grid_cell(sites, "site_latitude", "site_longitude").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.lit(num_salts - 1)))
    )
    # A small input can fan out into many pairs, so set the partition count rather than rely on input size.
    repartitioned = probes.repartition(
        points.sparkSession.sparkContext.defaultParallelism, *_CELL_KEY, "_salt"
    )
    distance = great_circle_km(
        "latitude", "longitude", "site_latitude", "site_longitude"
    )
    columns = dict.fromkeys([*points.columns, *sites.columns])
    return repartitioned.join(salted_sites, [*_CELL_KEY, "_salt"]).select(
        *columns, distance.alias("distance_km")
    )


def find_sites_within_radius(
    points: DataFrame, sites: DataFrame, radius_km: float
) -> DataFrame:
    """Join each point to every site at most ``radius_km`` away, adding their ``distance_km``."""
    radius = F.lit(float(radius_km))
    pairs = _join_neighbor_cells(
        points.withColumn("radius_km", radius),
        sites.withColumn("radius_km", radius),
        TASKS_PER_CELL,
    )
    return pairs.filter("distance_km <= radius_km").drop("radius_km")


def find_nearest_site(
    points: DataFrame, point_key: str, sites: DataFrame, site_key: str, finest_km: float
) -> DataFrame:
    """Return each point's nearest site and its ``distance_km``, with no distance limit.

    Ties go to the smallest ``site_key``. One site is sampled per cell in grids whose cell size doubles from
    ``finest_km``. The nearest sample gives an upper bound, and the search runs in the finest grid covering it.
    """
    max_level = math.ceil(math.log2(math.pi * EARTH_RADIUS_KM / finest_km))
    radii = F.lit([finest_km * 2.0**level for level in range(max(max_level, 0) + 1)])
    gridded = sites.select(
        site_key, "site_latitude", "site_longitude", F.explode(radii).alias("radius_km")
    )
    samples = max_row_per_key(
        _with_grid_cell(gridded, "site_latitude", "site_longitude"),
        _CELL_KEY,
        [site_key],
    )
    point_cols = [point_key, "latitude", "longitude"]
    bounded = (
        _join_neighbor_cells(
            points.select(*point_cols, F.explode(radii).alias("radius_km")),
            samples.select(*gridded.columns),
            1,
        )
        .groupBy(*point_cols)
        .agg(F.min("distance_km").alias("bound"))
        .select(
            *point_cols,
            F.array_min(F.filter(radii, lambda km: km >= F.col("bound"))).alias(
                "radius_km"
            ),
        )
    )
    nearest = F.min(F.struct("distance_km", site_key)).alias("closest")
    return (
        _join_neighbor_cells(bounded, gridded, TASKS_PER_CELL)
        .groupBy(point_key)
        .agg(nearest)
        .select(point_key, "closest.*")
    )
