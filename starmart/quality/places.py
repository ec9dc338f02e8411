"""Cleansing of the geolocation points and place names used to build the geography dimension."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.geo import great_circle_km
from starmart.functions.text import plain_place_name
from starmart.operators.geometric_median import geometric_median
from starmart.operators.joins import join_skew_aware, union_all
from starmart.operators.ordered import exact_median
from starmart.storage.scratch import materialize

_GIVEN_ADDRESS = ("party", "zip_prefix", "given_state")


def _points(geolocation: DataFrame) -> DataFrame:
    return geolocation.selectExpr(
        "geolocation_zip_code_prefix AS zip_prefix",
        "double(geolocation_lat) AS latitude",
        "double(geolocation_lng) AS longitude",
    ).dropna()


def find_outlier_points(
    geolocation: DataFrame, threshold_km: float = 100.0
) -> DataFrame:
    """Return the points more than ``threshold_km`` from the median latitude and longitude of their zip prefix."""
    points_df = _points(geolocation)
    axes = ["latitude", "longitude"]
    medians_df = exact_median(
        points_df.unpivot("zip_prefix", axes, "axis", "at"),
        ["zip_prefix", "axis"],
        "at",
        "median",
    )
    centres_df = medians_df.groupBy("zip_prefix").agg(
        *(
            F.max(F.when(F.col("axis") == axis, F.col("median"))).alias(
                f"centre_{axis}"
            )
            for axis in axes
        )
    )
    distance = great_circle_km(
        "latitude", "longitude", "centre_latitude", "centre_longitude"
    )
    joined_df = join_skew_aware(points_df, materialize(centres_df), "zip_prefix")
    return joined_df.select("zip_prefix", *axes, distance.alias("distance_km")).filter(
        F.col("distance_km") > threshold_km
    )


def compute_median_positions(geolocation: DataFrame) -> DataFrame:
    """Compute the geometric median of each zip prefix's valid points, giving a position robust to outliers."""
    valid_df = _points(geolocation).filter(
        "latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180"
    )
    return geometric_median(valid_df, "zip_prefix", "latitude", "longitude")


def _select_most_frequent(spellings_df: DataFrame, output_col: str) -> DataFrame:
    """Select the most frequent non-empty ``clean`` value per zip prefix, breaking ties by smallest value."""
    counts_df = spellings_df.groupBy("zip_prefix", "clean").agg(
        F.sum("points").alias("points"), F.count("raw").alias("spellings")
    )
    most_frequent_df = counts_df.groupBy("zip_prefix").agg(
        F.expr(
            "min(struct(-points AS rank, clean, points)) FILTER (WHERE clean <> '') AS winner"
        ),
        F.sum("points").alias("point_count"),
        F.sum("spellings").alias("spellings"),
    )
    return most_frequent_df.selectExpr(
        "zip_prefix",
        f"winner.clean AS {output_col}",
        "point_count",
        "coalesce(winner.points, 0) AS votes",
        "spellings",
    )


def _count_spellings(geolocation: DataFrame, column: str) -> DataFrame:
    """Count ``points`` per zip prefix and ``raw`` spelling, so normalization runs per spelling, not per point."""
    spellings_df = geolocation.selectExpr(
        "geolocation_zip_code_prefix AS zip_prefix", f"{column} AS raw"
    )
    return (
        spellings_df.filter("zip_prefix IS NOT NULL")
        .groupBy("zip_prefix", "raw")
        .agg(F.count("*").alias("points"))
    )


def _clean_state(state_col: str) -> Column:
    return F.upper(F.trim(state_col))


def _conform_states(geolocation: DataFrame) -> DataFrame:
    spellings_df = _count_spellings(geolocation, "geolocation_state").withColumn(
        "clean", _clean_state("raw")
    )
    return _select_most_frequent(spellings_df, "state").select("zip_prefix", "state")


def conform_place_names(geolocation: DataFrame) -> DataFrame:
    """Return the most frequent normalized ``city`` and ``state`` for each zip prefix."""
    cities_df = _select_most_frequent(
        _count_spellings(geolocation, "geolocation_city").withColumn(
            "clean", plain_place_name("raw")
        ),
        "city",
    )
    return cities_df.join(_conform_states(geolocation), "zip_prefix").selectExpr(
        "zip_prefix", "city", "state", "point_count", "votes AS city_votes", "spellings"
    )


def count_state_mismatches(
    customers: DataFrame, sellers: DataFrame, geolocation: DataFrame
) -> DataFrame:
    """Count the rows whose ``given_state`` differs from the most frequent state for their zip prefix.

    The comparison ignores case and surrounding spaces.
    """
    addresses_df = union_all(
        df.select(
            F.lit(party), f"{party}_zip_code_prefix", _clean_state(f"{party}_state")
        ).toDF(*_GIVEN_ADDRESS)
        for party, df in {"customer": customers, "seller": sellers}.items()
    )
    counts_df = (
        addresses_df.filter("given_state <> ''").groupBy(*_GIVEN_ADDRESS).count()
    )
    mismatches_df = counts_df.join(_conform_states(geolocation), "zip_prefix").filter(
        "given_state <> state"
    )
    return mismatches_df.selectExpr(
        *_GIVEN_ADDRESS, "state AS expected_state", "count AS row_count"
    )
