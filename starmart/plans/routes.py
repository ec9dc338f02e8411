"""Shipping route dimension, added to a star schema after its fact table has been written."""

from pyspark.sql import DataFrame, SparkSession

from starmart.functions.geo import great_circle_km
from starmart.operators.joins import join_skew_aware
from starmart.operators.keys import integer_pair_key
from starmart.plans.facts import join_dimension_attributes
from starmart.plans.job import alter_star
from starmart.plans.retail import retail_model
from starmart.storage.scratch import Scratch
from starmart.table_sets import Tables

ROUTE_COLUMNS = ("seller_zip_prefix", "customer_zip_prefix")


def with_distance(df: DataFrame, dim_geography: DataFrame) -> DataFrame:
    """Add ``distance_km`` between the seller and customer zip prefixes, or null if either has no coordinates."""
    geocoded = df
    for role in ("seller", "customer"):
        coordinates = dim_geography.selectExpr(
            f"zip_prefix AS {role}_zip_prefix",
            f"latitude AS {role}_lat",
            f"longitude AS {role}_lng",
        )
        geocoded = join_skew_aware(geocoded, coordinates, f"{role}_zip_prefix", "left")
    distance = great_circle_km(
        "seller_lat", "seller_lng", "customer_lat", "customer_lng"
    )
    return geocoded.select(*df.columns, distance.alias("distance_km"))


def _build_route_tables(star: Tables, scratch: Scratch) -> Tables:
    fact = star["fact_sales"].drop("route_key")
    enriched_fact = join_dimension_attributes(
        {**star, "fact_sales": fact}, ["dim_seller", "dim_customer"]
    )
    keyed_fact = scratch.keep(
        enriched_fact.select(
            *fact.columns,
            *ROUTE_COLUMNS,
            integer_pair_key(*ROUTE_COLUMNS).alias("route_key"),
        )
    )
    routes = keyed_fact.select(*ROUTE_COLUMNS, "route_key").dropna().distinct()
    return {
        "dim_route": with_distance(routes, star["dim_geography"]),
        "fact_sales": keyed_fact.drop(*ROUTE_COLUMNS),
    }


def add_route_dimension(spark: SparkSession, output_path: str) -> Tables:
    """Add ``dim_route`` to an existing star schema and backfill ``route_key`` on its fact table.

    A route is a pair of seller and customer zip prefixes; the key is null if either is unknown.
    All other tables, rows and keys are unchanged. Returns the two written tables. Rerun if interrupted.
    """
    with Scratch(spark) as scratch:
        return alter_star(
            spark,
            retail_model(),
            output_path,
            lambda star: _build_route_tables(star, scratch),
        )
