"""Build a star schema per delivery, each from that delivery's rows only, in a single query plan."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.dates import date_key
from starmart.functions.text import MISSING_LABEL, humanize_label
from starmart.incremental.dimensions import HASH_KEY_COLUMNS
from starmart.operators.dimensions import build_date_dimension
from starmart.operators.joins import join_null_safe, disable_broadcast
from starmart.operators.keys import integer_key, with_stable_key
from starmart.plans.facts import FACT_COLUMNS
from starmart.storage.scratch import Scratch
from starmart.table_sets import Tables, for_each_table

DELIVERY_ID_COLUMN = "archive_id"
COORDINATE_COLUMNS = {"latitude": "geolocation_lat", "longitude": "geolocation_lng"}


def compute_mean_coordinates(sums: DataFrame, *group_cols: str) -> DataFrame:
    """Aggregate partial coordinate sums and counts by zip prefix, adding the mean coordinates and ``geo_key``."""
    totals = [
        F.sum(f"{axis}_{stat}").alias(f"{axis}_{stat}")
        for axis in COORDINATE_COLUMNS
        for stat in ("sum", "count")
    ]
    means = (
        F.try_divide(F.sum(f"{axis}_sum"), F.sum(f"{axis}_count")).alias(axis)
        for axis in COORDINATE_COLUMNS
    )
    return sums.groupBy(*group_cols, "zip_prefix").agg(
        *means, integer_key("zip_prefix").alias("geo_key"), *totals
    )


def _geography(points: DataFrame) -> DataFrame:
    sums = (
        f"double({column}) AS {axis}_sum" for axis, column in COORDINATE_COLUMNS.items()
    )
    counts = (
        f"bigint({column} IS NOT NULL) AS {axis}_count"
        for axis, column in COORDINATE_COLUMNS.items()
    )
    prefix = "geolocation_zip_code_prefix AS zip_prefix"
    return compute_mean_coordinates(
        points.selectExpr(DELIVERY_ID_COLUMN, prefix, *sums, *counts),
        DELIVERY_ID_COLUMN,
    )


def _join_geography(
    df: DataFrame, entity: str, geography: DataFrame, *id_cols: str
) -> DataFrame:
    renamed = df.withColumnRenamed(f"{entity}_zip_code_prefix", "zip_prefix")
    matched_prefix = "if(geo_key IS NULL, NULL, zip_prefix) AS zip_prefix"
    return renamed.join(
        disable_broadcast(geography), [DELIVERY_ID_COLUMN, "zip_prefix"], "left"
    ).selectExpr(
        DELIVERY_ID_COLUMN,
        *id_cols,
        f"{entity}_city AS city",
        f"{entity}_state AS state",
        matched_prefix,
        "geo_key",
    )


def _translate_product_categories(
    products: DataFrame, translation: DataFrame
) -> DataFrame:
    labels = translation.distinct().withColumn(
        "category", humanize_label("product_category_name_english")
    )
    translated = products.join(
        disable_broadcast(labels), [DELIVERY_ID_COLUMN, "product_category_name"], "left"
    )
    labelled = translated.fillna({"category": MISSING_LABEL})
    return labelled.selectExpr(
        DELIVERY_ID_COLUMN,
        "product_id",
        "category",
        "product_photos_qty AS photo_count",
    )


def build_delivery_stars(
    sources: Tables, existing_dims: Tables, scratch: Scratch
) -> dict[str, DataFrame]:
    """Build the six star schema tables from sources tagged with ``archive_id``, matching customers by address.

    Joins between sources include that id in the join key, and every output row carries it. Both sides of each join
    grow with the number of deliveries, so broadcast joins are disabled.

    Args:
        existing_dims: The stored customer, product and seller dimensions, if any. Their surrogate keys are preserved.
    """
    geography = scratch.keep(_geography(sources["geolocation"]))
    unkeyed_dims = {
        "dim_customer": _join_geography(
            sources["customers"],
            "customer",
            geography,
            "customer_id",
            "customer_unique_id",
        ),
        "dim_product": _translate_product_categories(
            sources["products"], sources["translation"]
        ).distinct(),
        "dim_seller": _join_geography(
            sources["sellers"], "seller", geography, "seller_id"
        ).distinct(),
    }

    def assign_surrogate_keys(name: str, df: DataFrame) -> DataFrame:
        key, df = HASH_KEY_COLUMNS[name], scratch.keep(df)
        members = df.drop(DELIVERY_ID_COLUMN, "customer_id").distinct()
        existing = existing_dims.get(name) or members.withColumn(
            key, F.lit(None).cast("long")
        ).limit(0)
        keyed = with_stable_key(members, key, members.columns, existing)
        return scratch.keep(
            join_null_safe(df, disable_broadcast(keyed), members.columns)
        )

    customers, products, sellers = for_each_table(
        unkeyed_dims, assign_surrogate_keys
    ).values()
    orders = sources["orders"].join(
        disable_broadcast(customers), [DELIVERY_ID_COLUMN, "customer_id"]
    )
    fact = (
        sources["order_items"]
        .withColumnRenamed("freight_value", "freight")
        .join(disable_broadcast(orders), [DELIVERY_ID_COLUMN, "order_id"])
        .join(disable_broadcast(products), [DELIVERY_ID_COLUMN, "product_id"], "left")
        .join(
            disable_broadcast(
                sellers.select(DELIVERY_ID_COLUMN, "seller_id", "seller_key")
            ),
            [DELIVERY_ID_COLUMN, "seller_id"],
            "left",
        )
        .withColumn(
            "customer_key", F.expr("if(customer_unique_id IS NULL, NULL, customer_key)")
        )
        .withColumn("date_key", date_key("order_purchase_timestamp"))
    )
    return {
        "dim_geography": geography,
        "dim_customer": customers.drop("customer_id").distinct(),
        "dim_product": products,
        "dim_seller": sellers,
        "dim_date": build_date_dimension(
            sources["orders"], "order_purchase_timestamp", DELIVERY_ID_COLUMN
        ),
        "fact_sales": scratch.keep(fact.select(DELIVERY_ID_COLUMN, *FACT_COLUMNS)),
    }
