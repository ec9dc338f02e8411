"""Builders for the five dimensions of the sales star schema. Each looks up its input tables by name."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.text import MISSING_LABEL, humanize_label
from starmart.operators.dimensions import (
    build_attribute_dimension,
    build_date_dimension,
    build_mean_dimension,
)
from starmart.table_sets import Tables


def geography_dimension(tables: Tables) -> DataFrame:
    """Build the geography dimension: one row per zip prefix, including null, with its mean coordinates."""
    points = tables["geolocation"].withColumnRenamed(
        "geolocation_zip_code_prefix", "zip_prefix"
    )
    mean_cols = {"latitude": "geolocation_lat", "longitude": "geolocation_lng"}
    return build_mean_dimension(points, "zip_prefix", mean_cols, "geo_key")


def with_address(df: DataFrame, entity: str, dim_geography: DataFrame) -> DataFrame:
    """Normalize a customer or seller address to ``city``, ``state``, ``zip_prefix`` and ``geo_key``.

    The last two are null if the zip prefix has no match in the geography dimension.
    """
    zip_col = f"{entity}_zip_code_prefix"
    joined = df.join(
        dim_geography.select("zip_prefix", "geo_key"),
        F.expr(f"{zip_col} = zip_prefix"),
        "left",
    )
    return joined.withColumnsRenamed(
        {f"{entity}_city": "city", f"{entity}_state": "state"}
    ).drop(zip_col)


def customer_dimension(tables: Tables) -> DataFrame:
    """Build the customer dimension: one row per customer and address, so a customer who moved has several."""
    addresses = with_address(tables["customers"], "customer", tables["dim_geography"])
    members = addresses.select(
        "customer_unique_id", "city", "state", "zip_prefix", "geo_key"
    )
    return build_attribute_dimension(members, "customer_key")


def build_seller_members(tables: Tables) -> DataFrame:
    """Map each source seller row to the seller dimension's attributes."""
    addresses = with_address(tables["sellers"], "seller", tables["dim_geography"])
    return addresses.select("seller_id", "city", "state", "zip_prefix", "geo_key")


def seller_dimension(tables: Tables) -> DataFrame:
    """Build the seller dimension: one row per seller and address."""
    return build_attribute_dimension(build_seller_members(tables), "seller_key")


def build_category_labels(translation: DataFrame) -> DataFrame:
    """Return a readable ``category`` label for each distinct translation of a ``product_category_name``."""
    name_col = "product_category_name"
    en_col = "product_category_name_english"
    return (
        translation.select(name_col, en_col)
        .distinct()
        .select(name_col, humanize_label(en_col).alias("category"))
    )


def with_category(products: DataFrame, labels: DataFrame) -> DataFrame:
    """Add each product's ``category`` label, defaulting to ``N/A`` when there is no translation."""
    return products.join(labels, "product_category_name", "left").fillna(
        {"category": MISSING_LABEL}
    )


def build_product_members(tables: Tables) -> DataFrame:
    """Map each source product row to the product dimension's attributes."""
    products = with_category(
        tables["products"], build_category_labels(tables["translation"])
    )
    return products.selectExpr(
        "product_id", "category", "product_photos_qty AS photo_count"
    )


def product_dimension(tables: Tables) -> DataFrame:
    """Build the product dimension: one row per product, category label and photo count."""
    return build_attribute_dimension(build_product_members(tables), "product_key")


def purchase_date_dimension(tables: Tables) -> DataFrame:
    """Build the date dimension: one row per day on which an order was placed."""
    return build_date_dimension(tables["orders"], "order_purchase_timestamp")
