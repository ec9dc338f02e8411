"""Declared schemas of the marketplace's sources and feeds. Nothing is inferred, and every field is nullable."""

from datetime import timedelta

from pyspark.sql.types import StructType


def build_schema(**columns: str) -> StructType:
    """Build a schema from column names and Spark type names, without requiring a SparkSession."""
    schema = StructType()
    for name, type_name in columns.items():
        schema.add(name, type_name)
    return schema


# Column names and order match the source files, including the misspelling "lenght".
_SOURCE_COLUMNS = {
    "customers": {
        "customer_id": "string",
        "customer_unique_id": "string",
        "customer_zip_code_prefix": "integer",
        "customer_city": "string",
        "customer_state": "string",
    },
    "sellers": {
        "seller_id": "string",
        "seller_zip_code_prefix": "integer",
        "seller_city": "string",
        "seller_state": "string",
    },
    "products": {
        "product_id": "string",
        "product_category_name": "string",
        "product_name_lenght": "integer",
        "product_description_lenght": "integer",
        "product_photos_qty": "integer",
    },
    "orders": {
        "order_id": "string",
        "customer_id": "string",
        "order_status": "string",
        "order_purchase_timestamp": "timestamp_ntz",
    },
    "order_items": {
        "order_id": "string",
        "order_item_id": "integer",
        "product_id": "string",
        "seller_id": "string",
        "price": "double",
        "freight_value": "double",
    },
    "translation": {
        "product_category_name": "string",
        "product_category_name_english": "string",
    },
    "geolocation": {
        "geolocation_zip_code_prefix": "integer",
        "geolocation_lat": "float",
        "geolocation_lng": "float",
        "geolocation_city": "string",
        "geolocation_state": "string",
    },
}
SOURCE_SCHEMAS = {
    name: build_schema(**columns) for name, columns in _SOURCE_COLUMNS.items()
}
# Columns that should uniquely identify a row. They are not enforced upstream, and geolocation has no key.
BUSINESS_KEYS = {
    "customers": ["customer_id"],
    "sellers": ["seller_id"],
    "products": ["product_id"],
    "orders": ["order_id"],
    "order_items": ["order_id", "order_item_id"],
    "translation": ["product_category_name"],
}

_CHANGE_TIMES = {"changed_at": "timestamp_ntz", "exported_at": "timestamp_ntz"}
FEED_SCHEMAS = {
    "order_updates": build_schema(
        update_id="long",
        **_SOURCE_COLUMNS["orders"],
        is_deleted="boolean",
        **_CHANGE_TIMES
    ),
    "product_updates": build_schema(
        update_id="long", **_SOURCE_COLUMNS["products"], **_CHANGE_TIMES
    ),
    "source_archives": build_schema(
        archive_id="long",
        archive_name="string",
        received_at="timestamp_ntz",
        content="binary",
    ),
    "csv_files": build_schema(
        file_id="long",
        source_name="string",
        file_name="string",
        received_at="timestamp_ntz",
        content="string",
    ),
}
# Sort key for a record's changes; the highest value is the latest change.
CHANGE_ORDER = ("changed_at", "update_id")
# A change is late-arriving if it reaches its feed more than this long after its event time.
LATENESS_THRESHOLD = timedelta(hours=72)
