"""Fact tables of the sales star schema, and denormalized *sales*: fact rows with their dimension attributes."""

from collections.abc import Collection, Iterable
from enum import StrEnum

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.dates import date_key
from starmart.functions.money import from_cents, to_cents
from starmart.operators.joins import (
    join_skew_aware,
    lookup_dimension,
    may_match,
    repeat_per_match,
)
from starmart.operators.keys import with_dimension_key
from starmart.operators.ordered import max_row_per_key
from starmart.plans.dimensions import with_address
from starmart.sources.schemas import build_schema
from starmart.table_sets import Tables

MEASURES = ("price", "freight")
FACT_KEYS = {
    "dim_product": "product_key",
    "dim_customer": "customer_key",
    "dim_seller": "seller_key",
    "dim_date": "date_key",
}
FACT_COLUMNS = (*FACT_KEYS.values(), "order_id", *MEASURES, "order_status")
# Dimensions that order items reference directly, with their business keys. The rest are resolved through the order.
ITEM_DIMENSIONS = {"dim_product": "product_id", "dim_seller": "seller_id"}

# Joined attributes add to every later shuffle. Customers compress worst (highest cardinality); dates need no shuffle.
_JOIN_ORDER = ("dim_product", "dim_seller", "dim_customer", "dim_date")
_ADDRESS_COLUMNS = ("city", "state", "zip_prefix")
# Maps each dimension's columns to their names in the denormalized sales schema.
_ATTRIBUTES = {
    "dim_product": {
        "product_id": "product_id",
        "category": "category",
        "photo_count": "photo_count",
    },
    "dim_customer": {"customer_unique_id": "customer_unique_id"}
    | {part: f"customer_{part}" for part in _ADDRESS_COLUMNS},
    "dim_seller": {"seller_id": "seller_id"}
    | {part: f"seller_{part}" for part in _ADDRESS_COLUMNS},
    "dim_date": {"date": "purchase_date"},
}
SALE_SCHEMA = build_schema(
    order_id="string",
    price="double",
    freight="double",
    order_status="string",
    product_id="string",
    category="string",
    photo_count="integer",
    customer_unique_id="string",
    customer_city="string",
    customer_state="string",
    customer_zip_prefix="integer",
    seller_id="string",
    seller_city="string",
    seller_state="string",
    seller_zip_prefix="integer",
    purchase_date="date",
)


class CustomerMatch(StrEnum):
    """Strategy for joining order items to the customer dimension."""

    ADDRESS = "address"
    """Match the single row for the customer and the order's address."""
    PERSON = "person"
    """Match every row for the customer, so items fan out to one row per address."""


def join_orders_to_customers(tables: Tables) -> DataFrame:
    """Add ``customer_unique_id`` to orders, dropping orders with no matching customer."""
    return tables["orders"].join(
        tables["customers"].select("customer_id", "customer_unique_id"), "customer_id"
    )


def _get_sales_column_mapping(df: DataFrame, dimension: str) -> dict[str, str]:
    """Map a dimension's attributes, and its surrogate key if present in ``df``, to sales column names."""
    return {
        name: name for name in df.columns if name == FACT_KEYS[dimension]
    } | _ATTRIBUTES[dimension]


def _select_attributes(tables: Tables, dimension: str) -> DataFrame:
    aliases = _get_sales_column_mapping(tables[dimension], dimension)
    return tables[dimension].selectExpr(
        *(f"{column} AS {alias}" for column, alias in aliases.items())
    )


def _customers_with_address(tables: Tables) -> DataFrame:
    return with_address(tables["customers"], "customer", tables["dim_geography"])


def _select_buyer_attributes(customers: DataFrame) -> DataFrame:
    """Select the sales attributes for each ``customer_id``. All are null (unmatched) if ``customer_unique_id`` is null."""
    aliases = _get_sales_column_mapping(customers, "dim_customer")
    exprs = (
        f"if(customer_unique_id IS NULL, NULL, {column}) AS {alias}"
        for column, alias in aliases.items()
    )
    return customers.selectExpr("customer_id", *exprs)


def _enrich_orders(tables: Tables, match: CustomerMatch) -> DataFrame:
    """Resolve the customer and date at order grain, before the join to the much larger items table.

    The date key needs no join: it is derived from the date, and the date dimension contains every
    purchase date.
    """
    if CustomerMatch(match) is CustomerMatch.ADDRESS:
        buyers = _select_buyer_attributes(
            with_dimension_key(
                _customers_with_address(tables), tables["dim_customer"], "customer_key"
            )
        )
    else:
        customer_ids = tables["customers"].select("customer_id", "customer_unique_id")
        buyers = lookup_dimension(
            customer_ids,
            _select_attributes(tables, "dim_customer"),
            "customer_unique_id",
        )
    return (
        tables["orders"]
        .withColumn("date_key", date_key("order_purchase_timestamp"))
        .join(buyers, "customer_id")
    )


def keyed_orders(
    tables: Tables, match: CustomerMatch = CustomerMatch.ADDRESS
) -> DataFrame:
    """Return ``order_id``, ``order_status``, ``customer_key`` and ``date_key`` for orders with a customer."""
    return _enrich_orders(tables, match).select(
        "order_id", "order_status", "customer_key", "date_key"
    )


def _enrich_items(
    items: DataFrame,
    orders: DataFrame,
    dimensions: Tables,
    item_dimensions: Collection[str] = ITEM_DIMENSIONS,
) -> DataFrame:
    """Join items to their orders and ``item_dimensions``. Other business keys are resolved before any shuffle."""
    df = items.withColumnRenamed("freight_value", "freight")
    for dimension, business_key in ITEM_DIMENSIONS.items():
        if dimension not in item_dimensions:
            df = repeat_per_match(df, dimensions[dimension], business_key)
    df = join_skew_aware(df, orders, "order_id")
    for dimension in item_dimensions:
        df = lookup_dimension(
            df, _select_attributes(dimensions, dimension), ITEM_DIMENSIONS[dimension]
        )
    return df


def fact_rows(items: DataFrame, orders: DataFrame, dimensions: Tables) -> DataFrame:
    """Build sales fact rows from ``items`` and the output of ``keyed_orders``.

    Business keys are replaced with shorter surrogate keys before the join to orders, so each shuffle is narrower
    than the previous one. This also clusters the output by order, which reduces the fact table's size on disk.
    """
    df = items.withColumnRenamed("freight_value", "freight")
    for dimension, business_key in ITEM_DIMENSIONS.items():
        df = lookup_dimension(
            df,
            dimensions[dimension].select(business_key, FACT_KEYS[dimension]),
            business_key,
        )
    return join_skew_aware(df, orders, "order_id").select(*FACT_COLUMNS)


def prefilter_dimensions(items: DataFrame, dimensions: Tables) -> Tables:
    """Filter products and sellers to those referenced by ``items``. The result may include false positives."""
    return {
        name: may_match(dimensions[name], items, business_key)
        for name, business_key in ITEM_DIMENSIONS.items()
    }


def batch_fact_rows(
    items: DataFrame, orders: DataFrame, dimensions: Tables
) -> DataFrame:
    """Return ``fact_rows`` for a batch of items, prefiltering orders and dimensions to reduce shuffle size."""
    return fact_rows(
        items,
        may_match(orders, items, "order_id"),
        prefilter_dimensions(items, dimensions),
    )


def sales_fact(
    tables: Tables,
    match: CustomerMatch = CustomerMatch.ADDRESS,
    attributes: bool = False,
) -> DataFrame:
    """Build the eight-column sales fact from the sources and the dimensions derived from them.

    Items without an order or customer are dropped. An unknown product, seller, person or date yields
    a null key. Rows are not deduplicated: duplicate items produce identical rows.

    Args:
        attributes: Append the attributes of the matched dimension rows to the eight columns. They are
            selected during the key lookups, which avoids joining the dimensions a second time.
    """
    if not attributes:
        return fact_rows(tables["order_items"], keyed_orders(tables, match), tables)
    enriched_items = _enrich_items(
        tables["order_items"], _enrich_orders(tables, match), tables
    )
    sales = lookup_dimension(
        enriched_items, _select_attributes(tables, "dim_date"), "date_key"
    )
    return sales.select(
        *FACT_COLUMNS,
        *(alias for aliases in _ATTRIBUTES.values() for alias in aliases.values()),
    )


def join_dimension_attributes(
    star: Tables, dimensions: Iterable[str] = FACT_KEYS
) -> DataFrame:
    """Left join ``fact_sales`` to the given dimensions and append their attributes."""
    df = fact = star["fact_sales"]
    dimensions = list(dimensions)
    for dimension in sorted(dimensions, key=_JOIN_ORDER.index):
        df = df.join(_select_attributes(star, dimension), FACT_KEYS[dimension], "left")
    return df.select(
        *fact.columns,
        *(
            alias
            for dimension in dimensions
            for alias in _ATTRIBUTES[dimension].values()
        ),
    )


def get_sales_from_star(
    star: Tables, dimensions: Iterable[str] = FACT_KEYS
) -> DataFrame:
    """Return denormalized sales from a star schema. Pass only the dimensions you need to skip the other joins."""
    return join_dimension_attributes(star, dimensions).drop(*FACT_KEYS.values())


def get_sales_from_sources(
    tables: Tables, item_dimensions: Collection[str] = ITEM_DIMENSIONS
) -> DataFrame:
    """Return the same sales as a star schema built with ``CustomerMatch.ADDRESS``, without using surrogate keys.

    Intended for ad hoc queries on the sources. An order's source customer row already has the attributes of
    its dimension row, so the customer and date dimensions are not built. Omitting one of the
    ``item_dimensions`` returns the same rows without its attributes, at a lower cost.
    """
    dated_orders = tables["orders"].withColumn(
        "purchase_date", F.to_date("order_purchase_timestamp")
    )
    orders = dated_orders.join(
        _select_buyer_attributes(_customers_with_address(tables)), "customer_id"
    )
    sales = _enrich_items(tables["order_items"], orders, tables, item_dimensions)
    return sales.selectExpr(
        *(name for name in SALE_SCHEMA.names if name in sales.columns)
    )


def get_latest_orders(orders: DataFrame) -> DataFrame:
    """Return the latest purchase timestamp and its status per non-null order ID, breaking ties by greatest status."""
    order_by = ["order_purchase_timestamp", "order_status"]
    return max_row_per_key(
        orders.select("order_id", *order_by).dropna(subset="order_id"),
        ["order_id"],
        order_by,
    )


def order_fact(tables: Tables) -> DataFrame:
    """Build an order-grain fact table with item totals, keyed to the shared date dimension."""
    latest_orders = get_latest_orders(tables["orders"]).select(
        "order_id",
        "order_status",
        F.to_date("order_purchase_timestamp").alias("purchase_date"),
        date_key("order_purchase_timestamp").alias("date_key"),
    )
    items = tables["order_items"]
    by_product = ["order_id", "product_id"]
    by_seller = ["order_id", "seller_id"]
    subtotals = items.groupingSets(
        [by_product, by_seller], "order_id", "product_id", "seller_id"
    ).agg(
        (F.grouping("product_id") == 0).alias("by_product"),
        F.count("*").alias("items"),
        F.sum(to_cents("price")).alias("price"),
        F.sum(to_cents("freight_value")).alias("freight"),
    )
    totals = subtotals.groupBy("order_id").agg(
        F.expr("sum(items) FILTER (WHERE by_product) AS item_count"),
        F.count("product_id").alias("product_count"),
        F.count("seller_id").alias("seller_count"),
        from_cents(F.expr("sum(price) FILTER (WHERE by_product)")).alias("revenue"),
        from_cents(F.expr("sum(freight) FILTER (WHERE by_product)")).alias("freight"),
    )
    return latest_orders.join(totals, "order_id", "left").fillna(0, totals.columns[1:])
