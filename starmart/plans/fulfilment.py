"""A second model over the same sources, which also serves as an example of a custom model.

It tracks orders rather than sales: an order fact and a parcel fact (one row per order and seller)
share the date and status dimensions.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.dates import date_key
from starmart.functions.money import money_sum
from starmart.operators.dimensions import build_attribute_dimension
from starmart.operators.joins import lookup_dimension
from starmart.plans.dimensions import purchase_date_dimension
from starmart.plans.facts import get_latest_orders, order_fact
from starmart.plans.lifecycle import OPEN_STATUSES
from starmart.plans.model import Dimension, Fact, Model
from starmart.quality.rules import ForeignKey, NonNegative, NotNull, Unique
from starmart.sources.schemas import SOURCE_SCHEMAS
from starmart.table_sets import Tables


def status_dimension(tables: Tables) -> DataFrame:
    """Build the status dimension: one row per distinct order status, with an ``is_open`` flag."""
    statuses = tables["orders"].select(
        "order_status", F.col("order_status").isin(*OPEN_STATUSES).alias("is_open")
    )
    return build_attribute_dimension(statuses.dropna(), "status_key")


def shipper_dimension(tables: Tables) -> DataFrame:
    """Build the shipper dimension: one row per seller, even if it has multiple addresses."""
    return build_attribute_dimension(
        tables["sellers"].select("seller_id").dropna(), "shipper_key"
    )


def keyed_order_fact(tables: Tables) -> DataFrame:
    """Build the order fact: one row per order, with dimension keys and item totals."""
    orders = lookup_dimension(order_fact(tables), tables["dim_status"], "order_status")
    return orders.select(
        "order_id", "date_key", "status_key", "item_count", "revenue", "freight"
    )


def parcel_fact(tables: Tables) -> DataFrame:
    """Build the parcel fact: one row per order and seller, with unit count and total freight."""
    grouped_items = tables["order_items"].groupBy("order_id", "seller_id")
    parcels = grouped_items.agg(
        F.count("*").alias("units"), money_sum("freight_value").alias("freight")
    )
    orders = lookup_dimension(
        get_latest_orders(tables["orders"]), tables["dim_status"], "order_status"
    )
    keyed_parcels = lookup_dimension(
        parcels.join(orders, "order_id"), tables["dim_shipper"], "seller_id"
    )
    purchase_date_key = date_key("order_purchase_timestamp").alias("date_key")
    return keyed_parcels.select(
        "order_id", purchase_date_key, "status_key", "shipper_key", "units", "freight"
    )


def fulfilment_model() -> Model:
    """Define the fulfilment star schema: three sources, three dimensions and two facts."""
    order_rules = {
        "undated": NotNull("fact_orders", "date_key"),
        "no_status": NotNull("fact_orders", "status_key"),
        "negative_revenue": NonNegative("fact_orders", "revenue"),
    }
    parcel_rules = {
        "unknown_shipper": NotNull("fact_parcels", "shipper_key"),
        "negative_freight": NonNegative("fact_parcels", "freight"),
    }
    return Model(
        sources={
            name: SOURCE_SCHEMAS[name] for name in ("orders", "order_items", "sellers")
        },
        dimensions=[
            Dimension("dim_date", "date_key", purchase_date_dimension),
            Dimension("dim_status", "status_key", status_dimension),
            Dimension("dim_shipper", "shipper_key", shipper_dimension),
        ],
        facts=[
            Fact(
                "fact_orders",
                keyed_order_fact,
                ["item_count", "revenue", "freight"],
                reject=order_rules,
            ),
            Fact(
                "fact_parcels", parcel_fact, ["units", "freight"], reject=parcel_rules
            ),
        ],
        rules=[
            Unique("fact_orders", "order_id"),
            ForeignKey("fact_orders", "date_key", "dim_date"),
            ForeignKey("fact_orders", "status_key", "dim_status"),
            ForeignKey("fact_parcels", "shipper_key", "dim_shipper"),
            order_rules["negative_revenue"],
            parcel_rules["negative_freight"],
        ],
    )
