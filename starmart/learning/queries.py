"""Training and applying the models on an export folder, each in a new folder below ``spark.checkpoint.dir``."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from starmart.learning.cancellations import train_cancellation_model
from starmart.learning.categories import propose_categories
from starmart.learning.demand import aggregate_daily_demand, forecast_demand
from starmart.learning.freight import train_freight_model
from starmart.learning.recommendations import recommend_products
from starmart.learning.segments import segment_buyers
from starmart.plans.facts import get_sales_from_sources
from starmart.plans.retail import read_sales, with_dimension_members
from starmart.reports.customers import compute_rfm_measures
from starmart.sources.exports import read_sources
from starmart.storage.scratch import new_scratch_path


def freight_estimate_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model to predict an item's freight cost from its category, price and shipping distance."""
    tables = with_dimension_members(read_sources(spark, data_dir))
    return train_freight_model(
        get_sales_from_sources(tables),
        tables["dim_geography"],
        new_scratch_path(spark, "freight"),
    )


def cancellation_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model to predict the cancellation risk of new orders."""
    tables = with_dimension_members(read_sources(spark, data_dir))
    return train_cancellation_model(
        get_sales_from_sources(tables),
        tables["dim_geography"],
        new_scratch_path(spark, "cancellations"),
    )


def product_category_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a category for every product, so that fewer sales are categorized as ``N/A``."""
    products, items = read_sources(spark, data_dir, "products", "order_items").values()
    return propose_categories(products, items, new_scratch_path(spark, "categories"))


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster buyers into five segments by recency, frequency and monetary value (RFM)."""
    return segment_buyers(
        compute_rfm_measures(read_sales(spark, data_dir)),
        new_scratch_path(spark, "segments"),
    )


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five new products to each buyer based on purchase history."""
    return recommend_products(
        read_sales(spark, data_dir, "dim_product"),
        new_scratch_path(spark, "recommendations"),
    )


def demand_forecast(
    spark: SparkSession, data_dir: str, start: date = date(2024, 12, 4)
) -> DataFrame:
    """Forecast daily orders per customer state four weeks ahead."""
    demand = aggregate_daily_demand(
        **read_sources(spark, data_dir, "orders", "customers")
    )
    return forecast_demand(demand, new_scratch_path(spark, "demand"), start)
