"""Profiling queries for the source tables in an export directory and the sales derived from them."""

from pyspark.sql import DataFrame, SparkSession

from starmart.operators.joins import repeat_per_match, union_all
from starmart.plans.dimensions import customer_dimension
from starmart.plans.facts import MEASURES, get_sales_from_sources
from starmart.plans.retail import read_sales, with_dimension_members
from starmart.profiling import buyers, columns, dependencies, drift, feeds, measures
from starmart.sources.exports import read_exports, read_feed, read_source, read_sources
from starmart.storage.scratch import materialize, new_scratch_path
from starmart.storage.sinks import write_json, write_table

JOIN_KEYS = {
    "raw_order_items": ["seller_id", "product_id"],
    "raw_customers": ["customer_zip_code_prefix"],
    "raw_geolocation": ["geolocation_zip_code_prefix"],
}


def profile_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile sales price and freight, joining customers on ``customer_unique_id`` only, and write the result as JSON."""
    tables = with_dimension_members(read_sources(spark, data_dir))
    fact = repeat_per_match(
        get_sales_from_sources(tables, item_dimensions=()),
        customer_dimension(tables),
        "customer_unique_id",
    )
    return write_json(
        measures.measure_profile(fact, MEASURES), new_scratch_path(spark, "profile")
    )


def profile_source_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the seven sources for completeness, cardinality and range."""
    return columns.profile_columns(read_exports(spark, data_dir))


def profile_column_dependencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile functional dependencies between source columns to find candidate keys and hierarchies."""
    return dependencies.profile_functional_dependencies(read_exports(spark, data_dir))


def profile_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save a profile of price and freight per purchase month, and flag the months whose mean has drifted."""
    history = drift.ProfileHistory(spark, new_scratch_path(spark, "profile_history"))
    history.save(read_sales(spark, data_dir), "purchase_date", MEASURES)
    return history.drift()


def category_mix_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure quarter-over-quarter drift in the distribution of sales by category."""
    return drift.quarterly_mix_drift(
        read_sales(spark, data_dir, "dim_product"), "purchase_date", "category"
    )


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales whose price is more than three standard deviations from their category mean."""
    sales = read_sales(spark, data_dir, "dim_product").filter(
        "category IS NOT NULL AND price IS NOT NULL"
    )
    prices = materialize(sales.select("order_id", "product_id", "category", "price"))
    return measures.find_z_score_outliers(prices, "price", by="category")


def daily_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect missing loads and spikes by comparing each day's order count with the preceding four weeks."""
    return drift.detect_order_volume_anomalies(read_source(spark, data_dir, "orders"))


def profile_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate six percentiles of price and freight per category."""
    return measures.approximate_percentiles(
        read_sales(spark, data_dir, "dim_product"), MEASURES, by=["category"]
    )


def distinct_buyers_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a buyer sketch per month and state, then merge them to estimate distinct buyers at each aggregation level."""
    sketches = buyers.buyer_sketches(
        **read_sources(spark, data_dir, "orders", "customers")
    )
    return buyers.roll_up_buyers(
        write_table(sketches, new_scratch_path(spark, "buyer_sketches"))
    )


def heavy_join_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the sellers, products and zip prefixes that account for at least 1% of a source's rows."""
    heavy_hitters = columns.find_heavy_hitters(
        read_exports(spark, data_dir, *JOIN_KEYS), JOIN_KEYS
    )
    return heavy_hitters.withColumnRenamed("value_rows", "estimated_rows")


def feed_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly export lag and duplicate deliveries for the two change feeds."""
    return union_all(
        feeds.profile_export_lag(read_feed(spark, data_dir, name)).selectExpr(
            f"'{name}' AS feed", "*"
        )
        for name in ("order_updates", "product_updates")
    )
