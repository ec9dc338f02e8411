"""Report entry points that read directly from an export directory."""

from pyspark.sql import DataFrame, SparkSession

from starmart.plans.facts import get_sales_from_sources
from starmart.plans.queries import dim_date, dim_geography
from starmart.plans.retail import read_sales, with_dimension_members
from starmart.reports import customers, periods, products, regions, sellers
from starmart.sources.exports import read_source, read_sources


def sales_by_quarter_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report items, revenue and freight of delivered orders by year, quarter and product category."""
    return periods.summarize_by_quarter_and_category(
        read_sales(spark, data_dir, "dim_product")
    )


def sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a sales cube with all subtotals over year, category and customer state."""
    return periods.cube(read_sales(spark, data_dir, "dim_product"))


def sales_growth_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each category's monthly revenue month over month and year over year."""
    return periods.compute_monthly_growth(read_sales(spark, data_dir, "dim_product"))


def sales_rolling_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report revenue and active buyers per state over a rolling 28-day window."""
    return periods.compute_rolling_metrics_by_state(read_sales(spark, data_dir))


def sales_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report delivered orders and revenue by year and weekday."""
    return periods.summarize_by_weekday(
        read_sales(spark, data_dir), dim_date(spark, data_dir)
    )


def revenue_by_status_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot monthly order value by order status."""
    return periods.pivot_monthly_revenue_by_status(read_sales(spark, data_dir))


def top_products_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the top ten products by revenue per year and category."""
    return products.rank_top_products(read_sales(spark, data_dir, "dim_product"))


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by revenue and assign ABC classes."""
    return products.classify_products_abc(read_sales(spark, data_dir, "dim_product"))


def sales_by_photo_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sales and unsold products by category and photo count."""
    tables = with_dimension_members(read_sources(spark, data_dir))
    return products.summarize_by_photo_count(
        get_sales_from_sources(tables, ["dim_product"]), tables["dim_product"]
    )


def product_pair_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products that are bought together, with confidence and lift."""
    return products.compute_pair_affinity(read_source(spark, data_dir, "order_items"))


def copurchase_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group products into families connected by repeated co-purchases."""
    return products.find_product_families(read_source(spark, data_dir, "order_items"))


def seller_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sales volume, distinct buyers, median price and cancellation rate per seller."""
    return sellers.build_scorecard(read_sales(spark, data_dir, "dim_seller"))


def state_trade_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report trade flows from seller states to customer states."""
    return regions.summarize_trade_flows(read_sales(spark, data_dir, "dim_seller"))


def freight_by_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report freight charges by seller-to-customer distance band."""
    tables = with_dimension_members(read_sources(spark, data_dir))
    return regions.summarize_freight_by_distance_band(
        get_sales_from_sources(tables, ["dim_seller"]), tables["dim_geography"]
    )


def sales_geo_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate demand onto a half-degree grid for maps."""
    tables = with_dimension_members(read_sources(spark, data_dir))
    return regions.build_demand_grid(
        get_sales_from_sources(tables, ["dim_product"]), tables["dim_geography"]
    )


def nearest_seller_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest seller and the number of sellers within 100 km for each customer zip prefix."""
    tables = read_sources(spark, data_dir, "customers", "sellers")
    return regions.compute_seller_coverage(
        **tables, dim_geography=dim_geography(spark, data_dir)
    )


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly buyer retention by first-purchase cohort."""
    return customers.compute_cohort_retention(read_sales(spark, data_dir))


def customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every buyer on recency, frequency and monetary value (RFM)."""
    return customers.compute_rfm_scores(read_sales(spark, data_dir))
