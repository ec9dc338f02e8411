"""One query per build step over an export directory: filters, joins, aggregations, conversions and writes."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, TimestampNTZType

from starmart.functions import text
from starmart.functions.parsing import parse_field
from starmart.operators.dimensions import build_attribute_dimension
from starmart.operators.joins import anti_join, union_all
from starmart.plans.facts import join_orders_to_customers
from starmart.plans.job import write_star_unchecked
from starmart.plans.queries import dim_date, dim_geography
from starmart.plans.retail import DIMENSIONS, ORDER_STATUSES, retail_model
from starmart.profiling.measures import measure_profile, summary_by_statistic
from starmart.quality.rules import AcceptedValues, NonNegative, NotNull
from starmart.sources.csv_text import parse_csv
from starmart.sources.exports import read_feed, read_source, read_sources
from starmart.storage.scratch import new_scratch_path
from starmart.storage.sinks import write_json

_AMOUNT_COLUMNS = ("price", "freight_value")
_PURCHASE_TIMESTAMP_COLUMN = "order_purchase_timestamp"
_LABEL_COLUMN = "product_category_name_english"


def _items(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_source(spark, data_dir, "order_items")


def _orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_source(spark, data_dir, "orders")


def _select_purchase_date_part(
    spark: SparkSession, data_dir: str, date_part: Column
) -> DataFrame:
    return _orders(spark, data_dir).select(
        "order_id", _PURCHASE_TIMESTAMP_COLUMN, date_part
    )


def _select_category_label(
    spark: SparkSession, data_dir: str, label: Column
) -> DataFrame:
    return products_with_translations(spark, data_dir).select(
        "product_id", _LABEL_COLUMN, label.alias("label")
    )


def item_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each item's order ID and measures, using the fact table's column names."""
    return _items(spark, data_dir).select(
        "order_id", "price", F.col("freight_value").alias("freight")
    )


def keyed_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a surrogate key to each distinct order line."""
    return build_attribute_dimension(
        _items(spark, data_dir).select("order_id", "order_item_id"), "line_key"
    )


def complete_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders with no null values."""
    return _orders(spark, data_dir).dropna()


def items_without_product_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return items with a null product ID."""
    return _items(spark, data_dir).filter(NotNull("order_items", "product_id").broken())


def orders_with_unaccepted_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders whose status is non-null and not an accepted value."""
    return _orders(spark, data_dir).filter(
        AcceptedValues("orders", "order_status", ORDER_STATUSES).broken()
    )


def items_with_negative_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return items with a negative price."""
    return _items(spark, data_dir).filter(NonNegative("order_items", "price").broken())


def items_with_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join items to orders, producing one row per matching order row."""
    return _items(spark, data_dir).join(_orders(spark, data_dir), "order_id")


def sellers_with_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join sellers to the geography dimension on zip prefix."""
    join_condition = F.col("seller_zip_code_prefix") == F.col("zip_prefix")
    return read_source(spark, data_dir, "sellers").join(
        dim_geography(spark, data_dir), join_condition, "left"
    )


def products_with_translations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join products to all translations of their category."""
    products, translation = read_sources(
        spark, data_dir, "products", "translation"
    ).values()
    return products.join(translation, "product_category_name", "left")


def orders_with_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join orders to the date dimension on purchase date."""
    return _orders(spark, data_dir).join(
        dim_date(spark, data_dir),
        F.to_date(_PURCHASE_TIMESTAMP_COLUMN) == F.col("date"),
        "left",
    )


def items_of_unknown_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return items whose product ID is null or has no matching product."""
    return anti_join(
        _items(spark, data_dir), read_source(spark, data_dir, "products"), "product_id"
    )


def mean_amounts_by_seller(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average price and freight per seller, ignoring nulls in each column independently."""
    return (
        _items(spark, data_dir)
        .groupBy("seller_id")
        .agg(*(F.avg(name).alias(name) for name in _AMOUNT_COLUMNS))
    )


def distinct_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the geolocation rows."""
    return read_source(spark, data_dir, "geolocation").distinct()


def item_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all items, items with a null price and items with a negative price."""
    return _items(spark, data_dir).agg(
        F.count("*").alias("all_rows"),
        F.count_if(F.isnull("price")).alias("unpriced_rows"),
        F.count_if(F.col("price") < 0).alias("negative_rows"),
    )


def distinct_item_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct order, product and seller IDs in the items, treating null as one value."""
    id_columns = ("order_id", "product_id", "seller_id")
    return _items(spark, data_dir).agg(
        *(F.count_distinct(F.struct(name)).alias(f"{name}s") for name in id_columns)
    )


def amount_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize item price and freight, with one row per statistic."""
    return summary_by_statistic(_items(spark, data_dir), _AMOUNT_COLUMNS)


def purchase_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's purchase date."""
    return _select_purchase_date_part(
        spark, data_dir, F.to_date(_PURCHASE_TIMESTAMP_COLUMN).alias("date")
    )


def purchase_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's purchase year."""
    return _select_purchase_date_part(
        spark, data_dir, F.year(_PURCHASE_TIMESTAMP_COLUMN).alias("year")
    )


def purchase_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's purchase month, from 1 to 12."""
    return _select_purchase_date_part(
        spark, data_dir, F.month(_PURCHASE_TIMESTAMP_COLUMN).alias("month")
    )


def purchase_days_of_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's purchase day of the month."""
    return _select_purchase_date_part(
        spark, data_dir, F.dayofmonth(_PURCHASE_TIMESTAMP_COLUMN).alias("day")
    )


def purchase_quarters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's purchase quarter, from 1 to 4."""
    return _select_purchase_date_part(
        spark, data_dir, F.quarter(_PURCHASE_TIMESTAMP_COLUMN).alias("quarter")
    )


def purchase_weekdays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's purchase weekday, from ``Mon`` to ``Sun``."""
    return _select_purchase_date_part(
        spark, data_dir, F.dayname(_PURCHASE_TIMESTAMP_COLUMN).alias("weekday")
    )


def parsed_purchase_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw and parsed purchase timestamp of each record in the order files."""
    files = read_feed(spark, data_dir, "csv_files").filter(
        F.col("source_name") == "orders"
    )
    raw_df = parse_csv(
        files, StructType().add(_PURCHASE_TIMESTAMP_COLUMN, "string"), keep=["file_id"]
    ).toDF("file_id", "written")
    return raw_df.withColumn(
        "parsed", parse_field(F.col("written"), TimestampNTZType())
    )


def spaced_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's English category with underscores replaced by spaces."""
    return _select_category_label(
        spark, data_dir, text.underscores_to_spaces(_LABEL_COLUMN)
    )


def title_case_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's English category in title case."""
    return _select_category_label(spark, data_dir, text.title_case(_LABEL_COLUMN))


def defaulted_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's English category, or ``N/A`` if it is null or empty."""
    return _select_category_label(spark, data_dir, text.default_if_empty(_LABEL_COLUMN))


def readable_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's English category as formatted in the product dimension."""
    return _select_category_label(spark, data_dir, text.humanize_label(_LABEL_COLUMN))


def items_with_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact table's input: items joined to orders and customers, before surrogate key lookups."""
    tables = read_sources(spark, data_dir, "order_items", "orders", "customers")
    orders = join_orders_to_customers(tables).select(
        *tables["orders"].columns, "customer_unique_id"
    )
    return tables["order_items"].join(orders, "order_id")


def dimension_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all five dimensions and count the rows and distinct keys of each."""
    dimension_tables = retail_model().build_dimensions(read_sources(spark, data_dir))
    return union_all(
        dimension_tables[dimension.name].select(
            F.lit(dimension.name).alias("table_name"),
            F.count("*").alias("row_count"),
            F.count_distinct(dimension.key).alias("key_count"),
        )
        for dimension in DIMENSIONS
    )


def stored_table_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the six tables as Parquet without data quality checks, and count the rows written to each."""
    written = write_star_unchecked(
        retail_model(), read_sources(spark, data_dir), new_scratch_path(spark, "star")
    )
    return union_all(
        df.select(F.lit(name).alias("table_name"), F.count("*").alias("row_count"))
        for name, df in written.items()
    )


def stored_amount_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the profile of item price and freight as JSON, and return the stored result."""
    return write_json(
        measure_profile(_items(spark, data_dir), _AMOUNT_COLUMNS),
        new_scratch_path(spark, "profile"),
    )
