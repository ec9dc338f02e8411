"""Data quality checks for the source tables in an export directory and the star schema built from them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from starmart.plans.dimensions import customer_dimension
from starmart.plans.facts import FACT_COLUMNS, CustomerMatch, get_sales_from_sources
from starmart.plans.lifecycle import count_status_transitions
from starmart.plans.model import Model
from starmart.plans.retail import (
    ORDER_STATUSES,
    retail_model,
    sales_of,
    with_dimension_members,
)
from starmart.quality import diagnostics, places
from starmart.quality.gate import quality_report
from starmart.quality.identity import merge_identities
from starmart.quality.reconciliation import reconcile_orders
from starmart.quality.rules import (
    AcceptedValues,
    ForeignKey,
    InRange,
    NonNegative,
    NotNull,
    Unique,
)
from starmart.quality.survivorship import deduplicate_sources
from starmart.reports.measures import purchase_month
from starmart.sources.exports import (
    export_name,
    read_exports,
    read_feed,
    read_source,
    read_sources,
)
from starmart.sources.schemas import BUSINESS_KEYS
from starmart.storage.scratch import Scratch, materialize

SOURCE_KEYS = {
    export_name(source): key_cols for source, key_cols in BUSINESS_KEYS.items()
}
SOURCE_FOREIGN_KEYS = (
    ForeignKey("raw_order_items", "order_id", "raw_orders"),
    ForeignKey("raw_order_items", "product_id", "raw_products"),
    ForeignKey("raw_order_items", "seller_id", "raw_sellers"),
    ForeignKey("raw_orders", "customer_id", "raw_customers"),
    ForeignKey("raw_products", "product_category_name", "raw_translation"),
    ForeignKey(
        "raw_customers",
        "customer_zip_code_prefix",
        "raw_geolocation",
        "geolocation_zip_code_prefix",
    ),
    ForeignKey(
        "raw_sellers",
        "seller_zip_code_prefix",
        "raw_geolocation",
        "geolocation_zip_code_prefix",
    ),
)
AMOUNT_RANGES = (
    NonNegative("raw_order_items", "price"),
    NonNegative("raw_order_items", "freight_value"),
)
SOURCE_RANGES = (
    *AMOUNT_RANGES,
    NonNegative("raw_products", "product_photos_qty"),
    InRange("raw_geolocation", "geolocation_lat", -90, 90),
    InRange("raw_geolocation", "geolocation_lng", -180, 180),
)
SALE_RULES = {
    "unknown_product": NotNull("sales", "product_id"),
    "unknown_seller": NotNull("sales", "seller_id"),
    "unknown_buyer": NotNull("sales", "customer_unique_id"),
    "bad_status": AcceptedValues("sales", "order_status", ORDER_STATUSES),
    "negative_price": NonNegative("sales", "price"),
    "negative_freight": NonNegative("sales", "freight"),
}


def _gate_report(spark: SparkSession, data_dir: str, model: Model) -> DataFrame:
    sources = read_sources(spark, data_dir)
    dimensions = model.build_dimensions(sources, Scratch(spark).keep_all)
    checked_cols = dict.fromkeys(
        rule.column for rule in model.rules if rule.column in FACT_COLUMNS
    )
    fact_df = materialize(
        model.build_facts(sources, dimensions)["fact_sales"].select(*checked_cols)
    )
    return quality_report(
        {**sources, **dimensions, "fact_sales": fact_df}, model.gate_rules
    )


def quality_gate(
    spark: SparkSession,
    data_dir: str,
    accepted_statuses: Sequence[str] = ORDER_STATUSES,
) -> DataFrame:
    """Evaluate the 13 standard rules on the star schema that matches customers by person ID only."""
    return _gate_report(
        spark, data_dir, retail_model(accepted_statuses, CustomerMatch.PERSON)
    )


def quality_gate_strict(
    spark: SparkSession,
    data_dir: str,
    accepted_statuses: Sequence[str] = ORDER_STATUSES,
) -> DataFrame:
    """Evaluate all 18 rules: the standard set plus checks on all fact foreign keys, freight and row count."""
    return _gate_report(spark, data_dir, retail_model(accepted_statuses, strict=True))


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every source key column for nulls."""
    rules = [
        NotNull(table, column)
        for table, key_cols in SOURCE_KEYS.items()
        for column in key_cols
    ]
    return quality_report(read_exports(spark, data_dir, *SOURCE_KEYS), rules)


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each source's business key is unique."""
    rules = [
        Unique(table, ",".join(key_cols)) for table, key_cols in SOURCE_KEYS.items()
    ]
    return quality_report(read_exports(spark, data_dir, *SOURCE_KEYS), rules)


def check_non_negative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check order items for negative price or freight values."""
    return quality_report(
        read_exports(spark, data_dir, "raw_order_items"), AMOUNT_RANGES
    )


def check_source_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each source for null or duplicate business keys, which cause joins to drop rows or fan out."""
    return diagnostics.profile_key_health(
        read_exports(spark, data_dir, *SOURCE_KEYS), SOURCE_KEYS
    )


def duplicate_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate single-column business keys and the columns that differ between their rows."""
    id_cols = {
        table: key_cols[0]
        for table, key_cols in SOURCE_KEYS.items()
        if len(key_cols) == 1
    }
    return diagnostics.repeated_keys(read_exports(spark, data_dir, *id_cols), id_cols)


def check_foreign_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphan values for every foreign key between the source tables."""
    return diagnostics.find_orphan_values(
        read_exports(spark, data_dir), SOURCE_FOREIGN_KEYS
    )


def check_accepted_values(
    spark: SparkSession,
    data_dir: str,
    accepted_statuses: Sequence[str] = ORDER_STATUSES,
) -> DataFrame:
    """List invalid order statuses with their counts and when they were first and last seen."""
    rule = AcceptedValues("raw_orders", "order_status", accepted_statuses)
    orders_df = read_source(spark, data_dir, "orders")
    invalid_statuses_df = diagnostics.find_violating_values(
        orders_df, rule, "order_id", "order_purchase_timestamp"
    )
    return invalid_statuses_df.withColumnRenamed("identifiers", "order_count")


def check_value_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check amounts, photo counts and coordinates against their valid ranges."""
    tables = read_exports(spark, data_dir, *{rule.table for rule in SOURCE_RANGES})
    return diagnostics.count_range_violations(tables, SOURCE_RANGES)


def fact_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the fact table with the source items per order to find dropped or double-counted sales."""
    tables = with_dimension_members(read_sources(spark, data_dir))
    sales_df = get_sales_from_sources(tables, item_dimensions=())
    return reconcile_orders(
        tables["order_items"], tables["orders"], sales_df, customer_dimension(tables)
    )


def geo_outlier_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the outlier points that distort the mean positions in the geography dimension."""
    return places.find_outlier_points(read_source(spark, data_dir, "geolocation"))


def dim_geography_robust(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the geometric median of each zip prefix's points."""
    return places.compute_median_positions(read_source(spark, data_dir, "geolocation"))


def place_name_conformance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve spelling variants to one canonical city name and state per zip prefix."""
    return places.conform_place_names(read_source(spark, data_dir, "geolocation"))


def customer_identity_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge person IDs transitively linked by shared customer IDs, so that each buyer is counted once."""
    return merge_identities(read_source(spark, data_dir, "customers"))


def quality_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sales that violate each rule per purchase month, to show when an issue started."""
    return diagnostics.count_violations_by_group(
        sales_of(read_sources(spark, data_dir)), SALE_RULES, purchase_month()
    )


def check_address_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the customer and seller addresses whose state does not match their zip prefix."""
    return places.count_state_mismatches(
        **read_sources(spark, data_dir, "customers", "sellers", "geolocation")
    )


def check_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count order status transitions in the change feed and flag backward transitions."""
    return count_status_transitions(read_feed(spark, data_dir, "order_updates"))


def sales_deduplicated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build sales from sources deduplicated by business key, so that no item is counted twice."""
    return sales_of(deduplicate_sources(read_sources(spark, data_dir), BUSINESS_KEYS))
