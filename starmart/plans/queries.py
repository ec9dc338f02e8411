"""Entry points that build and publish star schema tables from a source export directory.

Jobs write to a new directory under ``spark.checkpoint.dir`` and return rows read back from their output.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.joins import union_all
from starmart.plans import dimensions
from starmart.plans.facts import (
    SALE_SCHEMA,
    CustomerMatch,
    order_fact,
    sales_fact,
    get_sales_from_star,
)
from starmart.plans.fulfilment import fulfilment_model
from starmart.plans.job import Destination, StarRejectedError, run, write_star_unchecked
from starmart.plans.lifecycle import build_status_snapshots
from starmart.plans.portuguese import export_in_portuguese
from starmart.plans.retail import build_sales_star, retail_model
from starmart.plans.routes import add_route_dimension
from starmart.plans.sample import is_sampled, write_buyer_sample
from starmart.sources.exports import read_feed, read_source, read_sources
from starmart.sources.locations import SourceFormat, SourceLocation
from starmart.storage.scratch import materialize, new_scratch_path
from starmart.storage.sinks import export_json_lines, write_table
from starmart.table_sets import Tables

_log = logging.getLogger(__name__)


def dim_geography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the geography dimension: one row per zip prefix, with its mean coordinates."""
    return dimensions.geography_dimension(read_sources(spark, data_dir, "geolocation"))


def _read_with_geography(spark: SparkSession, data_dir: str, source: str) -> Tables:
    return read_sources(spark, data_dir, source) | {
        "dim_geography": materialize(dim_geography(spark, data_dir))
    }


def dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the customer dimension: one row per unique customer and address."""
    return dimensions.customer_dimension(
        _read_with_geography(spark, data_dir, "customers")
    )


def dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the product dimension with translated, readable category labels."""
    return dimensions.product_dimension(
        read_sources(spark, data_dir, "products", "translation")
    )


def dim_seller(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the seller dimension: one row per seller and address."""
    return dimensions.seller_dimension(_read_with_geography(spark, data_dir, "sellers"))


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the date dimension from order purchase dates."""
    return dimensions.purchase_date_dimension(read_sources(spark, data_dir, "orders"))


def _fact_with_attributes(
    spark: SparkSession, data_dir: str, match: CustomerMatch
) -> DataFrame:
    sources = read_sources(spark, data_dir)
    return sales_fact(
        sources | retail_model().build_dimensions(sources), match, attributes=True
    )


def fact_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sales fact with dimension attributes, matching each item to its order's address."""
    return _fact_with_attributes(spark, data_dir, CustomerMatch.ADDRESS)


def fact_sales_by_business_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sales fact with dimension attributes, matching each item to all of its customer's addresses."""
    return _fact_with_attributes(spark, data_dir, CustomerMatch.PERSON)


def fact_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a second fact at order grain that shares the date dimension."""
    fact = order_fact(read_sources(spark, data_dir, "orders", "order_items"))
    return write_table(fact, new_scratch_path(spark, "fact_orders"))


def export_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the customer dimension as JSON Lines for downstream systems."""
    customers = dim_customer(spark, data_dir).select(
        "customer_unique_id", "city", "state", "zip_prefix"
    )
    return export_json_lines(customers, new_scratch_path(spark, "customers_json"))


def star_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full job on the source archives and return the published sales, or no rows if the quality gate fails."""
    destination = Destination.below(new_scratch_path(spark, "star"))
    try:
        published = build_sales_star(
            spark,
            f"{data_dir}/source_archives.parquet",
            destination.output,
            destination.profile,
            source_format=SourceFormat.ARCHIVE_TABLE,
            match=CustomerMatch.PERSON,
        )
    except StarRejectedError as error:
        report_path = new_scratch_path(spark, "unreadable_archives")
        write_table(error.unreadable_archives, report_path)
        _log.error(
            "Nothing was published. %s. Archives that cannot be unpacked are listed in %s",
            error,
            report_path,
        )
        return spark.createDataFrame([], SALE_SCHEMA)
    return get_sales_from_star(published.star)


def star_build_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a valid star schema from dirty sources, and return all sales with a ``reason`` on quarantined rows."""
    destination = Destination.below(new_scratch_path(spark, "star"), quarantine=True)
    published = run(
        spark,
        retail_model(),
        SourceLocation(data_dir, SourceFormat.PARQUET),
        destination,
    )
    all_rows = published.star["fact_sales"].unionByName(
        published.quarantined["fact_sales"], allowMissingColumns=True
    )
    return get_sales_from_star({**published.star, "fact_sales": all_rows}).select(
        *SALE_SCHEMA.names, "reason"
    )


def star_build_custom_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the build job on the fulfilment model, and count each table's published and quarantined rows."""
    destination = Destination.below(
        new_scratch_path(spark, "fulfilment"), quarantine=True
    )
    published = run(
        spark,
        fulfilment_model(),
        SourceLocation(data_dir, SourceFormat.PARQUET),
        destination,
    )

    def count_rows(name: str, table: DataFrame) -> DataFrame:
        reasons = table.select(F.lit(None).cast("string").alias("reason"))
        if name in published.quarantined:
            reasons = reasons.union(published.quarantined[name].select("reason"))
        return reasons.select(
            F.lit(name).alias("table_name"),
            F.count_if(F.isnull("reason")).alias("published_rows"),
            F.count("reason").alias("quarantined_rows"),
        )

    return union_all(count_rows(name, table) for name, table in published.star.items())


def star_add_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the star schema, add a shipping route dimension, and count the stored fact rows per route."""
    output = new_scratch_path(spark, "star")
    write_star_unchecked(retail_model(), read_sources(spark, data_dir), output)
    updated_tables = add_route_dimension(spark, output)
    routes = updated_tables["dim_route"]
    route_counts = (
        updated_tables["fact_sales"]
        .groupBy("route_key")
        .agg(F.count("*").alias("fact_rows"))
    )
    return routes.join(route_counts, "route_key").select(*routes.columns, "fact_rows")


def star_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a referentially consistent star schema for a 10% sample of customers, and return its sales."""
    sources = read_sources(spark, data_dir)
    # Sampling depends only on customer_unique_id, so filter early to avoid building sales for other customers.
    sources["customers"] = sources["customers"].filter(is_sampled("customer_unique_id"))
    return get_sales_from_star(
        write_buyer_sample(
            retail_model().build(sources), new_scratch_path(spark, "sample")
        )
    )


def star_export_portuguese(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the star schema with Portuguese names, and return the exported fact with its dimensions' business keys."""
    model = retail_model(match=CustomerMatch.PERSON)
    star = write_star_unchecked(
        model, read_sources(spark, data_dir), new_scratch_path(spark, "star")
    )
    exported = export_in_portuguese(star, new_scratch_path(spark, "portuguese"))
    business_keys = [
        "id_negocio_produto",
        "id_negocio_cliente",
        "id_negocio_vendedor",
        "data",
    ]
    return (
        exported["Fato_Vendas"]
        .join(exported["Dim_Produto"], "id_produto", "left")
        .join(exported["Dim_Vendedor"], "id_vendedor", "left")
        .join(exported["Dim_Cliente"], "id_cliente", "left")
        .join(exported["Dim_Tempo"], "id_tempo", "left")
        .select("id_pedido", "preco", "valor_frete", "status_pedido", *business_keys)
    )


def fact_status_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write end-of-day order counts per status, for tracking backlog growth."""
    snapshots = build_status_snapshots(
        read_source(spark, data_dir, "orders"),
        read_feed(spark, data_dir, "order_updates"),
    )
    return write_table(snapshots, new_scratch_path(spark, "fact_status_snapshots"))
