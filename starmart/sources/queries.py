"""Queries over the incoming CSV files and archives in an export directory."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.profiling.columns import compute_column_counts
from starmart.sources.archives import UnpackedArchives, unpack_archives
from starmart.sources.csv_text import Binding, parse_csv
from starmart.sources.enforcement import enforce_schemas, summarize_header_layouts
from starmart.sources.exports import read_feed
from starmart.sources.schemas import SOURCE_SCHEMAS
from starmart.storage.scratch import Scratch, new_scratch_path
from starmart.storage.sinks import write_table

# Sources that also arrive as standalone CSV files.
FILE_SCHEMAS = {name: SOURCE_SCHEMAS[name] for name in ("orders", "order_items")}

_log = logging.getLogger(__name__)


def _parse_files(
    spark: SparkSession, data_dir: str, source: str, binding: Binding
) -> DataFrame:
    files = read_feed(spark, data_dir, "csv_files").filter(
        F.col("source_name") == source
    )
    return parse_csv(files, SOURCE_SCHEMAS[source], binding, keep=["file_id"])


def scan_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the order item files, binding fields by position and setting unparsable ones to null."""
    return _parse_files(spark, data_dir, "order_items", Binding.POSITION)


def scan_csv_by_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the order item files by header name, so that added or reordered columns don't shift the measures."""
    return _parse_files(spark, data_dir, "order_items", Binding.HEADER)


def scan_csv_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the order files with their purchase timestamp and date; both are null if the timestamp is invalid."""
    orders = _parse_files(spark, data_dir, "orders", Binding.HEADER)
    return orders.withColumn("purchase_date", F.to_date("order_purchase_timestamp"))


def csv_schema_enforcement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the order and item files that match their schema, quarantine the rest, and return validation results."""
    return enforce_schemas(
        read_feed(spark, data_dir, "csv_files"),
        FILE_SCHEMAS,
        new_scratch_path(spark, "enforced"),
    )


def csv_layout_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the header layouts of the order and item files to show schema drift over time."""
    return summarize_header_layouts(
        read_feed(spark, data_dir, "csv_files"), FILE_SCHEMAS
    )


def _unpack(spark: SparkSession, data_dir: str, *sources: str) -> UnpackedArchives:
    """Unpack sources from all archives and write a report of the unreadable archives."""
    schemas = {name: SOURCE_SCHEMAS[name] for name in sources}
    unpacked = unpack_archives(
        read_feed(spark, data_dir, "source_archives"), schemas, Scratch(spark)
    )
    report_path = new_scratch_path(spark, "unreadable_archives")
    if count := write_table(unpacked.unreadable, report_path).count():
        _log.warning(
            "Skipped %d archive(s) that cannot be unpacked. They are listed in %s",
            count,
            report_path,
        )
    return unpacked


def scan_zipped_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read customers from all archives, tagging each row with its source archive."""
    return _unpack(spark, data_dir, "customers").tagged["customers"]


def load_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the seven sources from all archives and count the rows, nulls and values of each column."""
    unpacked = _unpack(spark, data_dir, *SOURCE_SCHEMAS)
    return compute_column_counts(unpacked.sources).withColumnRenamed(
        "table_name", "source_name"
    )
