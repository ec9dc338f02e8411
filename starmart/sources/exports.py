"""Read the export directory: ``raw_<source>.parquet`` for the seven sources and ``<feed>.parquet`` for the feeds."""

from pyspark.sql import DataFrame, SparkSession

from starmart.sources.schemas import FEED_SCHEMAS, SOURCE_SCHEMAS


def export_name(source: str) -> str:
    """Return the table name under which a source is exported."""
    return f"raw_{source}"


def read_source(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one source with its declared schema."""
    return spark.read.schema(SOURCE_SCHEMAS[name]).parquet(
        f"{data_dir}/{export_name(name)}.parquet"
    )


def read_sources(
    spark: SparkSession, data_dir: str, *names: str
) -> dict[str, DataFrame]:
    """Read the named sources, or all seven by default."""
    return {
        name: read_source(spark, data_dir, name) for name in names or SOURCE_SCHEMAS
    }


def read_exports(
    spark: SparkSession, data_dir: str, *names: str
) -> dict[str, DataFrame]:
    """Read the named exports, or all seven by default, keyed by exported table name for use in reports."""
    source_by_export = {export_name(source): source for source in SOURCE_SCHEMAS}
    return {
        name: read_source(spark, data_dir, source_by_export[name])
        for name in names or source_by_export
    }


def read_feed(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a change feed or a table of incoming files with its declared schema."""
    return spark.read.schema(FEED_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")
