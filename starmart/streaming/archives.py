"""Streaming ingestion of ZIP archives."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.joins import union_all
from starmart.sources.archives import unpack_archives
from starmart.sources.schemas import SOURCE_SCHEMAS
from starmart.storage.scratch import Scratch
from starmart.storage.tables import BatchTable
from starmart.streaming.job import StreamJob
from starmart.table_sets import Tables, for_each_table


def build_ledger_entries(
    archive_statuses: DataFrame, source_tables: Tables
) -> DataFrame:
    """Return one row per archive with its readability, number of missing sources and ingested row counts."""
    tagged_dfs = (
        df.select("archive_id", F.lit(name).alias("source"))
        for name, df in source_tables.items()
    )
    counts = (
        union_all(tagged_dfs)
        .groupBy("archive_id")
        .agg(
            F.count_if(F.col("source") == "orders").alias("order_rows"),
            F.count_if(F.col("source") == "order_items").alias("item_rows"),
            F.count("*").alias("total_rows"),
        )
    )
    archives = archive_statuses.select(
        "archive_id", F.isnull("problem").alias("readable"), "missing_sources"
    )
    return archives.join(counts, "archive_id", "left").fillna(0)


class ArchiveIngest(StreamJob):
    """Appends the typed rows of incoming archives to one table per source.

    ``tables`` also holds the ``ledger`` of all archives and the ``quarantine`` of those that cannot be unpacked.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        table_names = (*SOURCE_SCHEMAS, "quarantine", "ledger")
        self.tables = {
            name: BatchTable(spark, f"{folder}/{name}") for name in table_names
        }

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with Scratch(self.spark) as scratch:
            unpacked = unpack_archives(batch_df, SOURCE_SCHEMAS, scratch)
            outputs = {
                **unpacked.tagged,
                "quarantine": batch_df.join(unpacked.unreadable, "archive_id"),
            }
            written = for_each_table(
                outputs, lambda name, df: self.tables[name].write(df, batch_id)
            )
            entries = build_ledger_entries(
                unpacked.receipts, {name: written[name] for name in SOURCE_SCHEMAS}
            )
            self.tables["ledger"].write(entries, batch_id)

    def read(self) -> DataFrame:
        """Return the ingestion ledger."""
        return self.tables["ledger"].read().drop("batch_id")
