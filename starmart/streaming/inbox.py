"""Inboxes: landing directories for Parquet files, read as streaming sources."""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starmart.session import defaults
from starmart.storage.files import resolve_hadoop_path
from starmart.storage.scratch import new_scratch_path

# Maximum round-robin chunk size. Chunking keeps adjacent rows, such as an order's items, mostly in one delivery.
MAX_RUN_ROWS = 1000


def read_inbox(
    spark: SparkSession,
    path: str,
    schema: StructType,
    max_batch_bytes: int | None = None,
) -> DataFrame:
    """Stream the Parquet files under ``path`` recursively, using the given schema."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    if max_batch_bytes:
        reader = reader.option("maxBytesPerTrigger", max_batch_bytes)
    return reader.parquet(path)


def replay(df: DataFrame, deliveries: int = 3) -> Iterator[DataFrame]:
    """Replay a static DataFrame through a new inbox to backfill a streaming job.

    Each iteration adds one delivery and yields the inbox's stream. After the last, the inbox contains every row.
    """
    spark = df.sparkSession
    replay_dir = new_scratch_path(spark, "replay")
    chunk_size = min(df.count() // (100 * deliveries) + 1, MAX_RUN_ROWS)
    assigned_df = df.withColumn(
        "delivery",
        F.expr(f"monotonically_increasing_id() DIV {chunk_size} % {deliveries}"),
    )
    # One concurrent writer per delivery lets a task write its rows without sorting them.
    with defaults(
        spark, {"spark.sql.maxConcurrentOutputFileWriters": str(deliveries + 1)}
    ):
        assigned_df.write.parquet(f"{replay_dir}/waiting", partitionBy="delivery")
    for delivery_id in range(deliveries):
        file_system, staged_path = resolve_hadoop_path(
            spark, f"{replay_dir}/waiting/delivery={delivery_id}"
        )
        _, inbox_path = resolve_hadoop_path(spark, f"{replay_dir}/inbox/{delivery_id}")
        if not file_system.exists(staged_path):
            df.filter(F.lit(False)).write.parquet(f"{replay_dir}/inbox/{delivery_id}")
        elif not (
            file_system.mkdirs(inbox_path.getParent())
            and file_system.rename(staged_path, inbox_path)
        ):
            raise OSError(
                f"Delivery {delivery_id} could not be moved into {replay_dir}/inbox"
            )
        yield read_inbox(spark, f"{replay_dir}/inbox", df.schema)
