"""Parquet tables with incremental writes that a restarted job can safely retry."""

import json
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from starmart.storage import files
from starmart.storage.sinks import get_parquet_codec, write_table


class StoredTable:
    """A Parquet directory with a sidecar schema file, so that it can be read even when empty."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._schema_file = f"{path}/_schema.json"

    def exists(self) -> bool:
        """Return whether at least one write to the table has completed."""
        return files.exists(self.spark, self._schema_file)

    def read(self) -> DataFrame:
        """Return the current rows."""
        schema = StructType.fromJson(
            json.loads(files.read_text(self.spark, self._schema_file))
        )
        return self.spark.read.schema(schema).parquet(self.path)

    def _save_schema(self, schema: StructType) -> None:
        schema_json = schema.toNullable().json()
        if (
            not self.exists()
            or files.read_text(self.spark, self._schema_file) != schema_json
        ):
            files.write_text(self.spark, self._schema_file, schema_json)


class AppendTable(StoredTable):
    """An append-only table. Callers make appends idempotent by excluding rows that already exist."""

    def create(self, df: DataFrame) -> None:
        """Create or overwrite the table with ``df``."""
        self._save_schema(write_table(df, self.path).schema)

    def append(self, df: DataFrame) -> None:
        """Append rows without modifying existing ones."""
        df.write.parquet(self.path, "append", compression=get_parquet_codec(self.spark))


class BatchTable(StoredTable):
    """A table partitioned by batch id, so that a retried batch overwrites its own partition."""

    def __init__(self, spark: SparkSession, path: str, batch_column: str = "batch_id"):
        super().__init__(spark, path)
        self._batch_column = batch_column

    def write(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write the rows of one batch and read them back."""
        written_df = write_table(df, f"{self.path}/{self._batch_column}={batch_id}")
        self._save_schema(
            StructType(list(df.schema)).add(self._batch_column, "integer")
        )
        return written_df


class PartitionedTable(StoredTable):
    """A table partitioned by a non-null integer ``partition_column``."""

    def __init__(self, spark: SparkSession, path: str, partition_column: str):
        super().__init__(spark, path)
        self._column = partition_column

    def create(self, df: DataFrame) -> None:
        """Create or overwrite the table with ``df``."""
        self._overwrite(df, "static")
        self._save_schema(df.schema)

    def replace_partitions(
        self, partition_values: Collection[int], df: DataFrame
    ) -> None:
        """Overwrite the given partitions with ``df``, which is evaluated twice. Other partitions are unchanged."""
        self._overwrite(df, "dynamic")
        # Dynamic partition overwrite skips partitions that receive no rows, so clear those explicitly.
        written_values = {
            value for (value,) in df.select(self._column).distinct().collect()
        }
        for value in set(partition_values) - written_values:
            partition_path = f"{self.path}/{self._column}={value}"
            if files.exists(self.spark, partition_path):
                df.drop(self._column).limit(0).write.parquet(
                    partition_path, "overwrite"
                )

    def _overwrite(self, df: DataFrame, mode: str) -> None:
        writer = df.hint("rebalance", self._column).write.option(
            "partitionOverwriteMode", mode
        )
        writer.parquet(
            self.path, "overwrite", self._column, get_parquet_codec(self.spark)
        )
