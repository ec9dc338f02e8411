"""Base class and shared helpers for streaming jobs."""

from abc import ABC, abstractmethod

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starmart.session import ROCKSDB_STATE_SETTINGS, defaults


def deduplicate_stream(stream: DataFrame, id_column: str) -> DataFrame:
    """Deduplicate a stream on the non-null ``id_column``, regardless of how late duplicates arrive.

    Streaming ``dropDuplicates`` has no partial aggregation, so a row sent millions of times would overload
    one task. Each Arrow batch is therefore deduplicated before the shuffle, comparing only the ids.
    """

    @F.arrow_udf("boolean")
    def is_first_occurrence(ids: pa.Array) -> pa.Array:
        mask = np.zeros(len(ids), bool)
        mask[np.unique(ids, return_index=True)[1]] = True
        return pa.array(mask)

    return stream.filter(
        is_first_occurrence.asNondeterministic()(id_column)
    ).dropDuplicates([id_column])


class StreamJob(ABC):
    """A streaming job that stores its tables and checkpoint in one directory.

    On restart, Spark retries the unfinished batch with the same id. ``write_batch`` must be
    idempotent so that every input row is applied exactly once.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def transform(self, stream: DataFrame) -> DataFrame:
        """Apply the job's stateful transformations, if any."""
        return stream

    @abstractmethod
    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the stored tables."""

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Resume from the checkpoint, triggering every ``interval`` or, if unset, until available input is consumed."""
        writer = (
            self.transform(stream)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self.write_batch)
        )
        writer = (
            writer.trigger(processingTime=interval)
            if interval
            else writer.trigger(availableNow=True)
        )
        # A query copies the session's settings when it starts.
        with defaults(self.spark, ROCKSDB_STATE_SETTINGS):
            return writer.option(
                "checkpointLocation", f"{self.folder}/checkpoint"
            ).start()

    def catch_up(self, stream: DataFrame) -> None:
        """Process everything that has arrived since the last run, then stop."""
        self.start(stream).awaitTermination()
