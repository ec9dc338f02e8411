"""Corpus table access and helpers shared by all corpus operators."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.session import defaults
from starmart.storage.scratch import Scratch

KEY_TYPE = "struct<doc_id: bigint, text_hash: bigint>"

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a corpus table: ``documents``, ``labels``, ``pages`` or ``embeddings``."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from a corpus directory."""
    return spark.read.parquet(table_path(data_dir, name))


def null_to_empty(text: Column | str) -> Column:
    """Replace null text with an empty string."""
    return F.coalesce(text, F.lit(""))


def text_bytes(text: Column | str = "text") -> Column:
    """Encode text as UTF-8 bytes, treating null as empty."""
    return null_to_empty(text).cast("binary").alias("text")


def document_id() -> Column:
    """Return ``doc_id`` as a long."""
    return F.col("doc_id").cast("long").alias("doc_id")


def document_key() -> Column:
    """Return a ``key`` that distinguishes documents with null or duplicate IDs. Only duplicate rows share a key."""
    return F.struct(
        document_id(), F.xxhash64(null_to_empty("text")).alias("text_hash")
    ).alias("key")


def in_fold(num_folds: int, fold: int) -> Column:
    """Return whether the CRC-32 of the ``doc_id`` string modulo ``num_folds`` equals ``fold``. False for null IDs."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Scratch]:
    """Open a scratch directory for a multi-step job, with shuffle file cleanup after each materialized step."""
    with defaults(spark, _SHUFFLE_CLEANUP_CONF), Scratch(spark) as scratch:
        yield scratch
