"""Read ZIP archives that contain one CSV member per source."""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starmart.sources.csv_text import ParserOptions
from starmart.sources.typed_rows import select_source_rows, write_typed_rows
from starmart.sources.unzip import CHUNK_COLUMNS, unpack_batches
from starmart.storage.scratch import Scratch


@dataclass(frozen=True)
class UnpackedArchives:
    """The result of unpacking a set of archives.

    Attributes:
        tagged: The typed rows of each source, tagged with their ``archive_id``.
        receipts: One status row per ``archive_id``, with the extraction error in ``problem``,
            if any, and the ``missing_sources`` count.
    """

    tagged: Mapping[str, DataFrame]
    receipts: DataFrame

    @property
    def sources(self) -> dict[str, DataFrame]:
        """The typed rows of each source, combined across all archives."""
        return {name: df.drop("archive_id") for name, df in self.tagged.items()}

    @property
    def unreadable(self) -> DataFrame:
        """The ``archive_id`` and ``problem`` of every archive that could not be unpacked."""
        return self.receipts.filter(F.isnotnull("problem")).select(
            "archive_id", "problem"
        )


def read_zip_files(spark: SparkSession, path: str) -> DataFrame:
    """Recursively read the ZIP files under ``path``, using each file's path as its ``archive_id``."""
    zip_files = (
        spark.read.format("binaryFile")
        .options(pathGlobFilter="*.zip", recursiveFileLookup=True)
        .load(path)
    )
    return zip_files.select(F.col("path").alias("archive_id"), "content")


def unpack_archives(
    archives: DataFrame,
    schemas: Mapping[str, StructType],
    scratch: Scratch,
    members: Mapping[str, str] | None = None,
    parser_options: Mapping[str, ParserOptions] | None = None,
) -> UnpackedArchives:
    """Unpack all sources in one pass over ``archive_id`` and ``content``, and return them as typed tables.

    A missing member produces no rows. An archive that cannot be fully unpacked is skipped entirely and
    reported in ``unreadable``; the other archives are still processed.

    Args:
        scratch: Scratch storage for the typed rows.
        members: Archive member name per source, overriding the default ``<source>.csv``.
        parser_options: Options per source. By default, fields are mapped by position and malformed values become null.
    """
    members = {name: f"{name}.csv" for name in schemas} | dict(members or {})
    id_type = archives.schema["archive_id"].dataType.simpleString()
    unpack = partial(unpack_batches, members=members)
    chunks = archives.select("archive_id", "content").mapInArrow(
        unpack, f"archive_id {id_type}, {CHUNK_COLUMNS}"
    )
    # Parsing is much slower than decompression, so rebalance to parse a large archive's chunks in parallel.
    typed_rows = write_typed_rows(
        chunks.hint("rebalance"), schemas, parser_options or {}, scratch
    )
    return UnpackedArchives(
        tagged={
            name: select_source_rows(typed_rows, name, keep=["archive_id"])
            for name in schemas
        },
        receipts=typed_rows.filter("source IS NULL").select(
            "archive_id", "problem", "missing_sources"
        ),
    )
