"""Source locations and input formats for a build job."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from enum import StrEnum
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from starmart.sources.archives import read_zip_files, unpack_archives
from starmart.sources.csv_files import read_chunks
from starmart.sources.csv_text import Binding, ParserOptions
from starmart.sources.exports import export_name
from starmart.sources.typed_rows import select_source_rows, write_typed_rows
from starmart.storage.scratch import Scratch
from starmart.table_sets import Tables


class SourceFormat(StrEnum):
    """The input format of a source location."""

    CSV = "csv"
    """``<source>.csv`` for each source, a file or a directory of files, with columns in schema order."""
    CSV_BY_HEADER = "csv-by-header"
    """Like ``CSV``, but columns are matched by header name and may be in any order."""
    ZIP = "zip"
    """ZIP files with ``<source>.csv`` members."""
    ARCHIVE_TABLE = "archive-table"
    """A Parquet table of such ZIP files, with ``archive_id`` and ``content``."""
    PARQUET = "parquet"
    """``raw_<source>.parquet`` for each source."""

    @property
    def binding(self) -> Binding:
        """The default column binding, used for sources without their own parser options."""
        return (
            Binding.HEADER if self is SourceFormat.CSV_BY_HEADER else Binding.POSITION
        )


class LoadedSources(NamedTuple):
    """Source DataFrames by name and, for archive formats, the archives that could not be unpacked."""

    sources: Tables
    unreadable_archives: DataFrame | None = None


@dataclass(frozen=True)
class SourceLocation:
    """A path that contains all sources of a model.

    Attributes:
        file_names: Per-source overrides of the format's default file or archive member name.
        parsers: Per-source CSV parser options, used by all CSV and archive formats.
    """

    path: str
    format: SourceFormat = SourceFormat.CSV
    file_names: Mapping[str, str] = field(default_factory=dict)
    parsers: Mapping[str, ParserOptions] = field(default_factory=dict)

    def load(
        self, spark: SparkSession, schemas: Mapping[str, StructType], scratch: Scratch
    ) -> LoadedSources:
        """Read every declared source. A missing file is an error, but a missing archive member is allowed.

        Raises:
            MalformedRecordError: If a source parsed in fail-fast mode contains a malformed record.
        """
        if unknown_sources := {*self.file_names, *self.parsers} - schemas.keys():
            raise ValueError(
                f"Options are given for sources that are not declared: {sorted(unknown_sources)}"
            )
        fmt = SourceFormat(self.format)
        if fmt is SourceFormat.PARQUET:
            paths = {
                name: self._file(name, f"{export_name(name)}.parquet")
                for name in schemas
            }
            return LoadedSources(
                {
                    name: spark.read.schema(schemas[name]).parquet(path)
                    for name, path in paths.items()
                }
            )
        parser_options = dict.fromkeys(schemas, ParserOptions(fmt.binding)) | dict(
            self.parsers
        )
        if fmt in (SourceFormat.CSV, SourceFormat.CSV_BY_HEADER):
            chunks = read_chunks(
                spark,
                {name: self._file(name, f"{name}.csv") for name in schemas},
                scratch,
            )
            typed_df = write_typed_rows(chunks, schemas, parser_options, scratch)
            return LoadedSources(
                {name: select_source_rows(typed_df, name) for name in schemas}
            )
        archives = (
            read_zip_files(spark, self.path)
            if fmt is SourceFormat.ZIP
            else spark.read.parquet(self.path)
        )
        unpacked = unpack_archives(
            archives, schemas, scratch, self.file_names, parser_options
        )
        return LoadedSources(unpacked.sources, unpacked.unreadable)

    def _file(self, source: str, default_name: str) -> str:
        return f"{self.path}/{self.file_names.get(source, default_name)}"
