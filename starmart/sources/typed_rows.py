"""Parse the CSV text of multiple sources, from files or archives, into materialized typed tables in one pass."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starmart.sources import csv_text
from starmart.sources.csv_text import ParserOptions
from starmart.storage.scratch import Scratch


class MalformedRecordError(ValueError):
    """Raised in fail-fast mode when a record has the wrong field count or an unparsable field."""


def _value_by_source(values: Mapping[str, Column]) -> Column:
    return F.coalesce(
        *(F.when(F.col("source") == name, value) for name, value in values.items())
    )


def write_typed_rows(
    chunks: DataFrame,
    schemas: Mapping[str, StructType],
    parser_options: Mapping[str, ParserOptions],
    scratch: Scratch,
) -> DataFrame:
    """Parse rows of ``source``, ``header`` and ``piece`` in one pass, and write the result partitioned by source.

    The result has the remaining input columns and one struct per source; extract one with ``select_source_rows``.
    Rows with a null source pass through.

    Raises:
        MalformedRecordError: If a source parsed in fail-fast mode contains a malformed record.
    """
    parser_options = {
        name: parser_options.get(name, ParserOptions()) for name in schemas
    }
    positions = {
        name: csv_text.field_positions(schemas[name], opts.binding)
        for name, opts in parser_options.items()
    }
    records = csv_text.explode_records(chunks, _value_by_source(positions)).filter(
        "record IS NOT NULL OR source IS NULL"
    )
    structs = {
        name: F.struct(*csv_text.typed_columns(schemas[name], opts.time_formats))
        for name, opts in parser_options.items()
    }
    typed_df = records.withColumns(
        {
            f"_{name}": _value_by_source({name: struct})
            for name, struct in structs.items()
        }
    )
    malformed_by_source = {
        name: F.when(
            csv_text.has_field_count_mismatch()
            | csv_text.is_unparsable(schemas[name], F.col(f"_{name}")),
            F.col("record"),
        )
        for name, opts in parser_options.items()
        if opts.fail_fast
    }
    columns = [
        *chunks.drop("header", "piece").columns,
        *(f"_{name}" for name in schemas),
    ]
    if not malformed_by_source:
        return scratch.keep(typed_df.select(columns), partition_by="source")
    stored_df = scratch.keep(
        typed_df.select(
            *columns, _value_by_source(malformed_by_source).alias("malformed")
        ),
        partition_by="source",
    )
    if bad_row := stored_df.select("source", "malformed").dropna().first():
        raise MalformedRecordError(
            f"A record of {bad_row.source} is ragged or unparsable: {bad_row.malformed!r:.500}"
        )
    return stored_df


def select_source_rows(
    typed_df: DataFrame, source: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Return one source's typed rows from the result of ``write_typed_rows``, with the ``keep`` columns first."""
    return typed_df.filter(F.col("source") == source).select(*keep, f"`_{source}`.*")
