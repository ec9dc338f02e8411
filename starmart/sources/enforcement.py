"""Schema enforcement for incoming CSV files: each file is either loaded or quarantined in full."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starmart.operators.joins import union_all
from starmart.sources import csv_text
from starmart.sources.csv_text import (
    Binding,
    split_into_chunks,
    parse_header_names,
    extract_header,
)
from starmart.storage.scratch import Scratch
from starmart.storage.sinks import write_tables
from starmart.table_sets import for_each_table

_FILE_KEY = ("file_id", "source_name")


class RejectedFilesError(ValueError):
    """Raised when one or more files don't conform to their declared schema."""


def inspect_records(files: DataFrame, schema: StructType) -> DataFrame:
    """Return each record's typed ``row`` and validation flags; a file without records yields one null ``row``."""
    records = csv_text.explode_records(
        split_into_chunks(files, _FILE_KEY),
        csv_text.field_positions(schema, Binding.HEADER),
    )
    typed_df = records.withColumn(
        "row", F.when(F.isnotnull("record"), F.struct(*csv_text.typed_columns(schema)))
    )
    return typed_df.select(
        *_FILE_KEY,
        "row",
        (F.col("names") == F.lit([name.lower() for name in schema.names])).alias(
            "header_ok"
        ),
        csv_text.has_field_count_mismatch().alias("ragged"),
        (
            ~csv_text.has_field_count_mismatch()
            & csv_text.is_unparsable(schema, F.col("row"))
        ).alias("unparsable"),
    )


def validate_files(inspected_df: DataFrame) -> DataFrame:
    """Count records and errors per file. A file is ``accepted`` if its header matches and no record is malformed."""
    counts = inspected_df.groupBy(*_FILE_KEY).agg(
        F.every("header_ok").alias("header_ok"),
        F.count("ragged").alias("records"),
        F.count_if("ragged").alias("ragged_records"),
        F.count_if("unparsable").alias("unparsable_records"),
    )
    return counts.withColumn(
        "accepted",
        F.expr("header_ok AND ragged_records = 0 AND unparsable_records = 0"),
    )


def enforce_schemas(
    files: DataFrame,
    schemas: Mapping[str, StructType],
    output_dir: str,
    fail_on_rejection: bool = False,
) -> DataFrame:
    """Load the files that conform to the schema of their ``source_name`` and quarantine the others.

    Under ``output_dir``, writes one typed table per source, ``quarantine`` with the rejected files and reasons,
    and ``verdicts`` with per-file validation results, which is also returned. Files of undeclared sources are ignored.

    Raises:
        RejectedFilesError: If ``fail_on_rejection`` is set and any file is rejected. No output is written.
    """
    records_by_source = {
        name: inspect_records(files.filter(F.col("source_name") == name), schema)
        for name, schema in schemas.items()
    }
    with Scratch(files.sparkSession) as scratch:
        materialized = for_each_table(
            records_by_source, lambda _, records: scratch.keep(records)
        )
        results = scratch.keep(
            validate_files(
                union_all(records.drop("row") for records in materialized.values())
            )
        )
        reason = (
            F.when(~F.col("header_ok"), "bad_header")
            .when(F.col("ragged_records") > 0, "ragged_records")
            .otherwise("unparsable_records")
        )
        rejected_df = results.filter("NOT accepted").select(
            "file_id", reason.alias("reason")
        )
        if fail_on_rejection and (count := rejected_df.count()):
            raise RejectedFilesError(
                f"{count} file(s) don't conform, such as {rejected_df.first().asDict()}"
            )
        valid_tables = {
            name: records.filter(F.isnotnull("row"))
            .join(rejected_df, "file_id", "left_anti")
            .select("file_id", "row.*")
            for name, records in materialized.items()
        }
        written = write_tables(
            {
                **valid_tables,
                "quarantine": files.join(rejected_df, "file_id"),
                "verdicts": results,
            },
            output_dir,
        )
    return written["verdicts"]


def summarize_header_layouts(
    files: DataFrame, schemas: Mapping[str, StructType]
) -> DataFrame:
    """List each source's distinct headers, when they were received and how they differ from its schema.

    ``layout``, ``missing_columns`` and ``extra_columns`` are comma-separated column names. A layout is
    ``reordered`` if the schema columns it contains are not in schema order.
    """

    def summarize_source(source: str, schema: StructType) -> DataFrame:
        expected_names = F.lit([name.lower() for name in schema.names])
        headers = files.filter(F.col("source_name") == source).withColumn(
            "header", extract_header("content")
        )
        layout_stats = headers.groupBy(
            "source_name", parse_header_names("header").alias("names")
        ).agg(
            F.count("*").alias("files"),
            F.min("received_at").alias("first_seen"),
            F.max("received_at").alias("last_seen"),
        )
        drift_columns = {
            "layout": F.array_join("names", ","),
            "missing_columns": F.array_join(
                F.array_except(expected_names, "names"), ","
            ),
            "extra_columns": F.array_join(F.array_except("names", expected_names), ","),
            "reordered": F.array_intersect("names", expected_names)
            != F.array_intersect(expected_names, "names"),
        }
        return layout_stats.withColumns(drift_columns).drop("names")

    return union_all(
        summarize_source(source, schema) for source, schema in schemas.items()
    )
