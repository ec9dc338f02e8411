"""Read CSV files of any size, with headers, from a file system using the parsing rules in ``csv_text``.

Tasks read file blocks as runs of consecutive lines, without knowing whether a run starts inside a quoted field. Each
run records its final quote state for both cases, and an ordered scan of this metadata determines which runs to merge.
No task needs to load a whole file, and files remain splittable even with newlines in quoted fields. Only runs
that share a record with an adjacent run are shuffled.
"""

import sys
from collections.abc import Iterator, Mapping
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.operators.joins import union_all
from starmart.sources.csv_text import UNCLOSED_QUOTE_PATTERN, HEADER, extract_header
from starmart.storage.scratch import Scratch

# Use a prime so that records with a fixed number of lines don't span every run boundary.
LINES_PER_RUN = 4099

_FILE_KEY = ["source", "file"]
_POSITION_COLUMNS = ["block", "run"]


def _concat_in_order(text: Column, *sort_cols: str) -> Column:
    return F.array_join(
        F.sort_array(F.collect_list(F.struct(*sort_cols, text.alias("text"))))["text"],
        "",
    ).alias("text")


def _iter_segments(
    batches: Iterator[pa.RecordBatch], lines_per_run: int
) -> Iterator[tuple[dict, bytes]]:
    """Split a partition's lines at batch, block and run boundaries, and yield ``(run_key, text)`` per segment."""
    offset = 0
    for batch in batches:
        metadata = batch.drop_columns("line")
        line_numbers = offset + np.arange(len(batch))
        is_start = (line_numbers == offset) | (line_numbers % lines_per_run == 0)
        for column in metadata.columns:
            is_start[1:] |= pc.not_equal(column[1:], column[:-1]).to_numpy(
                zero_copy_only=False
            )
        for start, end in pairwise([*np.flatnonzero(is_start).tolist(), len(batch)]):
            run_key = metadata.slice(start, 1).to_pylist()[0] | {
                "run": (offset + start) // lines_per_run
            }
            yield run_key, b"\n".join(
                batch["line"][start:end].to_numpy(zero_copy_only=False)
            ) + b"\n"
        offset += len(batch)


def _join_lines(
    batches: Iterator[pa.RecordBatch], lines_per_run: int
) -> Iterator[pa.RecordBatch]:
    """Concatenate lines into runs within each partition. A ``groupBy`` would shuffle all the text."""
    for run_key, segments in groupby(
        _iter_segments(batches, lines_per_run), itemgetter(0)
    ):
        yield pa.RecordBatch.from_pylist(
            [run_key | {"text": b"".join(text for _, text in segments)}]
        )


def _runs(
    spark: SparkSession, paths: Mapping[str, str], lines_per_run: int
) -> DataFrame:
    """Read runs, flagging whether each ends inside quotes if it starts outside (``opens``) or inside (``stays``)."""
    lines = union_all(
        spark.read.text(path, lineSep="\n").select(
            F.lit(source).alias("source"),
            F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.file_block_start").alias("block"),
            F.col("value").cast("binary").alias("line"),
        )
        for source, path in paths.items()
    )
    schema = "source string, file string, block long, run long, text binary"
    runs = lines.mapInArrow(partial(_join_lines, lines_per_run=lines_per_run), schema)
    has_quote = F.col("text").contains('"')
    return runs.withColumn("text", F.col("text").cast("string")).withColumns(
        {
            "opens": has_quote & F.col("text").rlike(UNCLOSED_QUOTE_PATTERN),
            "stays": ~has_quote
            | F.concat(F.lit('"'), "text").rlike(UNCLOSED_QUOTE_PATTERN),
            "filled": extract_header("text") != "",
        }
    )


def _assign_chunk_numbers(runs: DataFrame) -> DataFrame:
    """Number each file's chunks, starting one at every run that begins outside quotes, and flag the header chunk.

    ``alone`` is true when a run is the only one in its chunk.
    """
    file_window = Window.partitionBy(*_FILE_KEY).orderBy(*_POSITION_COLUMNS)
    preceding_window = file_window.rowsBetween(Window.unboundedPreceding, -1)
    # A run either resets the quote state (same end state for both start states), preserves it, or toggles it.
    # A run's start state is therefore the state at the last reset, inverted once for each toggle since.
    last_reset = F.expr("last(if(opens = stays, int(opens) + flips, NULL), true)").over(
        preceding_window
    )
    return (
        runs.withColumn(
            "flips", F.expr("count_if(opens AND NOT stays)").over(preceding_window)
        )
        .withColumn("outside", (F.zeroifnull(last_reset) + F.col("flips")) % 2 == 0)
        .withColumn("piece_no", F.count_if("outside").over(file_window))
        .withColumn(
            "first_filled", F.expr("min(if(filled, piece_no, NULL))").over(file_window)
        )
        .withColumn(
            "alone", F.count("*").over(Window.partitionBy(*_FILE_KEY, "piece_no")) == 1
        )
        .selectExpr(
            *_FILE_KEY,
            *_POSITION_COLUMNS,
            "piece_no",
            "alone",
            "piece_no <=> first_filled AS has_header"
        )
    )


def read_chunks(
    spark: SparkSession,
    paths: Mapping[str, str],
    scratch: Scratch,
    lines_per_run: int = LINES_PER_RUN,
) -> DataFrame:
    """Read each source's file or directory as ``source``, ``header`` and ``piece`` (a chunk of complete records).

    Each file is treated as if it ended with a line feed.
    """
    runs = scratch.keep(_runs(spark, paths, lines_per_run), compression="zstd")
    # Materialize chunk numbers and headers so Spark knows their size and broadcasts them instead of shuffling the text.
    numbered = runs.join(
        scratch.keep(_assign_chunk_numbers(runs)), [*_FILE_KEY, *_POSITION_COLUMNS]
    )
    keys = [*_FILE_KEY, "has_header"]
    merged = (
        numbered.filter("NOT alone")
        .groupBy(*keys, "piece_no")
        .agg(_concat_in_order(F.col("text"), *_POSITION_COLUMNS))
    )
    chunks = (
        numbered.filter("alone")
        .select(*keys, "text")
        .unionByName(merged.drop("piece_no"))
    )
    headers = scratch.keep(
        chunks.filter("has_header").select(
            *_FILE_KEY, extract_header("text").alias("header")
        )
    )
    body = F.when(F.col("has_header"), F.regexp_replace("text", HEADER, "")).otherwise(
        F.col("text")
    )
    return chunks.join(headers, _FILE_KEY, "left").select(
        "source", "header", body.alias("piece")
    )


# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
