"""Decompress ZIP members into chunks of complete records. This is the only archive step that runs in Python."""

import io
import lzma
import re
import sys
import zipfile
import zlib
from collections.abc import Iterator, Mapping
from typing import TextIO

import pyarrow as pa
from pyspark import cloudpickle

from starmart.sources.csv_text import HEADER, CHUNK_SIZE, RECORD_PATTERN

BATCH_SIZE = 16 * CHUNK_SIZE

_HEADER_RE = re.compile(HEADER)
_COMPLETE_RECORDS_RE = re.compile(rf"(?:{RECORD_PATTERN}\r?\n)*+")
_CORRUPT_ARCHIVE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    EOFError,
    OSError,
    RuntimeError,
    ValueError,
)
_ARROW_FIELDS = [
    ("source", pa.string()),
    ("header", pa.string()),
    ("piece", pa.string()),
    ("problem", pa.string()),
    ("missing_sources", pa.int32()),
]
CHUNK_COLUMNS = (
    "source string, header string, piece string, problem string, missing_sources int"
)


def _find_last_record_boundary(text: str) -> int:
    return (
        _COMPLETE_RECORDS_RE.match(text).end() if '"' in text else text.rfind("\n") + 1
    )


def _iter_record_chunks(stream: TextIO, piece_size: int) -> Iterator[str]:
    """Split a stream at record boundaries. Blocks end at line breaks, so any remainder ends in a quoted field."""
    remainder = []
    while block := stream.read(piece_size) + stream.readline():
        quote_prefix = '"' if remainder else ""
        end = max(
            _find_last_record_boundary(quote_prefix + block) - len(quote_prefix), 0
        )
        if end:
            yield "".join([*remainder, block[:end]])
            remainder = []
        if end < len(block):
            remainder.append(block[end:])
    yield "".join(remainder)


def chunk_csv_stream(
    stream: TextIO, piece_size: int = CHUNK_SIZE
) -> Iterator[tuple[str, str]]:
    """Yield ``(header, chunk)`` pairs in a single pass over a CSV stream with LF-terminated lines.

    Memory use is roughly one chunk, or one record if that is longer.
    """
    header = ""
    for chunk in _iter_record_chunks(stream, piece_size):
        if not header:
            header_match = _HEADER_RE.match(chunk)
            header = header_match[1]
            chunk = chunk[header_match.end() :]
        if chunk:
            yield header, chunk


def _open_validated_zip(content: bytes) -> zipfile.ZipFile:
    archive = zipfile.ZipFile(io.BytesIO(content))
    if corrupt_member := archive.testzip():
        raise zipfile.BadZipFile(f"Member {corrupt_member} is damaged")
    return archive


def _unpack(content: bytes, members: Mapping[str, str]) -> Iterator[dict]:
    try:
        archive = _open_validated_zip(content)
    except _CORRUPT_ARCHIVE_ERRORS as exc:
        yield {
            "problem": f"{type(exc).__name__}: {exc}",
            "missing_sources": len(members),
        }
        return
    member_names = set(archive.namelist())
    present_members = {
        source: member for source, member in members.items() if member in member_names
    }
    yield {"missing_sources": len(members) - len(present_members)}
    for source, member in present_members.items():
        with io.TextIOWrapper(
            archive.open(member), "utf-8", errors="replace", newline="\n"
        ) as stream:
            for header, chunk in chunk_csv_stream(stream):
                yield {"source": source, "header": header, "piece": chunk}


def unpack_batches(
    batches: Iterator[pa.RecordBatch], members: Mapping[str, str]
) -> Iterator[pa.RecordBatch]:
    """Unpack ``archive_id`` and ``content`` into one row per chunk, plus a null-source status row per archive."""
    for batch in batches:
        schema = pa.schema([batch.schema.field("archive_id"), *_ARROW_FIELDS])
        rows, buffered_chars = [], 0
        for archive_id, content in zip(
            batch["archive_id"].to_pylist(), batch["content"]
        ):
            for row in _unpack(content.as_py(), members):
                rows.append({"archive_id": archive_id, **row})
                buffered_chars += len(row.get("piece", ""))
                if buffered_chars >= BATCH_SIZE:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, buffered_chars = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)


# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
