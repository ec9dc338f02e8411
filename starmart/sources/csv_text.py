"""CSV files held whole in a text column, parsed with built-in expressions.

Fields end at commas and records at LF or CRLF. A field that starts with a quote may hold commas, line
breaks and doubled quotes. Empty lines are skipped, and the first record is the header.

Files are first cut into *pieces* of whole records, which are spread over the cluster, so that one
very large file doesn't leave all its parsing to one task.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from enum import StrEnum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starmart.functions.parsing import parse_field

CHUNK_SIZE = 1 << 20
_TYPICAL_RECORD_SIZE = 100

# The quantifiers are possessive, so that matching takes linear time and no stack however long a record is.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"?+)?+(?:[^,\r\n]++|\r(?!\n))*+'
RECORD_PATTERN = rf"{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"
HEADER = rf"\A\uFEFF?(?:\r?\n)*+({RECORD_PATTERN})"
UNCLOSED_QUOTE_PATTERN = rf'\A(?:{_FIELD_PATTERN}(?:,|\r?\n))*+"(?:[^"]++|"")*+\z'
_NON_EMPTY_RECORD_PATTERN = rf"(?!\r?\n|\z){RECORD_PATTERN}"


class Binding(StrEnum):
    """How the fields of a file are assigned to the declared columns."""

    HEADER = "header"
    POSITION = "position"


@dataclass(frozen=True)
class ParserOptions:
    """How the files of one source are read.

    Attributes:
        time_formats: The only forms that a time may have; see ``parse_field``.
        fail_fast: Refuse the source if a record has more or fewer fields than its header, or a field that is
            neither empty nor parsable. Otherwise such fields become null.
    """

    binding: Binding = Binding.POSITION
    time_formats: Sequence[str] = ()
    fail_fast: bool = False


def extract_header(content: str) -> Column:
    """Return the first record of a file, which is empty for an empty file."""
    return F.regexp_extract(content, HEADER, 1)


def split_into_chunks(
    files: DataFrame, keep: Sequence[str], piece_size: int = CHUNK_SIZE
) -> DataFrame:
    """Turn each file's ``content`` into rows of ``header`` and ``piece``; even an empty file gives one."""
    body = F.regexp_replace("content", HEADER, "")
    some_records = rf"(?:{RECORD_PATTERN}(?:\r?\n|\z)){{1,{piece_size // _TYPICAL_RECORD_SIZE + 1}}}+"
    is_large = F.octet_length("content") > piece_size
    pieces = F.when(
        is_large, F.regexp_extract_all(body, F.lit(some_records), 0)
    ).otherwise(F.array(body))
    return (
        files.withColumn("header", extract_header("content"))
        .select(*keep, "header", F.explode(pieces).alias("piece"))
        .hint("rebalance")
    )


def split_records(piece: str) -> Column:
    """Return the non-empty records of a piece. Pieces without quotes take a plain split."""
    lines = F.array_remove(
        F.split(F.replace(piece, F.lit("\r\n"), F.lit("\n")), "\n"), ""
    )
    quoted = F.regexp_extract_all(piece, F.lit(_NON_EMPTY_RECORD_PATTERN), 0)
    return F.when(F.col(piece).contains('"'), quoted).otherwise(lines)


def split_fields(record: str) -> Column:
    """Return the unquoted fields of a record. Records without quotes take a plain split."""

    def unquote(field: Column) -> Column:
        return F.when(
            field.startswith('"'), F.regexp_replace(field, r'\A"|"(")?', "$1")
        ).otherwise(field)

    quoted = F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(f",({_FIELD_PATTERN})"), 1
    )
    return F.when(F.col(record).contains('"'), F.transform(quoted, unquote)).otherwise(
        F.split(record, ",")
    )


def parse_header_names(header: str) -> Column:
    """Return the names in a header, trimmed and in lower case."""
    return F.transform(split_fields(header), lambda name: F.lower(F.trim(name)))


def field_positions(schema: StructType, binding: Binding) -> Column:
    """Return where each declared column lies among the fields of a file with these ``names``, or -1."""
    if Binding(binding) is Binding.POSITION:
        return F.lit(list(range(len(schema))))
    return F.array(
        *(
            F.array_position("names", name.lower()).cast("int") - 1
            for name in schema.names
        )
    )


def explode_records(pieces: DataFrame, positions: Column) -> DataFrame:
    """Return one row per ``record`` with its ``fields``. A piece without records leaves a row with nulls for both."""
    bound = pieces.withColumn("names", parse_header_names("header")).withColumn(
        "positions", positions
    )
    records = bound.withColumn("record", F.explode_outer(split_records("piece")))
    # Coming out of a generator, the fields are split once and not again for every filter on one of them.
    return records.withColumn("fields", F.explode(F.array(split_fields("record"))))


def _get_raw_field(column_no: int) -> Column:
    return F.expr(f"get(fields, get(positions, {column_no}))")


def typed_columns(schema: StructType, time_formats: Sequence[str] = ()) -> list[Column]:
    """Convert the declared columns of split records; a missing, empty or unparsable field becomes null."""
    return [
        parse_field(_get_raw_field(no), field.dataType, time_formats).alias(field.name)
        for no, field in enumerate(schema)
    ]


def has_field_count_mismatch() -> Column:
    """Say whether a split record has more or fewer fields than its header."""
    return F.array_size("fields") != F.array_size("names")


def is_unparsable(schema: StructType, row: Column) -> Column:
    """Say whether a split record has text in a column that is null in its typed ``row``."""
    lost = (
        (_get_raw_field(no) != "") & row[name].isNull()
        for no, name in enumerate(schema.names)
    )
    return F.array_contains(F.array(*lost), True)


def parse_chunks(
    pieces: DataFrame, schema: StructType, binding: Binding, keep: Sequence[str]
) -> DataFrame:
    """Return one typed row per record of the pieces, after their ``keep`` columns."""
    records = explode_records(pieces, field_positions(schema, binding))
    return records.filter(F.isnotnull("record")).select(*keep, *typed_columns(schema))


def parse_csv(
    files: DataFrame,
    schema: StructType,
    binding: Binding = Binding.HEADER,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Read the ``content`` of many CSV files as one typed table, with the ``keep`` columns of their file.

    Bound by header, a column takes the first field of its name in each file, ignoring case and padding,
    so files may differ in layout. Bound by position, the header is skipped whatever it says.
    """
    return parse_chunks(split_into_chunks(files, keep), schema, binding, keep)
