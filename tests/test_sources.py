"""Test the CSV and archive readers, using Python's csv and zipfile modules as a reference."""

import csv
import io
import random
import re
import time
import zipfile
import zlib
from contextlib import suppress
from datetime import datetime

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starmart.plans.expected_sql import SALES_BY_PERSON
from starmart.plans.queries import star_build
from starmart.sources import queries
from starmart.sources.archives import unpack_archives
from starmart.sources.csv_files import read_chunks
from starmart.sources.csv_text import (
    Binding,
    ParserOptions,
    split_into_chunks,
    parse_csv,
    parse_chunks,
)
from starmart.sources.enforcement import RejectedFilesError, enforce_schemas
from starmart.sources.locations import SourceFormat, SourceLocation
from starmart.sources.queries import FILE_SCHEMAS
from starmart.sources.schemas import FEED_SCHEMAS, SOURCE_SCHEMAS, build_schema
from starmart.sources.typed_rows import MalformedRecordError
from starmart.sources.unzip import chunk_csv_stream
from starmart.steps.queries import parsed_purchase_times
from starmart.storage.scratch import Scratch
from starmart.streaming.queries import stream_archive_ingest
from tests import shop, support
from tests.support import make_arrow_table, assert_matches_sql, to_multiset, table

STRING_SCHEMA = build_schema(a="string", b="string")
NUMBER_PATTERN = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
CONVERSIONS = {
    "string": (r"(?s).+", str),
    "integer": (r"[+-]?\d+", lambda text: int(np.int32(int(text)))),
    "float": (NUMBER_PATTERN, lambda text: float(np.float32(text))),
    "double": (NUMBER_PATTERN, float),
    "timestamp_ntz": (r"\d{4}-\d\d-\d\d([ T]\d\d:\d\d:\d\d)?", datetime.fromisoformat),
}


def convert(text, field):
    pattern, converter = CONVERSIONS[field.dataType.typeName()]
    with suppress(ValueError, OverflowError):
        return (
            converter(text) if text and re.fullmatch(pattern, text, re.ASCII) else None
        )


def split(content: str) -> tuple[list[str], list[list[str]]]:
    header, *records = [
        *filter(
            None, csv.reader(io.StringIO(content.removeprefix("\N{BOM}"), newline=""))
        )
    ] or [[]]
    return [name.strip().lower() for name in header], records


def texts(record, column_names, schema) -> list:
    values_by_column = dict(reversed([*zip(column_names, record)]))
    return [values_by_column.get(name) for name in schema.names]


def parse(content: str, schema, by_header: bool = False) -> list[tuple]:
    header, records = split(content)
    column_names = header if by_header else schema.names
    return [
        tuple(map(convert, texts(record, column_names, schema), schema))
        for record in records
    ]


def parse_archive(content: bytes) -> dict[str, list[tuple]] | None:
    with suppress(zipfile.BadZipFile, zlib.error), zipfile.ZipFile(
        io.BytesIO(content)
    ) as archive:
        members = {name: archive.read(name) for name in archive.namelist()}
        source_names = (name for name in SOURCE_SCHEMAS if f"{name}.csv" in members)
        return {
            name: parse(members[f"{name}.csv"].decode(), SOURCE_SCHEMAS[name])
            for name in source_names
        }


@pytest.fixture(scope="module")
def files(exports) -> list[dict]:
    rows = pq.read_table(f"{exports}/csv_files.parquet").to_pylist()
    return [row for row in rows if row["source_name"] in FILE_SCHEMAS]


@pytest.fixture(scope="module")
def archives(exports) -> dict:
    rows = pq.read_table(f"{exports}/source_archives.parquet").to_pylist()
    return {row["archive_id"]: parse_archive(row["content"]) for row in rows}


def parse_source_files(files, source: str, by_header: bool, schema=None) -> list[tuple]:
    contents = {
        file["file_id"]: file["content"]
        for file in files
        if file["source_name"] == source
    }
    schema = schema or SOURCE_SCHEMAS[source]
    return [
        (file_id, *row)
        for file_id, content in contents.items()
        for row in parse(content, schema, by_header)
    ]


def collect_source_rows(archives, source: str) -> list[tuple]:
    return [
        row
        for members in archives.values()
        if members
        for row in members.get(source, [])
    ]


class TestCsvFiles:
    def test_maps_columns_by_position(self, spark, exports, files):
        assert to_multiset(queries.scan_csv(spark, exports)) == to_multiset(
            parse_source_files(files, "order_items", by_header=False)
        )

    def test_maps_columns_by_header(self, spark, exports, files):
        assert to_multiset(queries.scan_csv_by_header(spark, exports)) == to_multiset(
            parse_source_files(files, "order_items", by_header=True)
        )

    def test_parses_timestamps(self, spark, exports, files):
        orders = parse_source_files(files, "orders", by_header=True)
        raw_timestamps = parse_source_files(
            files,
            "orders",
            by_header=True,
            schema=build_schema(order_purchase_timestamp="string"),
        )
        assert to_multiset(queries.scan_csv_timestamps(spark, exports)) == to_multiset(
            (*o, o[-1] and o[-1].date()) for o in orders
        )
        assert to_multiset(parsed_purchase_times(spark, exports)) == to_multiset(
            (*raw, o[-1]) for raw, o in zip(raw_timestamps, orders)
        )

    def test_reports_schema_validation_results(self, spark, exports, files):
        def validate_file(file):
            schema, (header, records) = FILE_SCHEMAS[file["source_name"]], split(
                file["content"]
            )
            well_formed_rows = [
                texts(record, header, schema)
                for record in records
                if len(record) == len(header)
            ]
            unparsable_count = sum(
                any(
                    text and convert(text, field) is None
                    for text, field in zip(row, schema)
                )
                for row in well_formed_rows
            )
            header_ok = header == schema.names
            ragged_count = len(records) - len(well_formed_rows)
            accepted = header_ok and ragged_count == unparsable_count == 0
            return (
                file["file_id"],
                file["source_name"],
                header_ok,
                len(records),
                ragged_count,
                unparsable_count,
                accepted,
            )

        assert to_multiset(
            queries.csv_schema_enforcement(spark, exports)
        ) == to_multiset(map(validate_file, files))

    def test_loads_or_quarantines_entire_files(self, spark, feeds, tmp_path):
        enforce_schemas(feeds["csv_files"], FILE_SCHEMAS, str(tmp_path))
        assert to_multiset(
            spark.read.parquet(f"{tmp_path}/order_items")
        ) == to_multiset([(-1, "a", 7, "p", "s", 150.0, -0.5)])
        assert spark.read.parquet(f"{tmp_path}/orders").isEmpty()
        reasons = dict(
            spark.read.parquet(f"{tmp_path}/quarantine")
            .select("file_id", "reason")
            .collect()
        )
        assert reasons == {
            -2: "bad_header",
            -3: "ragged_records",
            -4: "bad_header",
            -6: "unparsable_records",
        }

    def test_fail_on_rejection_raises_without_writing_output(self, feeds, tmp_path):
        with pytest.raises(RejectedFilesError, match="4 file"):
            enforce_schemas(
                feeds["csv_files"], FILE_SCHEMAS, str(tmp_path), fail_on_rejection=True
            )
        assert not any(tmp_path.iterdir())

    def test_detects_schema_drift(self, spark, exports, files):
        layouts = {
            (row.source_name, row.layout): row
            for row in queries.csv_layout_drift(spark, exports).collect()
        }
        expected = to_multiset(
            (file["source_name"], ",".join(split(file["content"])[0])) for file in files
        )
        assert {layout: row.files for layout, row in layouts.items()} == expected
        drifted_layout = layouts["order_items", "price,note,order_id,price"]
        assert (
            drifted_layout.missing_columns
            == "order_item_id,product_id,seller_id,freight_value"
        )
        assert (drifted_layout.extra_columns, drifted_layout.reordered) == (
            "note",
            True,
        )


class TestCsvChunking:
    @settings(max_examples=12, deadline=None, derandomize=True, database=None)
    @given(
        st.lists(st.tuples(*[st.text('a, "\n\r\\é', max_size=6)] * 2), min_size=20),
        st.integers(1, 250),
    )
    def test_records_round_trip_for_any_chunk_size(self, spark, records, chunk_size):
        buffer = io.StringIO(newline="\n")
        csv.writer(buffer).writerows([("a", "b"), *records])
        buffer.seek(0)
        spark_chunks = split_into_chunks(
            table(spark, "content string", [[buffer.getvalue()]]), [], chunk_size
        )
        stream_chunks = table(
            spark, "header string, piece string", chunk_csv_stream(buffer, chunk_size)
        )
        for chunks in (spark_chunks, stream_chunks):
            parsed = parse_chunks(chunks, STRING_SCHEMA, Binding.HEADER, keep=[])
            assert to_multiset(parsed) == to_multiset(
                (a or None, b or None) for a, b in records
            )

    def test_parses_large_file_with_long_field_without_truncation(self, spark):
        content = 'a,b\n"' + 'x""\n' * 400_000 + '",end\n' + "1,2\n" * 50_000
        parsed = parse_csv(table(spark, "content string", [[content]]), STRING_SCHEMA)
        assert to_multiset(parsed) == {('x"\n' * 400_000, "end"): 1, ("1", "2"): 50_000}

    def test_handles_unclosed_quote_in_linear_time(self):
        body = '"' + "x,y\n" * 1_000_000
        start_time = time.process_time()
        assert list(chunk_csv_stream(io.StringIO(f"a,b\n{body}"), piece_size=100)) == [
            ("a,b", "\n"),
            ("a,b", body),
        ]
        assert time.process_time() - start_time < 5


class TestArchives:
    def test_reads_single_member(self, spark, exports, archives):
        expected = [
            (archive_id, *row)
            for archive_id, members in archives.items()
            if members
            for row in members.get("customers", [])
        ]
        assert to_multiset(queries.scan_zipped_csv(spark, exports)) == to_multiset(
            expected
        )

    def test_reads_all_members(self, spark, exports, archives):
        expected = []
        for source, schema in SOURCE_SCHEMAS.items():
            for name, values in (
                make_arrow_table(schema, collect_source_rows(archives, source))
                .to_pydict()
                .items()
            ):
                expected.append(
                    (
                        source,
                        name,
                        len(values),
                        values.count(None),
                        len({*values} - {None}),
                    )
                )
        assert to_multiset(queries.load_sources(spark, exports)) == to_multiset(
            expected
        )

    def test_corrupt_archives_are_reported_and_skipped(self, spark, feeds):
        unpacked = unpack_archives(
            feeds["source_archives"], SOURCE_SCHEMAS, Scratch(spark)
        )
        assert to_multiset(unpacked.unreadable.select("archive_id")) == to_multiset(
            [[-2], [-3]]
        )
        assert to_multiset(unpacked.tagged["customers"].select("archive_id")) == {
            (-1,): 2
        }

    def test_report_lists_every_corrupt_archive(self, spark, tmp_path, caplog):
        # These synthetic payloads are not valid ZIP files.
        corrupt_archives = [
            (archive_id, "junk.zip", shop.at("2024-01-01"), b"junk")
            for archive_id in range(25)
        ]
        pq.write_table(
            make_arrow_table(FEED_SCHEMAS["source_archives"], corrupt_archives),
            tmp_path / "source_archives.parquet",
        )
        assert queries.scan_zipped_csv(spark, str(tmp_path)).isEmpty()
        report = spark.read.parquet(caplog.records[-1].args[-1])
        assert sorted(row.archive_id for row in report.collect()) == list(range(25))

    def test_streaming_ingest_logs_row_counts_per_archive(
        self, spark, exports, archives
    ):
        def build_log_entry(archive_id, members):
            row_counts = {name: len(rows) for name, rows in (members or {}).items()}
            ingested_counts = (
                row_counts.get("orders", 0),
                row_counts.get("order_items", 0),
                sum(row_counts.values()),
            )
            return (
                archive_id,
                members is not None,
                7 - len(row_counts),
                *ingested_counts,
            )

        assert to_multiset(stream_archive_ingest(spark, exports)) == to_multiset(
            build_log_entry(*archive) for archive in archives.items()
        )

    def test_star_from_archives_matches_sql_over_combined_rows(
        self, spark, exports, archives, tmp_path
    ):
        for source, schema in SOURCE_SCHEMAS.items():
            pq.write_table(
                make_arrow_table(schema, collect_source_rows(archives, source)),
                tmp_path / f"raw_{source}.parquet",
            )
        assert_matches_sql(star_build(spark, exports), str(tmp_path), SALES_BY_PERSON)


class TestFilesOnDisk:
    SCHEMA = build_schema(name="string", amount="double", at="timestamp_ntz")

    def load(
        self, spark, folder, text: str, source_format: SourceFormat, **options
    ) -> list:
        (folder / "rows.csv").write_bytes(text.encode())
        (folder / "delivery.zip").write_bytes(
            shop.build_zip_archive({"rows.csv": text})
        )
        location = SourceLocation(
            str(folder),
            source_format,
            parsers={"rows": ParserOptions(**options)} if options else {},
        )
        return (
            location.load(spark, {"rows": self.SCHEMA}, Scratch(spark))
            .sources["rows"]
            .collect()
        )

    @pytest.mark.parametrize(
        "form", [SourceFormat.CSV, SourceFormat.CSV_BY_HEADER, SourceFormat.ZIP]
    )
    def test_parsing_is_consistent_across_formats(self, spark, tmp_path, form):
        text = '\N{BOM}\r\nname,amount,at\nx,12d,2023\r\n   \np\rq,NaN,2024-03-10 02:30:00\r\n\n"a\r\n\nb",1e1'
        dst_gap_time = datetime(2024, 3, 10, 2, 30)
        expected = [
            ("x", None, None),
            ("   ", None, None),
            ("p\rq", None, dst_gap_time),
            ("a\r\n\nb", 10, None),
        ]
        assert to_multiset(self.load(spark, tmp_path, text, form)) == to_multiset(
            expected
        )

    @pytest.mark.parametrize("lines_per_run", [1, 7])
    def test_parsing_is_independent_of_split_boundaries(
        self, spark, tmp_path, lines_per_run
    ):
        rng = random.Random(lines_per_run)
        headers = ["a,b\n", '\n\n"x\ny",b,a\r\n', "b\n", ""]
        contents = [
            header + "".join(rng.choices('aa,,"\n\n\r é', k=900)) + "\n"
            for header in headers
        ]
        for index, text in enumerate([*contents, ""]):
            (tmp_path / f"part {index}.csv").write_bytes(text.encode())
        with support.settings(spark, {"spark.sql.files.maxPartitionBytes": "200"}):
            chunks = read_chunks(
                spark, {"rows": str(tmp_path)}, Scratch(spark), lines_per_run
            )
        expected = parse_csv(
            table(spark, "content string", zip(contents)), STRING_SCHEMA
        )
        assert to_multiset(
            parse_chunks(chunks, STRING_SCHEMA, Binding.HEADER, keep=[])
        ) == to_multiset(expected)

    def test_timestamps_must_match_a_configured_format(self, spark, tmp_path):
        expected = {
            "10/03/2024 02:30": datetime(2024, 3, 10, 2, 30),
            "2024-01-31T10:00:05": datetime(2024, 1, 31, 10, 0, 5),
            **dict.fromkeys(["31/02/2024 10:00", "1/2/2024 10:00", "01/01/2024 24:00"]),
            **dict.fromkeys(["2024-01-31", "2024-01-31t10:00:05"]),
        }
        text = "at,name\n" + "".join(
            f"{raw_timestamp},{raw_timestamp}\n" for raw_timestamp in expected
        )
        formats = ["dd/MM/yyyy HH:mm", "yyyy-MM-dd'T'HH:mm:ss"]
        rows = self.load(
            spark,
            tmp_path,
            text,
            SourceFormat.CSV,
            binding=Binding.HEADER,
            time_formats=formats,
        )
        assert {row.name: row.at for row in rows} == expected

    @pytest.mark.parametrize(
        ("record", "form"), [("y,1", SourceFormat.CSV), ("y,12d,", SourceFormat.ZIP)]
    )
    def test_fail_fast_raises_on_malformed_record(self, spark, tmp_path, record, form):
        assert self.load(
            spark, tmp_path, "name,amount,at\nx,,\n", form, fail_fast=True
        ) == [("x", None, None)]
        with pytest.raises(MalformedRecordError, match=record):
            self.load(
                spark,
                tmp_path,
                f"name,amount,at\nx,,\n{record}\n",
                form,
                fail_fast=True,
            )
