"""Shared test helpers."""

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def make_arrow_table(schema: StructType, rows: Iterable[Sequence]) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows],
        to_arrow_schema(schema),
    )


def table(
    spark: SparkSession, schema: StructType | str, rows: Iterable[Sequence]
) -> DataFrame:
    """Create a small DataFrame via Arrow so that later scans do not need Python workers."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def to_multiset(rows: DataFrame | Iterable[Sequence]) -> Counter:
    """Return rows as a multiset of tuples."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def get_data_file_mtimes(folder: Path | str) -> dict[str, int]:
    """Return the modification time of each data file under a directory, keyed by path."""
    return {str(path): path.stat().st_mtime_ns for path in Path(folder).rglob("part-*")}


def run_sql(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query against the Parquet tables in ``data_dir`` and return its column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = f"{path}/*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
        cursor = connection.execute(sql)
        return [column[0] for column in cursor.description], cursor.fetchall()


def _sort_key(row: Sequence) -> tuple:
    non_float_values = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_values, [
        round(value, 5) for value in row if isinstance(value, float)
    ]


def _close(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-10, abs_tol=1e-9)
    return actual == expected and type(actual) is type(expected)


def assert_matches_sql(
    df: DataFrame, data_dir: str, sql: str, unique_key: str | None = None
) -> None:
    """Assert that columns and rows match the DuckDB result. ``unique_key`` only has to be non-null and unique."""
    columns, expected = run_sql(data_dir, sql)
    actual = df.collect()
    if unique_key:
        keys = {row[unique_key] for row in actual} - {None}
        assert len(keys) == len(actual)
        actual = [[row[name] for name in columns] for row in actual]
    assert [name for name in df.columns if name != unique_key] == columns
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert all(
            map(_close, actual_row, expected_row)
        ), f"{tuple(actual_row)} != {expected_row}"


def get_final_plan(df: DataFrame) -> str:
    """Run a query and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def _get_formatted_plan(df: DataFrame) -> str:
    df.collect()
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def get_shuffle_columns(df: DataFrame) -> list[set[str]]:
    """Run a query and return the column names in each shuffle."""
    exchange_inputs = re.findall(
        r"\) Exchange\nInput \[\d+]: (.*)", _get_formatted_plan(df)
    )
    return [
        set(re.findall(r"(?:_twin_)?(\w+)#", columns)) for columns in exchange_inputs
    ]


def get_shuffle_row_counts(df: DataFrame) -> list[float]:
    """Run a query and return the row count of each shuffle, to three significant digits."""
    return [
        float(count)
        for count in re.findall(
            r"ShuffleQueryStage .*rowCount=([\d.E+]+)", _get_formatted_plan(df)
        )
    ]


def get_scanned_columns(df: DataFrame) -> list[tuple[str, set[str]]]:
    """Return the directory name and columns of each file scan in the plan, without running the query."""
    plan = df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )
    scans = re.findall(
        r"\) Scan \w+ *\nOutput.*?: (.*)\nBatched.*\nLocation: .*/(\w+)]", plan
    )
    return [(folder, set(re.findall(r"(\w+)#", columns))) for columns, folder in scans]


@contextmanager
def settings(spark: SparkSession, overrides: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override configuration values on the shared Spark session."""
    original_values = {name: spark.conf.get(name, None) for name in overrides}
    for name, value in overrides.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


class Stop(Exception):
    """Raised to simulate a process crash at a chosen point."""


def stop(*_) -> None:
    raise Stop


@contextmanager
def stopping_after(target, method: str) -> Iterator[None]:
    """Patch a method to raise ``Stop`` after its first call completes, and assert that the block raises it."""
    original = getattr(target, method)
    with patch.object(
        target, method, lambda *args, **kwargs: stop(original(*args, **kwargs))
    ), pytest.raises(Stop):
        yield
