"""Mappings of table names to DataFrames, and helpers for running actions on them concurrently."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Tables = Mapping[str, DataFrame]
Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 8


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run independent actions concurrently, so that small jobs don't leave the cluster idle."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def for_each_table(
    tables: Tables, action: Callable[[str, DataFrame], Result]
) -> dict[str, Result]:
    """Call ``action(name, df)`` on every table concurrently and return the results by name."""
    if not tables:
        return {}
    spark = next(iter(tables.values())).sparkSession
    return dict(
        zip(
            tables,
            run_concurrently(
                spark, *(partial(action, name, df) for name, df in tables.items())
            ),
        )
    )
