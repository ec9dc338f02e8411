"""Tests for data profiling: degenerate columns, persisted profiles and approximation error bounds."""

import math
import re
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date
from decimal import Decimal
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from starmart.profiling import dependencies, expected_sql, queries
from starmart.profiling.drift import ProfileHistory
from starmart.profiling.measures import PERCENTS, measure_profile, find_z_score_outliers
from starmart.storage.sinks import write_json, write_table
from tests.support import (
    to_multiset,
    get_final_plan,
    run_sql,
    get_shuffle_columns,
    get_shuffle_row_counts,
    table,
)


def test_degenerate_profiles_round_trip_through_json(spark, tmp_path):
    df = table(
        spark,
        "none double, one int, nan double",
        [(None, 4, 1.0), (None, None, math.nan)],
    )
    stored_df = write_json(measure_profile(df, df.columns), str(tmp_path))
    profiles = {name: statistics for name, *statistics in stored_df.collect()}
    assert profiles["none"] == [0, None, None, None, None]
    assert profiles["one"] == [1, 4, None, 4, 4]
    assert profiles["nan"] == pytest.approx(
        [2, math.nan, math.nan, 1, math.nan], nan_ok=True
    )


def test_constant_values_have_no_outliers(spark):
    df = table(
        spark, "kind string, price double", [("equal", 0.1)] * 50 + [("single", 9.0)]
    )
    assert find_z_score_outliers(df.repartition(7), "price", "kind", limit=0).isEmpty()


def test_resaving_month_overwrites_only_that_month(spark, tmp_path):
    def make_prices_df(prices: dict[int, list[float]]):
        return table(
            spark,
            "day date, price double",
            [(date(2024, m, 9), p) for m in prices for p in prices[m]],
        )

    history = ProfileHistory(spark, f"{tmp_path}/history")
    history.save(make_prices_df({1: [1.0, 3.0], 4: [2.0, 2.1]}), "day", ["price"])
    assert to_multiset(history.drift().select("count", "drifted")) == to_multiset(
        [(2, None), (2, False)]
    )
    history.save(make_prices_df({4: [9.0]}), "day", ["price"])
    assert to_multiset(history.drift().select("count", "drifted")) == to_multiset(
        [(2, None), (1, True)]
    )


def test_approx_percentiles_are_within_rank_error_bound(spark, exports):
    groups = {
        (category, name): values
        for category, name, values in run_sql(exports, expected_sql.SORTED_MEASURES)[1]
    }
    estimates = queries.profile_quantiles_approx(spark, exports).collect()
    assert to_multiset(row[:3] for row in estimates) == to_multiset(
        (*group, percent) for group in groups for percent in PERCENTS
    )
    for category, name, percent, count, value in estimates:
        values, rank, tolerance = (
            groups[category, name],
            percent / 100 * count,
            0.001 * count + 1,
        )
        assert count == len(values) and value in values
        assert (
            bisect_left(values, value) + 1 - tolerance
            <= rank
            <= bisect_right(values, value) + tolerance
        )


def test_approx_distinct_buyers_are_within_tolerance_at_every_level(spark, exports):
    exact = {row[:3]: row[3] for row in run_sql(exports, expected_sql.EXACT_BUYERS)[1]}
    estimated = {
        row[:3]: row.buyers
        for row in queries.distinct_buyers_approx(spark, exports).collect()
    }
    assert estimated == pytest.approx(exact, rel=0.05, abs=2)


def test_unique_values_are_not_reshuffled_per_dependent_column(spark):
    df = spark.range(1000).selectExpr(
        *(f"md5(concat('{name}', id)) AS {name}" for name in "abc")
    )
    profile_df = dependencies.profile_functional_dependencies({"rows": df})
    assert 0 < sum(get_shuffle_row_counts(profile_df)) < 6500
    assert {row[3:] for row in profile_df.collect()} == {(1000, 1000, 0, 0, 1)}


def test_strings_remain_distinct_on_hash_collision(spark, monkeypatch):
    monkeypatch.setattr(dependencies, "_digest", F.length)
    df = table(
        spark,
        "a string, b string",
        [("x", "1"), ("x", "1"), ("x", None), ("y", "22"), (None, "22")],
    )
    profile_df = dependencies.profile_functional_dependencies({"rows": df}).drop(
        "table_name", "strength"
    )
    assert to_multiset(profile_df) == to_multiset(
        [("a", "b", 4, 2, 1, 1), ("b", "a", 4, 2, 1, 1)]
    )


def test_shuffle_column_count_is_bounded_for_wide_tables(spark):
    df = spark.range(50).selectExpr(
        *(f"id / {divisor} AS part_{divisor}" for divisor in range(1, 9)), "id"
    )
    assert (
        max(
            map(
                len,
                get_shuffle_columns(
                    dependencies.profile_functional_dependencies({"rows": df})
                ),
            )
        )
        <= 5
    )


@pytest.mark.parametrize("size", [1000, 3000])
@pytest.mark.parametrize(
    ("code", "dealt"),
    [
        ("id", "hash"),
        ("if(id % 5 = 0, 0, id)", "RoundRobin"),
        ("if(id % 5 = 0, NULL, id)", "RoundRobin"),
    ],
)
def test_partitions_scale_with_row_count_and_use_round_robin_on_skew(
    spark, monkeypatch, tmp_path, size, code, dealt
):
    monkeypatch.setattr(dependencies, "COMBINATIONS_PER_TASK", 1200)
    df = write_table(
        spark.range(size).selectExpr(f"string({code}) AS code", "id", "id % 7 AS day"),
        str(tmp_path),
    )
    plan = get_final_plan(dependencies.profile_functional_dependencies({"rows": df}))
    assert set(re.findall(r"(hash|RoundRobin)\w+\(.*?(\d+)\), REPARTITION", plan)) == {
        (dealt, str(size // 200))
    }
    assert plan.count("FileScan") == 1


def brute_force_dependencies(table_name: str, columns: list[str], rows: list[tuple]):
    for (i, determinant), (j, dependent) in permutations(enumerate(columns), 2):
        value_counts = defaultdict(Counter)
        for row in rows:
            if row[i] is not None:
                value_counts[row[i]][row[j]] += 1
        checked_rows, consistent_rows = (
            sum(agg(counts.values()) for counts in value_counts.values())
            for agg in (sum, max)
        )
        conflicting_values = sum(len(counts) > 1 for counts in value_counts.values())
        yield table_name, determinant, dependent, checked_rows, len(
            value_counts
        ), conflicting_values, checked_rows - consistent_rows


@pytest.mark.parametrize("per_task", [500, 1_000_000])
def test_dependencies_are_exact_for_edge_cases_regardless_of_partitioning(
    spark, monkeypatch, per_task
):
    monkeypatch.setattr(dependencies, "COMBINATIONS_PER_TASK", per_task)
    labels = [None, "", "x", "X", "x "]
    amounts = [None, 0.0, -0.0, math.nan, math.inf, 0.5, 2.0]
    mixed_rows = [
        (f"k{n // 2}", labels[n % 5], amounts[n % 7], Decimal(n % 3))
        for n in range(200)
    ]
    cases = {
        "mixed": (
            "`the.key` string, label string, amount double, rows decimal(30)",
            [*mixed_rows, *mixed_rows[:9], [None] * 4],
        ),
        "ids": (
            "a string, b string",
            [
                (None, "0"),
                ("0", None),
                *((str(n // 2), str(n // 3)) for n in range(300)),
            ],
        ),
        "keyed": (
            "id string, amount float",
            [(None, 0.5), *((f"k{n // 3}", amounts[n % 7]) for n in range(300))],
        ),
        "numbers": (
            "n int, amount float",
            [(n % 14 or None, amounts[n % 7]) for n in range(300)],
        ),
        "blank": ("a string, b int", [(None, 1), (None, 1)]),
        "empty": ("a string, b int", []),
    }
    tables = {
        name: table(spark, schema, rows) for name, (schema, rows) in cases.items()
    }
    expected = (
        row
        for name in cases
        for row in brute_force_dependencies(name, tables[name].columns, cases[name][1])
    )
    assert to_multiset(
        dependencies.profile_functional_dependencies(tables).drop("strength")
    ) == to_multiset(expected)
