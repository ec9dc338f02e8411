"""Tests for how data quality rules detect and count violations."""

import math

import pytest

from starmart.quality.gate import (
    QualityGateError,
    enforce,
    quality_report,
    with_rule_violations,
)
from starmart.quality.rules import (
    AcceptedValues,
    ForeignKey,
    InRange,
    NonNegative,
    NotNull,
    SameRowCount,
    Unique,
)
from starmart.quality.survivorship import deduplicate_by_completeness
from starmart.storage.scratch import Scratch
from tests.support import to_multiset, table

EXPECTED_VIOLATION_COUNTS = {
    NotNull("child", "id"): 2,
    Unique("child", "id"): 2,
    Unique("child", "id,status"): 1,
    AcceptedValues("child", "status", ("open",)): 2,
    AcceptedValues("child", "status", ()): 3,
    NonNegative("child", "amount"): 1,
    InRange("parent", "id", 2, 3): 2,
    ForeignKey("child", "id", "parent"): 3,
    SameRowCount("parent", "*", "child"): 1,
}


@pytest.fixture
def tables(spark):
    rows = [
        (1, "open", 0.0),
        (1, "Open", -0.01),
        (2, "open ", math.nan),
        (None, None, None),
        (None, None, 1.0),
    ]
    return {
        "child": table(spark, "id int, status string, amount double", rows),
        "parent": table(spark, "id int", [[1], [1], [3], [None]]),
    }


def test_each_rule_counts_its_violations(tables):
    with pytest.raises(QualityGateError) as exc_info:
        enforce(quality_report(tables, list(EXPECTED_VIOLATION_COUNTS)))
    assert [
        (failure.rule_no, failure.violations) for failure in exc_info.value.failures
    ] == [*enumerate(EXPECTED_VIOLATION_COUNTS.values(), 1)]


def test_empty_tables_pass_every_rule(tables):
    report_df = quality_report(
        {name: df.limit(0) for name, df in tables.items()},
        list(EXPECTED_VIOLATION_COUNTS),
    )
    assert to_multiset(report_df.select("violations", "passed")) == {
        (0, True): len(EXPECTED_VIOLATION_COUNTS)
    }


@pytest.mark.parametrize("values", [["open", None], "open"])
def test_accepted_values_must_be_a_list_without_null(values):
    with pytest.raises(ValueError, match="accepted values"):
        AcceptedValues("child", "status", values)


def test_row_violations_are_listed_in_rule_order(spark, tables):
    rules = {
        "orphan": ForeignKey("child", "id", "parent"),
        "status": AcceptedValues("child", "status", ["open"]),
    }
    checked_rows = with_rule_violations(
        tables["child"], tables, rules, Scratch(spark)
    ).collect()
    assert to_multiset(row.broken_rules for row in checked_rows) == to_multiset(
        [[], ["status"], ["orphan", "status"], *[["orphan"]] * 2]
    )


def test_deduplication_keeps_most_complete_row_per_key(spark):
    df = table(
        spark,
        "id int, a int, b int",
        [(1, 9, None), (1, 2, 2), (1, 1, 3), (None, 1, 1), (None, 1, 1)],
    )
    assert to_multiset(deduplicate_by_completeness(df, ["id"])) == to_multiset(
        [(1, 2, 2), (None, 1, 1), (None, 1, 1)]
    )
