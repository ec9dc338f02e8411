"""Tests that compare column expressions with plain Python results."""

import math
from datetime import date, datetime

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    FloatType,
    IntegerType,
    StringType,
    TimestampNTZType,
)

from starmart.functions import dates, text
from starmart.functions.geo import EARTH_RADIUS_KM, great_circle_km
from starmart.functions.money import money_sum
from starmart.functions.parsing import parse_field
from tests.support import table


def evaluate_expression(spark, expression, values, data_type="string") -> list:
    df = table(spark, f"value {data_type}", [[value] for value in values])
    return [result for (result,) in df.select(expression(F.col("value"))).collect()]


@settings(max_examples=15, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.none() | st.text("aZ3_ -'éÉßǆǅﬁİıΣσςŉªⅷ中\u0301\n😀", max_size=8),
        min_size=50,
        max_size=100,
    )
)
@example(
    [
        "3d_puzzles",
        "hi-fi_cables",
        "baker's_tools",
        "",
        " ",
        None,
        "ΟΔΟΣ",
        "ΑΣ'Α",
        "x" * 100_000,
    ]
)
def test_humanize_label_matches_python_title_case(spark, labels):
    expected = [label.replace("_", " ").title() if label else "N/A" for label in labels]
    assert evaluate_expression(spark, text.humanize_label, labels) == expected


def test_plain_place_name_normalizes_case_accents_and_whitespace(spark):
    spellings = ["São  João", " SA\u0303O\tJOÃO\n", "sao joao", None]
    assert evaluate_expression(spark, text.plain_place_name, spellings) == [
        "sao joao"
    ] * 3 + [None]


@pytest.mark.parametrize(
    ("data_type", "good", "bad"),
    [
        (
            IntegerType(),
            {"007": 7, "+1": 1, "-2147483648": -(2**31)},
            ["1.5", " 1", "1\n", "2147483648", "٣"],
        ),
        (
            DoubleType(),
            {"1.5e2": 150, "-.5": -0.5, "3.": 3},
            ["12,50", "$ 45.00", "NaN", "1d", "0x1p3", "1e999"],
        ),
        (FloatType(), {"-23.5": -23.5}, ["Infinity", "-1e39"]),
        (
            TimestampNTZType(),
            {
                "2024-03-10T02:30:00": datetime(2024, 3, 10, 2, 30),
                "2024-02-29": datetime(2024, 2, 29),
            },
            [
                "2023-02-30",
                "2023-01-01 25:61:00",
                "2023-01-01 24:00:00",
                "01/02/2023",
                "2023",
                "now",
            ],
        ),
        (StringType(), {" a ": " a "}, []),
    ],
    ids=["integer", "double", "float", "timestamp", "string"],
)
def test_fields_parse_strictly(spark, data_type, good, bad):
    expected = good | dict.fromkeys([*bad, "", None])
    assert evaluate_expression(
        spark, lambda field: parse_field(field, data_type), expected
    ) == list(expected.values())


def test_money_sum_is_exact_to_the_cent(spark):
    assert evaluate_expression(
        spark, money_sum, [0.1] * 1000 + [None, -0.07, 1e9], "double"
    ) == [1_000_000_099.93]
    assert evaluate_expression(spark, money_sum, [], "double") == [0]


def test_month_key_converts_to_first_day_of_month(spark):
    def to_month_start(date_col):
        return dates.month_key_to_date(dates.month_key(dates.date_key(date_col)))

    assert evaluate_expression(
        spark, to_month_start, [date(2024, 12, 31), None], "date"
    ) == [date(2024, 12, 1), None]


def test_epoch_seconds_ignores_daylight_saving_time(spark):
    timestamps = [datetime(2024, 3, 10, 1), datetime(2024, 3, 10, 4)]
    before, after = evaluate_expression(
        spark, lambda _: dates.epoch_seconds("value"), timestamps, "timestamp_ntz"
    )
    assert (before, after - before) == (1_710_032_400, 3 * 3600)


def test_great_circle_distances(spark):
    endpoints = [
        (-23.5, -46.6, -23.5, -46.6),
        (10.0, 20.0, -10.0, -160.0),
        (0.0, 179.5, 0.0, -179.5),
        (0.0, None, 0.0, 0.0),
    ]
    df = table(spark, "a double, b double, c double, d double", endpoints)
    same_point, antipodal, across_date_line, unknown = (
        km for (km,) in df.select(great_circle_km(*"abcd")).collect()
    )
    assert (same_point, unknown) == (0, None)
    assert antipodal == pytest.approx(math.pi * EARTH_RADIUS_KM)
    assert across_date_line == pytest.approx(math.radians(1) * EARTH_RADIUS_KM)
