"""Test each report on six synthetic sales rows against manually calculated results."""

from datetime import date

import pytest

from starmart.quality.queries import dim_geography_robust
from starmart.reports import customers, periods, products, regions, sellers
from starmart.sources.schemas import SOURCE_SCHEMAS
from tests.support import to_multiset, table

# Three purchase dates, all Mondays, and the first day of each date's month.
EARLY = date(2023, 1, 2)
LATE = date(2024, 1, 8)
LATEST = date(2024, 2, 5)
JAN_23, JAN_24, FEB_24 = (day.replace(day=1) for day in (EARLY, LATE, LATEST))


@pytest.fixture
def sales(spark):
    return table(
        spark,
        "order_id string, price double, freight double, order_status string, product_id string, category string, "
        "photo_count int, customer_unique_id string, customer_state string, customer_zip_prefix int, "
        "seller_id string, seller_state string, seller_zip_prefix int, purchase_date date",
        [
            (
                "o1",
                10.0,
                1.0,
                "delivered",
                "a",
                "Toys",
                1,
                "ana",
                "AA",
                1,
                "s",
                "AA",
                1,
                EARLY,
            ),
            (
                "o2",
                70.0,
                2.0,
                "delivered",
                "a",
                "Toys",
                1,
                "ana",
                "AA",
                1,
                "s",
                "AA",
                1,
                LATE,
            ),
            (
                "o2",
                16.0,
                6.0,
                "delivered",
                "b",
                "Toys",
                2,
                "ana",
                "AA",
                1,
                "s",
                "AA",
                1,
                LATE,
            ),
            (
                "o3",
                4.0,
                8.0,
                "delivered",
                "c",
                "Toys",
                2,
                "bo",
                "AA",
                1,
                "t",
                "BB",
                2,
                LATEST,
            ),
            (
                "o4",
                5.0,
                0.0,
                "canceled",
                "a",
                "Toys",
                1,
                "bo",
                "AA",
                1,
                "s",
                "AA",
                1,
                LATEST,
            ),
            (
                "o5",
                7.0,
                0.0,
                "lost",
                "a",
                "Toys",
                1,
                "bo",
                "AA",
                1,
                None,
                None,
                None,
                LATEST,
            ),
        ],
    )


@pytest.fixture
def geography(spark):
    return table(
        spark,
        "zip_prefix int, latitude double, longitude double",
        [(1, 0, 0), (2, 0, 3), (3, 0, 0.5)],
    )


@pytest.fixture
def items(spark):
    baskets = ["ab", "aab", "bc", "bc", "ad"]
    rows = [
        (str(order), product)
        for order, basket in enumerate(baskets)
        for product in basket
    ]
    return table(spark, "order_id string, product_id string", rows)


def assert_rows(report, *expected: tuple) -> None:
    rounded = (
        [round(value, 2) if isinstance(value, float) else value for value in row]
        for row in report.collect()
    )
    assert to_multiset(rounded) == to_multiset(expected)


def test_sales_by_quarter_and_category(sales):
    assert_rows(
        periods.summarize_by_quarter_and_category(sales),
        (2023, 1, "Toys", 1, 10, 1),
        (2024, 1, "Toys", 3, 90, 16),
    )


def test_cube(sales):
    assert_rows(
        periods.cube(sales).filter("rolled_up IN (3, 7)"),
        (3, 2023, None, None, 1, 1, 1, 10),
        (3, 2024, None, None, 5, 4, 2, 102),
        (7, None, None, None, 6, 5, 2, 112),
    )


def test_monthly_growth(sales):
    assert_rows(
        periods.compute_monthly_growth(sales),
        ("Toys", JAN_23, 10, 0, 0, 10, None),
        ("Toys", JAN_24, 86, 0, 10, 86, 8.6),
        ("Toys", FEB_24, 4, 86, 0, 90, None),
    )


def test_rolling_window_excludes_purchase_on_day_29(sales):
    report = periods.compute_rolling_metrics_by_state(sales)
    assert_rows(
        report,
        ("AA", EARLY, 10, 10, 1),
        ("AA", LATE, 86, 86, 1),
        ("AA", LATEST, 4, 4, 1),
    )


def test_sales_by_weekday(spark, sales):
    days = table(
        spark, "year int, weekday string", [(2024, "Mon"), (2024, "Mon"), (2024, "Tue")]
    )
    assert_rows(
        periods.summarize_by_weekday(sales, days),
        (2024, "Mon", 2, 2, 90, 45),
        (2024, "Tue", 1, 0, 0, 0),
    )


def test_monthly_revenue_by_status(sales):
    assert_rows(
        periods.pivot_monthly_revenue_by_status(sales, ["delivered", "canceled"]),
        (JAN_23, 10, 0, 0, 0, 10),
        (JAN_24, 86, 0, 0, 0, 86),
        (FEB_24, 4, 5, 7, 0, 16),
    )


def test_top_products(sales):
    assert_rows(
        products.rank_top_products(sales, count=2),
        (2023, "Toys", 1, "a", 1, 10),
        (2024, "Toys", 1, "a", 1, 70),
        (2024, "Toys", 2, "b", 1, 16),
    )


def test_abc_classification(sales):
    assert_rows(
        products.classify_products_abc(sales),
        ("a", 80, 1, 0.8, "A"),
        ("b", 16, 2, 0.96, "B"),
        ("c", 4, 3, 1, "C"),
    )


def test_sales_by_photo_count(spark, sales):
    catalog = [("a", "Toys", 1), ("b", "Toys", 2), ("c", "Toys", 2), ("d", "Toys", 2)]
    dim_product = table(
        spark, "product_id string, category string, photo_count int", catalog
    )
    assert_rows(
        products.summarize_by_photo_count(sales, dim_product),
        ("Toys", 1, 1, 0, 2, 80, 2),
        ("Toys", 2, 3, 1, 2, 20, 0.67),
    )


def test_pair_affinity(items):
    assert_rows(
        products.compute_pair_affinity(items),
        ("a", "b", 2, 3, 4, 0.67, 0.5, 0.83),
        ("b", "c", 2, 4, 2, 0.5, 1, 1.25),
    )


def test_product_families(items):
    report = products.find_product_families(items)
    assert_rows(
        report, ("a", "a", 3, 1), ("b", "a", 3, 2), ("c", "a", 3, 1), ("d", "d", 1, 0)
    )


def test_seller_scorecard(sales):
    assert_rows(
        sellers.build_scorecard(sales),
        ("s", 4, 3, 2, 96, 13, 0.33, EARLY, LATEST),
        ("t", 1, 1, 1, 4, 4, 0, LATEST, LATEST),
    )


def test_trade_flows(sales):
    assert_rows(
        regions.summarize_trade_flows(sales),
        ("AA", "AA", 3, 2, 96, 9, 0.75),
        ("BB", "AA", 1, 1, 4, 8, 0.25),
    )


def test_freight_by_distance_band(sales, geography):
    assert_rows(
        regions.summarize_freight_by_distance_band(sales, geography),
        (0, 3, 0, 3, 2),
        (250, 1, 333.58, 8, 8),
    )


def test_demand_grid(sales, geography):
    assert_rows(regions.build_demand_grid(sales, geography), (0, 0, 4, 2, 100, "Toys"))


def test_coverage_counts_sellers_with_multiple_addresses_once(spark, geography):
    customers_df = table(
        spark,
        "customer_unique_id string, customer_zip_code_prefix int",
        [("ana", 1), ("bo", 1), ("cy", 2)],
    )
    seller_rows = [
        ("s", 1),
        ("t", 1),
        ("t", 3),
        ("u", 3),
        ("u", 1),
        ("v", 3),
        ("w", 99),
    ]
    sellers_df = table(
        spark, "seller_id string, seller_zip_code_prefix int", seller_rows
    )
    assert_rows(
        regions.compute_seller_coverage(customers_df, sellers_df, geography),
        (1, 2, "s", 0, 4),
        (2, 1, "t", 277.99, 0),
    )


def test_cohort_retention(sales):
    report = customers.compute_cohort_retention(sales)
    assert_rows(
        report,
        (JAN_23, 0, 1, 1, 1, 10),
        (JAN_23, 12, 1, 1, 1, 86),
        (FEB_24, 0, 1, 1, 1, 4),
    )


def test_rfm_scores(sales):
    assert_rows(
        customers.compute_rfm_scores(sales),
        ("ana", 28, 2, 96, 1, 3, 3),
        ("bo", 0, 1, 4, 3, 1, 1),
    )


def test_robust_geography_excludes_null_and_out_of_range_coordinates(spark, tmp_path):
    valid = [(1, 10, 20), (1, 10, 20), (1, 10, 20), (1, 13, 24), (2, 90, -180)]
    invalid = [(1, 91, 20), (1, 10, -181), (1, None, 20), (None, 10, 20), (3, 100, 0)]
    points = table(
        spark,
        SOURCE_SCHEMAS["geolocation"],
        [(*point, None, None) for point in valid + invalid],
    )
    points.write.parquet(f"{tmp_path}/raw_geolocation.parquet")
    assert_rows(
        dim_geography_robust(spark, str(tmp_path)),
        (1, 4, 10, 20, 5),
        (2, 1, 90, -180, 0),
    )
