"""Tests for the ML models: holdout accuracy, data leakage and minimal input."""

import json
from datetime import date
from itertools import islice
from unittest.mock import patch

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from starmart.learning import queries, recommendations
from starmart.learning.cancellations import compute_roc_auc, train_cancellation_model
from starmart.learning.categories import (
    FEATURES,
    predict_categories,
    propose_categories,
)
from starmart.learning.demand import forecast_demand
from starmart.learning.freight import train_freight_model
from starmart.learning.recommendations import recommend_products
from starmart.learning.segments import segment_buyers
from starmart.plans.expected_sql import SALES
from starmart.plans.facts import get_sales_from_sources
from starmart.plans.retail import with_dimension_members
from starmart.reports.customers import RFM_MEASURES
from starmart.storage.scratch import materialize
from tests.support import to_multiset, run_sql, table

SPLIT = date(2024, 7, 1)
DEMAND_SQL = """
SELECT customer_state, order_purchase_timestamp::DATE AS date, count(DISTINCT order_id) AS orders
FROM raw_orders JOIN raw_customers USING (customer_id) GROUP BY 1, 2 HAVING orders > 0"""


def to_pandas(df) -> pd.DataFrame:
    return pd.DataFrame(df.collect(), columns=df.columns)


def sql_to_pandas(data_dir: str, sql: str) -> pd.DataFrame:
    columns, rows = run_sql(data_dir, sql)
    return pd.DataFrame(rows, columns=columns)


@pytest.fixture(scope="module")
def large(data_root) -> str:
    return f"{data_root}/sf0.1"


@pytest.fixture(scope="module")
def earlier_and_later(large) -> tuple[pd.DataFrame, pd.DataFrame]:
    sales = sql_to_pandas(large, SALES).dropna(subset="purchase_date")
    return sales[sales.purchase_date < SPLIT], sales[sales.purchase_date >= SPLIT]


class TestAccuracy:
    def test_freight_model_beats_median_baseline(self, spark, large, earlier_and_later):
        train, holdout = (sales[sales.freight >= 0] for sales in earlier_and_later)
        predictions = to_pandas(queries.freight_estimate_model(spark, large))
        assert sorted(zip(predictions.order_id, predictions.freight)) == sorted(
            zip(holdout.order_id, holdout.freight)
        )
        assert predictions.predicted_freight.between(0, 1e9).all()
        baseline_mae = (holdout.freight - train.freight.median()).abs().mean()
        assert (
            predictions.freight - predictions.predicted_freight
        ).abs().mean() <= 0.75 * baseline_mae

    def test_canceled_orders_get_higher_risk_scores(
        self, spark, large, earlier_and_later
    ):
        train, holdout = (
            sales[sales.order_status.isin(["delivered", "canceled"])]
            for sales in earlier_and_later
        )
        risk_df = queries.cancellation_risk_model(spark, large)
        scored = to_pandas(risk_df)
        assert sorted(scored.order_id) == sorted(
            {*holdout.order_id} - {*train.order_id}
        )
        assert scored.risk.between(0, 1).all()
        margins = np.subtract.outer(
            scored.risk[scored.canceled].values, scored.risk[~scored.canceled].values
        )
        auc = (np.sign(margins).mean() + 1) / 2
        assert auc >= 0.65
        assert compute_roc_auc(risk_df).first().area_under_roc == pytest.approx(auc)

    def test_category_model_beats_majority_class_baseline(self, spark, large):
        products = to_pandas(queries.product_category_fill(spark, large))
        labeled = products.dropna(subset="known_category")
        assert products.product_id.is_unique and {*products.predicted_category} <= {
            *labeled.known_category
        }
        baseline_accuracy = labeled.known_category.value_counts(normalize=True).max()
        assert (
            labeled.known_category == labeled.predicted_category
        ).mean() >= baseline_accuracy + 0.15

    def test_segments_have_low_within_cluster_variance(self, spark, large):
        buyers = to_pandas(queries.customer_segments(spark, large))
        log_rfm = np.log1p(buyers[list(RFM_MEASURES)].clip(lower=0))
        features = (log_rfm - log_rfm.mean()) / log_rfm.std(ddof=0)
        squared_distances = (
            (features.values[:, None] - features.groupby(buyers.segment).mean().values)
            ** 2
        ).sum(axis=2)
        assert {*buyers.segment} == {0, 1, 2, 3, 4}
        assert (squared_distances.argmin(axis=1) == buyers.segment).mean() >= 0.95
        assert (
            squared_distances[buyers.index, buyers.segment].sum()
            <= 0.4 * (features.values**2).sum()
        )

    def test_recommendations_exclude_past_purchases_and_meet_popularity_baseline(
        self, spark, large, earlier_and_later
    ):
        train, holdout = (
            s[["customer_unique_id", "product_id"]].dropna().drop_duplicates()
            for s in earlier_and_later
        )
        train_items, holdout_items = (
            sales.groupby("customer_unique_id").product_id.agg(set)
            for sales in (train, holdout)
        )
        popular = (
            train.product_id.value_counts()
            .sort_index()
            .sort_values(ascending=False, kind="stable")
            .index
        )
        recommended = to_pandas(queries.product_recommendations(spark, large))
        rankings = recommended.pivot(index="customer_unique_id", columns="position")
        model_recs = dict(zip(rankings.index, map(set, rankings.product_id.values)))
        assert model_recs.keys() == {*train_items.index} and list(
            rankings.score.columns
        ) == [1, 2, 3, 4, 5]
        assert all(
            len(model_recs[buyer] - products) == 5
            for buyer, products in train_items.items()
        )
        assert (np.diff(rankings.score.values) <= 0).all()
        returning_buyers = train_items.index.intersection(holdout_items.index)
        baseline_recs = {
            buyer: {*islice((p for p in popular if p not in train_items[buyer]), 5)}
            for buyer in returning_buyers
        }
        model_hits, baseline_hits = (
            sum(bool(recs[buyer] & holdout_items[buyer]) for buyer in returning_buyers)
            for recs in (model_recs, baseline_recs)
        )
        assert model_hits >= baseline_hits

    def test_forecast_beats_per_state_mean_baseline(self, spark, large):
        start = date(2024, 12, 4)
        demand = sql_to_pandas(large, DEMAND_SQL).dropna()
        state_means = (
            demand[demand.date < start].groupby("customer_state").orders.sum()
            / (start - date(2022, 1, 1)).days
        )
        forecast = to_pandas(queries.demand_forecast(spark, large)).merge(
            demand, how="left"
        )
        assert (
            len(forecast) == 28 * len(state_means)
            and (forecast.forecast_orders >= 0).all()
        )
        assert (forecast.actual_orders == forecast.orders.fillna(0)).all()
        assert forecast.forecast_orders.sum() == pytest.approx(
            forecast.actual_orders.sum(), rel=0.35
        )
        baseline_sse = (
            (forecast.customer_state.map(state_means) - forecast.actual_orders) ** 2
        ).sum()
        assert (
            (forecast.forecast_orders - forecast.actual_orders) ** 2
        ).sum() < baseline_sse


@pytest.mark.parametrize(
    ("train", "outcome", "other_value"),
    [
        (train_freight_model, "freight", 999.0),
        (train_cancellation_model, "order_status", "canceled"),
    ],
    ids=["freight", "cancellations"],
)
class TestTinyInput:
    SPLIT = date(2024, 2, 1)

    @pytest.fixture
    def inputs(self, sources):
        tables = with_dimension_members(sources)
        return (
            materialize(
                get_sales_from_sources(tables).withColumn(
                    "order_status", F.lit("delivered")
                )
            ),
            tables["dim_geography"],
        )

    def test_holdout_labels_do_not_affect_predictions(
        self, inputs, tmp_path, train, outcome, other_value
    ):
        sales_df, geography_df = inputs
        modified_label = F.when(
            F.col("purchase_date") < self.SPLIT, F.col(outcome)
        ).otherwise(other_value)
        original_preds, modified_preds = (
            sorted(
                row[-1]
                for row in train(df, geography_df, str(tmp_path), self.SPLIT).collect()
            )
            for df in (sales_df, sales_df.withColumn(outcome, modified_label))
        )
        assert (
            original_preds
            and np.isfinite(original_preds).all()
            and original_preds == pytest.approx(modified_preds)
        )

    def test_empty_training_set_yields_null_predictions(
        self, inputs, tmp_path, train, outcome, other_value
    ):
        assert {
            row[-1] for row in train(*inputs, str(tmp_path), date(2000, 1, 1)).collect()
        } == {None}


class TestCategories:
    @pytest.mark.parametrize("categories_per_pass", [1, 100])
    def test_prediction_excludes_own_label(self, spark, categories_per_pass):
        products = {
            "a": ("small", 1),
            "b": ("small", 2),
            "c": ("large", 50),
            "d": ("large", 51),
            "e": ("own", 55),
        }
        schema = ", ".join(
            [
                "product_id string, known_category string",
                *(f"{name} double" for name in FEATURES),
            ]
        )
        rows = [
            (name, category, None, *[float(size)] * 4)
            for name, (category, size) in products.items()
        ]
        predictions = (
            predict_categories(table(spark, schema, rows), categories_per_pass)
            .orderBy("product_id")
            .collect()
        )
        assert [row.predicted_category for row in predictions] == ["small"] * 2 + [
            "large"
        ] * 3

    def test_no_labeled_products_yields_null_predictions(self, sources, tmp_path):
        unlabeled_df = sources["products"].where("product_category_name IS NULL")
        assert to_multiset(
            propose_categories(unlabeled_df, sources["order_items"], str(tmp_path))
        ) == to_multiset([("p3", None, None)])


class TestSegments:
    SCHEMA = "recency_days int, frequency long, monetary double"

    def test_segments_are_independent_of_row_order(self, spark, tmp_path):
        buyers_df = table(
            spark,
            self.SCHEMA,
            [(n * 7 % 300, n % 4 + 1, n * n % 997 - 5.0) for n in range(300)],
        )
        assert to_multiset(segment_buyers(buyers_df, str(tmp_path))) == to_multiset(
            segment_buyers(buyers_df.repartition(5), str(tmp_path))
        )

    def test_similar_buyers_with_one_outlier_populate_all_segments(
        self, spark, tmp_path
    ):
        buyers_df = table(
            spark,
            self.SCHEMA,
            [(1, 1, 10_000.0), *((1, 1, 100 + cents / 100) for cents in range(200))],
        )
        assert (
            len(to_multiset(segment_buyers(buyers_df, str(tmp_path)).select("segment")))
            == 5
        )

    @pytest.mark.parametrize("count", [0, 3])
    def test_identical_buyers_share_a_segment(self, spark, tmp_path, count):
        buyers_df = table(spark, self.SCHEMA, [(1, 1, 9.9)] * count)
        assert to_multiset(
            segment_buyers(buyers_df, str(tmp_path)).select("segment")
        ) == to_multiset([[0]] * count)


def test_recommends_remaining_products_when_buyer_has_purchased_nearly_all(
    spark, tmp_path
):
    collector_rows = [
        ("collector", f"p{n:04}", f"o{n}", date(2024, 1, 1)) for n in range(1500)
    ]
    guest_rows = [
        ("guest", "x", "a", date(2024, 1, 1)),
        ("guest", "y", "a", date(2024, 1, 1)),
    ]
    holdout_rows = [("collector", "y", "b", SPLIT), ("guest", "unseen", "c", SPLIT)]
    schema = "customer_unique_id string, product_id string, order_id string, purchase_date date"
    recs_df = recommend_products(
        table(spark, schema, collector_rows + guest_rows + holdout_rows),
        str(tmp_path),
        count=3,
    )
    expected = [
        ("collector", 1, "x"),
        ("collector", 2, "y"),
        *(("guest", n + 1, f"p{n:04}") for n in range(3)),
    ]
    assert to_multiset(recs_df.drop("score")) == to_multiset(expected)
    assert json.loads(next(tmp_path.glob("report/*.json")).read_text()) == {
        "model_hits": 1,
        "baseline_hits": 1,
    }


def test_keeps_low_confidence_rules_for_product_with_many_pairs(spark, tmp_path):
    day = date(2024, 1, 1)
    paired_rows = [
        (f"u{n}", product, f"o{n}", day)
        for n in range(200)
        for product in ("hub", f"p{n // 2:03}")
    ]
    popular_rows = [(f"v{n}", f"star{n // 3}", f"s{n}", day) for n in range(15)]
    schema = "customer_unique_id string, product_id string, order_id string, purchase_date date"
    recs_df = recommend_products(
        table(spark, schema, [*paired_rows, *popular_rows, ("new", "hub", "n", day)]),
        str(tmp_path),
    )
    new_buyer_recs = (
        recs_df.where("customer_unique_id = 'new'").orderBy("position").collect()
    )
    assert [row.product_id for row in new_buyer_recs] == [f"p{n:03}" for n in range(5)]


def test_forecast_carries_single_day_forward_and_ignores_holdout_data(spark, tmp_path):
    rows = [("AA", date(2024, 6, 30), 4), ("AA", SPLIT, 1000), ("BB", SPLIT, 1)]
    demand_df = table(spark, "customer_state string, date date, orders long", rows)
    assert to_multiset(
        forecast_demand(demand_df, str(tmp_path), SPLIT, days=1)
    ) == to_multiset([("AA", SPLIT, 1000, 4)])
    assert forecast_demand(demand_df, str(tmp_path), date(2000, 1, 1)).isEmpty()


def test_rules_are_mined_on_numeric_ids_and_ties_break_by_lowest_product_id(
    spark, tmp_path
):
    rows = [(f"u{n}", f"p{n}", f"o{n}", date(2024, 1, 1)) for n in (9, 10, 2, 30)]
    sales_df = table(
        spark,
        "customer_unique_id string, product_id string, order_id string, purchase_date date",
        rows,
    )
    with patch.object(
        recommendations, "association_rules", wraps=recommendations.association_rules
    ) as rules_spy:
        recs_df = recommend_products(sales_df, str(tmp_path), count=1)
    assert "string" not in dict(rules_spy.call_args.args[0].dtypes).values()
    assert to_multiset(recs_df) == to_multiset(
        [
            ("u10", 1, "p2", 0.25),
            *((buyer, 1, "p10", 0.25) for buyer in ("u2", "u30", "u9")),
        ]
    )
