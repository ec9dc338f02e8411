"""Rank new orders by cancellation risk."""

from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.learning.common import (
    TEST_START_DATE,
    safe_log1p,
    write_metrics_report,
    with_features,
)
from starmart.operators.ordered import with_running_sums
from starmart.plans.routes import with_distance
from starmart.reports import measures
from starmart.storage.scratch import Scratch
from starmart.storage.sinks import write_table


def build_order_features(sales: DataFrame, dim_geography: DataFrame) -> DataFrame:
    """Return the features known at purchase time and the ``canceled`` label for each delivered or canceled order."""
    closed_sales = sales.filter(
        "purchase_date IS NOT NULL AND order_status IN ('delivered', 'canceled')"
    )
    by_order = with_distance(closed_sales, dim_geography).groupBy("order_id")
    return by_order.agg(
        F.some(F.col("order_status") == "canceled").alias("canceled"),
        F.min("purchase_date").alias("purchase_date"),
        measures.item_count(),
        measures.revenue(),
        F.avg("distance_km").alias("distance_km"),
        F.avg("photo_count").alias("photo_count"),
    )


def _encode(orders: DataFrame) -> DataFrame:
    log_features = {
        name: safe_log1p(name) for name in ("item_count", "revenue", "photo_count")
    }
    return with_features(orders, {**log_features, "distance": F.col("distance_km")})


def score_risk(orders: DataFrame, model_path: str) -> DataFrame:
    """Score orders with a saved model, adding a ``risk`` from 0 to 1. Expects ``build_order_features`` columns."""
    scored = LogisticRegressionModel.load(model_path).transform(_encode(orders))
    return scored.select(
        *orders.columns, vector_to_array("probability")[1].alias("risk")
    )


def compute_roc_auc(scored: DataFrame) -> DataFrame:
    """Return the exact ``area_under_roc``: how often a canceled order outranks a delivered one, ties counting half."""
    class_counts = scored.groupBy("risk").agg(
        F.count_if("canceled").alias("bad"), F.expr("count_if(NOT canceled) AS good")
    )
    cumulative_counts = with_running_sums(
        class_counts, [], ["risk"], F.floor(F.col("risk") * 10_000), {"below": "good"}
    )
    return cumulative_counts.selectExpr(
        "coalesce(sum(bad), 0) AS canceled_orders",
        "coalesce(sum(good), 0) AS delivered_orders",
        "try_divide(sum(bad * (below + good / 2)), double(sum(bad)) * sum(good)) AS area_under_roc",
    )


def train_cancellation_model(
    sales: DataFrame,
    dim_geography: DataFrame,
    folder: str,
    test_start_date: date = TEST_START_DATE,
) -> DataFrame:
    """Fit and save a logistic regression on orders before ``test_start_date``, and return the ``risk`` for the rest.

    The report contains the ROC AUC on the test set. Risks are null if the training set is empty.
    """
    is_train = F.col("purchase_date") < test_start_date
    with Scratch(sales.sparkSession) as scratch:
        orders = scratch.keep(build_order_features(sales, dim_geography))
        train_df = orders.filter(is_train)
        test_df = orders.filter(~is_train)
        if train_df.isEmpty():
            scored = test_df.withColumn("risk", F.lit(None).cast("double"))
        else:
            train_examples = _encode(train_df).withColumn(
                "label", F.col("canceled").cast("double")
            )
            model = LogisticRegression(family="binomial", regParam=1e-3, tol=1e-4).fit(
                train_examples
            )
            model.write().overwrite().save(f"{folder}/model")
            scored = score_risk(test_df, f"{folder}/model")
        risks = write_table(
            scored.select("order_id", "canceled", "risk"), f"{folder}/risks"
        )
    write_metrics_report(compute_roc_auc(risks), folder)
    return risks
