"""Predict the freight cost of an order item."""

from datetime import date

from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.learning.common import (
    TEST_START_DATE,
    safe_log1p,
    write_metrics_report,
    with_features,
)
from starmart.plans.routes import with_distance
from starmart.storage.scratch import Scratch
from starmart.storage.sinks import write_table

_ID_COLUMNS = ("order_id", "product_id", "seller_id")
_INPUT_COLUMNS = ("price", "category", "purchase_date", "distance_km")
# Keeps predictions finite for inputs far outside the training range.
_MAX_LOG_FREIGHT = 20.0


def _numbers() -> dict[str, Column]:
    return {
        "distance": F.col("distance_km"),
        "root_distance": F.sqrt("distance_km"),
        "log_price": safe_log1p("price"),
        "years": F.datediff("purchase_date", F.lit(TEST_START_DATE)) / 365,
    }


def _encode_features(items: DataFrame) -> DataFrame:
    return with_features(items, _numbers(), labels=["category"])


def predict_freight(items: DataFrame, model_path: str) -> DataFrame:
    """Add ``predicted_freight`` using a saved model. Requires price, category, purchase date and distance."""
    scored = LinearRegressionModel.load(model_path).transform(_encode_features(items))
    predicted_freight = F.expm1(
        F.least(F.greatest("prediction", F.lit(0.0)), F.lit(_MAX_LOG_FREIGHT))
    )
    return scored.select(*items.columns, predicted_freight.alias("predicted_freight"))


def train_freight_model(
    sales: DataFrame,
    dim_geography: DataFrame,
    folder: str,
    test_start_date: date = TEST_START_DATE,
) -> DataFrame:
    """Fit and save a freight model on sales before ``test_start_date``, and return predictions for the rest.

    Category, distance and inflation affect freight multiplicatively, so a ridge regression is fitted
    to log freight, which takes one pass over the sales. The report compares the mean absolute error with
    a baseline that always predicts the median. Predictions are null if the training set is empty.
    """
    valid_sales = sales.filter("purchase_date IS NOT NULL AND freight >= 0")
    is_train = F.col("purchase_date") < test_start_date
    test_id_cols = (F.when(~is_train, F.col(name)).alias(name) for name in _ID_COLUMNS)
    with Scratch(sales.sparkSession) as scratch:
        items = scratch.keep(
            with_distance(valid_sales, dim_geography).select(
                *test_id_cols, "freight", *_INPUT_COLUMNS
            )
        )
        train_df = (
            items.filter(is_train)
            .withColumn("label", safe_log1p("freight"))
            .dropna(subset="label")
        )
        test_df = items.filter(~is_train)
        median = train_df.select(F.percentile_approx("freight", 0.5)).first()[0]
        if median is None:
            scored = test_df.withColumn("predicted_freight", F.lit(None).cast("double"))
        else:
            model = LinearRegression(solver="normal", regParam=1e-3).fit(
                _encode_features(train_df)
            )
            model.write().overwrite().save(f"{folder}/model")
            scored = predict_freight(test_df, f"{folder}/model")
        predictions = write_table(
            scored.select(*_ID_COLUMNS, "freight", "predicted_freight"),
            f"{folder}/quotes",
        )
    metrics = predictions.agg(
        F.count("*").alias("scored_rows"),
        F.avg(F.abs(F.col("freight") - F.col("predicted_freight"))).alias(
            "model_error"
        ),
        F.avg(F.abs(F.col("freight") - F.lit(median))).alias("baseline_error"),
    )
    write_metrics_report(metrics, folder)
    return predictions
