"""Forecast daily orders per customer state.

Most states have too few daily orders to model individually, so the forecast is top-down: trend and weekly
and yearly seasonality are fitted on total demand, and the result is allocated by each state's recent share.
"""

from datetime import date, timedelta

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.learning.common import write_metrics_report
from starmart.storage.scratch import Scratch
from starmart.storage.sinks import write_table

HALF_LIFE_DAYS = 365


def aggregate_daily_demand(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Count the distinct ``orders`` per ``customer_state`` and ``date``, regardless of status."""
    orders_with_state = orders.join(customers, "customer_id").select(
        "customer_state",
        F.to_date("order_purchase_timestamp").alias("date"),
        "order_id",
    )
    return (
        orders_with_state.dropna()
        .groupBy("customer_state", "date")
        .agg(F.count_distinct("order_id").alias("orders"))
    )


def _encode(days: DataFrame, start: date) -> DataFrame:
    feature_exprs = {"years": f"datediff(date, DATE '{start}') / 365"}
    feature_exprs |= {
        f"weekday_{weekday}": f"weekday(date) = {weekday}" for weekday in range(7)
    }
    feature_exprs |= {
        f"month_{month}": f"month(date) = {month}" for month in range(1, 13)
    }
    encoded = days.selectExpr(
        "*", *(f"{expr} AS {name}" for name, expr in feature_exprs.items())
    )
    return VectorAssembler(
        inputCols=list(feature_exprs), outputCol="features"
    ).transform(encoded)


def _recency_weight(start: date) -> Column:
    return F.pow(0.5, F.datediff(F.lit(start), "date") / HALF_LIFE_DAYS)


def _aggregate_demand_history(history: DataFrame, start: date) -> DataFrame:
    """Return total orders across states as ``label`` for each day before ``start``, zero-filling missing days."""
    calendar = history.agg(F.min("date").alias("first")).select(
        F.explode(F.sequence("first", F.lit(start - timedelta(days=1)))).alias("date")
    )
    totals = history.groupBy("date").agg(F.sum("orders").alias("label"))
    return (
        calendar.join(totals, "date", "left")
        .fillna(0)
        .withColumn("weight", _recency_weight(start))
    )


def forecast_demand(
    demand: DataFrame, folder: str, start: date, days: int = 28
) -> DataFrame:
    """Forecast ``days`` days from ``start`` for each state with earlier demand, training only on that history.

    ``demand`` is the output of ``aggregate_daily_demand``. Each forecast row includes its ``actual_orders``.
    The report compares the sum of squared errors with a baseline that predicts each state's mean.
    """
    horizon = F.explode(
        F.sequence(F.lit(start), F.lit(start + timedelta(days=days - 1)))
    ).alias("date")
    with Scratch(demand.sparkSession) as scratch:
        demand = scratch.keep(demand)
        history = demand.filter(F.col("date") < start)
        total_demand = scratch.keep(_aggregate_demand_history(history, start))
        day_count, weighted_orders = total_demand.selectExpr(
            "count(*)", "sum(label * weight)"
        ).first()
        state_stats = history.groupBy("customer_state").agg(
            (
                F.sum(F.col("orders") * _recency_weight(start)) / F.lit(weighted_orders)
            ).alias("share"),
            (F.sum("orders") / day_count).alias("mean_orders"),
        )
        future_df = state_stats.select("*", horizon)
        if day_count:
            model = LinearRegression(
                solver="normal", weightCol="weight", regParam=0.01
            ).fit(_encode(total_demand, start))
            future_df = model.transform(_encode(future_df, start))
        else:
            future_df = future_df.withColumn("prediction", F.lit(0.0))
        forecast_with_actuals = future_df.join(
            demand, ["customer_state", "date"], "left"
        ).selectExpr(
            "customer_state",
            "date",
            "coalesce(orders, 0) AS actual_orders",
            "share * greatest(prediction, 0) AS forecast_orders",
            "mean_orders",
        )
        forecast = write_table(forecast_with_actuals, f"{folder}/forecast")
    metrics = forecast.selectExpr(
        "sum(pow(forecast_orders - actual_orders, 2)) AS model_error",
        "sum(pow(mean_orders - actual_orders, 2)) AS baseline_error",
    )
    write_metrics_report(metrics, folder)
    return forecast.drop("mean_orders")
