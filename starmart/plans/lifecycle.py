"""Order status snapshots and transitions derived from the change feed."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.dates import seconds_between
from starmart.operators.ordered import max_row_per_key, time_bucket, with_next_value
from starmart.plans.facts import get_latest_orders
from starmart.sources.schemas import CHANGE_ORDER

# Statuses of in-progress orders, in lifecycle order.
OPEN_STATUSES = ("created", "approved", "invoiced", "processing", "shipped")
# Terminal order statuses.
FINAL_STATUSES = ("delivered", "canceled", "unavailable")


def build_status_snapshots(orders: DataFrame, updates: DataFrame) -> DataFrame:
    """Build a periodic snapshot fact: the ``order_count`` in each status at the end of every day.

    An order has its exported status from its purchase date until its first change, and then follows the feed.
    Exported rows are deduplicated as in the order fact. An order is excluded while it is deleted or has no
    purchase timestamp. Snapshots run through the date of the last purchase or change, and zero counts are omitted.

    Counts are a running sum of deltas: +1 on the day an order enters a status and -1 on the day of its next
    change. This avoids exploding each order into one row per day.
    """
    has_purchase_time = F.isnotnull("order_purchase_timestamp")
    initial_states = get_latest_orders(orders).withColumns(
        {"day": F.to_date("order_purchase_timestamp"), "counts": has_purchase_time}
    )
    changes = updates.withColumns(
        {
            "day": F.to_date("changed_at"),
            "counts": has_purchase_time & ~F.col("is_deleted"),
        }
    )
    state_columns = ["order_id", "day", "order_status", "counts"]
    end_of_day_states = max_row_per_key(
        changes.select(*state_columns, *CHANGE_ORDER), ["order_id", "day"], CHANGE_ORDER
    )
    states = initial_states.select(state_columns).unionByName(
        end_of_day_states, allowMissingColumns=True
    )
    daily_deltas = (
        states.withColumn(
            "next_day",
            F.lead("day").over(Window.partitionBy("order_id").orderBy("changed_at")),
        )
        .filter("counts AND (next_day IS NULL OR day < next_day)")
        .selectExpr("order_status", "stack(2, day, 1, next_day, -1) AS (day, step)")
        .filter("day IS NOT NULL")
        .groupBy("order_status", "day")
        .agg(F.sum("step").alias("step"))
    )
    window = Window.partitionBy("order_status").orderBy("day")
    event_times = updates.select("changed_at").union(
        orders.select("order_purchase_timestamp")
    )
    last_day = event_times.select(F.to_date(F.max("changed_at"))).scalar()
    running_counts = daily_deltas.withColumns(
        {
            "order_count": F.sum("step").over(window),
            "until": F.lead("day").over(window) - 1,
        }
    )
    days = F.explode(F.sequence("day", F.coalesce("until", last_day)))
    return running_counts.filter("order_count > 0").select(
        days.alias("date"), "order_status", "order_count"
    )


def _status_rank(status_column: str) -> Column:
    """Return the rank of a status in the order lifecycle, or null for an unknown status."""
    position = F.nullifzero(
        F.array_position(F.lit(list(OPEN_STATUSES)), F.col(status_column))
    )
    return F.when(
        F.col(status_column).isin(*FINAL_STATUSES), len(OPEN_STATUSES) + 1
    ).otherwise(position)


def count_status_transitions(updates: DataFrame) -> DataFrame:
    """Count transitions for each pair of statuses, and compute the ``mean_hours`` between the two changes.

    Transitions to an earlier stage are flagged as ``backwards`` and suggest an upstream error. Deletes are ignored.
    """
    changes = (
        updates.filter("NOT is_deleted")
        .select("order_id", *CHANGE_ORDER, "order_status")
        .distinct()
    )
    events = changes.withColumn("change", F.struct("changed_at", "order_status"))
    event_pairs = with_next_value(
        events, ["order_id"], CHANGE_ORDER, time_bucket("changed_at"), "change", "next"
    )
    elapsed_seconds = seconds_between(F.col("changed_at"), F.col("next.changed_at"))
    return (
        event_pairs.filter(
            "next IS NOT NULL AND next.order_status IS DISTINCT FROM order_status"
        )
        .groupBy(
            F.col("order_status").alias("from_status"),
            F.col("next.order_status").alias("to_status"),
        )
        .agg(
            F.count("*").alias("transitions"),
            (F.avg(elapsed_seconds) / 3600).alias("mean_hours"),
        )
        .withColumn(
            "backwards", _status_rank("to_status") < _status_rank("from_status")
        )
    )
