"""A daily sales summary maintained incrementally from order changes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.money import from_cents, to_cents
from starmart.incremental.orders import OrderStore, changes_to_orders
from starmart.storage.merges import TotalsTable
from starmart.storage.tables import AppendTable
from starmart.table_sets import run_concurrently

MEASURE_COLUMNS = ("item_count", "revenue_cents", "freight_cents")


def aggregate_item_totals(items: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Count the items in each group and sum their revenue and freight in cents."""
    return items.groupBy(*group_cols).agg(
        F.count("*").alias("item_count"),
        F.sum(to_cents("price")).alias("revenue_cents"),
        F.sum(to_cents("freight_value")).alias("freight_cents"),
    )


def cents_to_amounts(totals: DataFrame) -> DataFrame:
    """Convert the cent totals from ``aggregate_item_totals`` to ``revenue`` and ``freight`` amounts."""
    amounts = {
        "revenue": from_cents("revenue_cents"),
        "freight": from_cents("freight_cents"),
    }
    return totals.withColumns(amounts).drop("revenue_cents", "freight_cents")


class DailySummary:
    """Item count, revenue and freight per purchase date and order status.

    Items are pre-aggregated per order once. Each change subtracts the order's totals from its old group
    and adds them to its new group, so unaffected groups are not recomputed.
    """

    _GROUP = ("purchase_date", "order_status")

    def __init__(self, spark: SparkSession, folder: str):
        self._orders = OrderStore(spark, f"{folder}/orders")
        self._order_totals = AppendTable(spark, f"{folder}/order_totals")
        self._summary = TotalsTable(
            spark, f"{folder}/daily_summary", self._GROUP, empty_if="item_count = 0"
        )

    def load(self, orders: DataFrame, items: DataFrame) -> None:
        """Write the initial summary."""
        totals = aggregate_item_totals(items, ["order_id"])
        run_concurrently(
            orders.sparkSession,
            lambda: self._orders.load(orders),
            lambda: self._order_totals.create(totals),
        )
        self._summary.create(self._contributions(orders.withColumn("sign", F.lit(1))))

    def refresh(self, updates: DataFrame, batch_id: int) -> None:
        """Apply one batch of order changes. Retry a failed batch with the same id before using a higher one.

        Raises:
            ValueError: If the batch has changes and a higher batch id already updated the totals. Nothing is modified.
        """

        def apply_deltas(changes: DataFrame) -> None:
            if batch_id < (last_batch_id := self._summary.last_batch()):
                raise ValueError(
                    f"Batch {batch_id} comes after batch {last_batch_id}; give it a higher id."
                )
            retractions = (
                self._orders.read()
                .join(changes, "order_id", "left_semi")
                .withColumn("sign", F.lit(-1))
            )
            additions = changes_to_orders(changes).withColumn("sign", F.lit(1))
            self._summary.add(
                self._contributions(retractions.unionByName(additions)), batch_id
            )

        self._orders.merge(updates, beforehand=apply_deltas)

    def read(self) -> DataFrame:
        """Return the current summary."""
        return cents_to_amounts(self._summary.read())

    def _contributions(self, signed_orders: DataFrame) -> DataFrame:
        return (
            signed_orders.join(self._order_totals.read(), "order_id")
            .groupBy(
                F.to_date("order_purchase_timestamp").alias("purchase_date"),
                "order_status",
            )
            .agg(*(F.expr(f"sum(sign * {name}) AS {name}") for name in MEASURE_COLUMNS))
        )
