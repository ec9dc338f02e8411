"""Joining items to their orders when both arrive as streams."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.joins import anti_join, may_match
from starmart.storage.tables import BatchTable
from starmart.streaming.job import StreamJob
from starmart.table_sets import run_concurrently


def interleave(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Union the two streams so that they share a checkpoint. Each row holds an ``item`` or an ``order`` struct."""
    item_rows = items.select(
        F.struct("order_id", "order_item_id", "product_id", "price").alias("item")
    )
    return item_rows.unionByName(
        orders.select(F.struct(*orders.columns).alias("order")),
        allowMissingColumns=True,
    )


class OrderItemMatcher(StreamJob):
    """Appends each matching item-order pair once both rows have arrived. Consumes the output of ``interleave``.

    Either side may arrive arbitrarily late and an order may be redelivered, so no row can ever be evicted.
    A stream-stream join would hold both tables in state, put a hot order in a single state partition, and
    could not expose unmatched items. Instead, incoming rows are stored as Parquet and matched with batch joins,
    which shuffle only the earlier rows that a batch may match.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._items = BatchTable(spark, f"{folder}/arrived_items")
        self._orders = BatchTable(spark, f"{folder}/arrived_orders")
        self._matches = BatchTable(spark, f"{folder}/matches")

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        new_items, new_orders = run_concurrently(
            self.spark,
            lambda: self._items.write(
                batch_df.filter(F.isnotnull("item")).select("item.*"), batch_id
            ),
            lambda: self._orders.write(
                batch_df.filter(F.isnotnull("order")).select("order.*"), batch_id
            ),
        )
        all_orders = (
            self._orders.read().filter(F.col("batch_id") <= batch_id).drop("batch_id")
        )
        previous_items = (
            self._items.read().filter(F.col("batch_id") < batch_id).drop("batch_id")
        )
        new_item_matches = new_items.join(
            may_match(all_orders, new_items, "order_id"), "order_id"
        )
        new_order_matches = may_match(previous_items, new_orders, "order_id").join(
            new_orders, "order_id"
        )
        self._matches.write(new_item_matches.unionByName(new_order_matches), batch_id)

    def matches(self) -> DataFrame:
        """Return the matched items with their order columns."""
        return self._matches.read().drop("batch_id")

    def waiting(self) -> DataFrame:
        """Return the items whose order has not arrived yet."""
        return anti_join(
            self._items.read().drop("batch_id"), self._orders.read(), "order_id"
        )

    def read(self) -> DataFrame:
        """Return matched and unmatched items, distinguished by the ``matched`` flag."""
        unmatched = self.waiting().withColumn("matched", F.lit(False))
        return (
            self.matches()
            .withColumn("matched", F.lit(True))
            .unionByName(unmatched, allowMissingColumns=True)
        )
