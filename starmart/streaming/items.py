"""Streaming jobs that process order items."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.incremental.stars import StarStore
from starmart.incremental.summary import cents_to_amounts, aggregate_item_totals
from starmart.operators.joins import may_match
from starmart.plans.facts import batch_fact_rows, keyed_orders
from starmart.quality.gate import with_rule_violations
from starmart.quality.rules import ForeignKey, NonNegative, Rule
from starmart.storage.merges import TotalsTable
from starmart.storage.scratch import Scratch
from starmart.storage.tables import AppendTable, BatchTable
from starmart.streaming.job import StreamJob
from starmart.table_sets import Tables, run_concurrently

ITEM_RULES = {
    "unknown_product": ForeignKey("order_items", "product_id", "products"),
    "unknown_order": ForeignKey("order_items", "order_id", "orders"),
    "negative_price": NonNegative("order_items", "price"),
}


class FactAppender(StreamJob):
    """Appends fact rows for incoming items to a stored star schema whose other sources are static.

    Args:
        rules: See ``StarStore``. A violation stops the stream before the batch is written.
    """

    def __init__(self, spark: SparkSession, folder: str, rules: Sequence[Rule] = ()):
        super().__init__(spark, folder)
        self._star = StarStore(
            spark, folder, BatchTable(spark, f"{folder}/fact_sales"), rules
        )
        self._orders = AppendTable(spark, f"{folder}/keyed_orders")

    def prepare(self, sources: Tables) -> None:
        """Precompute and store the dimensions and every order's keys to avoid recomputing them per batch."""
        self._star.dimensions.create(sources)
        self._orders.create(keyed_orders({**sources, **self._star.dimensions.read()}))

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        fact_df = batch_fact_rows(
            batch_df, self._orders.read(), self._star.dimensions.read()
        )
        self._star.fact.write(self._star.gated(fact_df), batch_id)

    def read(self) -> dict[str, DataFrame]:
        """Return the six tables of the star schema by name."""
        return {name: df.drop("batch_id") for name, df in self._star.read().items()}


class SellerDailySales(StreamJob):
    """Maintains item count, revenue and freight totals per purchase date and seller.

    The totals are stored in a table rather than in streaming state, so arbitrarily late items can
    still update their date at no extra cost.
    """

    _GROUP = ("purchase_date", "seller_id")

    def __init__(self, spark: SparkSession, folder: str, orders: DataFrame):
        super().__init__(spark, folder)
        self._order_days = orders.selectExpr(
            "order_id", "to_date(order_purchase_timestamp) AS purchase_date"
        ).dropna()
        self._totals = TotalsTable(spark, f"{folder}/daily_sales", self._GROUP)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        items_with_date = batch_df.join(
            may_match(self._order_days, batch_df, "order_id"), "order_id"
        )
        self._totals.add(aggregate_item_totals(items_with_date, self._GROUP), batch_id)

    def read(self) -> DataFrame:
        """Return the current totals."""
        return cents_to_amounts(self._totals.read())


class QualityMonitor(StreamJob):
    """Routes incoming items to ``accepted`` or, with their violations, to ``quarantine``, and counts them per seller.

    Args:
        parents: The ``orders`` and ``products`` tables referenced by the items' foreign keys.
    """

    def __init__(self, spark: SparkSession, folder: str, parents: Tables):
        super().__init__(spark, folder)
        self._parents = parents
        self.accepted = BatchTable(spark, f"{folder}/accepted")
        self.quarantine = BatchTable(spark, f"{folder}/quarantine")
        self._counts = TotalsTable(spark, f"{folder}/seller_counts", ["seller_id"])

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        is_valid = F.array_size("broken_rules") == 0
        foreign_keys = (
            rule for rule in ITEM_RULES.values() if isinstance(rule, ForeignKey)
        )
        parents = {
            fk.parent: may_match(self._parents[fk.parent], batch_df, fk.column)
            for fk in foreign_keys
        }
        with Scratch(self.spark) as scratch:
            checked_df = scratch.keep(
                with_rule_violations(batch_df, parents, ITEM_RULES, scratch)
            )
            counts = checked_df.groupBy("seller_id").agg(
                F.count("*").alias("checked_rows"),
                *(
                    F.count_if(F.array_contains("broken_rules", name)).alias(name)
                    for name in ITEM_RULES
                ),
                F.count_if(~is_valid).alias("quarantined_rows"),
                F.count_if(is_valid).alias("accepted_rows"),
            )
            run_concurrently(
                self.spark,
                lambda: self.accepted.write(
                    checked_df.filter(is_valid).drop("broken_rules"), batch_id
                ),
                lambda: self.quarantine.write(checked_df.filter(~is_valid), batch_id),
                lambda: self._counts.add(counts, batch_id),
            )

    def read(self) -> DataFrame:
        """Return the current counts per seller."""
        return self._counts.read()
