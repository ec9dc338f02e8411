"""Incremental load strategies for the sales fact table: append, upsert and monthly partition overwrite."""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.dates import date_key, month_key, month_key_to_date
from starmart.functions.money import money_sum
from starmart.incremental.dimensions import DimensionStore
from starmart.incremental.orders import OrderStore, changes_to_orders
from starmart.operators.joins import may_match
from starmart.plans.facts import (
    fact_rows,
    keyed_orders,
    prefilter_dimensions,
    sales_fact,
)
from starmart.quality.gate import enforce, quality_report
from starmart.quality.rules import Rule
from starmart.storage import files
from starmart.storage.merges import MergeTable
from starmart.storage.scratch import Scratch, materialize
from starmart.storage.tables import BatchTable, PartitionedTable, StoredTable
from starmart.table_sets import Tables, run_concurrently


class StarStore:
    """A persisted star schema whose fact table links each item to the address on its order.

    Args:
        rules: Data quality rules checked against the fact rows of each load or batch and the stored dimensions.
            A violation raises a ``QualityGateError``, and no fact rows from that load or batch are written.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        fact: StoredTable | MergeTable,
        rules: Sequence[Rule] = (),
    ):
        self.spark = spark
        self.dimensions = DimensionStore(spark, folder)
        self.fact = fact
        self._rules = rules

    def read(self) -> dict[str, DataFrame]:
        """Return the six tables by name."""
        return self.dimensions.read() | {"fact_sales": self.fact.read()}

    def gated(self, facts: DataFrame) -> DataFrame:
        """Validate new fact rows against the quality rules and return them."""
        if self._rules:
            facts = materialize(facts)
            enforce(
                quality_report(
                    self.dimensions.read() | {"fact_sales": facts}, self._rules
                )
            )
        return facts

    def _fact_rows(self, sources: Tables) -> DataFrame:
        """Build and validate the fact rows for all orders."""
        return self.gated(sales_fact({**sources, **self.dimensions.read()}))

    def _batch_rows(self, sources: Tables) -> DataFrame:
        """Build the fact rows for a batch of orders. Other tables are scanned but prefiltered before the shuffle."""
        dimensions = self.dimensions.read()
        batch = sources["orders"]
        order_count = batch.count()
        customers = may_match(
            sources["customers"], batch, "customer_id", key_count=order_count
        )
        items = may_match(
            sources["order_items"], batch, "order_id", key_count=order_count
        )
        orders = keyed_orders({**sources, **dimensions, "customers": customers})
        return fact_rows(items, orders, prefilter_dimensions(items, dimensions))

    def _admit_orders(self, sources: Tables) -> DataFrame:
        """Add the dates of ``sources["orders"]`` to the date dimension and return the validated fact rows."""
        add_days = partial(self.dimensions.add_days, sources["orders"])
        _, facts = run_concurrently(
            self.spark, add_days, partial(self._batch_rows, sources)
        )
        return self.gated(facts)


class AppendOnlyStar(StarStore):
    """An append-only star schema. Each load of new orders has its own directory; earlier loads are never rewritten.

    Create the ``dimensions`` before the first load. If the other sources gain rows, call ``add_members``
    on the dimensions before the next load to avoid orphaned foreign keys.
    """

    def __init__(self, spark: SparkSession, folder: str, rules: Sequence[Rule] = ()):
        super().__init__(
            spark, folder, BatchTable(spark, f"{folder}/fact_sales", "load_no"), rules
        )
        self._finished = f"{folder}/finished_loads"

    def append(self, load_no: int, sources: Tables) -> bool:
        """Append the dates and fact rows of ``sources["orders"]``, unless this load is already marked complete.

        Retrying a load that failed before it was marked complete overwrites that load's rows.
        Returns True if the load ran and False if it was skipped.
        """
        if files.exists(self.spark, f"{self._finished}/{load_no}"):
            return False
        self.fact.write(self._admit_orders(sources), load_no)
        self.record_finished(load_no)
        return True

    def record_finished(self, load_no: int) -> None:
        """Write a completion marker so that later runs skip this load."""
        files.write_text(self.spark, f"{self._finished}/{load_no}")


class UpsertStar(StarStore):
    """A star schema whose fact table tracks the order feed: updates, date changes, late arrivals and deletes."""

    def __init__(self, spark: SparkSession, folder: str, rules: Sequence[Rule] = ()):
        super().__init__(
            spark,
            folder,
            MergeTable(spark, f"{folder}/fact_sales", ["order_id"]),
            rules,
        )
        self._changed_orders = OrderStore(spark, f"{folder}/changed_orders")

    def load(self, sources: Tables) -> None:
        """Run the initial load of the dimension and fact tables."""
        self._changed_orders.load(sources["orders"].limit(0))
        self.dimensions.create(sources)
        self.fact.create(self._fact_rows(sources))

    def merge(self, updates: DataFrame, sources: Tables) -> None:
        """Merge one batch of order changes. A failed batch can be retried; replaying a completed one is a no-op."""
        self._changed_orders.merge(
            updates, beforehand=lambda changes: self.replace_orders(changes, sources)
        )

    def replace_orders(self, changes: DataFrame, sources: Tables) -> None:
        """Recompute the fact rows for only the orders in ``changes``, which must have one change per order."""
        self.fact.replace(
            changes,
            self._admit_orders({**sources, "orders": changes_to_orders(changes)}),
        )


class MonthPartitionedStar(StarStore):
    """A star schema with one fact partition per purchase month (``yyyymm``), plus one for null dates."""

    _MONTH = "purchase_month"

    def __init__(self, spark: SparkSession, folder: str, rules: Sequence[Rule] = ()):
        super().__init__(
            spark,
            folder,
            PartitionedTable(spark, f"{folder}/fact_sales", self._MONTH),
            rules,
        )

    def load(self, sources: Tables) -> None:
        """Run the initial load of the dimension and fact tables."""
        self.dimensions.create(sources)
        self.fact.create(self._by_month(self._fact_rows(sources)))

    def backfill(self, sources: Tables, first: date, last: date) -> None:
        """Overwrite only the partitions from the month of ``first`` to the month of ``last``, inclusive."""
        if last < first:
            raise ValueError(
                f"The backfill ends on {last}, before it starts on {first}."
            )
        month_key_range = range(
            first.year * 100 + first.month, last.year * 100 + last.month + 1
        )
        months = [month for month in month_key_range if 1 <= month % 100 <= 12]
        orders = sources["orders"].filter(
            month_key(date_key("order_purchase_timestamp")).isin(months)
        )
        facts = self._by_month(self._admit_orders({**sources, "orders": orders}))
        with Scratch(self.spark) as scratch:
            self.fact.replace_partitions(months, scratch.keep(facts))

    def totals(self) -> DataFrame:
        """Return the fact table's item count, revenue and freight per ``month`` and ``order_status``."""
        grouped = self.fact.read().groupBy(
            month_key_to_date(F.col(self._MONTH)).alias("month"), "order_status"
        )
        return grouped.agg(
            F.count("*").alias("item_count"),
            money_sum("price").alias("revenue"),
            money_sum("freight").alias("freight"),
        )

    def _by_month(self, facts: DataFrame) -> DataFrame:
        return facts.withColumn(self._MONTH, month_key(F.col("date_key")))
