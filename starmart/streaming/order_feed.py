"""Streaming jobs that process the order change feed.

A change may be duplicated or arrive months late, and must still be applied exactly once. None of these
jobs uses a watermark, because that would drop late data.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.dates import seconds_between, timestamp_ntz_literal
from starmart.operators.joins import semi_join, may_match
from starmart.operators.ordered import time_bucket, with_next_value
from starmart.plans.lifecycle import OPEN_STATUSES
from starmart.sources.schemas import CHANGE_ORDER, LATENESS_THRESHOLD
from starmart.storage import files
from starmart.storage.merges import AUTO_COMPACTION_THRESHOLD, MergeTable, TotalsTable
from starmart.storage.scratch import Scratch
from starmart.storage.tables import BatchTable
from starmart.streaming.job import StreamJob, deduplicate_stream
from starmart.table_sets import run_concurrently

MILESTONES = ("approved", "shipped", "delivered")


class OrderMilestones(StreamJob):
    """Maintains an accumulating snapshot fact: each order's current status and when it first reached each milestone."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._table = MergeTable(
            spark, f"{folder}/order_milestones", ["order_id"], AUTO_COMPACTION_THRESHOLD
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        milestone_exprs = (
            F.expr(
                f"min(if(order_status = '{status}' AND NOT is_deleted, changed_at, NULL)) AS {status}_at"
            )
            for status in MILESTONES
        )
        updates_by_order = deduplicate_stream(stream, "update_id").groupBy("order_id")
        return updates_by_order.agg(
            F.max(F.struct(*CHANGE_ORDER, "order_status", "is_deleted")).alias(
                "latest"
            ),
            F.count("*").alias("update_count"),
            *milestone_exprs,
        ).select(
            "order_id",
            "latest.order_status",
            "latest.is_deleted",
            "update_count",
            *(f"{status}_at" for status in MILESTONES),
            seconds_between(F.col("shipped_at"), F.col("delivered_at")).alias(
                "transit_seconds"
            ),
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self._table.upsert(batch_df)

    def read(self) -> DataFrame:
        """Return one current row per order."""
        return self._table.read()


class StatusCounts(StreamJob):
    """Counts changes per day and status, and writes those exported after the ``deadline`` to ``late_updates``."""

    _GROUP = ("change_date", "order_status")

    def __init__(
        self, spark: SparkSession, folder: str, deadline: timedelta = LATENESS_THRESHOLD
    ):
        super().__init__(spark, folder)
        self._deadline = deadline
        self.late_updates = BatchTable(spark, f"{folder}/late_updates")
        self._counts = TotalsTable(spark, f"{folder}/status_counts", self._GROUP)

    def transform(self, stream: DataFrame) -> DataFrame:
        return deduplicate_stream(stream.filter("NOT is_deleted"), "update_id")

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        is_late = F.col("exported_at") > F.col("changed_at") + self._deadline
        with Scratch(self.spark) as scratch:
            updates = scratch.keep(batch_df)
            counts = updates.groupBy(
                F.to_date("changed_at").alias("change_date"), "order_status"
            ).agg(
                F.count_if(~is_late).alias("on_time_updates"),
                F.count_if(is_late).alias("late_updates"),
            )
            run_concurrently(
                self.spark,
                lambda: self.late_updates.write(updates.filter(is_late), batch_id),
                lambda: self._counts.add(counts, batch_id),
            )

    def read(self) -> DataFrame:
        """Return the current counts."""
        return self._counts.read()


class StalledOrders(StreamJob):
    """Maintains an alert for every update that left an order open and unchanged for longer than ``timeout``.

    The event-time clock is the latest ``changed_at`` seen. Each batch re-evaluates the orders that it updates
    and those that timed out as it advanced the clock, then raises, closes or retracts their alerts.
    """

    def __init__(
        self, spark: SparkSession, folder: str, timeout: timedelta = timedelta(days=7)
    ):
        super().__init__(spark, folder)
        self._patience = timeout
        self._updates = BatchTable(spark, f"{folder}/updates")
        self._alerts = MergeTable(
            spark, f"{folder}/alerts", ["order_id"], AUTO_COMPACTION_THRESHOLD
        )

    def _advance_clock(
        self, updates: DataFrame, batch_id: int
    ) -> tuple[Column, Column]:
        """Persist the event-time clock after a batch, and return its previous and current values."""
        prev_path = f"{self.folder}/clock/{batch_id - 1}"
        prev_ts = (
            files.read_text(self.spark, prev_path)
            if files.exists(self.spark, prev_path)
            else ""
        )
        now = max(prev_ts, str(updates.agg(F.max("changed_at")).first()[0] or ""))
        files.write_text(self.spark, f"{self.folder}/clock/{batch_id}", now)
        return timestamp_ntz_literal(prev_ts or None), timestamp_ntz_literal(
            now or None
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        columns = ["update_id", "order_id", "order_status", "changed_at"]
        is_open = (
            ~F.col("is_deleted") & F.col("order_status").isin(*OPEN_STATUSES)
        ).alias("is_open")
        updates = self._updates.write(
            batch_df.select(*columns, is_open).sortWithinPartitions("changed_at"),
            batch_id,
        )
        prev_ts, now = self._advance_clock(updates, batch_id)
        history = self._updates.read().drop("batch_id")
        changed_at = F.col("changed_at")
        # Updates are stored sorted by event time, so Parquet min/max statistics skip nearly all of them here.
        timed_out = history.filter("is_open").filter(
            changed_at.between(prev_ts - self._patience, now - self._patience)
        )
        with Scratch(self.spark) as scratch:
            affected_ids = scratch.keep(
                updates.union(timed_out).select("order_id").distinct()
            )
            timeline = semi_join(
                may_match(history, affected_ids, "order_id"), affected_ids, "order_id"
            ).distinct()
            bucket = time_bucket("changed_at")
            with_next = with_next_value(
                timeline,
                ["order_id"],
                CHANGE_ORDER,
                bucket,
                "changed_at",
                "next_changed_at",
            )
            stalled = with_next.filter("is_open").filter(
                F.coalesce("next_changed_at", now) > changed_at + self._patience
            )
            self._alerts.replace(
                affected_ids, stalled.select(*columns, "next_changed_at")
            )

    def read(self) -> DataFrame:
        """Return the alerts. A null ``next_changed_at`` means the alert is still open."""
        return self._alerts.read()
