"""Backfilling the streaming jobs from an export directory.

Each table is replayed in several deliveries. The job runs in a new directory under ``spark.checkpoint.dir``,
stopping after each delivery and resuming from its checkpoint for the next.
"""

from pyspark.sql import DataFrame, SparkSession

from starmart.plans.facts import get_sales_from_star
from starmart.sources.exports import read_feed, read_source, read_sources
from starmart.storage.scratch import new_scratch_path
from starmart.streaming.archives import ArchiveIngest
from starmart.streaming.inbox import replay
from starmart.streaming.items import FactAppender, QualityMonitor, SellerDailySales
from starmart.streaming.job import StreamJob
from starmart.streaming.matching import OrderItemMatcher, interleave
from starmart.streaming.order_feed import OrderMilestones, StalledOrders, StatusCounts


def _backfill(job: StreamJob, df: DataFrame) -> None:
    for stream in replay(df):
        job.catch_up(stream)


def stream_fact_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append incoming order items to the sales fact table exactly once, and return the stored sales."""
    sources = read_sources(spark, data_dir)
    job = FactAppender(spark, new_scratch_path(spark, "streamed_star"))
    job.prepare(sources)
    _backfill(job, sources["order_items"])
    return get_sales_from_star(job.read())


def stream_archive_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest incoming ZIP archives into seven typed tables, and return the per-archive ingestion ledger."""
    job = ArchiveIngest(spark, new_scratch_path(spark, "ingested"))
    _backfill(job, read_feed(spark, data_dir, "source_archives"))
    return job.read()


def stream_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each seller's daily sales incrementally as items arrive."""
    job = SellerDailySales(
        spark,
        new_scratch_path(spark, "daily_sales"),
        read_source(spark, data_dir, "orders"),
    )
    _backfill(job, read_source(spark, data_dir, "order_items"))
    return job.read()


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate incoming items, quarantine invalid ones, and return the violation counts per seller."""
    job = QualityMonitor(
        spark,
        new_scratch_path(spark, "monitor"),
        read_sources(spark, data_dir, "orders", "products"),
    )
    _backfill(job, read_source(spark, data_dir, "order_items"))
    return job.read()


def stream_order_item_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join streamed items to streamed orders, and return both matched and unmatched items."""
    job = OrderItemMatcher(spark, new_scratch_path(spark, "matching"))
    items, orders = read_sources(spark, data_dir, "order_items", "orders").values()
    for item_stream, order_stream in zip(replay(items), replay(orders)):
        job.catch_up(interleave(item_stream, order_stream))
    return job.read()


def stream_order_milestones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each order's current status and milestone times from the change feed."""
    job = OrderMilestones(spark, new_scratch_path(spark, "milestones"))
    _backfill(job, read_feed(spark, data_dir, "order_updates"))
    return job.read()


def stream_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count status changes per day, separately recording those that arrive more than three days late."""
    job = StatusCounts(spark, new_scratch_path(spark, "status_counts"))
    _backfill(job, read_feed(spark, data_dir, "order_updates"))
    return job.read()


def stream_stalled_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raise an alert when an open order goes more than seven days without a change."""
    job = StalledOrders(spark, new_scratch_path(spark, "stalled_orders"))
    _backfill(job, read_feed(spark, data_dir, "order_updates"))
    return job.read()
