"""Test exactly-once semantics of streaming jobs, including when Spark replays a micro-batch after a failure."""

from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException

from starmart.plans.facts import get_sales_from_star
from starmart.plans.retail import sales_of
from starmart.sources.schemas import FEED_SCHEMAS
from starmart.streaming.archives import ArchiveIngest
from starmart.streaming.inbox import read_inbox, replay
from starmart.streaming.items import FactAppender, QualityMonitor, SellerDailySales
from starmart.streaming.matching import OrderItemMatcher, interleave
from starmart.streaming.order_feed import OrderMilestones, StalledOrders, StatusCounts
from tests.shop import at
from tests.support import to_multiset, stop, table


def run_with_restart(job, streams):
    """Process two micro-batches, failing the second after its writes but before its commit, then restart the job."""
    job.catch_up(next(streams))
    stream = next(streams)
    write_batch = job.write_batch
    with patch.object(
        job, "write_batch", lambda batch, batch_id: stop(write_batch(batch, batch_id))
    ):
        with pytest.raises(StreamingQueryException, match="support.Stop"):
            job.catch_up(stream)
    job.catch_up(stream)
    return job


def split_into_two_deliveries(df):
    return replay(df.coalesce(1), deliveries=2)


def replay_with_restart(job, df):
    return run_with_restart(job, split_into_two_deliveries(df))


def test_fact_append(spark, sources, tmp_path):
    job = FactAppender(spark, str(tmp_path))
    job.prepare(sources)
    assert to_multiset(
        get_sales_from_star(replay_with_restart(job, sources["order_items"]).read())
    ) == to_multiset(sales_of(sources))


def test_seller_daily_sales(spark, sources, tmp_path):
    job = replay_with_restart(
        SellerDailySales(spark, str(tmp_path), sources["orders"]),
        sources["order_items"],
    )
    expected = [("s1", 3, 20, 1), ("s1", 1, 30, 3), ("s2", 1, 20, 2), ("s1", 1, 40, 4)]
    assert to_multiset(job.read().drop("purchase_date")) == to_multiset(expected)


def test_quality_monitor(spark, sources, tmp_path):
    items = sources["order_items"]
    job = replay_with_restart(QualityMonitor(spark, str(tmp_path), sources), items)
    accepted = job.accepted.read()
    quarantined = job.quarantine.read()
    assert to_multiset(accepted.select(*items.columns)) + to_multiset(
        quarantined.select(*items.columns)
    ) == to_multiset(items)
    assert dict(quarantined.select("order_id", "broken_rules").collect()) == {
        "o2": ["unknown_product"],
        "o3": ["negative_price"],
        "o9": ["unknown_order"],
        None: ["unknown_product", "unknown_order"],
    }
    assert ("s1", 6, 1, 1, 0, 2, 4) in to_multiset(job.read())


def test_archive_ingest(spark, feeds, tmp_path):
    job = replay_with_restart(
        ArchiveIngest(spark, str(tmp_path)), feeds["source_archives"]
    )
    assert to_multiset(job.read().select("archive_id", "total_rows")) == to_multiset(
        [(-1, 10), (-2, 0), (-3, 0), (-4, 0)]
    )
    assert to_multiset(
        job.tables["quarantine"].read().select("archive_name")
    ) == to_multiset([["cut.zip"], ["flipped.zip"]])
    assert job.tables["orders"].read().count() == 2


def test_order_item_matching(spark, sources, tmp_path):
    items = sources["order_items"]
    orders = sources["orders"].union(sources["orders"].limit(1))
    job = run_with_restart(
        OrderItemMatcher(spark, str(tmp_path)),
        map(
            interleave,
            split_into_two_deliveries(items),
            split_into_two_deliveries(orders),
        ),
    )
    assert to_multiset(job.matches()) == to_multiset(
        items.join(orders, "order_id").select(*job.matches().columns)
    )
    assert to_multiset(job.waiting().select("order_id")) == to_multiset(
        [["o9"], [None]]
    )


def test_order_milestones(spark, feeds, tmp_path):
    job = replay_with_restart(
        OrderMilestones(spark, str(tmp_path)), feeds["order_updates"]
    )
    expected = [
        ("canceled", False, 2, at("2024-05-01")),
        ("shipped", True, 2, None),
        ("approved", False, 2, None),
    ]
    assert to_multiset(
        job.read().select("order_status", "is_deleted", "update_count", "shipped_at")
    ) == to_multiset(expected)


def test_status_counts(spark, feeds, tmp_path):
    job = replay_with_restart(
        StatusCounts(spark, str(tmp_path)), feeds["order_updates"]
    )
    expected = [
        ("canceled", 1, 0),
        ("created", 1, 0),
        ("approved", 1, 0),
        ("shipped", 0, 1),
        (None, 0, 1),
    ]
    assert to_multiset(job.read().drop("change_date")) == to_multiset(expected)
    assert to_multiset(job.late_updates.read().select("update_id")) == to_multiset(
        [[-5], [-4]]
    )


def test_stalled_order_alert_is_raised_on_timeout_then_closed_and_retracted(
    spark, tmp_path
):
    job = StalledOrders(spark, f"{tmp_path}/job")
    schema = FEED_SCHEMAS["order_updates"]

    def apply_update_and_get_alerts(
        update_id: int, order_id: str, status: str, day: int
    ) -> dict:
        event_time = at(f"2024-01-{day:02}")
        update = table(
            spark,
            schema,
            [(update_id, order_id, None, status, None, False, event_time, event_time)],
        )
        update.write.parquet(f"{tmp_path}/inbox", "append")
        job.catch_up(read_inbox(spark, f"{tmp_path}/inbox", schema))
        return dict(job.read().select("update_id", "next_changed_at").collect())

    assert apply_update_and_get_alerts(1, "slow", "shipped", 1) == {}
    assert apply_update_and_get_alerts(2, "other", "delivered", 8) == {}
    assert apply_update_and_get_alerts(3, "other", "delivered", 9) == {1: None}
    assert apply_update_and_get_alerts(4, "slow", "delivered", 20) == {
        1: at("2024-01-20")
    }
    assert apply_update_and_get_alerts(5, "slow", "delivered", 8) == {}
