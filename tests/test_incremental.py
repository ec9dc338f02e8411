"""Tests that incremental loads stay correct when batches are split, replayed or interrupted."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from starmart.incremental.changes import split_into_batches
from starmart.incremental.histories import ProductHistory
from starmart.incremental.orders import OrderStore, apply_order_changes
from starmart.incremental.products import CurrentProducts
from starmart.incremental.stars import AppendOnlyStar, UpsertStar, MonthPartitionedStar
from starmart.incremental.summary import DailySummary
from starmart.operators.joins import union_all
from starmart.plans.facts import get_sales_from_star
from starmart.plans.retail import retail_model, sales_of
from starmart.quality.gate import QualityGateError
from starmart.storage.merges import TotalsTable
from tests.shop import at
from tests.support import to_multiset, get_data_file_mtimes, stopping_after


@pytest.fixture
def updates(feeds):
    return feeds["order_updates"]


@pytest.fixture
def corrected(sources, updates):
    return sources | {"orders": apply_order_changes(sources["orders"], updates)}


@pytest.mark.parametrize("kept", ["true", "update_id = -9", "false"])
def test_batches_contain_each_change_exactly_once(updates, kept):
    assert to_multiset(
        union_all(split_into_batches(updates.filter(kept)))
    ) == to_multiset(updates.filter(kept))


def test_late_and_replayed_changes_do_not_undo_updates_or_deletes(
    spark, sources, updates, corrected, tmp_path
):
    orders = OrderStore(spark, str(tmp_path))
    batches = split_into_batches(updates)
    orders.load(sources["orders"])
    for batch_index in (2, 0, 2, 1, 0):
        orders.merge(batches[batch_index])
    stored = orders.read().collect()
    assert to_multiset(stored) == to_multiset(corrected["orders"])
    statuses = {order.order_id: order.order_status for order in stored}
    assert (statuses["o1"], statuses["o9"], "o2" in statuses) == (
        "canceled",
        "approved",
        False,
    )


def test_retrying_interrupted_summary_refresh_applies_batch_once(
    spark, sources, updates, tmp_path
):
    summary = DailySummary(spark, str(tmp_path))
    summary.load(sources["orders"], sources["order_items"])
    with stopping_after(TotalsTable, "add"):
        summary.refresh(updates, 0)
    summary.refresh(updates, 0)
    assert to_multiset(summary.read()) == to_multiset(
        [
            (date(2024, 1, 1), None, 1, 0, -1),
            (date(2024, 2, 29), "canceled", 2, 20, 2),
            (date(2024, 4, 1), "delivered", 1, 40, 4),
            (date(2024, 6, 14), "approved", 1, 50, 5),
            (None, "lost", 1, -5, 0),
        ]
    )


def test_rejects_unprocessed_batch_with_lower_id(spark, sources, updates, tmp_path):
    summary = DailySummary(spark, str(tmp_path))
    summary.load(sources["orders"], sources["order_items"])
    summary.refresh(updates.filter("order_id = 'o1'"), 2)
    with pytest.raises(ValueError, match="Batch 1 comes after batch 2"):
        summary.refresh(updates, 1)
    summary.refresh(updates, 3)
    assert (date(2024, 6, 14), "approved", 1, 50, 5) in to_multiset(summary.read())


class TestStars:
    def test_incremental_loads_with_new_members_match_full_build(
        self, spark, sources, tmp_path
    ):
        is_first_order = F.col("order_id").eqNullSafe("o1")
        first_load = sources | {
            "orders": sources["orders"].filter(is_first_order),
            "customers": sources["customers"].limit(1),
        }
        second_load = sources | {"orders": sources["orders"].filter(~is_first_order)}
        star = AppendOnlyStar(spark, str(tmp_path))
        star.dimensions.create(first_load)
        star.append(1, first_load)
        mtimes_before = get_data_file_mtimes(tmp_path)
        star.dimensions.add_members(second_load)
        with stopping_after(star.fact, "write"):
            star.append(2, second_load)
        assert [
            star.append(1, first_load),
            star.append(2, second_load),
            star.append(2, second_load),
        ] == [False, True, False]
        assert to_multiset(
            get_sales_from_star(star.read()).drop("load_no")
        ) == to_multiset(sales_of(sources))
        assert mtimes_before.items() <= get_data_file_mtimes(tmp_path).items()

    def test_load_failing_quality_gate_appends_no_fact_rows(
        self, spark, sources, tmp_path
    ):
        star = AppendOnlyStar(spark, str(tmp_path), retail_model().rules)
        star.dimensions.create(sources)
        star.append(
            1, sources | {"orders": sources["orders"].filter("order_id = 'o1'")}
        )
        with pytest.raises(QualityGateError, match="non_negative on fact_sales.price"):
            star.append(
                2, sources | {"orders": sources["orders"].filter("order_id = 'o3'")}
            )
        assert to_multiset(star.fact.read().select("order_id", "load_no")) == {
            ("o1", 1): 2
        }

    def test_retry_completes_interrupted_merge(
        self, spark, sources, updates, corrected, tmp_path
    ):
        star = UpsertStar(spark, str(tmp_path))
        star.load(sources)
        with stopping_after(star.fact, "replace"):
            star.merge(updates, sources)
        star.merge(updates, sources)
        assert to_multiset(get_sales_from_star(star.read())) == to_multiset(
            sales_of(corrected)
        )

    def test_backfill_is_idempotent_and_rewrites_only_target_partitions(
        self, spark, sources, corrected, tmp_path
    ):
        star = MonthPartitionedStar(spark, str(tmp_path))
        star.load(sources)
        january_mtimes = get_data_file_mtimes(
            tmp_path / "fact_sales/purchase_month=202401"
        )
        for _ in range(2):
            star.backfill(corrected, date(2024, 2, 1), date(2024, 3, 1))
            monthly_counts_df = (
                star.totals().groupBy(F.month("month")).sum("item_count")
            )
            assert dict(monthly_counts_df.collect()) == {1: 4, 2: 2, None: 1}
        assert (
            january_mtimes
            and january_mtimes.items() <= get_data_file_mtimes(tmp_path).items()
        )


class TestProducts:
    def test_merge_overwrites_attributes_and_preserves_surrogate_keys(
        self, spark, sources, feeds, tmp_path
    ):
        products = CurrentProducts(spark, str(tmp_path), sources["translation"])
        products.load(sources["products"], sold=sources["order_items"])
        before = {row.product_id: row for row in products.read().collect()}
        products.merge(feeds["product_updates"])
        after = {row.product_id: row for row in products.read().collect()}
        assert [after[product_id].product_key for product_id in before] == [
            row.product_key for row in before.values()
        ]
        assert (before["p9"].category, after["p9"].category) == ("N/A", "3D Printers")
        assert after["p9"].origin == "placeholder"

    def test_late_arriving_change_is_merged_into_history(
        self, spark, sources, feeds, tmp_path
    ):
        def get_version_keys() -> dict:
            return dict(
                history.read()
                .filter("product_id = 'p1'")
                .select("valid_from", "version_key")
                .collect()
            )

        history = ProductHistory(spark, str(tmp_path))
        history.load(sources["products"])
        history.merge(feeds["product_updates"].filter("update_id <> -6"))
        before = get_version_keys()
        history.merge(feeds["product_updates"])
        after = get_version_keys()
        assert before.pop(at("2024-06-01")) != after.pop(at("2024-03-01"))
        assert before == after and len(after) == 2
