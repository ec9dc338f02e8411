"""Change data capture (CDC) feeds. Each row is the full record after a change, and the latest change per key wins."""

from collections.abc import Callable
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.dates import timestamp_ntz_literal
from starmart.operators.joins import join_null_safe, may_match
from starmart.operators.ordered import max_row_per_key
from starmart.sources.schemas import CHANGE_ORDER
from starmart.storage.merges import MergeTable


def split_into_batches(
    feed: DataFrame, count: int = 3, time: str = "exported_at"
) -> list[DataFrame]:
    """Split a feed's backlog into ``count`` batches covering consecutive, equal-length intervals of ``time``."""
    min_ts, max_ts = feed.agg(F.min(time), F.max(time)).first()
    if min_ts is None:
        return [feed] * count
    lower_bounds = [
        F.col(time) >= timestamp_ntz_literal(min_ts + (max_ts - min_ts) * i / count)
        for i in range(count)
    ]
    return [
        feed.filter(start & ~end)
        for start, end in pairwise([*lower_bounds, F.lit(False)])
    ]


def get_latest_changes(updates: DataFrame, key: str) -> DataFrame:
    """Return the latest change for each key, breaking timestamp ties by highest update id."""
    return max_row_per_key(updates, [key], CHANGE_ORDER)


class ChangeTable(MergeTable):
    """A table that stores the latest change per key. Rows that predate the feed have a null ``update_id``.

    Deletes are kept as tombstones, so a late-arriving older change cannot overwrite a newer one or restore a record.
    """

    def merge(
        self, updates: DataFrame, beforehand: Callable[[DataFrame], None] | None = None
    ) -> None:
        """Upsert the changes in a batch that supersede the stored ones. Duplicate and stale changes are ignored.

        Args:
            beforehand: Pre-commit callback that receives these changes to update other tables. They are committed
                only after it returns, so retrying a partially applied batch passes them to it again.
        """
        order_by = [name for name in CHANGE_ORDER if name not in self.key]
        stored = (
            self.read_unmerged()
            .filter("update_id IS NOT NULL")
            .selectExpr(*self.key, *order_by, "true AS stored")
        )
        keys = updates.select(*self.key)
        matched = join_null_safe(
            may_match(stored, keys, *self.key), keys.distinct(), self.key, "left_semi"
        )
        latest = max_row_per_key(
            updates.unionByName(matched, allowMissingColumns=True),
            self.key,
            [*order_by, "stored"],
        )
        self.upsert(
            latest.filter("stored IS NULL").drop("stored"), beforehand=beforehand
        )
