"""Change data capture (CDC) for the orders table: inserts, updates, deletes and late-arriving changes."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from starmart.incremental.changes import ChangeTable, get_latest_changes
from starmart.operators.joins import anti_join
from starmart.sources.schemas import SOURCE_SCHEMAS

_ORDER_COLUMNS = SOURCE_SCHEMAS["orders"].names


def changes_to_orders(changes: DataFrame) -> DataFrame:
    """Convert the latest changes to order rows with a ``last_update_id``, excluding deletes."""
    return changes.filter("NOT is_deleted").selectExpr(
        *_ORDER_COLUMNS, "update_id AS last_update_id"
    )


def _to_baseline_changes(orders: DataFrame) -> DataFrame:
    return orders.selectExpr(
        *_ORDER_COLUMNS,
        "false AS is_deleted",
        "CAST(NULL AS timestamp_ntz) AS changed_at",
        "bigint(NULL) AS update_id"
    )


def _changes(updates: DataFrame) -> DataFrame:
    return updates.select(*_ORDER_COLUMNS, "is_deleted", "changed_at", "update_id")


def apply_order_changes(orders: DataFrame, updates: DataFrame) -> DataFrame:
    """Apply a full change feed. An order's latest change replaces all its rows; other orders are unchanged."""
    unchanged = _to_baseline_changes(anti_join(orders, updates, "order_id"))
    return changes_to_orders(
        unchanged.unionByName(get_latest_changes(_changes(updates), "order_id"))
    )


class OrderStore:
    """An orders table maintained by incremental merges, with the same result as ``apply_order_changes``."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = ChangeTable(spark, path, ["order_id"])

    def load(self, orders: DataFrame) -> None:
        """Write the initial orders snapshot, including duplicates and null ids."""
        self.table.create(_to_baseline_changes(orders))

    def merge(
        self, updates: DataFrame, beforehand: Callable[[DataFrame], None] | None = None
    ) -> None:
        """Merge one batch of changes. See ``ChangeTable.merge``."""
        self.table.merge(_changes(updates), beforehand)

    def read(self) -> DataFrame:
        """Return the current orders."""
        return changes_to_orders(self.table.read())
