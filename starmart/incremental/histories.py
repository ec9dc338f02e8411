"""SCD Type 2 histories of products and customer addresses, and point-in-time lookups for sales."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.dates import timestamp_ntz_literal
from starmart.incremental.changes import ChangeTable
from starmart.incremental.products import deduplicate_catalog
from starmart.operators.history import as_of_lookup, build_scd2_versions
from starmart.operators.joins import join_skew_aware, semi_join
from starmart.operators.keys import with_stable_key, with_surrogate_key
from starmart.operators.ordered import max_row_per_key
from starmart.storage.merges import MergeTable
from starmart.storage.scratch import Scratch

# The catalog has no timestamps, so its rows get a sentinel date that precedes every sale.
CATALOG_VALID_FROM = "1900-01-01 00:00:00"

_SURROGATE_KEY = "version_key"
_TRACKED_COLUMNS = ("category_name", "photo_count")
_VERSION_COLUMNS = ("product_id", "valid_from")


def _states(changes: DataFrame) -> DataFrame:
    return changes.selectExpr(
        "product_id",
        "changed_at",
        "update_id",
        "product_category_name AS category_name",
        "product_photos_qty AS photo_count",
    )


def _catalog_states(products: DataFrame) -> DataFrame:
    cdc_defaults = {
        "changed_at": timestamp_ntz_literal(CATALOG_VALID_FROM),
        "update_id": F.lit(None).cast("long"),
    }
    return _states(deduplicate_catalog(products).withColumns(cdc_defaults))


def _versions(states: DataFrame) -> DataFrame:
    timeline = max_row_per_key(states, ["product_id", "changed_at"], ["update_id"])
    return build_scd2_versions(timeline, "product_id", "changed_at", _TRACKED_COLUMNS)


def product_versions(products: DataFrame, updates: DataFrame) -> DataFrame:
    """Build the full SCD2 history of product category names and photo counts in one batch, without surrogate keys."""
    return _versions(_catalog_states(products).unionByName(_states(updates)))


class ProductHistory:
    """An incrementally maintained SCD2 table of ``product_versions``.

    Every state is retained, including no-op updates, because a late-arriving earlier change can turn one into
    the start of a version. A version keeps its ``version_key`` as long as its ``valid_from`` is unchanged.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._states = ChangeTable(
            spark, f"{folder}/product_states", ["product_id", "changed_at"]
        )
        self._versions = MergeTable(spark, f"{folder}/product_versions", ["product_id"])

    def load(self, products: DataFrame) -> None:
        """Load the catalog as each product's initial version."""
        self._states.create(_catalog_states(products))
        initial_versions = self._states.read().selectExpr(
            "product_id",
            "1 AS version_no",
            *_TRACKED_COLUMNS,
            "changed_at AS valid_from",
            "CAST(NULL AS timestamp_ntz) AS valid_to",
            "true AS is_current",
        )
        self._versions.create(
            with_surrogate_key(initial_versions, _SURROGATE_KEY, _VERSION_COLUMNS)
        )

    def merge(self, updates: DataFrame) -> None:
        """Rebuild the history of the products in a batch, closing, splitting or merging versions as needed."""
        self._states.merge(_states(updates), beforehand=self._rebuild)

    def read(self) -> DataFrame:
        """Return all versions."""
        return self._versions.read()

    def _rebuild(self, new_states: DataFrame) -> None:
        existing_states = semi_join(
            self._states.read_unmerged().drop("change_set"), new_states, "product_id"
        )
        with Scratch(self._states.spark) as scratch:
            versions = scratch.keep(_versions(existing_states.unionByName(new_states)))
            self._versions.upsert(
                with_stable_key(
                    versions,
                    _SURROGATE_KEY,
                    _VERSION_COLUMNS,
                    self._versions.read_unmerged(),
                )
            )


def address_history(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Build each customer's SCD2 address history from their orders, with one valid address at any time.

    Timestamp ties are broken by the highest-sorting address. Returning to a previous address opens a new version.
    """
    key_col = "customer_unique_id"
    time_col = "order_purchase_timestamp"
    address_cols = ["zip_prefix", "city", "state"]
    order_addresses = (
        orders.join(customers, "customer_id")
        .select(
            key_col,
            time_col,
            "customer_zip_code_prefix",
            "customer_city",
            "customer_state",
        )
        .toDF(key_col, time_col, *address_cols)
        .dropna(subset=[key_col, time_col])
    )
    timeline = max_row_per_key(order_addresses, [key_col, time_col], address_cols)
    return with_surrogate_key(
        build_scd2_versions(timeline, key_col, time_col, address_cols),
        _SURROGATE_KEY,
        [key_col, "valid_from"],
    )


def sales_as_of_purchase(
    items: DataFrame, orders: DataFrame, versions: DataFrame
) -> DataFrame:
    """Join each sale to the product version valid at purchase time, and add the product's current category."""
    time_col = "order_purchase_timestamp"
    sales = items.join(orders, "order_id").select(
        "order_id", "order_item_id", "product_id", "price", time_col
    )
    current = versions.filter("is_current").selectExpr(
        "product_id", "category_name AS category_now"
    )
    history = join_skew_aware(
        versions.withColumnRenamed("category_name", "category_then"),
        current,
        "product_id",
    )
    return as_of_lookup(
        sales,
        history,
        "product_id",
        time_col,
        ["version_no", "category_then"],
        timeless=["category_now"],
    )
