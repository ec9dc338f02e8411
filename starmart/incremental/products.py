"""An SCD type 1 product dimension, with placeholders (inferred members) for late-arriving products."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.dates import timestamp_ntz_literal
from starmart.operators.joins import semi_join, anti_join, lookup_dimension
from starmart.operators.keys import with_stable_key, with_surrogate_key
from starmart.operators.ordered import max_row_per_key
from starmart.plans.dimensions import build_category_labels, with_category
from starmart.quality.gate import enforce, quality_report
from starmart.quality.rules import NotNull, Unique
from starmart.storage.merges import MergeTable
from starmart.storage.scratch import Scratch, materialize

_SURROGATE_KEY = "product_key"


def deduplicate_catalog(products: DataFrame) -> DataFrame:
    """Return one row per non-null product id, keeping the greatest (category name, photo count) pair."""
    attributes = ["product_category_name", "product_photos_qty"]
    valid_products = products.select("product_id", *attributes).dropna(
        subset="product_id"
    )
    return max_row_per_key(valid_products, ["product_id"], attributes)


class CurrentProducts:
    """One row per product with its latest attributes and a stable surrogate key, ``product_key``.

    ``origin`` records how a product was first inserted: from the ``catalog``, as a ``placeholder`` for sales of
    an unknown product, or from the ``feed``. ``last_update_id`` and ``changed_at`` identify its latest update,
    and ``first_exported_at`` is when it first appeared in the feed.
    """

    def __init__(self, spark: SparkSession, path: str, translation: DataFrame):
        self._table = MergeTable(spark, path, ["product_id"])
        labels = build_category_labels(translation).groupBy("product_category_name")
        self._labels = materialize(labels.agg(F.min("category").alias("category")))

    def load(self, products: DataFrame, sold: DataFrame | None = None) -> None:
        """Write the catalog, plus a placeholder for each unmatched non-null ``product_id`` in ``sold``."""
        members = deduplicate_catalog(products).withColumn("origin", F.lit("catalog"))
        if sold is not None:
            unmatched = anti_join(
                sold.select("product_id").dropna().distinct(), products, "product_id"
            )
            members = members.unionByName(
                unmatched.withColumn("origin", F.lit("placeholder")),
                allowMissingColumns=True,
            )
        null_cdc_columns = {
            "changed_at": timestamp_ntz_literal(None),
            "update_id": F.lit(None).cast("long"),
            "exported_at": timestamp_ntz_literal(None),
        }
        self._table.create(
            with_surrogate_key(
                self._labelled(members.withColumns(null_cdc_columns)),
                _SURROGATE_KEY,
                ["product_id"],
            )
        )

    def merge(self, updates: DataFrame) -> None:
        """Upsert one batch of product updates. Duplicate and stale updates do not change the attributes."""
        target = self._table.read_unmerged()
        incoming = self._labelled(
            updates.withColumn("origin", F.lit(None).cast("string"))
        )
        existing = semi_join(target, updates, "product_id").select(*incoming.columns)
        latest_expr = "max(struct(changed_at, last_update_id, category, photo_count))"
        changed = (
            existing.union(incoming)
            .groupBy("product_id")
            .agg(
                F.expr(f"{latest_expr} AS winner"),
                F.expr("min(first_exported_at) AS first_exported_at"),
                F.expr(
                    f"{latest_expr} FILTER (WHERE origin IS NOT NULL) AS stored_winner"
                ),
                F.expr(
                    "min(first_exported_at) FILTER (WHERE origin IS NOT NULL) AS stored_export"
                ),
                F.expr("coalesce(max(origin), 'feed') AS origin"),
            )
            .filter(
                "NOT (winner <=> stored_winner AND first_exported_at <=> stored_export)"
            )
            .select("product_id", "winner.*", "first_exported_at", "origin")
        )
        with Scratch(self._table.spark) as scratch:
            changed = scratch.keep(changed)
            if not changed.isEmpty():
                self._table.upsert(
                    with_stable_key(changed, _SURROGATE_KEY, ["product_id"], target)
                )

    def check_keys(self) -> None:
        """Raise a ``QualityGateError`` if any surrogate key is null or duplicated."""
        enforce(
            quality_report(
                {"dim_product": self.read()},
                [rule("dim_product", _SURROGATE_KEY) for rule in (NotNull, Unique)],
            )
        )

    def read(self) -> DataFrame:
        """Return the dimension."""
        return self._table.read()

    def key_items(self, items: DataFrame) -> DataFrame:
        """Replace each item's ``product_id`` with its surrogate key."""
        return lookup_dimension(
            items, self.read().select("product_id", _SURROGATE_KEY), "product_id"
        ).drop("product_id")

    def placeholders(self, keyed_items: DataFrame) -> DataFrame:
        """Return the products inserted as placeholders, with their ``item_rows`` count and ``resolved`` flag."""
        item_counts = keyed_items.groupBy(_SURROGATE_KEY).agg(
            F.count("*").alias("item_rows")
        )
        return (
            self.read()
            .filter(F.col("origin") == "placeholder")
            .join(item_counts, _SURROGATE_KEY, "left")
            .selectExpr(
                "product_id",
                "coalesce(item_rows, 0) AS item_rows",
                "last_update_id IS NOT NULL AS resolved",
                "first_exported_at AS resolved_at",
                "category",
                "photo_count",
                _SURROGATE_KEY,
            )
        )

    def _labelled(self, products: DataFrame) -> DataFrame:
        return with_category(products, self._labels).selectExpr(
            "product_id",
            "category",
            "product_photos_qty AS photo_count",
            "origin",
            "update_id AS last_update_id",
            "changed_at",
            "exported_at AS first_exported_at",
        )
