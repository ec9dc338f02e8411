"""Dimension storage for an incrementally maintained star schema."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starmart.operators.keys import with_stable_key
from starmart.plans.dimensions import purchase_date_dimension
from starmart.plans.retail import DIMENSIONS, retail_model
from starmart.storage.tables import AppendTable
from starmart.table_sets import Tables, for_each_table

HASH_KEY_COLUMNS = {
    "dim_customer": "customer_key",
    "dim_product": "product_key",
    "dim_seller": "seller_key",
}


class DimensionStore:
    """The five append-only dimension tables, one directory each. Surrogate keys never change once assigned."""

    def __init__(self, spark: SparkSession, folder: str):
        self._tables = {
            dimension.name: AppendTable(spark, f"{folder}/{dimension.name}")
            for dimension in DIMENSIONS
        }

    def create(self, sources: Tables) -> None:
        """Build and write all five dimensions."""
        retail_model().build_dimensions(
            sources, partial(for_each_table, action=self._create)
        )

    def add_days(self, orders: DataFrame) -> None:
        """Append purchase dates that are missing from the date dimension."""
        self._append_new(
            "dim_date", "date_key", purchase_date_dimension({"orders": orders})
        )

    def add_members(self, sources: Tables) -> None:
        """Append new zip prefixes, customers, products, sellers and dates from ``sources``."""
        source_dims = retail_model().build_dimensions(sources)
        for name, key in HASH_KEY_COLUMNS.items():
            members = source_dims[name].drop(key)
            source_dims[name] = with_stable_key(
                members, key, members.columns, self._tables[name].read()
            )
        for dimension in DIMENSIONS:
            self._append_new(dimension.name, dimension.key, source_dims[dimension.name])

    def read(self) -> dict[str, DataFrame]:
        """Return the dimensions by name."""
        return {name: table.read() for name, table in self._tables.items()}

    def _create(self, name: str, members: DataFrame) -> DataFrame:
        self._tables[name].create(members)
        return self._tables[name].read()

    def _append_new(self, name: str, key: str, members: DataFrame) -> None:
        table = self._tables[name]
        table.append(
            members.join(table.read().select(key), key, "left_anti").select(
                *members.columns
            )
        )
