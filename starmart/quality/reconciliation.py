"""Star schema audits: source reconciliation, referential integrity checks and diffs between builds."""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.money import money_sum
from starmart.operators.diff import multiset_diff
from starmart.operators.joins import flag_orphans, join_skew_aware, union_all
from starmart.plans.retail import STAR_FOREIGN_KEYS
from starmart.quality.rules import ForeignKey
from starmart.storage.scratch import materialize
from starmart.table_sets import Tables

# Columns that identify a sale across builds, independent of surrogate keys.
SALE_IDENTITY_COLUMNS = (
    "order_id",
    "product_id",
    "seller_id",
    "customer_unique_id",
    "purchase_date",
    "order_status",
    "price",
    "freight",
)


def reconcile_orders(
    items_df: DataFrame,
    orders_df: DataFrame,
    sales_df: DataFrame,
    dim_customer_df: DataFrame,
) -> DataFrame:
    """Compare each order's items with its address-matched sales and classify any discrepancy.

    ``person_match_rows`` is the row count that matching on person ID alone would produce. That join fans out
    each sale to one row per buyer address, so the count is derived without building those rows.
    """
    multi_address_df = (
        dim_customer_df.groupBy("customer_unique_id").count().filter("count > 1")
    )
    weighted_sales_df = join_skew_aware(
        sales_df, multi_address_df, "customer_unique_id", "left"
    )
    non_null_orders_df = orders_df.filter(F.isnotnull("order_id"))
    combined_df = union_all(
        [
            items_df.selectExpr(
                "order_id", "price", "'item' AS side", "0L AS addresses"
            ),
            weighted_sales_df.selectExpr(
                "order_id", "price", "'fact' AS side", "coalesce(count, 1) AS addresses"
            ),
            non_null_orders_df.selectExpr(
                "order_id", "0D AS price", "'order' AS side", "0L AS addresses"
            ),
        ]
    )
    side, price = F.col("side"), F.col("price")
    totals_df = combined_df.groupBy("order_id").agg(
        F.count_if(side == "item").alias("item_rows"),
        money_sum(F.when(side == "item", price)).alias("item_price"),
        F.count_if(side == "fact").alias("fact_rows"),
        money_sum(F.when(side == "fact", price)).alias("fact_price"),
        F.sum("addresses").alias("person_match_rows"),
        F.count_if(side == "order").alias("order_rows"),
    )
    verdict = (
        F.when(F.col("order_rows") == 0, "no_order")
        .when(F.col("fact_rows") == 0, "no_customer")
        .when(F.col("fact_rows") > F.col("item_rows"), "repeated_keys")
        .when(F.col("person_match_rows") > F.col("fact_rows"), "several_addresses")
        .otherwise("ok")
    )
    return (
        totals_df.filter("item_rows > 0")
        .withColumn("verdict", verdict)
        .drop("order_rows")
    )


def _find_orphans_by_column(star: Tables, foreign_keys: Sequence[ForeignKey]) -> Tables:
    """Map each foreign key column to its non-null orphans (``missing_value``). A table's keys share one scan."""
    parent_by_column = {fk.column: fk.parent for fk in foreign_keys}

    def unpivot_keys(name: str, columns: Collection[str]) -> DataFrame:
        keys = F.array(
            *(
                F.col(column) if column in columns else F.lit(None)
                for column in parent_by_column
            )
        )
        return (
            star[name]
            .select(F.posexplode(keys).alias("column_no", "key"))
            .dropna(subset="key")
        )

    child_tables = dict.fromkeys(fk.table for fk in foreign_keys)
    child_keys_df = union_all(
        unpivot_keys(name, [fk.column for fk in foreign_keys if fk.table == name])
        for name in child_tables
    )
    parent_keys_df = union_all(
        unpivot_keys(name, [column]) for column, name in parent_by_column.items()
    )
    # Put the key first: the join's sort is much faster when the leading column has high cardinality.
    missing_df = ForeignKey("used", "column_no", "known").orphans(
        {"used": child_keys_df, "known": parent_keys_df}, within=["key"]
    )
    orphans_df = materialize(
        missing_df.select("missing_value", "key").toDF("column_no", "missing_value")
    )
    return {
        column: orphans_df.filter(F.col("column_no") == index)
        for index, column in enumerate(parent_by_column)
    }


def audit_star(star: Tables) -> DataFrame:
    """Return ``row_count`` and ``dangling_rows`` for each table, plus ``price_total`` for the fact table.

    ``dangling_rows`` counts rows with a non-null foreign key that is missing from the referenced dimension.
    """
    foreign_keys = [fk for fk in STAR_FOREIGN_KEYS if fk.table in star]
    orphans_by_column = (
        _find_orphans_by_column(star, foreign_keys) if foreign_keys else {}
    )

    def audit_table(table_name: str, df: DataFrame) -> DataFrame:
        has_orphan_key = F.lit(False)
        for fk in foreign_keys:
            if fk.table == table_name:
                df = flag_orphans(
                    df, fk.column, orphans_by_column[fk.column], f"_lost_{fk.column}"
                )
                has_orphan_key |= F.isnotnull(fk.column) & F.col(f"_lost_{fk.column}")
        return df.select(
            F.lit(table_name).alias("table_name"),
            F.count("*").alias("row_count"),
            F.count_if(has_orphan_key).alias("dangling_rows"),
            (
                money_sum("price")
                if "price" in df.columns
                else F.lit(None).cast("double")
            ).alias("price_total"),
        )

    return union_all(audit_table(table_name, df) for table_name, df in star.items())


def diff_sales(old_sales_df: DataFrame, new_sales_df: DataFrame) -> DataFrame:
    """List the sales whose occurrence counts differ between two builds; a changed sale appears as two rows."""
    return multiset_diff(old_sales_df, new_sales_df, SALE_IDENTITY_COLUMNS)
