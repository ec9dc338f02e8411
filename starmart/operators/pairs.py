"""Frequent item pair mining that avoids enumerating every pair in a large basket.

This is a prefix-filtered overlap join. If two items share two baskets, the smaller one cannot be either
item's largest basket. Each item can therefore be excluded from its largest basket during candidate
generation, and a lookup corrects the counts afterwards. A single huge basket then yields no candidates,
and a second one yields candidates only among the items present in both.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.joins import join_skew_aware
from starmart.storage.scratch import materialize

ITEMS_PER_BLOCK = 500


def _generate_pairs_by_block(
    basket_items: DataFrame, items_per_block: int
) -> DataFrame:
    """Generate item pairs per basket, splitting large baskets into blocks to spread them across tasks."""
    blocked = basket_items.withColumn("blocks", F.ceil(F.col("size") / items_per_block))
    replicated = blocked.selectExpr(
        "basket", "item AS item_a", "explode(sequence(0, blocks - 1)) AS block"
    )
    salted = blocked.selectExpr(
        "basket", "item AS item_b", "pmod(xxhash64(item), blocks) AS block"
    )
    return replicated.join(salted, ["basket", "block"]).filter("item_a < item_b")


def _with_shared_basket_count(
    candidates: DataFrame, items: DataFrame, basket_items: DataFrame
) -> DataFrame:
    """Compute each pair's ``shared`` count from ``seen`` plus any shared basket the prefix filter excluded."""
    for side in "ab":
        candidates = candidates.join(
            items.toDF(*(f"{name}_{side}" for name in items.columns)), f"item_{side}"
        )
    # Of the two excluded baskets, only the smaller can contain both items.
    probes = candidates.selectExpr(
        "*",
        "least(largest_a, largest_b).basket AS basket",
        "if(largest_a < largest_b, item_b, item_a) AS item",
    )
    joined = probes.join(basket_items, ["basket", "item"], "left")
    return joined.selectExpr(
        "item_a",
        "item_b",
        "seen + if(size IS NULL, 0, 1) AS shared",
        "baskets_a",
        "baskets_b",
    )


def find_frequent_pairs(
    df: DataFrame, items_per_block: int = ITEMS_PER_BLOCK
) -> DataFrame:
    """Find all item pairs that share at least two baskets, given non-null ``basket`` and ``item`` columns.

    Returns each pair with ``item_a < item_b``, its co-occurrence count ``shared``, the per-item counts
    ``baskets_a`` and ``baskets_b``, and the total count ``all_baskets``. The result is exact for any
    basket size, and duplicate input rows are ignored.
    """
    deduped = df.select("basket", "item").distinct()
    basket_sizes = deduped.groupBy("basket").agg(F.count("*").alias("size"))
    basket_items = materialize(join_skew_aware(deduped, basket_sizes, "basket"))
    largest = F.max(F.struct("size", "basket")).alias("largest")
    items = materialize(
        basket_items.groupBy("item")
        .agg(F.count("*").alias("baskets"), largest)
        .filter("baskets > 1")
    )
    pairable = basket_items.filter("size > 1")
    pairs = _generate_pairs_by_block(
        pairable.join(items, "item").filter("basket <> largest.basket"), items_per_block
    )
    candidates = pairs.groupBy("item_a", "item_b").agg(F.count("*").alias("seen"))
    frequent_pairs = _with_shared_basket_count(candidates, items, pairable).filter(
        "shared > 1"
    )
    return frequent_pairs.withColumn(
        "all_baskets", basket_items.selectExpr("count(DISTINCT basket)").scalar()
    )
