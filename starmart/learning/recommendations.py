"""Recommend products that a customer has not purchased yet.

A product's score for a customer is its share of all purchases, plus the weighted strength of the strongest
association rule that links one of the customer's purchases to it.

Customer, order and product IDs are encoded as integers first, so the many shuffles of rules and candidates do not
carry the original IDs.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.learning.common import TEST_START_DATE, write_metrics_report
from starmart.operators.joins import join_skew_aware
from starmart.operators.keys import with_dimension_key, with_surrogate_key
from starmart.operators.ordered import (
    top_n_per_group,
    with_range_bucket,
    with_running_sums,
)
from starmart.operators.pairs import find_frequent_pairs
from starmart.reports.products import to_basket_items
from starmart.storage.scratch import Scratch, materialize
from starmart.storage.sinks import write_table
from starmart.table_sets import run_concurrently

RULE_WEIGHT = 0.25
# Smoothing term added to a product's co-purchase total to down-weight rules with low support.
PRIOR_ORDERS = 3
RANKS_PER_BLOCK = 1000

_PURCHASE_KEY = ["person", "product_id"]


def association_rules(sales: DataFrame) -> DataFrame:
    """Return association rules (``bought`` -> ``product_id``) for products frequently ordered together.

    A rule's ``strength`` is its smoothed share of the antecedent's co-purchases.
    """
    pairs = materialize(
        find_frequent_pairs(to_basket_items(sales)).select("item_a", "item_b", "shared")
    )
    directed_pairs = pairs.selectExpr(
        "stack(2, item_a, item_b, item_b, item_a) AS (bought, product_id)", "shared"
    )
    totals = directed_pairs.groupBy("bought").agg(
        (F.sum("shared") + PRIOR_ORDERS).alias("total")
    )
    return join_skew_aware(directed_pairs, totals, "bought").selectExpr(
        "bought", "product_id", "shared / total AS strength"
    )


def _rank_by_popularity(purchased: DataFrame) -> DataFrame:
    """Return each product's purchase ``share`` and zero-based rank by buyer count, breaking ties by lowest ID."""
    sort_cols = ["descending", "product_id"]
    products = with_range_bucket(
        purchased.groupBy("product_id").agg((-F.count("*")).alias("descending")),
        sort_cols,
        "stretch",
    )
    ranked = with_running_sums(
        products,
        [],
        sort_cols,
        F.col("stretch"),
        {"rank": F.lit(1)},
        {"total": "descending"},
    )
    return ranked.selectExpr("product_id", "rank", "descending / total AS share")


def _generate_popular_candidates(depths: DataFrame, popularity: DataFrame) -> DataFrame:
    """Generate candidates from the most popular products, up to rank ``depth`` for each customer."""
    rank_expr = (
        f"explode(sequence(start, least(start + {RANKS_PER_BLOCK - 1}, depth))) AS rank"
    )
    first_block = depths.selectExpr("*", "0L AS start").selectExpr("person", rank_expr)
    remaining_blocks = (
        depths.filter(f"depth >= {RANKS_PER_BLOCK}")
        .selectExpr(
            "*",
            f"explode(sequence({RANKS_PER_BLOCK}, depth, {RANKS_PER_BLOCK})) AS start",
        )
        .selectExpr("person", rank_expr)
    )
    # Broadcast the first block: it has a fixed size and is all that most customers need.
    top_products = F.broadcast(popularity.filter(f"rank < {RANKS_PER_BLOCK}"))
    return first_block.join(top_products, "rank").unionByName(
        remaining_blocks.join(popularity, "rank")
    )


def _generate_rule_candidates(
    purchased: DataFrame, depths: DataFrame, rules: DataFrame, popularity: DataFrame
) -> DataFrame:
    """Generate candidates from each purchased product's top-scoring rules, up to rank ``depth`` for each customer.

    Ranks are joined in tiers that double in size, so a best-seller purchase does not fan out to all of its rules.
    """
    score = F.col("share") + RULE_WEIGHT * F.col("strength")
    scored = rules.join(popularity, "product_id").select(
        "bought", "product_id", (-score).alias("descending")
    )
    sort_cols = ["descending", "product_id"]
    bucketed = with_range_bucket(scored, ["bought", *sort_cols], "span")
    ranked = with_running_sums(
        bucketed, ["bought"], sort_cols, F.col("span"), {"rank": F.lit(1)}
    )
    tiered_rules = ranked.withColumn("tier", F.length(F.bin("rank")))
    antecedents = join_skew_aware(purchased, depths, "person").withColumnRenamed(
        "product_id", "bought"
    )
    tiers = antecedents.withColumn(
        "tier", F.explode(F.sequence(F.lit(1), F.length(F.bin("depth"))))
    )
    return (
        tiers.join(tiered_rules, ["bought", "tier"])
        .filter("rank <= depth")
        .selectExpr(*_PURCHASE_KEY, "-descending AS score")
    )


def _score_candidates(
    purchased: DataFrame, rules: DataFrame, popularity: DataFrame, count: int
) -> DataFrame:
    """Score every unpurchased product that could rank in a customer's top ``count``.

    A product's score comes from a single ranked list: either the popularity ranking or the rules of one purchased
    product. Reading ``count`` entries from each list, plus one per product already purchased, therefore covers
    all of the top results.
    """
    depths = purchased.groupBy("person").agg((F.count("*") + count - 1).alias("depth"))
    return (
        _generate_popular_candidates(depths, popularity)
        .selectExpr(*_PURCHASE_KEY, "share AS score")
        .union(_generate_rule_candidates(purchased, depths, rules, popularity))
        .unionByName(purchased, allowMissingColumns=True)
        .groupBy(*_PURCHASE_KEY)
        .agg(F.max("score").alias("score"), F.expr("any(score IS NULL) AS owns"))
        .filter("NOT owns")
    )


def _count_baseline_hits(
    purchased: DataFrame, holdout: DataFrame, popularity: DataFrame, count: int
) -> int:
    """Count customers with a holdout purchase among their ``count`` most popular unpurchased products."""
    new_purchases = holdout.join(purchased, _PURCHASE_KEY, "left_anti").join(
        popularity, "product_id"
    )
    best_ranks = new_purchases.groupBy("person").agg(F.min("rank").alias("best_rank"))
    ranked = join_skew_aware(purchased, best_ranks, "person").join(
        popularity, "product_id"
    )
    rank_offsets = ranked.groupBy("person", "best_rank").agg(
        F.expr("count_if(rank < best_rank) AS owned_above")
    )
    return rank_offsets.filter(f"best_rank - owned_above < {count}").count()


def _select_top_products(
    purchased: DataFrame, rules: DataFrame, popularity: DataFrame, count: int
) -> DataFrame:
    candidates = _score_candidates(purchased, rules, popularity, count)
    top_products = top_n_per_group(
        candidates, ["person"], [F.desc("score"), "product_id"], count
    )
    return top_products.select("person", "position", "product_id", "score")


def _index_products(purchases: DataFrame) -> DataFrame:
    """Assign each product a ``product_no`` in ID order, so that encoding preserves tie-breaking."""
    products = with_range_bucket(
        materialize(purchases.select("product_id").distinct()), ["product_id"], "span"
    )
    return with_running_sums(
        products, [], ["product_id"], F.col("span"), {"product_no": F.lit(1)}
    ).drop("span")


def _encode_ids(
    purchases: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Encode ``person``, ``order_id`` and ``product_id`` as collision-free integer keys."""
    orders = with_surrogate_key(purchases.select("order_id"), "order_no")
    keyed = with_dimension_key(
        with_dimension_key(purchases, customers, "person"), orders, "order_no"
    )
    encoded = join_skew_aware(keyed, products, "product_id")
    return encoded.selectExpr(
        "person", "product_no AS product_id", "order_no AS order_id", "earlier"
    )


def _decode_ids(
    top_products: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Map the integer keys in the recommendations back to the original IDs."""
    recommendations = join_skew_aware(
        top_products.withColumnRenamed("product_id", "product_no"),
        products,
        "product_no",
    )
    return recommendations.join(customers, "person").select(
        "customer_unique_id", "position", "product_id", "score"
    )


def recommend_products(
    sales: DataFrame,
    folder: str,
    count: int = 5,
    first_test_day: date = TEST_START_DATE,
) -> DataFrame:
    """Write the top ``count`` unpurchased products for each customer with a purchase before ``first_test_day``.

    The metrics report counts the customers who later bought a recommended product, for both the model and a
    popularity-only baseline.
    """
    spark = sales.sparkSession
    is_train = F.col("purchase_date") < first_test_day
    flagged_sales = sales.select(
        "customer_unique_id", "product_id", "order_id", is_train.alias("earlier")
    )
    with Scratch(spark) as scratch:
        purchases = scratch.keep(flagged_sales.dropna())
        customers, products = run_concurrently(
            spark,
            lambda: scratch.keep(
                with_surrogate_key(purchases.select("customer_unique_id"), "person")
            ),
            lambda: scratch.keep(_index_products(purchases)),
        )
        encoded = scratch.keep(_encode_ids(purchases, customers, products))
        train = encoded.filter("earlier")
        holdout = encoded.filter("NOT earlier").select(*_PURCHASE_KEY)

        def build_purchased_and_popularity() -> tuple[DataFrame, DataFrame]:
            distinct_purchases = scratch.keep(train.select(*_PURCHASE_KEY).distinct())
            return distinct_purchases, scratch.keep(
                _rank_by_popularity(distinct_purchases)
            )

        rules, (purchased, popularity) = run_concurrently(
            spark,
            lambda: scratch.keep(association_rules(train)),
            build_purchased_and_popularity,
        )
        top_products, baseline_hits = run_concurrently(
            spark,
            lambda: scratch.keep(
                _select_top_products(purchased, rules, popularity, count)
            ),
            lambda: _count_baseline_hits(purchased, holdout, popularity, count),
        )
        recommendations = write_table(
            _decode_ids(top_products, customers, products), f"{folder}/recommendations"
        )
        hits = holdout.join(top_products, _PURCHASE_KEY)
        write_metrics_report(
            hits.selectExpr(
                "count(DISTINCT person) AS model_hits",
                f"{baseline_hits} AS baseline_hits",
            ),
            folder,
        )
    return recommendations
