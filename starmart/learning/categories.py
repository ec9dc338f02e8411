"""Predict categories for uncategorized products.

The model is Gaussian naive Bayes. Its sufficient statistics are per-category counts and sums, computed in
one aggregation that skips missing values. Subtracting a product's own contribution from these statistics
gives a leave-one-out prediction for every product without retraining.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.learning.common import safe_log1p, write_metrics_report
from starmart.operators.joins import union_all
from starmart.operators.ordered import max_row_per_key
from starmart.storage.scratch import Scratch, materialize
from starmart.storage.sinks import write_table

FEATURES = ("name_length", "description_length", "photos", "price", "freight")
# Smooths each category toward the catalog-wide distribution, which stabilizes estimates for rare categories.
PRIOR_PSEUDOCOUNT = 0.5
CATEGORIES_PER_PASS = 10_000


def build_product_features(products: DataFrame, items: DataFrame) -> DataFrame:
    """Return each non-null product id with its features and its minimum ``known_category``, if any."""
    by_product = products.filter(F.isnotnull("product_id")).groupBy("product_id")
    catalog_features = by_product.agg(
        F.min("product_category_name").alias("known_category"),
        F.avg("product_name_lenght").alias("name_length"),
        F.avg(safe_log1p("product_description_lenght")).alias("description_length"),
        F.avg(safe_log1p("product_photos_qty")).alias("photos"),
    )
    sales_features = items.groupBy("product_id").agg(
        F.avg(safe_log1p("price")).alias("price"),
        F.avg(safe_log1p("freight_value")).alias("freight"),
    )
    return catalog_features.join(sales_features, "product_id", "left")


def _standardise_features(features: DataFrame) -> DataFrame:
    stats = features.agg(
        *(F.struct(F.avg(name), F.stddev_pop(name)).alias(name) for name in FEATURES)
    ).first()
    return features.withColumns(
        {
            name: (F.col(name) - (mean or 0.0)) / (stddev or 1.0)
            for name, (mean, stddev) in zip(FEATURES, stats)
        }
    )


def _aggregate_category_stats(products: DataFrame) -> DataFrame:
    """Return the sufficient statistics per ``category``: its product count (``members``) and per-feature ``sums``."""
    sum_exprs = (
        f"struct(count({x}) AS count, nvl(sum({x}), 0) AS total, nvl(sum({x} * {x}), 0) AS squares) AS {x}"
        for x in FEATURES
    )
    by_category = products.filter(F.isnotnull("known_category")).groupBy(
        F.col("known_category").alias("category")
    )
    return by_category.agg(
        F.count("*").alias("members"), F.expr(f"struct({', '.join(sum_exprs)}) AS sums")
    )


def _log_likelihood() -> Column:
    """Return a product's joint log-likelihood for a category, excluding its values from ``sums`` if ``own`` is 1."""
    variances, squared_z_scores = [], []
    for name in FEATURES:
        count = f"(sums.{name}.count - own + {PRIOR_PSEUDOCOUNT}D)"
        mean = f"((sums.{name}.total - own * {name}) / {count})"
        variance = f"((sums.{name}.squares - own * {name} * {name} + {PRIOR_PSEUDOCOUNT}D) / {count} - {mean} * {mean})"
        variances.append(f"nvl({variance}, 1)")
        squared_z_scores.append(f"nvl(pow({name} - {mean}, 2) / {variance}, 0)")
    return F.expr(
        f"ln((members - own) / sqrt({' * '.join(variances)})) - ({' + '.join(squared_z_scores)}) / 2"
    )


def _select_best_category(products: DataFrame, model: DataFrame) -> DataFrame:
    """Return the category with the highest ``score`` for each product. The model must fit in each task's memory."""
    category_stats = model.select(
        F.sort_array(F.collect_list(F.struct(*model.columns)))
    ).scalar()
    best_scores = (
        products.select(
            "*", F.posexplode_outer(category_stats).alias("entry_no", "entry")
        )
        .select(
            "*",
            "entry.*",
            F.equal_null("entry.category", "known_category").cast("int").alias("own"),
        )
        .withColumn("score", _log_likelihood())
        .groupBy("product_id", "known_category")
        .agg(
            F.max_by("entry_no", "score").alias("entry_no"),
            F.max("score").alias("score"),
        )
    )
    return best_scores.withColumn(
        "predicted_category", F.get(category_stats, "entry_no")["category"]
    ).drop("entry_no")


def predict_categories(
    features: DataFrame, categories_per_pass: int = CATEGORIES_PER_PASS
) -> DataFrame:
    """Return a leave-one-out ``predicted_category`` for every product.

    Categories are scored in chunks of about ``categories_per_pass`` to bound memory use per task.
    """
    products = _standardise_features(features)
    model = materialize(_aggregate_category_stats(products))
    num_passes = model.count() // categories_per_pass + 1
    model_chunks = (
        model.filter(f"pmod(hash(category), {num_passes}) = {bucket}")
        for bucket in range(num_passes)
    )
    candidates = union_all(
        _select_best_category(products, chunk) for chunk in model_chunks
    )
    return max_row_per_key(candidates, ["product_id"], ["score"]).drop("score")


def propose_categories(products: DataFrame, items: DataFrame, folder: str) -> DataFrame:
    """Write each product's predicted and known category without modifying the source.

    The report contains the leave-one-out accuracy on products with a known category.
    """
    with Scratch(products.sparkSession) as scratch:
        features = scratch.keep(build_product_features(products, items))
        predictions = write_table(
            predict_categories(features), f"{folder}/proposed_categories"
        )
    by_category = predictions.filter(F.isnotnull("known_category")).groupBy(
        "known_category"
    )
    category_counts = by_category.agg(
        F.count("*").alias("products"),
        F.expr("count_if(known_category = predicted_category) AS hits"),
    )
    metrics = category_counts.selectExpr(
        "coalesce(sum(products), 0) AS tested_products",
        "sum(hits) / sum(products) AS model_accuracy",
        "max(products) / sum(products) AS baseline_accuracy",
    )
    write_metrics_report(metrics, folder)
    return predictions
