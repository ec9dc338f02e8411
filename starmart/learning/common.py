"""Shared model utilities: the time-based train/test split, feature vectors and metrics reports."""

import logging
from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.storage.sinks import write_json

# Models are trained on data before this date and evaluated on the rest.
TEST_START_DATE = date(2024, 7, 1)
NUM_HASHED_FEATURES = 512

_log = logging.getLogger(__name__)


def safe_log1p(value: Column | str) -> Column:
    """Return ``ln(1 + value)`` to reduce the effect of large outliers. Null and negative values return null."""
    value = F.col(value) if isinstance(value, str) else value
    return F.when(value.between(0, 1e300), F.log1p(value))


def with_features(
    df: DataFrame, numeric_features: Mapping[str, Column], labels: Sequence[str] = ()
) -> DataFrame:
    """Add a ``features`` vector. The encoding is stateless, so it needs no fitting and handles unseen values.

    Args:
        numeric_features: Numeric inputs. Nulls become 0 and set a missing-value indicator for the model to learn from.
        labels: Categorical string columns, hashed into a fixed number of indicator features.
    """
    feature_exprs = {}
    for name, value in numeric_features.items():
        feature_exprs[f"_{name}"] = F.coalesce(value.cast("double"), F.lit(0.0))
        feature_exprs[f"_no_{name}"] = value.isNull()
    encoded = df.withColumns(feature_exprs)
    feature_cols = list(feature_exprs)
    if labels:
        hasher = FeatureHasher(
            inputCols=list(labels), outputCol="_labels", numFeatures=NUM_HASHED_FEATURES
        )
        encoded = hasher.transform(encoded)
        feature_cols = [*feature_cols, "_labels"]
    return (
        VectorAssembler(inputCols=feature_cols, outputCol="features")
        .transform(encoded)
        .drop(*feature_cols)
    )


def write_metrics_report(metrics: DataFrame, folder: str) -> None:
    """Write a model's single row of metrics to ``<folder>/report`` and log it."""
    _log.info(
        "Report in %s/report: %s",
        folder,
        write_json(metrics, f"{folder}/report").first().asDict(),
    )
