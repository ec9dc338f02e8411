"""Segment buyers by recency, frequency and monetary value (RFM) using k-means."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.reports.customers import RFM_MEASURES
from starmart.storage.scratch import Scratch
from starmart.storage.sinks import write_json

POINTS_PER_PARTITION = 500_000

_MODEL_SCHEMA = (
    "means array<double>, stddevs array<double>, centres array<array<double>>"
)


def _log_rfm_features() -> list[Column]:
    return [F.log1p(F.greatest(name, F.lit(0))) for name in RFM_MEASURES]


def _standardise_features(means: list[float], stddevs: list[float]) -> list[Column]:
    return [
        (value - mean) / sd if sd else F.lit(0.0)
        for value, mean, sd in zip(_log_rfm_features(), means, stddevs)
    ]


def fit_segments(
    buyers: DataFrame, model_path: str, num_segments: int = 5, seed: int = 1
) -> None:
    """Fit k-means and save the scaling parameters and cluster centres.

    ``buyers`` must be non-empty and contain the three RFM measures. K-means runs on the exact distinct points,
    weighted by buyer count. The centres do not depend on input row order.
    """
    log_features = _log_rfm_features()
    moments = buyers.agg(
        F.array(*map(F.avg, log_features)), F.array(*map(F.stddev_pop, log_features))
    ).first()
    # Round because the last digits of a distributed floating-point sum vary between runs.
    means, stddevs = ([round(value, 9) for value in values] for values in moments)
    point = F.array(*_standardise_features(means, stddevs)).alias("point")
    with Scratch(buyers.sparkSession) as scratch:
        points = scratch.keep(buyers.groupBy(point).count())
        # The initial centres depend on the partitioning, so derive it deterministically from the points.
        partitioned = points.repartition(
            points.count() // POINTS_PER_PARTITION + 1, "point"
        ).sortWithinPartitions("point")
        # The default solver fails when there are fewer points than segments.
        k_means = KMeans(
            k=num_segments,
            weightCol="count",
            seed=seed,
            initSteps=num_segments,
            maxIter=200,
            solver="row",
        )
        fitted = k_means.fit(
            partitioned.withColumn("features", array_to_vector("point"))
        )
    model = {
        "means": means,
        "stddevs": stddevs,
        "centres": sorted(c.tolist() for c in fitted.clusterCenters()),
    }
    write_json(
        buyers.sparkSession.range(1).select(
            *(F.lit(v).alias(name) for name, v in model.items())
        ),
        model_path,
    )


def assign_segments(buyers: DataFrame, model_path: str) -> DataFrame:
    """Assign each buyer the ``segment`` of the nearest saved centre, including buyers unseen during training."""
    model = buyers.sparkSession.read.schema(_MODEL_SCHEMA).json(model_path).first()
    point = _standardise_features(model.means, model.stddevs)
    distances = F.array(
        *(sum((x - c) ** 2 for x, c in zip(point, centre)) for centre in model.centres)
    )
    return buyers.withColumn(
        "segment", (F.array_position(distances, F.array_min(distances)) - 1).cast("int")
    )


def segment_buyers(buyers: DataFrame, folder: str) -> DataFrame:
    """Fit and save a five-segment model, then use the saved model to assign each buyer a segment."""
    if buyers.isEmpty():
        return buyers.withColumn("segment", F.lit(0))
    fit_segments(buyers, f"{folder}/model")
    return assign_segments(buyers, f"{folder}/model")
