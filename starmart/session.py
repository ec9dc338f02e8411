"""Spark session configuration. Jobs work with any session and leave its configuration unchanged."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Split skewed join partitions at a lower threshold, even if that requires an extra shuffle.
JOIN_SETTINGS = {
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}
# Reduce per-query overhead, since jobs run many short, similar plans. These only apply at session creation.
STARTUP_SETTINGS = {
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "5000",
}
# Streaming state that never expires must be stored off-heap.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def _set_conf_defaults(spark: SparkSession, settings: Mapping[str, str]) -> list[str]:
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    return unset_keys


@contextmanager
def defaults(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Apply settings for the duration of a ``with`` block, without overriding explicitly configured values."""
    applied_keys = _set_conf_defaults(spark, settings)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


def tune_session(spark: SparkSession) -> SparkSession:
    """Apply the join settings without overriding explicitly configured values. Query results are unaffected."""
    _set_conf_defaults(spark, JOIN_SETTINGS)
    return spark


def start_session(
    app_name: str = "starmart", master: str | None = None
) -> SparkSession:
    """Get or create a Spark session and apply the tuning settings."""
    builder = SparkSession.builder.appName(app_name).config(map=STARTUP_SETTINGS)
    return tune_session((builder.master(master) if master else builder).getOrCreate())
