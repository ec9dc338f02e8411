"""Test Spark session configuration."""

from starmart.reports.queries import sales_by_quarter_category
from starmart.session import defaults, tune_session
from tests.support import settings

SKEW_FACTOR_KEY = "spark.sql.adaptive.skewJoin.skewedPartitionFactor"


def test_tune_session_preserves_user_config(spark):
    with settings(spark, {SKEW_FACTOR_KEY: "7"}):
        assert tune_session(spark).conf.get(SKEW_FACTOR_KEY) == "7"


def test_job_leaves_session_config_unchanged(spark, exports):
    session = spark.newSession()
    original_conf = session.conf.getAll
    sales_by_quarter_category(session, exports)
    assert session.conf.getAll == original_conf


def test_defaults_apply_only_to_unset_keys_within_context(spark):
    with defaults(
        spark,
        {"spark.sql.shuffle.partitions": "1", "spark.sql.maxPlanStringLength": "999"},
    ):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
        assert spark.conf.get("spark.sql.maxPlanStringLength") == "999"
    assert spark.conf.get("spark.sql.maxPlanStringLength", None) is None
