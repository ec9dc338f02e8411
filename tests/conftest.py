"""Shared fixtures for the Spark session and the export directories."""

import os
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from starmart.session import STARTUP_SETTINGS, tune_session
from starmart.sources.exports import export_name
from starmart.sources.schemas import FEED_SCHEMAS, SOURCE_SCHEMAS
from tests import shop
from tests.support import make_arrow_table, table


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.shuffle.partitions", "8")
        .config(map=STARTUP_SETTINGS)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        # Use a time zone with daylight saving time to check that it does not affect results.
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield tune_session(session)
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    """Return the directory containing the generated exports ``sf0.001``, ``sf0.01`` and ``sf0.1``."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def exports(data_root, tmp_path_factory) -> str:
    """Create an export directory of generated tables with the sample shop's edge-case rows appended."""
    export_dir = tmp_path_factory.mktemp("exports")
    for name, schema in (SOURCE_SCHEMAS | FEED_SCHEMAS).items():
        file_name = f"{export_name(name) if name in SOURCE_SCHEMAS else name}.parquet"
        edge_cases = make_arrow_table(schema, shop.ROWS[name])
        generated = pq.read_table(
            f"{data_root}/sf0.01/{file_name}", columns=schema.names
        ).cast(edge_cases.schema)
        pq.write_table(
            pa.concat_tables([generated, edge_cases]), export_dir / file_name
        )
    return str(export_dir)


@pytest.fixture
def sources(spark) -> dict[str, DataFrame]:
    """Return the seven source tables, containing only the sample shop's rows."""
    return {
        name: table(spark, schema, shop.ROWS[name])
        for name, schema in SOURCE_SCHEMAS.items()
    }


@pytest.fixture
def feeds(spark) -> dict[str, DataFrame]:
    """Return the change feeds and delivered files, containing only the sample shop's rows."""
    return {
        name: table(spark, schema, shop.ROWS[name])
        for name, schema in FEED_SCHEMAS.items()
    }
