"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``.

Intermediate results are kept there as Parquet. Unlike cached blocks they outlive a lost executor,
later steps read only the columns they need, and the optimizer knows their true size.
"""

import tempfile
import uuid
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession

from starmart.session import defaults
from starmart.storage import files
from starmart.table_sets import Tables, run_concurrently, for_each_table

# Concurrent writers let a task write a small number of partitions without sorting its rows.
CONCURRENT_WRITER_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "10"}


@cache
def _get_local_temp_dir() -> tempfile.TemporaryDirectory:
    """Return a local temporary directory that is removed when the process exits."""
    return tempfile.TemporaryDirectory(prefix="starmart-", ignore_cleanup_errors=True)


def get_scratch_root(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, falling back to a temporary directory only in local mode."""
    sc = spark.sparkContext
    if root := spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir():
        return root.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    return _get_local_temp_dir().name


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the scratch root."""
    return f"{get_scratch_root(spark)}/{prefix}-{uuid.uuid4().hex}"


class Scratch:
    """A temporary directory for intermediate tables, created and exclusively owned by this instance.

    It is removed at the end of a ``with`` block, or otherwise when the application exits.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = new_scratch_path(spark, "scratch")
        self._file_system, self._location = files.resolve_hadoop_path(
            spark, self._folder
        )
        self._file_system.mkdirs(self._location)
        self._file_system.deleteOnExit(self._location)

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *exc_info) -> None:
        self._file_system.cancelDeleteOnExit(self._location)
        self._file_system.delete(self._location, True)

    def new_path(self) -> str:
        """Return a unique path inside this directory."""
        return f"{self._folder}/{uuid.uuid4().hex}"

    def keep(
        self,
        rows: DataFrame,
        partition_by: str | None = None,
        compression: str | None = None,
    ) -> DataFrame:
        """Materialize ``rows`` and return them with truncated lineage. Compression defaults to the session's codec."""
        path = self.new_path()
        with defaults(self._spark, CONCURRENT_WRITER_CONF if partition_by else {}):
            rows.write.parquet(path, partitionBy=partition_by, compression=compression)
        return self._spark.read.schema(rows.schema).parquet(path)

    def keep_all(self, tables: Tables) -> dict[str, DataFrame]:
        """Materialize several tables concurrently."""
        return for_each_table(tables, lambda _, df: self.keep(df))


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` for the lifetime of the application.

    This also fixes the size estimate of a DataFrame that may be far smaller than its source files. Otherwise,
    Spark would start to shuffle the other side of a join before finding that it could have broadcast this one.
    """
    return Scratch(rows.sparkSession).keep(rows)


def materialize_all(*dfs: DataFrame) -> list[DataFrame]:
    """Materialize several DataFrames concurrently."""
    return run_concurrently(
        dfs[0].sparkSession, *(partial(materialize, df) for df in dfs)
    )
