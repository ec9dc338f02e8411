"""Marker file and directory operations on any Hadoop file system accessible to the Spark session."""

from pyspark.sql import SparkSession


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def ensure_directory(spark: SparkSession, path: str) -> None:
    """Create a directory if it doesn't exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


def is_same_file_system(spark: SparkSession, path_a: str, path_b: str) -> bool:
    """Return whether two paths share a file system, so files can be moved between them with a rename."""
    return (
        resolve_hadoop_path(spark, path_a)[0]
        .getUri()
        .equals(resolve_hadoop_path(spark, path_b)[0].getUri())
    )


def move_data_files(spark: SparkSession, source: str, target: str) -> None:
    """Move the data files from one table directory to another."""
    fs, source_dir = resolve_hadoop_path(spark, source)
    for status in fs.listStatus(source_dir):
        name = status.getPath().getName()
        if name.startswith("part-") and not fs.rename(
            status.getPath(), resolve_hadoop_path(spark, f"{target}/{name}")[1]
        ):
            raise OSError(f"{name} could not be moved from {source} to {target}")


def list_matching_names(spark: SparkSession, pattern: str) -> list[str]:
    """Return the names of the files and directories that match a glob pattern."""
    fs, hadoop_path = resolve_hadoop_path(spark, pattern)
    return [status.getPath().getName() for status in fs.globStatus(hadoop_path) or ()]


def write_text(spark: SparkSession, path: str, text: str = "") -> None:
    """Write a small text file, overwriting any existing content."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()
