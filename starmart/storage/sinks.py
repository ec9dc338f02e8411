"""Parquet and JSON output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.storage import files
from starmart.table_sets import Tables, for_each_table


def get_parquet_codec(spark: SparkSession) -> str:
    """Return the configured Parquet codec, defaulting to Zstandard, which compresses unique ids unlike Snappy."""
    return spark.conf.get("spark.sql.parquet.compression.codec", None) or "zstd"


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite a Parquet table and read it back."""
    df.write.parquet(path, "overwrite", compression=get_parquet_codec(df.sparkSession))
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_tables(tables: Tables, folder: str) -> dict[str, DataFrame]:
    """Overwrite one Parquet table per name under ``folder`` and read them back."""
    return for_each_table(tables, lambda name, df: write_table(df, f"{folder}/{name}"))


def move_table(staged_df: DataFrame, staged_path: str, target_path: str) -> DataFrame:
    """Overwrite a Parquet table by moving staged files, or by rewriting them if the file systems differ."""
    spark = staged_df.sparkSession
    if not files.is_same_file_system(spark, staged_path, target_path):
        return write_table(staged_df, target_path)
    write_table(staged_df.limit(0), target_path)
    files.move_data_files(spark, staged_path, target_path)
    return spark.read.schema(staged_df.schema).parquet(target_path)


def write_json(df: DataFrame, path: str) -> DataFrame:
    """Overwrite a directory with one JSON object per row, including null fields, and read it back."""
    df.write.json(path, mode="overwrite", ignoreNullFields=False)
    return df.sparkSession.read.schema(df.schema).json(path)


def export_json_lines(df: DataFrame, path: str) -> DataFrame:
    """Overwrite a directory with compact JSON Lines, omitting null fields.

    Returns the rows parsed from the output, each with its raw line in the ``json`` column.
    """
    df.write.json(path, mode="overwrite", ignoreNullFields=True)
    lines = df.sparkSession.read.text(path)
    parsed = lines.select(
        F.from_json("value", df.schema).alias("row"), F.col("value").alias("json")
    )
    return parsed.select("row.*", "json")
