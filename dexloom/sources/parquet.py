"""Helpers for locating, appending to and streaming Parquet tables."""

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in a data directory."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimizer can prune from joins and unions."""
    return (
        spark.range(1)
        .select(lit(None).cast(schema).alias("row"))
        .select("row.*")
        .limit(0)
    )


def write_with_success_marker(
    rows: DataFrame, path: str, file_format: str = "parquet", **options: str | None
) -> None:
    """Append rows to a directory and write a `_SUCCESS` marker, even if the cluster disables them."""
    committer_options = {
        "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
        # With the default attempt ID, this job would also commit output left by a killed job.
        "mapreduce.job.application.attempt.id": secrets.randbits(31),
    }
    rows.write.options(**committer_options).save(
        path, file_format, mode="append", **options
    )


def stream_parquet(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream a single Parquet file, or the files in a directory in arrival order."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source requires a plain path to be a directory, but a glob can also match a file.
    parent, separator, name = path.rstrip("/").rpartition("/")
    return reader.parquet(f"{parent}{separator}{{{name}}}")
