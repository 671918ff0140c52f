"""Helpers for directory listings and small JSON metadata files at any URI that Spark can read."""

import json

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession
from pyspark.sql.functions import lit


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` objects for a path."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the path as a fully qualified URI, independent of the working directory."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)


def list_folder(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted entry names directly under `path`, or an empty list if it does not exist."""
    file_system, pattern = resolve_hadoop_path(spark, f"{path}/*")
    return sorted(
        status.getPath().getName() for status in file_system.globStatus(pattern) or []
    )


def finished_folders(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted names of the subdirectories of `path` that have a `_SUCCESS` marker."""
    file_system, pattern = resolve_hadoop_path(spark, f"{path}/*/_SUCCESS")
    markers = file_system.globStatus(pattern) or []
    return sorted(marker.getPath().getParent().getName() for marker in markers)


def save_bytes(spark: SparkSession, content: bytes, path: str) -> None:
    """Write a small file, failing if it already exists."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    stream = file_system.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


def save_json(spark: SparkSession, values: dict, path: str) -> None:
    """Write a small dict, such as settings or model parameters, to a new directory as JSON."""
    spark.range(1, numPartitions=1).select(lit(json.dumps(values))).write.text(path)


def load_json(spark: SparkSession, path: str) -> dict:
    """Load a dict written by `save_json`."""
    return json.loads(spark.read.text(path).first()[0])
