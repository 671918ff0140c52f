"""Intermediate tables in the cluster's shared checkpoint directory.

Materializing a reused result truncates its lineage, protects it against executor loss and gives
the planner accurate size statistics, which Spark checks before broadcasting.
"""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from dexloom.sources import files

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"
LOW_DISK_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}

_scoped_folders: ContextVar[list[str] | None] = ContextVar(
    "made_in_scope", default=None
)


@cache
def _get_local_root() -> str:
    temp_dir = tempfile.mkdtemp(prefix="dexloom-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return f"file://{temp_dir}"


def _get_scratch_root(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_CONF, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        return _get_local_root()
    raise RuntimeError(
        f"Set {CHECKPOINT_DIR_CONF} to a folder that all executors can reach."
    )


def new_session_folder(spark: SparkSession) -> str:
    """Return a unique scratch path for session-lifetime files, exempt from `scope` cleanup."""
    return f"{_get_scratch_root(spark)}/dexloom-{uuid.uuid4().hex}"


def new_folder(spark: SparkSession) -> str:
    """Return a unique path under the shared checkpoint directory, tracked by any active `scope`."""
    path = new_session_folder(spark)
    scoped_paths = _scoped_folders.get()
    if scoped_paths is not None:
        scoped_paths.append(path)
    return path


@contextmanager
def scope(spark: SparkSession) -> Iterator[None]:
    """Track the directories allocated by `new_folder` in this context and delete them on exit."""
    scoped_paths: list[str] = []
    reset_token = _scoped_folders.set(scoped_paths)
    try:
        yield
    finally:
        _scoped_folders.reset(reset_token)
        for path in scoped_paths:
            _remove_folder(spark, path)


@contextmanager
def low_disk_mode(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable zstd compression and shuffle file cleanup after each write.

    Otherwise, a long job's shuffle files accumulate until Spark garbage-collects them.
    """
    original_settings = {key: spark.conf.get(key, None) for key in LOW_DISK_SETTINGS}
    for key, value in LOW_DISK_SETTINGS.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _remove_folder(spark: SparkSession, own_folder: str) -> None:
    file_system, hadoop_path = files.resolve_hadoop_path(spark, own_folder)
    file_system.delete(hadoop_path, True)


def _written(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly write `rows` to shared storage and return a DataFrame that reads them back."""
    return _written(rows, new_folder(rows.sparkSession))


@contextmanager
def materialize_temporarily(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize `rows` and delete the files on exit. Intended for large tables."""
    spark = rows.sparkSession
    path = new_folder(spark)
    try:
        yield _written(rows, path)
    finally:
        _remove_folder(spark, path)


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Materialize `rows` and compute aggregate metrics in the same pass."""
    return IterationCheckpointer().advance(rows, **metrics)


class IterationCheckpointer:
    """Manages checkpoints for a loop in which each iteration depends only on the previous one."""

    def __init__(self) -> None:
        self._folder: str | None = None

    def advance(self, rows: DataFrame, **metrics: Column) -> tuple[DataFrame, dict]:
        """Materialize `rows`, compute metrics in the same pass and delete the previous checkpoint."""
        spark = rows.sparkSession
        observation = Observation()
        previous_path, self._folder = self._folder, new_folder(spark)
        metric_cols = [metric.alias(name) for name, metric in metrics.items()]
        materialized_df = _written(
            rows.observe(observation, *metric_cols), self._folder
        )
        if previous_path:
            _remove_folder(spark, previous_path)
        return materialized_df, observation.get


def materialize_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialize `rows` and count them in the same pass."""
    materialized_df, metrics = materialize_with_metrics(rows, size=count("*"))
    return materialized_df, metrics["size"]
