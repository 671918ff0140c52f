"""Spark session configuration and tuning, and a helper for running actions concurrently."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# These settings affect correctness, so they are applied to every session that opens tables.
REQUIRED_SETTINGS = {
    # A sum of amounts that overflows 38 digits must fail rather than return null.
    "spark.sql.ansi.enabled": "true",
    # Keep the last value of a duplicate JSON key; otherwise the whole document counts as malformed.
    "spark.sql.variant.allowDuplicateKeys": "true",
}
SETTINGS = {
    **REQUIRED_SETTINGS,
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions (the native token, busy pools) even if it adds a shuffle.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Avoid sorting on random IDs: use a shuffled hash join when every partition fits in memory.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Late events are never dropped, so streaming state has no watermark and is kept off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Unlike the default INT96, this type has the statistics needed to push down timestamp filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Micro-batches and graph iterations repeatedly rebuild the same plans.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
ADVISORY_PARTITION_SIZE_CONF = "spark.sql.adaptive.advisoryPartitionSizeInBytes"


def build_session(
    master: str | None = None, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session, applying `overrides` on top of `SETTINGS`."""
    builder = SparkSession.builder.appName("dexloom").config(
        map={**SETTINGS, **(overrides or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def apply_required_settings(spark: SparkSession) -> None:
    """Apply `REQUIRED_SETTINGS` to an externally created session."""
    for key, value in REQUIRED_SETTINGS.items():
        spark.conf.set(key, value)


@contextmanager
def smaller_shuffle_partitions(spark: SparkSession, times: int) -> Iterator[None]:
    """Temporarily divide the advisory partition size by `times`, for tasks that expand their input."""
    original_size = spark.conf.get(ADVISORY_PARTITION_SIZE_CONF)
    size_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(
        original_size
    )
    spark.conf.set(ADVISORY_PARTITION_SIZE_CONF, max(size_bytes // times, 1))
    try:
        yield
    finally:
        spark.conf.set(ADVISORY_PARTITION_SIZE_CONF, original_size)


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently so that small ones do not leave the cluster idle.

    Waits for all actions, then returns their results in order or raises the first failure.
    """
    thread_targets = [inheritable_thread_target(spark)(action) for action in actions]
    with ThreadPoolExecutor(max_workers=len(actions)) as pool:
        futures = [pool.submit(copy_context().run, target) for target in thread_targets]
    return [future.result() for future in futures]
