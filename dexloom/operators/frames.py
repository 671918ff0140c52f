"""DataFrame helpers for joins, unions and deduplication by key."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    inline,
    max_by,
    min_by,
    struct,
    xxhash64,
)

# A hash table with this many 64-bit keys takes about 130 MB.
MAX_BROADCAST_ROWS = 2_000_000


def with_columns_evaluated_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns, evaluated once per row however often they are referenced downstream.

    Predicate pushdown inlines a projected expression into each filter, which would parse the same
    JSON document dozens of times. The optimizer cannot push these filters through a generator.
    """
    values = struct(*(column.alias(name) for name, column in columns.items()))
    return rows.select("*", inline(array(values)))


def repartition_small_input(rows: DataFrame, unique_key: str) -> DataFrame:
    """Rebalance a small input across cores before expensive per-row processing.

    A batch from one file, row group or topic partition would otherwise run on a single core.
    An input with more partitions than cores is considered large and is not shuffled.
    """
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.hint("rebalance", unique_key)
        if rows.rdd.getNumPartitions() <= parallelism
        else rows
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def join_skewed(
    rows: DataFrame,
    aggregated: DataFrame,
    on: str | list[str] | Column,
    how: str = "inner",
) -> DataFrame:
    """Join potentially skewed rows to a DataFrame that was just aggregated by the join key.

    Adaptive query execution splits a skewed join partition only if both sides come directly from
    a shuffle, which an aggregated side does not. Rebalancing adds that shuffle, and lets Spark
    measure the aggregated side and broadcast it if it is small enough.
    """
    return rows.join(aggregated.hint("rebalance"), on, how)


def prefilter_by_keys(
    table: DataFrame, keys: DataFrame, max_key_count: int | None
) -> DataFrame:
    """Drop most non-matching rows during the scan of a large table, before joining it to a batch.

    `max_key_count` is a known upper bound on the row count of `keys`. For a small batch, the key
    hashes are broadcast and the downstream join removes false positives from hash collisions. For
    a larger batch, or without a bound, the table is returned unfiltered and that join shuffles it all.
    """
    if max_key_count is None or max_key_count > MAX_BROADCAST_ROWS:
        return table
    key_hash = xxhash64(*keys.columns)
    hashes = keys.select(key_hash.alias("_hash"))
    return table.join(broadcast(hashes), key_hash == col("_hash"), "left_semi")


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return each key's first row by `order_by`. Unlike a window, this aggregates map-side."""
    return _deduplicate_by_key(
        rows, keys, min_by(_pack_non_key_columns(rows, keys), struct(*order_by))
    )


def last_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return each key's last row by `order_by`. Unlike a window, this aggregates map-side."""
    return _deduplicate_by_key(
        rows, keys, max_by(_pack_non_key_columns(rows, keys), struct(*order_by))
    )


def _pack_non_key_columns(rows: DataFrame, keys: Sequence[str]) -> Column:
    return struct(*(name for name in rows.columns if name not in keys))


def _deduplicate_by_key(
    rows: DataFrame, keys: Sequence[str], agg_expr: Column
) -> DataFrame:
    deduplicated = rows.groupBy(*keys).agg(agg_expr.alias("_row"))
    return deduplicated.select(
        *(name if name in keys else f"_row.{name}" for name in rows.columns)
    )
