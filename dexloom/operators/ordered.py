"""Order-dependent operations that stay parallel under heavy key skew.

A window partitioned by pool would sort a hot pool's entire history in one task. Instead, each key's
rows are range-partitioned into slices that are sorted independently. Only one or two rows per slice
go through a per-key window that propagates values across slice boundaries.

The slice width never affects results. By default, the number of slices per day equals the session's
shuffle partition count, so slices narrow as the cluster and its data grow. Set
`spark.dexloom.sliceSeconds` on the session to override the width.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    asc_nulls_last,
    coalesce,
    col,
    desc,
    expr,
    floor,
    lag,
    last,
    lead,
    lit,
    log2,
    max_by,
    pmod,
    signum,
    struct,
    when,
)

from dexloom.config import DAY
from dexloom.functions.amounts import as_double, zero_if_null
from dexloom.operators.frames import union_all

SLICE_SECONDS_CONF = "spark.dexloom.sliceSeconds"
SLICES_PER_DOUBLING = 16

PRECEDING_ROWS_FRAME = (Window.unboundedPreceding, -1)
CUMULATIVE_FRAME = (Window.unboundedPreceding, Window.currentRow)


def get_slice_seconds(df: DataFrame) -> int:
    """Return the time slice width in seconds, based on the DataFrame's session config."""
    conf = df.sparkSession.conf
    num_partitions = conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    default_seconds = DAY // int(
        num_partitions or conf.get("spark.sql.shuffle.partitions")
    )
    return int(conf.get(SLICE_SECONDS_CONF, None) or max(default_seconds, 1))


def get_time_slice(df: DataFrame, time_col: str) -> Column:
    """Return the slice index for a column of epoch seconds."""
    return floor(col(time_col) / get_slice_seconds(df))


def with_adjacent_rows(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    slice_by: Column | None = None,
) -> DataFrame:
    """Add `previous` and `next` structs with the adjacent rows of the same key, or null if none.

    `order_by` must be unique within a key. Its first column must be a time in seconds, unless
    `slice_by` provides another expression that is non-decreasing in that order.
    """
    row = struct(*(name for name in df.columns if name not in keys))
    slice_window = Window.partitionBy(*keys, "_slice").orderBy(*order_by)
    # Repartition explicitly so the interior and boundary rows below reuse the same shuffle.
    with_adjacent = (
        df.withColumn(
            "_slice", get_time_slice(df, order_by[0]) if slice_by is None else slice_by
        )
        .repartition(*keys, "_slice")
        .withColumns(
            {
                "previous": lag(row).over(slice_window),
                "next": lead(row).over(slice_window),
            }
        )
        .drop("_slice")
    )
    is_boundary = expr("previous IS NULL OR next IS NULL")
    boundary_window = Window.partitionBy(*keys).orderBy(*order_by)
    boundary_rows = with_adjacent.filter(is_boundary).withColumns(
        {
            "previous": coalesce("previous", lag(row).over(boundary_window)),
            "next": coalesce("next", lead(row).over(boundary_window)),
        }
    )
    return with_adjacent.filter(~is_boundary).unionByName(boundary_rows)


def join_as_of(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    strict: bool,
    within: int | None = None,
) -> DataFrame:
    """Add a `mark` struct with the key's latest right row at or before each left row, or null.

    Both sides must have non-null `keys` and `order_by` columns. `order_by` must start with a time
    in seconds and be unique per key in `right`. Both sides are read twice, so they should be cheap
    to compute.

    Args:
        strict: Whether to exclude a right row with the same `order_by` values as the left row.
        within: Maximum age of a match in seconds, relative to the left row; unlimited if omitted.
    """
    event_time = col(order_by[0])
    slice_seconds = max(get_slice_seconds(left), within or 0)
    right_struct = struct(*(name for name in right.columns if name not in keys))
    packed_right = right.select(*keys, *order_by, right_struct.alias("mark"))
    combined = union_all(
        [left.withColumn("_is_probe", lit(True)), packed_right]
    ).withColumn("_slice", floor(event_time / slice_seconds))
    if within is None:
        latest_right = max_by("mark", when(col("mark").isNotNull(), struct(*order_by)))
        preceding_window = (
            Window.partitionBy(*keys)
            .orderBy("_slice")
            .rowsBetween(*PRECEDING_ROWS_FRAME)
        )
        # Rows carried forward have null `order_by` values, so they sort first in their slice.
        carried_forward = (
            combined.groupBy(*keys, "_slice")
            .agg(latest_right.alias("mark"))
            .withColumn("mark", last("mark", ignorenulls=True).over(preceding_window))
            .filter("mark IS NOT NULL")
        )
    else:
        boundary_rows = packed_right.filter(
            pmod(event_time, slice_seconds) >= slice_seconds - within
        )
        carried_forward = boundary_rows.withColumn(
            "_slice", floor(event_time / slice_seconds) + 1
        )

    tiebreaker = asc_nulls_last("_is_probe") if strict else asc_nulls_first("_is_probe")
    running_window = (
        Window.partitionBy(*keys, "_slice")
        .orderBy(*order_by, tiebreaker)
        .rowsBetween(*CUMULATIVE_FRAME)
    )
    matched = (
        union_all([combined, carried_forward])
        .withColumn("mark", last("mark", ignorenulls=True).over(running_window))
        .filter("_is_probe")
        .select(*left.columns, "mark")
    )
    if within is None:
        return matched
    is_within_tolerance = event_time - col("mark")[order_by[0]] <= within
    return matched.withColumn("mark", when(is_within_tolerance, col("mark")))


def with_running_sum(
    df: DataFrame,
    keys: Sequence[str],
    slice_by: Column,
    order_by: Sequence[Column | str],
    value_col: Column | str,
    output_col: str,
) -> DataFrame:
    """Add the running sum of `value_col` per key, ordered by `slice_by` and then `order_by`.

    The input is read twice. Keys and slices must not be null.
    """
    sliced = df.withColumn("_slice", slice_by)
    preceding_window = (
        Window.partitionBy(*keys).orderBy("_slice").rowsBetween(*PRECEDING_ROWS_FRAME)
    )
    offsets = (
        sliced.groupBy(*keys, "_slice")
        .agg(F.sum(value_col).alias("_offset"))
        .withColumn("_offset", zero_if_null(F.sum("_offset").over(preceding_window)))
    )
    running_window = (
        Window.partitionBy(*keys, "_slice")
        .orderBy(*order_by)
        .rowsBetween(*CUMULATIVE_FRAME)
    )
    return (
        sliced.withColumn(output_col, F.sum(value_col).over(running_window))
        .join(offsets, [*keys, "_slice"])
        .select(*df.columns, (col(output_col) + col("_offset")).alias(output_col))
    )


def rank_descending(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return the `rank` of each distinct value per key: descending, nulls first, gaps after ties."""
    return rank_from_value_counts(
        df.groupBy(*keys, value_col).count(), keys, value_col, "count"
    )


def rank_from_value_counts(
    value_counts: DataFrame, keys: Sequence[str], value_col: str, count_col: str
) -> DataFrame:
    """Rank like `rank_descending`, using precomputed row counts per distinct value in `count_col`.

    Only the distinct values are sorted, and they are sliced by magnitude.
    """
    value = as_double(value_col)
    log_bucket = coalesce(
        -signum(value) * floor(log2(1 + F.abs(value)) * SLICES_PER_DOUBLING),
        lit(float("-inf")),
    )
    running_counts = with_running_sum(
        value_counts, keys, log_bucket, [desc(value_col)], count_col, "_through"
    )
    return running_counts.select(
        *keys, value_col, (col("_through") - col(count_col) + 1).alias("rank")
    )
