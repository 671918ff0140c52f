"""Range-partition a corpus into shards of roughly equal byte size using sampled boundaries.

Each document's position is a hash of its text followed by a hash of its id. Sorting by position
gives a deterministic shuffle in which identical texts are adjacent. Quantiles of a size-weighted
sample split the positions into many more ranges than shards. Oversized ranges are split further,
and consecutive ranges form the shards. A task sorts ranges, never a whole shard or duplicate group.

Rows are processed only by built-in Spark functions. The sizes of the sample and the range table
depend on the number of shards and shuffle partitions, not on the corpus size.
"""

from bisect import bisect_left, bisect_right
from itertools import accumulate

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    greatest,
    lit,
    octet_length,
    pmod,
    row_number,
    shiftrightunsigned,
    xxhash64,
)

from dexloom.llm.corpus import (
    long_array,
    range_index,
    unwrap_rows,
    text_or_empty,
    wrap_rows,
)
from dexloom.sources.scratch import materialize_with_metrics

RANGES_PER_SHARD = 128
SAMPLES_PER_RANGE = 24
# A range is oversized when it exceeds this multiple of its target size.
OVERLOAD_FACTOR = 2
# Number of positions across which duplicates of one text are spread.
GROUP_WIDTH = 1 << 22


def with_shards(docs: DataFrame, num_shards: int, tolerance: float = 0.05) -> DataFrame:
    """Add `size` (UTF-8 text bytes plus 1), `shard` and `slot` (a gapless index within the shard).

    Identical texts share a shard unless it would deviate from its target size by more than
    `tolerance`. Rows with the same id and text always share a shard, in distinct slots. A null text
    has size 1. Documents are never split, so very large ones can leave shards uneven or empty.
    """
    group_start = shiftrightunsigned(xxhash64(text_or_empty()), 2).bitwiseAND(
        -GROUP_WIDTH
    )
    rows = wrap_rows(
        docs,
        size=octet_length(text_or_empty()).cast("bigint") + 1,
        position=group_start + pmod(xxhash64("doc_id"), GROUP_WIDTH),
        doc_id=col("doc_id"),
    )
    sizes, metrics = materialize_with_metrics(
        rows.select("position", "size"), total=F.sum("size")
    )
    num_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    target_bytes = (metrics["total"] or 1) / max(
        num_shards * RANGES_PER_SHARD, 4 * num_partitions
    )
    ranges = _split_oversized_ranges(
        sizes, _sample_range_boundaries(sizes, target_bytes), target_bytes
    )

    shard_starts = _shard_start_indices(ranges, num_shards, tolerance)
    row_offsets = [0, *accumulate(stats.rows for stats in ranges)]
    range_to_shard = [
        bisect_right(shard_starts, index) - 1 for index in range(len(ranges))
    ]
    slot_offsets = [
        row_offsets[i] - row_offsets[shard_starts[shard]]
        for i, shard in enumerate(range_to_shard)
    ]
    index_in_range = (
        row_number().over(Window.partitionBy("range").orderBy("position", "doc_id")) - 1
    )
    sharded = rows.withColumn(
        "range", range_index(col("position"), [stats.low for stats in ranges[1:]])
    ).withColumns(
        {
            "shard": long_array(range_to_shard)[col("range")].cast("int"),
            "slot": long_array(slot_offsets)[col("range")] + index_in_range,
        }
    )
    return unwrap_rows(sharded, "size", "shard", "slot")


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write Parquet to a new path, partitioned by `shard`, with each file sorted by `slot`."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def _group_start(position: int) -> int:
    return position - position % GROUP_WIDTH


def _sample_range_boundaries(sizes: DataFrame, target_bytes: float) -> set[int]:
    """Pick group starts about `target_bytes` apart as boundaries, using a size-weighted sample."""
    bytes_per_sample = target_bytes / SAMPLES_PER_RANGE
    uniform = shiftrightunsigned(xxhash64("position"), 11) / 2.0**53
    sample = sizes.filter(uniform * bytes_per_sample < col("size"))
    weights = sample.groupBy("position").agg(
        F.sum(greatest("size", lit(bytes_per_sample)))
    )
    boundaries, cumulative_bytes = set(), 0.0
    for position, weight in sorted(weights.collect()):
        if (
            cumulative_bytes + weight
        ) // target_bytes > cumulative_bytes // target_bytes:
            boundaries.add(_group_start(position))
        cumulative_bytes += weight
    return boundaries


def _split_oversized_ranges(
    sizes: DataFrame, boundaries: set[int], target_bytes: float
) -> list[Row]:
    """Split oversized ranges until none can be split, and return exact range stats in order."""
    aggregations = [expr("min(position) low"), expr("max(position) high")]
    aggregations += [expr("sum(size) size"), expr("count(*) rows")]
    while True:
        ranges = sizes.groupBy(range_index(col("position"), sorted(boundaries))).agg(
            *aggregations
        )
        ranges = sorted(ranges.collect())
        oversized = [
            r
            for r in ranges
            if r.size > OVERLOAD_FACTOR * target_bytes and r.low < r.high
        ]
        if not oversized:
            return ranges
        for stats in oversized:
            num_parts = int(stats.size // target_bytes) + 1
            split_points = {
                stats.high - (stats.high - stats.low) * n // num_parts
                for n in range(1, num_parts)
            }
            if _group_start(stats.low) < _group_start(stats.high):
                # A large duplicate group is sampled as a boundary, so it starts its range. Isolate it.
                split_points = {
                    _group_start(point)
                    for point in (*split_points, stats.low + GROUP_WIDTH)
                }
            boundaries = boundaries | split_points


def _shard_start_indices(
    ranges: list[Row], num_shards: int, tolerance: float
) -> list[int]:
    """Return the index of each shard's first range."""
    byte_offsets = [0, *accumulate(stats.size for stats in ranges)]
    boundaries = range(len(byte_offsets))
    inside_group = {
        i for i in boundaries[1:-1] if ranges[i - 1].high >= _group_start(ranges[i].low)
    }
    between_groups = [
        boundary for boundary in boundaries if boundary not in inside_group
    ]

    def find_nearest_boundary(
        candidates: range | list[int], target_offset: float
    ) -> int:
        idx = bisect_left(candidates, target_offset, key=byte_offsets.__getitem__)
        return min(
            candidates[max(idx - 1, 0) : idx + 1],
            key=lambda i: abs(byte_offsets[i] - target_offset),
        )

    bytes_per_shard = byte_offsets[-1] / num_shards
    shard_starts = []
    for target_offset in (shard * bytes_per_shard for shard in range(num_shards)):
        group_boundary = find_nearest_boundary(between_groups, target_offset)
        within_tolerance = (
            abs(byte_offsets[group_boundary] - target_offset)
            <= bytes_per_shard * tolerance / 2
        )
        shard_starts.append(
            group_boundary
            if within_tolerance
            else find_nearest_boundary(boundaries, target_offset)
        )
    return sorted(shard_starts)
