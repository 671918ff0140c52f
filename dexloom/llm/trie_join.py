"""Similarity self-join of 64-bit fingerprints by Hamming distance, using binary tries.

Trie nodes are traversed in pairs. Each pair tracks its mismatched bits so far (`errors`), and is
pruned as soon as they exceed `budget`, the maximum Hamming distance.

A single trie over all fingerprints would use up the budget in its dense top levels, where nothing
is pruned, so the bits are split into blocks. Matching fingerprints differ in at most `budget`
blocks, and there is one trie per combination of matching blocks, with those blocks as its prefix.
Traversal starts below the prefix, with each node paired with itself. A node pair is called a
*cell*. Spark splits oversized cells one bit per iteration, and tasks process small cells in memory.
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, expr

from dexloom.llm.batches import map_batches
from dexloom.llm.corpus import long_array
from dexloom.operators.frames import join_skewed, union_all
from dexloom.sources.scratch import materialize, materialize_with_count

BITS = 64
MAX_CELL_ROWS = 4096
# Prefix blocks are added until a fingerprint shares its cell with about this many unrelated ones.
EXPECTED_RANDOM_NEIGHBOURS = 256
PAIRS_PER_STEP = 1 << 16

# Which of the cell's two nodes a fingerprint belongs to.
LEFT, RIGHT, BOTH = 0, 1, 2


def build_spanning_edges(
    fingerprints: DataFrame, count: int, budget: int, max_cell_rows: int = MAX_CELL_ROWS
) -> DataFrame:
    """Return edges (a, b) with the same connected components as all pairs within `budget` bits.

    Each cell emits at most one edge per fingerprint, regardless of how many matching pairs it has.

    Args:
        fingerprints: DataFrame with a `fingerprint` column of distinct values.
        count: Number of fingerprints. Affects only the number of tries, never the result.
    """
    members = fingerprints.withColumn(
        "used", explode(long_array(_get_prefix_masks(count, budget)))
    )
    members = members.selectExpr(
        "xxhash64(used, fingerprint & used) cell",
        f"{BOTH} side",
        "fingerprint",
        "used",
        "0 errors",
    )
    small_cells = []
    while True:
        cell_sizes = members.groupBy("cell").count()
        large_cells, num_large = materialize_with_count(
            cell_sizes.filter(col("count") > max_cell_rows)
        )
        if not num_large:
            break
        small_cells.append(members.join(large_cells, "cell", "left_anti"))
        members = materialize(
            _split_cells(members.join(large_cells, "cell", "left_semi"), budget)
        )
    cells = union_all([*small_cells, members]).select("cell", "side", "fingerprint")
    sorted_cells = cells.repartition("cell").sortWithinPartitions(*cells.columns)
    return map_batches(
        sorted_cells,
        partial(_generate_partition_edges, budget=budget),
        "a bigint, b bigint",
    )


def _get_prefix_masks(count: int, budget: int) -> list[int]:
    """Return the bitmask of each trie's prefix blocks as a signed 64-bit integer."""
    num_prefix_blocks = 2
    while (
        count >> (BITS * num_prefix_blocks // (num_prefix_blocks + budget))
        > EXPECTED_RANDOM_NEIGHBOURS
    ):
        num_prefix_blocks += 1
    num_blocks = num_prefix_blocks + budget
    block_masks = [
        sum(1 << bit for bit in range(offset, BITS, num_blocks))
        for offset in range(num_blocks)
    ]
    masks = [
        sum(prefix_blocks)
        for prefix_blocks in combinations(block_masks, num_prefix_blocks)
    ]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _split_cells(members: DataFrame, budget: int) -> DataFrame:
    """Split each cell into pairs of child nodes, on the bit that gives the most balanced split."""
    bit_means = ", ".join(f"avg(getbit(fingerprint, {bit}))" for bit in range(BITS))
    imbalance = "struct(getbit(used, bit) + abs(share - 0.5), bit AS bit)"
    splits = (
        members.groupBy("cell", "used")
        .agg(
            expr(f"array({bit_means}) ones"),
            expr("min(side) first"),
            expr("max(side) last"),
        )
        .filter(f"last = {BOTH} OR first < last")
        .selectExpr(
            "cell",
            "used",
            f"array_min(transform(ones, (share, bit) -> {imbalance})).bit",
        )
        .toDF("cell", "used", "bit")
    )
    paired = join_skewed(members, splits, ["cell", "used"]).selectExpr(
        "*", "int(getbit(fingerprint, bit)) own", "explode(array(0, 1)) other"
    )
    return (
        paired.withColumn(
            "side", expr(f"if(side = {BOTH} AND own <> other, own, side)")
        )
        .selectExpr(
            f"xxhash64(cell, if(side = {RIGHT}, 2 * other + own, 2 * own + other)) cell",
            "side",
            "fingerprint",
            "used | shiftleft(1L, bit) used",
            "errors + (own ^ other) errors",
        )
        .filter(col("errors") <= budget)
    )


def _generate_partition_edges(
    batches: Iterator[pa.RecordBatch], budget: int
) -> Iterator[list]:
    """Yield a sorted partition's edges, buffering each batch's last cell until it is complete."""
    buffered = np.empty((3, 0), np.int64)
    for batch in batches:
        rows = np.hstack([buffered, [column.to_numpy() for column in batch.columns]])
        complete, buffered = np.hsplit(rows, [np.searchsorted(rows[0], rows[0, -1])])
        if complete.size:
            yield _find_spanning_edges(*complete, budget)
    if buffered.size:
        yield _find_spanning_edges(*buffered, budget)


def _find_spanning_edges(
    cell: np.ndarray, side: np.ndarray, fingerprint: np.ndarray, budget: int
) -> list:
    starts = np.flatnonzero(
        np.append(True, (cell[1:] != cell[:-1]) | (side[1:] != side[:-1]))
    )
    cell, side = cell[starts], side[starts]
    self_paired = np.flatnonzero(side == BOTH)
    left = np.flatnonzero(
        (side[:-1] == LEFT) & (side[1:] == RIGHT) & (cell[:-1] == cell[1:])
    )
    tries = CompressedTries(fingerprint.view(np.uint64), starts)
    labels = tries.join(
        np.append(self_paired, left), np.append(self_paired, left + 1), budget
    )
    linked = np.flatnonzero(labels != np.arange(len(labels)))
    return [fingerprint[linked], fingerprint[labels[linked]]]


class CompressedTries:
    """Path-compressed binary tries over sorted runs of `leaves`, which begin at `starts`.

    Node n is the root of the n-th run. A node covers the leaves from `low` to `high` inclusive,
    which differ only in its `varying` bits. Its children are nodes `child` and `child + 1`.
    """

    def __init__(self, leaves: np.ndarray, starts: np.ndarray) -> None:
        self.leaves = leaves
        adjacent_xor = leaves ^ np.roll(leaves, -1)
        low = starts
        high = np.append(starts[1:], len(leaves)) - 1
        levels, num_nodes = [], 0
        while len(low):
            spans = np.column_stack([low, high]).ravel()
            varying = np.bitwise_or.reduceat(adjacent_xor, spans)[::2] * (low < high)
            is_internal = varying > 0
            num_nodes = num_nodes + len(low)
            levels.append(
                (low, high, varying, num_nodes + 2 * (np.cumsum(is_internal) - 1))
            )
            low, high = low[is_internal], high[is_internal]
            middle = self._branch(low, high)
            low = np.column_stack([low, middle]).ravel()
            high = np.column_stack([middle - 1, high]).ravel()
        self.low, self.high, self.varying, self.child = map(
            np.concatenate, zip(*levels)
        )

    def _branch(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Binary search for the first leaf of each node's right child."""
        first, last = self.leaves[low], self.leaves[high]
        while (high - low > 1).any():
            middle = (low + high) // 2
            in_right = (self.leaves[middle] ^ last) < (self.leaves[middle] ^ first)
            low = np.where(in_right, low, middle)
            high = np.where(in_right, middle, high)
        return high

    def join(self, left: np.ndarray, right: np.ndarray, budget: int) -> np.ndarray:
        """Traverse node pairs and label each leaf with the smallest index in its component.

        Traversal is depth-first, which bounds memory use and finds edges early. Pairs whose leaves
        are all connected already are also pruned, avoiding pairwise comparison in dense clusters.
        """
        labels = np.arange(len(self.leaves))
        run_ids = labels.copy()
        bits = self.leaves[self.low]
        stack = [(left, right)]
        while stack:
            a, b = stack.pop()
            if len(a) > PAIRS_PER_STEP:
                stack.append((a[PAIRS_PER_STEP:], b[PAIRS_PER_STEP:]))
                a, b = a[:PAIRS_PER_STEP], b[:PAIRS_PER_STEP]
            varying_bits = self.varying[a] | self.varying[b]
            is_candidate = (
                np.bitwise_count((bits[a] ^ bits[b]) & ~varying_bits) <= budget
            )
            is_candidate &= (
                (labels[self.low[a]] != labels[self.low[b]])
                | (run_ids[self.low[a]] != run_ids[self.high[a]])
                | (run_ids[self.low[b]] != run_ids[self.high[b]])
            )
            if (is_match := is_candidate & (varying_bits == 0)).any():
                labels = _union_components(
                    labels, self.low[a[is_match]], self.low[b[is_match]]
                )
                run_ids = np.cumsum(np.diff(labels, prepend=0) != 0)
            if (should_expand := is_candidate & ~is_match).any():
                stack.append(self._child_pairs(a[should_expand], b[should_expand]))
        return labels

    def _child_pairs(
        self, a: np.ndarray, b: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Expand each pair's node with the higher branching bit, or both sides of a self-pair."""
        self_child = self.child[a[a == b]]
        a, b = a[a != b], b[a != b]
        higher = np.where(self.varying[a] >= self.varying[b], a, b)
        higher_child = self.child[higher]
        other = a + b - higher
        return (
            np.concatenate(
                [self_child, self_child + 1, self_child, higher_child, higher_child + 1]
            ),
            np.concatenate([self_child, self_child + 1, self_child + 1, other, other]),
        )


def _union_components(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge the sets of `a` and `b` with vectorized union-find, labelling each by its minimum."""
    while (is_disjoint := labels[a] != labels[b]).any():
        a = labels[a[is_disjoint]]
        b = labels[b[is_disjoint]]
        np.minimum.at(labels, np.maximum(a, b), np.minimum(a, b))
        while ((parent_labels := labels[labels]) != labels).any():
            labels = parent_labels
    return labels
