"""Bin packing over a length histogram using linear grouping.

Follows Fernandez de la Vega and Lueker, "Bin packing can be solved within 1 + epsilon in linear
time" (1981), with column generation as in Gilmore and Gomory (1961). Identical bins are run-length
encoded, so runtime and plan size depend on the capacity rather than the corpus size.
"""

from bisect import bisect_left, insort
from collections import Counter, deque
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np

# The configuration search divides the capacity into at most this many steps and rounds lengths up.
GRID = 2048
PIVOTS_PER_SIZE = 12
TOLERANCE = 1e-7


class Run(NamedTuple):
    """`count` identical bins, each with `room` free capacity and `items` as (length, repeats)."""

    room: int
    count: int
    items: tuple[tuple[int, int], ...] = ()

    def extended(self, count: int, length: int, repeats: int) -> "Run":
        """Return a run of `count` of these bins with `repeats` items of `length` added to each."""
        return Run(
            self.room - length * repeats, count, (*self.items, (length, repeats))
        )


def plan_bins(
    histogram: Mapping[int, int],
    capacity: int,
    num_groups: int,
    small_item_ratio: float,
) -> list[Run]:
    """Build a packing plan for `histogram[length]` items of each length from 1 to `capacity`.

    Items up to `small_item_ratio * capacity` are small. Larger items, except those that fill a bin
    alone, are rounded up within `num_groups` groups and packed by a linear program (LP). The few
    left over after rounding the LP solution down are packed together with the small items.
    """
    large_items = {
        size: n
        for size, n in histogram.items()
        if small_item_ratio * capacity < size < capacity
    }
    queues = _group_by_length(large_items, num_groups)
    demand = {size: sum(count for _, count in queue) for size, queue in queues.items()}
    runs = [
        run
        for sizes, count in _solve_configuration_lp(demand, capacity)
        for run in _fill_configuration(sizes, count, queues, capacity)
    ]
    remaining = Counter(
        {size: count for size, count in histogram.items() if size not in large_items}
    )
    for queue in queues.values():
        for length, count in queue:
            remaining[length] += count
    return _best_fit_decreasing(runs, remaining, capacity)


def _pop_items(queue: deque[tuple[int, int]], limit: int) -> Iterator[tuple[int, int]]:
    """Pop up to `limit` items from the front of a queue of (length, count) pairs."""
    while limit and queue:
        length, count = queue.popleft()
        if count > limit:
            queue.appendleft((length, count - limit))
        yield length, min(count, limit)
        limit -= min(count, limit)


def _group_by_length(histogram: Mapping[int, int], num_groups: int) -> dict[int, deque]:
    """Split items, longest first, into equal-count groups keyed by their maximum length."""
    items = deque(sorted(histogram.items(), reverse=True))
    group_size = -(-sum(histogram.values()) // num_groups)
    queues: dict[int, deque] = {}
    while items:
        queues.setdefault(items[0][0], deque()).extend(_pop_items(items, group_size))
    return queues


def _solve_configuration_lp(
    demand: Mapping[int, int], capacity: int
) -> list[tuple[list[int], int]]:
    """Solve the LP relaxation and return (item sizes, bin count rounded down) per configuration."""
    if not demand:
        return []
    sizes = np.array(list(demand))
    demand_counts = np.array(list(demand.values()), float)
    step = -(-capacity // GRID)
    knapsack = _Knapsack(
        np.minimum(-(-sizes // step), capacity // step), capacity // step
    )
    basis = np.diag(knapsack.capacity // knapsack.sizes)
    inverse = np.diag(1 / basis.diagonal())
    for _ in range(PIVOTS_PER_SIZE * len(sizes)):
        dual_prices = inverse.sum(axis=0)
        entering = knapsack.most_valuable(dual_prices)
        if dual_prices @ entering <= 1 + TOLERANCE:
            break
        solution = np.maximum(inverse @ demand_counts, 0)
        direction = inverse @ entering
        candidates = np.flatnonzero(direction > TOLERANCE)
        leaving = candidates[np.argmin(solution[candidates] / direction[candidates])]
        pivot_row = inverse[leaving] / direction[leaving]
        inverse -= np.outer(direction, pivot_row)
        inverse[leaving], basis[leaving] = pivot_row, entering
    bin_counts = np.floor(inverse @ demand_counts + TOLERANCE).astype(np.int64).tolist()
    return [
        (np.repeat(sizes, row).tolist(), n)
        for row, n in zip(basis, bin_counts)
        if n > 0
    ]


class _Knapsack:
    """Unbounded knapsack solver that finds the highest-value bin configuration."""

    def __init__(self, sizes: np.ndarray, capacity: int) -> None:
        self.sizes, self.capacity = sizes, capacity
        # Each block of capacities depends only on earlier blocks. Index -1 marks an oversized item.
        min_size = sizes.min()
        capacities = np.append(np.arange(min_size, capacity - min_size + 1), capacity)
        blocks = np.split(
            capacities, np.flatnonzero(np.diff(capacities // min_size)) + 1
        )
        self._blocks = [
            (block, np.maximum(block[:, None] - sizes, -1)) for block in blocks
        ]

    def most_valuable(self, prices: np.ndarray) -> np.ndarray:
        """Return the item count for each size in the highest-value configuration."""
        best_values = np.append(np.zeros(self.capacity + 1), -np.inf)
        for capacities, residuals in self._blocks:
            best_values[capacities] = (best_values[residuals] + prices).max(
                axis=1, initial=0
            )
        item_counts = np.zeros(len(self.sizes), np.int64)
        remaining = self.capacity
        while best_values[remaining] > 0:
            size_idx = np.argmax(
                best_values[np.maximum(remaining - self.sizes, -1)] + prices
            )
            item_counts[size_idx] += 1
            remaining -= self.sizes[size_idx]
        return item_counts


def _fill_configuration(
    sizes: list[int], num_bins: int, queues: dict, capacity: int
) -> list[Run]:
    """Fill `num_bins` bins of one configuration, replacing rounded sizes with actual items."""
    runs = [Run(capacity, num_bins)]
    for size in sizes:
        next_runs = []
        for run in runs:
            parts = [
                run.extended(n, length, 1)
                for length, n in _pop_items(queues[size], run.count)
            ]
            next_runs += [
                *parts,
                run._replace(count=run.count - sum(part.count for part in parts)),
            ]
        runs = [run for run in next_runs if run.count]
    return [run for run in runs if run.items]


def _best_fit_decreasing(
    runs: list[Run], histogram: Mapping[int, int], capacity: int
) -> list[Run]:
    """Place each item, longest first, in the fullest bin it fits, opening a new bin if needed."""
    runs = sorted([*runs, Run(capacity, sum(histogram.values()))])
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining:
            run = runs.pop(bisect_left(runs, (length,)))
            repeats = min(run.room // length, remaining)
            num_bins = min(run.count, remaining // repeats)
            insort(runs, run.extended(num_bins, length, repeats))
            if num_bins < run.count:
                insort(runs, run._replace(count=run.count - num_bins))
            remaining -= num_bins * repeats
    return [run for run in runs if run.items]
