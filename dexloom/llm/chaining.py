"""Collinear chaining and word alignment of the matches between two texts.

Chaining follows Abouelhoda and Ohlebusch, "Chaining algorithms for multiple genome comparison"
(2005). Alignment is the greedy X-drop extension of Zhang et al., "A greedy algorithm for aligning
DNA sequences" (2000). An *anchor* (x, y) is a match starting at text word x and source word y.
"""

import itertools
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from dexloom.llm.bundles import run_starts, stable_argsort

# Chain score penalty per word skipped in either text.
GAP_PENALTY = 0.1
# An alignment scores 1 per word minus this per edit, so it scores zero at 80% identity.
EDIT_PENALTY = 5
# X-drop threshold: an extension stops once it falls this far below its best score.
MAX_SCORE_DROP = 40
# Maximum number of anchors extended per batch, and of words compared per step.
ANCHORS_PER_BATCH = 1024
WORDS_PER_BATCH = 1 << 18
# Comparing this many words costs about as much as the numpy call overhead.
FEW_WORDS = 512
# Lookahead on each side of an anchor's match, in words, used to bound its alignment.
BOUND_WORDS = 24

# One alignment endpoint: (score, text words, source words, edits), measured from the anchor.
_Endpoint = Sequence[int]


class Chains(NamedTuple):
    """A batch of chains with `sizes` anchors each. A row of `anchors` is two indices into `words`.

    `low` and `high` hold each chain's start and end bounds, with one row for the text and one for
    the source. `cut_low` and `cut_high` flag the bounds at which that text was truncated.
    """

    words: np.ndarray
    anchors: np.ndarray
    sizes: np.ndarray
    low: np.ndarray
    high: np.ndarray
    cut_low: np.ndarray
    cut_high: np.ndarray


class Alignment(NamedTuple):
    """A word span in a text, the matching span in its source, and the edit count between them.

    It is extended from the anchor (x, y). A side is open if it hit a truncated end of either text.
    """

    start: int
    end: int
    source_start: int
    source_end: int
    edits: int
    open_start: bool
    open_end: bool
    x: int
    y: int


class PrefixMaxima:
    """A batch of Fenwick trees supporting point updates and prefix maximum queries.

    Each entry packs (value, index) into a complex number, since these compare lexicographically.
    """

    def __init__(self, sizes: np.ndarray) -> None:
        # Each tree has an empty leading sentinel, and a trailing one for out-of-range writes.
        self._roots = np.cumsum(sizes + 2) - sizes - 2
        self._spares = sizes + 1
        self._nodes = np.full((sizes + 2).sum(), complex(-np.inf, -1))
        self._levels = np.arange(int(sizes.max()).bit_length())[:, None]

    def raise_to(
        self, trees: np.ndarray, positions: np.ndarray, entries: np.ndarray
    ) -> None:
        """Update one position in each given tree to the larger of its current and new entries."""
        nodes = (positions >> self._levels) + 1 << self._levels
        nodes = self._roots[trees] + np.minimum(nodes, self._spares[trees])
        self._nodes[nodes] = np.maximum(self._nodes[nodes], entries)

    def before(self, trees: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return the maximum entry strictly before one position in each given tree."""
        nodes = self._roots[trees] + (positions >> self._levels << self._levels)
        return self._nodes[nodes].max(axis=0)


def chain_anchors(anchors: Sequence[tuple[int, int, int]]) -> list[list[int]]:
    """Run `chain_order` on one text pair's sorted (x, y, weight) anchors and return index lists."""
    order, starts = chain_order(
        np.zeros(len(anchors), np.int64), *np.reshape(anchors, (-1, 3)).T
    )
    return [chain.tolist() for chain in np.split(order, starts)[1:]]


def chain_order(
    pair_ids: np.ndarray, x: np.ndarray, y: np.ndarray, weight: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Split sorted anchors into chains increasing in x and y; return their order and start offsets.

    A chain's score is its total anchor weight minus gap penalties, and the best is taken first.
    Gap penalties are linear, so the best predecessor maximizes its score plus its own gap cost from
    the origin, which is a prefix maximum query over y. Text pairs are numbered from 0 and processed
    together, one anchor per pair in each step.
    """
    if not len(pair_ids):
        return pair_ids, pair_ids
    sizes = np.bincount(pair_ids)
    pair_starts = np.cumsum(sizes) - sizes
    y_order = stable_argsort(pair_ids, y)
    y_rank, rank = np.empty_like(y), np.empty_like(y)
    dense_ranks = np.cumsum(run_starts(pair_ids, y[y_order]))
    y_rank[y_order] = dense_ranks - dense_ranks[pair_starts][pair_ids]
    step_ids = np.arange(len(pair_ids)) - pair_starts[pair_ids]
    visit_order = stable_argsort(pair_ids, x, -y)[stable_argsort(step_ids)]
    steps = np.split(visit_order, np.cumsum(np.bincount(step_ids))[:-1])

    maxima = PrefixMaxima(sizes)
    gap_costs = GAP_PENALTY * (x + y)
    scores = np.empty(len(pair_ids))
    predecessor = np.empty_like(y)
    for idx in steps:
        position = (pair_ids[idx], y_rank[idx])
        gap_cost = gap_costs[idx]
        best = maxima.before(*position)
        scores[idx] = score = weight[idx] + np.maximum(best.real - gap_cost, 0)
        predecessor[idx] = np.where(best.real > gap_cost, best.imag, idx)
        maxima.raise_to(*position, score + gap_cost + 1j * idx)

    # Assign each anchor to the highest-scoring chain that traces back to it.
    rank[np.lexsort([-scores, pair_ids])] = np.arange(len(pair_ids))
    for idx in reversed(steps):
        rank[predecessor[idx]] = np.minimum(rank[predecessor[idx]], rank[idx])
    order = stable_argsort(rank)
    return order, np.flatnonzero(run_starts(rank[order]))


def can_reach_min_words(chains: Chains, min_words: int) -> np.ndarray:
    """Return False for chains in which no anchor can extend to an alignment of `min_words`.

    Past an anchor's exact match, an extension can only match a common subsequence of the texts. If
    that is short, the extension stops within `BOUND_WORDS` and can offset few edits. The bound also
    holds under hash collisions, so truncated word hashes are sufficient.
    """
    chain_ids = np.repeat(np.arange(len(chains.sizes)), chains.sizes)
    can_reach = np.zeros(len(chains.sizes), bool)
    for start in range(0, len(chain_ids), ANCHORS_PER_BATCH):
        batch = slice(start, start + ANCHORS_PER_BATCH)
        lookahead = _outlook(
            chains.words,
            *_build_extension_inputs(
                chains, chain_ids[batch], *chains.anchors[batch].T
            ),
        )
        can_reach[
            chain_ids[batch][_anchors_can_reach_min_words(*lookahead, min_words)]
        ] = True
    return can_reach


def align_chain(
    words: list[int],
    source: list[int],
    anchors: Sequence[tuple[int, int]],
    min_words: int = 0,
) -> Iterator[Alignment]:
    """Run `align_chains` on a single chain between two texts."""
    size = len(words)
    all_words = np.array([*words, *source])
    positions = np.reshape(anchors, (-1, 2)) + [0, size]
    sizes = np.array([len(anchors)])
    bounds = np.array([[[0], [size]], [[size], [len(all_words)]]])
    chain = Chains(all_words, positions, sizes, *bounds, *np.ones_like(bounds, bool))
    for _, *fields in align_chains(chain, min_words).T.tolist():
        alignment = Alignment(*fields)
        rebased = {
            name: getattr(alignment, name) - size
            for name in ("source_start", "source_end", "y")
        }
        yield alignment._replace(**rebased)


def align_chains(chains: Chains, min_words: int = 0) -> np.ndarray:
    """Extend each anchor in both directions, unless the chain's last alignment covers its match.

    Alignments start and end on matching words. If the best one is shorter than `min_words`, the
    best one reaching that length is used instead, provided its score is non-negative. The result
    has one row of chain indices, followed by one row per `Alignment` field.
    """
    view = memoryview(chains.words)

    def spans_match(first: int, last: int, shift: int, bounds: list[int]) -> bool:
        low, source_low, high, source_high = bounds
        return (
            low <= first
            and last < high
            and source_low <= first + shift
            and last + shift < source_high
            and view[last] == view[last + shift]
            and view[first:last] == view[first + shift : last + shift]
        )

    # A batch takes as many steps as its longest alignment, so group chains of similar length.
    order = np.argsort(chains.low[0] - chains.high[0])
    chain_ends = np.cumsum(chains.sizes)
    chain_info = np.vstack(
        [chain_ends - chains.sizes, chain_ends, chains.low, chains.high]
    ).T[order]
    xs, ys = map(memoryview, chains.anchors.T)
    pending = (
        (
            chain_id,
            bounds,
            zip(xs[first:last], ys[first:last]),
            bounds[0],
            bounds[0],
            0,
            0,
        )
        for chain_id, (first, last, *bounds) in zip(
            order.tolist(), map(np.ndarray.tolist, chain_info)
        )
    )
    results = [np.empty((1 + len(Alignment._fields), 0), np.int64)]
    active = []
    while True:
        batch, seeds = [], []
        for chain_id, bounds, anchors, *previous in itertools.chain(active, pending):
            start, end, source_start, source_end = previous
            for x, y in anchors:
                # In repetitive text, an anchor inside an alignment can match past either end,
                # but only on a different diagonal from the one the alignment ended on.
                if (
                    x >= end
                    or (
                        y - x != source_end - end and spans_match(x, end, y - x, bounds)
                    )
                    or (
                        y - x != source_start - start
                        and spans_match(start - 1, x, y - x, bounds)
                    )
                ):
                    batch.append((chain_id, bounds, anchors))
                    seeds.append((chain_id, x, y))
                    break
            if len(batch) == ANCHORS_PER_BATCH:
                break
        if not batch:
            return np.hstack(results)
        chain_ids, *positions = np.array(seeds).T
        results.append(
            np.vstack(
                [chain_ids, *_extend_anchors(chains, chain_ids, *positions, min_words)]
            )
        )
        active = [
            (*chain, *spans) for chain, spans in zip(batch, results[-1][1:5].T.tolist())
        ]


def _lcs_lengths(text: np.ndarray, source: np.ndarray) -> np.ndarray:
    """Return the bit-parallel LCS length per column of up to 32 words (Crochemore et al., 2001)."""
    bits = 1 << np.arange(len(text), dtype=np.uint32)[:, None]
    unmatched = ~np.zeros(text.shape[1], np.uint32)
    for word in source:
        matches = unmatched & ((text == word) * bits).sum(axis=0, dtype=np.uint32)
        unmatched = unmatched + matches | unmatched - matches
    return np.bitwise_count(~unmatched).astype(np.int64)


def _build_extension_inputs(
    chains: Chains, chain_ids: np.ndarray, x, y
) -> tuple[np.ndarray, ...]:
    """Build the inputs to `_extend_one_direction`: all backward extensions, then all forward."""
    positions = np.array([x, y])
    return (
        np.hstack([positions - 1, positions]),
        np.hstack(
            [
                positions - chains.low[:, chain_ids],
                chains.high[:, chain_ids] - positions,
            ]
        ),
        np.hstack([chains.cut_low[:, chain_ids], chains.cut_high[:, chain_ids]]),
        np.repeat([-1, 1], len(chain_ids)),
    )


def _outlook(
    words: np.ndarray,
    origins: np.ndarray,
    room: np.ndarray,
    is_cut: np.ndarray,
    step: np.ndarray,
) -> tuple[np.ndarray, ...]:
    """Compute lookahead bounds for each extension from `_build_extension_inputs`.

    Returns its exact match length, the maximum number of matches in the next `BOUND_WORDS` words,
    and whether it may continue past that window or hit a truncated end within it.
    """
    run_lengths = _exact_match_lengths(words, *origins, step, room.min(axis=0))
    run_lengths *= np.equal(*words.take(origins, mode="clip"))
    offsets = run_lengths + np.arange(BOUND_WORDS)[:, None]
    lcs = _lcs_lengths(*words.take(origins[:, None] + step * offsets, mode="clip"))
    may_continue = EDIT_PENALTY * lcs + MAX_SCORE_DROP >= (EDIT_PENALTY - 1) * (
        BOUND_WORDS - 1
    )
    may_continue |= (is_cut & (room < run_lengths + BOUND_WORDS)).any(axis=0)
    return run_lengths, lcs, may_continue


def _anchors_can_reach_min_words(
    run_lengths: np.ndarray, lcs: np.ndarray, may_continue: np.ndarray, min_words: int
) -> np.ndarray:
    """Return False for anchors whose `_outlook` bounds rule out an alignment of `min_words`."""
    max_matches = (run_lengths + lcs).reshape(2, -1).sum(axis=0)
    has_enough_matches = EDIT_PENALTY * max_matches >= (EDIT_PENALTY - 1) * min_words
    return has_enough_matches | may_continue.reshape(2, -1).any(axis=0)


def _extend_anchors(
    chains: Chains, chain_ids: np.ndarray, x, y, min_words: int
) -> list:
    """Extend each anchor within the bounds of its texts and return the `Alignment` fields."""
    size = len(x)
    sides = _build_extension_inputs(chains, chain_ids, x, y)
    run_lengths, lcs, may_continue = lookahead = _outlook(chains.words, *sides)
    # A side stops after its exact match if the following words cannot offset one edit, unless the
    # alignment might need them to reach `min_words` despite the lower score.
    needs_more = (
        run_lengths[:size] + run_lengths[size:] < min_words
    ) & _anchors_can_reach_min_words(*lookahead, min_words)
    allow_edits = may_continue | (lcs >= EDIT_PENALTY - 1) | np.tile(needs_more, 2)
    ends, is_open = _extend_one_direction(
        chains.words, *sides, run_lengths, allow_edits
    )
    ends = ends[:, np.argsort(ends[0], kind="stable")]
    ext_ids, ends = ends[0], ends[1:]
    offsets = np.searchsorted(ext_ids, np.arange(2 * size + 1))
    best_idx = np.flatnonzero(
        ends[0] == np.maximum.reduceat(ends[0], offsets[:-1])[ext_ids]
    )
    best_idx = best_idx[np.lexsort([*ends[::-1, best_idx], ext_ids[best_idx]])]
    best = ends[:, best_idx[np.diff(ext_ids[best_idx], append=-1) != 0]]

    is_viable = ends[0] + np.roll(best[0], size)[ext_ids] >= 0
    longest = (
        np.maximum.reduceat(ends[1] * is_viable, offsets[:-1])
        .reshape(2, -1)
        .sum(axis=0)
    )
    is_short = best[1, :size] + best[1, size:] < min_words
    for left in np.flatnonzero(is_short & (longest >= min_words)):
        sides = (
            ends.T[offsets[idx] : offsets[idx + 1]].tolist()
            for idx in (left, size + left)
        )
        best[:, left], best[:, size + left] = _select_best_endpoints(*sides, min_words)
    _, (backward, forward), (source_backward, source_forward), edits = best.reshape(
        4, 2, size
    )
    spans = x - backward, x + forward, y - source_backward, y + source_forward
    return [*spans, edits.sum(axis=0), is_open[:size], is_open[size:], x, y]


def _select_best_endpoints(
    left_ends: list[_Endpoint], right_ends: list[_Endpoint], min_words: int
) -> tuple[_Endpoint, _Endpoint]:
    best = max(left_ends), max(right_ends)
    if best[0][1] + best[1][1] >= min_words:
        return best
    candidates = (
        (left, right)
        for left, right in itertools.product(left_ends, right_ends)
        if left[1] + right[1] >= min_words and left[0] + right[0] >= 0
    )
    return max(candidates, key=lambda ends: ends[0][0] + ends[1][0], default=best)


def _extend_one_direction(
    words: np.ndarray,
    origins: np.ndarray,
    room: np.ndarray,
    is_cut: np.ndarray,
    step: np.ndarray,
    run_lengths: np.ndarray,
    allow_edits: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the candidate endpoints of X-drop extensions, and whether each hit a truncated end.

    `origins`, `room` (words remaining) and `is_cut` (truncation flags) have one row per text. Each
    endpoint is an extension index followed by an `_Endpoint`. The wavefront holds, per diagonal,
    the furthest offset in the first text for the current edit count, starting at `run_lengths`.
    """
    all_ids = np.arange(len(step))
    zeros = np.zeros_like(run_lengths)
    exact = np.array([all_ids, run_lengths, run_lengths, run_lengths, zeros])
    ends = [np.array([all_ids, *[zeros] * 4]), exact[:, run_lengths > 0]]
    is_open = zeros.astype(bool)
    ext_ids = np.flatnonzero(allow_edits)
    best = run_lengths.copy()
    diagonal = zeros[ext_ids]
    starts = run_lengths[ext_ids]
    for edits in itertools.count():
        limit = np.minimum(room[0][ext_ids], room[1][ext_ids] - diagonal)
        direction = step[ext_ids]
        x = origins[0][ext_ids] + direction * starts
        y = origins[1][ext_ids] + direction * (starts + diagonal)
        is_equal = words.take(x, mode="clip") == words.take(y, mode="clip")
        matched = np.flatnonzero(is_equal & (starts < limit))
        offsets = starts
        offsets[matched] += _exact_match_lengths(
            words,
            x[matched],
            y[matched],
            direction[matched],
            limit[matched] - offsets[matched],
        )
        score = offsets + np.maximum(diagonal, 0) - EDIT_PENALTY * edits
        running_best = best[ext_ids]
        if len(matched):
            # A diagonal's score immediately raises the cutoff for its extension's later diagonals.
            running_best[matched] = np.maximum(running_best[matched], score[matched])
            running_best = (
                np.maximum.accumulate(ext_ids << 32 | running_best) & (1 << 32) - 1
            )
            np.maximum.at(best, ext_ids[matched], score[matched])
        is_active = (offsets <= limit) & (score >= running_best - MAX_SCORE_DROP)
        if len(idx := np.flatnonzero(is_active & (offsets == limit))):
            is_exhausted = room[:, ext_ids[idx]] == [
                offsets[idx],
                offsets[idx] + diagonal[idx],
            ]
            is_open[
                ext_ids[idx[(is_exhausted & is_cut[:, ext_ids[idx]]).any(axis=0)]]
            ] = True
        if len(idx := matched[is_active[matched]]):
            lengths = offsets[idx], offsets[idx] + diagonal[idx]
            ends.append(
                np.array([ext_ids[idx], score[idx], *lengths, np.full(len(idx), edits)])
            )
        if not is_active.any():
            return np.hstack(ends), is_open
        ext_ids, diagonal, starts = _edited(
            ext_ids[is_active], diagonal[is_active], offsets[is_active]
        )


def _edited(
    ext_ids: np.ndarray, diagonal: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Advance the sorted wavefront by one edit, along each diagonal and into both neighbours."""
    n_added = np.full(len(ext_ids), 3)
    cell_keys = (ext_ids << 32) + diagonal
    np.minimum(cell_keys[1:] - cell_keys[:-1], 3, out=n_added[1:])
    upper_idx = np.cumsum(n_added) - 1
    starts = np.zeros(upper_idx[-1] + 1, np.int64)
    starts[upper_idx] = offsets
    for idx in (upper_idx - 1, upper_idx - 2):
        starts[idx] = np.maximum(starts[idx], offsets + 1)
    diagonal = np.repeat(diagonal + 1 - upper_idx, n_added) + np.arange(len(starts))
    return np.repeat(ext_ids, n_added), diagonal, starts


def _exact_match_lengths(words: np.ndarray, x, y, step, most) -> np.ndarray:
    """Count consecutive matching words from each (x, y), up to `most`. Assumes the first match."""
    run_lengths = np.ones(len(x), np.int64)
    active = np.arange(len(x))
    n_compared = 1
    # Call overhead dominates small comparisons, so use a wider window when there are few runs.
    width = 2 + FEW_WORDS // (len(x) + 1)
    while len(active):
        offsets = np.arange(n_compared, n_compared + width)[:, None] * step[active]
        text_words = words.take(x[active] + offsets, mode="clip")
        mismatches = text_words != words.take(y[active] + offsets, mode="clip")
        has_ended = mismatches.any(axis=0)
        run_lengths[active] = n_compared + np.where(
            has_ended, mismatches.argmax(axis=0), width
        )
        n_compared += width
        active = active[~has_ended & (n_compared < most[active])]
        width = min(4 * width, WORDS_PER_BATCH // (len(active) + 1) + 1)
    return np.minimum(run_lengths, most)
