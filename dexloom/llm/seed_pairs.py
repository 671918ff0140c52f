"""Match documents on pairs of nearby seeds, regardless of edits between the two seeds.

If parts of a passage appear in earlier documents, it splits into several pieces (see `pieces`),
and no single source covers enough of it. Documents are therefore also matched on every pair of
nearby seeds. Rather than being enumerated, the seed pairs of two pieces are represented as a
rectangle whose axes are word positions in the two sources. A rectangle represents all later
rectangles it contains and is matched with every rectangle it overlaps.

Pieces are shuffled by document, rectangles by tile, and matches by document again to deduplicate
them across rectangles. All three shuffles use the encoding in `bundles`.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from dexloom.llm.batches import map_batches, ragged_index
from dexloom.llm.bundles import (
    BUNDLE_SCHEMA,
    encode_bundles,
    distinct,
    map_bundles,
    run_starts,
    stable_argsort,
    task_count,
)
from dexloom.llm.pieces import (
    PAIR_SCHEMA,
    SEED_BITS,
    pair_fields,
    pair_keys,
    hash_records,
    assign_section_tasks,
)
from dexloom.sources.scratch import materialize, materialize_temporarily

# Width of the square tiles that partition the plane of two sources' word positions.
TILE_WORDS = 64
# Target number of pieces or rectangles per task, and the batch size for enumerating their pairs.
SHAPES_PER_TASK = 1 << 19

# Dimensions for packing a rectangle's tile-relative (top, left, height - 1, width - 1) into an int.
_BOX = (TILE_WORDS,) * 4


def find_seed_pair_matches(
    pieces: DataFrame,
    seed_words: int,
    reach: int,
    slack: int,
    num_pieces: int | None = None,
) -> DataFrame:
    """Return distinct matches between seed pairs and earlier documents containing both seeds.

    Paired seeds are at most `reach` words apart, and their distance may differ by up to `slack`
    words between the documents. Pass `num_pieces`, if known, to avoid counting `pieces`.
    """
    spark = pieces.sparkSession
    band_params = {"reach": reach, "band_words": 64 * (TILE_WORDS + reach)}
    band_tasks = task_count(
        spark, pieces.count() if num_pieces is None else num_pieces, SHAPES_PER_TASK
    )
    bundle_fn = partial(_bundle_tile_parts, tasks=band_tasks, **band_params)
    pieces = pieces.select(*pair_fields(), "x", "y", "size")
    with materialize_temporarily(
        map_batches(pieces, bundle_fn, BUNDLE_SCHEMA)
    ) as parts:
        pair_counts = map_bundles(
            parts, band_tasks, partial(_count_pairs, **band_params), "pairs bigint"
        )
        tasks = task_count(
            spark, pair_counts.agg(F.sum("pairs")).first()[0] or 0, SHAPES_PER_TASK
        )
        rectangle_fn = partial(
            _build_rectangle_rows, tasks=tasks, slack=slack, **band_params
        )
        match_fn = partial(
            _match_rectangles,
            tasks=tasks,
            slack=slack,
            band_words=band_params["band_words"],
        )
        raw_matches = map_bundles(
            map_bundles(parts, band_tasks, rectangle_fn, BUNDLE_SCHEMA),
            tasks,
            match_fn,
            BUNDLE_SCHEMA,
        )
        matches = materialize(
            map_bundles(
                raw_matches, tasks, _deduplicate_matches, f"{PAIR_SCHEMA}, x int, y int"
            )
        )
    return matches.select(*pair_keys(), "x", "y", lit(seed_words).alias("weight"))


def _bundle_tile_parts(
    batches: Iterator[pa.RecordBatch], tasks: int, reach: int, band_words: int
) -> Iterator[list]:
    """Split pieces at tile boundaries and bundle each part for every band within `reach`."""
    for batch in batches:
        pieces = np.array([column.to_numpy() for column in batch.columns], np.int64)
        y, size = pieces[-2:]
        piece_idx, offset = ragged_index(
            (y + size - 1) // TILE_WORDS - y // TILE_WORDS + 1
        )
        *pair, x, y, size = pieces.take(piece_idx, axis=1)
        tile_start = (y // TILE_WORDS + offset) * TILE_WORDS
        low = np.maximum(y, tile_start)
        high = np.minimum(y + size, tile_start + TILE_WORDS)
        x, y, size = x + low - y, low, high - low
        part_idx, offset = ragged_index(
            (x + size + reach) // band_words - x // band_words + 1
        )
        doc_id, version, *source, x, y, size = (
            field[part_idx] for field in (*pair, x, y, size)
        )
        band_key = doc_id, version, x // band_words + offset
        yield from encode_bundles(
            assign_section_tasks(*band_key, tasks), [*band_key, x, *source, y, size]
        )


def _find_neighbour_ranges(
    parts: np.ndarray, reach: int, band_words: int
) -> tuple[np.ndarray, ...]:
    """Return the sorted parts and each one's index range of same-band successors within `reach`."""
    parts = parts.take(stable_argsort(*parts[:4]), axis=1)
    band, x, *_, size = parts[2:]
    group_offset = np.cumsum(run_starts(*parts[:3])) << 32
    low = np.maximum(x + 1, band * band_words)
    high = x + size + reach
    return parts, *(
        (group_offset + x).searchsorted(group_offset + bound) for bound in (low, high)
    )


def _count_pairs(parts: np.ndarray, reach: int, band_words: int) -> Iterator[list]:
    _, starts, ends = _find_neighbour_ranges(parts, reach, band_words)
    yield [(ends - starts).sum(keepdims=True)]


def _build_rectangle_rows(
    parts: np.ndarray, tasks: int, slack: int, reach: int, band_words: int
) -> Iterator[list]:
    """Emit a rectangle for each pair of nearby parts, unless they also align in a single source."""
    parts, starts, ends = _find_neighbour_ranges(parts, reach, band_words)
    doc_id, version, _, x, source_id, source_version, y, size = parts
    axis_hash = hash_records(source_id, source_version, y // TILE_WORDS)
    tile_offset = y % TILE_WORDS
    for a, b in _expand_ranges(starts, ends):
        is_unaligned = (source_id[a] != source_id[b]) | (
            source_version[a] != source_version[b]
        )
        is_unaligned |= (y[a] != y[b]) & (np.abs(x[b] - x[a] - y[b] + y[a]) > slack)
        a, b = a[is_unaligned], b[is_unaligned]
        tile_hash = hash_records(axis_hash[a], axis_hash[b])
        box = np.ravel_multi_index(
            (tile_offset[a], tile_offset[b], size[a] - 1, size[b] - 1), _BOX
        )
        shift = x[b] - tile_offset[b] - x[a] + tile_offset[a]
        fields = [
            tile_hash & (1 << SEED_BITS) - 1,
            shift,
            box,
            doc_id[a],
            version[a],
            x[a],
        ]
        yield from encode_bundles(hash_records(tile_hash) % tasks, fields)


def _match_rectangles(
    rectangles: np.ndarray, tasks: int, slack: int, band_words: int
) -> Iterator[list]:
    """Match every rectangle with the first occurrence of each outermost rectangle it overlaps."""
    rectangles = rectangles.take(stable_argsort(*rectangles), axis=1)
    is_tile_start = run_starts(rectangles[0])
    rectangles = rectangles[:, ~(is_tile_start & np.roll(is_tile_start, -1))]
    doc_id, version, x = rectangles[3:]
    group_starts = np.flatnonzero(run_starts(*rectangles[:3]))
    group_ends = np.append(group_starts[1:], len(x))
    tile_hash, shift, box, *first_occurrence = rectangles.take(group_starts, axis=1)
    low, extent = np.reshape(np.unravel_index(box, _BOX), (2, 2, len(box)))
    high = low + extent
    tile_shift_key = (np.cumsum(run_starts(tile_hash)) << 32) + shift
    outermost = _find_outermost_rectangles(
        stable_argsort(tile_shift_key, *first_occurrence), tile_shift_key, low, high
    )
    candidate_bounds = (
        tile_shift_key[outermost].searchsorted(tile_shift_key + delta)
        for delta in (-slack, slack + 1)
    )
    for rect_idx, outer_idx in _expand_ranges(*candidate_bounds):
        outer_idx = outermost[outer_idx]
        overlap_start = np.maximum(low[:, rect_idx], low[:, outer_idx])
        overlaps = (
            overlap_start <= np.minimum(high[:, rect_idx], high[:, outer_idx])
        ).all(axis=0)
        rect_idx, outer_idx, overlap_start = (
            rect_idx[overlaps],
            outer_idx[overlaps],
            overlap_start[:, overlaps],
        )
        offsets = [
            overlap_start - low[0, side] + np.outer([0, 1], shift[side])
            for side in (rect_idx, outer_idx)
        ]
        for match_idx, doc_idx in _expand_ranges(
            group_starts[rect_idx], group_ends[rect_idx]
        ):
            source_idx = group_starts[outer_idx[match_idx]]
            is_later = doc_id[source_idx] < doc_id[doc_idx]
            match_idx, sides = match_idx[is_later], (
                doc_idx[is_later],
                source_idx[is_later],
            )
            pair = [
                np.repeat(field[side], 2)
                for side in sides
                for field in (doc_id, version)
            ]
            positions = [
                (x[side] + offset[:, match_idx]).T.ravel()
                for side, offset in zip(sides, offsets)
            ]
            task_ids = assign_section_tasks(
                *pair[:2], positions[0] // band_words, tasks
            )
            yield from encode_bundles(task_ids, [*pair, *positions])


def _find_outermost_rectangles(
    candidates: np.ndarray, group_key: np.ndarray, low: np.ndarray, high: np.ndarray
) -> np.ndarray:
    """Return the indices of rectangles not contained in an earlier rectangle of the same group.

    `candidates` must be sorted by `group_key`, then by first occurrence.
    """
    is_outermost = np.zeros(len(group_key), bool)
    while len(candidates):
        is_earliest = run_starts(group_key[candidates])
        earliest = candidates[is_earliest][np.cumsum(is_earliest) - 1]
        is_outermost[earliest] = True
        exceeds_bounds = (low[:, candidates] < low[:, earliest]) | (
            high[:, candidates] > high[:, earliest]
        )
        candidates = candidates[exceeds_bounds.any(axis=0)]
    return np.flatnonzero(is_outermost)


def _deduplicate_matches(matches: np.ndarray) -> Iterator[list]:
    yield list(distinct(matches))


def _expand_ranges(
    starts: np.ndarray, ends: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Explode ranges into (range index, value) arrays, in batches of about `SHAPES_PER_TASK`."""
    sizes = ends - starts
    batch_starts = np.flatnonzero(
        run_starts((np.cumsum(sizes) - sizes) // SHAPES_PER_TASK)
    )
    for batch_start, batch_end in pairwise([*batch_starts.tolist(), len(sizes)]):
        range_idx, offset = ragged_index(sizes[batch_start:batch_end])
        yield batch_start + range_idx, starts[batch_start + range_idx] + offset
