"""Find pieces shared between documents and derive matches from them.

A *piece* is a run of `size` consecutive seeds starting at word `x` of document `key`, whose first
occurrences are also consecutive, starting at word `y` of document `source` (possibly `key` itself).

Seeds are shuffled by hash to find their first occurrences. Only shared seeds are shuffled again,
by document, to be merged into pieces. Both shuffles use the encoding in `bundles`.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from dexloom.llm.bundles import (
    BUNDLE_SCHEMA,
    encode_bundles,
    distinct,
    map_bundles,
    run_starts,
    stable_argsort,
)

# Sentinel for a null id, since bundles can only store numbers.
NULL_ID = -(1 << 63)
# Number of seed hash bits stored in a bundle. The remaining bits only affect task assignment.
SEED_BITS = 48

PAIR_SCHEMA = "doc_id bigint, version bigint, source_id bigint, source_version bigint"
PAIR_COLUMNS = ("doc_id", "version", "source_id", "source_version")
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def key_fields(keys: pa.StructArray) -> list[np.ndarray]:
    """Return the keys' ids and versions as NumPy arrays, with nulls replaced by `NULL_ID`."""
    return [field.fill_null(NULL_ID).to_numpy() for field in keys.flatten()]


def pair_keys() -> list[Column]:
    """Build the `key` and `source` structs from the flat `PAIR_SCHEMA` columns."""
    sides = (("key", "doc_id", "version"), ("source", "source_id", "source_version"))
    return [
        expr(
            f"struct(nullif({doc_id}, {NULL_ID}L) AS doc_id, {version} AS version) AS {name}"
        )
        for name, doc_id, version in sides
    ]


def pair_fields() -> list[Column]:
    """Flatten the `pair_keys` structs into `PAIR_SCHEMA` columns, which sort and shuffle faster."""
    sides = (("key", "doc_id", "version"), ("source", "source_id", "source_version"))
    return [
        expr(field)
        for name, doc_id, version in sides
        for field in (
            f"nvl({name}.doc_id, {NULL_ID}L) AS {doc_id}",
            f"{name}.version AS {version}",
        )
    ]


def hash_records(*fields: np.ndarray) -> np.ndarray:
    """Compute a 63-bit hash of each record."""
    hashes = np.zeros(len(fields[0]), np.uint64)
    for field in fields:
        hashes = (
            hashes + field.astype(np.uint64) + _HASH_MULTIPLIER
        ) * _HASH_MULTIPLIER
        hashes ^= hashes >> 32
    return (hashes >> 1).view(np.int64)


def assign_section_tasks(
    doc_id: np.ndarray, version: np.ndarray, section: np.ndarray, tasks: int
):
    """Assign each document section to a task by hash partitioning."""
    return hash_records(doc_id, version, section) % tasks


def build_seed_bundles(
    keys: pa.StructArray,
    tasks: int,
    doc_idx: np.ndarray,
    seed: np.ndarray,
    *position_fields: np.ndarray,
) -> Iterator[list]:
    """Bundle the columns from `pick_seeds` with their document keys, partitioned by seed hash."""
    task_ids = (seed.view(np.uint64) * _HASH_MULTIPLIER >> 32).view(np.int64) % tasks
    doc_fields = (field[doc_idx] for field in key_fields(keys))
    return encode_bundles(
        task_ids, [seed & (1 << SEED_BITS) - 1, *doc_fields, *position_fields]
    )


def find_shared_pieces(seeds: DataFrame, tasks: int, section_words: int) -> DataFrame:
    """Merge seeds from `build_seed_bundles` into pieces, split at section boundaries.

    Seeds that occur under only one document id are dropped. A row flagged `is_contested` is not a
    piece but a span of `size` words from `x` that has the seed as its minimizer. The span may
    duplicate a document other than the one in which the seed first occurs.
    """
    match_fn = partial(
        _with_first_occurrences, tasks=tasks, section_words=section_words
    )
    merge_fn = partial(_merge_into_pieces, section_words=section_words)
    schema = f"{PAIR_SCHEMA}, x int, y int, size int, is_contested boolean"
    pieces = map_bundles(
        map_bundles(seeds, tasks, match_fn, BUNDLE_SCHEMA), tasks, merge_fn, schema
    )
    return pieces.select(*pair_keys(), "x", "y", "size", "is_contested")


def find_outermost_matches(
    seeds: DataFrame, tasks: int, section_words: int, length: int
) -> DataFrame:
    """Return matches (`x`, `y`) between seeds of `length` words and their first occurrences.

    `seeds` comes from `build_seed_bundles`. For each source and block of `length` words, only the
    first and last matches starting in the block are kept, as they cover the words of all the rest.
    """
    aligned_section_words = -(-section_words // length) * length
    match_fn = partial(
        _with_first_occurrences, tasks=tasks, section_words=aligned_section_words
    )
    boundary_fn = partial(_select_boundary_matches, length=length)
    schema = f"{PAIR_SCHEMA}, x int, y int"
    matches = map_bundles(
        map_bundles(seeds, tasks, match_fn, BUNDLE_SCHEMA), tasks, boundary_fn, schema
    )
    return matches.select(*pair_keys(), "x", "y")


def find_direct_matches(
    pieces: DataFrame, seed_words: int, min_words: int, min_identity: float
) -> DataFrame:
    """Return source matches for the first and last seed of each piece that could be in a passage.

    An edit invalidates at most `seed_words` seeds, which gives a lower bound on the number of
    nearby seeds in a passage. Seeds that span multiple sources are matched in `seed_pairs`.
    """
    min_seeds = int(min_words * (1 - seed_words * (1 - min_identity))) - seed_words + 1
    window = Window.partitionBy(*PAIR_COLUMNS).orderBy("x")
    window = window.rangeBetween(-2 * min_words, 2 * min_words)
    weight_expr = f"size + {seed_words - 1} AS weight"
    first_expr = f"struct(x, y, {weight_expr})"
    last_expr = f"struct(x + size - 1 AS x, y + size - 1 AS y, {weight_expr})"
    return (
        pieces.select(*pair_fields(), "x", "y", "size")
        .filter("doc_id <> source_id")
        .withColumn("seeds", F.sum("size").over(window))
        .filter(col("seeds") >= min_seeds)
        .select(*pair_keys(), expr(f"inline(array({first_expr}, {last_expr}))"))
    )


def _duplicate_seed_indices(seed: np.ndarray) -> np.ndarray:
    """Return the indices of all duplicate seeds, plus a few false positives, sorted by seed.

    Most seeds are unique. They are filtered out using the longest hash prefix that
    `stable_argsort` can sort in one pass.
    """
    prefix = seed >> max(SEED_BITS + len(seed).bit_length() - 64, 0)
    order = stable_argsort(prefix)
    is_start = run_starts(prefix[order])
    order = order[~(is_start & np.roll(is_start, -1))]
    return order[np.argsort(seed[order], kind="stable")]


def _with_first_occurrences(
    seeds: np.ndarray, tasks: int, section_words: int
) -> Iterator[list]:
    seed, doc_id, version, x, start, end, context = seeds.take(
        _duplicate_seed_indices(seeds[0]), axis=1
    )
    group_starts = np.flatnonzero(run_starts(seed))
    group_sizes = np.diff(group_starts, append=len(x))

    def reduce_by_seed(ufunc: np.ufunc, values: np.ndarray) -> np.ndarray:
        return np.repeat(ufunc.reduceat(values, group_starts), group_sizes)

    is_first = doc_id == reduce_by_seed(np.minimum, doc_id)
    is_shared = ~reduce_by_seed(np.logical_and, is_first)
    is_first &= version == reduce_by_seed(
        np.minimum, np.where(is_first, version, ~NULL_ID)
    )
    is_first &= x == reduce_by_seed(np.maximum, np.where(is_first, x, 0))
    first_idx = reduce_by_seed(np.maximum, np.where(is_first, np.arange(len(x)), 0))
    context_differs = context != context[first_idx]
    is_contested = (
        (start < end)
        & np.repeat(group_sizes > 2, group_sizes)
        & reduce_by_seed(np.logical_or, context_differs)
    )
    is_contested &= context_differs | (doc_id == doc_id[first_idx]) & (
        version == version[first_idx]
    )
    for rows in map(
        np.flatnonzero, (is_shared & is_contested, is_shared & ~is_contested)
    ):
        doc_fields, source_fields = (
            [field[idx] for field in (doc_id, version, x)]
            for idx in (rows, first_idx[rows])
        )
        task_ids = assign_section_tasks(
            *doc_fields[:2], doc_fields[2] // section_words, tasks
        )
        span = (bound[rows] * is_contested[rows] for bound in (start, end))
        yield from encode_bundles(task_ids, [*doc_fields, *source_fields, *span])


def _select_boundary_matches(shared: np.ndarray, length: int) -> Iterator[list]:
    doc_id, version, x, source_id, source_version, y, *_ = shared
    *pair, x, y = matches = distinct(
        np.array([doc_id, version, source_id, source_version, x, y])
    )
    is_first = run_starts(*pair, x // length)
    yield list(matches.compress(is_first | np.roll(is_first, -1), axis=1))


def _merge_into_pieces(shared: np.ndarray, section_words: int) -> Iterator[list]:
    order = stable_argsort(*shared[:3])
    order = order[run_starts(*shared[:3].take(order, axis=1))]
    doc_id, version, x, source_id, source_version, y, start, end = shared.take(
        order, axis=1
    )
    pair = doc_id, version, source_id, source_version
    idx = np.flatnonzero(
        run_starts(*pair, x - np.arange(len(x)), y - x, x // section_words)
    )
    sizes = np.diff(idx, append=len(x))
    yield [*(field[idx] for field in (*pair, x, y)), sizes, np.zeros(len(idx), bool)]
    idx = np.flatnonzero(start < end)
    yield [
        *(field[idx] for field in (*pair, x + start, y, end - start)),
        np.ones(len(idx), bool),
    ]
