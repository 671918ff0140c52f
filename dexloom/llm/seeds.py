"""Word hashing, k-mer hashing and seed selection.

Every k-mer is a seed, since only a few may remain intact in an edited passage. The smallest k-mer
in a window is its minimizer (Schleimer et al., "Winnowing", 2003), so identical windows have the
same minimizer regardless of position.
"""

from collections.abc import Iterator
from functools import cache

import numpy as np
from xxhash import xxh32_intdigest, xxh64_intdigest

from dexloom.llm.batches import ragged_index
from dexloom.llm.bundles import run_starts

WORD_DTYPE = np.dtype("<u4")
POSITION_MASK = (1 << 32) - 1
REPEAT_SPACING = 16

# XXH32 primes, and the input length at which XXH32 switches to processing stripes.
_XXH32_PRIMES = np.array(
    [0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D, 0x27D4EB2F, 0x165667B1], WORD_DTYPE
)
_STRIPE_BYTES = 16


def word_hashes(texts: list[bytes]) -> list[np.ndarray]:
    """Return each text's XXH32 word hashes, lowercasing A-Z and splitting on ASCII whitespace."""
    content = b" ".join([b"", *texts, b"   "]).lower()
    data = np.frombuffer(content, np.uint8)
    is_word = (data != 32) & (data - 9 > 4)
    starts, ends = (np.flatnonzero(is_word[1:] != is_word[:-1]) + 1).reshape(-1, 2).T
    hashes = _hash_short_words(data, starts, ends)
    long_idx = np.flatnonzero(ends - starts >= _STRIPE_BYTES)
    long_words = map(
        content.__getitem__,
        map(slice, starts[long_idx].tolist(), ends[long_idx].tolist()),
    )
    hashes[long_idx] = np.fromiter(map(xxh32_intdigest, long_words), WORD_DTYPE)
    return np.split(
        hashes, starts.searchsorted(np.cumsum([len(text) + 1 for text in texts]))
    )[:-1]


def kmer_hashes(words: np.ndarray, k: int) -> np.ndarray:
    """Return a 64-bit hash of every `k` consecutive words. Requires at least `k` words."""
    return np.correlate(words.astype(np.uint64), _sliding_argmin(k)).view(np.int64)


def pick_seeds(
    texts: list[np.ndarray], k: int, passage: int
) -> Iterator[list[np.ndarray]]:
    """Yield seeds as columns of text index, hash, position, start, end and context.

    The smallest seed in each window of `passage` words is its *minimizer*. `start` and `end` are
    word offsets from a seed that span all windows it minimizes, and `context` is that span's hash.
    All three are 0 for non-minimizers, which are yielded separately. Texts shorter than `passage`
    words have no seeds.
    """
    texts = [words if len(words) >= passage else words[:0] for words in texts]
    words = np.concatenate(texts)
    sizes = np.fromiter(map(len, texts), np.int64)
    if not len(words):
        return
    hashes = kmer_hashes(words, k)
    doc_idx, positions = (column[: len(hashes)] for column in ragged_index(sizes))
    remaining_words = sizes[doc_idx] - positions
    windows = np.flatnonzero(remaining_words >= passage)
    minimizers = _window_minima(hashes, passage - k + 1)[windows]
    is_first = run_starts(minimizers)
    minimizers, starts = minimizers[is_first], windows[is_first]
    ends = windows[np.roll(is_first, -1)] + passage
    spans = map(
        memoryview(words).__getitem__, map(slice, starts.tolist(), ends.tolist())
    )
    contexts = np.zeros(len(hashes), np.int64)
    contexts[minimizers] = np.fromiter(map(xxh32_intdigest, spans), np.int64)

    # Downsample runs of a repeated word, where every position has the same seed.
    keep_mask = remaining_words >= k
    is_run_start = run_starts(hashes, contexts, remaining_words >= k)
    interior_idx = np.flatnonzero(~(is_run_start | np.roll(is_run_start, -1)))
    keep_mask[interior_idx[positions[interior_idx] % REPEAT_SPACING > 0]] = False
    seeds = doc_idx, hashes, positions
    minimizer_columns = [
        *(column[minimizers] for column in seeds),
        starts - minimizers,
        ends - minimizers,
    ]
    yield [
        column[keep_mask[minimizers]]
        for column in (*minimizer_columns, contexts[minimizers])
    ]
    keep_mask[minimizers] = False
    yield [*(column[keep_mask] for column in seeds), *[contexts[keep_mask]] * 3]


def _hash_short_words(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Compute XXH32 for words shorter than a stripe, vectorized to avoid a slow call per word."""
    prime1, prime2, prime3, prime4, prime5 = _XXH32_PRIMES
    sizes = (ends - starts).astype(WORD_DTYPE)
    hashes, tail_sizes = sizes + prime5, sizes & 3
    uint32_view = np.ndarray(len(data) - 3, WORD_DTYPE, data, 0, 1)
    for offset in range(0, _STRIPE_BYTES - 4, 4):
        active = np.flatnonzero(sizes >= offset + 4)
        acc = hashes[active] + uint32_view[starts[active] + offset] * prime3
        hashes[active] = (acc << 17 | acc >> 15) * prime4
    for remaining in (3, 2, 1):
        active = np.flatnonzero(tail_sizes >= remaining)
        acc = hashes[active] + data[ends[active] - remaining] * prime5
        hashes[active] = (acc << 11 | acc >> 21) * prime1
    hashes = (hashes ^ hashes >> 15) * prime2
    hashes = (hashes ^ hashes >> 13) * prime3
    return hashes ^ hashes >> 16


def _window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """Return the position of each sliding window's first minimum, comparing the upper 32 bits.

    Positions are packed into the lower 32 bits, so the minimum also gives the argmin. The window
    size doubles in each step.
    """
    minima = values & ~POSITION_MASK | np.arange(len(values))
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered = covered + step
    return minima & POSITION_MASK


@cache
def _sliding_argmin(k: int) -> np.ndarray:
    return np.array(
        [xxh64_intdigest(b"", position) | 1 for position in range(k)], np.uint64
    )
