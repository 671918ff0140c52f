"""Tokenize each distinct word in a corpus once, instead of once per occurrence.

This is valid for tokenizers whose tokens never span a word and the whitespace after it, such as
byte-level BPE with the usual split patterns.
"""

import os
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession

from dexloom.llm.batches import BATCH_BYTES, flatten_bytes

# Large enough that most words in a batch slice are duplicates.
TOKENIZER_SLICE_BYTES = BATCH_BYTES
WORDS_PER_CALL = 1 << 14
REMEMBERED_WORDS = 1 << 19
MAX_CACHE_BYTES = 32 << 20


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer in `directory`, which defaults to `$TOKENIZER_DIR`."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def broadcast_definition(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a tokenizer's JSON to the executors. Its size is bounded by the vocabulary."""
    return spark.sparkContext.broadcast(Path(path).read_text(encoding="utf-8"))


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of words with leading whitespace, and each text's offset into it."""
    data, offsets = flatten_bytes(texts)
    is_space = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    space_starts = np.flatnonzero(is_space[1:] & (data[:-1] > 0x20)) + 1
    # Don't split after a character that may be non-ASCII whitespace (lead byte C2 or E1 to E3).
    two_back, three_back = (data[np.maximum(space_starts - lag, 0)] for lag in (2, 3))
    may_be_space = (two_back == 0xC2) | ((three_back >= 0xE1) & (three_back <= 0xE3))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[space_starts[~may_be_space]] = is_boundary[offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    buffers = [None, pa.py_buffer(word_offsets), pa.py_buffer(data)]
    words = pa.Array.from_buffers(pa.large_binary(), len(word_offsets) - 1, buffers)
    return words, np.searchsorted(word_offsets, offsets)


class WordCache:
    """A bounded cache of a batch function's per-word results."""

    def __init__(
        self, compute_fn: Callable[[list[str]], pa.Array], result_type: pa.DataType
    ) -> None:
        self._function = compute_fn
        self._words = pa.array([], pa.large_binary())
        self._results = pa.array([], result_type)

    def __call__(self, words: pa.Array) -> pa.Array:
        """Return the result for each word, computing only cache misses."""
        encoded = words.dictionary_encode()
        # Build the hash table from this call's words, which are far fewer than the cached words.
        codes = pc.index_in(self._words, encoded.dictionary).fill_null(-1).to_numpy()
        result_idx = np.full(len(encoded.dictionary), -1, np.int32)
        result_idx[codes[codes >= 0]] = np.flatnonzero(codes >= 0)
        misses = encoded.dictionary.filter(result_idx < 0)
        result_idx[result_idx < 0] = len(self._words) + np.arange(len(misses))

        batches = (
            misses[start : start + WORDS_PER_CALL]
            for start in range(0, len(misses), WORDS_PER_CALL)
        )
        results = pa.concat_arrays([self._results, *map(self._computed, batches)])
        # Frequent words tend to appear early, so cache the first words seen.
        words_to_cache = misses[: REMEMBERED_WORDS - len(self._words)]
        if (
            len(words_to_cache)
            and self._words.nbytes + words_to_cache.nbytes <= MAX_CACHE_BYTES
        ):
            self._words = pa.concat_arrays([self._words, words_to_cache])
            self._results = results[: len(self._words)]
        return results.take(result_idx[encoded.indices.to_numpy()])

    def _computed(self, words: pa.Array) -> pa.Array:
        return self._function(
            [word.decode(errors="replace") for word in words.to_pylist()]
        )
