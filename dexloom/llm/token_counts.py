"""Count BPE tokens using vectorized merges.

A batch of pre-tokens is stored as a flat symbol array plus the pre-token lengths. Each step merges
the lowest-ranked pair of every pre-token at once. Pre-tokens with no merges left are counted and
removed from the batch. The `tokenizers` library only handles normalization and pre-tokenization.
"""

import json
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from dexloom.llm.batches import make_text_udf
from dexloom.llm.corpus import text_or_empty
from dexloom.llm.tokenizing import (
    TOKENIZER_SLICE_BYTES,
    WordCache,
    broadcast_definition,
    split_words,
)

# Sentinel ranks for a pair that never merges and a pair whose rank must be looked up again.
NO_MERGE, STALE = np.iinfo(np.int32).max, -1


def with_token_counts(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add `n_tokens`: the tokens of the whole text under a byte-level BPE `tokenizer.json`.

    No begin or end token is added, and a special token's string inside a text counts as one token.
    A null or empty text has none. Each row is counted by itself, and nothing is shuffled.
    """
    definition = broadcast_definition(docs.sparkSession, tokenizer_path)

    def count_tokens(texts: pa.Array) -> pa.Array:
        words, offsets = split_words(texts)
        cumulative_counts = np.cumulative_sum(
            _get_token_counter(definition.value)(words), include_initial=True
        )
        return pa.array(np.diff(cumulative_counts[offsets]))

    count_udf = make_text_udf(
        docs.sparkSession, count_tokens, "bigint", TOKENIZER_SLICE_BYTES
    )
    return docs.withColumn("n_tokens", count_udf(text_or_empty()))


class MergeTable:
    """Array-backed lookup tables for a BPE model's alphabet and ranked merges."""

    def __init__(self, model: dict) -> None:
        unsupported_options = (
            "dropout",
            "continuing_subword_prefix",
            "byte_fallback",
            "ignore_merges",
        )
        if model["type"] != "BPE" or any(
            model.get(option) for option in unsupported_options
        ):
            raise ValueError("Only plain byte-level BPE models are supported.")
        vocabulary = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        alphabet = [token for token in vocabulary if len(token) == 1]
        self._inner, self._final = np.zeros((2, max(map(ord, alphabet)) + 1), np.int64)
        for char in alphabet:
            self._inner[ord(char)] = vocabulary[char]
            self._final[ord(char)] = vocabulary[char + suffix]

        merges = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        ids = np.array(
            [(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in merges]
        )
        self._pairs, self._ranks = np.unique(
            ids[:, 0] << 32 | ids[:, 1], return_index=True
        )
        self._merged = ids[:, 2]

    def count(self, pre_tokens: list[str]) -> np.ndarray:
        """Return the token count of each non-empty pre-token after applying all merges."""
        lengths = np.fromiter(map(len, pre_tokens), np.int64, len(pre_tokens))
        code_points = np.frombuffer("".join(pre_tokens).encode("utf-32-le"), "<u4")
        symbols = self._inner[code_points]
        last_idx = np.cumsum(lengths) - 1
        symbols[last_idx] = self._final[code_points[last_idx]]

        counts = lengths.copy()
        active = np.arange(len(lengths))
        ranks = np.empty_like(symbols)
        stale_idx = np.arange(len(symbols))
        while len(active):
            starts = np.cumsum(lengths) - lengths
            ranks[stale_idx] = self._pair_ranks(symbols, stale_idx)
            ranks[starts + lengths - 1] = NO_MERGE
            min_ranks = np.minimum.reduceat(ranks, starts)
            can_merge = min_ranks < NO_MERGE
            keep_mask = np.repeat(can_merge, lengths)
            merge_idx = _select_non_overlapping(
                np.flatnonzero(keep_mask & (ranks == np.repeat(min_ranks, lengths)))
            )
            symbols[merge_idx] = self._merged[ranks[merge_idx]]
            ranks[merge_idx] = ranks[merge_idx - 1] = STALE
            keep_mask[merge_idx + 1] = False
            lengths = np.add.reduceat(keep_mask, starts, dtype=np.int64)[can_merge]
            symbols = symbols[keep_mask]
            ranks = ranks[keep_mask]
            active = active[can_merge]
            counts[active], stale_idx = lengths, np.flatnonzero(ranks == STALE)
        return counts

    def _pair_ranks(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        pairs = symbols[positions] << 32 | symbols.take(positions + 1, mode="wrap")
        idx = np.minimum(np.searchsorted(self._pairs, pairs), len(self._pairs) - 1)
        return np.where(self._pairs[idx] == pairs, self._ranks[idx], NO_MERGE)


def _select_non_overlapping(positions: np.ndarray) -> np.ndarray:
    """Resolve overlapping pairs, as in `aaaa`, by keeping every other pair from the left."""
    is_run_start = np.diff(positions, prepend=-2) > 1
    run_start = np.maximum.accumulate(np.where(is_run_start, positions, 0))
    return positions[(positions - run_start) % 2 == 0]


@lru_cache(maxsize=1)
def _get_token_counter(definition: str) -> WordCache:
    """Return a cached per-word token counter, shared by all tasks on a worker."""
    config = json.loads(definition)
    merge_table = MergeTable(config["model"])
    config["model"] |= {"vocab": {}, "merges": []}
    tokenizer = Tokenizer.from_str(json.dumps(config))
    normalize = tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
    pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
    added_tokens = sorted(
        (token["content"] for token in config["added_tokens"]), key=len, reverse=True
    )
    special_token_pattern = re.compile("|".join(map(re.escape, added_tokens)) or "(?!)")

    def count_tokens(words: list[str]) -> pa.Array:
        counts = np.zeros(len(words), np.int64)
        word_indices = []
        pre_tokens = []
        for word_idx, word in enumerate(words):
            parts = special_token_pattern.split(word)
            counts[word_idx] = len(parts) - 1
            word_pre_tokens = [
                pre_token
                for part in parts
                for pre_token, _ in pre_tokenize(normalize(part))
            ]
            pre_tokens += word_pre_tokens
            word_indices += [word_idx] * len(word_pre_tokens)
        np.add.at(counts, word_indices, merge_table.count(pre_tokens))
        return pa.array(counts)

    return WordCache(count_tokens, pa.int64())
