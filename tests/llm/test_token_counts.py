"""Tests for token counts, using the `tokenizers` library as the reference."""

import json
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from dexloom.llm import queries, tokenizing
from dexloom.llm.token_counts import MergeTable, with_token_counts
from dexloom.llm.tokenizing import WordCache, split_words, resolve_tokenizer_path
from tests.compare import assert_same_rows, to_records
from tests.llm.corpora import (
    make_documents_df,
    read_rows,
    make_document_rows,
    with_clashing_columns,
)

EDGE_CASE_FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0\u2003\u2028\u3000'sa1.é\u0301Σİ日😀",
    "<|endoftext|>",
    "ll",
]


@pytest.fixture(
    scope="module", params=[queries.COUNTING_TOKENIZER, queries.PACKING_TOKENIZER]
)
def path(request) -> str:
    return resolve_tokenizer_path(request.param)


@pytest.fixture(scope="module")
def library(path) -> Tokenizer:
    return Tokenizer.from_file(path)


def test_token_counts_match_reference_tokenizer(spark, corpus_dir):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(queries.COUNTING_TOKENIZER))
    expected = []
    for row in read_rows(corpus_dir):
        text = row["text"] or ""
        count = len(tokenizer.encode(text, add_special_tokens=False))
        sizes = {
            "n_bytes": len(text.encode()),
            "n_tokens": count,
            "over_limit": count > 2048,
        }
        expected.append({"doc_id": row["doc_id"], **sizes})
    assert_same_rows(queries.token_counts(spark, corpus_dir), expected)


def test_handles_overlapping_pairs_long_words_and_special_strings(spark, path, library):
    texts = ["a" * size for size in (1, 2, 3, 5, 8, 20_001)] + [
        "abab" * 999,
        "!" * 77,
        "1" * 30,
    ]
    texts += [
        a + b + c
        for a in EDGE_CASE_FRAGMENTS
        for b in EDGE_CASE_FRAGMENTS
        for c in ("", "x", " y")
    ]
    docs = with_clashing_columns(
        make_documents_df(spark, make_document_rows(texts))
    ).withColumnRenamed("key", "n_tokens")
    for row in to_records(with_token_counts(docs, path)):
        assert row["n_tokens"] == len(
            library.encode(row["text"], add_special_tokens=False)
        )
        assert row["a.b"] == "mine"


@settings(deadline=None, max_examples=300, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=12).map("".join),
        min_size=1,
    )
)
def test_split_words_preserves_tokenization(library, texts):
    words, offsets = split_words(pa.array(texts))
    for text, start, end in zip(texts, offsets, offsets[1:]):
        text_words = [word.decode() for word in words[start:end].to_pylist()]
        assert "".join(text_words) == text
        assert [
            n for word in text_words for n in library.encode(word).ids
        ] == library.encode(text).ids


def test_full_word_cache_recomputes_uncached_words(monkeypatch):
    monkeypatch.setattr(tokenizing, "REMEMBERED_WORDS", 2)
    cache_misses = []

    def compute_lengths(words):
        cache_misses.extend(words)
        return pa.array(map(len, words), pa.int64())

    cache = WordCache(compute_lengths, pa.int64())
    words = pa.array(["a", "bb", "a", "ccc"], pa.large_binary())
    assert cache(words).to_pylist() == cache(words).to_pylist() == [1, 2, 1, 3]
    assert cache_misses == ["a", "bb", "ccc", "ccc"]


def test_merge_table_rejects_unsupported_model(path):
    model = json.loads(Path(path).read_text(encoding="utf-8"))["model"]
    with pytest.raises(ValueError, match="byte-level BPE"):
        MergeTable(model | {"byte_fallback": True})
