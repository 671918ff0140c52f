"""Tests that packing places each token once, without gaps, in a near-minimal set of sequences."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from dexloom.llm import packing, queries
from dexloom.llm.linear_grouping import plan_bins
from dexloom.llm.tokenizing import resolve_tokenizer_path
from tests.compare import assert_same_rows, to_records
from tests.llm.brute_force import count_gapless_sequences, expected_pieces
from tests.llm.corpora import (
    make_documents_df,
    read_rows,
    make_document_rows,
    random_text,
    with_clashing_columns,
)


def count_bins(histogram: dict, capacity: int, groups: int, small_share: float) -> int:
    runs = plan_bins(histogram, capacity, groups, small_share)
    packed_counts = Counter()
    for run in runs:
        assert run.count > 0
        assert (
            0
            <= run.room
            == capacity - sum(length * repeats for length, repeats in run.items)
        )
        for length, repeats in run.items:
            packed_counts[length] += run.count * repeats
    assert packed_counts == histogram
    return sum(run.count for run in runs)


def test_packs_all_pieces_with_sequence_count_near_lower_bound(spark, corpus_dir):
    packed_pieces = to_records(queries.packed_pieces(spark, corpus_dir))
    lower_bound = sum(piece["length"] for piece in packed_pieces) / 2048
    assert count_gapless_sequences(packed_pieces, 2048) <= lower_bound * 1.005 + 1
    pieces = [
        {k: v for k, v in row.items() if k not in ("sequence_id", "offset")}
        for row in packed_pieces
    ]
    assert_same_rows(pieces, expected_pieces(read_rows(corpus_dir), 2048))


def test_packed_sequences_round_trip_to_original_texts(spark):
    texts = [
        "",
        "a " * 15 + "a",
        "a " * 14 + "a",
        *(random_text(n, n) for n in range(1, 30)),
    ]
    path = resolve_tokenizer_path(queries.PACKING_TOKENIZER)
    pieces = packing.tokenize_into_pieces(
        make_documents_df(spark, make_document_rows(texts)),
        path,
        capacity=16,
        end_id=50256,
    )
    packed_df = packing.pack(with_clashing_columns(pieces), capacity=16)
    sequences = {
        row["sequence_id"]: row
        for row in to_records(packing.assemble_sequences(packed_df))
    }
    tokens_by_doc = defaultdict(list)
    for piece in sorted(to_records(packed_df), key=lambda piece: piece["piece"]):
        sequence_tokens = np.frombuffer(sequences[piece["sequence_id"]]["ids"], "<u4")
        tokens_by_doc[piece["doc_id"]] += sequence_tokens[piece["offset"] :][
            : piece["length"]
        ].tolist()
        assert piece["rank"] == piece["a.b"] == "mine"
    assert all(tokens[-1] == 50256 for tokens in tokens_by_doc.values())
    assert (
        Tokenizer.from_file(path).decode_batch(
            [tokens_by_doc[n] for n in range(len(texts))]
        )
        == texts
    )


@pytest.mark.parametrize("length", ["NULL", "0", "17"])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="no length from 1 to 16"):
        packing.pack(
            spark.sql(f"SELECT 1 doc_id, 0 piece, int({length}) length"), capacity=16
        )


def test_bin_configurations_outperform_best_fit_on_its_worst_case():
    histogram = {510: 600, 270: 600, 260: 600, 230: 1200}
    assert count_bins(histogram, 1000, groups=10, small_share=1) == 1100
    assert count_bins(histogram, 1000, groups=10, small_share=0.2) == 900


def test_plan_for_billions_of_pieces_is_compact_and_near_optimal():
    rng = random.Random(1)
    histogram = {
        size: int(1e9 * rng.random() * 0.998**size) + 1 for size in range(1, 2049)
    }
    lower_bound = sum(size * count for size, count in histogram.items()) / 2048
    assert count_bins(histogram, 2048, 400, 1 / 3) <= lower_bound * 1.002
    assert len(plan_bins(histogram, 2048, 400, 1 / 3)) < 5 * 2048


@settings(deadline=None, database=None)
@given(
    st.data(),
    st.sampled_from([1, 7, 100, 5003]),
    st.integers(1, 12),
    st.floats(0.05, 0.6),
)
def test_any_histogram_is_packed_exactly(data, capacity, groups, small_share):
    histogram = data.draw(
        st.dictionaries(st.integers(1, capacity), st.integers(1, 10**10))
    )
    count_bins(histogram, capacity, groups, small_share)
