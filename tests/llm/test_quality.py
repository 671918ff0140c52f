"""Tests for the byte-level quality model: gradients, text coverage and held-out accuracy."""

import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from dexloom.llm import byte_network, quality, queries
from dexloom.llm.batches import flatten_bytes, ragged_index
from dexloom.llm.byte_network import CHUNK_BYTES, FILTER_BYTES, ByteNetwork
from dexloom.llm.corpus import read_documents, read_labels
from dexloom.llm.training import sample_labelled_docs
from tests.compare import to_records
from tests.llm import corpora


def random_network() -> ByteNetwork:
    rng = np.random.default_rng(1)
    return ByteNetwork(
        *(rng.normal(0, 0.2, array.shape) for array in ByteNetwork.untrained(rng))
    )


def test_classifies_held_out_documents_accurately(spark, large_sample_dir):
    rows = to_records(queries.quality_scores(spark, large_sample_dir))
    assert len(rows) == len(corpora.read_rows(large_sample_dir))
    for row in rows:
        assert row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 4 == 2)
        assert row["predicted"] == (row["score"] >= 0.7)
    labels = {
        row["doc_id"]: row["quality"]
        for row in corpora.read_rows(large_sample_dir, "labels")
    }
    for label in (0, 1):
        held_out = [
            row
            for row in rows
            if row["held_out"] and labels.get(row["doc_id"]) == label
        ]
        assert np.mean([row["predicted"] == label for row in held_out]) > 0.95


def test_held_out_labels_do_not_affect_scores(spark, sample_dir, tmp_path):
    labels = corpora.read_rows(sample_dir, "labels")
    for row in labels:
        row["quality"] ^= zlib.crc32(str(row["doc_id"]).encode()) % 4 == 2
    flipped_dir = corpora.write_corpus(
        tmp_path, corpora.read_rows(sample_dir)[::-1], labels
    )
    flipped_scores, baseline_scores = (
        {
            row["doc_id"]: row["score"]
            for row in to_records(queries.quality_scores(spark, data_dir))
        }
        for data_dir in (flipped_dir, sample_dir)
    )
    assert flipped_scores == pytest.approx(baseline_scores, abs=1e-6)


def test_scores_all_edge_case_rows(spark, odd_corpus):
    docs = corpora.with_clashing_columns(read_documents(spark, odd_corpus))
    network = quality.fit_quality(docs, read_labels(spark, odd_corpus), steps=5)
    rows = to_records(quality.with_quality(docs, network))
    assert len(rows) == len(corpora.make_edge_case_rows())
    assert all(0 <= row["score"] <= 1 and row["quality"] == "mine" for row in rows)
    assert len({round(row["score"], 6) for row in rows if not row["text"]}) == 1


def test_scores_default_to_one_half_without_labels(spark, odd_corpus, empty_corpus):
    assert not to_records(queries.quality_scores(spark, empty_corpus))
    docs = read_documents(spark, odd_corpus)
    network = quality.fit_quality(docs, read_labels(spark, empty_corpus))
    assert {
        row["score"] for row in to_records(quality.with_quality(docs, network))
    } == {0.5}


def test_training_sample_respects_max_rows(spark, sample_dir):
    docs = read_documents(spark, sample_dir)
    labels = read_labels(spark, sample_dir)
    assert (
        sample_labelled_docs(docs, labels, [col("quality")], max_rows=17).count() == 17
    )


def test_end_of_long_text_affects_score(spark):
    prefix = corpora.random_text(1, 20_000)
    docs = corpora.make_documents_df(
        spark, corpora.make_document_rows([prefix + " an end", prefix + " ######"])
    )
    first, second = to_records(quality.with_quality(docs, random_network()))
    assert first["score"] != second["score"]


@pytest.mark.parametrize("size", [0, 1, 63, 64, 65, 124, 125, 250])
def test_chunks_cover_all_windows_without_crossing_text_boundaries(size):
    text = bytes(range(size))
    data, offsets = flatten_bytes(pa.array([b"\xfe" * 70, text, b"\xfe" * 70]))
    doc_indices, chunk_indices = ragged_index(
        byte_network.chunk_counts(np.diff(offsets))
    )
    chunks = [
        row.tobytes()
        for row in byte_network.read_chunks(data, offsets, doc_indices, chunk_indices)[
            doc_indices == 1
        ]
    ]
    assert chunks and not any(b"\xfe" in chunk for chunk in chunks)
    assert all(
        any(text[i : i + FILTER_BYTES] in chunk for chunk in chunks)
        for i in range(size)
    )


def test_gradients_agree_with_finite_differences():
    rng = np.random.default_rng(2)
    network = random_network()
    chunks = rng.integers(256, size=(4, 3, CHUNK_BYTES), dtype=np.uint8)
    labels = np.array([0, 1, 1, 0])

    def loss(model: ByteNetwork) -> float:
        logits = (
            model.logits(chunks.reshape(-1, CHUNK_BYTES)).reshape(4, 3).mean(axis=1)
        )
        return np.mean(np.logaddexp(0, logits) - labels * logits)

    for name, gradient in network.gradients(chunks, labels)._asdict().items():
        step = rng.normal(0, 1e-7, gradient.shape)
        plus, minus = (
            network._replace(**{name: getattr(network, name) + delta})
            for delta in (step, -step)
        )
        assert (loss(plus) - loss(minus)) / 2 == pytest.approx(
            np.sum(gradient * step), rel=1e-4
        )
