"""Tests for SimHash deduplication against reference fingerprints and an all-pairs comparison."""

import random

import numpy as np
import pytest

from dexloom.llm import batches, near_dedup, queries, trie_join
from tests.compare import assert_same_rows, to_records
from tests.llm import corpora
from tests.llm.brute_force import (
    find_close_pairs,
    connected_components,
    reference_simhash,
)


def make_clustered_fingerprints(
    seed: int, centres: int, each: int, flips: int
) -> list[int]:
    rng = random.Random(seed)
    fingerprints = {0, 2**64 - 1, 2**63}
    for centre in (rng.getrandbits(64) for _ in range(centres)):
        for _ in range(each):
            fingerprints.add(
                centre
                ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, flips)))
            )
    return sorted(fingerprints)


def test_near_duplicate_groups_match_brute_force(spark, corpus_dir):
    doc_fingerprints = [
        (row["doc_id"], reference_simhash(row["text"]))
        for row in corpora.read_rows(corpus_dir)
    ]
    unique_fingerprints = {fingerprint for _, fingerprint in doc_fingerprints}
    components = connected_components(
        unique_fingerprints, find_close_pairs(unique_fingerprints, 4)
    )
    min_doc_ids = {}
    for doc_id, fingerprint in sorted(
        pair for pair in doc_fingerprints if pair[0] is not None
    ):
        min_doc_ids.setdefault(components[fingerprint], doc_id)
    expected = [
        {
            "doc_id": doc_id,
            "fingerprint": f"{simhash:016x}",
            "component_id": min_doc_ids.get(components[simhash]),
        }
        for doc_id, simhash in doc_fingerprints
    ]
    assert_same_rows(queries.near_duplicates(spark, corpus_dir).drop("kept"), expected)


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    docs = corpora.with_clashing_columns(
        corpora.make_documents_df(spark, corpora.make_edge_case_rows())
    )
    deduped_df = near_dedup.drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    ids = sorted((row["doc_id"] for row in to_records(deduped_df)), key=str)
    assert ids == [-(2**62), 0, 3, 4, 5, 8, 8, 2**63 - 1, None]


def test_shingles_span_chunk_boundaries(monkeypatch):
    monkeypatch.setattr(batches, "SLAB_BYTES", 3)
    for text in (
        "",
        "A  b",
        "a b      c",
        corpora.random_text(1, 4),
        corpora.random_text(2, 101),
    ):
        assert near_dedup.simhash(text.encode(), 4) % 2**64 == reference_simhash(text)


@pytest.mark.parametrize("budget", [0, 1, 4, 7])
def test_trie_join_components_match_brute_force(monkeypatch, budget):
    monkeypatch.setattr(trie_join, "PAIRS_PER_STEP", 200)
    leaves = make_clustered_fingerprints(budget, centres=8, each=40, flips=5)
    root = np.zeros(1, np.int64)
    labels = trie_join.CompressedTries(np.array(leaves, np.uint64), root).join(
        root, root, budget
    )
    actual = connected_components(
        leaves, ((leaf, leaves[label]) for leaf, label in zip(leaves, labels))
    )
    assert actual == connected_components(leaves, find_close_pairs(leaves, budget))


@pytest.mark.parametrize(("count", "max_cell_rows"), [(10**10, 4096), (300, 25)])
def test_extra_tries_and_cell_splitting_preserve_connectivity(
    spark, count, max_cell_rows
):
    unsigned = make_clustered_fingerprints(5, centres=2, each=150, flips=5)
    signed = np.array(unsigned, np.uint64).view(np.int64).tolist()
    fingerprints = spark.createDataFrame(zip(signed), "fingerprint bigint").coalesce(2)
    rows = to_records(
        trie_join.build_spanning_edges(fingerprints, count, 4, max_cell_rows)
    )
    edges = {(row["a"] % 2**64, row["b"] % 2**64) for row in rows}
    assert connected_components(unsigned, edges) == connected_components(
        unsigned, find_close_pairs(unsigned, 4)
    )
