"""End-to-end tests for the corpus pipeline, validating each stage's output against its input."""

from collections import Counter

import numpy as np

import corpus_pipeline
from dexloom.llm.corpus import read_documents
from dexloom.sources.scratch import materialize
from tests.compare import assert_same_rows, to_records
from tests.llm import corpora
from tests.llm.brute_force import (
    find_close_pairs,
    connected_components,
    count_gapless_sequences,
    expected_pieces,
    reference_simhash,
)


def collect_stage_results(spark, docs, data_dir: str) -> list[list[dict]]:
    results, input_dtypes = [], docs.dtypes
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize(stage(spark, docs, data_dir))
        results.append(to_records(docs))
    return results


def assert_stages_consistent(
    non_toxic, exact_deduped, near_deduped, mixed, packed
) -> None:
    texts = {row["text"] or "" for row in non_toxic}
    assert sorted(row["text"] or "" for row in exact_deduped) == sorted(texts)
    fingerprints = {reference_simhash(row["text"]) for row in exact_deduped}
    components = connected_components(fingerprints, find_close_pairs(fingerprints, 4))
    docs_per_component = Counter(
        components[reference_simhash(row["text"])] for row in near_deduped
    )
    assert docs_per_component == dict.fromkeys(components.values(), 1)

    copies = Counter(row["text"] for row in mixed)
    assert (
        copies.keys() <= {row["text"] for row in near_deduped}
        and 1 < max(copies.values()) <= 3
    )
    assert count_gapless_sequences(packed, 2048)
    expected = expected_pieces(mixed, 2048)
    assert_same_rows(
        [{name: row[name] for name in expected[0]} for row in packed], expected
    )


def test_pipeline_on_sample_data(spark, sample_dir):
    results = collect_stage_results(
        spark, read_documents(spark, sample_dir), sample_dir
    )
    assert_stages_consistent(*results)
    retained_ids = {row["doc_id"] for row in results[0]}
    labels = corpora.read_rows(sample_dir, "labels")
    clean_retained, toxic_retained = (
        [row["doc_id"] in retained_ids for row in labels if row["toxic"] == label]
        for label in (0, 1)
    )
    assert np.mean(clean_retained) > 0.99 and np.mean(toxic_retained) < 0.1


def test_pipeline_handles_edge_cases_and_column_name_collisions(spark, odd_corpus):
    docs = corpora.with_clashing_columns(read_documents(spark, odd_corpus))
    assert_stages_consistent(*collect_stage_results(spark, docs, odd_corpus))


def test_empty_corpus_produces_no_pieces(spark, empty_corpus):
    assert not to_records(corpus_pipeline.run(spark, empty_corpus))
