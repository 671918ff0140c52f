"""Tests for the classifier chain: held-out accuracy, chained features, long texts and edge cases."""

import numpy as np
import pytest
from pyspark.sql.functions import col

from dexloom.llm import queries, toxicity
from dexloom.llm.corpus import read_documents
from tests.compare import to_records
from tests.llm import corpora

# Synthetic words, each representing the vocabulary of one toxicity category.
INSULT, THREAT = "grobnik", "zarquath"


@pytest.fixture(scope="module")
def chain(spark) -> toxicity.ClassifierChain:
    suffixes = ["", "", "", f" {INSULT} {INSULT}", f" {THREAT} {THREAT}"]
    texts = [corpora.random_text(i, 60) + suffixes[i % 5] for i in range(300)]
    docs = corpora.make_documents_df(spark, corpora.make_document_rows(texts))
    bucket = col("doc_id") % 5
    categories = {
        "insult": bucket == 3,
        "threat": bucket == 4,
        "never": bucket > 4,
        "toxic": bucket >= 3,
    }
    return toxicity.fit_chain(corpora.with_clashing_columns(docs), docs, categories)


def classify_texts(spark, chain, texts) -> list[dict]:
    rows = to_records(
        toxicity.with_toxicity(
            corpora.make_documents_df(spark, corpora.make_document_rows(texts)), chain
        )
    )
    return sorted(rows, key=lambda row: row["doc_id"])


def test_classifies_held_out_documents_accurately(spark, large_sample_dir, tmp_path):
    labels = corpora.read_rows(large_sample_dir, "labels")
    train_labels = [row for row in labels if row["doc_id"] % 7]
    data_dir = corpora.write_corpus(
        tmp_path, corpora.read_rows(large_sample_dir), train_labels
    )
    rejected = {
        row["doc_id"]: row["rejected"]
        for row in to_records(queries.toxicity_scores(spark, data_dir))
    }
    held_out = [row for row in labels if not row["doc_id"] % 7]
    clean, toxic = (
        [rejected[r["doc_id"]] for r in held_out if r["toxic"] == n] for n in (0, 1)
    )
    assert np.mean(clean) < 0.01
    assert np.mean(toxic) > 0.9


def test_distinguishes_categories(spark, chain):
    texts = ["plain words", f"you {INSULT.upper()}, {INSULT}s!", f"“{THREAT}” {THREAT}"]
    predicted = [
        {name for name, probability in row["categories"] if probability > 0.5}
        for row in classify_texts(spark, chain, texts)
    ]
    assert predicted == [set(), {"insult", "toxic"}, {"threat", "toxic"}]


def test_final_model_uses_upstream_predictions(chain):
    insult_weight, threat_weight, never_weight = chain.links[-1].earlier
    assert min(insult_weight, threat_weight) > 1 > never_weight


def test_detects_toxicity_at_end_of_long_text(spark, chain):
    long_text = corpora.random_text(999, 50_000)
    clean, abusive = classify_texts(
        spark, chain, [long_text, long_text + f" {INSULT}" * 4]
    )
    assert abusive["rejected"] and not clean["rejected"]


def test_out_of_fold_training_gives_overfit_category_low_weight():
    # Each text has a unique term that predicts its label but does not generalize to other texts.
    num_docs = 200
    features = toxicity.TermMatrix(
        num_docs, np.arange(num_docs), np.arange(num_docs), np.full(num_docs, 5.0)
    )
    labels = np.random.default_rng(1).integers(2, size=num_docs)
    first_model, second_model = toxicity.fit_category_models(
        features, num_docs, np.column_stack([labels, labels]), np.arange(num_docs) % 4
    )
    assert (
        (first_model.probability(features, np.empty((num_docs, 0))) > 0.5) == labels
    ).all()
    assert second_model.earlier[0] < 1


def test_drop_toxic_preserves_edge_case_rows_and_columns(spark, chain, odd_corpus):
    docs = corpora.with_clashing_columns(read_documents(spark, odd_corpus))
    filtered_df = toxicity.drop_toxic(docs, chain)
    assert filtered_df.columns == docs.columns
    assert [row["rejected"] for row in to_records(filtered_df)] == ["mine"] * len(
        corpora.make_edge_case_rows()
    )


def test_scores_all_rows_regardless_of_labels(spark, corpus_dir):
    rows = to_records(queries.toxicity_scores(spark, corpus_dir))
    assert len(rows) == len(corpora.read_rows(corpus_dir))
    assert all(
        0 <= row["score"] <= 1 and row["rejected"] == (row["score"] >= 0.5)
        for row in rows
    )
