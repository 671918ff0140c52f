"""Multi-label toxicity classification with a classifier chain (Read et al., 2011).

Each category has a logistic regression model whose features are the text's terms and the predicted
probabilities of the preceding categories. Training uses out-of-fold predictions for those
probabilities, so each model weights its predecessors by how well they perform on unseen texts.

A term is a word or a word prefix. Its feature value is its count normalized by the square root of
the text length, and its coefficient is non-negative. Long texts are split into passages and take
the maximum passage score, so benign text neither dilutes abuse nor adds up to a false positive.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    desc,
    element_at,
    lit,
    make_valid_utf8,
    map_from_arrays,
    xxhash64,
)

from dexloom.llm.batches import map_batch_slices, ragged_index, make_text_udf
from dexloom.llm.corpus import unwrap_rows, text_or_empty, wrap_rows
from dexloom.llm.training import (
    Adam,
    deterministic_limit,
    sample_labelled_docs,
    sigmoid,
)
from dexloom.sources.scratch import materialize

STEM_LENGTHS = (4, 5, 7)
# A candidate term needs this many positive texts, and this share of its weight in one category.
MIN_TEXTS, MIN_SHARE = 3, 0.6
PASSAGE_WORDS = 600
# An occurrence has weight 1 in texts up to this length, and is down-weighted in longer ones.
SHORT_TEXT_WORDS = 150
STEPS, LEARNING_RATE = 150, 0.3
SPARSITY_PENALTY, SIZE_PENALTY = 0.3, 0.01


class TermMatrix(NamedTuple):
    """Sparse document-term matrix over `size` texts, in COO format and sorted by text index."""

    size: int
    text: np.ndarray
    term: np.ndarray
    weight: np.ndarray


class CategoryModel(NamedTuple):
    """One category's linear model: weights for terms and for earlier probabilities, and a bias."""

    terms: np.ndarray
    earlier: np.ndarray
    bias: np.ndarray

    def probability(self, matrix: TermMatrix, prev_probs: np.ndarray) -> np.ndarray:
        """Predict this category's probability for each text."""
        term_logits = np.bincount(
            matrix.text, self.terms[matrix.term] * matrix.weight, matrix.size
        )
        return sigmoid(term_logits + prev_probs @ self.earlier + self.bias)


@dataclass(frozen=True)
class ClassifierChain:
    """Per-category models in chain order. Whole words in `vocabulary` have a trailing space."""

    categories: tuple[str, ...]
    vocabulary: pa.Array
    links: tuple[CategoryModel, ...]

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Predict probabilities, with one row per text and one column per category."""
        words = _words(texts)
        offsets = words.offsets.to_numpy()
        counts = np.diff(offsets) // PASSAGE_WORDS + 1
        text_idx, passage_idx = ragged_index(counts)
        starts = (
            offsets[text_idx]
            + np.diff(offsets)[text_idx] * passage_idx // counts[text_idx]
        )
        passages = pa.ListArray.from_arrays(
            np.append(starts, offsets[-1]), words.values
        )

        matrix = _build_term_matrix(passages, self.vocabulary)[1]
        probs = np.empty((len(passages), 0))
        for model in self.links:
            probs = np.column_stack([probs, model.probability(matrix, probs)])
        return np.maximum.reduceat(probs, np.flatnonzero(passage_idx == 0))


def fit_chain(
    docs: DataFrame,
    labels: DataFrame,
    categories: Mapping[str, Column],
    max_rows: int = 20_000,
    max_terms: int = 8192,
    num_folds: int = 4,
) -> ClassifierChain:
    """Fit a chain over `categories` in order. Each is an expression on `labels`, keyed by `doc_id`.

    Trains on the full text of at most `max_rows` documents (see `training.sample_labelled_docs`),
    after deduplication. The `max_terms` most discriminative terms are selected in Spark, and only
    these are collected. A category without positive examples gets a probability near 0.
    """
    sampled_docs = sample_labelled_docs(
        docs, labels, list(categories.values()), max_rows
    )
    sample = materialize(
        sampled_docs.select(make_valid_utf8("text").alias("text"), "labels").distinct()
    )
    vocabulary = _select_discriminative_terms(sample, len(categories), max_terms)

    def encode(batch: pa.RecordBatch) -> list:
        matrix = _build_term_matrix(_words(batch["text"]), vocabulary)[1]
        offsets = np.searchsorted(matrix.text, np.arange(matrix.size + 1))
        list_arrays = (
            pa.ListArray.from_arrays(offsets, values)
            for values in (matrix.term, matrix.weight)
        )
        return [batch["draw"], batch["labels"], *list_arrays]

    schema = (
        "draw bigint, labels array<int>, terms array<bigint>, weights array<double>"
    )
    examples = map_batch_slices(
        sample.withColumn("draw", xxhash64("text")), encode, schema
    )
    table = deterministic_limit(examples, max_rows).toArrow()
    targets, terms, weights = (
        pc.list_flatten(column).to_numpy() for column in table.columns[1:]
    )
    matrix = TermMatrix(
        len(table), pc.list_parent_indices(table["terms"]).to_numpy(), terms, weights
    )
    fold_ids = table["draw"].to_numpy() % num_folds
    models = fit_category_models(
        matrix, len(vocabulary), targets.reshape(-1, len(categories)), fold_ids
    )
    return ClassifierChain(tuple(categories), vocabulary, models)


def fit_category_models(
    matrix: TermMatrix, num_terms: int, targets: np.ndarray, fold_ids: np.ndarray
) -> tuple[CategoryModel, ...]:
    """Fit one model per column of `targets`, using earlier models' out-of-fold predictions."""
    models = []
    prev_probs = np.empty((matrix.size, 0))
    for target in targets.T:
        models.append(
            _fit_logistic_regression(
                matrix, num_terms, prev_probs, target, np.ones(matrix.size, bool)
            )
        )
        if len(models) < targets.shape[1]:
            oof_probs = np.zeros(matrix.size)
            for holdout_mask in fold_ids == np.unique(fold_ids)[:, None]:
                fold_model = _fit_logistic_regression(
                    matrix, num_terms, prev_probs, target, ~holdout_mask
                )
                oof_probs[holdout_mask] = fold_model.probability(matrix, prev_probs)[
                    holdout_mask
                ]
            prev_probs = np.column_stack([prev_probs, oof_probs])
    return tuple(models)


def with_toxicity(
    docs: DataFrame, chain: ClassifierChain, threshold: float = 0.5
) -> DataFrame:
    """Add a `categories` map of probabilities, the last category's as `score`, and `rejected`.

    Null or empty texts have no terms, so they get the lowest possible probabilities.
    """

    def predict(texts: pa.Array) -> pa.Array:
        probs = chain.probabilities(texts)
        return pa.ListArray.from_arrays(
            np.arange(0, probs.size + 1, probs.shape[1]), probs.ravel()
        )

    predict_udf = make_text_udf(docs.sparkSession, predict, "array<double>")
    score = element_at("found", -1)
    scored = wrap_rows(
        docs, found=predict_udf(make_valid_utf8(text_or_empty()))
    ).withColumns(
        {
            "score": score,
            "rejected": score >= threshold,
            "categories": map_from_arrays(lit(list(chain.categories)), "found"),
        }
    )
    return unwrap_rows(scored, "score", "rejected", "categories")


def drop_toxic(
    docs: DataFrame, chain: ClassifierChain, threshold: float = 0.5
) -> DataFrame:
    """Filter out the rows that `with_toxicity` rejects, preserving the input schema."""
    scored = with_toxicity(wrap_rows(docs, text=col("text")), chain, threshold)
    return unwrap_rows(scored.filter(~col("rejected")))


def _words(texts: pa.Array) -> pa.ListArray:
    normalized = pc.utf8_lower(
        pc.replace_substring_regex(texts, r"[^\pL\pM\pN ]+", " ")
    )
    return pc.ascii_split_whitespace(normalized.cast(pa.string()))


def _build_term_matrix(
    words: pa.ListArray, vocabulary: pa.Array | None = None
) -> tuple[pa.Array, TermMatrix]:
    """Return the vocabulary (by default, all terms in the texts) and the document-term matrix."""
    encoded = words.flatten().dictionary_encode()
    whole_words = pc.binary_join_element_wise(encoded.dictionary, " ", "")
    forms = [
        whole_words,
        *(pc.utf8_slice_codeunits(whole_words, 0, length) for length in STEM_LENGTHS),
    ]
    terms = pa.concat_arrays(forms)
    if vocabulary is None:
        vocabulary = terms.filter(pc.not_equal(terms, " ")).unique()
    term_lookup = (
        pc.index_in(terms, vocabulary).fill_null(-1).to_numpy().reshape(len(forms), -1)
    )

    codes = encoded.indices.to_numpy()
    in_vocab_idx = np.flatnonzero((term_lookup >= 0).any(axis=0)[codes])
    term_ids = term_lookup[:, codes[in_vocab_idx]]
    text_ids = pc.list_parent_indices(words).to_numpy()[in_vocab_idx]
    pairs, counts = np.unique(
        (text_ids << 32 | term_ids)[term_ids >= 0], return_counts=True
    )
    rows, cols = np.divmod(pairs, 1 << 32)
    length_norm = np.sqrt(
        np.maximum(words.value_lengths().to_numpy() / SHORT_TEXT_WORDS, 1)
    )
    return vocabulary, TermMatrix(len(words), rows, cols, counts / length_norm[rows])


def _select_discriminative_terms(
    sample: DataFrame, num_categories: int, max_terms: int
) -> pa.Array:
    """Select the terms whose weight is most concentrated in a single category."""

    def aggregate_term_stats(batch: pa.RecordBatch) -> list:
        terms, matrix = _build_term_matrix(_words(batch["text"]))
        label_masks = (
            batch["labels"].flatten().to_numpy().reshape(-1, num_categories).T > 0
        )
        category_weights = (matrix.weight * mask[matrix.text] for mask in label_masks)
        stats = [label_masks.any(axis=0)[matrix.text], matrix.weight, *category_weights]
        return [terms, *(np.bincount(matrix.term, stat, len(terms)) for stat in stats)]

    weight_cols = [f"marked_{i}" for i in range(num_categories)]
    schema = ", ".join(
        [
            "term string",
            *(f"{name} double" for name in ("texts", "total", *weight_cols)),
        ]
    )
    # Round so that floating-point summation order cannot break ties between co-occurring terms.
    surplus = F.round(
        array_max(array(*map(F.sum, weight_cols))) - MIN_SHARE * F.sum("total"), 6
    )
    ranked_terms = (
        map_batch_slices(sample, aggregate_term_stats, schema)
        .groupBy("term")
        .agg(surplus.alias("surplus"), F.sum("texts").alias("texts"))
        .filter(f"texts >= {MIN_TEXTS} AND surplus > 0")
        .orderBy(desc("surplus"), "term")
    )
    return pa.array(
        [row.term for row in ranked_terms.limit(max_terms).collect()], pa.string()
    )


def _fit_logistic_regression(
    matrix: TermMatrix,
    num_terms: int,
    prev_probs: np.ndarray,
    target: np.ndarray,
    train_mask: np.ndarray,
) -> CategoryModel:
    """Fit a logistic regression with sparse, non-negative weights on the rows in `train_mask`."""
    num_positives = target[train_mask].sum()
    prior_odds = (num_positives + 0.1) / (train_mask.sum() - num_positives + 10)
    model = CategoryModel(
        np.zeros(num_terms), np.zeros(prev_probs.shape[1]), np.log([prior_odds])
    )
    optimizer = Adam(model, LEARNING_RATE, STEPS)
    for _ in range(STEPS if num_positives else 0):
        error = (model.probability(matrix, prev_probs) - target) * train_mask
        term_grad = (
            np.bincount(matrix.term, error[matrix.text] * matrix.weight, num_terms)
            + SPARSITY_PENALTY
        )
        chain_grad = error @ prev_probs + SIZE_PENALTY * model.earlier
        optimizer.step(
            [term_grad + SIZE_PENALTY * model.terms, chain_grad, error.sum()]
        )
        for weights in (model.terms, model.earlier):
            np.maximum(weights, 0, out=weights)
    return model
