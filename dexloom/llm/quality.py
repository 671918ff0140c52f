"""Score text quality with a byte-level convolutional network.

The network is trained on a bounded sample of labelled documents. At inference time it processes
every byte of every document. The text is its only input.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from dexloom.llm.batches import (
    flatten_bytes,
    map_batch_slices,
    ragged_index,
    make_text_udf,
)
from dexloom.llm.byte_network import CHUNK_BYTES, ByteNetwork, chunk_counts, read_chunks
from dexloom.llm.corpus import text_or_empty
from dexloom.llm.training import (
    Adam,
    deterministic_limit,
    sample_labelled_docs,
    sigmoid,
)

TEXTS_PER_CLASS_AND_STEP = 20
CHUNKS_PER_TEXT_AND_STEP = 4
LEARNING_RATE = 0.02


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_rows: int = 8000,
    chunks_per_row: int = 24,
    steps: int = 1000,
    seed: int = 0,
) -> ByteNetwork:
    """Train a network to predict the probability of label 1, given `labels` (doc_id, `label_col`).

    Training uses at most `max_rows` documents (see `training.sample_labelled_docs`) and
    `chunks_per_row` evenly spaced chunks from each. If either class is missing, every text gets
    the same score: the smoothed positive rate, or 0.5 if there are no labels.
    """

    def sample_chunks(batch: pa.RecordBatch) -> list:
        data, offsets = flatten_bytes(batch["text"])
        doc_idx, sample_idx = ragged_index(np.full(len(batch), chunks_per_row))
        chunk_idx = (
            (2 * sample_idx + 1)
            * chunk_counts(np.diff(offsets))[doc_idx]
            // (2 * chunks_per_row)
        )
        chunks = read_chunks(data, offsets, doc_idx, chunk_idx).reshape(len(batch), -1)
        return [
            batch["draw"],
            batch["labels"].flatten(),
            [row.tobytes() for row in chunks],
        ]

    sample = sample_labelled_docs(docs, labels, [labels[label_col]], max_rows)
    examples = map_batch_slices(
        sample, sample_chunks, "draw bigint, label int, chunks binary"
    )
    table = deterministic_limit(examples, max_rows).toArrow()
    chunk_data, _ = flatten_bytes(table["chunks"].combine_chunks())
    chunks = chunk_data.reshape(-1, chunks_per_row, CHUNK_BYTES)
    return _train_network(
        chunks, table["label"].to_numpy(), steps, np.random.default_rng(seed)
    )


def with_quality(docs: DataFrame, network: ByteNetwork) -> DataFrame:
    """Add a quality `score` between 0 and 1, computed over the full text.

    A null or empty text is scored as one chunk of padding. The network uses single precision, so
    scores for identical texts agree to about six digits.
    """

    def score_texts(texts: pa.Array) -> pa.Array:
        data, offsets = flatten_bytes(texts)
        counts = chunk_counts(np.diff(offsets))
        doc_idx, chunk_idx = ragged_index(counts)
        logits = network.logits(read_chunks(data, offsets, doc_idx, chunk_idx))
        return pa.array(sigmoid(np.bincount(doc_idx, logits) / counts))

    return docs.withColumn(
        "score",
        make_text_udf(docs.sparkSession, score_texts, "double")(text_or_empty()),
    )


def _train_network(
    chunks: np.ndarray, labels: np.ndarray, steps: int, rng: np.random.Generator
) -> ByteNetwork:
    """Train on class-balanced batches, then add the prior log-odds to the output bias."""
    network = ByteNetwork.untrained(rng)
    negatives, positives = (np.flatnonzero(labels == value) for value in (0, 1))
    optimizer = Adam(network, LEARNING_RATE, steps)
    for _ in range(steps if len(negatives) and len(positives) else 0):
        rows = np.ravel(
            [
                rng.choice(class_rows, TEXTS_PER_CLASS_AND_STEP)
                for class_rows in (negatives, positives)
            ]
        )
        chunk_idx = rng.integers(
            chunks.shape[1], size=(len(rows), CHUNKS_PER_TEXT_AND_STEP)
        )
        optimizer.step(
            network.gradients(chunks[rows[:, None], chunk_idx], labels[rows])
        )
    network.output_bias[:] += np.log((len(positives) + 1) / (len(negatives) + 1))
    return network
