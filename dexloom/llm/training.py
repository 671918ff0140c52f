"""Shared classifier training utilities: bounded sampling of labelled texts and an optimizer."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, forall, xxhash64

from dexloom.llm.corpus import text_or_empty


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, label_cols: Sequence[Column], max_rows: int
) -> DataFrame:
    """Sample up to `max_rows` ids by their hash (`draw`), and return their `text` and `labels`.

    The output `labels` array has a 0 or 1 for each of `label_cols`. Label rows with a null label or
    no matching document are ignored, and conflicting labels for an id resolve to 1. Documents with
    duplicate ids are all returned, so callers should apply `deterministic_limit` before collecting.
    """
    merged_labels = array(
        *(F.max((label.cast("int") > 0).cast("int")) for label in label_cols)
    )
    valid_labels = labels.filter(
        forall(array(*label_cols), lambda label: label.isNotNull())
    )
    doc_labels = valid_labels.groupBy("doc_id").agg(merged_labels.alias("labels"))
    sampled = doc_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    sampled = (
        sampled.withColumn("draw", xxhash64("doc_id")).orderBy("draw").limit(max_rows)
    )
    texts = docs.select("doc_id", text_or_empty().alias("text"))
    return texts.join(broadcast(sampled), "doc_id").select("draw", "labels", "text")


def deterministic_limit(examples: DataFrame, max_rows: int) -> DataFrame:
    """Return at most `max_rows` examples, in an order that is independent of partitioning."""
    return examples.orderBy(*examples.columns).limit(max_rows)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


class Adam:
    """Adam optimizer (Kingma and Ba, 2015) that updates parameter arrays in place."""

    def __init__(
        self, parameters: Sequence[np.ndarray], learning_rate: float, steps: int
    ) -> None:
        self._parameters = parameters
        self._rate = learning_rate
        self._steps = steps
        self._done = 0
        self._moments = [
            np.zeros((2, *param.shape), param.dtype) for param in parameters
        ]

    def step(self, gradients: Sequence[np.ndarray]) -> None:
        """Apply one gradient update. The learning rate decays linearly to zero over `steps`."""
        step_size = self._rate * (1 - self._done / self._steps)
        self._done += 1
        step_size *= (1 - 0.99**self._done) ** 0.5 / (1 - 0.9**self._done)
        for param, gradient, (mean, mean_square) in zip(
            self._parameters, gradients, self._moments
        ):
            mean += 0.1 * (gradient - mean)
            mean_square += 0.01 * (gradient**2 - mean_square)
            param -= step_size * mean / (np.sqrt(mean_square) + 1e-8)
