"""A small byte-level convolutional network with backpropagation, implemented in numpy.

Each text is split into overlapping chunks. A chunk passes through a byte embedding, a 1D
convolution, global max pooling and a hidden layer to produce a logit. The text's logit is the mean
over its chunks.
"""

from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

CHUNK_BYTES = 64
FILTER_BYTES = 5
# Chunks overlap so that every convolution window fits entirely within some chunk.
STRIDE = CHUNK_BYTES - FILTER_BYTES + 1
EMBEDDING, FILTERS, HIDDEN = 8, 32, 32
# Pads texts shorter than one chunk. This byte never occurs in UTF-8.
PADDING = 0xFF


def chunk_counts(sizes: np.ndarray) -> np.ndarray:
    """Return the number of chunks needed for each text size, with a minimum of one."""
    return 1 + -(-np.maximum(sizes - CHUNK_BYTES, 0) // STRIDE)


def read_chunks(
    data: np.ndarray, offsets: np.ndarray, text_idx: np.ndarray, chunk_idx: np.ndarray
) -> np.ndarray:
    """Return chunk `chunk_idx` of each text `text_idx` as a row. Last chunks are end-aligned."""
    sizes = np.diff(offsets)[text_idx]
    starts = offsets[text_idx] + np.minimum(
        chunk_idx * STRIDE, np.maximum(sizes - CHUNK_BYTES, 0)
    )
    chunks = sliding_window_view(np.pad(data, (0, CHUNK_BYTES)), CHUNK_BYTES)[starts]
    short = np.flatnonzero(sizes < CHUNK_BYTES)
    chunks[short] = np.where(
        np.arange(CHUNK_BYTES) < sizes[short, None], chunks[short], PADDING
    )
    return chunks


class ByteNetwork(NamedTuple):
    """The network's trainable parameters."""

    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(cls, rng: np.random.Generator) -> "ByteNetwork":
        """Initialize a network with random weights and a zero output layer, so all logits are 0."""
        fan_in = FILTER_BYTES * EMBEDDING
        params = (
            rng.normal(size=(256, EMBEDDING)),
            rng.normal(size=(fan_in, FILTERS)) / fan_in**0.5,
            np.zeros(FILTERS),
            rng.normal(size=(FILTERS, HIDDEN)) / FILTERS**0.5,
            np.zeros(HIDDEN),
            np.zeros(HIDDEN),
            np.zeros(1),
        )
        return cls(*(param.astype(np.float32) for param in params))

    def logits(self, chunks: np.ndarray) -> np.ndarray:
        """Compute each chunk's logit, in blocks that fit in the CPU cache."""
        blocks = np.split(chunks, range(128, len(chunks), 128))
        return np.concatenate([self._layers(block)[-1] for block in blocks])

    def gradients(self, chunks: np.ndarray, labels: np.ndarray) -> "ByteNetwork":
        """Compute the gradients of the mean log loss. All texts must have the same chunk count."""
        chunks_per_text = chunks.shape[1]
        chunks = chunks.reshape(-1, CHUNK_BYTES)
        windows, conv_out, pooled, hidden, logits = self._layers(chunks)
        probs = 0.5 + 0.5 * np.tanh(
            0.5 * logits.reshape(-1, chunks_per_text).mean(axis=1)
        )
        d_logits = np.repeat(probs - labels, chunks_per_text).astype(
            logits.dtype
        ) / len(chunks)
        d_hidden = np.outer(d_logits, self.output) * (hidden > 0)
        d_pooled = d_hidden @ self.hidden.T * (pooled > 0)

        d_conv = np.zeros_like(conv_out)
        np.put_along_axis(d_conv, conv_out.argmax(axis=0)[None], d_pooled[None], axis=0)
        d_embed = np.zeros((CHUNK_BYTES, len(chunks), EMBEDDING), logits.dtype)
        for offset, weights in enumerate(np.split(self.filters, FILTER_BYTES)):
            d_embed[offset : offset + STRIDE] += d_conv @ weights.T
        idx = chunks.T[..., None].astype(np.intp) * EMBEDDING + np.arange(EMBEDDING)
        return ByteNetwork(
            np.bincount(idx.ravel(), d_embed.ravel(), self.embedding.size).reshape(
                -1, EMBEDDING
            ),
            (windows.transpose(0, 2, 1) @ d_conv).sum(axis=0),
            d_pooled.sum(axis=0),
            pooled.T @ d_hidden,
            d_hidden.sum(axis=0),
            hidden.T @ d_logits,
            d_logits.sum(keepdims=True),
        )

    def _layers(self, chunks: np.ndarray) -> tuple[np.ndarray, ...]:
        embedded = self.embedding.take(chunks, axis=0).reshape(len(chunks), -1)
        windows = sliding_window_view(embedded, len(self.filters), axis=1)[
            :, ::EMBEDDING
        ]
        windows = windows.transpose(1, 0, 2)
        conv_out = windows @ self.filters
        pooled = np.maximum(conv_out.max(axis=0) + self.filter_bias, 0)
        hidden = np.maximum(pooled @ self.hidden + self.hidden_bias, 0)
        return (
            windows,
            conv_out,
            pooled,
            hidden,
            hidden @ self.output + self.output_bias,
        )
