"""A small byte-level convolutional text classifier with backpropagation, implemented in NumPy.

    overlapping chunks -> byte embeddings -> convolution -> max pool per chunk -> hidden layer -> mean -> probability

Chunks overlap by more than the filter width, so every window is fully contained in at least one chunk.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from quaywatch.llm.arrays import counts_to_offsets, to_byte_buffer, expand_group_indices

CHUNK_BYTES = 128
STRIDE = 120
FILTER_WIDTH = 4
EMBEDDING_SIZE = 8
FILTERS = 32
HIDDEN_SIZE = 16

_PADDING = 256
_CHUNK_BATCH_SIZE = 32


def split_into_chunks(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return overlapping byte chunks, one per row, and the chunk count per text. Short or empty texts are padded."""
    data, offsets = to_byte_buffer(texts)
    lengths = np.diff(offsets)
    max_starts = np.maximum(lengths - CHUNK_BYTES, 0)
    chunk_counts = 1 - (-max_starts // STRIDE)
    text_indices, positions = expand_group_indices(chunk_counts)
    starts = offsets[text_indices] + np.minimum(
        positions * STRIDE, max_starts[text_indices]
    )
    chunks = sliding_window_view(np.pad(data, (0, CHUNK_BYTES)), CHUNK_BYTES)[
        starts
    ].astype(np.int16)
    short_indices = np.flatnonzero(lengths[text_indices] < CHUNK_BYTES)
    chunks[short_indices] = np.where(
        np.arange(CHUNK_BYTES) < lengths[text_indices[short_indices], None],
        chunks[short_indices],
        _PADDING,
    )
    return chunks, chunk_counts


class ByteNetwork(NamedTuple):
    """Network weights (about 3,600 parameters)."""

    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(cls, rng: np.random.Generator) -> ByteNetwork:
        """Initialize random weights with a zero output layer, so every input scores 0.5."""

        def init_weights(rows: int, columns: int, std: float) -> np.ndarray:
            return rng.normal(0, std, (rows, columns)).astype(np.float32)

        fan_in = FILTER_WIDTH * EMBEDDING_SIZE
        return cls(
            init_weights(_PADDING + 1, EMBEDDING_SIZE, 0.5),
            init_weights(fan_in, FILTERS, fan_in**-0.5),
            np.full(FILTERS, -1, np.float32),
            init_weights(FILTERS, HIDDEN_SIZE, FILTERS**-0.5),
            np.zeros(HIDDEN_SIZE, np.float32),
            np.zeros(HIDDEN_SIZE, np.float32),
            np.zeros(1, np.float32),
        )

    def _windows(self, chunks: np.ndarray) -> np.ndarray:
        """Return embedding windows indexed by (position, chunk), so pooling runs over contiguous rows."""
        embedded = self.embedding.take(chunks, axis=0).reshape(len(chunks), -1)
        windows = sliding_window_view(embedded, len(self.filters), axis=1)[
            :, ::EMBEDDING_SIZE
        ]
        return np.ascontiguousarray(windows.swapaxes(0, 1))

    def _responses(self, windows: np.ndarray) -> np.ndarray:
        return (windows.reshape(-1, len(self.filters)) @ self.filters).reshape(
            *windows.shape[:2], FILTERS
        )

    def _combine(
        self, pooled: np.ndarray, chunk_counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        chunk_features = np.tanh(
            (pooled + self.filter_bias) @ self.hidden + self.hidden_bias
        )
        text_features = (
            np.add.reduceat(
                chunk_features, counts_to_offsets(chunk_counts)[:-1], dtype=np.float64
            )
            / chunk_counts[:, None]
        )
        return (
            chunk_features,
            text_features,
            0.5 + 0.5 * np.tanh((text_features @ self.output + self.output_bias) / 2),
        )

    def probabilities(self, chunks: np.ndarray, chunk_counts: np.ndarray) -> np.ndarray:
        """Predict one probability per text from the output of `split_into_chunks`."""
        batches = np.split(
            chunks, range(_CHUNK_BATCH_SIZE, len(chunks), _CHUNK_BATCH_SIZE)
        )
        pooled = np.concatenate(
            [self._responses(self._windows(batch)).max(axis=0) for batch in batches]
        )
        return self._combine(pooled, chunk_counts)[2]

    def gradient(
        self, chunks: np.ndarray, chunk_counts: np.ndarray, labels: np.ndarray
    ) -> ByteNetwork:
        """Compute the mean cross-entropy gradient, which flows only through each filter's argmax window per chunk."""
        windows = self._windows(chunks)
        responses = self._responses(windows)
        pooled = responses.max(axis=0)
        max_positions = responses.argmax(axis=0)
        chunk_indices = np.arange(len(chunks))[:, None]
        chunk_features, text_features, probabilities = self._combine(
            pooled, chunk_counts
        )

        grad_logits = (probabilities - labels) / len(labels)
        grad_hidden = (
            np.repeat(grad_logits / chunk_counts, chunk_counts)[:, None]
            * self.output
            * (1 - chunk_features**2)
        )
        grad_pooled = grad_hidden @ self.hidden.T
        grad_embedded = (grad_pooled[:, :, None] * self.filters.T).reshape(
            -1, EMBEDDING_SIZE
        )
        byte_ids = chunks[
            chunk_indices[:, :, None],
            max_positions[:, :, None] + np.arange(FILTER_WIDTH),
        ].ravel()
        return ByteNetwork(
            np.stack(
                [
                    np.bincount(byte_ids, column, _PADDING + 1)
                    for column in grad_embedded.T
                ],
                axis=1,
            ),
            np.einsum("cfw,cf->wf", windows[max_positions, chunk_indices], grad_pooled),
            grad_pooled.sum(axis=0),
            (pooled + self.filter_bias).T @ grad_hidden,
            grad_hidden.sum(axis=0),
            grad_logits @ text_features,
            grad_logits.sum(keepdims=True),
        )
