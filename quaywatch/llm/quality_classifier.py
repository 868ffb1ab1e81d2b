"""Score document quality with a byte-level convolutional network."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quaywatch.llm.arrays import counts_to_offsets, to_list_array, expand_group_indices
from quaywatch.llm.byte_network import CHUNK_BYTES, ByteNetwork, split_into_chunks
from quaywatch.llm.descent import optimize_adam
from quaywatch.llm.rows import select_texts
from quaywatch.llm.tasks import Columns, filter_by_text, map_texts

THRESHOLD = 0.3
TRAINING_ROWS = 8000
CHUNKS_PER_ROW = 6
STEPS = 600
_BATCH_SIZE = 32


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    training_rows: int = TRAINING_ROWS,
    chunks_per_row: int = CHUNKS_PER_ROW,
    steps: int = STEPS,
) -> ByteNetwork:
    """Train a quality model on document text only, using `labels` with `doc_id` and `quality` (0 or 1).

    Samples at most `training_rows` labelled documents by id hash, and up to `chunks_per_row` evenly spaced
    chunks from each. Null ids and labels are ignored, and multiple labels for the same id are averaged.
    If there are no labelled documents, the model always predicts 0.5.
    """
    sampled_labels = (
        labels.filter("quality IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.expr("avg(double(quality)) AS quality"))
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
        .orderBy(F.xxhash64("doc_id"))
        .limit(training_rows)
    )

    def sample_chunks(batch: pa.RecordBatch) -> Columns:
        chunks, counts = split_into_chunks(batch["text"])
        sample_sizes = np.minimum(counts, chunks_per_row)
        rows, positions = expand_group_indices(sample_sizes)
        sampled = chunks[
            counts_to_offsets(counts)[rows]
            + (2 * positions + 1) * counts[rows] // (2 * sample_sizes[rows])
        ]
        return (
            batch["draw"],
            batch["quality"],
            to_list_array(
                counts_to_offsets(sample_sizes * CHUNK_BYTES), sampled.ravel()
            ),
        )

    labelled = (
        select_texts(docs)
        .join(F.broadcast(sampled_labels), "doc_id")
        .withColumn("draw", F.xxhash64("doc_id", "text"))
    )
    examples = map_texts(
        labelled, sample_chunks, "draw long, quality double, chunks array<short>"
    )
    return _train(examples.orderBy("draw").limit(training_rows).toArrow(), steps)


def _train(sample: pa.Table, steps: int) -> ByteNetwork:
    rng = np.random.default_rng(0)
    network = ByteNetwork.untrained(rng)
    if not len(sample):
        return network
    doc_chunks = sample["chunks"].combine_chunks()
    labels = sample["quality"].to_numpy()
    chunks = doc_chunks.flatten().to_numpy().reshape(-1, CHUNK_BYTES)
    counts = doc_chunks.value_lengths().to_numpy() // CHUNK_BYTES
    offsets = counts_to_offsets(counts)

    def compute_minibatch_gradient() -> ByteNetwork:
        indices = rng.integers(len(sample), size=_BATCH_SIZE)
        rows, positions = expand_group_indices(counts[indices])
        return network.gradient(
            chunks[offsets[indices[rows]] + positions], counts[indices], labels[indices]
        )

    optimize_adam(network, compute_minibatch_gradient, steps, rate=0.02)
    return network


def score_quality(docs: DataFrame, model: ByteNetwork) -> DataFrame:
    """Return `doc_id` and `score`, the probability of quality 1 given the full text, without a shuffle.

    Returns one row per input row, even for null or duplicate ids. Null text is scored as an empty string.
    """
    return map_texts(
        select_texts(docs),
        lambda batch: (batch["doc_id"], _predict_scores(model, batch["text"])),
        "doc_id long, score double",
    )


def filter_by_quality(
    docs: DataFrame, model: ByteNetwork, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep rows that score at least `threshold`, preserving all columns, without a shuffle."""
    return filter_by_text(
        docs, lambda texts: _predict_scores(model, texts) >= threshold
    )


def _predict_scores(model: ByteNetwork, texts: pa.Array) -> np.ndarray:
    # Round off floating-point noise that depends on how the rows are batched.
    return model.probabilities(*split_into_chunks(texts)).round(5)
