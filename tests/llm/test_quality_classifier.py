"""Tests for the byte-level quality classifier: chunking, gradients and held-out accuracy."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from quaywatch.llm import queries
from quaywatch.llm.byte_network import FILTER_WIDTH, ByteNetwork, split_into_chunks
from quaywatch.llm.quality_classifier import (
    fit_quality_model,
    filter_by_quality,
    score_quality,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    count_row_values,
    documents,
    generate_text,
    table,
)


@pytest.mark.parametrize("length", [4, 127, 128, 129, 248, 249, 1000])
def test_chunks_cover_all_windows_without_crossing_document_boundaries(length):
    def get_windows(values) -> set[tuple]:
        return {
            tuple(values[start : start + FILTER_WIDTH])
            for start in range(len(values) - FILTER_WIDTH + 1)
        }

    text = np.random.default_rng(length).bytes(length)
    chunks, counts = split_into_chunks(pa.array([b"", text, b"next"]))
    assert counts[0] == counts[2] == 1
    assert set().union(
        *(get_windows(chunk[chunk < 256].tolist()) for chunk in chunks[1:-1])
    ) == get_windows(text)


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    network = ByteNetwork(
        *(rng.normal(0, 0.3, weight.shape) for weight in ByteNetwork.untrained(rng))
    )
    chunks = split_into_chunks(
        pa.array([generate_text(1, 60), "", generate_text(2, 5)])
    )
    labels = np.array([1, 0, 1])

    def loss(model: ByteNetwork) -> float:
        return -np.log(np.abs(1 - labels - model.probabilities(*chunks))).mean()

    for name, gradient in network.gradient(*chunks, labels)._asdict().items():
        weight, delta = getattr(network, name), 1e-7 * rng.normal(size=gradient.shape)
        loss_diff = loss(network._replace(**{name: weight + delta})) - loss(
            network._replace(**{name: weight - delta})
        )
        assert loss_diff == pytest.approx(2 * (gradient * delta).sum(), rel=1e-3)


def test_scores_edge_cases_and_does_not_truncate_long_texts(spark):
    # Synthetic text, deliberately corrupted for this test.
    rows = [
        (seed, generate_text(seed, 60).replace(" ", " " if seed % 2 else "$$ "))
        for seed in range(60)
    ]
    labels = [(seed, seed % 2) for seed in range(60)] + [
        (None, 1),
        (900, 0),
        (901, None),
        (903, 0),
        (903, 1),
        (5000, 1),
    ]
    labels_df = table(spark, labels, doc_id=pa.int64(), quality=pa.int32())
    model = fit_quality_model(
        documents(spark, rows + EDGE_CASE_ROWS), labels_df, steps=80
    )

    long_texts = [
        (1, generate_text(99, 200_000)),
        (2, generate_text(99, 2000) + generate_text(98, 200_000).replace(" ", "$$ ")),
    ]
    docs_df = documents(spark, EDGE_CASE_ROWS + long_texts)
    scores = score_quality(docs_df, model).collect()
    assert Counter(row.doc_id for row in scores) == Counter(
        doc_id for doc_id, _ in EDGE_CASE_ROWS + long_texts
    )
    by_id = dict(scores)
    assert all(0 <= row.score <= 1 for row in scores) and by_id[900] == by_id[901]
    assert by_id[1] > 0.9 > 0.1 > by_id[2]
    filtered_df = filter_by_quality(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert count_row_values(filtered_df, "doc_id") == Counter(
        (row.doc_id,) for row in scores if row.score >= 0.3
    )


def test_scores_default_to_one_half_without_labels(spark):
    model = fit_quality_model(
        documents(spark, EDGE_CASE_ROWS),
        table(spark, [], doc_id=pa.int64(), quality=pa.int32()),
    )
    assert count_row_values(
        score_quality(documents(spark, EDGE_CASE_ROWS), model), "score"
    ) == {(0.5,): len(EDGE_CASE_ROWS)}
    assert score_quality(documents(spark, []), model).isEmpty()


def test_per_class_recall_on_held_out_documents(spark, large_data):
    predictions_df = queries.quality_classifier(spark, large_data).filter("held_out")
    confusion_matrix = count_row_values(
        predictions_df.join(queries.read_table(spark, large_data, "labels"), "doc_id"),
        "quality",
        "predicted",
    )
    assert confusion_matrix[1, 1] > 50 * confusion_matrix[1, 0]
    assert confusion_matrix[0, 0] > 10 * confusion_matrix[0, 1]
