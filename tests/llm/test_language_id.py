"""Tests for the conditional random field and for word- and document-level language identification."""

from __future__ import annotations

from collections import Counter
from itertools import pairwise, product

import numpy as np
import pyarrow as pa

from quaywatch.llm import queries
from quaywatch.llm.chain_crf import forward_backward
from quaywatch.llm.language_id import fit_language_model, identify_languages
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    count_row_values,
    documents,
    generate_text,
    table,
)

# Synthetic languages. They share a syllable, so some words are valid in all of them.
SYLLABLES = {"aa": "ka lo mi ne su", "bb": "ka zur bek tsch ön", "cc": "ka жи ло ша ву"}


def make_labelled_df(spark, rows):
    return table(spark, rows, doc_id=pa.int64(), text=pa.string(), lang=pa.string())


def test_forward_backward_matches_sum_over_all_paths():
    rng = np.random.default_rng(0)
    lengths = np.array([3, 0, 5, 1, 3])
    scores = 3 * rng.normal(size=(lengths.sum(), 3))
    transitions = rng.normal(size=(3, 3))
    marginals = np.zeros_like(scores)
    transition_counts = np.zeros_like(transitions)
    for positions in np.split(
        np.arange(len(scores)), np.cumsum(lengths[lengths > 0])[:-1]
    ):
        paths = list(product(range(3), repeat=len(positions)))
        weights = np.exp(
            [
                scores[positions, path].sum() + transitions[path[:-1], path[1:]].sum()
                for path in paths
            ]
        )
        for path, probability in zip(paths, weights / weights.sum()):
            marginals[positions, path] += probability
            for transition in pairwise(path):
                transition_counts[transition] += probability
    actual_marginals, actual_transition_counts = forward_backward(
        scores, lengths, transitions
    )
    np.testing.assert_allclose(actual_marginals, marginals)
    np.testing.assert_allclose(actual_transition_counts, transition_counts)


def test_detects_code_switching_and_handles_edge_cases(spark):
    train_rows = [
        (seed, generate_text(seed, 150, syllables), lang)
        for lang, syllables in SYLLABLES.items()
        for seed in range(20)
    ]
    invalid_rows = [(None, "x", None), (1, None, "aa"), (2, "42", "zz")]
    model = fit_language_model(
        make_labelled_df(spark, train_rows + invalid_rows), steps=60
    )
    assert model.languages == list(SYLLABLES)

    mixed_text = f"{generate_text(50, 30, SYLLABLES['aa'])} mine zurbek ka {generate_text(51, 7, SYLLABLES['bb'])} bekön sulo ka nemi"
    long_text = f"{generate_text(52, 500, SYLLABLES['aa'])} {generate_text(53, 30_000, SYLLABLES['cc'])}"
    rows = [*EDGE_CASE_ROWS, (1, mixed_text), (2, long_text), (3, "12 + 30 = 42 ́ ½")]
    predictions = identify_languages(documents(spark, rows), model).collect()
    assert Counter(row.doc_id for row in predictions) == Counter(
        doc_id for doc_id, _ in rows
    )
    assert all(0 <= row.score <= 1 for row in predictions)
    by_id = {row.doc_id: row for row in predictions}
    assert by_id[1].spans == [("aa", 0, 31), ("bb", 31, 41), ("aa", 41, 44)]
    assert (by_id[1].lang_pred, by_id[2].lang_pred) == ("aa", "cc")
    assert all(by_id[doc_id][1:] == ("und", 0, []) for doc_id in (3, 900, 901, 902))
    assert by_id[-5].lang_pred in SYLLABLES
    assert identify_languages(documents(spark, []), model).isEmpty()


def test_predicts_undetermined_without_training_data(spark):
    predictions_df = identify_languages(
        documents(spark, EDGE_CASE_ROWS),
        fit_language_model(make_labelled_df(spark, [])),
    )
    assert count_row_values(predictions_df, "lang_pred", "score") == {
        ("und", 0): len(EDGE_CASE_ROWS)
    }


def test_accuracy_on_held_out_documents(spark, medium_data):
    predictions_df = queries.language_id(spark, medium_data).filter("held_out")
    match_counts = count_row_values(
        predictions_df.join(
            queries.read_table(spark, medium_data, "documents"), "doc_id"
        ),
        "lang = lang_pred",
    )
    assert match_counts[True,] > 0.97 * match_counts.total() > 100
