"""Word-level language identification with a linear-chain conditional random field (CRF).

A word's features are its prefixes and suffixes, its byte n-grams, and its entry in a lexicon of frequent
words. Labels exist only at document level, so training sequences are built by concatenating segments of
documents in different languages. The CRF also learns its transition weights from these sequences, so it can
detect a run of foreign words while assigning a single ambiguous word the language of its neighbours.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quaywatch.llm.arrays import (
    WordSpans,
    tokenize_lowercase,
    to_list_array,
    expand_group_indices,
)
from quaywatch.llm.chain_crf import forward_backward
from quaywatch.llm.descent import optimize_adam
from quaywatch.llm.rows import TEXT, select_texts
from quaywatch.llm.tasks import Columns, map_texts

UNDETERMINED = "und"
ROWS_PER_LANGUAGE = 1000
CHARACTERS_PER_ROW = 1000
MAX_LANGUAGES = 256
STEPS = 200

AFFIX_LENGTHS = (1, 2, 3, 4)
NGRAM_LENGTHS = (2, 3, 4)
LEXICON_WORDS = 1 << 15
_HASHED_FEATURES = 1 << 16
_SEQUENCES_PER_STEP = 48
_SEQUENCE_WORDS = 40
_MEAN_STRETCH = 20
_SLICE_BYTES_TIMES_LANGUAGES = 1 << 23

_SPANS_TYPE = "array<struct<lang: string, start: int, end: int>>"


@dataclass(frozen=True)
class LanguageModel:
    """CRF parameters. `weights` has shape (languages, features); `lexicon` holds sorted word hashes."""

    languages: list[str]
    lexicon: np.ndarray
    weights: np.ndarray
    transitions: np.ndarray

    def features(
        self, words: WordSpans, indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the selected words' features as parallel arrays of positions in `indices` and feature ids."""
        starts = words.starts[indices]
        lengths = words.ends[indices] - words.starts[indices]
        positions = np.arange(len(indices))
        templates = []
        for affix_lengths in (np.minimum(lengths, length) for length in AFFIX_LENGTHS):
            templates += [
                (positions, starts, affix_lengths),
                (positions, starts + lengths - affix_lengths, affix_lengths),
            ]
        for length in NGRAM_LENGTHS:
            word_indices, offsets = expand_group_indices(
                np.maximum(lengths - length + 1, 0)
            )
            templates.append(
                (
                    word_indices,
                    starts[word_indices] + offsets,
                    np.full(len(word_indices), length),
                )
            )
        hashed_ids = [
            (words.span_hashes(*spans) + template_id).view(np.int64)
            & _HASHED_FEATURES - 1
            for template_id, (_, *spans) in enumerate(templates)
        ]
        lexicon_ids = (
            _HASHED_FEATURES
            + 1
            + pd.Index(self.lexicon).get_indexer(words.span_hashes(starts, lengths))
        )
        return np.concatenate(
            [positions, *(template[0] for template in templates)]
        ), np.concatenate([lexicon_ids, *hashed_ids])

    def scores(self, word_indices: np.ndarray, features: np.ndarray) -> np.ndarray:
        """Compute emission scores per word and language by summing the word's feature weights."""
        return np.stack(
            [np.bincount(word_indices, weights[features]) for weights in self.weights],
            axis=1,
        )


def fit_language_model(
    docs: DataFrame,
    rows_per_language: int = ROWS_PER_LANGUAGE,
    characters_per_row: int = CHARACTERS_PER_ROW,
    steps: int = STEPS,
) -> LanguageModel:
    """Train a model to predict `lang` from `text`. Rows with a null language or no letters are ignored.

    Training uses a bounded, hash-based sample: about `rows_per_language` documents per language, each
    contributing up to `characters_per_row` characters from a hash-derived offset. Raises ValueError for more
    than MAX_LANGUAGES languages. With no languages, the model labels every text as undetermined.
    """
    labelled = docs.where("lang IS NOT NULL").selectExpr(
        "string(lang) AS lang", f"{TEXT} AS text", "doc_id"
    )
    language_counts = (
        labelled.groupBy("lang").count().limit(MAX_LANGUAGES + 1).toArrow()
    )
    if len(language_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    start_expr = (
        f"int(1 + pmod(draw, greatest(length(text) - {characters_per_row}, 1)))"
    )
    sample = (
        labelled.join(
            F.broadcast(docs.sparkSession.createDataFrame(language_counts)), "lang"
        )
        .withColumn("draw", F.expr("shiftrightunsigned(xxhash64(doc_id, text), 1)"))
        .withColumn("place", F.expr("draw / pow(2, 63) * count"))
        .where(rf"place < {rows_per_language} AND text RLIKE r'\p{{L}}'")
        .selectExpr(
            "place", "lang", f"substr(text, {start_expr}, {characters_per_row}) AS text"
        )
        .orderBy("place", "lang")
        .limit(rows_per_language * len(language_counts))
    )
    return _train(sample.toArrow(), steps)


def _train(sample: pa.Table, steps: int) -> LanguageModel:
    words = tokenize_lowercase(sample["text"].combine_chunks(), digits=False)
    languages, row_labels = np.unique(sample["lang"].to_numpy(), return_inverse=True)
    labels = np.repeat(row_labels, np.diff(words.bounds))
    hashes, counts = np.unique(words.hashes(), return_counts=True)
    frequent = np.argsort(-counts, kind="stable")[
        : min(LEXICON_WORDS, np.count_nonzero(counts >= 3))
    ]
    n_langs = len(languages)
    n_features = _HASHED_FEATURES + 1 + len(frequent)
    model = LanguageModel(
        languages.tolist(),
        np.sort(hashes[frequent]),
        np.zeros((n_langs, n_features), np.float32),
        np.zeros((n_langs, n_langs)),
    )
    rng = np.random.default_rng(0)
    lengths = np.full(_SEQUENCES_PER_STEP, _SEQUENCE_WORDS)

    def compute_gradients() -> tuple[np.ndarray, np.ndarray]:
        segments, offsets = expand_group_indices(
            np.bincount(np.cumsum(rng.random(lengths.sum()) < 1 / _MEAN_STRETCH))
        )
        batch_indices = (
            rng.integers(len(labels), size=segments[-1] + 1)[segments] + offsets
        ) % len(labels)
        word_indices, features = model.features(words, batch_indices)
        marginals, expected_transitions = forward_backward(
            model.scores(word_indices, features), lengths, model.transitions
        )
        targets = labels[batch_indices].reshape(len(lengths), -1)
        observed_transitions = np.bincount(
            (targets[:, :-1] * n_langs + targets[:, 1:]).ravel(), minlength=n_langs**2
        )
        errors = marginals - np.eye(n_langs)[targets.ravel()]
        grads = np.stack(
            [
                np.bincount(features, error[word_indices], n_features)
                for error in errors.T
            ],
            dtype=np.float32,
        )
        return grads, expected_transitions - observed_transitions.reshape(
            n_langs, n_langs
        )

    optimize_adam(
        [model.weights, model.transitions],
        compute_gradients,
        steps if len(labels) else 0,
        rate=0.04,
    )
    return model


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict the language of every word in each full text using forward-backward, without a shuffle.

    Returns one row per input row, even for null or duplicate ids, with `doc_id`, `lang_pred` (the language
    with the highest expected word count, ties broken by name), `score` (its expected fraction of the words)
    and `spans` (single-language runs as `lang`, `start` and `end`, in word offsets). Words are runs of
    letters. Text that is null or has no letters gets `und`, a score of 0 and no spans.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    return map_texts(
        select_texts(docs),
        lambda batch: (
            batch["doc_id"],
            *_predict_languages(broadcast_model.value, batch["text"]),
        ),
        f"doc_id long, lang_pred string, score double, spans {_SPANS_TYPE}",
        _SLICE_BYTES_TIMES_LANGUAGES // max(len(model.languages), 4),
    )


def _predict_languages(model: LanguageModel, texts: pa.Array) -> Columns:
    words = tokenize_lowercase(
        pc.if_else(pc.match_substring_regex(texts, r"\pL"), texts, ""), digits=False
    )
    if not model.languages or not len(words.starts):
        return [UNDETERMINED] * len(texts), np.zeros(len(texts)), [[]] * len(texts)
    word_ids, unique_hashes = pd.factorize(words.hashes())
    unique_indices = np.empty(len(unique_hashes), np.intp)
    unique_indices[word_ids] = np.arange(len(word_ids))
    scores = model.scores(*model.features(words, unique_indices)).take(word_ids, axis=0)
    lengths = np.diff(words.bounds)
    marginals, _ = forward_backward(scores, lengths, model.transitions)

    has_words = lengths > 0
    fractions = np.zeros((len(texts), len(model.languages)))
    fractions[has_words] = (
        np.add.reduceat(marginals, words.bounds[:-1][has_words])
        / lengths[has_words, None]
    )
    names = pa.array([*model.languages, UNDETERMINED])
    predicted = names.take(
        np.where(has_words, fractions.argmax(axis=1), len(model.languages))
    )
    return (
        predicted,
        fractions.max(axis=1).round(6),
        _runs(marginals.argmax(axis=1), words.bounds, names),
    )


def _runs(labels: np.ndarray, bounds: np.ndarray, names: pa.Array) -> pa.ListArray:
    run_bounds = np.union1d(bounds, np.flatnonzero(np.diff(labels)) + 1)
    doc_starts = bounds[np.searchsorted(bounds, run_bounds[:-1], "right") - 1]
    starts, ends = (
        (positions - doc_starts).astype(np.int32)
        for positions in (run_bounds[:-1], run_bounds[1:])
    )
    spans = pa.StructArray.from_arrays(
        [names.take(labels[run_bounds[:-1]]), starts, ends], ["lang", "start", "end"]
    )
    return to_list_array(np.searchsorted(run_bounds, bounds), spans)
