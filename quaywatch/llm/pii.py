"""Detect and redact personal data (PII) with weak supervision, using only built-in Spark functions.

Email addresses, IP addresses, card numbers and international phone numbers are detected by validated patterns.
The remaining text is scanned for candidate spans, on which regex, gazetteer and context labelers vote.
Expectation-maximisation estimates each labeler's reliability from the votes across the corpus. The resulting
probabilistic labels train a span classifier, whose weights are inlined into the SQL that the executors evaluate.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quaywatch.llm.label_model import (
    VotePatternCount,
    estimate_reliabilities,
    log_odds,
    train_classifier,
)
from quaywatch.llm.pii_labelers import (
    COMBINED_CANDIDATE_PATTERN,
    CANDIDATE_PATTERNS,
    VALIDATED_PATTERNS,
    LABELERS,
    SHAPES,
)
from quaywatch.llm.rows import TEXT, let, select_texts
from quaywatch.llm.spans import find_matches, replace_spans

THRESHOLD = 0.6


@dataclass(frozen=True)
class SpanClassifier:
    """Estimated labeler reliabilities, and the weights of the labeler and per-kind shape features."""

    reliabilities: Mapping[str, float]
    weights: Mapping[str, float]


def fit_span_classifier(docs: DataFrame) -> SpanClassifier:
    """Fit the classifier on all candidate spans in one scan. Use the prior reliabilities if there are no candidates.

    Collects one row per combination of a kind's labelers and shapes, which is under 10,000 rows for any corpus.
    """
    features = let(
        f"transform({_candidates_sql()}, span -> {_features_sql()})",
        certain=_certain_spans_sql(),
    )
    counts = (
        select_texts(docs)
        .selectExpr(f"explode({features}) AS features")
        .groupBy("features")
        .count()
        .collect()
    )
    votes = {labeler.name: labeler.vote for labeler in LABELERS}
    vote_patterns = [
        VotePatternCount(
            {name: votes[name] for name in feature_names if name in votes},
            feature_names,
            count,
        )
        for feature_names, count in sorted(counts)
    ]
    reliabilities = estimate_reliabilities(
        vote_patterns, {labeler.name: labeler.reliability for labeler in LABELERS}
    )
    initial_weights = {
        f"{kind}.{shape}": 0.0 for kind in CANDIDATE_PATTERNS for shape in SHAPES
    }
    initial_weights |= {
        name: vote * log_odds(reliabilities[name]) for name, vote in votes.items()
    }
    return SpanClassifier(
        reliabilities, train_classifier(vote_patterns, reliabilities, initial_weights)
    )


def find_personal_data(
    docs: DataFrame,
    classifier: SpanClassifier | None = None,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Return `doc_id` and `spans` (structs of `kind`, `start`, `end`, `score` and `certain`), without a shuffle.

    Offsets are in code points, end exclusive. Spans are sorted by start, then by kind in `VALIDATED_PATTERNS`
    order. Spans marked `certain` have score 1 and may overlap each other; the others score at least `threshold`
    and never overlap another span. Returns one row per input row, even for null or duplicate ids. Null text
    has no spans. If no classifier is given, one is fitted on `docs`.
    """
    spans = _all_spans_sql(classifier or fit_span_classifier(docs), threshold)
    return select_texts(docs).selectExpr("doc_id", f"{spans} AS spans")


def redact_personal_data(
    docs: DataFrame,
    classifier: SpanClassifier | None = None,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Replace each PII span in `text` with its kind, e.g. `[EMAIL]`. Preserves all rows, columns and null texts."""
    spans = _all_spans_sql(classifier or fit_span_classifier(docs), threshold)
    redacted = let(
        replace_spans("text", "spans", "concat('[', upper(span.kind), ']')"),
        text=TEXT,
        spans=spans,
    )
    return docs.withColumn("text", F.expr(f"if(text IS NULL, NULL, {redacted})"))


def _span_struct_sql(kind: str, score: str, certain: bool) -> str:
    return f"named_struct('kind', {kind}, 'start', span.start, 'end', span.end, 'score', {score}, 'certain', {certain})"


def _sort_by_start_sql(spans: str) -> str:
    keyed = f"transform({spans}, (span, place) -> named_struct('start', span.start, 'place', place, 'span', span))"
    return f"sort_array({keyed}).span"


def _certain_spans_sql() -> str:
    spans_by_kind = [
        f"transform(filter({find_matches('text', pattern)}, span -> {check}), span -> {_span_struct_sql(repr(kind), '1D', True)})"
        for kind, (pattern, check) in VALIDATED_PATTERNS.items()
    ]
    sorted_spans = _sort_by_start_sql(f"concat({', '.join(spans_by_kind)})")
    return f"if(text RLIKE '[0-9@]', {sorted_spans}, array())"


def _candidates_sql() -> str:
    """Build SQL for the candidate spans outside the `certain` spans, each tagged with its `kind`."""
    kind_cases = " ".join(
        f"WHEN span.value RLIKE r'^(?:{pattern})$' THEN '{kind}'"
        for kind, pattern in CANDIDATE_PATTERNS.items()
    )
    fields = ", ".join(
        f"'{name}', span.{name}" for name in ("start", "end", "value", "before")
    )
    matches = let(
        find_matches("masked", COMBINED_CANDIDATE_PATTERN),
        masked=replace_spans("text", "certain", "repeat('¤', width)"),
    )
    return f"transform({matches}, span -> named_struct('kind', CASE {kind_cases} END, {fields}))"


def _features_sql() -> str:
    """Build SQL for the feature names of `span`: the labelers that vote on it and the shapes it matches."""
    branches = []
    for kind in CANDIDATE_PATTERNS:
        conditions = {
            labeler.name: labeler.condition
            for labeler in LABELERS
            if labeler.kind == kind
        }
        conditions |= {
            f"{kind}.{shape}": condition for shape, condition in SHAPES.items()
        }
        feature_names = ", ".join(
            f"if({condition}, '{name}', NULL)" for name, condition in conditions.items()
        )
        branches.append(f"WHEN '{kind}' THEN array({feature_names})")
    return f"array_compact(CASE span.kind {' '.join(branches)} ELSE array() END)"


def _all_spans_sql(classifier: SpanClassifier, threshold: float) -> str:
    weights = ", ".join(
        f"'{name}', {weight!r}D" for name, weight in classifier.weights.items()
    )
    score = f"1 / (1 + exp(-aggregate({_features_sql()}, 0D, (total, name) -> total + map({weights})[name])))"
    scored = f"transform({_candidates_sql()}, span -> {_span_struct_sql('span.kind', score, False)})"
    accepted = f"filter({scored}, span -> span.score >= {float(threshold)!r}D)"
    return let(
        _sort_by_start_sql(f"concat(certain, {accepted})"), certain=_certain_spans_sql()
    )
