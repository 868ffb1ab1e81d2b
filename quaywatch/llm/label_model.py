"""Weak supervision from noisy labeler votes, following Ratner et al., "Data Programming" (2016).

The label model and the classifier need only the count of each combination of votes and features. Spark
aggregates these over the whole corpus; the number of combinations is bounded by the labelers, not the data size.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from typing import NamedTuple

# Pseudo-count of the reliability prior: this many votes or this fraction of the labeler's votes, whichever is larger.
PRIOR_VOTES = 50
PRIOR_FRACTION = 0.25
TOLERANCE = 1e-7


class VotePatternCount(NamedTuple):
    """The number of candidates with the given votes (+1 or -1 per labeler) and features, which include labelers."""

    votes: Mapping[str, int]
    features: Sequence[str]
    candidates: int


def log_odds(probability: float) -> float:
    """Compute the logit, the inverse of the logistic function."""
    return math.log(probability / (1 - probability))


def _logistic(value: float) -> float:
    return 0.5 + 0.5 * math.tanh(value / 2)


def posterior(votes: Mapping[str, int], reliabilities: Mapping[str, float]) -> float:
    """Return P(positive | votes), assuming independent labeler errors. Abstentions have no effect."""
    return _logistic(
        sum(vote * log_odds(reliabilities[name]) for name, vote in votes.items())
    )


def estimate_reliabilities(
    patterns: Sequence[VotePatternCount], priors: Mapping[str, float]
) -> dict[str, float]:
    """Estimate each labeler's accuracy by expectation-maximisation. A labeler with no votes keeps its prior.

    The prior retains some weight at any corpus size. Without it, two labelers that disagree whenever they
    overlap would push each other's estimates to 0 and 1.
    """
    n_votes = {
        name: sum(pattern.candidates for pattern in patterns if name in pattern.votes)
        for name in priors
    }
    pseudo_counts = {
        name: max(PRIOR_VOTES, PRIOR_FRACTION * n_votes[name]) for name in priors
    }
    reliabilities = dict(priors)
    while True:
        n_correct = {
            name: pseudo_counts[name] * prior for name, prior in priors.items()
        }
        for votes, _, count in patterns:
            p_positive = posterior(votes, reliabilities)
            for name, vote in votes.items():
                n_correct[name] += count * (p_positive if vote > 0 else 1 - p_positive)
        previous, reliabilities = reliabilities, {
            name: n_correct[name] / (n_votes[name] + pseudo_counts[name])
            for name in priors
        }
        if all(
            abs(reliabilities[name] - previous[name]) < TOLERANCE for name in priors
        ):
            return reliabilities


def train_classifier(
    patterns: Sequence[VotePatternCount],
    reliabilities: Mapping[str, float],
    prior_weights: Mapping[str, float],
) -> dict[str, float]:
    """Fit logistic regression to the posteriors of candidates with votes, with an L2 penalty towards `prior_weights`.

    Each pattern is weighted by the log of its count, so frequent patterns do not dominate rare ones.
    Each coordinate descent step minimises a quadratic upper bound, which converges without a learning rate.
    """
    examples = [
        (
            pattern.features,
            posterior(pattern.votes, reliabilities),
            math.log2(1 + pattern.candidates),
        )
        for pattern in patterns
        if pattern.votes
    ]
    examples_by_feature = {
        name: [example for example in examples if name in example[0]]
        for name in prior_weights
    }
    weights, max_delta = dict(prior_weights), math.inf
    while max_delta > TOLERANCE:
        max_delta = 0.0
        for name, feature_examples in examples_by_feature.items():
            grad = weights[name] - prior_weights[name]
            for features, target, sample_weight in feature_examples:
                grad += sample_weight * (
                    _logistic(sum(weights[feature] for feature in features)) - target
                )
            step = grad / (
                1 + sum(sample_weight for _, _, sample_weight in feature_examples) / 4
            )
            weights[name], max_delta = weights[name] - step, max(max_delta, abs(step))
    return weights
