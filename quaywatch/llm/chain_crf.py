"""Forward-backward for a linear-chain conditional random field (Lafferty, McCallum and Pereira, 2001).

The sequences in a batch are packed by time step, longest first, so each step is one matrix multiplication.
"""

from __future__ import annotations

import numpy as np

from quaywatch.llm.arrays import counts_to_offsets, expand_group_indices


def forward_backward(
    scores: np.ndarray, lengths: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the marginal probability of each label at each position, and the expected transition counts.

    `scores` has one row per position of the concatenated sequences and one column per label.
    `transitions[a, b]` is the score of label b directly following label a. Both are in log space.
    """
    sequence_indices, steps = expand_group_indices(lengths)
    length_ranks = np.argsort(np.argsort(-lengths, kind="stable"))
    step_offsets = counts_to_offsets(np.bincount(steps))
    packed_indices = step_offsets[steps] + length_ranks[sequence_indices]
    emissions = np.empty(scores.shape)
    emissions[packed_indices] = np.exp(
        scores - np.ascontiguousarray(scores.T).max(axis=0)[:, None]
    )
    transition_weights = np.exp(transitions - transitions.max(), dtype=np.float64)
    ones = np.ones_like(transitions, np.float64)

    # For each time step, pair the slice of active sequences with their slice at the previous step.
    step_offsets = step_offsets.tolist()
    step_slices = [
        (slice(start, end), slice(prev_start, prev_start + end - start))
        for prev_start, start, end in zip(
            step_offsets, step_offsets[1:], step_offsets[2:]
        )
    ]
    forward = emissions / (emissions @ ones)
    for current, previous in step_slices:
        predicted = forward[previous] @ transition_weights
        emissions[current] /= (predicted * emissions[current]) @ ones
        forward[current] = predicted * emissions[current]
    backward = np.ones_like(forward)
    next_messages = np.zeros_like(forward)
    for current, previous in reversed(step_slices):
        next_messages[previous] = emissions[current] * backward[current]
        backward[previous] = next_messages[previous] @ transition_weights.T
    return (forward * backward).take(packed_indices, axis=0), transition_weights * (
        forward.T @ next_messages
    )
