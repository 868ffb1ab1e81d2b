"""Vantage-point trees over 64-bit fingerprints (Yianilos, 1993), for exact search within a Hamming radius.

A node partitions its points by their distance to a vantage point. By the triangle inequality, a query that lies
`gap` beyond the split boundary differs by at least `gap` from every point on the other side.

Distances over all 64 bits concentrate around 32, so in a standard tree most queries would visit both children at
every level. Here each level measures the distance on its own band of bits. The bands are disjoint, so the gaps
along a path add up, and a query of radius r crosses at most r boundaries regardless of tree depth.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import count
from typing import NamedTuple

import numpy as np

_VANTAGE_TRIALS = 4


class Leaf(NamedTuple):
    """A leaf, numbered depth-first with inner subtrees first. `depth` is the number of bands used on its path."""

    number: int
    depth: int


class Node(NamedTuple):
    """An internal node. Points that differ from `vantage` in at most `radius` bits of `band` belong to `inner`."""

    vantage: int
    band: int
    radius: int
    inner: Node | Leaf
    outer: Node | Leaf


def make_band_masks(num_leaves: float) -> list[int]:
    """Return the widest disjoint bit masks for a tree of `num_leaves` leaves, allowing a few extra levels."""
    num_levels = min(int(num_leaves).bit_length() + 3, 32)
    return [
        sum(1 << bit for bit in range(level, 64, num_levels))
        for level in range(num_levels)
    ]


def build_tree(
    points: np.ndarray, bands: Sequence[int], leaf_size: float
) -> Node | Leaf:
    """Build a deterministic tree, splitting until a leaf has at most `leaf_size` points or no bands remain."""
    leaf_numbers = count()

    def build_subtree(points: np.ndarray, depth: int) -> Node | Leaf:
        if len(points) <= leaf_size or depth == len(bands):
            return Leaf(next(leaf_numbers), depth)
        vantages = points[
            np.linspace(0, len(points) - 1, _VANTAGE_TRIALS, dtype=np.intp)
        ]
        distances = np.bitwise_count((points ^ vantages[:, None]) & bands[depth])
        cumulative_counts = np.cumsum(
            [np.bincount(row, minlength=65) for row in distances], axis=1
        )
        best_idx, radius = np.unravel_index(
            np.abs(2 * cumulative_counts - len(points)).argmin(),
            cumulative_counts.shape,
        )
        inner_mask = distances[best_idx] <= radius
        if inner_mask.all():
            return build_subtree(points, depth + 1)
        inner = build_subtree(points[inner_mask], depth + 1)
        outer = build_subtree(points[~inner_mask], depth + 1)
        return Node(int(vantages[best_idx]), bands[depth], int(radius), inner, outer)

    return build_subtree(np.sort(points), 0)


def find_candidate_leaves(
    tree: Node | Leaf, points: np.ndarray, lower_bounds: np.ndarray, max_distance: int
) -> Iterator[tuple[Leaf, np.ndarray, np.ndarray]]:
    """Yield each leaf, the points that may have a neighbour in it, and lower bounds on those neighbours' distances.

    `lower_bounds` holds the bounds accumulated so far. A bound is 0 only in a point's own leaf. A point leaves
    its own path only for outer subtrees: inner neighbours find it in their own search, so each pair is visited once.
    """
    if not len(points):
        return
    if isinstance(tree, Leaf):
        yield tree, points, lower_bounds
        return
    margins = (
        np.bitwise_count((points ^ tree.vantage) & tree.band).view(np.int8)
        - tree.radius
    )
    inner_bounds = lower_bounds + np.maximum(margins, 0)
    outer_bounds = lower_bounds + np.maximum(1 - margins, 0)
    inner_idx = np.flatnonzero(
        inner_bounds <= (lower_bounds > 0) * np.int8(max_distance)
    )
    outer_idx = np.flatnonzero(outer_bounds <= max_distance)
    yield from find_candidate_leaves(
        tree.inner, points[inner_idx], inner_bounds[inner_idx], max_distance
    )
    yield from find_candidate_leaves(
        tree.outer, points[outer_idx], outer_bounds[outer_idx], max_distance
    )
