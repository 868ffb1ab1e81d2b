"""Greedy string tiling with running Karp-Rabin matching (Wise, 1993)."""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import groupby
from typing import NamedTuple

_HASH_BASE = 1_000_003
_HASH_MODULUS = (1 << 61) - 1

Tokens = list[int | None]


class Tile(NamedTuple):
    """A match of `length` tokens, with its start positions in the pattern and the text."""

    in_pattern: int
    in_text: int
    length: int


def greedy_string_tiling(
    pattern: Sequence[int | None], text: Sequence[int | None], min_match: int
) -> list[Tile]:
    """Repeatedly mark the longest common run of unmarked tokens, down to length `min_match`. None never matches.

    Ties are broken by earliest position in the pattern, then in the text. Runs are found by hashing windows of
    a search length that starts at the shorter input's length and halves, so long matches take a single scan.
    """
    n_unmarked = search_length = min(len(pattern), len(text))
    pattern, text, tiles = [*pattern, None], [*text, None], []
    while search_length >= min_match:
        heap = sorted(_find_maximal_matches(pattern, text, search_length))
        while heap:
            negative_length, pattern_pos, text_pos = heapq.heappop(heap)
            length = -negative_length
            unmarked = [
                None not in pair
                for pair in zip(
                    pattern[pattern_pos : pattern_pos + length],
                    text[text_pos : text_pos + length],
                )
            ]
            if all(unmarked):
                pattern[pattern_pos : pattern_pos + length] = text[
                    text_pos : text_pos + length
                ] = [None] * length
                tiles.append(Tile(pattern_pos, text_pos, length))
                n_unmarked -= length
                continue
            for is_unmarked, offsets in groupby(range(length), unmarked.__getitem__):
                if is_unmarked and len(run := list(offsets)) >= search_length:
                    heapq.heappush(
                        heap, (-len(run), pattern_pos + run[0], text_pos + run[0])
                    )
        search_length = min(
            n_unmarked, search_length - 1, max(search_length // 2, min_match)
        )
    return tiles


def _find_maximal_matches(
    pattern: Tokens, text: Tokens, search_length: int
) -> Iterator[tuple[int, int, int]]:
    """Yield (-length, pattern position, text position) for each maximal match of at least `search_length` tokens."""
    positions_by_hash = defaultdict(list)
    for pattern_pos, window_hash in _rolling_hashes(pattern, search_length):
        positions_by_hash[window_hash].append(pattern_pos)
    for text_pos, window_hash in _rolling_hashes(text, search_length):
        for pattern_pos in positions_by_hash.get(window_hash, ()):
            if (
                pattern[pattern_pos - 1] is not None
                and pattern[pattern_pos - 1] == text[text_pos - 1]
            ):
                continue
            length = 0
            while (
                pattern[pattern_pos + length] is not None
                and pattern[pattern_pos + length] == text[text_pos + length]
            ):
                length += 1
            if length >= search_length:
                yield -length, pattern_pos, text_pos


def _rolling_hashes(tokens: Tokens, length: int) -> Iterator[tuple[int, int]]:
    """Yield the start position and rolling hash of each window that contains no marked token."""
    outgoing_weight = pow(_HASH_BASE, length, _HASH_MODULUS)
    window_hash = 0
    run_length = 0
    for pos, token in enumerate(tokens):
        if token is None:
            window_hash = run_length = 0
            continue
        window_hash = (
            window_hash * _HASH_BASE
            + token
            - (tokens[pos - length] * outgoing_weight if run_length >= length else 0)
        ) % _HASH_MODULUS
        run_length += 1
        if run_length >= length:
            yield pos - length + 1, window_hash
