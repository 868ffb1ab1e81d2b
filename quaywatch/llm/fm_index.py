"""An FM-index over the passages of one shard, with vectorized batch queries.

The index stores neither the text nor its suffix array. It holds the Burrows-Wheeler transform in a compressed
wavelet tree, plus each suffix's owner id and the longest common prefix (LCP) array. Matching statistics follow
Ohlebusch, Gog and Kügel, "Computing Matching Statistics and Maximal Exact Matches on Compressed Full-Text
Indexes" (2010): extend a match to the left by backward search, and shorten it on the right when that fails.
"""

from __future__ import annotations

import numpy as np

SEPARATOR = 0


class WaveletTree:
    """A Huffman-shaped wavelet tree with one bit vector per level, using less than entropy + 1 bits per symbol.

    Each level's nodes are stored contiguously with the leaves last, so the next level can simply truncate
    them. Frequent words therefore need less space and fewer traversal steps.
    """

    def __init__(self, symbols: np.ndarray, alphabet_size: int):
        self._lengths = _huffman_lengths(np.bincount(symbols, minlength=alphabet_size))
        self._codes = _assign_wavelet_codes(self._lengths)
        self._levels: list[tuple[np.ndarray, np.ndarray, int]] = []
        codes = self._codes[symbols]
        for bit, size in enumerate(_count_lengths_exceeding(self._lengths[symbols])):
            codes = codes[:size]
            is_set = (codes >> bit & 1).astype(np.bool_)
            words = np.packbits(
                np.pad(is_set, (0, 64 - size % 64)), bitorder="little"
            ).view("<u8")
            counts = np.bitwise_count(words).astype(np.int32)
            self._levels.append(
                (
                    words,
                    np.cumsum(counts, dtype=np.int32) - counts,
                    size - int(counts.sum()),
                )
            )
            codes = np.concatenate([codes.compress(~is_set), codes.compress(is_set)])
        self._leaf_starts = self._descend(
            np.arange(alphabet_size), np.zeros(alphabet_size, np.int64)
        )

    @property
    def bits(self) -> int:
        """The total size of the bit vectors, in bits."""
        return sum(64 * len(words) for words, _, _ in self._levels)

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of each symbol before its position. `positions` may have multiple rows."""
        return self._descend(symbols, positions) - self._leaf_starts[symbols]

    def _descend(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        lengths = self._lengths[symbols]
        longest_first = np.argsort(-lengths, kind="stable")
        codes = self._codes[symbols[longest_first]]
        positions = positions.take(longest_first, axis=-1)
        for bit, ((words, ones_before, zeros), count) in enumerate(
            zip(self._levels, _count_lengths_exceeding(lengths))
        ):
            active = positions[..., :count]
            word_idx = active >> 6
            ones = ones_before[word_idx] + np.bitwise_count(
                words[word_idx] & ((1 << (active & 63)) - 1).view(np.uint64)
            )
            active[...] = np.where(
                codes[:count] >> bit & 1, zeros + ones, active - ones
            )
        leaf_positions = np.empty_like(positions)
        leaf_positions[..., longest_first] = positions
        return leaf_positions


def _huffman_lengths(counts: np.ndarray) -> np.ndarray:
    """Compute Huffman code lengths. Each pass pairs all subtrees no heavier than the two lightest combined."""
    weights = counts
    subtrees = np.arange(len(counts))
    lengths = np.zeros(len(counts), np.int8)
    while len(weights) > 1:
        order = np.argsort(weights, kind="stable")
        weights = weights[order]
        subtrees = np.argsort(order)[subtrees]
        n_paired = np.searchsorted(weights, weights[0] + weights[1], "right") // 2 * 2
        lengths += subtrees < n_paired
        subtrees = np.where(
            subtrees < n_paired, subtrees // 2, subtrees - n_paired // 2
        )
        weights = np.concatenate(
            [weights[:n_paired:2] + weights[1:n_paired:2], weights[n_paired:]]
        )
    return lengths


def _assign_wavelet_codes(lengths: np.ndarray) -> np.ndarray:
    """Assign LSB-first prefix codes of the given lengths so that leaves come last on each level."""
    codes = np.zeros(len(lengths), np.int64)
    nodes = np.zeros(1, np.int64)
    for bit in range(lengths.max()):
        is_leaf = lengths == bit + 1
        nodes, codes[is_leaf] = np.split(
            np.concatenate([nodes, nodes | 1 << bit]), [2 * len(nodes) - is_leaf.sum()]
        )
    return codes


def _count_lengths_exceeding(lengths: np.ndarray) -> list[int]:
    """Count the lengths greater than k, for each k from 0 to the maximum length."""
    return (len(lengths) - np.cumsum(np.bincount(lengths))).tolist()


class FmIndex:
    """An FM-index over SEPARATOR-terminated passages. `owner_ids` holds one id per text position.

    Symbols must be less than `alphabet_size`. Matches never cross a separator.
    """

    def __init__(self, text: np.ndarray, owner_ids: np.ndarray, alphabet_size: int):
        suffix_array, lcp = _build_suffix_array(text)
        self._size = len(text)
        self._preceding = WaveletTree(text[suffix_array - 1], alphabet_size)
        counts = np.bincount(text, minlength=alphabet_size)
        self._first_row = np.cumsum(counts) - counts
        self._shared = np.concatenate([[-1], lcp, [-1]]).astype(
            np.min_scalar_type(-lcp.max(initial=0) - 1)
        )
        self._least_owners = _build_min_tree(
            owner_ids[suffix_array].astype(np.min_scalar_type(owner_ids.max()))
        )
        self._least_shared = _build_min_tree(self._shared)

    def matching_statistics(
        self, queries: np.ndarray, limits: np.ndarray
    ) -> np.ndarray:
        """Return the longest match length from each query position, among passages with an owner id below the limit.

        `queries` holds concatenated SEPARATOR-terminated passages, and `limits` holds one limit per passage.
        """
        statistics = np.zeros(len(queries), np.int32)
        positions = np.flatnonzero(queries == SEPARATOR) - 1
        intervals = np.tile([[0], [self._size]], len(positions))
        lengths = np.zeros(len(positions), np.int64)
        while len(active := np.flatnonzero(queries[positions] != SEPARATOR)):
            positions = positions[active]
            intervals = intervals[:, active]
            lengths = lengths[active]
            limits = limits[active]
            symbols = queries[positions]
            extended = self._first_row[symbols] + self._preceding.rank(
                symbols, intervals
            )
            found = self._has_owner_below(*extended, limits)
            must_shorten = ~found & (lengths > 0)
            intervals = np.where(found, extended, intervals)
            lengths = lengths + found
            intervals[:, must_shorten], lengths[must_shorten] = self._parent(
                *intervals[:, must_shorten]
            )
            statistics[positions] = lengths
            positions = positions - ~must_shorten
        return statistics

    def _has_owner_below(
        self, starts: np.ndarray, ends: np.ndarray, limits: np.ndarray
    ) -> np.ndarray:
        found = np.zeros(len(starts), np.bool_)
        active = np.flatnonzero(starts < ends)
        starts, ends = starts[active], ends[active]
        for minima in self._least_owners:
            found[active] = hit = (
                np.minimum(minima[starts], minima[ends - 1]) < limits[active]
            )
            starts, ends = (starts + 1) // 2, ends // 2
            if not len(unresolved := np.flatnonzero(~hit & (starts < ends))):
                break
            active = active[unresolved]
            starts = starts[unresolved]
            ends = ends[unresolved]
        return found

    def _parent(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the LCP interval and length of each match's longest prefix that occurs more often than the match."""
        lengths = np.maximum(self._shared[starts], self._shared[ends])
        intervals = np.tile([[0], [self._size]], len(starts))
        non_root = np.flatnonzero(lengths > 0)
        intervals[0, non_root] = self._nearest_sharing_less(
            starts[non_root], lengths[non_root], -1
        )
        intervals[1, non_root] = self._nearest_sharing_less(
            ends[non_root], lengths[non_root], 1
        )
        return intervals, np.maximum(lengths, 0)

    def _nearest_sharing_less(
        self, rows: np.ndarray, lengths: np.ndarray, direction: int
    ) -> np.ndarray:
        """Search from each row (inclusive) in `direction` for the first row with an LCP value below `lengths`."""
        rows, active_by_level = rows.copy(), [np.arange(len(rows))]
        while len(active := active_by_level[-1]):
            active = active[
                self._least_shared[len(active_by_level) - 1][rows[active]]
                >= lengths[active]
            ]
            rows[active] = (rows[active] + direction) // 2
            active_by_level.append(active)
        for minima, active in reversed(
            list(zip(self._least_shared, active_by_level[1:]))
        ):
            near_child = np.minimum(2 * rows[active] + (direction < 0), len(minima) - 1)
            rows[active] = near_child + direction * (
                minima[near_child] >= lengths[active]
            )
        return rows


def _build_min_tree(values: np.ndarray) -> list[np.ndarray]:
    """Build a range-minimum tree as a list of levels, each holding the pairwise minima of the previous one."""
    levels = [values]
    while len(values) > 1:
        values = np.minimum.reduceat(values, np.arange(0, len(values), 2))
        levels.append(values)
    return levels


def _build_suffix_array(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build the suffix array by prefix doubling and return it with its LCP array.

    Each separator is treated as a unique symbol, so the number of passes depends only on the longest passage.
    """
    size = len(text)
    separator_counts = np.cumsum(text == SEPARATOR)
    keys = np.where(text == SEPARATOR, separator_counts, text + separator_counts[-1])
    ranks_by_pass = []
    while True:
        suffix_array = np.argsort(keys)
        ranks = np.zeros(size, np.int32)
        ranks[suffix_array[1:]] = np.cumsum(np.diff(keys[suffix_array]) != 0)
        if ranks[suffix_array[-1]] == size - 1:
            break
        keys = ranks.astype(np.int64) * size + np.roll(
            ranks, -(1 << len(ranks_by_pass))
        )
        ranks_by_pass.append(ranks)
    lcp = np.zeros(size - 1, np.int64)
    for power, ranks in reversed(list(enumerate(ranks_by_pass))):
        lcp += (ranks[suffix_array[:-1] + lcp] == ranks[suffix_array[1:] + lcp]) * (
            1 << power
        )
    return suffix_array, lcp
