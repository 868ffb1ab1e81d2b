"""Arithmetic coding of token id blocks with an adaptive mixture of order-0, order-1 and order-2 context models.

An id's probability is `w0 * (its relative frequency so far) + w1 * [the previous id predicts it] + w2 * [the
previous two predict it]`. Weights are learned for each combination of the two predictors' confidence levels.

Range coding is sequential, so the block is split into lanes for vectorization. Each lane has its own coder, and
all run in lockstep as numpy vectors. They share one model, which starts untrained and is updated between segments.
The decoder applies the same updates from the decoded symbols. Integer-only arithmetic keeps results portable.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from quaywatch.llm.arrays import counts_to_offsets

LANE_IDS = 512
MAX_SEGMENT_LENGTH = 32

_WEIGHT_BITS = 8
_PAIR_BITS = 16
_CONFIDENCE_LEVELS = 12
_WORD = 1 << 32
_HEADER = struct.Struct("<QI")


class _SuccessorPredictor:
    """Tracks the predicted next symbol for each context, with a confidence level based on its hit rate."""

    def __init__(self, n_contexts: int):
        self.guess = np.zeros(n_contexts, np.int64)
        self.trust = np.zeros(n_contexts, np.int16)
        self._tries = np.zeros(n_contexts, np.int32)
        self._hits = np.zeros(n_contexts, np.int32)

    def learn(
        self, contexts: np.ndarray, symbols: np.ndarray, hit_mask: np.ndarray
    ) -> None:
        self._tries += np.bincount(contexts, minlength=len(self.guess))
        self._hits += np.bincount(
            contexts[np.flatnonzero(hit_mask)], minlength=len(self.guess)
        )
        latest_symbols = self.guess.copy()
        latest_symbols[contexts] = symbols
        stale_contexts = np.flatnonzero(self._tries > 12 * self._hits)
        self.guess[stale_contexts] = latest_symbols[stale_contexts]
        self._tries[stale_contexts] = self._hits[stale_contexts] = 0
        self.trust[:] = _CONFIDENCE_LEVELS * self._hits // (self._tries + 2) + (
            self._hits > 0
        )


class _SymbolDistribution(NamedTuple):
    """Per-lane distribution: order-0 frequencies times `scale`, plus extra mass on the two predicted symbols."""

    scale: np.ndarray
    guess1: np.ndarray
    mass1: np.ndarray
    guess2: np.ndarray
    mass2: np.ndarray


class _Model:
    """Adaptive weighted mixture of the three predictors over an alphabet of `size` symbols."""

    def __init__(self, size: int):
        self._share_bits = max(16, size.bit_length() + 2)
        self.bits = self._share_bits + _WEIGHT_BITS
        if self.bits > 32:
            raise ValueError(f"{size} distinct ids are too many for one block")
        self._counts = np.ones(size, np.int64)
        self._order1 = _SuccessorPredictor(size)
        self._order2 = _SuccessorPredictor(1 << _PAIR_BITS)
        self._credit = np.tile([8, 1, 1], ((_CONFIDENCE_LEVELS + 1) ** 2, 1))
        self._normalize()

    def _normalize(self) -> None:
        self._shares = _normalize_counts(self._counts[None], 1 << self._share_bits)[0]
        self._below = np.cumsum(self._shares) - self._shares
        weights = _normalize_counts(self._credit, 1 << _WEIGHT_BITS).T
        self._scale, self._mass1, self._mass2 = weights[0].copy(), *(
            weights[1:] << self._share_bits
        )
        self._symbol_at = None

    def _state(self, prev1: np.ndarray, pair_hash: np.ndarray) -> np.ndarray:
        return (
            self._order1.trust[prev1] * (_CONFIDENCE_LEVELS + 1)
            + self._order2.trust[pair_hash]
        ).astype(np.intp)

    def forecast(self, prev2: np.ndarray, prev1: np.ndarray) -> _SymbolDistribution:
        pair_hash = _hash_pair(prev2, prev1)
        state = self._state(prev1, pair_hash)
        pred1 = self._order1.guess[prev1]
        pred2 = self._order2.guess[pair_hash]
        return _SymbolDistribution(
            self._scale[state], pred1, self._mass1[state], pred2, self._mass2[state]
        )

    def interval(
        self, distribution: _SymbolDistribution, symbols: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and width of each symbol's interval within `[0, 2**bits)`."""
        scale, pred1, mass1, pred2, mass2 = distribution
        start = (
            scale * self._below[symbols]
            + mass1 * (pred1 < symbols)
            + mass2 * (pred2 < symbols)
        )
        width = (
            scale * self._shares[symbols]
            + mass1 * (pred1 == symbols)
            + mass2 * (pred2 == symbols)
        )
        return start.view(np.uint64), width.view(np.uint64)

    def symbols_at(
        self, distribution: _SymbolDistribution, points: np.ndarray
    ) -> np.ndarray:
        """Invert `interval` by subtracting the two extra masses and looking up the result in the order-0 table."""
        if self._symbol_at is None:
            self._symbol_at = np.repeat(
                np.arange(len(self._shares), dtype=np.int32), self._shares
            )
        scale, pred1, mass1, pred2, mass2 = distribution
        offset1 = points - scale * self._below[pred1] - mass2 * (pred2 < pred1)
        offset2 = points - scale * self._below[pred2] - mass1 * (pred1 <= pred2)
        order0_points = (
            points
            - np.minimum(np.maximum(offset1, 0), mass1)
            - np.minimum(np.maximum(offset2, 0), mass2)
        )
        return self._symbol_at[order0_points // scale]

    def learn(self, rows: np.ndarray) -> None:
        """Update the model from a segment of symbols. The first two rows only provide context."""
        prev1 = rows[1:-1].ravel()
        symbols = rows[2:].ravel()
        pair_hash = _hash_pair(rows[:-2].ravel(), prev1)
        hit1 = self._order1.guess[prev1] == symbols
        hit2 = self._order2.guess[pair_hash] == symbols
        best_order = np.maximum(hit1.view(np.uint8), 2 * hit2.view(np.uint8))
        order_counts = np.bincount(
            3 * self._state(prev1, pair_hash) + best_order, minlength=self._credit.size
        )
        self._credit += order_counts.reshape(-1, 3) - self._credit // 4
        self._counts += 4 * np.bincount(symbols, minlength=len(self._counts))
        self._order1.learn(prev1, symbols, hit1)
        self._order2.learn(pair_hash, symbols, hit2)
        self._normalize()


def _hash_pair(prev2: np.ndarray, prev1: np.ndarray) -> np.ndarray:
    return (prev2 * 40503 + prev1) & (1 << _PAIR_BITS) - 1


def _normalize_counts(counts: np.ndarray, total: int) -> np.ndarray:
    """Scale each row of counts to approximately proportional positive integers that sum to `total`."""
    freqs = counts * (total - counts.shape[1]) // counts.sum(axis=1, keepdims=True) + 1
    freqs[np.arange(len(freqs)), freqs.argmax(axis=1)] += total - freqs.sum(axis=1)
    return freqs


def _grid_shape(count: int) -> tuple[int, int]:
    lanes = -(-count // LANE_IDS)
    return lanes, -(-count // lanes)


def _iter_predictions(
    model: _Model, grid: np.ndarray
) -> Iterator[tuple[int, _SymbolDistribution]]:
    """Yield each row's index and distribution, skipping the two padding rows. Model updates use only earlier rows."""
    segment_start, segment_length = 2, 1
    for row in range(2, len(grid)):
        if row == segment_start + segment_length:
            model.learn(grid[segment_start - 2 : row])
            segment_start = row
            segment_length = min(2 * segment_length, MAX_SEGMENT_LENGTH)
        yield row, model.forecast(grid[row - 2], grid[row - 1])


def encode(ids: np.ndarray) -> bytes:
    """Encode a non-empty id array as a header with the id count, the alphabet, the lane lengths and the lane data."""
    alphabet_mask = np.bincount(ids) > 0
    lanes, steps = _grid_shape(len(ids))
    grid = np.zeros((2 + steps, lanes), np.int64)
    grid[2:] = np.resize(
        (np.cumsum(alphabet_mask, dtype=np.int32) - 1)[ids], (lanes, steps)
    ).T
    model = _Model(int(alphabet_mask.sum()))

    low, range_size = np.zeros(lanes, np.uint64), np.full(lanes, 2**64 - 1, np.uint64)
    pending = np.zeros(lanes, np.uint64)
    words = np.zeros((lanes, steps + 3), np.uint64)
    word_counts = np.zeros(lanes, np.intp)

    def renormalize(lane_indices: np.ndarray) -> None:
        positions = word_counts[lane_indices]
        lane_low = low[lane_indices]
        words[lane_indices, positions], word_counts[lane_indices] = (
            pending[lane_indices],
            positions + 1,
        )
        pending[lane_indices], low[lane_indices] = lane_low >> 32, lane_low << 32
        range_size[lane_indices] <<= 32

    for row, distribution in _iter_predictions(model, grid):
        start, width = model.interval(distribution, grid[row])
        range_size >>= model.bits
        start *= range_size
        low += start
        pending += low < start
        range_size *= width
        renormalize(np.flatnonzero(range_size < _WORD))
    for _ in range(3):
        renormalize(np.arange(lanes))

    # Drop each lane's first word (the initial zero), then propagate carries to the preceding words.
    code = words[:, 1:][np.arange(1, steps + 3) < word_counts[:, None]]
    while len(carry_indices := np.flatnonzero(code >= _WORD)):
        code[carry_indices] -= _WORD
        code[carry_indices - 1] += 1
    alphabet = zlib.compress(np.packbits(alphabet_mask))
    lengths = (word_counts - 1).astype("<u2")
    return b"".join(
        [
            _HEADER.pack(len(ids), len(alphabet)),
            alphabet,
            lengths.tobytes(),
            code.astype("<u4").tobytes(),
        ]
    )


def decode(data: bytes) -> np.ndarray:
    """Decode a block produced by `encode` into the original token ids."""
    count, alphabet_bytes = _HEADER.unpack_from(data)
    alphabet_bitmap = np.frombuffer(
        zlib.decompress(data[_HEADER.size : _HEADER.size + alphabet_bytes]), np.uint8
    )
    alphabet = np.flatnonzero(np.unpackbits(alphabet_bitmap)).astype("<u4")
    lanes, steps = _grid_shape(count)
    lengths = np.frombuffer(data, "<u2", lanes, _HEADER.size + alphabet_bytes)
    code = np.frombuffer(
        data, "<u4", offset=_HEADER.size + alphabet_bytes + lengths.nbytes
    )
    grid = np.zeros((2 + steps, lanes), np.int64)
    model = _Model(len(alphabet))

    cursor = counts_to_offsets(lengths)[:-1] + 2
    range_offset = code[cursor - 2].astype(np.uint64) << 32 | code[cursor - 1]
    range_size = np.full(lanes, 2**64 - 1, np.uint64)
    for row, distribution in _iter_predictions(model, grid):
        range_size >>= model.bits
        grid[row] = model.symbols_at(
            distribution, (range_offset // range_size).view(np.int64)
        )
        start, width = model.interval(distribution, grid[row])
        range_offset -= start * range_size
        range_size *= width
        refill_lanes = np.flatnonzero(range_size < _WORD)
        positions = cursor[refill_lanes]
        range_offset[refill_lanes], cursor[refill_lanes] = (
            range_offset[refill_lanes] << 32 | code[positions],
            positions + 1,
        )
        range_size[refill_lanes] <<= 32
    return alphabet[grid[2:]].T.ravel()[:count]
