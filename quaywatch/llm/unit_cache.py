"""A cache of token ids for recently seen words, stored in fixed-size arrays independent of the corpus size."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from quaywatch.llm.arrays import (
    counts_to_offsets,
    from_byte_buffer,
    to_byte_buffer,
    mix64,
    expand_group_indices,
)

TOKEN_ID_DTYPE = np.dtype("<u4")

# 2**20 slots use 45 MB for a vocabulary of up to 65,536 ids.
SLOT_BITS = 20
_KEY_BYTES = 24
_IDS_PER_SLOT = 10


class UnitCache:
    """A direct-mapped cache from text units to token ids.

    A unit's hash selects its slot, and a byte comparison confirms a hit. Units too long for a slot are never cached.
    """

    def __init__(self, largest_id: int, slot_bits: int = SLOT_BITS):
        self._slot_bits = slot_bits
        self._keys = np.zeros((1 << slot_bits, _KEY_BYTES // 8), np.uint64)
        self._ids = np.zeros(
            (1 << slot_bits, _IDS_PER_SLOT), np.min_scalar_type(largest_id)
        )
        self._counts = np.zeros(1 << slot_bits, np.uint8)

    def ids_of(
        self, units: pa.Array, encode: Callable[[list[str]], list[bytes]]
    ) -> pa.Array:
        """Return each unit's token ids as bytes, passing only cache misses to `encode`. Units must be non-empty."""
        keys = _build_cache_keys(units)
        slots = (
            mix64(keys[:, 0] ^ mix64(keys[:, 1] ^ mix64(keys[:, 2])))
            >> 64 - self._slot_bits
        ).view(np.int64)
        is_hit = (self._keys[slots] == keys).all(axis=1)
        cached = self._read(slots[is_hit])
        encoded = pa.array(
            encode(units.filter(~is_hit).to_numpy(zero_copy_only=False).tolist()),
            pa.large_binary(),
        )
        self._write(slots[~is_hit], keys[~is_hit], encoded)
        indices = (
            np.where(is_hit, np.cumsum(is_hit), len(cached) + np.cumsum(~is_hit)) - 1
        )
        return pa.concat_arrays([cached, encoded]).take(indices)

    def _read(self, slots: np.ndarray) -> pa.Array:
        counts = self._counts[slots]
        ids = self._ids[slots][np.arange(_IDS_PER_SLOT) < counts[:, None]].astype(
            TOKEN_ID_DTYPE
        )
        return from_byte_buffer(
            ids, counts_to_offsets(counts) * TOKEN_ID_DTYPE.itemsize, pa.binary()
        ).cast(pa.large_binary())

    def _write(self, slots: np.ndarray, keys: np.ndarray, encoded: pa.Array) -> None:
        data, offsets = to_byte_buffer(encoded)
        starts = offsets // TOKEN_ID_DTYPE.itemsize
        counts = np.diff(offsets) // TOKEN_ID_DTYPE.itemsize
        cacheable = np.flatnonzero(
            (keys.view(np.uint8)[:, -1] < _KEY_BYTES) & (counts <= _IDS_PER_SLOT)
        )
        slots, first_indices = np.unique(slots[cacheable], return_index=True)
        selected = cacheable[first_indices]
        rows, positions = expand_group_indices(counts[selected])
        self._keys[slots], self._counts[slots] = keys[selected], counts[selected]
        self._ids[slots[rows], positions] = data.view(TOKEN_ID_DTYPE)[
            starts[selected[rows]] + positions
        ]


def _build_cache_keys(units: pa.Array) -> np.ndarray:
    """Build a fixed-width key for each unit: its zero-padded prefix, with its capped length in the last byte."""
    data, offsets = to_byte_buffer(units)
    lengths = np.minimum(np.diff(offsets), _KEY_BYTES).astype(np.uint8)
    keys = sliding_window_view(np.pad(data, (0, _KEY_BYTES)), _KEY_BYTES)[offsets[:-1]]
    keys *= np.arange(_KEY_BYTES, dtype=np.uint8) < lengths[:, None]
    keys[:, -1] = lengths
    return keys.view(np.uint64)
