"""Tests for the token ID cache against uncached encoding."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from quaywatch.llm.unit_cache import TOKEN_ID_DTYPE, UnitCache


def code_points(units: list[str]) -> list[bytes]:
    """Encode each non-space character as its code point, as a stub for a real tokenizer."""
    return [
        np.array([ord(char) for char in unit if char != " "], TOKEN_ID_DTYPE).tobytes()
        for unit in units
    ]


@pytest.mark.parametrize("slot_bits", [1, 4, 12])
def test_returns_correct_ids_for_colliding_long_and_padded_units(slot_bits):
    rng = random.Random(slot_bits)
    cache = UnitCache(0x10FFFF, slot_bits)
    units = ["a", "a\0", "\0", " ", "é", "😀", "a" * 10, "a" * 11, "b" * 300]
    units += [
        " " * num_spaces + suffix
        for num_spaces in (21, 22, 23, 24, 279)
        for suffix in "xy"
    ]
    for _ in range(60):
        batch = rng.sample(units, rng.randrange(len(units) + 1))
        assert cache.ids_of(
            pa.array(batch, pa.string()), code_points
        ).to_pylist() == code_points(batch)


def test_cache_hits_skip_encoding():
    cache, calls = UnitCache(255), []

    def encode(units: list[str]) -> list[bytes]:
        calls.append(units)
        return code_points(units)

    for units in ([" ship", " port"], [" quay", " port", " ship"], []):
        assert cache.ids_of(
            pa.array(units, pa.string()), encode
        ).to_pylist() == code_points(units)
    assert calls == [[" ship", " port"], [" quay"], []]
