"""A Bloom filter with a bounded size, so it is safe to broadcast."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# 2**21 cells take 16 MB. Exceeding the capacity only increases the false positive rate.
MAX_CELL_BITS = 21
_PROBE_SHIFTS = (0, 6, 12)


@dataclass(frozen=True)
class BloomFilter:
    """Blocked Bloom filter: each hash sets three bits of one 64-bit cell. No false negatives, rare false positives."""

    cells: np.ndarray

    @classmethod
    def of(cls, df: DataFrame, column: str) -> BloomFilter:
        """Build a filter from a column of well-mixed 64-bit hashes. Spark aggregates the cells; `df` is read twice."""
        index_bits = min(df.count().bit_length() + 2, MAX_CELL_BITS)
        mask_expr = " | ".join(
            f"shiftleft(1L, int(shiftright({column}, {shift}) & 63))"
            for shift in _PROBE_SHIFTS
        )
        cell_masks = (
            df.groupBy(
                F.expr(f"shiftrightunsigned({column}, {64 - index_bits}) AS cell")
            )
            .agg(F.expr(f"bit_or({mask_expr}) AS probes"))
            .toArrow()
        )
        cells = np.zeros(1 << index_bits, np.int64)
        cells[cell_masks["cell"].to_numpy()] = cell_masks["probes"].to_numpy()
        return cls(cells.view(np.uint64))

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the unsigned hashes that may be in the filter."""
        cells = self.cells[(hashes >> 65 - len(self.cells).bit_length()).view(np.int64)]
        indices = np.flatnonzero(cells)
        for shift in _PROBE_SHIFTS:
            indices = indices[
                cells[indices] >> (hashes[indices] >> shift & 63) & 1 == 1
            ]
        return indices
