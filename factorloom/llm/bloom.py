"""Bit tables built by Spark and queried in tasks. Their size is fixed up front, so they are safe to broadcast."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, expr, shiftright, shiftrightunsigned

# Offsets of the six-bit hash fields that select which bits to set. The upper 32 bits of the hash select the slot.
_BIT_SHIFTS = (0, 6, 12, 18)


def slot_indices(hashes: np.ndarray, num_slots: int) -> np.ndarray:
    """Map each hash to a slot index in ``[0, num_slots)``. The hashes must be well mixed."""
    return ((hashes >> 32) * num_slots >> 32).view(np.int64)


def with_bits_set(
    table: np.ndarray, hashes_df: DataFrame, bitmask: Column
) -> np.ndarray:
    """Return a copy of the table with each row's ``bitmask`` ORed into the slot for its ``hash``."""
    slot = shiftright(shiftrightunsigned("hash", 32) * len(table), 32)
    slots, slot_masks = (
        column.to_numpy()
        for column in hashes_df.groupBy(slot).agg(bit_or(bitmask)).toArrow().columns
    )
    updated_table = table.copy()
    updated_table[slots] |= slot_masks.astype(table.dtype)
    return updated_table


@dataclass(frozen=True)
class BloomFilter:
    """A blocked Bloom filter over 64-bit hashes. The false positive rate grows as the filter fills."""

    slots: np.ndarray

    @classmethod
    def empty(cls, size_bytes: int) -> "BloomFilter":
        return cls(np.zeros(max(size_bytes // 8, 1), np.uint64))

    def including(self, hashes_df: DataFrame) -> "BloomFilter":
        """Return a copy of this filter with the values of the ``hash`` column added."""
        bitmask_sql = " | ".join(
            f"shiftleft(1L, int(shiftright(hash, {shift}) & 63))"
            for shift in _BIT_SHIFTS
        )
        return BloomFilter(with_bits_set(self.slots, hashes_df, expr(bitmask_sql)))

    def holds(self, hashes: np.ndarray) -> np.ndarray:
        slots = self.slots[slot_indices(hashes, len(self.slots))]
        is_member = np.ones_like(hashes)
        for shift in _BIT_SHIFTS:
            is_member &= slots >> (hashes >> shift & 63)
        return is_member.astype(bool)
