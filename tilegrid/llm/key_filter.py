"""Bloom filter over a table of 64-bit hashes, used to drop non-matching keys before a shuffle."""

from __future__ import annotations

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tilegrid.llm.cluster import fetch_in_slices

# Each slot has 64 bits. A saturated filter gives more false positives, but never false negatives.
MAX_SLOTS = 2**22

_SHIFTS = (40, 46, 52)


def build_bloom_filter(df: DataFrame) -> Broadcast:
    """Build a Bloom filter over the ``key`` column and broadcast its slots."""
    slots = np.zeros(min(2 ** df.count().bit_length(), MAX_SLOTS), np.int64)
    mask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright(key, {shift}) & 63))" for shift in _SHIFTS
    )

    def aggregate_masks(keys: DataFrame) -> DataFrame:
        return keys.groupBy(expr(f"int(key & {len(slots) - 1})")).agg(
            expr(f"bit_or({mask_sql})")
        )

    for indices, masks in fetch_in_slices(df, len(slots), aggregate_masks):
        slots[indices] |= masks
    return df.sparkSession.sparkContext.broadcast(slots)


def might_contain(slots: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Test each key against the Bloom filter. False means the key is definitely absent."""
    masks = slots[keys & (len(slots) - 1)]
    all_bits_set = 1
    for shift in _SHIFTS:
        all_bits_set = all_bits_set & (masks >> (keys >> shift & 63))
    return all_bits_set.astype(bool)
