"""Filters of fixed size over sets of hashes of any size."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: 8 MB, whatever the set; 1 in 100 other hashes passes at 700,000 members.
FILTER_BITS = 1 << 26


def bit_filter(hashes: DataFrame, column: str) -> np.ndarray:
    """A bitmap with a bit set for every hash in a column of longs. Executors
    put the words together; at most FILTER_BITS / 64 of them are collected.

    A fuller bitmap lets more other hashes pass, never fewer members: use it
    to leave out work early, not to decide."""
    bit = F.col(column).bitwiseAND(F.lit(FILTER_BITS - 1))
    words = hashes.groupBy(F.shiftright(bit, 6).alias("word")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("bigint"), bit.bitwiseAND(F.lit(63)).cast("int"))).alias("bits")
    )
    table = words.toArrow()
    bitmap = np.zeros(FILTER_BITS >> 6, np.uint64)
    bitmap[table["word"].to_numpy()] = table["bits"].to_numpy().view(np.uint64)
    return bitmap


def passes(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether each unsigned 64-bit hash may be in the set."""
    bit = hashes & np.uint64(FILTER_BITS - 1)
    return ((bitmap[(bit >> np.uint64(6)).astype(np.int64)] >> (bit & np.uint64(63))) & np.uint64(1)).astype(bool)
