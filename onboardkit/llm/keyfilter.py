"""A bounded filter that tells which 64-bit keys may be in a table.

The filter is a bit array of fixed size, so it can be sent to every task
whatever the table's size. It lets through every key of the table and some
others; a join after it decides exactly. With more keys than bits it lets
everything through, and the join does all the work.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Size of the bit array: 2 to this power bits, 4 MB.
FILTER_BITS = 25


def key_filter(keys: DataFrame, column: str, bits: int = FILTER_BITS) -> np.ndarray:
    """Bits of the keys in ``column``, 64 to a word; aggregated on the executors."""
    slot = F.shiftrightunsigned(F.col(column), 64 - bits)
    words = keys.groupBy(F.shiftright(slot, 6).alias("word")).agg(
        F.expr(f"bit_or(shiftleft(1L, cast(shiftrightunsigned({column}, {64 - bits}) & 63 as int)))")
        .alias("bits"))
    out = np.zeros(1 << (bits - 6), np.uint64)
    found = words.toArrow()
    out[found["word"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)
    return out


def may_contain(words: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """For each unsigned key, whether it may be in the table the filter was built on."""
    slot = keys >> np.uint64(64 - (int(len(words)).bit_length() - 1) - 6)
    return (words[(slot >> np.uint64(6)).astype(np.int64)] >> (slot & np.uint64(63))) & np.uint64(1) > 0
