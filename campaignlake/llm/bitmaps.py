"""Fixed-size sets of hashed keys, small enough to go to every task.

A bitmap answers "perhaps" or "no". The more keys it holds, the fewer others it
rules out, so it may only save work: what passes still has to meet its partner
in a join or a group.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# 8 MB, whatever the size of the table.
SLOTS = 1 << 26


def slot(key: Column | str) -> Column:
    """The slot of any key, for the rows to look up."""
    return F.pmod(F.xxhash64(key), F.lit(SLOTS))


def bitmap_of(slots: DataFrame, column: str = "slot"):
    """A bit for every slot (0 to SLOTS - 1) in ``column``, as an array of bytes."""
    import numpy as np

    # These functions count from 1.
    at = F.col(column) + 1
    parts = slots.groupBy(F.bitmap_bucket_number(at).alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(at)).alias("bits")
    )
    bitmap = np.zeros(SLOTS // 8, np.uint8)
    for row in parts.collect():
        start = (row.bucket - 1) * 4096
        bitmap[start : start + len(row.bits)] = np.frombuffer(row.bits, np.uint8)
    return bitmap


def lookup(bitmap, slots):
    """Whether each slot (an array) has its bit."""
    return (bitmap[slots >> 3] >> (slots & 7) & 1).astype(bool)
