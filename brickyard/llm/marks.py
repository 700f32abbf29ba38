"""Telling tasks which keys matter, in a table of the same size for any number of keys.

A bit is set for the low bits of every key.  Tasks then pass on few rows that
no key needs, and a join on the keys drops the rest of these.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# 2 ** 26 bits are 8 MB.
BITS = 26


def key_marks(keys: DataFrame, column: str) -> np.ndarray:
    """The table for the 64-bit keys in ``column``."""
    low = F.col(column).bitwiseAND(F.lit((1 << BITS) - 1))
    cells = keys.select(F.shiftright(low, 6).alias("cell"), F.expr(f"shiftleft(1L, cast({column} & 63 as int))").alias("bits"))
    found = cells.groupBy("cell").agg(F.bit_or("bits").alias("bits")).toArrow()
    marks = np.zeros(1 << (BITS - 6), np.uint64)
    marks[np.asarray(found["cell"])] = np.asarray(found["bits"]).view(np.uint64)
    return marks


def is_marked(marks: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether the table has a key like each of these unsigned ones; true for all that are in it."""
    low = keys & np.uint64((1 << BITS) - 1)
    return (marks[low >> np.uint64(6)] >> (low & np.uint64(63)) & np.uint64(1)).astype(bool)
