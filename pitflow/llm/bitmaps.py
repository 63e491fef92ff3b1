"""Sets of 64-bit numbers as bitmaps of a fixed size, small enough for every task.

A bitmap never denies a number of its set.  It may also accept others, the more the fuller it is, so it only saves work: what it accepts needs an exact check.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bitmap(numbers: DataFrame, size: int) -> np.ndarray:
    """One bit for each remainder modulo ``size`` (a multiple of 32768) that the numbers of a one-column table leave."""
    bit = F.pmod(F.col(numbers.columns[0]), F.lit(size)) + 1
    parts = numbers.groupBy(F.bitmap_bucket_number(bit)).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit))).collect()
    bits = np.zeros((size // 32768, 4096), dtype=np.uint8)
    for number, part in parts:
        bits[number - 1] = np.frombuffer(part, dtype=np.uint8)
    return bits.reshape(-1)


def accepted(bits: np.ndarray, numbers: np.ndarray) -> np.ndarray:
    """Which of the numbers may be in the set."""
    at = np.mod(numbers.view("<i8"), 8 * len(bits))
    return (bits[at >> 3] >> (at & 7).astype(np.uint8) & 1).astype(bool)
