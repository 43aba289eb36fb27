"""Sets of 64-bit keys as bitmaps of a fixed size: a key may seem to be in the set, but none is missed."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Bitmap:
    """Bits that travel compressed: every function that holds them is stored on each executor's disk."""

    bits: np.ndarray

    def __reduce__(self):
        return _unpack, (pa.compress(self.bits, codec="zstd", asbytes=True), len(self.bits))


def _unpack(packed: bytes, size: int) -> Bitmap:
    return Bitmap(np.frombuffer(pa.decompress(packed, size, codec="zstd"), np.uint8))


def bitmap(keys: DataFrame, bits: int) -> Bitmap:
    """The bitmap of the lowest bits of column ``key``; ``bits`` is a power of two, 32768 or more."""
    place = F.col("key").bitwiseAND(F.lit(bits - 1)) + 1
    parts = keys.groupBy(F.bitmap_bucket_number(place).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    out = np.zeros(bits // 8, np.uint8)
    for row in parts.toLocalIterator():
        out[(row["part"] - 1) * 4096 : row["part"] * 4096] = np.frombuffer(row["bits"], np.uint8)
    return Bitmap(out)


def in_bitmap(bitmap: Bitmap, keys: np.ndarray) -> np.ndarray:
    at = keys & np.uint64(8 * len(bitmap.bits) - 1)
    return (bitmap.bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 == 1
