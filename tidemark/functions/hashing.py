"""Bit offset of a user id in a per-window visitor bitmap.

The offset is a multiplicative string hash over the decimal text of the id:
``h = h * 61 + code(c)`` for each character, wrapped to a signed 32-bit
integer, then masked to the bitmap size.  Because the mask keeps only low
bits and the bitmap size is a power of two no larger than 2^32, reducing
modulo the size after every step gives the same value and never overflows.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Multiplier and bitmap size used by the hourly visitor bitmap.
HASH_SEED = 61
BITMAP_BITS = 1 << 29


def bitmap_offset(id_col, seed: int = HASH_SEED, bits: int = BITMAP_BITS) -> Column:
    """Offset in ``[0, bits)`` of an id, from its decimal text."""
    if bits <= 0 or bits & (bits - 1) or bits > (1 << 32):
        raise ValueError("bits must be a power of two no larger than 2^32")
    text = (F.col(id_col) if isinstance(id_col, str) else id_col).cast("string")
    return F.aggregate(
        F.split(text, ""), F.lit(0).cast("long"),
        lambda h, c: F.pmod(h * F.lit(seed) + F.ascii(c), F.lit(bits).cast("long")),
    )
