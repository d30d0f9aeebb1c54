"""Seeded, content-based pseudo-random draws.

A draw depends only on the seed and the hashed values, never on partitioning or
row order, so reruns keep the same rows and identical rows share one fate.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Stands for a null field inside a hash, so (a, null) and (null, a) differ.
_NULL_MARK = "\u0000<null>"


def unit_hash(seed: int, *cols: Column) -> Column:
    """A uniform draw in [0, 1) from the 64-bit xxHash of ``seed`` and ``cols``."""
    parts = [F.lit(seed)] + [F.coalesce(c.cast("string"), F.lit(_NULL_MARK)) for c in cols]
    return F.shiftrightunsigned(F.xxhash64(*parts), 11).cast("double") / float(1 << 53)
