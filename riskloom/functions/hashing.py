"""Seeded, partitioning-independent pseudo-random keys.

``rand(seed)`` depends on how rows are split into partitions; a hash of the seed, a purpose
string and the row's identity does not, so draws are repeatable on any cluster layout.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def seeded_hash(seed: int, purpose: str, *cols: str | Column) -> Column:
    """A 64-bit hash of (seed, purpose, cols...)."""
    return F.xxhash64(F.lit(int(seed)), F.lit(purpose), *[F.col(c) if isinstance(c, str) else c for c in cols])


def seeded_uniform(seed: int, purpose: str, *cols: str | Column) -> Column:
    """A double in [0, 1) derived from the seeded hash."""
    h = seeded_hash(seed, purpose, *cols)
    # Use the low 53 bits so that every value is exactly representable.
    return F.pmod(h, F.lit(1 << 53)).cast("double") / F.lit(float(1 << 53))
