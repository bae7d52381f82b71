"""Uniform Bernoulli sampling of messages, reproducible and partition-free.

A message is kept when a 53-bit hash of (seed, seq) falls below the
fraction. The decision depends only on the seed and ``seq``: it does not
change with partitioning or retries, copies of a ``seq`` go together, and
neither time nor content can bias it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MASK = (1 << 53) - 1


def unit_hash(seed: int, key: Column) -> Column:
    """A value in [0, 1), uniform over keys, fixed for a given seed."""
    h = F.xxhash64(F.lit(int(seed)), key)
    return (h.bitwiseAND(F.lit(_MASK))).cast("double") / float(1 << 53)


def bernoulli_sample(df: DataFrame, fraction: float, seed: int, key: str = "seq") -> DataFrame:
    if not 0.0 <= fraction <= 1.0:
        raise ValueError("fraction must lie in [0, 1]")
    return df.where(unit_hash(seed, F.col(key)) < F.lit(float(fraction)))
