"""Bounded random samples to fit models on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

STEPS = 1_000_000


def about(df: DataFrame, rows: int, key: Column) -> DataFrame:
    """About ``rows`` rows of ``df`` (all, if it has fewer), chosen by a hash of ``key``, so the same each time."""
    total = max(1, df.count())
    return df.where(F.pmod(F.xxhash64(key), F.lit(STEPS)) * F.lit(total) < rows * STEPS)
