"""Deterministic, size-bounded sampling for classifier training."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64


def sample_by_hash(df: DataFrame, key: str, max_rows: int) -> DataFrame:
    """Return up to ``max_rows`` rows with the smallest ``key`` hashes, regardless of partitioning.

    A prefilter keeps about twice that many. A top-k alone would send ``max_rows`` rows from every task
    to a single task.
    """
    normalized_hash = xxhash64(key) / 2.0**64 + 0.5
    return (
        df.filter(normalized_hash * df.count() <= 2 * max_rows)
        .orderBy(xxhash64(key), key)
        .limit(max_rows)
    )
