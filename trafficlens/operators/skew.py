"""Helpers for handling data skew caused by hot keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_max, col, desc, xxhash64

from trafficlens.sizes import is_broadcastable

# Approximate row count at which a key is hot, and the sample fraction used to estimate it.
HOT_KEY_ROWS = 20_000
PROBED_SHARE = 0.005
# Only the hottest keys are redistributed. Any other key accounts for less than 0.1% of the rows.
MAX_HOT_KEYS = 1_000


def build_hot_key_predicate(df: DataFrame, key: str) -> Column | None:
    """Return a predicate matching the hot keys in ``df``, or None if it has none or is broadcastable.

    The estimate only affects how rows are distributed. Results are the same whichever keys it selects.
    """
    if is_broadcastable(df):
        return None
    key_hash = xxhash64(key)
    counts = (
        df.select(key_hash.alias("hash"))
        .sample(PROBED_SHARE, 0)
        .groupBy("hash")
        .count()
    )
    hot_keys = counts.filter(col("count") >= HOT_KEY_ROWS * PROBED_SHARE).orderBy(
        desc("count")
    )
    hashes = [row["hash"] for row in hot_keys.take(MAX_HOT_KEYS)]
    return key_hash.isin(hashes) if hashes else None


def lookup_join(
    df: DataFrame, lookup: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join ``df``, which may be skewed, to a ``lookup`` table that has few rows per key.

    Adaptive query execution (AQE) splits skewed join partitions by their measured size, so no extra scan
    is needed to find hot keys. However, it skips joins that share their partitioning with an upstream
    or downstream aggregation, which is how lookups are built and used. To keep the skew optimization,
    the join uses an expression that equals the key but that nothing else is partitioned by.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"A lookup cannot be joined as {how!r}")
    if (
        df.schema[key].dataType.simpleString()
        != lookup.schema[key].dataType.simpleString()
    ):
        raise ValueError(f"Column {key!r} has different types on the two sides")
    if how in ("inner", "left_semi"):
        df = df.filter(col(key).isNotNull())
    left_key, right_key = (array_max(array(name)) for name in (key, "_looked_up"))
    return df.join(
        lookup.withColumnRenamed(key, "_looked_up"), left_key == right_key, how
    ).drop("_looked_up")
