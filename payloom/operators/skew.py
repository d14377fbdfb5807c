"""Detect hot keys that would cause partition skew."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payloom.settings import hot_key_rows, shuffle_partitions
from payloom.storage.files import is_small

# Expected number of sampled rows for a key at the hot-key threshold. A key twice that size is never missed.
_SAMPLED_ROWS_PER_HOT_KEY = 100


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return a predicate that matches rows with hot keys, or None if there are none.

    Row counts per key are estimated from a sample. With P shuffle partitions, only the P largest keys
    can exceed the average partition size, so at most P hashes are collected. The sample affects only
    how rows are partitioned, never the results. Detection is skipped for small inputs and streaming
    DataFrames.
    """
    if df.isStreaming or is_small(df):
        return None
    spark = df.sparkSession
    threshold = hot_key_rows(spark)
    fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / threshold)
    key_hash = F.xxhash64(*keys)
    sample_counts = (
        df.select(*keys)
        .sample(fraction, seed=0)
        .groupBy(key_hash.alias("key_hash"))
        .count()
    )
    hot_keys = sample_counts.filter(F.col("count") >= threshold * fraction).orderBy(
        F.desc("count")
    )
    hot_hashes = [row.key_hash for row in hot_keys.take(shuffle_partitions(spark))]
    return key_hash.isin(hot_hashes) if hot_hashes else None
