"""Prefilter by key so that rows unaffected by a transformation skip its shuffle."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payloom.operators.frames import null_safe_join
from payloom.operators.joins import salted_join
from payloom.settings import small_table_rows
from payloom.storage.files import is_small
from payloom.storage.scratch import materialize

_BITS_PER_KEY = 4


def split_by_keys(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows that may match a key in ``keys_df`` and rows that definitely don't. Null matches null.

    ``df`` is scanned twice instead of shuffled, and its key types must match those in ``keys_df``. Keys are tested
    against a Bloom filter, stored as a table of 64-bit words that is always small enough to broadcast. At ten keys
    per word, the false positive rate is about 1 in 15. More keys raise that rate but never cause false negatives.
    """
    word_index = F.pmod(
        F.xxhash64(*keys), F.lit(max(1, small_table_rows(df.sparkSession)))
    )
    hash_expr = f"hash({', '.join(keys)})"
    bitmask = F.expr(
        " | ".join(
            f"shiftleft(1L, shiftright({hash_expr}, {6 * n}) & 63)"
            for n in range(_BITS_PER_KEY)
        )
    )
    bloom_filter = F.broadcast(
        materialize(
            keys_df.groupBy(word_index.alias("_word")).agg(
                F.bit_or(bitmask).alias("_bits")
            )
        )
    )
    might_contain = (word_index == F.col("_word")) & (
        F.col("_bits").bitwiseAND(bitmask) == bitmask
    )
    return df.join(bloom_filter, might_contain, "left_semi"), df.join(
        bloom_filter, might_contain, "left_anti"
    )


def filter_by_keys(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Apply an exact, null-safe ``left_semi`` or ``left_anti`` join against a table of distinct keys.

    Rows of ``df`` are shuffled only if they might have a match.
    """
    if is_small(keys_df):
        return null_safe_join(df, F.broadcast(keys_df), keys, how)
    candidates, unmatched = split_by_keys(df, keys_df, keys)
    filtered = salted_join(candidates, keys_df, keys, how, match_nulls=True)
    return filtered.unionByName(unmatched) if how == "left_anti" else filtered


def count_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count rows per key, in the format expected by ``reduce_duplicate_keys``."""
    return df.groupBy(*keys).agg(F.count("*").alias("_key_rows"))


def reduce_duplicate_keys(
    df: DataFrame,
    key_counts: DataFrame,
    keys: Sequence[str],
    reducer: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply ``reducer``, which must process each key independently and leave rows with a unique key unchanged.

    In large tables, those rows bypass the reducer. ``key_counts`` is the result of ``count_by_key`` on ``df``.
    """
    if is_small(key_counts):
        return reducer(df)
    possible_duplicates, unique_rows = split_by_keys(
        df, key_counts.filter("_key_rows > 1"), keys
    )
    return reducer(possible_duplicates).unionByName(unique_rows)
