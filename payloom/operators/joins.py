"""Skew-resistant many-to-one joins for inputs of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payloom.operators.frames import null_safe_join
from payloom.operators.skew import find_hot_keys
from payloom.settings import shuffle_partitions
from payloom.storage.files import is_small


def broadcast_if_small(lookup_df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the table's files are small. Larger tables use a shuffle join."""
    return F.broadcast(lookup_df) if is_small(lookup_df) else lookup_df


def join_per_key(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    match_nulls: bool = False,
) -> DataFrame:
    """Join ``df`` to a lookup table with one row, or a small bounded number of rows, per join key.

    Broadcasts ``lookup_df`` if it is small and uses a salted join otherwise. ``how`` is inner, left, left_semi
    or left_anti.
    """
    if is_small(lookup_df):
        return _join(df, F.broadcast(lookup_df), keys, how, match_nulls)
    return salted_join(df, lookup_df, keys, how, match_nulls=match_nulls)


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    match_nulls: bool = False,
) -> DataFrame:
    """Join by salting the hot keys of ``df`` across all tasks and replicating their lookup rows for each salt.

    The salt is derived from the row's input partition ID, so it also distributes identical rows and is stable
    across task retries.
    """
    is_hot_key = find_hot_keys(df, keys)
    if is_hot_key is None:
        return _join(df, lookup_df, keys, how, match_nulls)
    num_salts = shuffle_partitions(df.sparkSession)
    salted = df.withColumn(
        "_salt", F.when(is_hot_key, F.spark_partition_id() % num_salts).otherwise(0)
    )
    replicated = lookup_df.withColumn(
        "_salt",
        F.explode(F.sequence(F.lit(0), F.when(is_hot_key, num_salts - 1).otherwise(0))),
    )
    return _join(salted, replicated, [*keys, "_salt"], how, match_nulls).drop("_salt")


def _join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str, match_nulls: bool
) -> DataFrame:
    return (
        null_safe_join(left, right, keys, how)
        if match_nulls
        else left.join(right, list(keys), how)
    )
