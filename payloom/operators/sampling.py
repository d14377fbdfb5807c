"""Stratified sampling with exact sample sizes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from payloom.operators.frames import first_per_key, repeat_rows, row_hash
from payloom.operators.joins import broadcast_if_small, join_per_key
from payloom.storage.scratch import materialize

_BUCKET_BITS = 16

# A large stratum's sample lies in the lowest 1 / inverse_rate of the hash range. This factor adds ample margin.
_OVERSAMPLING_FACTOR = 1.5


def stratified_sample(
    df: DataFrame, strata: Sequence[str], inverse_rate: int, seed: int
) -> DataFrame:
    """Sample exactly ``ceil(n / inverse_rate)`` rows from each stratum of n rows, and add their ``weight``.

    Rows are hashed by content and the lowest hashes are selected. Duplicates are numbered first so that each gets
    its own sampling key, which requires shuffling only their hashes. A row's values are shuffled only if its hash
    is low enough to make selection likely. A second scan fetches the values of the few other selected rows.
    """
    value_columns = [name for name in df.columns if name not in strata]
    hashed = df.select(
        *strata,
        row_hash(df.columns, seed).alias("_hash"),
        F.struct(*value_columns).alias("_values"),
    )
    is_likely_sampled = (
        F.col("_hash") < (_OVERSAMPLING_FACTOR / inverse_rate - 0.5) * 2.0**64
    )
    by_hash = hashed.groupBy(
        *strata, "_hash", F.when(is_likely_sampled, F.col("_values")).alias("_values")
    )
    hash_counts = materialize(by_hash.agg(F.count("*").alias("_copies")))

    unique_rows = hash_counts.filter("_copies = 1").withColumn(
        "copy_no", F.col("_copies")
    )
    numbered_rows = unique_rows.unionByName(
        repeat_rows(hash_counts.filter("_copies > 1"), "_copies")
    )
    keyed_rows = numbered_rows.withColumn(
        "_lot", F.expr("IF(copy_no = 1, _hash, xxhash64(_hash, copy_no))")
    )
    selected = materialize(
        _take_lowest_hashes(keyed_rows, strata, inverse_rate).select(
            *strata, "_hash", "_values", "weight"
        )
    )

    missing_values = selected.filter("_values IS NULL").select("_hash", "weight")
    fetched = hashed.join(
        broadcast_if_small(materialize(missing_values.select("_hash").distinct())),
        "_hash",
        "left_semi",
    )
    backfilled = missing_values.join(
        first_per_key(fetched, ["_hash"], [F.col("_values")]), "_hash"
    )
    sample = selected.filter("_values IS NOT NULL").unionByName(backfilled)
    return sample.select(*strata, "_values.*", "weight").select(*df.columns, "weight")


def _take_lowest_hashes(
    df: DataFrame, strata: Sequence[str], inverse_rate: int
) -> DataFrame:
    """Select the rows with the lowest sampling keys in each stratum.

    A histogram of the keys' leading bits gives a quota per bucket, which avoids sorting a whole stratum.
    """
    df = df.withColumn("_slot", F.shiftright("_lot", 64 - _BUCKET_BITS))
    stratum_window = Window.partitionBy(*strata)
    preceding_count = F.sum("count").over(stratum_window.orderBy("_slot")) - F.col(
        "count"
    )
    quotas = (
        df.groupBy(*strata, "_slot")
        .count()
        .withColumn("size", F.sum("count").over(stratum_window))
        .withColumn("wanted", F.expr(f"(size + {inverse_rate - 1}) DIV {inverse_rate}"))
        .withColumn("_quota", F.col("wanted") - preceding_count)
        .filter("_quota > 0")
        .selectExpr(*strata, "_slot", "_quota", "size / wanted AS weight")
    )
    bucket_window = Window.partitionBy(*strata, "_slot").orderBy("_lot", "_hash")
    return (
        join_per_key(df, materialize(quotas), [*strata, "_slot"], match_nulls=True)
        .withColumn("_rank", F.row_number().over(bucket_window))
        .filter("_rank <= _quota")
    )
