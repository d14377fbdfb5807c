"""Sharding with jump consistent hashing, implemented as native Spark expressions.

A key's shard depends only on the key and the number of shards, so there is no hash ring to store. Scaling from n
to m shards moves the minimum fraction of rows, (m - n) / m, and only into the new shards (Lamping and Veach,
"A Fast, Minimal Memory, Consistent Hash Algorithm", 2014).
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from payloom.llm.corpus import read_table
from payloom.operators.joins import join_per_key
from payloom.operators.skew import find_hot_keys
from payloom.settings import shuffle_partitions
from payloom.storage.scratch import materialize

CORPUS_SHARDS = 24

# The multiplier of the algorithm's linear congruential generator.
_LCG_MULTIPLIER = 2862933555777941757
_UINT32_MODULUS = 1 << 32
# A key takes about ln(num_shards) jumps. The probability that any 64-bit key exceeds this limit is below 1e-30.
_MAX_JUMPS = 128
_BLOCKS_PER_TASK = 16


def jump_hash(key: Column, num_shards: int) -> Column:
    """Map a 64-bit key to a shard from 0 to ``num_shards - 1``, matching the published algorithm."""
    if not 0 < num_shards < 1 << 31:
        raise ValueError(f"can't make {num_shards} shards")

    def build_state(high: Column, low: Column, shard: Column, target: Column) -> Column:
        return F.struct(
            high.alias("high"),
            low.alias("low"),
            shard.alias("shard"),
            target.alias("target"),
        )

    def jump(state: Column, _: Column) -> Column:
        high, low = _advance_lcg(state.high, state.low)
        target = F.floor(
            (state.target + 1) * (F.lit(float(1 << 31)) / (F.shiftright(high, 1) + 1))
        )
        return F.when(
            state.target < num_shards, build_state(high, low, state.target, target)
        ).otherwise(state)

    zero = F.lit(0).cast("long")
    initial_state = build_state(
        F.shiftrightunsigned(key, 32), _low_32_bits(key), zero, zero
    )
    return F.aggregate(
        F.array_repeat(zero, min(num_shards, _MAX_JUMPS)),
        initial_state,
        jump,
        lambda state: state.shard.cast("int"),
    )


def _advance_lcg(high: Column, low: Column) -> tuple[Column, Column]:
    """Compute ``x * _LCG_MULTIPLIER + 1`` modulo 2**64, in 32-bit halves to avoid overflow errors in ANSI mode."""
    multiplier_high = round(_LCG_MULTIPLIER / _UINT32_MODULUS)
    multiplier_low = _LCG_MULTIPLIER - multiplier_high * _UINT32_MODULUS
    low_with_carry = low * multiplier_low + 1
    return _low_32_bits(
        F.shiftright(low_with_carry, 32)
        + _low_32_bits(high * multiplier_low)
        + low * multiplier_high
    ), _low_32_bits(low_with_carry)


def _low_32_bits(value: Column) -> Column:
    return value.bitwiseAND(_UINT32_MODULUS - 1)


def shard_for_key(key: str, num_shards: int) -> Column:
    """Return the shard for a key column of any type. Keys are hashed as strings, so type widening moves no rows."""
    return jump_hash(_lot(key), num_shards)


def _lot(key: str) -> Column:
    return F.xxhash64(F.col(key).cast("string"))


def assign_shards(
    df: DataFrame, num_shards: int, *, key: str = "doc_id", ties: Sequence[str] = ()
) -> DataFrame:
    """Add each row's ``shard`` and its ``slot``, a contiguous zero-based index within the shard.

    Slots are ordered by key hash, which gives a deterministic pseudorandom order. To avoid sorting a shard in a single
    task, it is split into blocks by the leading hash bits, and cumulative block sizes give each block's slot offset.

    Rows with equal keys, including null, share a shard and get distinct slots, ordered by the ``ties`` columns. Rows
    with a hot key are instead numbered in separate blocks, one per input partition. Existing ``shard`` or ``slot``
    columns are replaced, and empty input produces empty output.
    """
    tie_break = F.struct(F.col(key).cast("string"), *ties).alias("tie_break")
    hashed_df = df.select(F.struct("*").alias("row"), _lot(key).alias("lot"), tie_break)
    block_bits = max(
        1,
        (
            _BLOCKS_PER_TASK * shuffle_partitions(df.sparkSession) // num_shards
        ).bit_length(),
    )
    block = F.shiftrightunsigned("lot", 64 - block_bits)
    is_hot_key = find_hot_keys(hashed_df, ["lot"])
    if is_hot_key is None:
        hashed_df = hashed_df.withColumn("block", block)
    else:
        hashed_df = materialize(
            hashed_df.withColumn(
                "block",
                F.when(is_hot_key, -1 - F.spark_partition_id()).otherwise(block),
            )
        )
    hashed_df = hashed_df.withColumn("shard", jump_hash(F.col("lot"), num_shards))

    block_sizes_df = hashed_df.groupBy("shard", "block").count()
    first_slot = F.sum("count").over(
        Window.partitionBy("shard").orderBy("block")
    ) - F.col("count")
    block_offsets_df = materialize(
        block_sizes_df.select("shard", "block", first_slot.alias("first_slot"))
    )
    rank = F.row_number().over(
        Window.partitionBy("shard", "block").orderBy("lot", "tie_break")
    )
    ranked_df = join_per_key(
        hashed_df.withColumn("rank", rank), block_offsets_df, ["shard", "block"], "left"
    )
    passthrough_cols = [
        F.col("row")[name].alias(name)
        for name in df.columns
        if name.lower() not in ("shard", "slot")
    ]
    return ranked_df.select(
        *passthrough_cols,
        "shard",
        (F.col("first_slot") + F.col("rank") - 1).alias("slot"),
    )


def write_shards(
    df: DataFrame, path: str, num_shards: int, *, key: str = "doc_id"
) -> None:
    """Write ``df`` with its assigned slots to a new Parquet table, partitioned into ``shard=<n>`` directories."""
    assign_shards(df, num_shards, key=key).sortWithinPartitions(
        "shard", "slot"
    ).write.parquet(path, partitionBy="shard")


def find_reassigned_rows(
    df: DataFrame, num_shards: int, new_num_shards: int, *, key: str = "doc_id"
) -> DataFrame:
    """Return the rows that move when the shard count grows to ``new_num_shards``, with their new ``shard``."""
    return df.withColumn("shard", shard_for_key(key, new_num_shards)).filter(
        F.col("shard") >= num_shards
    )


def shard_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's shard, slot, size including an 8-byte id, and shard after adding one more shard.

    Null text is treated as empty, so its size is 8 and its checksum is 0.
    """
    text_bytes = F.coalesce("text", F.lit("")).cast("binary")
    records_df = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.length(text_bytes).cast("long") + 8).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    sharded_df = assign_shards(records_df, CORPUS_SHARDS, ties=["size", "text_crc32"])
    return sharded_df.withColumn(
        "grown_shard", shard_for_key("doc_id", CORPUS_SHARDS + 1)
    )
