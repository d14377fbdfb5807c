"""Tests for jump consistent hashing against a reference implementation, and for row numbering within shards."""

import random
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from payloom.llm.sharding import (
    assign_shards,
    jump_hash,
    find_reassigned_rows,
    shard_for_key,
    shard_report,
    write_shards,
)
from payloom.operators.frames import create_small_df
from payloom.settings import HOT_KEY_ROWS
from tests.llm.support import collect_by_id
from tests.support import to_multiset, spark_settings


def reference_jump_hash(key, num_shards):
    shard, next_shard = -1, 0
    while next_shard < num_shards:
        shard = next_shard
        key = (key * 2862933555777941757 + 1) % 2**64
        next_shard = int((shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


def assert_contiguous_slots(rows):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_jump_hash_matches_reference_implementation(spark):
    rng = random.Random(0)
    shard_counts = (1, 2, 24, 1000, 2**31 - 1)
    keys = [
        0,
        -1,
        2**63 - 1,
        -(2**63),
        *(rng.randrange(-(2**63), 2**63) for _ in range(2000)),
    ]
    result_df = create_small_df(spark, zip(keys), "key long").select(
        "key", *(jump_hash(F.col("key"), n) for n in shard_counts)
    )
    assert to_multiset(result_df) == to_multiset(
        (key, *(reference_jump_hash(key, n) for n in shard_counts)) for key in keys
    )
    with pytest.raises(ValueError, match="0 shards"):
        jump_hash(F.col("key"), 0)


def test_adding_shards_rebalances_rows_only_to_new_shards(spark):
    df = spark.range(30_000).toDF("doc_id")
    assignments = to_multiset(
        df.select(shard_for_key("doc_id", 8), shard_for_key("doc_id", 10))
    )
    assert all(
        old_shard == new_shard or new_shard >= 8 for old_shard, new_shard in assignments
    )
    shard_sizes = Counter(new_shard for _, new_shard in assignments.elements())
    assert [shard_sizes[shard] for shard in range(10)] == pytest.approx(
        [3000] * 10, rel=0.06
    )
    assert find_reassigned_rows(df, 8, 10).count() == shard_sizes[8] + shard_sizes[9]


def test_shard_report_covers_all_documents_without_python_udfs(
    spark, corpus_dir, corpus_texts, capsys
):
    report_df = shard_report(spark, corpus_dir)
    rows_by_id = collect_by_id(report_df)
    expected = {
        doc_id: (len(text.encode()) + 8, zlib.crc32(text.encode()), "key")
        for doc_id, text in corpus_texts.items()
    }
    assert {doc_id: row[1:4] for doc_id, row in rows_by_id.items()} == expected
    assert all(
        0 <= row.shard < 24 and row.grown_shard in (row.shard, 24)
        for row in rows_by_id.values()
    )
    assert_contiguous_slots(rows_by_id.values())
    report_df.explain()
    assert "Python" not in capsys.readouterr().out


def test_slots_are_independent_of_partitioning_and_key_type(spark):
    expected = to_multiset(assign_shards(spark.range(3000), 3, key="id"))
    with spark_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.initialPartitionNum": 37}
    ):
        assert (
            to_multiset(
                assign_shards(
                    spark.range(3000).repartition(5).selectExpr("int(id)"), 3, key="id"
                )
            )
            == expected
        )


def test_hot_key_numbering_is_distributed_across_tasks(spark):
    skewed_df = spark.range(30_000, numPartitions=12).selectExpr(
        "IF(id % 3 = 0, NULL, id) AS doc_id"
    )
    with spark_settings(
        spark, {HOT_KEY_ROWS: 1000, "spark.sql.adaptive.enabled": "false"}
    ):
        sharded_rows = (
            assign_shards(skewed_df, 4)
            .withColumn("task", F.spark_partition_id())
            .collect()
        )
    assert len(sharded_rows) == 30_000
    assert_contiguous_slots(sharded_rows)
    assert len({row.shard for row in sharded_rows if row.doc_id is None}) == 1
    assert (
        max(Counter(row.task for row in sharded_rows if row.doc_id is None).values())
        <= 5000
    )


def test_write_shards_partitions_by_shard_and_preserves_other_columns(spark, tmp_path):
    df = spark.range(50).selectExpr(
        "id DIV 2 AS doc_id", "'old' AS Slot", "map(id, id) AS `a.b`", "id AS lot"
    )
    write_shards(df, str(tmp_path / "shards"), 3)
    assert sorted(path.name for path in (tmp_path / "shards").glob("shard=*")) == [
        "shard=0",
        "shard=1",
        "shard=2",
    ]
    written_rows = spark.read.parquet(str(tmp_path / "shards")).collect()
    assert sorted(
        row.lot for row in written_rows if row["a.b"] == {row.lot: row.lot}
    ) == list(range(50))
    assert_contiguous_slots(written_rows)
