"""Table writes are atomic, rewrite as little data as possible, and retain existing files."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from payloom.errors import StorageError, VerificationError
from payloom.session import map_concurrently
from payloom.settings import writing_unsorted
from payloom.storage import files
from payloom.storage import table as table_module
from payloom.storage.catalog import CatalogTable, scratch_schema
from payloom.storage.merging import Merging, MergeRule
from payloom.storage.scratch import materialize, short_lived_scratch
from payloom.storage.table import Table, make_row_count_verifier
from tests.support import (
    to_multiset,
    column,
    get_file_mtimes,
    count_rows_written_since,
    spark_settings,
    stopped_before_commit_to,
)

MAX_FILE_WRITERS = "spark.sql.maxConcurrentOutputFileWriters"


def create_key_value_df(spark, *rows):
    return spark.sql(
        f"SELECT int(key) AS key, value FROM VALUES {', '.join(rows)} AS rows (key, value)"
    )


def test_reading_missing_table_raises_storage_error(table):
    assert not table.exists()
    assert table.progress() == {}
    with pytest.raises(StorageError, match="no table"):
        table.read()


def test_reads_have_snapshot_isolation(spark, table):
    table.replace(spark.range(3))
    snapshot_df = table.read()
    table.replace(spark.range(5, 7))
    assert column(snapshot_df, "id") == [0, 1, 2]
    assert column(table.read(), "id") == [5, 6]


def test_interrupted_or_rejected_writes_leave_rows_and_progress_unchanged(spark, table):
    table.replace(spark.range(3), progress={"step": 1})
    with stopped_before_commit_to(table):
        table.append(spark.range(9), progress={"step": 2})
    with pytest.raises(VerificationError):
        table.replace(
            spark.range(9),
            progress={"step": 3},
            verify=make_row_count_verifier(spark.range(8)),
        )
    assert column(table.read(), "id") == [0, 1, 2]
    assert table.progress() == {"step": 1}
    assert len(table.unused_folders()) == 2


def test_concurrent_write_conflict_fails_later_commit(spark, table):
    with pytest.raises(StorageError, match="another job"):
        table.replace(spark.range(1), verify=lambda _: table.replace(spark.range(2)))
    assert table.read().count() == 2


def test_append_rejects_schema_mismatch(spark, table):
    table.append(spark.range(1))
    with pytest.raises(StorageError, match="columns"):
        table.append(spark.range(1).selectExpr("string(id) AS id"))


def test_upsert_replaces_rows_without_rewriting_files(spark, table, either_plan):
    table.upsert(
        create_key_value_df(spark, "(1, 'a')", "(2, 'b')", "(NULL, 'c')"), ["key"]
    )
    initial_files = set(table.read().inputFiles())
    table.upsert(create_key_value_df(spark, "(NULL, 'C')", "(4, 'D')"), ["key"])
    table.upsert(create_key_value_df(spark, "(1, 'A')"), ["key"])
    assert initial_files < set(table.read().inputFiles())
    assert to_multiset(table.read()) == to_multiset(
        [(1, "A"), (2, "b"), (None, "C"), (4, "D")]
    )


def test_merge_across_many_files_writes_only_batch_rows(spark, table):
    merge_config = Merging([MergeRule(["key"], ["version"], totals={"seen": "sum"})])
    existing_df = spark.range(20_000, numPartitions=20).selectExpr(
        "id AS key", "1 AS version", "1L AS seen"
    )
    table.replace(existing_df, merging=merge_config)
    initial_mtimes = get_file_mtimes(table.path)
    batch_df = existing_df.filter("key % 1000 = 0").withColumn(
        "version", F.expr("int(key % 2000 DIV 500)")
    )
    table.merge(batch_df.union(batch_df), merge_config)
    assert count_rows_written_since(initial_mtimes, table.path) == 20

    expected = {(1, 1): 19_980, (1, 3): 10, (2, 3): 10}
    assert (
        to_multiset(Table(spark, table.path).read().select("version", "seen"))
        == expected
    )
    assert column(table.read_few("version != 1"), "version") == [2] * 10
    table.compact()
    assert (
        to_multiset(
            spark.read.parquet(*files.iter_source_files(table.read())).select(
                "version", "seen"
            )
        )
        == expected
    )


def test_auto_compaction_merges_small_files_and_skips_large_file(
    spark, table, monkeypatch
):
    monkeypatch.setattr(table_module, "MOST_WRITES", 4)
    table.replace(spark.range(100, 100_000, numPartitions=1))
    (large_file,) = table.read().inputFiles()
    for i in range(11):
        table.append(spark.range(i, i + 1, numPartitions=1), progress={"last": i})
        assert Table(spark, table.path).progress() == {"last": i}
    assert (
        large_file in table.read().inputFiles() and len(table.read().inputFiles()) < 12
    )
    assert len({Path(file).parent for file in table.read().inputFiles()}) <= 4
    assert column(table.read().filter("id < 100"), "id") == list(range(11))


def test_rewrite_skips_unaffected_directories(spark, table):
    table.replace(
        create_key_value_df(spark, "(1, 'a')", "(2, 'b')"), partition_by="value"
    )
    table.append(create_key_value_df(spark, "(3, 'a')", "(4, 'a')", "(5, 'b')"))
    initial_mtimes = get_file_mtimes(table.path)
    table.rewrite(
        lambda df: df.filter("key = 3"),
        lambda df: df.filter("key != 3"),
        create_key_value_df(spark, "(6, 'c')"),
    )
    assert column(table.read(), "key") == [1, 2, 4, 5, 6]
    assert count_rows_written_since(initial_mtimes, table.path) == 2


def test_compaction_preserves_rows_progress_and_old_files(spark, table):
    for i in range(12):
        table.append(spark.range(i, i + 1, numPartitions=1), progress={"last": i})
    table.compact()
    assert len(table.read().inputFiles()) < 12
    assert column(table.read(), "id") == list(range(12))
    assert table.progress() == {"last": 11}
    assert [Path(folder).is_dir() for folder in table.unused_folders()] == [True] * 12


def test_failed_replace_leaves_catalog_table_unchanged(spark):
    with scratch_schema(spark) as schema:
        table = CatalogTable(spark, f"{schema}.numbers")
        table.replace(spark.range(2))
        with pytest.raises(PySparkException, match="halfway"):
            table.replace(
                spark.range(9).filter(
                    F.assert_true(F.col("id") < 5, "halfway").isNull()
                )
            )
        assert column(table.read(), "id") == [0, 1]
        table.replace(spark.range(1).selectExpr("id AS renamed"))
        assert table.read().columns == ["renamed"]
    assert not spark.catalog.databaseExists(schema)


def test_scratch_data_uses_shared_directory_and_cleanup_is_scoped(spark, shared_dir):
    initial_paths = set(shared_dir.iterdir())
    outer_df = materialize(spark.range(3))
    with short_lived_scratch(spark):
        map_concurrently(spark, materialize, [outer_df, outer_df])
        assert len(set(shared_dir.iterdir()) - initial_paths) == 3
    files.remove_temporary_folder(spark, str(shared_dir))
    assert len(set(shared_dir.iterdir()) - initial_paths) == 1
    assert column(outer_df, "id") == [0, 1, 2]


@pytest.mark.parametrize("file_count", [1, 20])
def test_is_small_applies_row_limit_regardless_of_compression(spark, file_count):
    def create_constant_df(row_count):
        return materialize(
            spark.range(row_count, numPartitions=file_count).selectExpr("7 AS key")
        )

    assert files.is_small(create_constant_df(1_000_000))
    assert not files.is_small(create_constant_df(1_000_001))


def test_partitioned_write_uses_concurrent_writers_and_zstd(spark, table):
    max_writers_udf = F.udf(
        lambda: int(TaskContext.get().getLocalProperty(MAX_FILE_WRITERS) or 0), "int"
    )
    df = spark.range(0, 40, 1, 1).select(
        "id", (F.col("id") % 20).alias("part"), max_writers_udf().alias("open_files")
    )
    table.replace(df, partition_by="part")
    assert column(
        table.read().filter("open_files >= 4 AND part = id % 20"), "id"
    ) == list(range(40))
    assert {
        pq.read_metadata(path).row_group(0).column(0).compression
        for path in get_file_mtimes(table.path)
    } == {"ZSTD"}


def test_overlapping_writes_restore_session_config(spark):
    with writing_unsorted(spark):
        with writing_unsorted(spark):
            nested_value = spark.conf.get(MAX_FILE_WRITERS)
        assert spark.conf.get(MAX_FILE_WRITERS) == nested_value != "0"
    assert spark.conf.get(MAX_FILE_WRITERS, None) is None
    with spark_settings(spark, {MAX_FILE_WRITERS: 2}), writing_unsorted(spark):
        assert spark.conf.get(MAX_FILE_WRITERS) == "2"
