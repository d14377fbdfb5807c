"""Tuning settings read from the Spark session config. They affect query plans, never results."""

from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import SparkSession

SMALL_TABLE_BYTES = "spark.payloom.smallTableBytes"
SMALL_TABLE_ROWS = "spark.payloom.smallTableRows"
HOT_KEY_ROWS = "spark.payloom.hotKeyRows"

_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
_MAX_FILE_WRITERS = "spark.sql.maxConcurrentOutputFileWriters"

# A task that writes to more partitions than this falls back to sorting its remaining rows.
_FILE_WRITERS_PER_TASK = 8

_unsorted_writers: Counter[SparkSession] = Counter()
_writers_lock = Lock()


def small_table_bytes(spark: SparkSession) -> int:
    """Return the on-disk size below which a table may be broadcast, scanned twice or assumed to have no skew."""
    return int(spark.conf.get(SMALL_TABLE_BYTES, str(16 * 1024 * 1024)))


def small_table_rows(spark: SparkSession) -> int:
    """Return the maximum row count of a small table, regardless of how well it compresses."""
    return int(spark.conf.get(SMALL_TABLE_ROWS, "1000000"))


def hot_key_rows(spark: SparkSession) -> int:
    """Return the row count at which a key is skewed enough to split across multiple tasks."""
    return int(spark.conf.get(HOT_KEY_ROWS, "100000"))


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions, before AQE coalesces small ones."""
    initial = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial or spark.conf.get(_SHUFFLE_PARTITIONS))


@contextmanager
def using_shuffle_partitions(spark: SparkSession, count: int) -> Iterator[None]:
    """Temporarily override the session's shuffle partition count."""
    original_count = spark.conf.get(_SHUFFLE_PARTITIONS)
    spark.conf.set(_SHUFFLE_PARTITIONS, count)
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_PARTITIONS, original_count)


@contextmanager
def writing_unsorted(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable concurrent file writers, one per partition, to avoid the default sort and spill on write.

    Contexts may overlap across threads. A writer limit already configured on the session is left unchanged.
    """
    with _writers_lock:
        should_override = (
            spark in _unsorted_writers
            or spark.conf.get(_MAX_FILE_WRITERS, None) is None
        )
        if should_override:
            spark.conf.set(_MAX_FILE_WRITERS, _FILE_WRITERS_PER_TASK)
            _unsorted_writers[spark] += 1
    try:
        yield
    finally:
        if should_override:
            with _writers_lock:
                _unsorted_writers[spark] -= 1
                if not _unsorted_writers[spark]:
                    del _unsorted_writers[spark]
                    spark.conf.unset(_MAX_FILE_WRITERS)
