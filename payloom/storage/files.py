"""File system operations that the DataFrame API does not provide.

These use Hadoop's ``FileSystem`` API, so they work on any storage that Spark can read.
"""

from collections.abc import Iterator
from contextlib import closing
from urllib.parse import unquote
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

from payloom.errors import StorageError
from payloom.settings import small_table_bytes, small_table_rows

# Up to this many files, reading Parquet footers is faster than counting rows with a Spark job.
_MAX_FOOTER_READS = 16


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether an existing path is a file rather than a folder."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getFileStatus(hadoop_path).isFile()


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """List the names of the files and folders directly under ``folder``."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def find_last_match(spark: SparkSession, pattern: str) -> str | None:
    """Return the lexicographically last path matching a glob pattern, or None if nothing matches."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    matches = fs.globStatus(hadoop_path)
    return matches[len(matches) - 1].getPath().toString() if matches else None


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file atomically. An existing file is never overwritten."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid4().hex}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise StorageError(f"{path} was written by another job in the meantime")


def create_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and any missing parents."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def create_temporary_folder(spark: SparkSession, parent: str, prefix: str) -> str:
    """Create a uniquely named folder under ``parent`` that is deleted when the application exits."""
    folder = f"{parent.rstrip('/')}/{prefix}-{uuid4().hex}"
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return folder


def remove_temporary_folder(spark: SparkSession, folder: str) -> None:
    """Delete a temporary folder before exit. No-op unless ``create_temporary_folder`` created it in this run."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if fs.cancelDeleteOnExit(hadoop_path):
        fs.delete(hadoop_path, True)


def get_folder_bytes(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under ``folder``."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    return fs.getContentSummary(hadoop_path).getLength()


def iter_source_files(rows: DataFrame) -> Iterator[str]:
    """Iterate over the input files of ``rows``, URL-decoding each path so it can be passed to a reader."""
    return map(unquote, rows._jdf.inputFiles())


def is_small(rows: DataFrame) -> bool:
    """Return whether ``rows`` is file-backed and within the small-table byte and row thresholds.

    File size alone is not enough, because millions of similar rows can compress to almost nothing.
    """
    spark, paths = rows.sparkSession, []
    remaining_bytes = small_table_bytes(spark)
    max_rows = small_table_rows(spark)
    for path in iter_source_files(rows):
        fs, hadoop_path = _get_fs_and_path(spark, path)
        remaining_bytes -= fs.getFileStatus(hadoop_path).getLen()
        if remaining_bytes < 0:
            return False
        paths.append(path)
    if len(paths) > _MAX_FOOTER_READS or not all(
        path.endswith(".parquet") for path in paths
    ):
        return rows.count() <= max_rows
    return (
        bool(paths) and sum(_read_row_count(spark, path) for path in paths) <= max_rows
    )


def _read_row_count(spark: SparkSession, parquet_file: str) -> int:
    _, hadoop_path = _get_fs_and_path(spark, parquet_file)
    reader_class = getattr(spark._jvm, "org.apache.parquet.hadoop.ParquetFileReader")
    with closing(
        reader_class.open(spark._jsc.hadoopConfiguration(), hadoop_path)
    ) as reader:
        return reader.getRecordCount()
