"""Scratch space that outlives any executor: folders under the cluster's ``spark.checkpoint.dir``."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from payloom.errors import StorageError
from payloom.storage import files

_scoped_folders: ContextVar[list[str]] = ContextVar("scratch folders")


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise StorageError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return f"file://{tempfile.gettempdir()}"


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a folder that is deleted when the application or the enclosing ``short_lived_scratch`` block exits."""
    folder = files.create_temporary_folder(spark, _get_scratch_root(spark), "payloom")
    _scoped_folders.get([]).append(folder)
    return folder


@contextmanager
def short_lived_scratch(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch folders created in the block. DataFrames that read them must not outlive it."""
    created_folders = []
    token = _scoped_folders.set(created_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in created_folders:
            files.remove_temporary_folder(spark, folder)


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to scratch storage and read them back, so they are computed only once.

    This truncates the lineage in a way that survives executor loss, and gives later steps accurate size statistics.
    """
    spark = rows.sparkSession
    path = f"{create_scratch_folder(spark)}/rows"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_if_large(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` unless the input files are small enough that recomputing is cheaper."""
    return rows if files.is_small(rows) else materialize(rows)
