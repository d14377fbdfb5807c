"""A ``foreachBatch`` sink that writes streams to tables with exactly-once semantics across restarts."""

import re
from collections.abc import Callable
from contextlib import nullcontext
from dataclasses import dataclass

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from payloom.errors import SchemaError, StorageError
from payloom.settings import using_shuffle_partitions
from payloom.storage import files
from payloom.storage.merging import Merging
from payloom.storage.scratch import short_lived_scratch
from payloom.storage.table import Progress, Table


@dataclass(frozen=True)
class Batch:
    """A micro-batch with idempotent write helpers.

    After a restart, Spark replays the unfinished batch with the same batch ID and rows. A table records
    that ID in the same commit as the batch's rows, so each batch is applied exactly once.
    """

    number: int
    rows: DataFrame
    counter: str

    @property
    def stamp(self) -> Progress:
        """The progress metadata to commit with the batch's rows."""
        return {self.counter: self.number}

    def is_new_to(self, table: Table) -> bool:
        """Return whether this batch has not yet been committed to ``table``."""
        return self.number > table.progress().get(self.counter, -1)

    def append(self, table: Table, df: DataFrame) -> None:
        """Append ``df`` unless this batch is already committed to ``table``."""
        if self.is_new_to(table):
            table.append(df, progress=self.stamp)

    def merge(self, table: Table, changes_df: DataFrame, merging: Merging) -> None:
        """Merge ``changes_df`` unless this batch is already committed to ``table``."""
        if self.is_new_to(table):
            table.merge(changes_df, merging, progress=self.stamp)


def run_stream(
    stream_df: DataFrame,
    table: Table,
    process_batch: Callable[[Batch], None],
    *,
    prefix: str = "",
    cache: bool = False,
    state_partitions: int | None = None,
    interval: str | None = None,
) -> None:
    """Call ``process_batch`` on each micro-batch, storing the stream's checkpoint under the path of ``table``.

    Scratch folders created by a batch are deleted when it finishes.

    Args:
        prefix: distinguishes this stream's checkpoint and batch IDs from other streams writing to the same table.
        cache: whether to persist each batch, for when ``process_batch`` reads it repeatedly.
        state_partitions: the number of shuffle partitions for a streaming aggregation. Its batches contain only
            the updated groups.
        interval: a processing-time trigger such as ``"30 seconds"``, which keeps the query running. If omitted, the
            call processes the available data and returns, and the next call resumes from the checkpoint.
    """
    checkpoint_path = f"{table.path}/{prefix}checkpoint"
    progress_key = f"{prefix}last_batch"
    if progress_key in table.progress() and not files.exists(
        table.spark, checkpoint_path
    ):
        raise StorageError(
            f"{checkpoint_path} is gone, so new input can't be told from old; start a new table"
        )

    def on_batch(batch_df: DataFrame, batch_id: int) -> None:
        if cache:
            batch_df.persist()
        try:
            with short_lived_scratch(table.spark):
                process_batch(Batch(batch_id, batch_df, progress_key))
        finally:
            batch_df.unpersist()

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = stream_df.writeStream.outputMode("update").option(
        "checkpointLocation", checkpoint_path
    )
    # A streaming query copies the session config when it starts.
    with (
        using_shuffle_partitions(stream_df.sparkSession, state_partitions)
        if state_partitions
        else nullcontext()
    ):
        query = writer.foreachBatch(on_batch).trigger(**trigger).start()
    try:
        query.awaitTermination()
    except StreamingQueryException as error:
        if schema_error_match := re.search(
            rf"{SchemaError.__name__}: (.*?) SQLSTATE", str(error)
        ):
            raise SchemaError(schema_error_match[1]) from error
        raise
