"""Ingestion of Baan's nightly CSV extracts into Bronze.

Extracts are read either as files from a landing directory, or as a table of lines with ``file_name``,
``line_no``, ``arrived_at`` and ``raw_line``. Duplicate lines, redelivered invoices and files redelivered
under another name are all kept: deduplication happens in Silver.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from payloom.erp import BAAN
from payloom.functions.dates import to_utc_timestamp_ntz
from payloom.functions.parsing import parse_csv_fields
from payloom.ingest.records import (
    BAD_QUOTING,
    MISSING_ID,
    WRONG_FIELD_COUNT,
    with_load_id,
    cast_and_validate,
)
from payloom.operators.joins import join_per_key
from payloom.session import run_concurrently
from payloom.sources.inputs import LOAD_ID
from payloom.sources.streams import StreamInputs, file_stream
from payloom.storage.scratch import materialize
from payloom.storage.stream_sink import Batch, run_stream
from payloom.storage.table import Table

IS_DATA_LINE = "line_no != 1 AND raw_line != ''"


def validate_lines(lines: DataFrame) -> DataFrame:
    """Parse each line into Baan's typed columns and add the rejection ``reason``, if any. Empty fields become null."""
    field_exprs = {
        column: F.expr(f"nullif(get(fields, {index}), '')")
        for index, column in enumerate(BAAN.record_types)
    }
    records = lines.withColumn(
        "fields", parse_csv_fields(F.col("raw_line"))
    ).withColumns(field_exprs)
    rejection_reason = (
        F.when(F.isnull("fields"), BAD_QUOTING)
        .when(F.size("fields") != len(field_exprs), WRONG_FIELD_COUNT)
        .when(F.isnull("ban_invoice_id"), MISSING_ID)
    )
    return cast_and_validate(records, BAAN, rejection_reason).drop("fields")


def get_accepted_rows(validated: DataFrame) -> DataFrame:
    """Return the accepted lines as Bronze rows, with file name and line number for lineage."""
    accepted = validated.filter("reason IS NULL")
    return accepted.selectExpr(
        "file_name", "line_no", *BAAN.record_types, "arrived_at AS loaded_at"
    )


def ingest_lines(
    lines: DataFrame, bronze: Table, quarantine: Table, interval: str | None = None
) -> None:
    """Append a stream of extract lines to Bronze, and quarantine the rejected lines."""

    def process_batch(batch: Batch) -> None:
        _load_batch(batch, batch.rows, bronze, quarantine)

    run_stream(lines, bronze, process_batch, interval=interval)


def ingest_files(
    landing_dir: str, bronze: Table, quarantine: Table, interval: str | None = None
) -> None:
    """Incrementally ingest new UTF-8 ``.csv`` files from a landing directory.

    Files must land atomically, and their modification time is used as the arrival time. They are read as
    text lines first, so that a rejected line keeps its raw text and can't affect the parsing of later lines.
    """
    reader = file_stream(bronze.spark, "value string", None).option(
        "pathGlobFilter", "*.csv"
    )
    raw_lines = reader.text(landing_dir, lineSep="\n").select(
        F.expr("url_decode(replace(_metadata.file_name, '+', '%2B'))").alias(
            "file_name"
        ),
        "_metadata.file_block_start",
        to_utc_timestamp_ntz("_metadata.file_modification_time").alias("arrived_at"),
        F.regexp_replace("value", r"\r\z", "").alias("raw_line"),
    )

    def process_batch(batch: Batch) -> None:
        _load_batch(batch, _with_line_numbers(batch.rows), bronze, quarantine)

    run_stream(raw_lines, bronze, process_batch, prefix="files_", interval=interval)


def _with_line_numbers(raw_lines: DataFrame) -> DataFrame:
    """Add ``line_no`` without shuffling a file into a single partition, since large files are read in blocks.

    Each task assigns consecutive ids to a block's lines, and the line counts of earlier blocks give the offset.
    The ids are materialized first, so that both steps see the same values even if a task is retried.
    """
    block_keys = ["file_name", "file_block_start"]
    lines = materialize(raw_lines.withColumn("id", F.monotonically_increasing_id()))
    cumulative_line_count = F.sum("lines").over(
        Window.partitionBy("file_name").orderBy("file_block_start")
    )
    offsets = (
        lines.groupBy(*block_keys)
        .agg(F.count("*").alias("lines"), F.max("id").alias("last_id"))
        .select(*block_keys, (cumulative_line_count - F.col("last_id")).alias("shift"))
    )
    with_offsets = join_per_key(lines, materialize(offsets), block_keys)
    return with_offsets.selectExpr(
        "file_name", "id + shift AS line_no", "arrived_at", "raw_line"
    )


def _load_batch(
    batch: Batch, lines: DataFrame, bronze: Table, quarantine: Table
) -> None:
    validated = validate_lines(lines.filter(IS_DATA_LINE)).persist()
    accepted = with_load_id(get_accepted_rows(validated))
    rejected = validated.filter("reason IS NOT NULL").select(
        "file_name", "line_no", "arrived_at", "raw_line", "reason"
    )
    try:
        run_concurrently(
            bronze.spark,
            lambda: batch.append(bronze, accepted),
            lambda: batch.append(quarantine, rejected),
        )
    finally:
        validated.unpersist()


def baan_lines_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest Baan's extracts from a table of lines and return the resulting Bronze rows."""
    bronze = Table.scratch(spark)
    ingest_lines(
        StreamInputs(spark, data_dir).table("baan_extract_lines"),
        bronze,
        Table.scratch(spark),
    )
    return bronze.read().drop(LOAD_ID)
