"""Ingestion of hourly JSON batches from the Oracle and Workday connectors into Bronze."""

import logging
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payloom.erp import ORACLE, WORKDAY, Erp
from payloom.functions.dates import to_naive_utc, timestamp
from payloom.functions.parsing import parse_json_record
from payloom.ingest.records import (
    NOT_JSON_OBJECT,
    NO_KNOWN_VALUE,
    with_load_id,
    cast_and_validate,
)
from payloom.operators.frames import first_per_key
from payloom.per_source import is_from_source
from payloom.session import run_concurrently
from payloom.sources.inputs import LOAD_ID
from payloom.sources.streams import StreamInputs
from payloom.storage.stream_sink import Batch, run_stream
from payloom.storage.table import Table

log = logging.getLogger(__name__)

HOURLY_ERPS = (ORACLE, WORKDAY)
WORKDAY_SIGN_OFF = datetime(2025, 7, 15)


def deduplicate_records(records: DataFrame) -> DataFrame:
    """Deduplicate by ``record_id``, keeping the earliest arrival."""
    return first_per_key(records, ["record_id"], [F.asc("arrived_at")])


def validate_records(records: DataFrame, erp: Erp) -> DataFrame:
    """Parse a source system's records into its typed columns and add the rejection ``reason``, if any.

    Each column is read from the key matching its upper-case name, falling back to its alias. Unknown
    keys are ignored. Strings are kept as decoded, and other values are read as their JSON text.
    """
    keys_by_column = {
        name: [key.upper() for key in (name, erp.aliases.get(name)) if key]
        for name in erp.record_types
    }
    all_keys = [key for keys in keys_by_column.values() for key in keys]
    parsed = records.filter(is_from_source(erp)).withColumn(
        "record", parse_json_record(F.col("payload"), all_keys)
    )
    field_exprs = (
        f"coalesce({', '.join(f'record.{key}' for key in keys)}) AS {column}"
        for column, keys in keys_by_column.items()
    )
    rejection_reason = F.when(F.isnull("record"), NOT_JSON_OBJECT).when(
        F.isnull(F.coalesce(*keys_by_column)), NO_KNOWN_VALUE
    )
    return cast_and_validate(
        parsed.selectExpr("*", *field_exprs), erp, rejection_reason
    ).drop("record")


def ingest_oracle(
    records: DataFrame, bronze: Table, quarantine: Table, interval: str | None = None
) -> None:
    """Stream Oracle records into Bronze, accepting primary or alias field names, and quarantine rejected records."""
    validated = validate_records(records, ORACLE).withColumn(
        "loaded_at", F.col("arrived_at")
    )
    _ingest(validated, list(ORACLE.bronze_types), bronze, quarantine, interval)


def is_signed_off(signed_off_at: datetime | None) -> bool:
    """Return whether Workday data sharing has been signed off as of now, logging a warning if not."""
    if signed_off_at and to_naive_utc(signed_off_at) <= to_naive_utc(
        datetime.now(timezone.utc)
    ):
        return True
    log.warning("Workday's records stay in landing until data sharing is signed off")
    return False


def ingest_workday(
    records: DataFrame,
    bronze: Table,
    quarantine: Table,
    signed_off_at: datetime | None,
    interval: str | None = None,
) -> bool:
    """Stream Workday records into Bronze, but only once data sharing has been signed off.

    Before sign-off, return False without reading, storing or quarantining any record, so the backlog stays
    in landing. The first run after sign-off ingests the backlog with ``was_held`` set to true and
    ``loaded_at`` set to the sign-off time.
    """
    if not is_signed_off(signed_off_at):
        return False
    arrived_at = F.col("arrived_at")
    sign_off_time = timestamp(signed_off_at)
    validated = validate_records(records, WORKDAY).withColumns(
        {
            "loaded_at": F.greatest(arrived_at, sign_off_time),
            "was_held": arrived_at < sign_off_time,
        }
    )
    _ingest(
        validated, [*WORKDAY.bronze_types, "was_held"], bronze, quarantine, interval
    )
    return True


def _ingest(
    validated: DataFrame,
    columns: list[str],
    bronze: Table,
    quarantine: Table,
    interval: str | None,
) -> None:
    def process_batch(batch: Batch) -> None:
        accepted = with_load_id(
            deduplicate_records(batch.rows.filter("reason IS NULL")).selectExpr(
                "record_id", *columns
            )
        )
        rejected = deduplicate_records(
            batch.rows.filter("reason IS NOT NULL")
        ).selectExpr("record_id", "batch_id", "arrived_at", "payload", "reason")
        run_concurrently(
            bronze.spark,
            lambda: _append_new_records(bronze, accepted),
            lambda: _append_new_records(quarantine, rejected),
        )

    run_stream(validated, bronze, process_batch, cache=True, interval=interval)


def _append_new_records(table: Table, records: DataFrame) -> None:
    """Append records whose id isn't in the table yet, so the write is idempotent across redeliveries and restarts.

    Only the batch's id range is scanned, so Parquet statistics allow the table's older files to be skipped.
    """
    if table.exists():
        min_id, max_id = records.agg(F.min("record_id"), F.max("record_id")).first()
        if min_id is None:
            return
        existing = table.read().filter(F.col("record_id").between(min_id, max_id))
        records = records.join(existing, "record_id", "left_anti")
    table.append(records)


def oracle_hourly_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest Oracle's landed batches and return the resulting Bronze rows."""
    bronze = Table.scratch(spark)
    ingest_oracle(
        StreamInputs(spark, data_dir).table("hourly_batch_records"),
        bronze,
        Table.scratch(spark),
    )
    return bronze.read().drop(LOAD_ID)


def workday_gated_ingest(
    spark: SparkSession, data_dir: str, signed_off_at: datetime = WORKDAY_SIGN_OFF
) -> DataFrame:
    """Ingest Workday's landed batches after sign-off and return the resulting Bronze rows."""
    records = StreamInputs(spark, data_dir).table("hourly_batch_records")
    bronze = Table.scratch(spark)
    ingest_workday(records, bronze, Table.scratch(spark), signed_off_at)
    return bronze.read().drop(LOAD_ID)
