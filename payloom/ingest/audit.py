"""Landing audits: validation results for each delivery, and schema drift in connector payloads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payloom.erp import BAAN
from payloom.functions.parsing import parse_json_entries
from payloom.functions.text import is_one_of
from payloom.ingest.baan import IS_DATA_LINE, validate_lines
from payloom.ingest.hourly import HOURLY_ERPS, deduplicate_records, validate_records
from payloom.ingest.records import MALFORMED_REASONS
from payloom.operators.frames import union_all
from payloom.per_source import is_from_source
from payloom.sources.inputs import Inputs


def audit_deliveries(lines: DataFrame, records: DataFrame) -> DataFrame:
    """Count received, redelivered, accepted, malformed and invalid records per Baan file and hourly batch.

    Validation is the same as in the ingest jobs and runs before any shuffle, so payloads are never shuffled.
    """
    file_results = validate_lines(lines).selectExpr(
        f"'{BAAN.name}' AS source_system",
        "file_name AS delivery",
        "arrived_at",
        "reason",
        f"CAST({IS_DATA_LINE} AS BIGINT) AS copies",
    )
    record_keys = ["source_system", "batch_id", "record_id", "reason"]
    batch_results = (
        union_all(
            validate_records(records, erp).select(*record_keys, "arrived_at")
            for erp in HOURLY_ERPS
        )
        .groupBy(*record_keys)
        .agg(F.min("arrived_at").alias("arrived_at"), F.count("*").alias("copies"))
        .withColumn("delivery", F.col("batch_id").cast("string"))
    )
    is_data_record = F.col("copies") > 0
    is_malformed = is_one_of("reason", MALFORMED_REASONS)
    return (
        file_results.unionByName(batch_results.select(*file_results.columns))
        .groupBy("source_system", "delivery")
        .agg(
            F.min("arrived_at").alias("arrived_at"),
            F.sum("copies").alias("received"),
            (F.sum("copies") - F.count_if(is_data_record)).alias("redelivered"),
            F.count_if(is_data_record & F.isnull("reason")).alias("accepted"),
            F.count_if(is_data_record & is_malformed).alias("malformed"),
            F.count_if(is_data_record & F.isnotnull("reason") & ~is_malformed).alias(
                "invalid"
            ),
        )
    )


def get_rejected_records(lines: DataFrame, records: DataFrame) -> DataFrame:
    """Return every rejected line and distinct record with its reason and raw text, for reporting to the sender.

    ``position`` is the line number in a Baan file, or the record id in an hourly batch.
    """
    file_results = validate_lines(lines.filter(IS_DATA_LINE)).selectExpr(
        f"'{BAAN.name}' AS source_system",
        "file_name AS delivery",
        "line_no AS position",
        "arrived_at",
        "reason",
        "raw_line AS raw_text",
    )
    batch_results = union_all(
        validate_records(records, erp).selectExpr(
            "source_system",
            "string(batch_id)",
            "record_id",
            "arrived_at",
            "reason",
            "payload",
        )
        for erp in HOURLY_ERPS
    )
    return file_results.filter("reason IS NOT NULL").union(
        deduplicate_records(batch_results.filter("reason IS NOT NULL"))
    )


def summarize_schema_drift(records: DataFrame) -> DataFrame:
    """Return the record count, non-null count and first and last arrival per connector and top-level payload key.

    ``mapping`` marks a key as a Bronze column's primary name (``FIRST_NAME``), its alias (``SECOND_NAME``) or
    ``UNMAPPED``. If a payload has a duplicate key, the last value is used, as it is during ingestion.
    """
    entries = deduplicate_records(records.filter(is_from_source(*HOURLY_ERPS))).select(
        "source_system",
        "arrived_at",
        F.reverse(parse_json_entries(F.col("payload"))).alias("entries"),
    )
    last_per_key = """IF(size(array_distinct(entries.key)) = size(entries), entries,
                         filter(entries, (entry, i) -> array_position(entries.key, entry.key) = i + 1))"""
    mapping_exprs = (
        F.when(
            is_from_source(erp) & is_one_of("field_name", map(str.upper, names)),
            mapping,
        )
        for erp in HOURLY_ERPS
        for mapping, names in (
            ("FIRST_NAME", erp.record_types),
            ("SECOND_NAME", erp.second_names),
        )
        if names
    )
    return (
        entries.selectExpr(
            "source_system",
            "arrived_at",
            f"inline({last_per_key}) AS (field_name, value)",
        )
        .groupBy("source_system", "field_name")
        .agg(
            F.coalesce(*mapping_exprs, F.lit("UNMAPPED")).alias("mapping"),
            F.count("*").alias("record_count"),
            F.count("value").alias("filled_count"),
            F.min("arrived_at").alias("first_seen"),
            F.max("arrived_at").alias("last_seen"),
        )
    )


def landing_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return audit counts for every landed file and hourly batch."""
    return audit_deliveries(
        *Inputs(spark, data_dir).tables("baan_extract_lines", "hourly_batch_records")
    )


def landing_rejections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records that the ingest jobs would quarantine, with their rejection reasons."""
    return get_rejected_records(
        *Inputs(spark, data_dir).tables("baan_extract_lines", "hourly_batch_records")
    )


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the hourly connectors' payload fields and when each first appeared, to detect new and renamed fields."""
    return summarize_schema_drift(Inputs(spark, data_dir).table("hourly_batch_records"))
