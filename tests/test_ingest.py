"""Tests for idempotent ingestion across failures and redeliveries. All lines and payloads are synthetic."""

import json
import os
from datetime import datetime, timezone
from decimal import Decimal

import pytest

from payloom.erp import ORACLE, SAP
from payloom.ingest.audit import summarize_schema_drift
from payloom.ingest.baan import ingest_files
from payloom.ingest.hourly import ingest_oracle, ingest_workday, validate_records
from payloom.ingest.sap import merge_changes
from payloom.sources.inputs import Inputs
from payloom.sources.streams import StreamInputs
from tests.support import (
    add_file,
    assert_matches_definition,
    to_multiset,
    column,
    spark_settings,
    stopped_before_commit_to,
)

RECORDS_TABLE = "hourly_batch_records"
JULY_10, JULY_15, JULY_20 = (datetime(2025, 7, day) for day in (10, 15, 20))


@pytest.fixture
def bronze(warehouse):
    return warehouse.table("bronze")


@pytest.fixture
def quarantine(warehouse):
    return warehouse.table("quarantine")


@pytest.fixture
def landing(tmp_path):
    landing_dir = tmp_path / "landing zone"
    landing_dir.mkdir()
    return landing_dir


def line(invoice_id, name="Müller", amount="1.50"):
    return f"{invoice_id},R-1,BV-001,{name},2025-07-01,,{amount},EUR,N30,,,GL-100,BC-100,POSTED,2025-07-01 08:00:00,420"


def write_landing_file(landing_dir, name, lines, arrived_at=JULY_10, line_end="\n"):
    path = landing_dir / name
    path.write_bytes(line_end.join(["\N{BYTE ORDER MARK}HEADER", *lines]).encode())
    mtime = arrived_at.replace(tzinfo=timezone.utc).timestamp()
    os.utime(path, (mtime, mtime))


def add_batch_records(landing_dir, source_system, payloads, arrived_at=JULY_10):
    envelope = {"source_system": source_system, "batch_id": 1, "arrived_at": arrived_at}
    add_file(
        landing_dir,
        RECORDS_TABLE,
        [envelope | {"record_id": key, "payload": text} for key, text in payloads],
    )


def test_baan_lines_are_loaded_or_quarantined_with_reason(landing, bronze, quarantine):
    rejected = {
        line("B-2", name='"unclosed'): "bad_quoting",
        line("B-3") + ",extra": "wrong_field_count",
        line('""'): "missing_id",
        line("B-4", amount="1.505"): "unreadable:invoice_amount",
    }
    write_landing_file(
        landing,
        "first night.csv",
        [*rejected, "", line("B-1", name='" A, ""B"" \\"')],
        line_end="\r\n",
    )
    write_landing_file(landing, "still_uploading.part", [line("B-9")])
    ingest_files(str(landing), bronze, quarantine)

    accepted_df = bronze.read().select(
        "file_name", "line_no", "ban_vendor_desc", "ban_company", "loaded_at"
    )
    assert accepted_df.collect() == [
        ("first night.csv", 7, ' A, "B" \\', "420", JULY_10)
    ]
    assert quarantine.read().orderBy("line_no").select(
        "raw_line", "reason"
    ).collect() == list(rejected.items())


def test_line_numbers_are_continuous_across_file_splits(
    spark, landing, bronze, quarantine
):
    for file_name in ("a.csv", "b.csv"):
        write_landing_file(
            landing, file_name, [line(line_no) for line_no in range(2, 1000)]
        )
    with spark_settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": 10_000,
            "spark.sql.files.openCostInBytes": 1,
        },
    ):
        ingest_files(str(landing), bronze, quarantine)
    assert bronze.read().filter("string(line_no) = ban_invoice_id").count() == 2 * 998


@pytest.mark.parametrize("stop_at", ["bronze", "quarantine"])
def test_baan_files_are_ingested_exactly_once(
    landing, warehouse, bronze, quarantine, stop_at
):
    write_landing_file(landing, "first.csv", [line("B-1"), "cut"])
    with stopped_before_commit_to(warehouse.table(stop_at)):
        ingest_files(str(landing), bronze, quarantine)
    ingest_files(str(landing), bronze, quarantine)
    write_landing_file(
        landing, "resent.csv", [line("B-1"), "cut"], arrived_at=datetime(2024, 1, 1)
    )
    for _ in range(2):
        ingest_files(str(landing), bronze, quarantine)
    assert (
        column(bronze.read(), "file_name")
        == column(quarantine.read(), "file_name")
        == ["first.csv", "resent.csv"]
    )


def test_extracts_field_values_from_json_payload(spark, landing):
    payload = """{"ORA_INVOICE_ID": null, "INV_ID": "second", "ORA_VENDOR_ID": "", "SUPPLIER_ID": "unused",
                  "ora_status": "other key", "ORA_AMOUNT": 12345678.90, "ORA_PO_NUMBER": 1.50, "ORA_CURRENCY": true,
                  "ORA_LINE_DESC": {"n":[12345678.90,"1.50"]},
                  "ORACLE_SOURCE": "early", "ORACLE_SOURCE": "No. \\"7\\": 1.0"}"""
    add_batch_records(landing, "ORACLE", [(1, payload)])
    records_df = Inputs(spark, landing).table(RECORDS_TABLE)
    record = (
        validate_records(records_df, ORACLE)
        .select("reason", *ORACLE.record_types)
        .first()
    )
    assert {
        name: value for name, value in record.asDict().items() if value is not None
    } == {
        "ora_invoice_id": "second",
        "ora_vendor_id": "",
        "ora_amount": Decimal("12345678.90"),
        "ora_po_number": "1.50",
        "ora_currency": "true",
        "ora_line_desc": '{"n":[12345678.90,"1.50"]}',
        "oracle_source": 'No. "7": 1.0',
    }
    assert set(column(summarize_schema_drift(records_df), "record_count")) == {1}


@pytest.mark.parametrize("stop_at", ["bronze", "quarantine"])
def test_redelivered_records_are_deduplicated(
    spark, landing, warehouse, bronze, quarantine, stop_at
):
    def ingest():
        ingest_oracle(
            StreamInputs(spark, landing).table(RECORDS_TABLE), bronze, quarantine
        )

    valid_json = json.dumps({"INV_ID": "O-1"})
    add_batch_records(
        landing, "ORACLE", [(1, valid_json), (1, valid_json), (2, "timed out")]
    )
    with stopped_before_commit_to(warehouse.table(stop_at)):
        ingest()
    add_batch_records(
        landing,
        "ORACLE",
        [(1, valid_json), (2, "timed out"), (3, valid_json), (4, "{}")],
        JULY_20,
    )
    ingest()
    assert to_multiset(bronze.read().select("record_id", "loaded_at")) == to_multiset(
        [(1, JULY_10), (3, JULY_20)]
    )
    assert to_multiset(quarantine.read().select("payload", "reason")) == to_multiset(
        [("timed out", "no_json_object"), ("{}", "no_known_value")]
    )


def test_workday_records_are_held_until_sign_off(spark, landing, bronze, quarantine):
    def ingest(signed_off_at):
        return ingest_workday(
            StreamInputs(spark, landing).table(RECORDS_TABLE),
            bronze,
            quarantine,
            signed_off_at,
        )

    valid_json = json.dumps({"WD_INVOICE_ID": "W-1"})
    add_batch_records(landing, "WORKDAY", [(1, valid_json), (2, None)])
    assert not ingest(None)
    assert not ingest(datetime(2999, 1, 1))
    assert not bronze.exists() and not quarantine.exists()

    assert ingest(JULY_15)
    add_batch_records(landing, "WORKDAY", [(3, valid_json)], JULY_20)
    assert ingest(JULY_15)
    released_df = bronze.read().select("record_id", "loaded_at", "was_held")
    assert to_multiset(released_df) == to_multiset(
        [(1, JULY_15, True), (3, JULY_20, False)]
    )
    assert column(quarantine.read(), "record_id") == [2]


def test_sap_cdc_merge_is_idempotent_and_order_independent(
    spark, messy_dir, table, either_plan
):
    bronze_df, changes_df = Inputs(spark, messy_dir).tables(
        SAP.table, "sap_change_feed"
    )
    merge_changes(bronze_df, changes_df.filter("change_seq >= 150"), table)
    rows_before = to_multiset(table.read())
    with stopped_before_commit_to(table):
        merge_changes(bronze_df, changes_df, table)
    assert to_multiset(table.read()) == rows_before
    for batch_df in (
        changes_df.filter("change_seq < 150"),
        changes_df.filter("change_seq < 50"),
    ):
        merge_changes(bronze_df, batch_df, table)
    assert_matches_definition(
        table.read().drop("change_seq"), messy_dir, "sap_change_merge"
    )
