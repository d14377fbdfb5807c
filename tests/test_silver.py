"""Tests for silver transformation rules on handcrafted rows, and for job guarantees such as idempotency."""

from datetime import date, datetime

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from payloom.erp import BAAN, ORACLE, SAP, WORKDAY
from payloom.errors import VerificationError
from payloom.per_source import is_from_source
from payloom.silver import onboarding
from payloom.silver.incremental import refresh_silver
from payloom.silver.lineage import reconcile, find_superseded_rows
from payloom.silver.mappings import map_silver, silver_from_field_mappings
from payloom.silver.publish import publish_silver, get_silver_before
from payloom.silver.rules import STANDARD, TRACEABLE, build_silver
from payloom.silver.timeline import publish_snapshots, build_version_history
from payloom.silver.typed import TYPED_COLUMNS, load_typed
from payloom.sources.inputs import Inputs
from payloom.storage.catalog import CatalogTable, scratch_schema
from tests.support import (
    add_file,
    add_invoices,
    assert_matches_definition,
    to_multiset,
    column,
    history_of,
    invoice,
    stopped_before_commit_to,
)

JANUARY, FEBRUARY, MARCH, APRIL = (datetime(2025, month, 1) for month in range(1, 5))

STATUSES = [
    (SAP, "APPROVED", "APPROVED", "APPROVED"),
    (SAP, "PENDING ", "UNKNOWN", "PENDING "),
    (SAP, "POSTED", "UNKNOWN", "POSTED"),
    (SAP, None, "UNKNOWN", None),
    (ORACLE, "VALIDATED", "APPROVED", "APPROVED"),
    (ORACLE, "APPROVED", "UNKNOWN", "APPROVED"),
    (BAAN, "POSTED", "APPROVED", "APPROVED"),
    (BAAN, "posted", "UNKNOWN", "posted"),
    (WORKDAY, "In Review", "PENDING", "PENDING"),
    (WORKDAY, "PENDING", "UNKNOWN", "PENDING"),
    (WORKDAY, "Refusé", "UNKNOWN", "REFUSÉ"),
]


def read_silver_columns(table):
    return table.read().select(*STANDARD.columns)


def test_status_mapping_in_standard_and_traceable_definitions(spark):
    rows = (
        invoice(erp, invoice_number=f"{n:02}", approval_status=raw)
        for n, (erp, raw, *_) in enumerate(STATUSES)
    )
    history = history_of(spark, rows)
    for expected_index, definition in ((2, STANDARD), (3, TRACEABLE)):
        silver = build_silver(history, definition).orderBy("invoice_number").collect()
        assert [row.approval_status for row in silver] == [
            case[expected_index] for case in STATUSES
        ]


def test_baan_deduplication_precedence(spark):
    duplicate_pairs = {
        "later creation": (
            {"created_at": MARCH, "invoice_id": "1"},
            {"invoice_id": "2", "loaded_at": APRIL},
        ),
        "dated": ({"invoice_id": "3"}, {"invoice_id": "4", "created_at": None}),
        "greater id": ({"invoice_id": "9"}, {"invoice_id": "10", "loaded_at": APRIL}),
        None: ({"loaded_at": APRIL}, {"loaded_at": MARCH}),
    }
    rows = [
        invoice(BAAN, invoice_number=number, line_description=outcome, **overrides)
        for number, pair in duplicate_pairs.items()
        for outcome, overrides in zip(("wins", "loses"), pair)
    ]
    assert (
        column(build_silver(history_of(spark, rows)), "line_description")
        == ["wins"] * 4
    )


def test_superseded_baan_rows_report_drop_reason(spark):
    retained_row = invoice(BAAN, invoice_id="9")
    variants = [
        {"vendor_id": "V-2", "invoice_amount": -1},
        {"invoice_amount": -1},
        {"vendor_id": None},
    ]
    variants += [{"invoice_number": None}] * 2
    rows = [
        retained_row,
        retained_row,
        *(
            invoice(BAAN, invoice_id=str(n), **overrides)
            for n, overrides in enumerate(variants)
        ),
    ]
    reasons = find_superseded_rows(history_of(spark, rows)).select(
        "invoice_id", "reason"
    )
    assert to_multiset(reasons) == to_multiset(
        zip("90123", ["COPY", "OTHER_VENDOR", "OTHER_SIGN", "RESENT", "NULL_REF"])
    )


def test_source_is_not_read_until_cleared_for_publishing(spark, tmp_path, table):
    add_invoices(tmp_path, SAP, {}, {})
    inputs = Inputs(spark, tmp_path)
    assert column(publish_silver(inputs, table, cleared=["SAP"]), "source_system") == [
        "SAP",
        "SAP",
    ]
    add_invoices(tmp_path, WORKDAY, {})
    assert publish_silver(inputs, table, cleared=["SAP", "WORKDAY"]).count() == 3
    with pytest.raises(ValueError, match="unknown source systems"):
        publish_silver(inputs, table, cleared=["sap"])


def test_refresh_is_resumable_and_idempotent(messy_arrivals, table, either_plan):
    refresh_silver(messy_arrivals, table, FEBRUARY)
    initial_files = set(table.read().inputFiles())
    with stopped_before_commit_to(table):
        refresh_silver(messy_arrivals, table, APRIL)
    assert to_multiset(read_silver_columns(table)) == to_multiset(
        get_silver_before(messy_arrivals, FEBRUARY)
    )

    refresh_silver(messy_arrivals, table, APRIL)
    assert to_multiset(read_silver_columns(table)) == to_multiset(
        get_silver_before(messy_arrivals, APRIL)
    )
    assert initial_files <= set(table.read().inputFiles())

    state = table.progress(), set(table.read().inputFiles())
    refresh_silver(messy_arrivals, table, APRIL)
    refresh_silver(messy_arrivals, table, FEBRUARY)
    assert (table.progress(), set(table.read().inputFiles())) == state


def test_refresh_picks_up_late_arriving_sources(messy_arrivals, table):
    refresh_silver(messy_arrivals.filter(is_from_source(SAP, ORACLE)), table)
    refresh_silver(messy_arrivals, table)
    assert to_multiset(read_silver_columns(table)) == to_multiset(
        build_silver(messy_arrivals)
    )
    assert column(table.read().select("refresh_no").distinct(), "refresh_no") == [0, 1]


def test_table_with_incompatible_progress_metadata_is_rebuilt(
    spark, messy_arrivals, table
):
    table.replace(spark.range(1), progress={"refresh_no": 7})
    refresh_silver(messy_arrivals, table)
    assert to_multiset(read_silver_columns(table)) == to_multiset(
        build_silver(messy_arrivals)
    )
    refresh_silver(messy_arrivals, table, definition=TRACEABLE)
    assert to_multiset(table.read().select(*TRACEABLE.columns)) == to_multiset(
        build_silver(messy_arrivals, TRACEABLE)
    )


def test_refresh_cutoff_is_tracked_per_file(spark, tmp_path, table):
    def refresh_and_get_ids(cutoff):
        refresh_silver(Inputs(spark, tmp_path).arrivals([ORACLE]), table, cutoff)
        return "".join(column(table.read(), "invoice_id"))

    def add_source_file(**load_times):
        add_invoices(
            tmp_path,
            ORACLE,
            *(
                {"invoice_id": invoice_id, "loaded_at": ts}
                for invoice_id, ts in load_times.items()
            ),
        )

    add_source_file(a=JANUARY, b=FEBRUARY, c=MARCH)
    assert refresh_and_get_ids(MARCH) == "ab"
    add_source_file(d=JANUARY, e=FEBRUARY)
    assert refresh_and_get_ids(FEBRUARY) == "abd"
    assert refresh_and_get_ids(None) == "abcde"


def test_modified_source_file_triggers_rebuild(spark, tmp_path, table):
    add_invoices(tmp_path, ORACLE, {"invoice_id": "1"})
    refresh_silver(Inputs(spark, tmp_path).arrivals([ORACLE]), table)
    (path,) = (tmp_path / f"{ORACLE.table}.parquet").iterdir()
    pq.write_table(pq.read_table(path).take([0, 0]), path)
    refresh_silver(Inputs(spark, tmp_path).arrivals([ORACLE]), table)
    assert column(table.read(), "refresh_no") == [0, 0]


def test_default_field_mappings_produce_standard_silver(spark, sample_dir):
    assert_matches_definition(
        silver_from_field_mappings(spark, sample_dir), sample_dir, "silver_ap_invoices"
    )


def test_invalid_field_mappings_are_reported(spark, tmp_path):
    invalid_mappings = [
        ("SAP", "sap_amount", "vendor_id", "TYPES_DIFFER"),
        ("SAP", "sap_nothing", "vendor_id", "UNKNOWN_SOURCE_COLUMN"),
        ("SAP", "sap_status", "status", "UNKNOWN_TARGET_COLUMN"),
        ("OTHER", "id", "invoice_id", "UNKNOWN_SYSTEM"),
    ]
    valid_mappings = [
        ("SAP", "sap_invoice_id", "invoice_id"),
        ("SAP", "sap_company_code", None),
    ]
    column_names = ("source_system", "source_column", "target_column")
    add_file(
        tmp_path,
        "field_mappings",
        [dict(zip(column_names, row)) for row in invalid_mappings + valid_mappings],
    )
    add_invoices(tmp_path, SAP, {})
    inputs = Inputs(spark, tmp_path)
    silver, findings = map_silver(inputs, inputs.table("field_mappings"))
    assert silver.collect() == [("ID-1", *[None] * 14, "SAP")]
    assert to_multiset(findings.filter("finding != 'UNMAPPED_TARGET'")) == to_multiset(
        invalid_mappings
    )
    assert findings.filter("finding = 'UNMAPPED_TARGET'").count() == 14


def test_typed_load_overwrites_both_tables_and_spark_enforces_length_limits(spark):
    invalid_row = invoice(SAP, vendor_id=None, po_number="P" * 20 + " ")
    silver = build_silver(
        history_of(
            spark, [invoice(SAP, po_number="\N{GRINNING FACE}" * 20), invalid_row]
        )
    )
    with scratch_schema(spark) as schema:
        table = CatalogTable(spark, f"{schema}.typed")
        quarantine = CatalogTable(spark, f"{schema}.quarantine")
        for _ in range(2):
            load_typed(silver, table, quarantine)
        assert table.read().count() == 1
        assert column(quarantine.read(), "faults") == ["null:vendor_id,long:po_number"]
        with pytest.raises(PySparkException, match="EXCEED_LIMIT_LENGTH"):
            table.stage(
                silver.withColumn("currency_code", F.lit("EURO")),
                declared=", ".join(TYPED_COLUMNS),
            )


def test_interrupted_or_invalid_upgrade_leaves_table_unchanged(
    messy_history, table, monkeypatch
):
    original_df = messy_history.filter(is_from_source(SAP, ORACLE)).select(
        *TRACEABLE.columns
    )
    table.replace(original_df)
    with stopped_before_commit_to(table):
        onboarding.upgrade_silver(table, messy_history)
    with monkeypatch.context() as patcher, pytest.raises(VerificationError):
        patcher.setattr(onboarding, "build_silver", lambda *_: original_df.limit(1))
        onboarding.upgrade_silver(table, messy_history)
    assert to_multiset(table.read()) == to_multiset(original_df)

    first_report, rerun_report = (
        onboarding.upgrade_silver(table, messy_history) for _ in range(2)
    )
    assert to_multiset(table.read()) == to_multiset(
        build_silver(messy_history, TRACEABLE)
    )
    assert column(first_report.filter("rows_added > 0"), "source_system") == [
        "BAAN",
        "WORKDAY",
    ]
    assert column(first_report.filter("statuses_restated > 0"), "source_system") == [
        "ORACLE"
    ]
    assert rerun_report.filter("rows_added != 0 OR statuses_restated != 0").isEmpty()


def test_version_history_excludes_late_arriving_stale_rows(spark):
    rows = [
        invoice(BAAN, invoice_id="first", created_at=FEBRUARY, loaded_at=FEBRUARY),
        invoice(BAAN, invoice_id="stale", created_at=JANUARY, loaded_at=MARCH),
        invoice(BAAN, invoice_id="newer", created_at=MARCH, loaded_at=APRIL),
    ]
    versions = build_version_history(history_of(spark, rows * 2)).select(
        "invoice_id", "valid_from", "valid_to", "is_current"
    )
    assert to_multiset(versions) == to_multiset(
        [("first", FEBRUARY, APRIL, False), ("newer", APRIL, None, True)]
    )


def test_snapshot_rerun_overwrites_only_requested_month(spark, table, either_plan):
    rows = [invoice(SAP, loaded_at=ts) for ts in (JANUARY, FEBRUARY, APRIL)]
    publish_snapshots(history_of(spark, rows), table)
    restated_history = history_of(
        spark, [row | {"currency_code": "GBP"} for row in rows]
    )
    snapshots = publish_snapshots(restated_history, table, [date(2025, 2, 14)])
    assert to_multiset(
        snapshots.selectExpr("month(snapshot_month)", "currency_code", "row_count")
    ) == to_multiset([(1, "EUR", 1), (2, "GBP", 2), (4, "EUR", 3)])


def test_reconciliation_fails_on_row_count_or_amount_mismatch(spark):
    history = history_of(
        spark, [invoice(SAP, invoice_amount=None), invoice(BAAN), invoice(BAAN)]
    )
    silver = build_silver(history)
    for invalid_df in (
        silver.filter(is_from_source(BAAN)),
        silver.withColumn("invoice_amount", F.expr("invoice_amount - 0.01")),
    ):
        with pytest.raises(VerificationError, match="don't balance"):
            reconcile(history, invalid_df)
