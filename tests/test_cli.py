"""Tests that the CLI runs each job against the given input and warehouse locations."""

from argparse import Namespace
from datetime import datetime

import pytest

from payloom.cli.context import Context
from payloom.cli.main import main
from payloom.cli.reports import REPORTS
from payloom.erp import ERPS, WORKDAY
from payloom.silver.rules import TRACEABLE
from payloom.sql_definitions import expand_definitions
from payloom.storage.catalog import register_files, scratch_schema
from payloom.storage.table import Warehouse
from tests.support import (
    add_invoices,
    assert_matches_definition,
    assert_matches_sql,
    to_multiset,
    column,
)


def payloom(warehouse, command, data_dir=None):
    return main(
        [
            *command.split(),
            "--warehouse",
            warehouse.path,
            *(["--input", str(data_dir)] if data_dir else []),
        ]
    )


@pytest.fixture(scope="module")
def built(spark, messy_dir, tmp_path_factory):
    """Build a warehouse containing both Silver tables and the Gold table."""
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("built")))
    for command in ("silver", "silver --definition traceable", "gold"):
        assert payloom(warehouse, command, messy_dir) == 0
    return warehouse


@pytest.mark.parametrize(
    ("command", "table"),
    [
        ("stream-baan", "baan_latest"),
        ("stream-sap", "sap_changed"),
        ("suggest-accounts --train-before 2025-02-01", "account_suggestions"),
    ],
)
def test_results_can_be_shown_and_compacted(built, messy_dir, capsys, command, table):
    assert payloom(built, command, messy_dir) == 0
    rows = to_multiset(built.table(table).read())
    assert [
        payloom(built, f"{subcommand} {table}")
        for subcommand in ("show", "compact", "unused")
    ] == [0, 0, 0]
    assert f"{built.path}/{table}/data/" in capsys.readouterr().out
    assert rows and to_multiset(built.table(table).read()) == rows


def test_warehouse_only_commands_run_without_input(spark, built):
    assert (
        payloom(
            built,
            "forecast --train-from 2024-11-01 --train-before 2025-04-01 --days 10",
        )
        == 0
    )
    assert built.table("high_value_expectations").read().count() == 4 * 10
    with scratch_schema(spark) as schema:
        assert payloom(built, f"silver-typed --typed-table {schema}.typed") == 0
        loaded_count = (
            spark.table(f"{schema}.typed").count()
            + spark.table(f"{schema}.typed_quarantine").count()
        )
    assert loaded_count == built.table("silver_ap_invoices").read().count()


def test_loads_landing_files_into_silver_using_mapping_sheet(
    warehouse, empty_dir, tmp_path
):
    (tmp_path / "landing").mkdir()
    (tmp_path / "landing" / "night.csv").write_text("HEADER\nBAN-001" + "," * 15)
    (tmp_path / "sheet.csv").write_text(
        "a,b,c,d,e,f,g,h,i\nBaan IV,BAN_INVOICE_ID,,PO_NUMBER,,Yes,,,"
    )
    assert (
        payloom(warehouse, f"ingest-baan --landing {tmp_path}/landing", empty_dir) == 0
    )
    assert (
        payloom(warehouse, f"silver-mapped --sheet {tmp_path}/sheet.csv", empty_dir)
        == 0
    )
    assert column(warehouse.table("silver_ap_invoices").read(), "po_number") == [
        "BAN-001"
    ]


def test_workday_data_is_not_stored_before_sign_off(warehouse, messy_dir):
    assert payloom(warehouse, "ingest-workday", messy_dir) == 0
    assert payloom(warehouse, "run --run-id monday --sources SAP", messy_dir) == 0
    assert not warehouse.table(WORKDAY.table).exists()
    assert set(column(warehouse.table("gold_ap_invoices").read(), "source_system")) == {
        "SAP"
    }


def test_all_reports_resolve_against_stored_tables(spark, built, messy_dir):
    args = Namespace(
        input=messy_dir,
        input_in_catalog=False,
        warehouse=built.path,
        at=datetime(2025, 1, 1),
        seed=0,
    )
    assert all(report(Context(spark, args)).columns for report in REPORTS.values())


def test_exit_code_distinguishes_failed_checks_from_errors(
    built, warehouse, tmp_path, capsys
):
    assert payloom(built, "check") == 1
    assert "refresh suite: FAILED" in capsys.readouterr().out
    assert payloom(warehouse, "check") == 2
    assert "there is no table" in capsys.readouterr().err
    for erp in ERPS:
        add_invoices(tmp_path, erp, {})
    assert payloom(warehouse, "silver-refresh", tmp_path) == 0
    assert payloom(warehouse, "check --suite onboarding") == 0


def test_downstream_jobs_read_ingested_data(warehouse, messy_dir):
    commands = [
        "ingest-oracle",
        "ingest-sap",
        "ingest-workday --signed-off-at 2025-07-15",
        "gold-refresh",
    ]
    commands += [
        "run --run-id monday --signed-off-at 2025-07-15",
        "report bronze_silver_reconciliation",
    ]
    assert [payloom(warehouse, command, messy_dir) for command in commands] == [
        0
    ] * len(commands)
    totals_df = (
        warehouse.table("bronze_silver_reconciliation")
        .read()
        .groupBy("source_system")
        .sum()
    )
    assert_matches_sql(
        totals_df.selectExpr(
            "source_system",
            "`sum(bronze_rows)` AS input_rows",
            "`sum(silver_rows)` AS silver_rows",
        ),
        messy_dir,
        expand_definitions(
            "SELECT source_system, input_rows, silver_rows FROM ${landing_to_gold_run}"
        ),
    )


def test_streamed_warehouse_supports_checks_restatement_and_withdrawal(
    warehouse, messy_dir, capsys
):
    commands = [
        "stream --sources BAAN WORKDAY",
        "withdraw WORKDAY BAAN,2025-01-01,2025-02-01",
        "gold-restate",
    ]
    assert [payloom(warehouse, command, messy_dir) for command in commands] == [
        0
    ] * len(commands)
    assert_matches_definition(
        warehouse.table("withdrawal_log").read().drop("withdrawal_no"),
        messy_dir,
        "delivery_withdrawal",
    )
    assert payloom(warehouse, "check") == 1
    printed_line_numbers = [
        int(line.split("\t")[0])
        for line in capsys.readouterr().out.splitlines()
        if line[:1].isdigit()
    ]
    assert printed_line_numbers == column(
        warehouse.table("refresh_check_evidence").read(), "line_no"
    )


def test_tables_can_be_read_and_written_by_qualified_name(spark, warehouse, messy_dir):
    with scratch_schema(spark) as schema:
        for erp in ERPS:
            register_files(
                spark, f"{schema}.{erp.table}", f"{messy_dir}/{erp.table}.parquet"
            )
        command = f"silver --input-in-catalog --definition traceable --catalog-table {schema}.silver"
        assert payloom(warehouse, command, schema) == 0
        assert_matches_definition(
            spark.table(f"{schema}.silver"), messy_dir, TRACEABLE.table
        )
        assert (
            payloom(
                warehouse, f"check --suite traceable --catalog-table {schema}.silver"
            )
            == 1
        )
