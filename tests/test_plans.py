"""Tests that multi-layer pipeline runs recover from a failure between any two layers."""

from dataclasses import replace
from datetime import datetime
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from payloom.erp import BAAN, ERPS, ORACLE, SAP, WORKDAY
from payloom.errors import VerificationError
from payloom.gold.enrich import build_gold
from payloom.gold.publish import GOLD_TABLE
from payloom.gold.rates import RateCalendar
from payloom.gold.restatement import RESTATEMENT_LOG_TABLE, restate_gold
from payloom.ingest.bronze import ExtendedInputs
from payloom.ingest.hourly import WORKDAY_SIGN_OFF
from payloom.ingest.sap import ingest_changes
from payloom.plans.downstream import LOG_TABLE, QUARTER_CLOSE_CUTOFFS, refresh_gold
from payloom.plans.landing_to_gold import LandingRun
from payloom.plans.withdrawal import SUSPECT_LOADS, withdraw_loads
from payloom.quality.suites import REFRESH_SUITE
from payloom.silver.incremental import refresh_silver
from payloom.silver.rules import STANDARD, build_silver
from payloom.silver.withdrawn import WithdrawnLoads, is_withdrawn
from payloom.sources.inputs import Inputs
from payloom.sources.streams import StreamInputs
from payloom.storage.table import Table
from tests.support import (
    add_changes,
    add_file,
    add_invoices,
    assert_matches_definition,
    to_multiset,
    column,
    get_file_mtimes,
    count_rows_written_since,
    get_shuffle_bytes,
    stopped_before_commit_to,
    write_tables,
)


def assert_matches_full_rebuild(warehouse, history_df, lookups):
    expected = build_gold(build_silver(history_df), lookups).collect()
    assert to_multiset(warehouse.table(GOLD_TABLE).read()) == to_multiset(expected)
    silver_df = warehouse.table(STANDARD.table).read().select(*STANDARD.columns)
    assert to_multiset(silver_df) == to_multiset(
        row[: len(STANDARD.columns)] for row in expected
    )


def assert_log_matches_gold_totals(log_df, warehouse):
    latest_log_df = log_df.filter(
        F.col("refresh_no") == max(column(log_df, "refresh_no"))
    ).filter("row_count > 0")
    gold_df = warehouse.table(GOLD_TABLE).read().fillna(0)
    totals_df = gold_df.groupBy("source_system").agg(F.count("*"), F.sum("amount_usd"))
    assert to_multiset(
        latest_log_df.select("source_system", "row_count", "total_usd")
    ) == to_multiset(totals_df)


def test_gold_refresh_resumes_after_failure_at_any_layer(
    messy_arrivals, messy_dir, lookups, warehouse
):
    first_cutoff, *later_cutoffs = QUARTER_CLOSE_CUTOFFS
    refresh_gold(messy_arrivals, lookups, warehouse, first_cutoff)
    for cutoff, stop_at in zip(
        later_cutoffs, (STANDARD.table, LOG_TABLE, GOLD_TABLE), strict=True
    ):
        with stopped_before_commit_to(warehouse.table(stop_at)):
            refresh_gold(messy_arrivals, lookups, warehouse, cutoff)
        log_df = refresh_gold(messy_arrivals, lookups, warehouse, cutoff)
    assert_matches_definition(log_df, messy_dir, "gold_downstream_refresh")
    assert_matches_definition(
        warehouse.table(GOLD_TABLE).read(), messy_dir, "gold_ap_invoices"
    )

    mtimes_before = get_file_mtimes(warehouse.path)
    refresh_gold(messy_arrivals, lookups, warehouse)
    assert get_file_mtimes(warehouse.path) == mtimes_before


def test_gold_catches_up_after_silver_refresh_or_rebuild(
    messy_arrivals, messy_dir, lookups, warehouse
):
    silver = warehouse.table(STANDARD.table)
    gold = warehouse.table(GOLD_TABLE)
    refresh_gold(messy_arrivals, lookups, warehouse, datetime(2025, 1, 1))
    refresh_silver(messy_arrivals, silver, datetime(2026, 1, 1))
    refresh_silver(messy_arrivals, silver)
    refresh_gold(messy_arrivals, lookups, warehouse)
    assert_matches_definition(gold.read(), messy_dir, "gold_ap_invoices")

    log_df = refresh_gold(messy_arrivals, lookups, warehouse, full=True)
    assert column(log_df, "refresh_no") == [0] * 4
    assert sum(column(log_df, "row_count")) == gold.read().count()


def test_restarted_run_skips_completed_stages(spark, messy_dir, warehouse):
    input_mtimes = get_file_mtimes(messy_dir)
    run = LandingRun(Inputs(spark, messy_dir), warehouse, "monday", WORKDAY_SIGN_OFF)
    with stopped_before_commit_to(warehouse.table(GOLD_TABLE)):
        run.run()
    mtimes_before = get_file_mtimes(warehouse.path)

    assert_matches_definition(run.run(), messy_dir, "landing_to_gold_run")
    assert all(
        GOLD_TABLE in path.parts
        for path in get_file_mtimes(warehouse.path).keys() - mtimes_before.keys()
    )
    assert REFRESH_SUITE.verdicts(warehouse).read().count() == 9
    assert get_file_mtimes(messy_dir) == input_mtimes


def test_next_run_ingests_new_files_and_released_backlog(spark, tmp_path, warehouse):
    def make_extract_lines(file_name, *vendors):
        """Build synthetic lines that tie on invoice ID, invoice number, creation time and arrival time."""
        file_metadata = {"file_name": file_name, "arrived_at": WORKDAY_SIGN_OFF}
        return [
            file_metadata | {"line_no": line_no, "raw_line": f"1,R,{vendor}" + "," * 13}
            for line_no, vendor in enumerate(vendors, start=2)
        ]

    held_record = {
        "record_id": 1,
        "source_system": "WORKDAY",
        "batch_id": 1,
        "arrived_at": datetime(2025, 7, 1),
    }
    input_dir = write_tables(
        tmp_path / "given",
        baan_extract_lines=make_extract_lines("b.csv", "second line", "third line"),
        hourly_batch_records=[held_record | {"payload": '{"WD_SUPPLIER_ID": "held"}'}],
    )

    def run_pipeline(run_id, signed_off_at):
        summary_df = LandingRun(
            Inputs(spark, input_dir), warehouse, run_id, signed_off_at
        ).run()
        gold_df = (
            warehouse.table(GOLD_TABLE).read().select("source_system", "vendor_id")
        )
        return sum(column(summary_df, "input_rows")), to_multiset(gold_df)

    assert run_pipeline("monday", None) == (2, to_multiset([(BAAN.name, "third line")]))
    add_file(input_dir, "baan_extract_lines", make_extract_lines("c.csv", "later file"))
    assert run_pipeline("tuesday", WORKDAY_SIGN_OFF) == (
        4,
        to_multiset([(BAAN.name, "later file"), (WORKDAY.name, "held")]),
    )


def test_late_bronze_rows_are_processed_without_copying_or_replay(
    spark, tmp_path, warehouse
):
    input_dir = write_tables(tmp_path / "given")
    add_invoices(input_dir, SAP, {"invoice_id": "kept"}, {"invoice_id": "deleted"})
    add_changes(
        input_dir, {"invoice_id": "deleted", "change_seq": 1, "change_type": "D"}
    )
    LandingRun(
        Inputs(spark, input_dir), warehouse, "monday", cleared=[SAP, ORACLE]
    ).run()
    mtimes_before = get_file_mtimes(warehouse.table(SAP.table).path)
    assert count_rows_written_since({}, warehouse.table(SAP.table).path) == 1

    add_invoices(input_dir, ORACLE, {"invoice_id": "late"})
    add_invoices(input_dir, SAP, {"invoice_id": "deleted"})
    LandingRun(
        Inputs(spark, input_dir), warehouse, "tuesday", cleared=[SAP, ORACLE]
    ).run()
    assert column(warehouse.table(GOLD_TABLE).read(), "invoice_id") == ["kept", "late"]
    assert get_file_mtimes(warehouse.table(SAP.table).path) == mtimes_before


@pytest.mark.parametrize("erp", [SAP, BAAN], ids=lambda erp: erp.name)
def test_run_shuffles_only_invoices_with_duplicate_keys(
    spark, tmp_path, warehouse, large_plans, erp
):
    text = "A made-up description. " * 100

    def make_invoices(ids, **overrides):
        return [
            {"invoice_id": f"I{n}", "invoice_number": f"N{n}", "line_description": text}
            | overrides
            for n in ids
        ]

    input_dir = write_tables(tmp_path / "given")
    add_invoices(
        input_dir,
        erp,
        *make_invoices(range(200), vendor_id="old", created_at=datetime(2025, 1, 1)),
    )
    if erp is SAP:
        add_changes(
            input_dir,
            *(
                make_invoices([n], vendor_id="new", change_seq=n)[0]
                for n in range(195, 400)
            ),
        )
    else:
        later_timestamps = dict.fromkeys(
            ("created_at", "loaded_at"), datetime(2025, 6, 1)
        )
        add_invoices(
            input_dir,
            erp,
            *make_invoices(range(195, 400), vendor_id="new", **later_timestamps),
        )
    with patch.object(
        Table, "replace", autospec=True, side_effect=Table.replace
    ) as replace_spy:
        LandingRun(Inputs(spark, input_dir), warehouse, "monday", cleared=[erp]).run()

    silver = warehouse.table(STANDARD.table)
    expected = to_multiset((f"I{n}", "old" if n < 195 else "new") for n in range(400))
    assert to_multiset(silver.read().select("invoice_id", "vendor_id")) == expected
    (written_df,) = (
        call.args[1]
        for call in replace_spy.call_args_list
        if call.args[0].path == silver.path
    )
    assert len(written_df.collect()) == 400
    assert 0 < get_shuffle_bytes(written_df) < 40 * len(text)


def test_refresh_matches_full_rebuild_after_backdated_files_and_source_removal(
    spark, tmp_path, warehouse, lookups
):
    def refresh_and_verify(cleared_erps):
        arrivals_df = Inputs(spark, tmp_path).arrivals(cleared_erps)
        log_df = refresh_gold(arrivals_df, lookups, warehouse)
        assert_matches_full_rebuild(warehouse, arrivals_df, lookups)
        return log_df

    for erp in (ORACLE, BAAN, WORKDAY):
        add_invoices(
            tmp_path,
            erp,
            {"invoice_id": "1"},
            {"invoice_id": "2", "invoice_number": "N-2"},
        )
    refresh_and_verify([ORACLE, BAAN, WORKDAY])
    mtimes_before = get_file_mtimes(warehouse.path)
    add_invoices(tmp_path, ORACLE, {"invoice_id": "loaded at the same moment"})
    add_invoices(
        tmp_path,
        BAAN,
        {"invoice_id": "backdated re-send", "loaded_at": datetime(2020, 1, 1)},
    )
    assert_log_matches_gold_totals(
        refresh_and_verify([ORACLE, BAAN, WORKDAY]), warehouse
    )
    assert (
        count_rows_written_since(mtimes_before, warehouse.table(GOLD_TABLE).path) == 2
    )
    refresh_and_verify([ORACLE, BAAN])


def test_lookup_changes_restate_gold_and_are_logged_once(
    messy_arrivals, messy_dir, lookups, warehouse
):
    silver, gold, restatement_log = map(
        warehouse.table, (STANDARD.table, GOLD_TABLE, RESTATEMENT_LOG_TABLE)
    )
    euro_rates = RateCalendar(lookups.rates.fx_rates.filter("currency_code = 'EUR'"))
    stale_lookups = replace(
        lookups,
        rates=euro_rates,
        chart=lookups.chart.withColumn("account_name", F.lit("misspelled")),
    )
    refresh_gold(messy_arrivals, stale_lookups, warehouse, datetime(2025, 3, 1))
    stale_rows = to_multiset(gold.read())
    silver_mtimes = get_file_mtimes(silver.path)
    with pytest.raises(VerificationError, match="2 rows for"):
        restate_gold(
            replace(lookups, chart=lookups.chart.union(lookups.chart)), warehouse
        )
    with stopped_before_commit_to(gold):
        restate_gold(lookups, warehouse)
    assert to_multiset(gold.read()) == stale_rows
    with stopped_before_commit_to(restatement_log):
        restate_gold(lookups, warehouse)
    restated_count = (stale_rows - to_multiset(gold.read())).total()
    assert restated_count and get_file_mtimes(silver.path) == silver_mtimes

    assert_log_matches_gold_totals(
        refresh_gold(messy_arrivals, lookups, warehouse), warehouse
    )
    assert_matches_definition(gold.read(), messy_dir, "gold_ap_invoices")
    assert column(restatement_log.read(), "refresh_no") == [1] * restated_count
    refresh_gold(messy_arrivals, stale_lookups, warehouse)
    assert_matches_full_rebuild(warehouse, messy_arrivals, stale_lookups)


def test_fingerprint_changes_when_any_lookup_table_changes(lookups):
    tables = {
        name: getattr(lookups, name).limit(1)
        for name in ("account_map", "chart", "cost_center_map")
    }
    tables["rates"] = RateCalendar(lookups.rates.fx_rates.limit(1))
    assert (
        len(
            {
                lookups.fingerprint,
                *(
                    replace(lookups, **{name: tables[name]}).fingerprint
                    for name in tables
                ),
            }
        )
        == 5
    )
    assert (
        replace(lookups, chart=lookups.chart.repartition(3)).fingerprint
        == lookups.fingerprint
    )


def test_withdrawal_persists_across_failure_rerun_and_rebuild(
    spark, messy_arrivals, messy_dir, lookups, warehouse
):
    remaining_df = messy_arrivals.filter(~is_withdrawn(SUSPECT_LOADS))
    refresh_gold(messy_arrivals, lookups, warehouse)
    with stopped_before_commit_to(warehouse.table(GOLD_TABLE)):
        withdraw_loads(SUSPECT_LOADS, messy_arrivals, lookups, warehouse)
    refresh_gold(messy_arrivals, lookups, warehouse)
    assert_matches_full_rebuild(warehouse, remaining_df, lookups)

    mtimes_before = get_file_mtimes(warehouse.path)
    log_df = withdraw_loads(SUSPECT_LOADS, messy_arrivals, lookups, warehouse)
    assert_matches_definition(
        log_df.drop("withdrawal_no"), messy_dir, "delivery_withdrawal"
    )
    assert get_file_mtimes(warehouse.path) == mtimes_before
    refresh_gold(messy_arrivals, lookups, warehouse, full=True)
    assert_matches_full_rebuild(warehouse, remaining_df, lookups)
    assert (
        ExtendedInputs(Inputs(spark, messy_dir), warehouse).history(ERPS).count()
        == remaining_df.count()
    )


def test_withdrawing_sap_changes_restores_superseded_rows(
    spark, tmp_path, warehouse, lookups
):
    inputs = ExtendedInputs(Inputs(spark, tmp_path), warehouse)
    gold = warehouse.table(GOLD_TABLE)
    add_invoices(
        tmp_path, SAP, {"invoice_id": "a"}, {"invoice_id": "a"}, {"invoice_id": "b"}
    )
    for change in (
        {"invoice_id": "b", "change_seq": 1, "change_type": "D"},
        {"invoice_id": "a", "change_seq": 2},
    ):
        add_changes(tmp_path, change)
        ingest_changes(
            StreamInputs(spark, tmp_path).table("sap_change_feed"),
            warehouse.table(SAP.table),
        )
        refresh_gold(inputs.arrivals([SAP]), lookups, warehouse)
    assert column(gold.read(), "invoice_id") == ["a"]

    log_df = withdraw_loads(
        [WithdrawnLoads.parse("SAP,2025-07-01")],
        inputs.arrivals([SAP]),
        lookups,
        warehouse,
    )
    assert column(log_df, "action") == ["REMOVED"] + ["RESTORED"] * 3
    add_invoices(tmp_path, SAP, {"invoice_id": "c"})
    assert_log_matches_gold_totals(
        refresh_gold(inputs.arrivals([SAP]), lookups, warehouse), warehouse
    )
    assert column(gold.read(), "invoice_id") == ["a", "a", "b", "c"]


@pytest.mark.parametrize("text", ["sap", "BAAN,2025-02-01,2025-01-01"])
def test_withdrawal_rejects_unknown_source_or_empty_date_range(text):
    with pytest.raises(ValueError, match="unknown source|is empty"):
        WithdrawnLoads.parse(text)
