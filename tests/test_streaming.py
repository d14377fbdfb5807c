"""Streaming jobs match their batch results regardless of arrival order or where a run is interrupted."""

from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from payloom.erp import BAAN, ERPS
from payloom.errors import StorageError
from payloom.gold.publish import GOLD_TABLE
from payloom.gold.rates import RateCalendar
from payloom.quality.suites import REFRESH_SUITE
from payloom.silver.rules import STANDARD
from payloom.sources.inputs import Inputs
from payloom.sources.streams import StreamInputs
from payloom.storage.scratch import materialize
from payloom.storage.stream_sink import run_stream
from payloom.streaming import layers
from payloom.streaming.layers import stream_sources_to_gold
from payloom.streaming.monitors import monitor_quality, raise_alerts
from payloom.streaming.silver import (
    append_to_silver,
    apply_sap_changes,
    upsert_latest_baan,
)
from payloom.streaming.vendor_spend import track_vendor_spend
from tests.support import (
    add_file,
    add_invoices,
    assert_matches_definition,
    to_multiset,
    column,
    get_file_mtimes,
    stopped_before_commit_to,
)

CHANGE_FEED_TABLE = "sap_change_feed"


@pytest.fixture(scope="module")
def rates(spark, messy_dir):
    return RateCalendar(Inputs(spark, messy_dir).table("fx_rates"))


@pytest.fixture
def run_with_a_stop(spark, messy_dir, tmp_path):
    """Return a runner that feeds a job the messy tables in three batches, interrupting the second before commit."""

    def add_batch(batch_index):
        for name in (CHANGE_FEED_TABLE, *(erp.table for erp in ERPS)):
            add_file(
                tmp_path,
                name,
                pq.read_table(Path(messy_dir) / f"{name}.parquet").to_pylist()[
                    batch_index::3
                ],
            )
        return StreamInputs(spark, tmp_path)

    def run(job, interrupted_table):
        job(add_batch(0))
        with stopped_before_commit_to(interrupted_table):
            job(add_batch(1))
        job(add_batch(2))

    return run


def test_silver_append_matches_batch_after_restart(run_with_a_stop, table, messy_dir):
    run_with_a_stop(lambda streams: append_to_silver(streams.history(), table), table)
    assert_matches_definition(table.read(), messy_dir, "stream_silver_append")


def test_baan_upsert_matches_batch_after_restart(run_with_a_stop, table, messy_dir):
    run_with_a_stop(
        lambda streams: upsert_latest_baan(streams.history([BAAN]), table), table
    )
    assert_matches_definition(
        table.read().drop("loaded_at"), messy_dir, "stream_baan_latest"
    )


def test_sap_cdc_matches_batch_after_restart(run_with_a_stop, table, messy_dir):
    run_with_a_stop(
        lambda streams: apply_sap_changes(streams.table(CHANGE_FEED_TABLE), table),
        table,
    )
    assert_matches_definition(table.read(), messy_dir, "stream_sap_changes")


def test_quality_metrics_match_batch_after_restart(
    spark, run_with_a_stop, table, messy_dir, either_plan
):
    run_with_a_stop(lambda streams: monitor_quality(streams.history(), table), table)
    assert_matches_definition(table.read(), messy_dir, "stream_quality_monitor")
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_high_value_alerts_match_batch_after_restart(
    run_with_a_stop, table, messy_dir, rates
):
    run_with_a_stop(
        lambda streams: raise_alerts(streams.history(), rates, table), table
    )
    assert_matches_definition(table.read(), messy_dir, "stream_high_value_alerts")


@pytest.mark.parametrize("stop_at", ["totals", "counted"])
def test_vendor_spend_matches_batch_after_restart(
    run_with_a_stop, warehouse, messy_dir, rates, stop_at
):
    totals_table, state_table, interrupted_table = map(
        warehouse.table, ("totals", "counted", stop_at)
    )
    run_with_a_stop(
        lambda streams: track_vendor_spend(
            streams.history(), rates, totals_table, state_table
        ),
        interrupted_table,
    )
    assert_matches_definition(
        totals_table.read(), messy_dir, "stream_gold_vendor_spend"
    )


def test_vendor_is_removed_when_its_only_invoice_is_superseded(
    spark, tmp_path, warehouse, rates
):
    totals_table = warehouse.table("totals")
    state_table = warehouse.table("counted")
    for vendor, day in (("first", 2), ("winner", 3), ("too old", 1)):
        resent_invoice = {
            "invoice_id": vendor,
            "vendor_id": vendor,
            "created_at": datetime(2025, 1, day),
        }
        add_invoices(tmp_path, BAAN, resent_invoice | {"currency_code": "USD"})
        track_vendor_spend(
            StreamInputs(spark, tmp_path).history([BAAN]),
            rates,
            totals_table,
            state_table,
        )
    assert totals_table.read().collect() == [("BAAN", "winner", 1, 100, 0)]


def test_backfill_reads_files_in_place_and_restart_is_idempotent(
    spark, tmp_path, table
):
    for _ in range(4):
        add_invoices(tmp_path, BAAN, {})
    for _ in range(2):
        upsert_latest_baan(
            StreamInputs(spark, tmp_path, files_per_batch=1).history([BAAN]), table
        )
    assert table.progress() == {"last_batch": 3}
    assert column(table.read(), "rows_seen") == [4]


def test_micro_batch_cleans_up_scratch_data(spark, tmp_path, table, shared_dir):
    add_invoices(tmp_path, BAAN, {})
    initial_paths = set(shared_dir.iterdir())
    stream = StreamInputs(spark, tmp_path).history([BAAN])
    run_stream(
        stream, table, lambda batch: batch.append(table, materialize(batch.rows))
    )
    assert table.read().count() == 1
    assert set(shared_dir.iterdir()) == initial_paths


def test_gold_and_quality_checks_share_one_silver_table(
    run_with_a_stop, warehouse, messy_dir, lookups
):
    silver = warehouse.table(STANDARD.table)
    gold = warehouse.table(GOLD_TABLE)
    run_with_a_stop(
        lambda streams: stream_sources_to_gold(streams, lookups, warehouse), gold
    )
    assert_matches_definition(gold.read(), messy_dir, "stream_silver_to_gold")
    assert to_multiset(silver.read().select(*STANDARD.columns)) == to_multiset(
        gold.read().select(*STANDARD.columns)
    )

    evidence_df = REFRESH_SUITE.evidence(warehouse).read().filter("check_no = 1")
    assert to_multiset(evidence_df.select("source_system", "row_count")) == to_multiset(
        gold.read().groupBy("source_system").count()
    )


def test_micro_batch_updates_gold_without_reading_existing_rows(
    spark, tmp_path, warehouse, lookups, monkeypatch
):
    monkeypatch.setattr(layers, "run_suite", lambda *_: None)
    add_invoices(
        tmp_path,
        BAAN,
        {"invoice_id": "1"},
        {"invoice_id": "9", "invoice_number": "N-2"},
    )
    stream_sources_to_gold(StreamInputs(spark, tmp_path), lookups, warehouse, [BAAN])
    original_contents = {
        path: path.read_bytes() for path in get_file_mtimes(warehouse.path)
    }
    for path in original_contents:
        path.write_text("unreadable for the length of this batch")
    add_invoices(
        tmp_path,
        BAAN,
        {"invoice_id": "2"},
        {"invoice_id": "8", "invoice_number": "N-2"},
    )
    stream_sources_to_gold(StreamInputs(spark, tmp_path), lookups, warehouse, [BAAN])
    for path, content in original_contents.items():
        path.write_bytes(content)
    assert column(warehouse.table(GOLD_TABLE).read(), "invoice_id") == ["2", "9"]


def test_stream_rejects_silver_table_built_by_batch_job(
    spark, messy_dir, warehouse, lookups
):
    warehouse.table(STANDARD.table).replace(spark.range(1))
    with pytest.raises(StorageError, match="wasn't streamed"):
        stream_sources_to_gold(StreamInputs(spark, messy_dir), lookups, warehouse)


def test_stream_fails_when_checkpoint_is_missing(spark, messy_dir, table):
    table.replace(spark.range(1), progress={"last_batch": 5})
    with pytest.raises(StorageError, match="checkpoint is gone"):
        append_to_silver(StreamInputs(spark, messy_dir).history(), table)
