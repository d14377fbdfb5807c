"""Stream all sources into a single Silver table, then update Gold and run data quality checks."""

import time
from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from payloom.erp import ERPS, SAP, Erp
from payloom.errors import StorageError
from payloom.gold.enrich import Lookups
from payloom.gold.publish import GOLD_LAG, GOLD_TABLE
from payloom.ingest.sap import CHANGE_COLUMNS, to_bronze_rows
from payloom.operators.frames import union_all
from payloom.plans.downstream import sync_gold_with_silver
from payloom.quality.suites import REFRESH_SUITE, run_suite
from payloom.silver.incremental import SilverProgress, add_to_silver
from payloom.silver.rules import STANDARD
from payloom.silver.withdrawn import is_withdrawn, read_withdrawals
from payloom.sources.inputs import Inputs, conform
from payloom.sources.streams import StreamInputs
from payloom.storage.stream_sink import Batch, run_stream
from payloom.storage.table import Table, Warehouse


def read_history_and_changes(
    inputs: Inputs, cleared: Sequence[Erp] = ERPS
) -> DataFrame:
    """Read the Bronze history of the ``cleared`` systems, plus SAP's conformed change feed if SAP is included."""
    history_df = inputs.history(cleared)
    if SAP not in cleared:
        return history_df
    changes_df = conform(
        SAP, to_bronze_rows(inputs.table("sap_change_feed")), CHANGE_COLUMNS
    )
    return union_all([history_df, changes_df], fill_missing=True)


def streamed_sources(silver_table: Table) -> list[str] | None:
    """Return the source systems ``stream_sources_to_gold`` writes to the table, or None if it doesn't write to it."""
    return silver_table.progress().get("streamed_sources")


def stream_sources_to_gold(
    streams: StreamInputs,
    lookups: Lookups,
    warehouse: Warehouse,
    cleared: Sequence[Erp] = ERPS,
    interval: str | None = None,
    check_every: timedelta = GOLD_LAG,
) -> None:
    """Stream Bronze and the SAP change feed into the warehouse's Silver table, syncing Gold after each batch.

    Regardless of arrival order, an SAP invoice's latest change replaces or deletes all its Bronze rows, and a re-sent
    Baan row replaces the existing row if it has higher precedence. Quality checks scan the whole table, so a
    long-running stream runs them at most once per ``check_every``. The final state is always checked before
    returning. Failed checks don't block any rows.

    Raises:
        StorageError: if Silver was built by a batch job or from different sources, as rows would be duplicated.
    """
    silver_table = warehouse.table(STANDARD.table)
    results_table = REFRESH_SUITE.verdicts(warehouse)
    sources = [erp.name for erp in cleared]
    if silver_table.exists() and streamed_sources(silver_table) != sources:
        raise StorageError(
            f"{silver_table.path} wasn't streamed from {sources}; start a new warehouse"
        )

    def run_quality_checks() -> None:
        progress = SilverProgress.of(silver_table)
        state = [progress.build_id, progress.refresh_no]
        if results_table.progress().get("checked") != state:
            run_suite(
                REFRESH_SUITE,
                silver_table.read(),
                warehouse,
                {"checked": state, "checked_at": time.time()},
            )

    def process_batch(batch: Batch) -> None:
        if batch.is_new_to(silver_table):
            progress = SilverProgress.of(silver_table) or SilverProgress.new_build(
                batch.rows, STANDARD
            )
            active_df = batch.rows.filter(~is_withdrawn(read_withdrawals(warehouse)))
            add_to_silver(
                active_df,
                silver_table,
                STANDARD,
                progress.next(),
                {**batch.stamp, "streamed_sources": sources},
            )
        sync_gold_with_silver(lookups, warehouse)
        if (
            interval
            and time.time() - results_table.progress().get("checked_at", 0)
            >= check_every.total_seconds()
        ):
            run_quality_checks()

    sync_gold_with_silver(lookups, warehouse)
    run_stream(
        read_history_and_changes(streams, cleared),
        silver_table,
        process_batch,
        cache=True,
        interval=interval,
    )
    if silver_table.exists():
        run_quality_checks()


def stream_silver_to_gold(
    spark: SparkSession, data_dir: str, reader: type[StreamInputs] = StreamInputs
) -> DataFrame:
    """Stream the four Bronze tables and the SAP change feed through Silver, and return the Gold table."""
    warehouse = Warehouse.scratch(spark)
    stream_sources_to_gold(
        reader(spark, data_dir), Lookups.read(Inputs(spark, data_dir)), warehouse
    )
    return warehouse.table(GOLD_TABLE).read()
