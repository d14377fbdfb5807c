"""Incremental Gold refresh that processes only new Bronze rows and refreshes Silver on demand.

Silver has no schedule of its own here. Run ``refresh_gold`` as often as Gold's target lag requires. Gold uses the same
merge rules as Silver, so it also only appends rows on each refresh.
"""

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from datetime import datetime
from decimal import Decimal, localcontext
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payloom.erp import ERPS
from payloom.functions.money import MONEY_TYPE, total
from payloom.gold.enrich import GOLD_COLUMNS, Lookups, build_gold
from payloom.gold.publish import GOLD_LAG, GOLD_TABLE, NEEDS_RECOUNT
from payloom.gold.restatement import restate_gold
from payloom.operators.frames import create_small_df
from payloom.session import run_concurrently
from payloom.silver.incremental import SilverProgress, refresh_silver
from payloom.silver.rules import STANDARD
from payloom.silver.withdrawn import (
    LAST_WITHDRAWAL,
    WITHDRAWAL_LOG,
    is_withdrawn,
    read_withdrawals,
)
from payloom.sources.inputs import Inputs
from payloom.storage.merging import Merging
from payloom.storage.scratch import short_lived_scratch
from payloom.storage.table import Progress, Table, Warehouse

LOG_TABLE = "gold_refresh_log"

_LOG_SCHEMA = f"""refresh_no int, source_system string, rows_added bigint, rows_removed bigint,
                  row_count bigint, total_usd {MONEY_TYPE}"""

_QUARTER_CLOSE = datetime(2025, 3, 31, 23)
QUARTER_CLOSE_CUTOFFS = (
    _QUARTER_CLOSE,
    _QUARTER_CLOSE + GOLD_LAG,
    _QUARTER_CLOSE + 2 * GOLD_LAG,
    None,
)


class _Figures(NamedTuple):
    """Refresh metrics for one source system. The USD total is a string so it round-trips through JSON exactly."""

    rows_added: int = 0
    rows_removed: int = 0
    row_count: int = 0
    total_usd: str = "0"

    def after(
        self, added: int = 0, removed: int = 0, usd_delta: Decimal = Decimal(0)
    ) -> "_Figures":
        with localcontext(prec=38):
            return _Figures(
                added,
                removed,
                self.row_count + added - removed,
                str(Decimal(self.total_usd) + usd_delta),
            )


@dataclass(frozen=True)
class _LogEntry:
    """The Silver state that Gold reflects, plus Gold's metrics. Written in the same commit as the Gold rows."""

    build_id: str
    refresh_no: int
    figures: Mapping[str, _Figures]

    @classmethod
    def of(cls, table: Table) -> "_LogEntry | None":
        progress = table.progress()
        if "figures" not in progress:
            return None
        metrics = {
            system: _Figures(*values) for system, values in progress["figures"].items()
        }
        return cls(progress["build_id"], progress["refresh_no"], metrics)

    def followed_by(
        self, refresh_no: int, changes: Mapping[str, Sequence]
    ) -> "_LogEntry":
        metrics = {
            system: previous.after(*changes.get(system, ()))
            for system, previous in self.figures.items()
        }
        return _LogEntry(self.build_id, refresh_no, metrics)


def refresh_gold(
    arrivals: DataFrame,
    lookups: Lookups,
    warehouse: Warehouse,
    loaded_before: datetime | None = None,
    *,
    full: bool = False,
) -> DataFrame:
    """Refresh Silver and then Gold from the ``Inputs.arrivals`` loaded before a cutoff, and return the refresh log.

    For each refresh and source system, the log records the Gold rows added and removed and the resulting
    row count and USD total. A refresh with no new data is logged but rewrites no rows. A refresh interrupted
    after the Silver step, or before it was logged, is completed first. Withdrawn loads are excluded.
    """
    if not full:
        sync_gold_with_silver(lookups, warehouse)
    silver = warehouse.table(STANDARD.table)
    withdrawn = read_withdrawals(warehouse)
    refresh_silver(arrivals, silver, loaded_before, withdrawn=withdrawn, full=full)
    sync_gold_with_silver(lookups, warehouse)
    return warehouse.table(LOG_TABLE).read()


def sync_gold_with_silver(lookups: Lookups, warehouse: Warehouse) -> None:
    """Update Gold to match a full rebuild from the incrementally maintained Silver table and the current lookups.

    Completes any interrupted withdrawal, restates existing rows if a lookup table has changed, and applies the rows
    from pending refreshes, or all rows if Silver was rebuilt. Updating the refresh log requires a scan of the
    existing rows, so it is skipped for frequent streaming micro-batches.
    """
    silver, gold, log = (
        warehouse.table(name) for name in (STANDARD.table, GOLD_TABLE, LOG_TABLE)
    )
    target = SilverProgress.of(silver)
    last = _LogEntry.of(gold)
    if target is None:
        return
    is_streaming = target.ledger is None
    if not is_streaming:
        _write_log(gold, log)
    with short_lived_scratch(warehouse.spark):
        _finish_withdrawal(warehouse, silver, gold)
        if last is None or last.build_id != target.build_id:
            _rebuild_gold(gold, silver, lookups, target)
        else:
            restate_gold(lookups, warehouse)
            if last.refresh_no < target.refresh_no:
                (_append_new_silver_rows if is_streaming else _refresh_incrementally)(
                    gold, silver, lookups, target, last
                )
    if not is_streaming:
        _write_log(gold, log)


def _rebuild_gold(
    gold: Table, silver: Table, lookups: Lookups, target: SilverProgress
) -> None:
    merge_rules = replace(
        silver.merging(), hidden=[*silver.merging().hidden, "loaded_at", "refresh_no"]
    )

    def build_progress(written: DataFrame) -> Progress:
        entry = _build_log_entry(
            target.build_id, target.refresh_no, written, merge_rules
        )
        return asdict(entry) | {
            "lookups": lookups.fingerprint,
            "silver_version": silver.version(),
        }

    gold_df = build_gold(silver.read(with_hidden=True), lookups)
    gold.replace(
        gold_df,
        partition_by="source_system",
        merging=merge_rules,
        progress=build_progress,
    )


def _append_new_silver_rows(
    gold: Table,
    silver: Table,
    lookups: Lookups,
    target: SilverProgress,
    last: _LogEntry,
) -> None:
    """Append new Silver rows even if they are superseded, to avoid reading existing rows from either table."""
    new_rows = silver.written_since(gold.progress()["silver_version"]).filter(
        f"refresh_no > {last.refresh_no}"
    )
    progress = {"refresh_no": target.refresh_no, "silver_version": silver.version()}
    gold.append(
        build_gold(silver.merging().reduce(new_rows), lookups), progress=progress
    )


def _refresh_incrementally(
    gold: Table,
    silver: Table,
    lookups: Lookups,
    target: SilverProgress,
    last: _LogEntry,
) -> None:
    """Append Silver's changes, computing metrics from the written rows and one narrow scan for the superseded rows."""
    merge_rules = gold.merging()
    existing = gold.read(with_hidden=True)
    if gold.progress().get(NEEDS_RECOUNT):
        last = _build_log_entry(last.build_id, last.refresh_no, existing, merge_rules)

    def build_progress(changes: Mapping[str, Sequence]) -> Progress:
        return asdict(last.followed_by(target.refresh_no, changes)) | {
            NEEDS_RECOUNT: False
        }

    def build_progress_from_rows(written: DataFrame) -> Progress:
        return build_progress(
            _compute_refresh_metrics(
                merge_rules.show(written),
                merge_rules.show(merge_rules.displaced(existing, written)),
            )
        )

    if last.refresh_no < target.last_change:
        gold.append(
            build_gold(silver.read_few(f"refresh_no > {last.refresh_no}"), lookups),
            progress=build_progress_from_rows,
        )
    else:
        gold.note_progress(build_progress({}))


def _finish_withdrawal(warehouse: Warehouse, silver: Table, gold: Table) -> None:
    last_withdrawal = warehouse.table(LAST_WITHDRAWAL)
    log = warehouse.table(WITHDRAWAL_LOG)
    checkpoint = {"withdrawals": last_withdrawal.progress().get("withdrawals", 0)}

    def is_behind(table: Table) -> bool:
        return table.progress().get("withdrawals", 0) < checkpoint["withdrawals"]

    if not is_behind(log):
        return
    changes = last_withdrawal.read()
    should_remove = is_withdrawn(read_withdrawals(warehouse))
    restored = changes.filter("action = 'RESTORED'").drop("action")
    for table, rows in ((silver, restored.drop(*GOLD_COLUMNS)), (gold, restored)):
        if (
            is_behind(table)
            and table.progress().get("build_id")
            == last_withdrawal.progress()["build_id"]
        ):
            progress = {**checkpoint, NEEDS_RECOUNT: True}
            table.rewrite(
                lambda df: df.filter(should_remove),
                lambda df: df.filter(~should_remove),
                rows,
                progress=progress,
            )
    log_columns = (
        "action",
        *STANDARD.columns,
        *GOLD_COLUMNS,
        "loaded_at",
        f"{checkpoint['withdrawals']} AS withdrawal_no",
    )
    log.append(
        changes.filter(last_withdrawal.progress()["visible"]).selectExpr(*log_columns),
        progress=checkpoint,
    )


def _build_log_entry(
    build_id: str, refresh_no: int, df: DataFrame, merge_rules: Merging
) -> _LogEntry:
    empty_entry = _LogEntry(
        build_id, refresh_no, {erp.name: _Figures() for erp in ERPS}
    )
    return empty_entry.followed_by(
        refresh_no, _compute_refresh_metrics(merge_rules.show(df))
    )


def _compute_refresh_metrics(
    added: DataFrame, superseded: DataFrame | None = None
) -> dict[str, Sequence]:
    """Return the rows added, rows removed and net USD change for each source system."""
    changes = added.selectExpr("source_system", "true AS comes", "amount_usd")
    if superseded is not None:
        changes = changes.union(
            superseded.selectExpr("source_system", "false", "-amount_usd")
        )
    totals = changes.groupBy("source_system").agg(
        F.count_if("comes"), F.count_if(~F.col("comes")), total("amount_usd")
    )
    return {system: metrics for system, *metrics in totals.collect()}


def _write_log(gold: Table, log: Table) -> None:
    """Copy the entry committed with the Gold rows to the refresh log. A full rebuild starts a new log."""
    entry = _LogEntry.of(gold)
    last_logged = _LogEntry.of(log)
    if entry is None or entry == last_logged:
        return
    rows = [
        (entry.refresh_no, system, *counts, Decimal(usd))
        for system, (*counts, usd) in entry.figures.items()
    ]
    write = (
        log.append
        if last_logged and last_logged.build_id == entry.build_id
        else log.replace
    )
    write(create_small_df(log.spark, rows, _LOG_SCHEMA), progress=asdict(entry))


def read_arrivals_and_lookups(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, Lookups]:
    """Read the arrivals and lookup tables from ``data_dir`` concurrently."""
    inputs = Inputs(spark, data_dir)
    arrivals, lookups = run_concurrently(
        spark, inputs.arrivals, lambda: Lookups.read(inputs)
    )
    return arrivals, lookups


def gold_downstream_refresh(
    spark: SparkSession,
    data_dir: str,
    limits: Sequence[datetime | None] = QUARTER_CLOSE_CUTOFFS,
) -> DataFrame:
    """Refresh Gold once per cutoff in ``limits`` and return the refresh log.

    By default, runs a full load, two refreshes spaced by Gold's target lag, and a final catch-up.
    """
    arrivals, lookups = read_arrivals_and_lookups(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    for cutoff in limits:
        refresh_gold(arrivals, lookups, warehouse, cutoff)
    return warehouse.table(LOG_TABLE).read()
