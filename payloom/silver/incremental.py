"""Incremental refresh of Silver from newly loaded Bronze rows.

A refresh appends rows without reading the existing ones. The table's merge rules determine which rows supersede
others. The reference to the ledger of processed loads is written in the same commit as the rows.
"""

from collections.abc import Sequence
from dataclasses import asdict, dataclass, fields, replace
from datetime import datetime
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payloom.erp import SAP
from payloom.functions.dates import to_naive_utc, timestamp
from payloom.ingest.sap import CHANGE_COLUMNS, IS_NOT_DELETED
from payloom.silver.ledger import LEDGER_SCHEMA, advance_ledger, get_unprocessed_rows
from payloom.silver.rules import (
    BAAN_ORIGIN,
    IS_BAAN,
    STANDARD,
    Definition,
    get_baan_precedence,
)
from payloom.silver.withdrawn import WithdrawnLoads, is_withdrawn
from payloom.sources.inputs import Inputs
from payloom.storage.merging import Merging, MergeRule
from payloom.storage.table import Progress, Table

MONTHLY_CUTOFFS = (
    datetime(2025, 4, 1),
    datetime(2025, 5, 1),
    datetime(2025, 6, 1),
    None,
)


@dataclass(frozen=True)
class SilverProgress:
    """Checkpoint state of an incrementally refreshed Silver table.

    Attributes:
        build_id: identifies the full load that initialized the table.
        columns: the definition's columns, followed by the ranking columns.
        refresh_no: the number of the last refresh; 0 is the full load.
        last_change: the number of the last refresh that had new rows.
        loaded_before: the last refresh's cutoff as an ISO string, or None if it processed all available rows.
        ledger: the ledger directory, relative to the table path. None for a table written by a stream.
    """

    build_id: str
    columns: Sequence[str]
    refresh_no: int = -1
    last_change: int = -1
    loaded_before: str | None = None
    ledger: str | None = None

    @classmethod
    def of(cls, table: Table) -> "SilverProgress | None":
        """Return the progress stored with a table, or None if it is missing or incomplete."""
        saved = table.progress()
        names = [field.name for field in fields(cls)]
        return (
            cls(*(saved[name] for name in names))
            if all(name in saved for name in names)
            else None
        )

    @classmethod
    def new_build(cls, arrivals: DataFrame, definition: Definition) -> "SilverProgress":
        """Create the initial progress for a table that has not been loaded yet."""
        return cls(uuid4().hex, [*definition.columns, *_ranking_columns(arrivals)])

    def next(self, has_rows: bool = True) -> "SilverProgress":
        """Return the progress advanced by one refresh."""
        refresh_no = self.refresh_no + 1
        return replace(
            self,
            refresh_no=refresh_no,
            last_change=refresh_no if has_rows else self.last_change,
        )

    def reaches(self, cutoff: str | None) -> bool:
        """Return whether the last refresh already covered ``cutoff``."""
        return self.loaded_before is None or (
            cutoff is not None and cutoff <= self.loaded_before
        )

    def read_ledger(self, table: Table) -> DataFrame | None:
        """Read the ledger of processed loads for ``table``, or return None if it has no ledger."""
        return (
            table.spark.read.schema(LEDGER_SCHEMA).parquet(
                f"{table.path}/{self.ledger}"
            )
            if self.ledger
            else None
        )


def refresh_silver(
    arrivals: DataFrame,
    table: Table,
    loaded_before: datetime | None = None,
    definition: Definition = STANDARD,
    *,
    withdrawn: Sequence[WithdrawnLoads] = (),
    full: bool = False,
) -> None:
    """Incrementally update ``table`` to match a full rebuild from the ``Inputs.arrivals`` rows loaded before a cutoff.

    Baan rows are upserted by invoice number according to precedence, and other rows are appended. Besides the
    definition's columns, the table exposes each row's ``loaded_at`` and the ``refresh_no`` that wrote it. Refreshes
    are idempotent. The table is rebuilt if ``full`` is set, if it has no usable progress, or if a processed load is
    missing from ``arrivals``, e.g. because its source system's clearance has ended.
    """
    initial = SilverProgress.new_build(arrivals, definition)
    previous = SilverProgress.of(table)
    ledger = (
        previous.read_ledger(table)
        if previous and previous.columns == initial.columns and not full
        else None
    )
    unprocessed = None if ledger is None else get_unprocessed_rows(arrivals, ledger)
    if unprocessed is None:
        previous = initial
        ledger = None
        unprocessed = arrivals

    cutoff = to_naive_utc(loaded_before).isoformat() if loaded_before else None
    batch = (
        unprocessed.filter(F.col("loaded_at") < timestamp(loaded_before))
        if loaded_before
        else unprocessed
    )
    has_rows = previous is initial or not batch.isEmpty()
    if not has_rows:
        if not previous.reaches(cutoff):
            table.note_progress(
                asdict(replace(previous.next(has_rows), loaded_before=cutoff))
            )
        return
    progress = replace(
        previous.next(), loaded_before=cutoff, ledger=f"ledgers/{uuid4().hex}"
    )
    advance_ledger(unprocessed, loaded_before, ledger).write.parquet(
        f"{table.path}/{progress.ledger}"
    )
    add_to_silver(batch.filter(~is_withdrawn(withdrawn)), table, definition, progress)


def add_to_silver(
    arrivals: DataFrame,
    table: Table,
    definition: Definition,
    progress: SilverProgress,
    metadata: Progress | None = None,
) -> None:
    """Commit the rows of one refresh together with its progress. Refresh 0 overwrites the table."""
    merge_rules = _build_merge_rules(arrivals)
    commit_metadata = {**asdict(progress), **(metadata or {})}
    deduplicated = merge_rules.reduce(to_stored_rows(arrivals, definition, progress))
    if progress.refresh_no:
        table.append(deduplicated, progress=commit_metadata)
    else:
        table.replace(
            deduplicated,
            partition_by="source_system",
            merging=merge_rules,
            progress=commit_metadata,
        )


def to_stored_rows(
    arrivals: DataFrame, definition: Definition, progress: SilverProgress
) -> DataFrame:
    """Project ``arrivals`` to the storage schema of an incrementally refreshed Silver table."""
    ranking_columns = progress.columns[len(definition.columns) :]
    return definition.project(
        arrivals,
        ["loaded_at", f"{progress.refresh_no} AS refresh_no", *ranking_columns],
    )


def _ranking_columns(arrivals: DataFrame) -> list[str]:
    return [
        name for name in (*BAAN_ORIGIN, *CHANGE_COLUMNS) if name in arrivals.columns
    ]


def _build_merge_rules(arrivals: DataFrame) -> Merging:
    """Build the merge rules. Baan ties keep the existing row. SAP needs a rule only if ``arrivals`` has its CDC rows."""
    baan_rule = MergeRule(
        ["invoice_number"],
        [*get_baan_precedence(arrivals), "-refresh_no"],
        scope=IS_BAAN,
    )
    if "change_seq" not in arrivals.columns:
        return Merging([baan_rule], hidden=_ranking_columns(arrivals))
    is_sap = f"source_system = '{SAP.name}'"
    sap_rule = MergeRule(
        ["invoice_id"],
        ["change_seq", "-refresh_no"],
        scope=is_sap,
        spares_unranked=True,
    )
    return Merging([baan_rule, sap_rule], IS_NOT_DELETED, _ranking_columns(arrivals))


def silver_incremental_refresh(
    spark: SparkSession,
    data_dir: str,
    limits: tuple[datetime | None, ...] = MONTHLY_CUTOFFS,
) -> DataFrame:
    """Return Silver after one refresh per cutoff in ``limits``, with the number of the refresh that wrote each row."""
    arrivals = Inputs(spark, data_dir).arrivals()
    table = Table.scratch(spark)
    for cutoff in limits:
        refresh_silver(arrivals, table, cutoff)
    return table.read().drop("loaded_at")
