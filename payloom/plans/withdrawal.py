"""Roll back faulty or unapproved loads from published Silver and Gold, while retaining them in Bronze.

A withdrawal is first recorded with every row to remove or restore. That write is the commit point: the changes are
then applied to Silver and Gold, by the next refresh if necessary, and all later refreshes exclude the loads.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payloom.erp import BAAN, SAP, WORKDAY
from payloom.gold.enrich import Lookups, build_gold
from payloom.gold.publish import GOLD_TABLE
from payloom.plans.downstream import (
    sync_gold_with_silver,
    read_arrivals_and_lookups,
    refresh_gold,
)
from payloom.silver.incremental import SilverProgress, to_stored_rows
from payloom.silver.ledger import get_processed_rows
from payloom.silver.rules import STANDARD
from payloom.silver.withdrawn import (
    LAST_WITHDRAWAL,
    WITHDRAWAL_LOG,
    WithdrawnLoads,
    is_withdrawn,
    read_withdrawals,
)
from payloom.storage.scratch import materialize, short_lived_scratch
from payloom.storage.table import Warehouse

SUSPECT_LOADS = (
    WithdrawnLoads(WORKDAY.name),
    WithdrawnLoads(BAAN.name, datetime(2025, 1, 1), datetime(2025, 2, 1)),
)


def withdraw_loads(
    loads: Sequence[WithdrawnLoads],
    arrivals: DataFrame,
    lookups: Lookups,
    warehouse: Warehouse,
) -> DataFrame:
    """Remove ``loads`` from Silver and Gold, restore the rows they superseded, and return the withdrawal log.

    The log lists every Gold row that a withdrawal ``REMOVED`` or ``RESTORED``, with its ``withdrawal_no``.
    Withdrawals are idempotent. Tables written by a full publish have no row-level load metadata, so they are first
    rebuilt by a refresh.
    """
    if not loads:
        raise ValueError("name at least one load to withdraw")
    silver, gold, last_withdrawal = (
        warehouse.table(name) for name in (STANDARD.table, GOLD_TABLE, LAST_WITHDRAWAL)
    )
    if SilverProgress.of(silver) is None:
        refresh_gold(arrivals, lookups, warehouse)
    sync_gold_with_silver(lookups, warehouse)

    already_withdrawn = read_withdrawals(warehouse)
    withdrawn = list(
        {str(load): load for load in (*already_withdrawn, *loads)}.values()
    )
    if len(withdrawn) > len(already_withdrawn):
        progress = SilverProgress.of(silver)
        if "change_seq" in progress.columns and any(
            load.source == SAP.name for load in loads
        ):
            # Duplicate SAP rows are all kept, so compact away rows superseded by a change before restoring them.
            silver.compact()
            gold.compact()
        metadata = {
            "withdrawals": last_withdrawal.progress().get("withdrawals", 0) + 1,
            "withdrawn": list(map(str, withdrawn)),
            "build_id": progress.build_id,
            "visible": silver.merging().visible,
        }
        with short_lived_scratch(warehouse.spark):
            last_withdrawal.replace(
                _compute_withdrawal_changes(withdrawn, arrivals, lookups, warehouse),
                progress=metadata,
            )
        sync_gold_with_silver(lookups, warehouse)
    return warehouse.table(WITHDRAWAL_LOG).read()


def _compute_withdrawal_changes(
    withdrawn: Sequence[WithdrawnLoads],
    arrivals: DataFrame,
    lookups: Lookups,
    warehouse: Warehouse,
) -> DataFrame:
    """Return the Gold rows to remove and restore, re-ranking only Bronze rows that share a key with a removed row."""
    silver = warehouse.table(STANDARD.table)
    gold = warehouse.table(GOLD_TABLE)
    progress = SilverProgress.of(silver)
    merge_rules = silver.merging()
    removed = materialize(gold.read(with_hidden=True).filter(is_withdrawn(withdrawn)))
    processed = (
        get_processed_rows(arrivals, progress.read_ledger(silver))
        if progress.ledger
        else arrivals
    )
    remaining = to_stored_rows(
        processed.filter(~is_withdrawn(withdrawn)), STANDARD, progress
    )
    restored = build_gold(
        merge_rules.reduce(materialize(merge_rules.displaced(remaining, removed))),
        lookups,
    )
    return removed.withColumn("action", F.lit("REMOVED")).unionByName(
        restored.withColumn("action", F.lit("RESTORED"))
    )


def delivery_withdrawal(
    spark: SparkSession, data_dir: str, loads: Sequence[WithdrawnLoads] = SUSPECT_LOADS
) -> DataFrame:
    """Return the Gold rows removed and restored by withdrawing ``loads`` (default: all Workday, and January's Baan)."""
    log = withdraw_loads(
        loads, *read_arrivals_and_lookups(spark, data_dir), Warehouse.scratch(spark)
    )
    return log.drop("withdrawal_no")
