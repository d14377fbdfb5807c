"""Restatement of the stored Gold table after late-arriving, corrected or deleted exchange rates or mappings."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payloom.gold.enrich import GOLD_COLUMNS, Lookups, build_gold
from payloom.gold.publish import GOLD_TABLE, NEEDS_RECOUNT
from payloom.storage.table import Table, Warehouse

RESTATEMENT_LOG_TABLE = "gold_restatement_log"

_LAST_RESTATEMENT_TABLE = "gold_last_restatement"
_IDENTIFYING_COLUMNS = (
    "source_system",
    "invoice_id",
    "invoice_number",
    "invoice_date",
    "invoice_amount",
    "currency_code",
)
_LOOKUP_COLUMNS = [name for name in GOLD_COLUMNS if name != "standard_terms"]


def restate_gold(
    lookups: Lookups, warehouse: Warehouse, refresh_no: int | None = None
) -> None:
    """Re-enrich Gold if any lookup table has changed, and log the old and new values of the changed rows.

    Gold stores a fingerprint of its lookups, so it isn't scanned when they are unchanged. Only directories that contain
    a changed row are rewritten, and Silver isn't read. Changes are staged before the Gold commit and logged after it,
    so an interrupted run neither loses nor duplicates any. They are logged under ``refresh_no``, which defaults to the
    restatement's sequence number, starting at 1.
    """
    gold, restatement_log, staging = (
        warehouse.table(name)
        for name in (GOLD_TABLE, RESTATEMENT_LOG_TABLE, _LAST_RESTATEMENT_TABLE)
    )
    _log_pending_restatement(gold, staging, restatement_log)
    if not gold.exists() or gold.progress().get("lookups") == lookups.fingerprint:
        return
    lookups.verify()
    restatement_no = _get_restatement_count(restatement_log) + 1
    old_new_exprs = (
        expr
        for name in _LOOKUP_COLUMNS
        for expr in (f"_old.{name} AS old_{name}", f"{name} AS new_{name}")
    )
    refresh_no_expr = (
        f"{restatement_no if refresh_no is None else refresh_no} AS refresh_no"
    )
    staging.replace(
        _find_changed_rows(gold.read(), lookups).selectExpr(
            refresh_no_expr, *_IDENTIFYING_COLUMNS, *old_new_exprs
        )
    )
    gold.rewrite(
        partial(_find_changed_rows, lookups=lookups),
        lambda df: build_gold(df.drop(*GOLD_COLUMNS), lookups),
        progress={
            "lookups": lookups.fingerprint,
            "restatements": restatement_no,
            NEEDS_RECOUNT: True,
        },
    )
    _log_pending_restatement(gold, staging, restatement_log)


def _find_changed_rows(gold: DataFrame, lookups: Lookups) -> DataFrame:
    with_old_values = gold.withColumn("_old", F.struct(*_LOOKUP_COLUMNS)).drop(
        *GOLD_COLUMNS
    )
    return build_gold(with_old_values, lookups).filter(
        F.struct(*_LOOKUP_COLUMNS) != F.col("_old")
    )


def _get_restatement_count(table: Table) -> int:
    return table.progress().get("restatements", 0)


def _log_pending_restatement(
    gold: Table, staging: Table, restatement_log: Table
) -> None:
    if _get_restatement_count(gold) > _get_restatement_count(restatement_log):
        restatement_log.append(
            staging.read(), progress={"restatements": _get_restatement_count(gold)}
        )
