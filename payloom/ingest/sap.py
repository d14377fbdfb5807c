"""Merge SAP's CDC feed into a current-state table and compute invoice approval times.

Change events can be duplicated, late or out of order, so ``change_seq`` is the only reliable ordering.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payloom.erp import SAP
from payloom.functions.dates import seconds_between
from payloom.ingest.records import with_load_id
from payloom.operators.frames import first_per_key, union_all
from payloom.operators.windows import with_group_stats
from payloom.schema import APPROVED, COMMON_COLUMNS, PENDING
from payloom.sources.inputs import Inputs
from payloom.storage.merging import Merging, MergeRule
from payloom.storage.stream_sink import Batch, run_stream
from payloom.storage.table import Progress, Table

IS_DELETE = "change_type = 'D'"

# CDC metadata columns. They are null for rows that came from Bronze.
CHANGE_COLUMNS = ("change_seq", "is_deleted")
IS_NOT_DELETED = "is_deleted IS NOT TRUE"

_BRONZE_ID_COLUMN = SAP.common_columns[0]

# Keep one row per changed id (a tombstone after a delete). Other rows are preserved, including duplicates.
CURRENT_STATE_MERGE = Merging(
    [MergeRule([_BRONZE_ID_COLUMN], ["change_seq"], spares_unranked=True)],
    IS_NOT_DELETED,
    ["is_deleted"],
)


def to_bronze_rows(change_feed: DataFrame) -> DataFrame:
    """Map change events to the SAP Bronze schema plus ``CHANGE_COLUMNS``, using ``arrived_at`` as ``loaded_at``."""
    return change_feed.selectExpr(
        *(
            f"{feed_col} AS {bronze_col}"
            for feed_col, bronze_col in zip(COMMON_COLUMNS, SAP.common_columns)
        ),
        *SAP.own_columns,
        "arrived_at AS loaded_at",
        "change_seq",
        f"{IS_DELETE} AS is_deleted",
    )


def merge_changes(
    bronze: DataFrame,
    change_feed: DataFrame,
    table: Table,
    progress: Progress | None = None,
) -> None:
    """Apply the upserts and deletes in ``change_feed`` to a current-state table initialized from ``bronze``.

    The table stores each id's ``change_seq`` and a hidden tombstone for each delete, so the feed can be applied in
    full, incrementally, out of order or repeatedly. After the first call, only changes are written. Bronze and the
    feed are not modified.
    """
    changes = to_bronze_rows(change_feed)
    source_df = (
        changes if table.exists() else union_all([bronze, changes], fill_missing=True)
    )
    table.merge(source_df, CURRENT_STATE_MERGE, progress=progress)


def ingest_changes(
    change_feed: DataFrame, table: Table, interval: str | None = None
) -> None:
    """Append the latest change per invoice from each micro-batch, as rows that supersede the Bronze rows."""

    def append_batch(batch: Batch) -> None:
        batch.append(
            table,
            with_load_id(
                first_per_key(batch.rows, [_BRONZE_ID_COLUMN], [F.desc("change_seq")])
            ),
        )

    run_stream(to_bronze_rows(change_feed), table, append_batch, interval=interval)


def compute_approval_times(change_feed: DataFrame) -> DataFrame:
    """Return the first pending time and first subsequent approval time for each invoice that was ever pending."""
    status = F.col("approval_status")
    change_seq = F.col("change_seq")
    changes = change_feed.filter(f"NOT {IS_DELETE}").select(
        "invoice_id", "change_seq", "changed_at", "approval_status", "sap_company_code"
    )
    first_pending = {"pending_seq": F.min(F.when(status == PENDING, change_seq))}
    is_first_pending = change_seq == F.col("pending_seq")
    is_approval = (status == APPROVED) & (change_seq > F.col("pending_seq"))
    pending_at = F.min(F.when(is_first_pending, F.col("changed_at")))
    approved_at = F.min_by("changed_at", F.when(is_approval, change_seq))
    return (
        with_group_stats(changes, ["invoice_id"], first_pending)
        .filter("pending_seq IS NOT NULL")
        .groupBy("invoice_id")
        .agg(
            F.min(F.when(is_first_pending, F.col("sap_company_code"))).alias(
                "sap_company_code"
            ),
            pending_at.alias("pending_at"),
            approved_at.alias("approved_at"),
            seconds_between(pending_at, approved_at).alias("wait_seconds"),
            F.count_distinct("change_seq").alias("change_count"),
        )
    )


def sap_change_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SAP Bronze table with the change feed's inserts, updates and deletes applied."""
    table = Table.scratch(spark)
    merge_changes(*Inputs(spark, data_dir).tables(SAP.table, "sap_change_feed"), table)
    return table.read().drop("change_seq")


def sap_approval_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how long each pending SAP invoice waited for approval."""
    return compute_approval_times(Inputs(spark, data_dir).table("sap_change_feed"))
