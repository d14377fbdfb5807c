"""Migrate the legacy Silver table (SAP and Oracle only, with raw statuses) to all four source systems."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payloom.erp import NEW_ERPS
from payloom.errors import VerificationError
from payloom.operators.frames import have_same_rows
from payloom.per_source import fill_missing_sources, is_from_source
from payloom.silver.rules import TRACEABLE, build_silver
from payloom.storage.table import Table


def upgrade_silver(table: Table, history: DataFrame) -> DataFrame:
    """Normalize the statuses in ``table``, backfill Baan and Workday from Bronze, and return counts per source.

    The table is migrated in place to the traceable definition. The write is committed only after
    verifying that existing rows are unchanged apart from their status, so an interrupted or failed
    upgrade leaves the table intact. The upgrade is idempotent.
    """
    existing_df = table.read()
    is_legacy_source = ~is_from_source(*NEW_ERPS)
    legacy_df = existing_df.filter(is_legacy_source)

    def verify_legacy_rows(written_df: DataFrame) -> None:
        compare_columns = [
            column for column in TRACEABLE.columns if column != "approval_status"
        ]
        if not have_same_rows(
            legacy_df, written_df.filter(is_legacy_source), compare_columns
        ):
            raise VerificationError(
                "the upgrade would change earlier rows in more than their status"
            )

    upgraded_df = TRACEABLE.project(legacy_df).unionByName(
        build_silver(history.filter(~is_legacy_source), TRACEABLE)
    )
    table.replace(upgraded_df, partition_by="source_system", verify=verify_legacy_rows)

    is_status_changed = is_legacy_source & ~TRACEABLE.status().eqNullSafe(
        F.col("approval_status")
    )
    counts_before = existing_df.groupBy("source_system").agg(
        F.count("*").alias("rows_before"),
        F.count_if(is_status_changed).alias("statuses_restated"),
    )
    counts_after = (
        table.read().groupBy("source_system").agg(F.count("*").alias("rows_after"))
    )
    return fill_missing_sources(
        counts_before.join(counts_after, "source_system", "full")
    ).selectExpr(
        "source_system",
        "rows_before",
        "rows_after",
        "rows_after - rows_before AS rows_added",
        "statuses_restated",
    )
