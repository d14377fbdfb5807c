"""Silver version history and month-end snapshots, rebuilt from the Bronze history."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from payloom.functions.dates import epoch_seconds, truncate_to_month
from payloom.functions.money import total
from payloom.operators.windows import with_preceding_aggregate
from payloom.silver.rules import (
    BAAN_PRECEDENCE,
    IS_BAAN,
    IS_NOT_BAAN,
    STANDARD,
    latest_baan,
)
from payloom.sources.inputs import read_history
from payloom.storage.table import Table

_SNAPSHOT_KEYS = ("source_system", "currency_code", "approval_status")


def build_version_history(history: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of Silver, with ``valid_from``, ``valid_to`` and ``is_current``.

    Only Baan rows are ever superseded. A row becomes current if it outranks all rows for its invoice number
    loaded up to that time, and expires when the next such row is loaded. A placeholder invoice number can
    have an unbounded number of versions, so skewed keys are processed in one-minute buckets.
    """
    keys = ["invoice_number"]
    precedence = F.struct(*BAAN_PRECEDENCE)
    minute_bucket = F.floor(epoch_seconds("loaded_at") / 60)

    latest_per_load = latest_baan(history.filter(IS_BAAN), within=["loaded_at"])
    candidates = with_preceding_aggregate(
        latest_per_load,
        "holder",
        F.max,
        precedence,
        keys=keys,
        order=[F.asc("loaded_at")],
        block=minute_bucket,
    )
    effective_versions = candidates.filter(
        F.isnull("holder") | (precedence > F.col("holder"))
    ).drop("holder")
    baan_versions = with_preceding_aggregate(
        effective_versions,
        "valid_to",
        F.min,
        F.col("loaded_at"),
        keys=keys,
        order=[F.desc("loaded_at")],
        block=-minute_bucket,
    )
    versions = history.filter(IS_NOT_BAAN).unionByName(
        baan_versions, allowMissingColumns=True
    )
    return STANDARD.project(
        versions,
        ["loaded_at AS valid_from", "valid_to", "valid_to IS NULL AS is_current"],
    )


def publish_version_history(history: DataFrame, table: Table) -> DataFrame:
    """Create or replace the version history table and return its rows."""
    table.replace(build_version_history(history), partition_by="source_system")
    return table.read()


def build_month_end_snapshots(history: DataFrame, months: Sequence[date]) -> DataFrame:
    """Compute month-end row counts and original-currency totals by source, currency and status for ``months``.

    Bronze is read once regardless of the number of months: rows are pre-aggregated by the start and end
    months of their validity period, and only those aggregates are exploded into snapshots.
    """
    snapshot_months = F.array(
        *map(F.lit, sorted({month.replace(day=1) for month in months}))
    ).cast("array<date>")
    in_range_df = history.withColumn("entered", truncate_to_month("loaded_at")).filter(
        F.col("entered") <= F.array_max(snapshot_months)
    )

    # The window input has one row per invoice number and month, so the month count bounds its partition size.
    invoice_window = Window.partitionBy("invoice_number").orderBy("entered")
    precedence = F.struct(*BAAN_PRECEDENCE)
    baan_versions = (
        latest_baan(in_range_df.filter(IS_BAAN), within=["entered"])
        .withColumn("wins", precedence == F.max(precedence).over(invoice_window))
        .filter("wins")
        .withColumn("left", F.lead("entered").over(invoice_window))
    )
    versions = in_range_df.filter(IS_NOT_BAAN).unionByName(
        baan_versions, allowMissingColumns=True
    )
    active_months = F.filter(
        snapshot_months,
        lambda m: (m >= F.col("entered")) & (F.isnull("left") | (m < F.col("left"))),
    )
    return (
        versions.withColumn("approval_status", STANDARD.status())
        .groupBy(*_SNAPSHOT_KEYS, "entered", "left")
        .agg(
            F.count("*").alias("row_count"),
            total("invoice_amount").alias("total_amount"),
        )
        .withColumn("snapshot_month", F.explode(active_months))
        .groupBy("snapshot_month", *_SNAPSHOT_KEYS)
        .agg(
            F.sum("row_count").alias("row_count"),
            total("total_amount").alias("total_amount"),
        )
    )


def publish_snapshots(
    history: DataFrame, table: Table, months: Sequence[date] | None = None
) -> DataFrame:
    """Overwrite the snapshots for ``months`` (default: every month with a load), preserving other months."""
    if months is None:
        months = [
            month
            for (month,) in history.select(truncate_to_month("loaded_at"))
            .distinct()
            .collect()
        ]
    snapshots = build_month_end_snapshots(history, months)
    if table.exists():
        is_target_month = F.col("snapshot_month").isin(
            [month.replace(day=1) for month in months]
        )
        table.rewrite(
            lambda df: df.filter(is_target_month),
            lambda df: df.filter(~is_target_month),
            snapshots,
        )
    else:
        table.replace(snapshots)
    return table.read()


def silver_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return every Silver row version with its validity period."""
    return publish_version_history(read_history(spark, data_dir), Table.scratch(spark))


def silver_month_end_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the time series of Silver month-end snapshots."""
    return publish_snapshots(read_history(spark, data_dir), Table.scratch(spark))
