"""Timeliness reports for Bronze: source freshness, outages and load lag."""

from collections.abc import Mapping
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from payloom.functions.dates import (
    epoch_seconds,
    truncate_to_month,
    seconds_between,
    timestamp,
)
from payloom.gold.publish import GOLD_LAG
from payloom.per_source import value_by_source, fill_missing_sources
from payloom.sources.inputs import read_history

_LAG_QUANTILES = {"p50_seconds": 0.5, "p95_seconds": 0.95, "p99_seconds": 0.99}


def check_freshness(
    history: DataFrame,
    checked_at: datetime | None = None,
    limits: Mapping[str, timedelta] | None = None,
) -> DataFrame:
    """Check each source system's latest load against its freshness threshold. A system with no rows is stale.

    Args:
        checked_at: the time of the check. Defaults to the latest load time across all systems.
        limits: overrides for the default freshness thresholds, keyed by system name.
    """
    limits = limits or {}
    threshold_seconds = value_by_source(
        lambda erp: int(limits.get(erp.name, erp.stale_after).total_seconds())
    )
    latest = history.groupBy("source_system").agg(
        F.max("loaded_at").alias("last_loaded_at"),
        F.max("created_at").alias("last_created_at"),
    )
    now = timestamp(checked_at) if checked_at else F.max("last_loaded_at")
    return (
        fill_missing_sources(latest, fill_with_zero=False)
        .agg(
            F.collect_list(F.struct(*latest.columns)).alias("four_systems"),
            now.alias("now"),
        )
        .selectExpr("inline(four_systems)", "now")
        .select(
            *latest.columns,
            seconds_between(F.col("last_loaded_at"), F.col("now")).alias("lag_seconds"),
        )
        .withColumn("limit_seconds", threshold_seconds.cast("bigint"))
        .withColumn("is_stale", F.expr("(lag_seconds > limit_seconds) IS NOT FALSE"))
    )


def find_outages(
    history: DataFrame, limits: Mapping[str, timedelta] | None = None
) -> DataFrame:
    """Find gaps between consecutive loads that exceed the system's threshold, with the next load's row count.

    Loads are grouped into time buckets no longer than the threshold, so an outage can only fall between buckets.
    Each bucket is aggregated to its first and last load, so the window sorts buckets rather than individual loads.
    """
    limits = limits or {}
    if any(limit < timedelta(seconds=1) for limit in limits.values()):
        raise ValueError("limits must be at least one second")
    threshold = value_by_source(lambda erp: limits.get(erp.name, erp.outage_after))
    time_bucket = F.floor(epoch_seconds("loaded_at") / threshold.cast("bigint"))
    return (
        history.groupBy("source_system", "loaded_at")
        .count()
        .groupBy("source_system", time_bucket)
        .agg(
            F.min("loaded_at").alias("gap_end"),
            F.min_by("count", "loaded_at").alias("rows_after_gap"),
            F.max("loaded_at").alias("last_load"),
        )
        .withColumn(
            "gap_start",
            F.lag("last_load").over(
                Window.partitionBy("source_system").orderBy("gap_end")
            ),
        )
        .filter(F.col("gap_end") - F.col("gap_start") > threshold)
        .withColumn(
            "gap_seconds", seconds_between(F.col("gap_start"), F.col("gap_end"))
        )
        .select(
            "source_system", "gap_start", "gap_end", "gap_seconds", "rows_after_gap"
        )
    )


def estimate_load_lag(history: DataFrame, accuracy: int = 1_000) -> DataFrame:
    """Compute approximate quantiles of the creation-to-load lag, and count rows that exceed Gold's target lag.

    The relative rank error is at most ``1 / accuracy`` for each source system and month.
    """
    lag = seconds_between(F.col("created_at"), F.col("loaded_at"))
    quantiles = F.percentile_approx("lag", list(_LAG_QUANTILES.values()), accuracy)
    return (
        history.filter("created_at IS NOT NULL")
        .withColumn("lag", lag)
        .groupBy("source_system", truncate_to_month("loaded_at").alias("load_month"))
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(F.col("lag") > int(GOLD_LAG.total_seconds())).alias(
                "over_two_hours"
            ),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(_LAG_QUANTILES)
            ),
        )
    )


def source_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each source system's freshness as of the latest load."""
    return check_freshness(read_history(spark, data_dir))


def delivery_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missed nightly files, skipped hourly batches and stalled change feeds in the load history."""
    return find_outages(read_history(spark, data_dir))


def approx_load_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report approximate Bronze ingestion lag by source system and month."""
    return estimate_load_lag(read_history(spark, data_dir))
