"""Per-load tracking of the Bronze rows that have been processed into a table.

A load is a file or an ingested batch, so tracking doesn't depend on load order or ``loaded_at``. The ledger is a
Parquet table with one row per known load. ``waiting_from`` is the cutoff from which the load's rows are still
pending, or null once it is fully processed. Only the ids of new and partially processed loads are collected.
"""

from collections import defaultdict
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payloom.functions.dates import timestamp
from payloom.operators.joins import join_per_key
from payloom.sources.inputs import LOAD_ID

LEDGER_SCHEMA = f"source_system string, {LOAD_ID} bigint, waiting_from timestamp_ntz"

_LOAD_KEYS = ["source_system", LOAD_ID]


def get_unprocessed_rows(arrivals: DataFrame, ledger: DataFrame) -> DataFrame | None:
    """Return rows from new loads and rows still pending. The filter is pushed down to each scan to skip other files.

    Returns None if a load in the ledger is missing, because its file changed or its system is no longer cleared.
    """
    current_loads = (
        arrivals.select(*_LOAD_KEYS).distinct().withColumn("is_present", F.lit(True))
    )
    joined = current_loads.join(
        ledger.withColumn("is_known", F.lit(True)), _LOAD_KEYS, "full"
    )
    pending_loads = defaultdict(list)
    for load in joined.filter(
        "is_present IS NULL OR is_known IS NULL OR waiting_from IS NOT NULL"
    ).collect():
        if not load.is_present:
            return None
        time_filter = (
            f"loaded_at >= TIMESTAMP_NTZ '{load.waiting_from.isoformat()}'"
            if load.waiting_from
            else "true"
        )
        pending_loads[load.source_system, time_filter].append(f"{load[LOAD_ID]}L")
    conditions = (
        f"source_system = '{source}' AND {LOAD_ID} IN ({', '.join(ids)}) AND {time_filter}"
        for (source, time_filter), ids in pending_loads.items()
    )
    all_ids = ", ".join(load_id for ids in pending_loads.values() for load_id in ids)
    return arrivals.filter(
        f"{LOAD_ID} IN ({all_ids}) AND ({' OR '.join(conditions)})"
        if pending_loads
        else "false"
    )


def get_processed_rows(arrivals: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return the rows that the ledger records as processed."""
    joined = join_per_key(arrivals, ledger, _LOAD_KEYS)
    return joined.filter("waiting_from IS NULL OR loaded_at < waiting_from").select(
        *arrivals.columns
    )


def advance_ledger(
    unprocessed: DataFrame, loaded_before: datetime | None, ledger: DataFrame | None
) -> DataFrame:
    """Return an updated ledger that marks the ``unprocessed`` rows loaded before the cutoff as processed."""
    cutoff = (
        timestamp(loaded_before) if loaded_before else F.lit(None).cast("timestamp_ntz")
    )
    entries = unprocessed.select(
        *_LOAD_KEYS, F.when(F.col("loaded_at") >= cutoff, cutoff).alias("limit")
    )
    if ledger is None:
        return entries.groupBy(*_LOAD_KEYS).agg(F.max("limit").alias("waiting_from"))
    # A cutoff earlier than the previous one must not mark processed rows as pending again.
    waiting_from = F.when(
        F.max("limit").isNotNull(), F.greatest(F.max("limit"), F.max("waiting_from"))
    )
    return (
        entries.unionByName(ledger, allowMissingColumns=True)
        .groupBy(*_LOAD_KEYS)
        .agg(waiting_from.alias("waiting_from"))
    )
