"""Streaming appends and upserts into Silver.

Re-sent rows and changes can arrive arbitrarily late, so no watermark is safe and no key can be evicted. The
target table therefore serves as the state, avoiding a second copy in Spark's state store. Each batch appends
only its own deduplicated rows, so its cost is independent of the table size.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payloom.erp import BAAN, ORACLE, SAP, WORKDAY
from payloom.ingest.sap import IS_DELETE, IS_NOT_DELETED
from payloom.silver.rules import BAAN_PRECEDENCE, IS_BAAN, IS_NOT_BAAN, STANDARD
from payloom.sources.streams import StreamInputs
from payloom.storage.merging import Merging, MergeRule
from payloom.storage.stream_sink import run_stream
from payloom.storage.table import Table

APPEND_ONLY_ERPS = (SAP, ORACLE, WORKDAY)

_LATEST_BAAN_MERGE = Merging(
    [MergeRule(["invoice_number"], BAAN_PRECEDENCE, totals={"rows_seen": "sum"})]
)
_LATEST_CHANGE_MERGE = Merging(
    [MergeRule(["invoice_id"], ["change_seq"])],
    visible=IS_NOT_DELETED,
    hidden=["is_deleted"],
)


def append_to_silver(
    history_df: DataFrame, table: Table, interval: str | None = None
) -> None:
    """Append all SAP, Oracle and Workday rows to ``table`` in the Silver schema, including late arrivals."""
    conformed_df = STANDARD.project(history_df.filter(IS_NOT_BAAN))
    run_stream(
        conformed_df,
        table,
        lambda batch: batch.append(table, batch.rows),
        interval=interval,
    )


def upsert_latest_baan(
    history_df: DataFrame, table: Table, interval: str | None = None
) -> None:
    """Upsert the latest row per Baan invoice number into ``table``, counting received rows in ``rows_seen``.

    The table also stores ``loaded_at`` as a tie-breaker for rows that arrive later.
    """
    baan_df = STANDARD.project(
        history_df.filter(IS_BAAN), ["loaded_at", "1L AS rows_seen"]
    )
    run_stream(
        baan_df,
        table,
        lambda batch: batch.merge(table, batch.rows, _LATEST_BAAN_MERGE),
        interval=interval,
    )


def apply_sap_changes(
    change_feed_df: DataFrame, table: Table, interval: str | None = None
) -> None:
    """Merge the latest change per SAP invoice into ``table`` in the Silver schema.

    Deletes are stored as hidden tombstones, so an older change that arrives late can't restore the invoice.
    """
    tagged_df = change_feed_df.withColumn("source_system", F.lit(SAP.name))
    changes_df = STANDARD.project(
        tagged_df, ["change_seq", f"{IS_DELETE} AS is_deleted"]
    )
    run_stream(
        changes_df,
        table,
        lambda batch: batch.merge(table, batch.rows, _LATEST_CHANGE_MERGE),
        interval=interval,
    )


def stream_silver_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream SAP, Oracle and Workday into a Silver table and return its rows."""
    table = Table.scratch(spark)
    append_to_silver(StreamInputs(spark, data_dir).history(APPEND_ONLY_ERPS), table)
    return table.read()


def stream_baan_latest(
    spark: SparkSession, data_dir: str, reader: type[StreamInputs] = StreamInputs
) -> DataFrame:
    """Stream the Baan Bronze table and return the latest version of each invoice."""
    table = Table.scratch(spark)
    upsert_latest_baan(reader(spark, data_dir).history([BAAN]), table)
    return table.read().drop("loaded_at")


def stream_sap_changes(
    spark: SparkSession, data_dir: str, reader: type[StreamInputs] = StreamInputs
) -> DataFrame:
    """Stream the SAP change feed and return the current state of each changed invoice."""
    table = Table.scratch(spark)
    apply_sap_changes(reader(spark, data_dir).table("sap_change_feed"), table)
    return table.read()
