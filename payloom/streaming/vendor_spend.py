"""Incrementally aggregate vendor spend from the Bronze streams by applying per-batch deltas."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from payloom.gold.rates import RateCalendar
from payloom.operators.frames import null_safe_join
from payloom.schema import PENDING, VENDOR_KEYS
from payloom.silver.rules import (
    BAAN_PRECEDENCE,
    IS_BAAN,
    IS_NOT_BAAN,
    STANDARD,
    latest_baan,
)
from payloom.sources.inputs import Inputs
from payloom.sources.streams import StreamInputs
from payloom.storage.merging import Merging, MergeRule
from payloom.storage.stream_sink import Batch, run_stream
from payloom.storage.table import Table

_SUMS = dict.fromkeys(("invoice_count", "total_usd", "pending_usd"), "sum")
_TOTALS_MERGE = Merging(
    [MergeRule(VENDOR_KEYS, totals=_SUMS)], visible="invoice_count != 0"
)
_COUNTED_BAAN_MERGE = Merging([MergeRule(["invoice_number"], BAAN_PRECEDENCE)])


def track_vendor_spend(
    history_df: DataFrame,
    rates: RateCalendar,
    totals_table: Table,
    state_table: Table,
    interval: str | None = None,
) -> None:
    """Maintain the Gold invoice count, total spend and pending spend per vendor in ``totals_table``.

    ``state_table`` stores the row currently counted for each Baan invoice number, so its amount can be retracted
    when a re-sent row supersedes it, even under a different vendor. It is committed after the totals, so a
    replayed batch either still sees the previous state or has already been applied to the totals.
    """
    invoices_df = rates.convert(STANDARD.project(history_df, ["loaded_at"])).selectExpr(
        *VENDOR_KEYS,
        "invoice_number",
        *BAAN_PRECEDENCE,
        "amount_usd",
        f"approval_status = '{PENDING}' AS is_pending",
    )

    def process_batch(batch: Batch) -> None:
        baan_df = batch.rows.filter(IS_BAAN)
        state_df = state_table.read() if state_table.exists() else baan_df.limit(0)
        inserts_df = batch.rows.filter(IS_NOT_BAAN).withColumn("sign", F.lit(1))
        deltas_df = (
            _compute_baan_deltas(state_df, latest_baan(baan_df))
            .unionByName(inserts_df)
            .selectExpr(
                *VENDOR_KEYS,
                "CAST(sign AS BIGINT) AS invoice_count",
                "coalesce(sign * amount_usd, 0) AS total_usd",
                "IF(is_pending, total_usd, 0) AS pending_usd",
            )
        )
        batch.merge(totals_table, deltas_df, _TOTALS_MERGE)
        batch.merge(state_table, baan_df, _COUNTED_BAAN_MERGE)

    run_stream(invoices_df, totals_table, process_batch, cache=True, interval=interval)


def _compute_baan_deltas(state_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    """Return the Baan rows to add to the totals (``sign`` 1) and the superseded rows to retract (``sign`` -1)."""
    join_keys = ["invoice_number"]
    existing_df = null_safe_join(
        state_df, updates_df.select(*join_keys), join_keys, "left_semi"
    )
    candidates_df = existing_df.selectExpr("*", "1 AS counted").unionByName(
        updates_df.selectExpr("*", "0 AS counted")
    )
    precedence_window = Window.partitionBy(*join_keys).orderBy(
        *map(F.desc_nulls_last, (*BAAN_PRECEDENCE, "counted"))
    )
    is_latest = F.row_number().over(precedence_window) == 1
    return (
        candidates_df.withColumn("sign", is_latest.cast("int") - F.col("counted"))
        .filter("sign != 0")
        .drop("counted")
    )


def stream_gold_vendor_spend(
    spark: SparkSession, data_dir: str, reader: type[StreamInputs] = StreamInputs
) -> DataFrame:
    """Stream the four Bronze tables and return the spend per vendor."""
    totals_table = Table.scratch(spark)
    rates = RateCalendar(Inputs(spark, data_dir).table("fx_rates"))
    track_vendor_spend(
        reader(spark, data_dir).history(), rates, totals_table, Table.scratch(spark)
    )
    return totals_table.read()
