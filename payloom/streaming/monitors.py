"""Data quality metrics and high-value alerts over the Bronze streams. Late-arriving rows are never dropped."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payloom.gold.rates import RateCalendar
from payloom.per_source import has_expected_currency
from payloom.schema import REQUIRED_COLUMNS, UNKNOWN
from payloom.silver.rules import STANDARD
from payloom.sources.inputs import Inputs
from payloom.sources.streams import StreamInputs
from payloom.storage.merging import Merging, MergeRule
from payloom.storage.stream_sink import Batch, run_stream
from payloom.storage.table import Table

LATE_AFTER = timedelta(hours=48)

# Keep this low: state has only one entry per source system and day, and each partition writes state files every batch.
_METRICS_STATE_PARTITIONS = 4

_INVOICE_KEYS = ("source_system", "invoice_number")
_ALERT_MERGE = Merging(
    [
        MergeRule(
            _INVOICE_KEYS,
            totals={
                "first_loaded_at": "min",
                "max_amount_usd": "max",
                "high_rows": "sum",
            },
        )
    ]
)


def count_daily_quality_issues(history_df: DataFrame) -> DataFrame:
    """Count total, unknown-status, incomplete, unexpected-currency and late rows per source system and load date."""
    is_incomplete = F.expr(
        " OR ".join(f"{column} IS NULL" for column in REQUIRED_COLUMNS)
    )
    return history_df.groupBy(
        "source_system", F.col("loaded_at").cast("date").alias("load_date")
    ).agg(
        F.count("*").alias("row_count"),
        F.count_if(STANDARD.status() == UNKNOWN).alias("unknown_status_rows"),
        F.count_if(is_incomplete).alias("incomplete_rows"),
        F.count_if(~has_expected_currency()).alias("odd_currency_rows"),
        F.count_if(F.expr("loaded_at - created_at") > F.lit(LATE_AFTER)).alias(
            "late_rows"
        ),
    )


def monitor_quality(
    history_df: DataFrame, table: Table, interval: str | None = None
) -> None:
    """Upsert daily data quality metrics from a Bronze history stream into ``table``.

    The counts come from a streaming aggregation whose state is bounded by the number of dates. Each batch
    contains the full totals for the dates it updated, so replaying a batch is idempotent.
    """

    def process_batch(batch: Batch) -> None:
        table.upsert(batch.rows, ["source_system", "load_date"])

    metrics_df = count_daily_quality_issues(history_df)
    run_stream(
        metrics_df,
        table,
        process_batch,
        state_partitions=_METRICS_STATE_PARTITIONS,
        interval=interval,
    )


def raise_alerts(
    history_df: DataFrame,
    rates: RateCalendar,
    table: Table,
    interval: str | None = None,
) -> None:
    """Maintain one alert in ``table`` per source system and invoice number that has ever had a high-value row.

    A re-sent invoice updates its alert, and a later, lower amount never retracts it. Alerts grow without bound,
    so each batch is merged into the table to avoid keeping a second copy in Spark's state store.
    """
    high_value_df = (
        rates.convert(history_df)
        .filter("is_high_value")
        .selectExpr(
            *_INVOICE_KEYS,
            "loaded_at AS first_loaded_at",
            "amount_usd AS max_amount_usd",
            "1L AS high_rows",
        )
    )
    run_stream(
        high_value_df,
        table,
        lambda batch: batch.merge(table, batch.rows, _ALERT_MERGE),
        interval=interval,
    )


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the four Bronze tables and return the daily data quality metrics."""
    table = Table.scratch(spark)
    monitor_quality(StreamInputs(spark, data_dir).history(), table)
    return table.read()


def stream_high_value_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the four Bronze tables and return the high-value invoice alerts."""
    table = Table.scratch(spark)
    rates = RateCalendar(Inputs(spark, data_dir).table("fx_rates"))
    raise_alerts(StreamInputs(spark, data_dir).history(), rates, table)
    return table.read()
