"""Conversion to USD at the corporate exchange rate effective on the invoice date."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from payloom.functions.money import MONEY_TYPE
from payloom.operators.joins import salted_join
from payloom.session import run_concurrently
from payloom.silver.rules import build_silver
from payloom.sources.inputs import Inputs

HIGH_VALUE_USD = 500_000

# About 50 MB in memory: enough for 100 currencies over more than 20 years.
_MAX_BROADCAST_ROWS = 1_000_000


class RateCalendar:
    """Exchange rates forward-filled to one row per currency and day.

    This turns an as-of join into an equi-join, with no sort or range scan over the invoices. The calendar
    ends on the latest rate date; later invoices use that day's rates.
    """

    def __init__(self, fx_rates: DataFrame):
        self.fx_rates = fx_rates
        rate_stats = fx_rates.selectExpr(
            "count(DISTINCT currency_code)", "min(rate_date)", "max(rate_date)"
        )
        currency_count, first_day, last_day = rate_stats.first()
        self._last_day = F.lit(last_day).cast("date")

        next_rate_date = F.lead("rate_date").over(
            Window.partitionBy("currency_code").orderBy("rate_date")
        )
        rate_periods = fx_rates.withColumn(
            "until", F.coalesce(F.date_sub(next_rate_date, 1), self._last_day)
        )
        self._days = rate_periods.selectExpr(
            "currency_code",
            "explode(sequence(rate_date, until)) AS rate_day",
            "usd_rate",
        )
        self._most_rows = (
            currency_count * ((last_day - first_day).days + 1) if currency_count else 0
        )

    def convert(self, invoices: DataFrame) -> DataFrame:
        """Add ``usd_rate``, ``amount_usd`` and ``is_high_value``. All three are null if no rate is found."""
        invoice_date = F.col("invoice_date")
        join_keys = ["currency_code", "rate_day"]
        rate_day = F.when(invoice_date > self._last_day, self._last_day).otherwise(
            invoice_date
        )
        with_rate_day = invoices.withColumn("rate_day", rate_day)
        if self._most_rows <= _MAX_BROADCAST_ROWS:
            joined = with_rate_day.join(F.broadcast(self._days), join_keys, "left")
        else:
            # Force a sort-merge join: Spark would estimate the calendar's size from the rate table and broadcast it.
            joined = salted_join(
                with_rate_day, self._days.hint("merge"), join_keys, "left"
            )
        return (
            joined.selectExpr(
                *invoices.columns,
                "IF(currency_code = 'USD', 1BD, usd_rate) AS usd_rate",
            )
            .withColumn(
                "amount_usd",
                F.expr(f"CAST(round(invoice_amount * usd_rate, 2) AS {MONEY_TYPE})"),
            )
            .withColumn("is_high_value", F.expr(f"amount_usd > {HIGH_VALUE_USD}"))
        )


def read_history_and_rates(inputs: Inputs) -> tuple[DataFrame, RateCalendar]:
    """Read the Bronze history and build the rate calendar concurrently."""
    history, rates = run_concurrently(
        inputs.spark, inputs.history, lambda: RateCalendar(inputs.table("fx_rates"))
    )
    return history, rates


def read_silver_with_usd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Silver with Gold's USD columns, without storing it, for reports that need no other lookups."""
    history, rates = read_history_and_rates(Inputs(spark, data_dir))
    return rates.convert(build_silver(history))
