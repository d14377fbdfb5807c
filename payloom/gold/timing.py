"""Reports on due date aging, payment terms compliance and late-arriving invoices."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payloom.functions.dates import truncate_to_month
from payloom.functions.money import total
from payloom.gold.rates import (
    RateCalendar,
    read_silver_with_usd,
    read_history_and_rates,
)
from payloom.silver.rules import deduplicate_baan, read_silver
from payloom.silver.terms import payment_term_days, standard_terms
from payloom.sources.inputs import Inputs


def compute_due_date_aging(gold: DataFrame, report_date: date) -> DataFrame:
    """Return invoice counts, vendor counts and USD totals per source system, status and aging bucket.

    No payment data is available, so all invoices are treated as open.
    """
    days_overdue = F.datediff(F.lit(report_date), "due_date")
    age_bucket = (
        F.when(days_overdue <= 0, "NOT_DUE")
        .when(days_overdue <= 30, "DAYS_1_30")
        .when(days_overdue <= 60, "DAYS_31_60")
        .when(days_overdue <= 90, "DAYS_61_90")
        .when(days_overdue > 90, "OVER_90")
        .otherwise("NO_DUE_DATE")
    )
    return gold.groupBy(
        "source_system", "approval_status", age_bucket.alias("age_bucket")
    ).agg(
        F.count("*").alias("invoice_count"),
        F.count_distinct("vendor_id").alias("vendor_count"),
        total("amount_usd").alias("total_usd"),
    )


def compute_terms_compliance(silver: DataFrame) -> DataFrame:
    """Compare the days from invoice date to due date with the agreed 30 or 60, per source system and terms."""
    actual_days = F.col("days")
    agreed_days = F.col("agreed")
    return (
        silver.select(
            "source_system",
            standard_terms().alias("standard_terms"),
            payment_term_days().alias("agreed"),
            F.datediff("due_date", "invoice_date").alias("days"),
        )
        .filter("agreed IS NOT NULL AND days IS NOT NULL")
        .groupBy("source_system", "standard_terms")
        .agg(
            F.count("*").alias("invoice_count"),
            F.count_if(actual_days < agreed_days).alias("shorter_count"),
            F.count_if(actual_days == agreed_days).alias("matching_count"),
            F.count_if(actual_days > agreed_days).alias("longer_count"),
            F.count_if(actual_days < 0).alias("due_before_invoice_count"),
            F.avg(actual_days).alias("mean_days"),
        )
    )


def summarize_late_arrivals(history: DataFrame, rates: RateCalendar) -> DataFrame:
    """Return counts and USD totals of invoices first loaded into Bronze after their invoice month.

    Lateness is based on an invoice number's first load, so a redelivery doesn't make an invoice late. The
    first load is never later than a row's own, so on-time rows can be filtered out before the join.
    """
    invoice_keys = ["source_system", "invoice_number"]
    with_invoice_number = history.filter("invoice_number IS NOT NULL")
    first_loads = with_invoice_number.groupBy(*invoice_keys).agg(
        F.min(truncate_to_month("loaded_at")).alias("load_month")
    )
    late_candidates = (
        rates.convert(
            deduplicate_baan(with_invoice_number).filter(
                truncate_to_month("loaded_at") > truncate_to_month("invoice_date")
            )
        )
        .groupBy(
            *invoice_keys, truncate_to_month("invoice_date").alias("invoice_month")
        )
        .agg(F.count("*").alias("invoices"), total("amount_usd").alias("usd"))
    )
    months_late = F.months_between("load_month", "invoice_month").cast("int")
    return (
        late_candidates.join(first_loads, invoice_keys)
        .filter("load_month > invoice_month")
        .groupBy(
            "source_system",
            "invoice_month",
            "load_month",
            months_late.alias("months_late"),
        )
        .agg(F.sum("invoices").alias("invoice_count"), total("usd").alias("total_usd"))
    )


def gold_due_date_aging(
    spark: SparkSession, data_dir: str, report_date: date = date(2025, 6, 30)
) -> DataFrame:
    """Return upcoming and overdue amounts as of the report date, by approval status."""
    return compute_due_date_aging(read_silver_with_usd(spark, data_dir), report_date)


def gold_terms_compliance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare due dates with payment terms standardized across all source systems."""
    return compute_terms_compliance(read_silver(spark, data_dir))


def late_arriving_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize invoices first loaded into the warehouse after their accounting month ended."""
    return summarize_late_arrivals(*read_history_and_rates(Inputs(spark, data_dir)))
