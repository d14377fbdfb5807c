"""Data quality reports that validate statuses, currencies, payment terms and amount signs."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from payloom.erp import BAAN, WORKDAY
from payloom.functions.money import total
from payloom.functions.text import is_one_of
from payloom.per_source import has_expected_currency, has_expected_terms, is_from_source
from payloom.schema import APPROVED, PENDING, UNKNOWN
from payloom.silver.rules import STANDARD, TRACEABLE, deduplicate_baan, read_silver
from payloom.sources.inputs import read_history

# Billing currencies per Workday tenant: dollars for the US entity, pounds and euros for the London entity.
TENANT_CURRENCIES = {"WD-T1": ("USD",), "WD-T2": ("GBP", "EUR")}


def get_status_distribution(silver: DataFrame) -> DataFrame:
    """Return the row count and share of each status per source system, flagging the standard statuses."""
    is_standard = is_one_of("approval_status", (APPROVED, PENDING))
    return _value_counts(
        silver,
        "approval_status",
        share=_share_of_group("source_system"),
        is_standard=is_standard,
    )


def find_unmapped_statuses(history: DataFrame) -> DataFrame:
    """Return the raw statuses that become ``UNKNOWN`` in Silver, with their first and last load times."""
    return (
        deduplicate_baan(history)
        .filter(STANDARD.status() == UNKNOWN)
        .groupBy("source_system", F.col("approval_status").alias("raw_status"))
        .agg(
            F.count("*").alias("row_count"),
            F.min("loaded_at").alias("first_loaded_at"),
            F.max("loaded_at").alias("last_loaded_at"),
        )
    )


def check_currency_codes(silver: DataFrame) -> DataFrame:
    """Count rows per source system and currency code, flagging the system's expected billing currencies."""
    return _value_counts(silver, "currency_code", is_expected=has_expected_currency())


def payment_terms(silver: DataFrame) -> DataFrame:
    """Count rows per source system and payment terms, flagging terms in the system's expected format."""
    return _value_counts(silver, "payment_terms", is_expected=has_expected_terms())


def check_amount_signs(silver: DataFrame) -> DataFrame:
    """Count rows by amount sign. Workday amounts must be positive; Baan's may also be negative (credit memos)."""
    amount = F.col("invoice_amount")
    is_violation = (is_from_source(WORKDAY) & (amount <= 0)) | (
        is_from_source(BAAN) & (amount == 0)
    )
    return silver.groupBy("source_system", "currency_code").agg(
        F.count_if(amount > 0).alias("positive_rows"),
        F.count_if(amount == 0).alias("zero_rows"),
        F.count_if(amount < 0).alias("negative_rows"),
        F.count_if(amount.isNull()).alias("null_rows"),
        total(F.when(amount < 0, amount)).alias("negative_total"),
        F.count_if(is_violation).alias("violations"),
    )


def check_tenant_currencies(history: DataFrame) -> DataFrame:
    """Return Workday row counts and unconverted totals per tenant and currency, flagging the expected pairs."""
    tenant_conditions = (
        is_one_of("tenant_id", [tenant]) & is_one_of("currency_code", currencies)
        for tenant, currencies in TENANT_CURRENCIES.items()
    )
    return (
        history.filter(is_from_source(WORKDAY))
        .groupBy(F.col("source_identifier").alias("tenant_id"), "currency_code")
        .agg(
            F.count("*").alias("row_count"),
            total("invoice_amount").alias("total_amount"),
        )
        .withColumns(
            {
                "share": _share_of_group("tenant_id"),
                "is_expected": reduce(or_, tenant_conditions),
            }
        )
    )


def _value_counts(silver: DataFrame, column: str, **extra_columns: Column) -> DataFrame:
    """Count rows per source system and value, sorted in that order with null values last."""
    counts = silver.groupBy("source_system", column).agg(
        F.count("*").alias("row_count")
    )
    return counts.withColumns(extra_columns).orderBy(
        "source_system", F.asc_nulls_last(column)
    )


def _share_of_group(group_column: str) -> Column:
    return F.col("row_count") / F.sum("row_count").over(
        Window.partitionBy(group_column)
    )


def dq_status_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the status distribution under the traceable definition, which exposes any leaked raw values."""
    return get_status_distribution(read_silver(spark, data_dir, definition=TRACEABLE))


def dq_unmapped_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report source statuses that have no Silver mapping."""
    return find_unmapped_statuses(read_history(spark, data_dir))


def dq_currency_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report Silver currency codes per source system."""
    return check_currency_codes(read_silver(spark, data_dir))


def dq_payment_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report Silver payment terms per source system."""
    return payment_terms(read_silver(spark, data_dir))


def dq_amount_signs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the signs of Silver amounts per source system and currency."""
    return check_amount_signs(read_silver(spark, data_dir))


def workday_tenant_currencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each Workday tenant bills in its expected currencies."""
    return check_tenant_currencies(read_history(spark, data_dir, [WORKDAY]))
