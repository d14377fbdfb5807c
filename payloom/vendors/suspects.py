"""Detect suspicious vendor invoices: potential duplicates and amount outliers."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from payloom.erp import ERPS
from payloom.functions.money import amount_bucket
from payloom.functions.text import name_key
from payloom.operators.joins import join_per_key
from payloom.operators.windows import with_group_stats, with_lower_median
from payloom.per_source import is_from_source
from payloom.schema import VENDOR_KEYS
from payloom.silver.rules import read_silver
from payloom.storage.scratch import materialize, materialize_if_large

_AMOUNT_COLUMNS = ("invoice_amount", "currency_code")
_MATCH_KEYS = ("name_key", *_AMOUNT_COLUMNS)


def find_duplicate_invoices(silver_df: DataFrame, max_days_apart: int = 7) -> DataFrame:
    """Return invoices that match another with a different number or source system, with match counts.

    Invoices match if they share a name key, currency and positive amount, and are dated within ``max_days_apart`` days.
    To avoid generating pairs, the match count is the number of matching rows in the date window minus those
    with the same source system and number. Both are rolling sums of daily totals, so the date range bounds their size.
    """
    output_cols = [
        "source_system",
        "invoice_id",
        "invoice_number",
        "name_key",
        "invoice_date",
        *_AMOUNT_COLUMNS,
    ]
    invoices_df = (
        silver_df.filter("invoice_amount > 0")
        .dropna(
            subset=["invoice_number", "currency_code", "invoice_date", "vendor_name"]
        )
        .withColumn("name_key", name_key("vendor_name"))
        .select(*output_cols)
    )
    # Most match keys occur only once across all dates, so this prefilter leaves few rows for the remaining steps.
    recurring_df = with_group_stats(
        invoices_df, _MATCH_KEYS, {"occurrences": F.count("*")}
    ).filter("occurrences > 1")
    candidates_df = materialize(recurring_df.select(*output_cols)).filter(
        "name_key != ''"
    )

    document_keys = [*_MATCH_KEYS, "source_system", "invoice_number"]
    counts_by_source = {erp.name: F.count_if(is_from_source(erp)) for erp in ERPS}
    counts_df = candidates_df
    for keys, count_exprs in (
        (_MATCH_KEYS, counts_by_source),
        (document_keys, {"itself": F.count("*")}),
    ):
        counts_df = join_per_key(
            counts_df,
            _count_within_days(candidates_df, keys, count_exprs, max_days_apart),
            [*keys, "invoice_date"],
        )
    total_count = F.expr(" + ".join(counts_by_source))
    same_source_count = F.coalesce(
        *(F.when(is_from_source(erp), F.col(erp.name)) for erp in ERPS)
    )
    return counts_df.select(
        *output_cols,
        (total_count - F.col("itself")).alias("match_count"),
        (total_count - same_source_count).alias("other_source_count")
    ).filter("match_count > 0")


def _count_within_days(
    df: DataFrame, keys: Sequence[str], count_exprs: Mapping[str, Column], days: int
) -> DataFrame:
    """Compute ``count_exprs`` per key and invoice date over a rolling window of +/- ``days`` days."""
    date_window = (
        Window.partitionBy(*keys)
        .orderBy(F.unix_date("invoice_date"))
        .rangeBetween(-days, days)
    )
    daily_df = df.groupBy(*keys, "invoice_date").agg(
        *(expr.alias(name) for name, expr in count_exprs.items())
    )
    return daily_df.withColumns(
        {name: F.sum(name).over(date_window) for name in count_exprs}
    )


def find_amount_outliers(
    silver_df: DataFrame, min_rows: int = 10, factor: int = 20
) -> DataFrame:
    """Return invoices above ``factor`` times the exact median positive amount for their vendor and currency.

    Groups with fewer than ``min_rows`` positive invoices have no reliable baseline and are excluded.
    """
    group_keys = [*VENDOR_KEYS, "currency_code"]
    output_cols = [
        "source_system",
        "invoice_id",
        "invoice_number",
        "vendor_id",
        "currency_code",
        "invoice_amount",
    ]
    invoices_df = materialize_if_large(
        silver_df.filter("invoice_amount > 0")
        .dropna(subset=group_keys)
        .select(*output_cols)
    )
    return (
        with_lower_median(
            invoices_df, group_keys, "invoice_amount", amount_bucket("invoice_amount")
        )
        .filter(
            (F.col("group_size") >= min_rows)
            & (F.col("invoice_amount") > factor * F.col("median"))
        )
        .selectExpr(*output_cols, "median AS median_amount", "group_size")
    )


def duplicate_invoice_suspects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return invoices at risk of duplicate payment."""
    return find_duplicate_invoices(read_silver(spark, data_dir))


def vendor_amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return invoices far above their vendor's median amount, e.g. due to a misplaced decimal point."""
    return find_amount_outliers(read_silver(spark, data_dir))
