"""Reports on known Baan data issues: duplicate invoice numbers, two cost center formats and unlinked credit memos."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payloom.erp import (
    BAAN,
    BAAN_COST_CENTER_CUTOVER_DATE,
    NEW_BAAN_COST_CENTER_PATTERN,
    OLD_BAAN_COST_CENTER_PATTERN,
)
from payloom.functions.dates import truncate_to_month
from payloom.functions.money import amount_bucket
from payloom.functions.text import is_full_match, is_not_blank
from payloom.operators.joins import join_per_key
from payloom.operators.windows import with_preceding_aggregate
from payloom.silver.rules import IS_BAAN, read_silver
from payloom.sources.inputs import read_history
from payloom.storage.scratch import materialize

_PURCHASE_ORDER_KEYS = ("vendor_id", "currency_code", "po_number")


def find_duplicate_invoice_numbers(history: DataFrame) -> DataFrame:
    """Return the invoice numbers that appear in multiple Baan Bronze rows, before Silver deduplicates them.

    ``cross_vendor`` and ``mixed_sign`` flag cases where deduplication probably drops a distinct document.
    """
    return (
        history.filter(IS_BAAN)
        .groupBy("invoice_number")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("invoice_id").alias("id_count"),
            F.count_distinct("vendor_id").alias("vendor_count"),
            (F.count_distinct("vendor_id") > 1).alias("cross_vendor"),
            F.expr(
                "(min(invoice_amount) < 0 AND max(invoice_amount) > 0) IS TRUE"
            ).alias("mixed_sign"),
            F.min("created_at").alias("first_created"),
            F.max("created_at").alias("last_created"),
        )
        .filter("row_count > 1")
    )


def check_cost_center_formats(silver: DataFrame) -> DataFrame:
    """Count Baan rows and distinct codes by month and cost center format, flagging out-of-period formats."""
    code = F.col("cost_center")
    code_format = (
        F.when(is_full_match(code, OLD_BAAN_COST_CENTER_PATTERN), "OLD")
        .when(is_full_match(code, NEW_BAAN_COST_CENTER_PATTERN), "NEW")
        .otherwise("OTHER")
    )
    month = F.col("invoice_month")
    cutover_date = F.lit(BAAN_COST_CENTER_CUTOVER_DATE)
    out_of_period_format = F.when(month >= cutover_date, "OLD").when(
        month < cutover_date, "NEW"
    )
    return (
        silver.filter(IS_BAAN)
        .groupBy(
            truncate_to_month("invoice_date").alias("invoice_month"),
            code_format.alias("code_format"),
        )
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("cost_center").alias("code_count"),
        )
        .withColumn(
            "out_of_period", F.col("code_format").eqNullSafe(out_of_period_format)
        )
    )


def match_credit_memos(silver: DataFrame) -> DataFrame:
    """Match each Baan credit memo to the invoice it most likely credits, with nulls for unmatched memos.

    A candidate invoice has the memo's vendor, currency and purchase order, is dated on or before the memo,
    and covers its amount. Candidates rank by latest date, then smallest amount, then highest invoice number.
    A blanket order can have any number of memos and invoices, so a pairwise join is avoided: the date is
    chosen first, from the maximum amount per order and day, then the invoice, by a running maximum within that day.
    """
    documents = materialize(
        silver.filter(IS_BAAN).select(
            *_PURCHASE_ORDER_KEYS, "invoice_number", "invoice_date", "invoice_amount"
        )
    )
    invoices = documents.filter(is_not_blank("po_number")).filter("invoice_amount > 0")
    invoices = invoices.dropna(subset=[*_PURCHASE_ORDER_KEYS, "invoice_date"])
    memos = documents.filter("invoice_amount < 0").selectExpr(
        *_PURCHASE_ORDER_KEYS,
        "invoice_number AS memo_number",
        "invoice_date AS memo_date",
        "invoice_amount AS memo_amount"
    )
    dated_memos = materialize(_with_credited_invoice_date(memos, invoices))
    matches = _find_smallest_covering_invoices(dated_memos, invoices)
    return join_per_key(
        dated_memos,
        matches,
        [*_PURCHASE_ORDER_KEYS, "invoice_date", "memo_amount"],
        "left",
    ).selectExpr(
        "memo_number",
        "vendor_id",
        "currency_code",
        "memo_date",
        "memo_amount",
        "best.invoice_number",
        "invoice_date",
        "-best.memo_amount AS invoice_amount",
    )


def _with_credited_invoice_date(memos: DataFrame, invoices: DataFrame) -> DataFrame:
    """Add the latest ``invoice_date`` with an invoice that covers the memo.

    The array collected for each purchase order is bounded, with at most one entry per calendar day.
    """
    daily_max_amounts = (
        invoices.groupBy(*_PURCHASE_ORDER_KEYS, "invoice_date")
        .agg(F.max("invoice_amount").alias("largest"))
        .groupBy(*_PURCHASE_ORDER_KEYS)
        .agg(F.collect_list(F.struct("invoice_date", "largest")).alias("days"))
    )
    candidate_days = F.expr(
        "filter(days, day -> day.invoice_date <= memo_date AND day.largest >= -memo_amount)"
    )
    memos_with_days = join_per_key(
        memos, daily_max_amounts, _PURCHASE_ORDER_KEYS, "left"
    )
    return memos_with_days.withColumn(
        "invoice_date", F.array_max(candidate_days["invoice_date"])
    ).drop("days")


def _find_smallest_covering_invoices(
    dated_memos: DataFrame, invoices: DataFrame
) -> DataFrame:
    """Return the smallest covering invoice as ``best`` for each purchase order, day and amount in ``dated_memos``.

    Each invoice is keyed by its negated amount, the memo amount that would credit it in full. Sorted ascending
    by that key, with invoices first on ties, each memo is preceded by exactly the invoices that cover it.
    """
    partition_keys = [*_PURCHASE_ORDER_KEYS, "invoice_date"]
    memo_amounts = dated_memos.filter("invoice_date IS NOT NULL").selectExpr(
        *partition_keys, "memo_amount", "true AS is_memo"
    )
    invoice_amounts = invoices.selectExpr(
        *partition_keys,
        "-invoice_amount AS memo_amount",
        "false AS is_memo",
        "invoice_number"
    )
    amounts = (
        invoice_amounts.unionByName(memo_amounts, allowMissingColumns=True)
        .groupBy(*partition_keys, "memo_amount", "is_memo")
        .agg(F.max("invoice_number").alias("invoice_number"))
    )
    ranked = with_preceding_aggregate(
        amounts,
        "best",
        F.max,
        F.expr("IF(is_memo, NULL, struct(memo_amount, invoice_number))"),
        keys=partition_keys,
        order=[F.asc("memo_amount"), F.asc("is_memo")],
        block=-amount_bucket(-F.col("memo_amount")),
    )
    return ranked.filter("is_memo").select(*partition_keys, "memo_amount", "best")


def baan_duplicate_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate Baan invoice numbers before deduplication."""
    return find_duplicate_invoice_numbers(read_history(spark, data_dir, [BAAN]))


def baan_cost_center_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report Baan's migration from old to new cost center codes by month."""
    return check_cost_center_formats(read_silver(spark, data_dir, [BAAN]))


def baan_credit_memo_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each Baan credit memo with the invoice it most likely credits."""
    return match_credit_memos(read_silver(spark, data_dir, [BAAN]))
