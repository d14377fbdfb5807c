"""Report of unresolved Gold lookups, for the owners of the lookup tables to fix."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payloom.erp import BAAN, OLD_BAAN_COST_CENTER_PATTERN
from payloom.functions.text import is_full_match
from payloom.gold.enrich import build_gold, read_history_and_lookups
from payloom.operators.joins import broadcast_if_small
from payloom.per_source import is_from_source
from payloom.silver.rules import build_silver
from payloom.silver.terms import payment_term_days
from payloom.sources.inputs import Inputs


def find_mapping_gaps(gold: DataFrame, cost_center_map: DataFrame) -> DataFrame:
    """Return the invoice count and date range per gap kind, source system and unresolved code.

    The gap kinds are a missing ``RATE``, an unmapped ledger code (``ACCOUNT``), an account missing from the
    ``CHART``, an old Baan ``COST_CENTER`` with no mapping, and unknown payment ``TERMS``.
    """
    gap_checks = {
        "RATE": (F.isnull("usd_rate"), "currency_code"),
        "ACCOUNT": (F.isnull("account_code"), "gl_account"),
        "CHART": (
            F.expr("account_code IS NOT NULL AND account_name IS NULL"),
            "account_code",
        ),
        "COST_CENTER": (
            is_from_source(BAAN)
            & is_full_match(F.col("cost_center"), OLD_BAAN_COST_CENTER_PATTERN),
            "cost_center",
        ),
        "TERMS": (payment_term_days().isNull(), "payment_terms"),
    }
    gap_exprs = (
        F.when(
            condition, F.expr(f"struct('{kind}' AS gap_kind, {code_column} AS code)")
        )
        for kind, (condition, code_column) in gap_checks.items()
    )
    mapped_cost_centers = cost_center_map.selectExpr(
        "'COST_CENTER' AS resolved_kind", "old_cost_center"
    )
    return (
        gold.select(
            "source_system", "invoice_date", F.explode(F.array(*gap_exprs)).alias("gap")
        )
        .filter("gap IS NOT NULL")
        .groupBy("gap.gap_kind", "source_system", "gap.code")
        .agg(
            F.count("*").alias("invoice_count"),
            F.min("invoice_date").alias("first_invoice_date"),
            F.max("invoice_date").alias("last_invoice_date"),
        )
        .join(
            broadcast_if_small(mapped_cost_centers),
            F.expr("gap_kind = resolved_kind AND code = old_cost_center"),
            "anti",
        )
    )


def gold_mapping_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rates, accounts, cost centres and payment terms that are unresolved in Gold."""
    history, lookups = read_history_and_lookups(Inputs(spark, data_dir))
    return find_mapping_gaps(
        build_gold(build_silver(history), lookups), lookups.cost_center_map
    )
