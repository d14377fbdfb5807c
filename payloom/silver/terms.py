"""Payment terms normalization. Gold adds a normalized column; Silver keeps the raw values by default."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payloom.erp import ERPS, NEW_ERPS, Erp
from payloom.functions.text import sql_string
from payloom.per_source import is_from_source
from payloom.silver.rules import read_silver

_DAYS_BY_SPELLING = {
    raw_terms: days for erp in ERPS for raw_terms, days in erp.terms.items()
}


def payment_term_days() -> Column:
    """Map any source system's payment terms to a number of days, or null if unrecognized."""
    when_clauses = " ".join(
        f"WHEN {sql_string(terms)} THEN {days}"
        for terms, days in _DAYS_BY_SPELLING.items()
    )
    return F.expr(f"CASE payment_terms {when_clauses} END")


def standard_terms() -> Column:
    """Normalize recognized payment terms to ``NET30`` or ``NET60``. Other values pass through unchanged."""
    return F.coalesce(
        F.concat(F.lit("NET"), payment_term_days().cast("string")),
        F.col("payment_terms"),
    )


def normalize_terms(silver: DataFrame, erps: Sequence[Erp] = NEW_ERPS) -> DataFrame:
    """Normalize ``payment_terms`` for the given source systems."""
    normalized_terms = F.when(is_from_source(*erps), standard_terms()).otherwise(
        F.col("payment_terms")
    )
    return silver.withColumn("payment_terms", normalized_terms)


def silver_standard_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Silver with Baan and Workday payment terms normalized, a step usually left to Gold."""
    return normalize_terms(read_silver(spark, data_dir))
