"""Completeness and uniqueness reports for Silver: row counts, missing values and duplicate keys."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payloom.erp import BAAN, WORKDAY
from payloom.functions.text import is_not_blank
from payloom.operators.joins import join_per_key
from payloom.per_source import value_by_source, fill_missing_sources
from payloom.schema import REQUIRED_COLUMNS, SILVER_COLUMNS
from payloom.silver.rules import TRACEABLE, read_silver
from payloom.storage.scratch import materialize_if_large

# Expected fraction of invoices with a purchase order, by source system.
EXPECTED_PO_RATES = {BAAN: Decimal("0.85"), WORKDAY: Decimal("0.90")}


def count_rows_by_source(silver: DataFrame) -> DataFrame:
    """Count rows for each of the four source systems, sorted by name. A system with no rows is included and fails."""
    counts = silver.groupBy("source_system").agg(F.count("*").alias("row_count"))
    return (
        fill_missing_sources(counts)
        .selectExpr("*", "row_count > 0 AS passed")
        .orderBy("source_system")
    )


def count_required_nulls(silver: DataFrame) -> DataFrame:
    """Count nulls in each required column by source system. Empty strings don't count as null."""
    metric_structs = ", ".join(
        f"struct('{c}' AS column_name, count_if({c} IS NULL) AS null_count)"
        for c in REQUIRED_COLUMNS
    )
    return (
        silver.groupBy("source_system")
        .agg(
            F.count("*").alias("row_count"),
            F.expr(f"array({metric_structs})").alias("cells"),
        )
        .selectExpr("source_system", "row_count", "inline(cells)")
        .selectExpr(
            "source_system",
            "column_name",
            "row_count",
            "null_count",
            "null_count = 0 AS passed",
        )
    )


def check_optional_fill_rates(
    silver: DataFrame, tolerance: Decimal = Decimal("0.05")
) -> DataFrame:
    """Compute purchase order and description fill rates, and compare each system's PO rate with its expected rate.

    The comparison uses decimal arithmetic, so a rate exactly on the tolerance boundary passes.
    """
    row_count = F.count("*")
    expected_rate = value_by_source(EXPECTED_PO_RATES.get)
    po_count = F.count_if(is_not_blank("po_number"))
    return silver.groupBy("source_system").agg(
        row_count.alias("row_count"),
        (po_count / row_count).alias("po_fill_rate"),
        (F.count_if(is_not_blank("line_description")) / row_count).alias(
            "description_fill_rate"
        ),
        expected_rate.cast("double").alias("expected_po_rate"),
        (
            F.abs(po_count - expected_rate * row_count) <= F.lit(tolerance) * row_count
        ).alias("passed"),
    )


def find_duplicate_keys(silver: DataFrame) -> DataFrame:
    """Return the invoice IDs that are duplicated within a source system.

    ``distinct_rows`` is 1 for exact duplicates and higher for conflicting records. A key-only pass finds
    the duplicate keys first, so only their rows are shuffled and compared in full.
    """
    key_columns = ["invoice_id", "source_system"]
    duplicate_keys = materialize_if_large(
        silver.groupBy(*key_columns).count().filter("count > 1").select(*key_columns)
    )
    return (
        join_per_key(silver, duplicate_keys, key_columns, match_nulls=True)
        .groupBy(*SILVER_COLUMNS)
        .count()
        .groupBy(*key_columns)
        .agg(F.sum("count").alias("row_count"), F.count("*").alias("distinct_rows"))
    )


def dq_rows_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether Silver contains invoices from all four source systems."""
    return count_rows_by_source(read_silver(spark, data_dir))


def dq_required_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report nulls in required columns using the traceable Silver definition, where a missing status stays null."""
    return count_required_nulls(read_silver(spark, data_dir, definition=TRACEABLE))


def dq_optional_fill_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report fill rates for Silver's optional columns."""
    return check_optional_fill_rates(read_silver(spark, data_dir))


def dq_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report uniqueness violations of Silver's composite key (invoice ID and source system)."""
    return find_duplicate_keys(read_silver(spark, data_dir))
