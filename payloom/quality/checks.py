"""Reusable checks for building data quality suites.

A check takes a Silver table and returns *findings*: rows of ``source_system``, the invalid value or column as
``finding``, the affected ``row_count``, and the number of ``violations``. Most checks also return *evidence*,
whether they pass or fail: the ``row_count`` of each ``item`` per source system, with an ``is_expected`` flag.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payloom.erp import ERPS, Erp
from payloom.operators.frames import create_small_df
from payloom.per_source import is_from_source, create_sources_df
from payloom.schema import REQUIRED_COLUMNS
from payloom.storage.scratch import materialize

FINDING_SCHEMA = (
    "source_system string, finding string, row_count bigint, violations bigint"
)

_CATEGORICAL_COLUMNS = (
    "source_system",
    "approval_status",
    "currency_code",
    "payment_terms",
)


@dataclass(frozen=True)
class Subject:
    """The table under test.

    Attributes:
        rows: the table's rows.
        summary: ``row_count`` and ``null_<column>`` counts by source system, status, currency and payment terms.
            Most checks need only this summary, so they share a single table scan.
    """

    rows: DataFrame
    summary: DataFrame

    @classmethod
    def of(cls, silver: DataFrame) -> "Subject":
        """Summarize the columns present in ``silver``. A missing column fails only the checks that need it."""
        group_columns = [
            column for column in _CATEGORICAL_COLUMNS if column in silver.columns
        ]
        required_columns = [
            column for column in REQUIRED_COLUMNS if column in silver.columns
        ]
        null_counts = (
            F.expr(f"count_if({column} IS NULL) AS null_{column}")
            for column in required_columns
        )
        return cls(
            silver,
            materialize(
                silver.groupBy(*group_columns).agg(
                    F.count("*").alias("row_count"), *null_counts
                )
            ),
        )


@dataclass(frozen=True)
class Check:
    """The functions that compute a check's findings and, for count-based checks, its evidence."""

    find: Callable[[Subject], DataFrame]
    count: Callable[[Subject], DataFrame] | None = None


def check_missing_sources(erps: Sequence[Erp]) -> Check:
    """Report one violation per system in ``erps`` with no rows. The evidence has row counts for every system."""

    def find_violations(subject: Subject) -> DataFrame:
        missing = create_sources_df(subject.rows.sparkSession, erps).join(
            subject.summary, "source_system", "anti"
        )
        return missing.selectExpr(
            "source_system",
            "'no rows' AS finding",
            "0L AS row_count",
            "1L AS violations",
        )

    def compute_evidence(subject: Subject) -> DataFrame:
        return subject.summary.selectExpr(
            "source_system", "string(NULL) AS item", "row_count", "true AS is_expected"
        )

    return Check(find_violations, compute_evidence)


def check_nulls(columns: Sequence[str], erps: Sequence[Erp]) -> Check:
    """Report one violation per null in ``columns`` for the given source systems."""
    stack_args = ", ".join(f"'{column}', null_{column}" for column in columns)

    def compute_evidence(subject: Subject) -> DataFrame:
        stack_expr = f"stack({len(columns)}, {stack_args}) AS (item, row_count)"
        null_counts = _filter_by_source(subject.summary, erps).selectExpr(
            "source_system", stack_expr
        )
        return null_counts.withColumn("is_expected", F.col("row_count") == 0)

    return _check_unexpected_rows(compute_evidence)


def check_missing_identifiers() -> Check:
    """Report one violation per row with a null invoice ID or source system."""

    def compute_evidence(subject: Subject) -> DataFrame:
        count_expr = (
            "IF(source_system IS NULL, row_count, null_invoice_id) AS row_count"
        )
        missing_counts = subject.summary.selectExpr(
            "source_system", "'no id or system' AS item", count_expr
        )
        return missing_counts.withColumn("is_expected", F.col("row_count") == 0)

    return _check_unexpected_rows(compute_evidence)


def check_invalid_rows(
    column: str, is_invalid: Callable[[], Column], erps: Sequence[Erp] | None = None
) -> Check:
    """Report one violation per row with an invalid status, currency or payment terms, optionally only for ``erps``."""
    return _check_unexpected_rows(
        lambda subject: _build_distribution(
            _filter_by_source(subject.summary, erps), column, is_invalid()
        )
    )


def check_invalid_values(column: str, is_invalid: Callable[[], Column]) -> Check:
    """Report one violation per distinct invalid status, currency or payment terms value across all source systems."""

    def find_violations(subject: Subject) -> DataFrame:
        invalid_values = subject.summary.filter(is_invalid()).groupBy(
            F.col(column).alias("finding")
        )
        return invalid_values.agg(F.sum("row_count").alias("row_count")).selectExpr(
            "CAST(NULL AS STRING) AS source_system",
            "finding",
            "row_count",
            "1L AS violations",
        )

    return Check(
        find_violations,
        lambda subject: _build_distribution(subject.summary, column, is_invalid()),
    )


def check_duplicate_values(column: str, erps: Sequence[Erp] | None = None) -> Check:
    """Report one violation per value duplicated within a source system. Nulls are treated as equal."""

    def find_violations(subject: Subject) -> DataFrame:
        counts = (
            _filter_by_source(subject.rows, erps)
            .groupBy("source_system", F.col(column).alias("finding"))
            .count()
        )
        return counts.filter("count > 1").selectExpr(
            "source_system", "finding", "count AS row_count", "1L AS violations"
        )

    return Check(find_violations)


def check_leaked_columns(erps: Sequence[Erp] = ERPS) -> Check:
    """Report one violation per source-specific column of ``erps`` that is present in the table."""

    def find_violations(subject: Subject) -> DataFrame:
        table_columns = {column.lower() for column in subject.rows.columns}
        leaked = [
            (erp.name, column, None, 1)
            for erp in erps
            for column in erp.own_columns
            if column in table_columns
        ]
        return create_small_df(subject.rows.sparkSession, leaked, FINDING_SCHEMA)

    return Check(find_violations)


def _filter_by_source(df: DataFrame, erps: Sequence[Erp] | None) -> DataFrame:
    return df if erps is None else df.filter(is_from_source(*erps))


def _build_distribution(
    summary: DataFrame, column: str, is_invalid: Column
) -> DataFrame:
    is_expected = ~is_invalid.eqNullSafe(True)
    return summary.select(
        "source_system",
        F.col(column).alias("item"),
        "row_count",
        is_expected.alias("is_expected"),
    )


def _check_unexpected_rows(compute_evidence: Callable[[Subject], DataFrame]) -> Check:
    def find_violations(subject: Subject) -> DataFrame:
        findings = (
            compute_evidence(subject)
            .filter("NOT is_expected")
            .groupBy("source_system", F.col("item").alias("finding"))
        )
        return findings.agg(
            F.sum("row_count").alias("row_count"),
            F.sum("row_count").alias("violations"),
        )

    return Check(find_violations, compute_evidence)
