"""Definitions and runner for the data quality suites that follow a Silver refresh."""

import logging
from collections.abc import Mapping
from contextlib import suppress
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from payloom.erp import BAAN, ERPS, NEW_ERPS
from payloom.functions.text import is_one_of, sql_string
from payloom.operators.frames import create_small_df, union_all
from payloom.per_source import has_expected_currency, has_expected_terms
from payloom.quality import checks
from payloom.quality.checks import FINDING_SCHEMA, Check, Subject
from payloom.schema import APPROVED, PENDING, UNKNOWN
from payloom.session import run_concurrently
from payloom.silver.publish import publish_silver
from payloom.silver.rules import STANDARD, TRACEABLE, Definition
from payloom.sources.inputs import Inputs
from payloom.storage.table import Progress, Table, Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Suite:
    """An ordered set of named checks, numbered from 1, for a table built with one Silver definition."""

    name: str
    definition: Definition
    checks: Mapping[str, Check]

    def details(self, warehouse: Warehouse) -> Table:
        """Return the table of the suite's findings."""
        return warehouse.table(f"{self.name}_check_details")

    def evidence(self, warehouse: Warehouse) -> Table:
        """Return the table of supporting counts for the suite's checks, stored as a line-numbered report."""
        return warehouse.table(f"{self.name}_check_evidence")

    def verdicts(self, warehouse: Warehouse) -> Table:
        """Return the table of the suite's pass/fail results, with one row per check."""
        return warehouse.table(f"{self.name}_check_verdicts")


_STATUS = "approval_status"
_CORE_COLUMNS = (
    "invoice_id",
    "invoice_number",
    "vendor_id",
    "invoice_amount",
    "gl_account",
    _STATUS,
    "created_at",
)
_RAW_STATUSES = [
    raw for erp in ERPS for raw, status in erp.statuses.items() if raw != status
]
_CURRENCIES = sorted({currency for erp in ERPS for currency in erp.currencies})

_unexpected_status_check = checks.check_invalid_rows(
    _STATUS, lambda: ~is_one_of(_STATUS, (APPROVED, PENDING, UNKNOWN)), NEW_ERPS
)
# Report violations only; the check above already reports the status distribution.
_unknown_status_check = Check(
    checks.check_invalid_rows(_STATUS, lambda: is_one_of(_STATUS, [UNKNOWN])).find
)
_unexpected_terms_check = checks.check_invalid_rows(
    "payment_terms", lambda: ~has_expected_terms(), NEW_ERPS
)
_duplicate_baan_number_check = checks.check_duplicate_values("invoice_number", [BAAN])
_duplicate_key_check = checks.check_duplicate_values("invoice_id")

REFRESH_SUITE = Suite(
    "refresh",
    STANDARD,
    {
        "new sources have rows": checks.check_missing_sources(NEW_ERPS),
        "new sources fill the core columns": checks.check_nulls(
            _CORE_COLUMNS, NEW_ERPS
        ),
        "new sources have standard statuses": _unexpected_status_check,
        "Baan invoice numbers are unique": _duplicate_baan_number_check,
        "every status is mapped": _unknown_status_check,
        "new sources use their currencies": checks.check_invalid_rows(
            "currency_code", lambda: ~has_expected_currency(), NEW_ERPS
        ),
        "ids are unique within a source": _duplicate_key_check,
        "system-specific columns are dropped": checks.check_leaked_columns(),
        "new sources keep their own terms": _unexpected_terms_check,
    },
)

TRACEABLE_SUITE = Suite(
    "traceable",
    TRACEABLE,
    {
        "Baan invoice numbers are unique": _duplicate_baan_number_check,
        "all sources have rows": checks.check_missing_sources(ERPS),
        "statuses are standard": checks.check_invalid_values(
            _STATUS, lambda: ~F.col(_STATUS).isin(APPROVED, PENDING)
        ),
        "no mapped status stays raw": checks.check_invalid_rows(
            _STATUS, lambda: is_one_of(_STATUS, _RAW_STATUSES)
        ),
        "currencies are known": checks.check_invalid_values(
            "currency_code", lambda: ~is_one_of("currency_code", _CURRENCIES)
        ),
        "rows have an id and a source": checks.check_missing_identifiers(),
    },
)

ONBOARDING_SUITE = Suite(
    "onboarding",
    STANDARD,
    {
        "all sources have rows": checks.check_missing_sources(ERPS),
        "new sources fill the agreed columns": checks.check_nulls(
            (*_CORE_COLUMNS, "currency_code", "cost_center"), NEW_ERPS
        ),
        "new sources have standard statuses": _unexpected_status_check,
        "Baan invoice numbers are unique": _duplicate_baan_number_check,
        "company and tenant columns are dropped": checks.check_leaked_columns(NEW_ERPS),
        "new sources keep their own terms": _unexpected_terms_check,
        "ids are unique within a source": _duplicate_key_check,
    },
)

SUITES = {
    suite.name: suite for suite in (REFRESH_SUITE, TRACEABLE_SUITE, ONBOARDING_SUITE)
}


def run_suite(
    suite: Suite,
    silver: DataFrame,
    warehouse: Warehouse,
    progress: Progress | None = None,
) -> DataFrame:
    """Run every check on a stored Silver table, write the evidence, findings and results, and return the results.

    Checks are independent. One that can't run, e.g. due to a missing column, fails with the error as its finding.
    """
    spark = silver.sparkSession
    subject = Subject.of(silver)
    numbered_checks = list(enumerate(suite.checks, start=1))
    details_table = suite.details(warehouse)
    results_table = suite.verdicts(warehouse)
    findings = (
        _run_check(suite.checks[name], subject).selectExpr(
            f"{check_no} AS check_no", f"{sql_string(name)} AS check_name", "*"
        )
        for check_no, name in numbered_checks
    )
    run_concurrently(
        spark,
        lambda: details_table.replace(union_all(findings)),
        lambda: suite.evidence(warehouse).replace(_build_evidence(suite, subject)),
    )
    violation_counts = (
        create_small_df(spark, numbered_checks, "check_no int, check_name string")
        .unionByName(details_table.read(), allowMissingColumns=True)
        .groupBy("check_no", "check_name")
        .agg(F.expr("coalesce(sum(violations), 0)").alias("violations"))
    )
    results_table.replace(
        violation_counts.selectExpr("*", "violations = 0 AS passed"), progress=progress
    )
    return results_table.read()


def all_passed(results: DataFrame) -> bool:
    """Return whether every check in a suite passed."""
    return results.filter("NOT passed").isEmpty()


def _run_check(check: Check, subject: Subject) -> DataFrame:
    try:
        return check.find(subject)
    except AnalysisException as error:
        reason = f"could not run: {str(error).splitlines()[0]}"
        return create_small_df(
            subject.rows.sparkSession, [(None, reason, None, 1)], FINDING_SCHEMA
        )


def _build_evidence(suite: Suite, subject: Subject) -> DataFrame:
    """Build the evidence report. It has a row per distinct code, not per invoice, so an unpartitioned window is safe."""
    schema = "check_no int, source_system string, item string, row_count bigint, is_expected boolean"
    counts = [create_small_df(subject.rows.sparkSession, [], schema)]
    for check_no, check in enumerate(suite.checks.values(), start=1):
        if check.count:
            with suppress(AnalysisException):
                counts.append(
                    check.count(subject).withColumn("check_no", F.lit(check_no))
                )
    keys = ("check_no", "source_system", "item")
    agg_exprs = F.sum("row_count").alias("row_count"), F.every("is_expected").alias(
        "is_expected"
    )
    line_no = F.row_number().over(Window.orderBy(*map(F.asc_nulls_last, keys)))
    return (
        union_all(counts)
        .groupBy(*keys)
        .agg(*agg_exprs)
        .select(line_no.cast("bigint").alias("line_no"), "*")
    )


def _publish_and_check(warehouse: Warehouse, data_dir: str, suite: Suite) -> DataFrame:
    definition = suite.definition
    silver = publish_silver(
        Inputs(warehouse.spark, data_dir), warehouse.table(definition.table), definition
    )
    results = run_suite(suite, silver, warehouse)
    if log.isEnabledFor(logging.INFO):
        log.info(
            "the %s suite %s", suite.name, "passed" if all_passed(results) else "failed"
        )
    return results


def silver_validation_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the results of the nine checks that run after each refresh of the standard Silver table."""
    return _publish_and_check(Warehouse.scratch(spark), data_dir, REFRESH_SUITE)


def silver_validation_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the values, columns and keys that violate the refresh suite's checks."""
    warehouse = Warehouse.scratch(spark)
    _publish_and_check(warehouse, data_dir, REFRESH_SUITE)
    return REFRESH_SUITE.details(warehouse).read()


def silver_check_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the supporting counts for the refresh suite's checks, passed or failed, as one ordered report."""
    warehouse = Warehouse.scratch(spark)
    _publish_and_check(warehouse, data_dir, REFRESH_SUITE)
    return REFRESH_SUITE.evidence(warehouse).read().orderBy("line_no")


def traceable_validation_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the results of the six checks on the traceable Silver table."""
    return _publish_and_check(Warehouse.scratch(spark), data_dir, TRACEABLE_SUITE)


def onboarding_review_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the results of the seven acceptance checks for newly added sources."""
    return _publish_and_check(Warehouse.scratch(spark), data_dir, ONBOARDING_SUITE)
