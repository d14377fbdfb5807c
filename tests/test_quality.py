"""Data quality checks pass on valid rows and fail on invalid ones; estimates stay within their error bounds."""

from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from payloom.erp import BAAN, ERPS, ORACLE, SAP, WORKDAY
from payloom.quality.baan import match_credit_memos
from payloom.quality.completeness import dq_rows_by_source, check_optional_fill_rates
from payloom.quality.loads import approx_load_lag, check_freshness, find_outages
from payloom.quality.profiles import (
    approx_distinct_counts,
    estimate_distinct_growth,
    update_monthly_sketches,
)
from payloom.quality.suites import (
    REFRESH_SUITE,
    SUITES,
    all_passed,
    run_suite,
    silver_check_evidence,
    silver_validation_findings,
)
from payloom.quality.values import (
    dq_currency_codes,
    dq_payment_terms,
    dq_status_distribution,
)
from payloom.silver.rules import build_silver
from payloom.sql_definitions import expand_definitions
from tests.support import (
    assert_matches_sql,
    assert_quantiles_close,
    to_multiset,
    column,
    history_of,
    invoice,
    run_sql,
)


@pytest.mark.parametrize("name", SUITES)
def test_valid_rows_pass_every_suite(spark, warehouse, name):
    suite = SUITES[name]
    silver = build_silver(history_of(spark, map(invoice, ERPS)), suite.definition)
    assert all_passed(run_suite(suite, silver, warehouse))
    assert suite.details(warehouse).read().isEmpty()
    evidence = suite.evidence(warehouse).read().collect()
    count_check_numbers = {
        check_no
        for check_no, check in enumerate(suite.checks.values(), start=1)
        if check.count
    }
    assert {row.check_no for row in evidence} == count_check_numbers
    assert all(row.is_expected for row in evidence)


@pytest.mark.parametrize(
    "report",
    [
        dq_rows_by_source,
        dq_status_distribution,
        dq_currency_codes,
        dq_payment_terms,
        silver_check_evidence,
    ],
)
def test_small_reports_are_sorted_with_nulls_last(spark, messy_dir, report):
    sort_keys = [
        (row[0], row[1] is None, row[1]) for row in report(spark, messy_dir).collect()
    ]
    assert len(sort_keys) > 3 and sort_keys == sorted(sort_keys)


@pytest.mark.parametrize(
    ("name", "violations"),
    [
        ("refresh", [1, 3, 2, 1, 1, 2, 1, 2, 2]),
        ("traceable", [1, 2, 2, 2, 1, 2]),
        ("onboarding", [2, 4, 2, 1, 1, 2, 1]),
    ],
)
def test_every_check_can_fail(spark, warehouse, name, violations):
    raw_rows = [
        invoice(
            BAAN,
            invoice_id=None,
            currency_code="USD",
            payment_terms="NET30",
            gl_account=None,
        ),
        invoice(BAAN, invoice_id=None, currency_code=None, payment_terms=None),
        invoice(SAP, approval_status="UNKNOWN"),
    ]
    invalid_df = history_of(spark, raw_rows).withColumns(
        {"BAN_COMPANY": F.lit(""), "oracle_source": F.lit("")}
    )
    check_results = (
        run_suite(SUITES[name], invalid_df, warehouse).orderBy("check_no").collect()
    )
    assert [row.violations for row in check_results] == violations
    assert not any(row.passed for row in check_results)


def test_check_error_does_not_affect_other_checks(spark, warehouse):
    silver = build_silver(history_of(spark, map(invoice, ERPS))).drop("payment_terms")
    assert column(
        run_suite(REFRESH_SUITE, silver, warehouse).filter("NOT passed"), "check_no"
    ) == [9]
    assert "payment_terms" in REFRESH_SUITE.details(warehouse).read().first().finding


def test_finding_totals_match_check_results(spark, messy_dir):
    findings = silver_validation_findings(spark, messy_dir)
    totals = findings.groupBy("check_no").agg(F.sum("violations").alias("violations"))
    failed_checks_sql = (
        "SELECT check_no, violations FROM ${silver_validation_suite} WHERE NOT passed"
    )
    assert_matches_sql(totals, messy_dir, expand_definitions(failed_checks_sql))


def test_fill_rate_at_tolerance_boundary_passes(spark):
    rows = [invoice(BAAN, po_number="PO" if n < 18 else " ") for n in range(20)]
    rows += [
        invoice(WORKDAY, po_number="PO" if n < 16 else None) for n in range(20)
    ] + [invoice(SAP)]
    check_results = check_optional_fill_rates(history_of(spark, rows)).select(
        "source_system", "passed"
    )
    assert dict(check_results.collect()) == {
        "BAAN": True,
        "WORKDAY": False,
        "SAP": None,
    }


def test_freshness_and_outage_checks_use_custom_thresholds(spark):
    noon = datetime(2025, 1, 1, 12)
    load_times = [
        noon - timedelta(minutes=20, microseconds=1),
        noon - timedelta(minutes=10),
        noon,
    ]
    history = history_of(
        spark,
        [
            invoice(erp, loaded_at=ts)
            for erp in (SAP, ORACLE, BAAN)
            for ts in load_times
        ],
    )
    thresholds = {"ORACLE": timedelta(minutes=10)}
    stale_df = check_freshness(
        history, noon + timedelta(minutes=15), thresholds
    ).filter("is_stale")
    assert column(stale_df, "source_system") == ["ORACLE", "WORKDAY"]
    assert find_outages(history, thresholds).collect() == [
        ("ORACLE", load_times[0], load_times[1], 600, 1)
    ]


def test_credit_memo_matching_skips_later_and_smaller_invoices(spark):
    documents = [
        ("memo", 10, -50),
        ("after", 11, 50),
        ("small", 9, 49),
        ("large", 8, 70),
        ("a", 8, 60),
        ("b", 8, 60),
    ]
    documents += [(None, 8, 60), ("older", 7, 50), ("huge memo", 10, -71)]
    rows = (
        invoice(
            BAAN,
            invoice_number=number,
            invoice_date=date(2025, 1, day),
            invoice_amount=amount,
        )
        for number, day, amount in documents
    )
    matches = match_credit_memos(history_of(spark, rows)).select(
        "memo_number", "invoice_number"
    )
    assert dict(matches.collect()) == {"memo": "b", "huge memo": None}


def test_load_lag_quantiles_are_within_rank_tolerance(spark, data_dir):
    _, groups = run_sql(
        data_dir,
        expand_definitions(
            """SELECT source_system, date_trunc('month', loaded_at)::DATE,
                      list(floor(date_diff('microsecond', created_at, loaded_at) / 1e6)::BIGINT)
               FROM ${bronze_history} WHERE created_at IS NOT NULL GROUP BY ALL"""
        ),
    )
    result = {row[:2]: row[2:] for row in approx_load_lag(spark, data_dir).collect()}
    assert len(result) == len(groups)
    for source, month, lags in groups:
        row_count, slow_count, *estimates = result[source, month]
        assert (row_count, slow_count) == (len(lags), sum(lag > 7200 for lag in lags))
        assert_quantiles_close(
            sorted(lags), dict(zip((0.5, 0.95, 0.99), estimates)), 0.005
        )


def test_small_distinct_counts_are_exact(spark, data_dir):
    exact_sql = """SELECT DISTINCT source_system, date_trunc('month', loaded_at)::DATE AS load_month,
                      count(*) OVER this_month AS row_count,
                      count(DISTINCT invoice_number) OVER this_month AS invoice_numbers,
                      count(DISTINCT vendor_id) OVER this_month AS vendor_ids,
                      count(DISTINCT invoice_number) OVER so_far AS invoice_numbers_to_date,
                      count(DISTINCT vendor_id) OVER so_far AS vendor_ids_to_date
               FROM ${bronze_history}
               WINDOW this_month AS (PARTITION BY source_system, load_month),
                      so_far AS (PARTITION BY source_system ORDER BY load_month)"""
    assert_matches_sql(
        approx_distinct_counts(spark, data_dir), data_dir, expand_definitions(exact_sql)
    )


def test_large_distinct_counts_update_incrementally_within_tolerance(spark, warehouse):
    def create_month_df(month, start_id, end_id):
        return spark.range(start_id, end_id).selectExpr(
            "'SAP' AS source_system",
            f"TIMESTAMP_NTZ '2025-{month}-05' AS loaded_at",
            "string(id) AS invoice_number",
            "string(NULL) AS vendor_id",
        )

    january = create_month_df(1, 0, 100_000)
    february = create_month_df(2, 50_000, 150_000)
    march = create_month_df(3, 0, 200_000)
    incremental_table = warehouse.table("stepwise")
    full_load_table = warehouse.table("at_once")
    update_monthly_sketches(january.union(february.limit(10)), incremental_table)
    update_monthly_sketches(
        january.limit(1).union(february).union(march), incremental_table
    )
    all_months_df = january.union(february).union(march)
    update_monthly_sketches(
        all_months_df.union(all_months_df).repartition(5), full_load_table
    )

    growth = estimate_distinct_growth(incremental_table.read())
    assert to_multiset(growth.drop("row_count")) == to_multiset(
        estimate_distinct_growth(full_load_table.read()).drop("row_count")
    )
    assert column(growth, "invoice_numbers_to_date") == pytest.approx(
        [100_000, 150_000, 200_000], rel=0.05
    )
    assert column(growth, "vendor_ids_to_date") == [0, 0, 0]
