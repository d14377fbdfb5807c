"""Tests for Gold currency conversion, pre-publish validation, and reports whose exact rows are unspecified."""

import math
from collections import Counter
from dataclasses import replace
from datetime import date
from decimal import Decimal

import pytest

from payloom.erp import SAP
from payloom.errors import VerificationError
from payloom.gold.enrich import Lookups
from payloom.gold.publish import publish_gold
from payloom.gold.rates import RateCalendar
from payloom.gold.review import approx_amount_quantiles, audit_sample
from payloom.operators.frames import create_small_df
from payloom.silver.rules import build_silver
from payloom.sources.inputs import Inputs
from payloom.sources.schemas import DECLARED_SCHEMAS, to_ddl
from payloom.sql_definitions import expand_definitions
from tests.support import (
    assert_quantiles_close,
    to_multiset,
    history_of,
    invoice,
    run_sql,
)


@pytest.mark.parametrize(
    "last_year", [2025, 5000], ids=["broadcast", "too long to broadcast"]
)
def test_converts_amounts_to_usd(spark, last_year):
    rates = [
        (date(2025, 1, 6), "EUR", Decimal("0.5")),
        (date(2025, 1, 13), "EUR", Decimal(2)),
    ]
    rates.append((date(last_year, 2, 1), "EUR", Decimal(3)))
    cases = [
        ("EUR", date(2025, 1, 5), "1", None, None),
        ("EUR", date(2025, 1, 6), "0.01", "0.01", False),
        ("EUR", date(2025, 1, 12), "-0.01", "-0.01", False),
        ("EUR", date(2025, 1, 13), "250000", "500000", False),
        ("EUR", date(9999, 1, 1), "1", "3", False),
        ("EUR", None, "1", None, None),
        ("USD", None, "500000.01", "500000.01", True),
        ("usd", date(2025, 1, 13), "1", None, None),
    ]
    rows = (
        invoice(SAP, currency_code=currency, invoice_date=day, invoice_amount=amount)
        for currency, day, amount, *_ in cases
    )
    converted_df = RateCalendar(
        create_small_df(spark, rates, to_ddl(DECLARED_SCHEMAS["fx_rates"]))
    ).convert(history_of(spark, rows))
    assert to_multiset(
        converted_df.select(
            "currency_code", "invoice_date", "amount_usd", "is_high_value"
        )
    ) == to_multiset(
        (currency, day, usd and Decimal(usd), is_high_value)
        for currency, day, _, usd, is_high_value in cases
    )


def test_lookup_join_fan_out_blocks_gold_publish(spark, messy_dir, table):
    lookups = Lookups.read(Inputs(spark, messy_dir))
    rows = [
        invoice(SAP),
        invoice(SAP, currency_code="CHF"),
        *[invoice(SAP, gl_account=None)] * 2,
    ]
    silver_df = build_silver(history_of(spark, rows))
    assert publish_gold(silver_df, lookups, table) == (4, 1, 2)
    with pytest.raises(VerificationError, match="6 rows"):
        publish_gold(
            silver_df,
            replace(
                lookups, account_map=lookups.account_map.union(lookups.account_map)
            ),
            table,
        )
    assert table.read().count() == 4


def test_approx_quantiles_are_within_rank_tolerance(spark, data_dir):
    _, groups = run_sql(
        data_dir,
        expand_definitions(
            """SELECT coalesce(source_system, 'ALL'), list(amount_usd ORDER BY amount_usd) FROM ${gold_ap_invoices}
               WHERE amount_usd IS NOT NULL GROUP BY ROLLUP (source_system) HAVING count(*) > 0"""
        ),
    )
    amounts_by_source = dict(groups)
    quantile_rows = approx_amount_quantiles(spark, data_dir).collect()
    assert sorted(row.source_system for row in quantile_rows) == sorted(
        amounts_by_source
    )
    for source, count, *estimates in quantile_rows:
        assert count == len(amounts_by_source[source])
        assert_quantiles_close(
            amounts_by_source[source],
            dict(zip((0.5, 0.9, 0.99, 0.999), estimates)),
            0.0005,
        )


def test_stratified_audit_sample_is_representative_of_gold(spark, data_dir):
    _, gold_rows = run_sql(
        data_dir,
        expand_definitions(
            """SELECT source_system, date_trunc('month', invoice_date)::DATE,
                      if(amount_usd > 500000, 'HIGH_VALUE', 'RANDOM'),
                      invoice_id, invoice_number, vendor_id, approval_status, amount_usd
               FROM ${gold_ap_invoices}"""
        ),
    )
    sample = audit_sample(spark, data_dir).collect()
    stratum_sizes = Counter(row[:3] for row in gold_rows)
    expected_sizes = {
        stratum: math.ceil(size / 50) if "RANDOM" in stratum else size
        for stratum, size in stratum_sizes.items()
    }
    assert Counter(row[:3] for row in sample) == expected_sizes
    assert all(
        row.weight == stratum_sizes[row[:3]] / expected_sizes[row[:3]] for row in sample
    )
    assert not to_multiset(row[:3] + row[4:] for row in sample) - to_multiset(gold_rows)

    if random_sample := [row for row in sample if row.basis == "RANDOM"]:
        statuses = [row[6] for row in gold_rows if row[2] == "RANDOM"]
        error = sum(
            row.weight for row in random_sample if row.approval_status == "APPROVED"
        ) - statuses.count("APPROVED")
        assert abs(error) / len(statuses) <= 2 / math.sqrt(len(random_sample))
