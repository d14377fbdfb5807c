"""Tests that evaluate the models on held-out data or on synthetic invoices with known ground truth."""

import random
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from itertools import combinations
from statistics import mean

import pytest
from pyspark.sql import functions as F

from payloom.erp import ORACLE, SAP, WORKDAY
from payloom.gold.enrich import Lookups, build_gold
from payloom.gold.rates import read_silver_with_usd
from payloom.models import vendor_matching
from payloom.models.accounts import predict, suggest_accounts
from payloom.models.anomalies import compute_anomaly_scores, invoice_anomaly_scores
from payloom.models.forecast import (
    Horizon,
    compute_daily_counts,
    forecast_daily_counts,
    forecast_high_values,
    with_alerts,
)
from payloom.models.vendor_matching import match_vendors, vendor_match_model
from payloom.models.vendor_reviews import (
    compute_review_agreement,
    vendor_match_review_agreement,
)
from payloom.operators.edit_distance import close_pairs
from payloom.operators.frames import create_small_df
from payloom.silver.rules import build_silver, read_silver
from payloom.sources.inputs import Inputs
from payloom.sources.schemas import DECLARED_SCHEMAS, to_ddl
from payloom.sql_definitions import expand_definitions
from tests.support import (
    assert_matches_sql,
    to_multiset,
    column,
    history_of,
    invoice,
    run_sql,
    get_shuffle_bytes,
)


def test_account_suggestions_beat_most_frequent_account_baseline(
    spark, sample_dir, warehouse
):
    _, rows = run_sql(
        sample_dir,
        expand_definitions(
            """SELECT coalesce(account_code IS NOT NULL AND invoice_date < '2025-04-01', false), vendor_id,
                      source_system, invoice_id, invoice_number, invoice_date, gl_account, account_code
               FROM ${gold_ap_invoices}"""
        ),
    )
    counts_by_vendor = defaultdict(Counter)
    global_counts = Counter()
    for is_training, vendor, source, *_, account in rows:
        if is_training:
            global_counts[account] += 1
            counts_by_vendor[source, vendor][account] += vendor is not None

    def predict_baseline(source, vendor):
        counts = +counts_by_vendor[source, vendor] or global_counts
        return min(counts, key=lambda account: (-counts[account], account))

    held_out = [row[1:] for row in rows if not row[0]]
    baseline = mean(
        predict_baseline(source, vendor) == account
        for vendor, source, *_, account in held_out
        if account
    )
    account_map_df = Inputs(spark, sample_dir).table("gl_account_map")
    suggestions = suggest_accounts(
        read_silver(spark, sample_dir), account_map_df, warehouse
    ).collect()
    accuracy = mean(
        row.predicted_account == row.known_account
        for row in suggestions
        if row.known_account
    )

    assert to_multiset(row[:6] for row in suggestions) == to_multiset(
        row[1:] for row in held_out
    )
    assert all(
        row.predicted_account in global_counts and 0 <= row.confidence <= 1
        for row in suggestions
    )
    assert accuracy >= baseline + 0.15
    assert warehouse.table("account_accuracy").read().first()[1:] == pytest.approx(
        (accuracy, baseline)
    )


@pytest.mark.parametrize(("training_rows", "expected"), [(0, None), (1, "A10")])
def test_account_model_handles_minimal_training_data(
    spark, messy_dir, warehouse, training_rows, expected
):
    blank = invoice(
        SAP,
        vendor_id=None,
        line_description=None,
        invoice_amount=None,
        invoice_date=None,
    )
    silver_df = build_silver(
        history_of(
            spark, [invoice(SAP)] * training_rows + [blank | {"gl_account": "GL-200"}]
        )
    )
    (suggestion,) = suggest_accounts(
        silver_df, Inputs(spark, messy_dir).table("gl_account_map"), warehouse
    ).collect()
    assert (suggestion.known_account, suggestion.predicted_account) == ("A3", expected)
    assert 0 <= suggestion.confidence <= 1
    predictions_df = predict(
        silver_df.drop("gl_account"), warehouse.table("account_model")
    )
    assert set(column(predictions_df, "predicted_account")) == {expected}


@pytest.mark.parametrize(
    ("scale", "error_ratio"), [("sf0.001", 1.2), ("sf0.01", 1.2), ("sf0.1", 0.97)]
)
def test_forecast_error_and_alert_rate_are_within_bounds(
    spark, data_root, warehouse, scale, error_ratio
):
    data_dir = str(data_root / scale)
    query = "SELECT source_system, created_at::DATE, count(*) FROM ${gold_ap_invoices} WHERE is_high_value"
    counts = {
        (source, day): count
        for source, day, count in run_sql(
            data_dir, expand_definitions(query + " GROUP BY ALL")
        )[1]
    }
    train_days = [date(2024, 1, 1) + timedelta(offset) for offset in range(456)]
    forecast = forecast_high_values(
        read_silver_with_usd(spark, data_dir), warehouse
    ).collect()

    assert len({row[:2] for row in forecast}) == len(forecast) == 4 * 91
    assert all(row.actual_count == counts.get(row[:2], 0) for row in forecast)
    assert all(0 <= row.expected_count <= row.upper_limit for row in forecast)
    assert mean(row.alert for row in forecast) <= 0.05
    assert (
        mean(row.upper_limit for row in forecast)
        <= 5 * mean(row.expected_count for row in forecast) + 3
    )

    train_means = {
        source: mean(counts.get((source, day), 0) for day in train_days)
        for source in {row[0] for row in forecast}
    }
    mse = mean((row.actual_count - row.expected_count) ** 2 for row in forecast)
    baseline_mse = mean(
        (row.actual_count - train_means[row.source_system]) ** 2 for row in forecast
    )
    assert mse <= error_ratio * baseline_mse
    assert warehouse.table("high_value_forecast_error").read().first()[
        :2
    ] == pytest.approx((mse, baseline_mse))


def test_forecast_upper_limit_adapts_to_bursty_series(spark):
    rng, horizon = random.Random(0), Horizon()
    days = [horizon.first_day + timedelta(offset) for offset in range(547)]
    rows = [
        ("SAP", day, 100, rng.randrange(10, 30) if rng.random() < 0.1 else 0)
        for day in days
    ]
    daily_df = create_small_df(
        spark,
        rows,
        "source_system string, created_date date, invoices long, actual_count long",
    )
    forecast = with_alerts(
        daily_df, forecast_daily_counts(daily_df, horizon.last_known_day)
    ).collect()
    assert all(row.upper_limit > 10 * row.expected_count for row in forecast)
    assert mean(row.alert for row in forecast) <= 0.02


def test_forecast_does_not_leak_future_data(spark, data_dir):
    horizon = Horizon()
    invoices_df = read_silver_with_usd(spark, data_dir)
    with_future_rows, without_future_rows = (
        to_multiset(
            forecast_daily_counts(
                compute_daily_counts(df, horizon), horizon.last_known_day
            )
        )
        for df in (
            invoices_df,
            invoices_df.filter("created_at < TIMESTAMP_NTZ '2025-04-01'"),
        )
    )
    assert with_future_rows == without_future_rows


def test_injected_anomalies_rank_highest_with_correct_reason(
    spark, messy_dir, either_plan
):
    rng = random.Random(0)
    anomalies = {
        "AMOUNT": {"invoice_amount": 10_000},
        "TERMS": {"payment_terms": "NET60"},
        "ACCOUNT": {"gl_account": "GL-200"},
        "COST_CENTER": {"cost_center": None},
        "TIMING": {"due_date": date(2099, 12, 31)},
    }
    rows = [
        invoice(SAP, invoice_id=reason, **overrides)
        for reason, overrides in anomalies.items()
    ]
    rows += [invoice(SAP, invoice_amount=rng.randrange(80, 120)) for _ in range(100)]
    other_vendor_defaults = {
        name: value
        for overrides in anomalies.values()
        for name, value in overrides.items()
    }
    rows += [invoice(SAP, vendor_id="V-2", **other_vendor_defaults)] * 3 + [
        invoice(ORACLE, invoice_amount=None)
    ]

    gold_df = build_gold(
        build_silver(history_of(spark, rows)), Lookups.read(Inputs(spark, messy_dir))
    )
    ranked = compute_anomaly_scores(gold_df).orderBy(F.desc("anomaly_score")).collect()
    assert {row.invoice_id: row.main_reason for row in ranked[:5]} == {
        reason: reason for reason in anomalies
    }
    assert ranked[4].anomaly_score > 4 and ranked[5].anomaly_score < 1


def test_every_invoice_has_anomaly_score(spark, data_dir):
    scored_df = invoice_anomaly_scores(spark, data_dir).filter(
        "anomaly_score BETWEEN 0 AND 1000"
    )
    query = "SELECT source_system, invoice_id, amount_usd FROM ${gold_ap_invoices}"
    assert_matches_sql(
        scored_df.select("source_system", "invoice_id", "amount_usd"),
        data_dir,
        expand_definitions(query),
    )


class SyntheticVendors:
    """Generate random vendor names, billing profiles and invoices that follow those profiles."""

    def __init__(self):
        self.dice, self.rows = random.Random(0), []

    def word(self):
        return "".join(self.dice.choices("abcdefghijklmnopqrstuvwxyz", k=7))

    def habits(self):
        return 10 ** self.dice.uniform(2, 6), self.dice.choice([30, 60]), self.word()

    def bill(self, erp, vendor_id, name, amount, term_days, description):
        terms = {days: code for code, days in erp.terms.items()}[term_days]
        fields = {
            "vendor_id": vendor_id,
            "vendor_name": name,
            "payment_terms": terms,
            "line_description": description,
        }
        self.rows += [
            invoice(
                erp, invoice_amount=round(amount * self.dice.uniform(0.5, 2)), **fields
            )
            for _ in range(5)
        ]


def test_vendor_matching_distinguishes_misspellings_from_similarly_named_vendors(spark):
    vendors = SyntheticVendors()
    systems = (ORACLE, SAP, WORKDAY)
    for i in range(80):
        name = f"{vendors.word()} {vendors.word()}"
        profile = vendors.habits()
        for erp, name_variant in zip(
            systems, (f"{name} Ltd", f"{name.upper()} & Co., Ltd.", f"{name[1:]} Ltd")
        ):
            vendors.bill(erp, f"firm {i}", name_variant, *profile)
        if i % 2:
            vendors.bill(SAP, f"lookalike {i}", f"{name[:-1]}0 Ltd", *vendors.habits())

    pairs = match_vendors(history_of(spark, vendors.rows)).collect()
    assert sum("lookalike" in row.vendor_id_a + row.vendor_id_b for row in pairs) == 80
    predicted = {row[:4] for row in pairs if row.match_probability > 0.5}
    expected = {
        (a.name, f"firm {n}", b.name, f"firm {n}")
        for n in range(80)
        for a, b in combinations(systems, 2)
    }
    assert len(predicted & expected) >= 0.95 * max(len(expected), len(predicted))


def test_vendor_matching_scores_all_pairs_and_distinguishes_same_name_vendors(
    spark, monkeypatch
):
    monkeypatch.setattr(vendor_matching, "_RECORDS_PER_SALT", 1)
    vendors = SyntheticVendors()
    systems = (ORACLE, SAP, WORKDAY)
    for i in range(80):
        name = f"{vendors.word()} {vendors.word()}"
        for vendor_id in [f"firm {i}", f"namesake {i}"][: 2 if i < 5 else 1]:
            profile = vendors.habits()
            for erp in systems:
                vendors.bill(erp, vendor_id, name, *profile)

    pairs = match_vendors(history_of(spark, vendors.rows)).collect()
    assert len(pairs) == 3 * (75 + 5 * 4)
    assert all(
        row.match_probability > 0.5
        for row in pairs
        if row.vendor_id_a == row.vendor_id_b
    )
    assert (
        mean(
            row.match_probability < 0.5
            for row in pairs
            if row.vendor_id_a != row.vendor_id_b
        )
        >= 0.8
    )


def test_fuzzy_name_matching_is_evaluated_once(spark, large_plans, monkeypatch):
    call_count = spark.sparkContext.accumulator(0)
    counting_udf = F.udf(
        lambda: call_count.add(1) is None, "boolean"
    ).asNondeterministic()
    monkeypatch.setattr(
        vendor_matching,
        "close_pairs",
        lambda stems_df: close_pairs(stems_df).filter(counting_udf()),
    )
    vendors = SyntheticVendors()
    for erp, name in ((ORACLE, "Example Freight"), (SAP, "Exampel Freight")):
        vendors.bill(erp, "firm", name, *vendors.habits())
    assert match_vendors(history_of(spark, vendors.rows)).count() == 1
    assert call_count.value == 1


def test_agreement_levels_shuffle_few_bytes_per_vendor_pair(spark, large_plans):
    vendors = SyntheticVendors()
    vendor_ids = [str(i) for i in range(100)]
    for vendor_id in vendor_ids:
        vendors.bill(SAP, vendor_id, vendors.word(), *vendors.habits())
    vendor_struct = "struct<source_system: string, vendor_id: string>"
    rows = [((SAP.name, a), (SAP.name, b), 0) for a, b in combinations(vendor_ids, 2)]
    pairs_df = create_small_df(
        spark, rows, f"a {vendor_struct}, b {vendor_struct}, name_log_odds int"
    )
    levels_df = vendor_matching._compute_agreement_levels(
        pairs_df,
        vendor_matching._build_vendor_profiles(history_of(spark, vendors.rows)),
    )
    assert sum(row.wording_agreement is not None for row in levels_df.collect()) == len(
        rows
    )
    assert 0 < get_shuffle_bytes(levels_df) < 500 * len(rows)


def test_vendor_pairs_are_unique_and_cross_systems(spark, data_dir):
    pairs = vendor_match_model(spark, data_dir).collect()
    assert len({row[:4] for row in pairs}) == len(pairs)
    assert all(
        row.source_system_a < row.source_system_b and 0 <= row.match_probability <= 1
        for row in pairs
    )


def test_review_agreement_uses_latest_decision_per_pair(spark):
    reviews = [
        ("sure", False),
        ("sure", True),
        ("sure", None),
        ("doubtful", False),
        ("missed", True),
    ]
    rows = [
        (n, "SAP", name, "BAAN", name, label, datetime(2025, 7, 1))
        for n, (name, label) in enumerate(reviews)
    ]
    matches_df = create_small_df(
        spark,
        [
            ("BAAN", name, "SAP", name, prob)
            for name, prob in (("sure", 1.0), ("doubtful", 0.55), ("unseen", 0.3))
        ],
        "source_system_a string, vendor_id_a string, source_system_b string, vendor_id_b string, chance double",
    ).withColumnRenamed("chance", "match_probability")
    agreement_df = compute_review_agreement(
        matches_df,
        create_small_df(spark, rows, to_ddl(DECLARED_SCHEMAS["vendor_pair_reviews"])),
    )
    assert agreement_df.collect() == [
        (0.9, 1, 1, 1.0, 0.5),
        (0.5, 1, 0, 0.5, 0.5),
        (None, 1, 1, 2 / 3, 1.0),
    ]


def test_vendor_model_has_high_precision_and_recall_on_manual_reviews(
    spark, sample_dir
):
    metrics = (
        vendor_match_review_agreement(spark, sample_dir)
        .filter("probability_from >= 0.5")
        .collect()[-1]
    )
    assert metrics.precision >= 0.9 and metrics.recall >= 0.9
