"""Report registry for ``payloom report``. Reports read the stored Silver and Gold tables instead of rebuilding them."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from payloom.cli.context import Context
from payloom.gold import gaps, review, spend, timing
from payloom.ingest import audit, sap
from payloom.models import anomalies, vendor_matching, vendor_reviews
from payloom.quality import baan, completeness, formats, loads, profiles, values
from payloom.silver import lineage, publish, terms, timeline
from payloom.silver.rules import TRACEABLE
from payloom.vendors import identity, suspects


def _landing(context: Context) -> list[DataFrame]:
    return context.inputs.tables("baan_extract_lines", "hourly_batch_records")


def _build_distinct_growth_report(context: Context) -> DataFrame:
    sketches = context.table("monthly_sketches")
    profiles.update_monthly_sketches(context.history(), sketches)
    return profiles.estimate_distinct_growth(sketches.read())


def _build_review_agreement_report(context: Context) -> DataFrame:
    matches = vendor_matching.match_vendors(context.silver())
    return vendor_reviews.compute_review_agreement(
        matches, context.inputs.table("vendor_pair_reviews")
    )


REPORTS: dict[str, Callable[[Context], DataFrame]] = {
    # Landing
    "landing_delivery_audit": lambda c: audit.audit_deliveries(*_landing(c)),
    "landing_rejections": lambda c: audit.get_rejected_records(*_landing(c)),
    "payload_schema_drift": lambda c: audit.summarize_schema_drift(
        c.inputs.table("hourly_batch_records")
    ),
    "sap_approval_times": lambda c: sap.compute_approval_times(
        c.inputs.table("sap_change_feed")
    ),
    # Bronze
    "approx_distinct_counts": _build_distinct_growth_report,
    "approx_load_lag": lambda c: loads.estimate_load_lag(c.history()),
    "baan_duplicate_numbers": lambda c: baan.find_duplicate_invoice_numbers(
        c.history()
    ),
    "baan_superseded_rows": lambda c: lineage.find_superseded_rows(c.history()),
    "bronze_column_profile": lambda c: profiles.profile_columns(c.history()),
    "bronze_history": Context.history,
    "delivery_gaps": lambda c: loads.find_outages(c.history()),
    "dq_unmapped_statuses": lambda c: values.find_unmapped_statuses(c.history()),
    "late_arriving_invoices": lambda c: timing.summarize_late_arrivals(
        c.history(), c.rates()
    ),
    "silver_as_of": lambda c: publish.get_silver_before(c.history(), c.moment),
    "silver_definition_diff": lambda c: lineage.compare_definitions(c.history()),
    "silver_version_history": lambda c: timeline.build_version_history(c.history()),
    "source_freshness": lambda c: loads.check_freshness(c.history(), c.moment),
    "workday_tenant_currencies": lambda c: values.check_tenant_currencies(c.history()),
    # Silver
    "baan_cost_center_formats": lambda c: baan.check_cost_center_formats(c.silver()),
    "baan_credit_memo_matches": lambda c: baan.match_credit_memos(c.silver()),
    "bronze_silver_reconciliation": lambda c: lineage.reconcile(
        c.history(), c.silver()
    ),
    "dq_amount_signs": lambda c: values.check_amount_signs(c.silver()),
    "dq_code_formats": lambda c: formats.check_code_formats(c.silver()),
    "dq_currency_codes": lambda c: values.check_currency_codes(c.silver()),
    "dq_duplicate_keys": lambda c: completeness.find_duplicate_keys(c.silver()),
    "dq_optional_fill_rates": lambda c: completeness.check_optional_fill_rates(
        c.silver()
    ),
    "dq_payment_terms": lambda c: values.payment_terms(c.silver()),
    "dq_rows_by_source": lambda c: completeness.count_rows_by_source(c.silver()),
    "duplicate_invoice_suspects": lambda c: suspects.find_duplicate_invoices(
        c.silver()
    ),
    "silver_standard_terms": lambda c: terms.normalize_terms(c.silver()),
    "vendor_amount_outliers": lambda c: suspects.find_amount_outliers(c.silver()),
    "vendor_directory": lambda c: identity.build_vendor_directory(c.silver()),
    "vendor_identity_clusters": lambda c: identity.firms(c.silver()),
    "vendor_match_model": lambda c: vendor_matching.match_vendors(c.silver()),
    "vendor_match_review_agreement": _build_review_agreement_report,
    "vendor_name_encoding_check": lambda c: formats.check_name_encodings(c.silver()),
    "vendor_name_near_matches": lambda c: identity.find_similar_names(c.silver()),
    # Traceable Silver
    "dq_required_nulls": lambda c: completeness.count_required_nulls(
        c.silver(TRACEABLE)
    ),
    "dq_status_distribution": lambda c: values.get_status_distribution(
        c.silver(TRACEABLE)
    ),
    "dq_text_lengths": lambda c: formats.check_text_lengths(c.silver(TRACEABLE)),
    # Gold
    "account_hierarchy_rollup": lambda c: spend.hierarchy_rollup(
        c.gold(), c.inputs.table("chart_of_accounts")
    ),
    "approx_amount_quantiles": lambda c: review.estimate_amount_quantiles(c.gold()),
    "audit_sample": lambda c: review.draw_audit_sample(c.gold(), seed=c.args.seed),
    "gold_currency_rollup": lambda c: spend.currency_rollup(c.gold()),
    "gold_due_date_aging": lambda c: timing.compute_due_date_aging(
        c.gold(), c.moment.date()
    ),
    "gold_mapping_gaps": lambda c: gaps.find_mapping_gaps(
        c.gold(), c.inputs.table("cost_center_map")
    ),
    "gold_spend_by_account": lambda c: spend.spend_by_account(c.gold()),
    "gold_spend_by_cost_center": lambda c: spend.spend_by_cost_center(c.gold()),
    "gold_terms_compliance": lambda c: timing.compute_terms_compliance(c.gold()),
    "gold_top_vendors": lambda c: spend.top_vendors(c.gold()),
    "high_value_alerts": lambda c: review.compute_monthly_alerts(c.gold()),
    "high_value_review_queue": lambda c: review.build_review_queue(c.gold()),
    "invoice_anomaly_scores": lambda c: anomalies.compute_anomaly_scores(c.gold()),
}
