"""CLI commands. Function names and docstrings become command names and help text; returning False means checks failed."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payloom.cli.context import Context
from payloom.cli.reports import REPORTS
from payloom.erp import BAAN, ORACLE, SAP, WORKDAY, get_erps_by_name
from payloom.gold.enrich import Lookups
from payloom.gold.publish import GOLD_TABLE, publish_gold
from payloom.gold.restatement import RESTATEMENT_LOG_TABLE, restate_gold
from payloom.ingest import baan, hourly, sap
from payloom.models import accounts
from payloom.models.forecast import Horizon, forecast_high_values
from payloom.plans.downstream import refresh_gold
from payloom.plans.landing_to_gold import LandingRun
from payloom.plans.withdrawal import withdraw_loads
from payloom.quality.suites import REFRESH_SUITE, SUITES, all_passed, run_suite
from payloom.silver.incremental import refresh_silver
from payloom.silver.lineage import publish_lookback
from payloom.silver.mappings import publish_mapped_silver
from payloom.silver.onboarding import upgrade_silver
from payloom.silver.publish import publish_silver
from payloom.silver.rules import DEFINITIONS, STANDARD, TRACEABLE
from payloom.silver.timeline import publish_snapshots
from payloom.silver.typed import load_typed
from payloom.silver.withdrawn import read_withdrawals
from payloom.sources.mapping_sheet import read_mapping_sheet
from payloom.storage.catalog import CatalogTable
from payloom.streaming import layers, monitors, vendor_spend
from payloom.streaming.silver import (
    APPEND_ONLY_ERPS,
    append_to_silver,
    apply_sap_changes,
    upsert_latest_baan,
)


def run(context: Context) -> None:
    """Ingest all new deliveries, rebuild and validate Silver, publish Gold and summarize the run."""
    args = context.args
    enabled_erps = get_erps_by_name(context.args.sources)
    _show_truncated(
        LandingRun(
            context.inputs.given,
            context.warehouse,
            args.run_id,
            args.signed_off_at,
            enabled_erps,
        ).run()
    )
    _show_truncated(
        REFRESH_SUITE.verdicts(context.warehouse).read().orderBy("check_no")
    )


def silver(context: Context) -> None:
    """Create or replace the Silver table from the Bronze tables of the enabled source systems."""
    definition = DEFINITIONS[context.args.definition]
    table_name = context.args.catalog_table
    target = (
        CatalogTable(context.spark, table_name)
        if table_name
        else context.table(definition.table)
    )
    print(
        f"Silver has {publish_silver(context.inputs, target, definition, context.args.sources).count()} rows"
    )


def silver_refresh(context: Context) -> None:
    """Merge the newly loaded Bronze rows into the Silver table."""
    args = context.args
    definition = DEFINITIONS[context.args.definition]
    arrivals = context.inputs.arrivals(get_erps_by_name(args.sources))
    table = context.table(definition.table)
    withdrawals = read_withdrawals(context.warehouse)
    refresh_silver(
        arrivals,
        table,
        args.loaded_before,
        definition,
        withdrawn=withdrawals,
        full=args.full,
    )


def silver_mapped(context: Context) -> None:
    """Create or replace the Silver table from the mapping specification and show any mapping errors."""
    sheet_path = context.args.sheet
    findings_table = context.table("mapping_findings")
    mappings = (
        read_mapping_sheet(context.spark, sheet_path)
        if sheet_path
        else context.inputs.table("field_mappings")
    )
    publish_mapped_silver(
        context.inputs, mappings, context.table(STANDARD.table), findings_table
    )
    _show_truncated(findings_table.read())


def silver_typed(context: Context) -> None:
    """Load the stored Silver table into a catalog table with enforced constraints, quarantining invalid rows."""
    name = context.args.typed_table
    load_typed(
        context.silver(),
        CatalogTable(context.spark, name),
        CatalogTable(context.spark, f"{name}_quarantine"),
    )


def silver_upgrade(context: Context) -> None:
    """Upgrade a stored two-source traceable Silver table to all four source systems."""
    _show_truncated(upgrade_silver(context.table(TRACEABLE.table), context.history()))


def snapshots(context: Context) -> None:
    """Write month-end snapshots of Silver for all months, or only the given months."""
    publish_snapshots(
        context.history(),
        context.table("silver_month_end_snapshots"),
        context.args.months,
    )


def lookback(context: Context) -> None:
    """Write Silver enriched with the source-specific Bronze columns that it omits."""
    publish_lookback(
        context.silver(), context.history(), context.table("bronze_lookback")
    )


def check(context: Context) -> bool:
    """Run a data quality suite on the stored Silver table and show the results. Exit with 1 if any check fails."""
    suite = SUITES[context.args.suite]
    table_name = context.args.catalog_table
    silver_df = (
        context.spark.table(table_name)
        if table_name
        else context.silver(suite.definition)
    )
    results_df = run_suite(suite, silver_df, context.warehouse)
    _print_all_rows(suite.evidence(context.warehouse).read().orderBy("line_no"))
    _show_truncated(results_df.orderBy("check_no"))
    passed = all_passed(results_df)
    print(f"{suite.name} suite: {'PASSED' if passed else 'FAILED'}")
    return passed


def gold(context: Context) -> None:
    """Create or replace the Gold table from the stored Silver table."""
    print(
        publish_gold(
            context.silver(), Lookups.read(context.inputs), context.table(GOLD_TABLE)
        )
    )


def gold_refresh(context: Context) -> None:
    """Update Silver and then Gold from the newly loaded Bronze rows and any changed lookups, and log the changes."""
    args = context.args
    lookups = Lookups.read(context.inputs)
    arrivals = context.inputs.arrivals(get_erps_by_name(args.sources))
    log_df = refresh_gold(
        arrivals, lookups, context.warehouse, args.loaded_before, full=args.full
    )
    _show_truncated(
        log_df.orderBy(["refresh_no", "source_system"], ascending=[False, True])
    )


def gold_restate(context: Context) -> None:
    """Re-enrich the stored Gold rows if a lookup table has changed, and log their old and new values."""
    restate_gold(Lookups.read(context.inputs), context.warehouse)
    if (log_table := context.table(RESTATEMENT_LOG_TABLE)).exists():
        _show_truncated(
            log_table.read()
            .groupBy("refresh_no")
            .count()
            .orderBy("refresh_no", ascending=False)
        )


def withdraw(context: Context) -> None:
    """Roll back loads from Silver and Gold, restore the rows they superseded, and exclude the loads from future runs."""
    inputs = context.inputs
    streamed_sources = layers.streamed_sources(context.table(STANDARD.table))
    if streamed_sources:
        arrivals = layers.read_history_and_changes(
            inputs.given, get_erps_by_name(streamed_sources)
        )
    else:
        arrivals = inputs.arrivals(get_erps_by_name(context.args.sources))
    log_df = withdraw_loads(
        context.args.loads, arrivals, Lookups.read(inputs), context.warehouse
    )
    group_columns = ["withdrawal_no", "source_system", "action"]
    _show_truncated(
        log_df.groupBy(*group_columns)
        .count()
        .orderBy(group_columns, ascending=[False, True, True])
    )


def ingest_baan(context: Context) -> None:
    """Append new CSV files from a landing directory to Baan's Bronze table."""
    baan.ingest_files(
        context.args.landing,
        *context.inputs.ingest_targets(BAAN),
        context.args.interval,
    )


def ingest_oracle(context: Context) -> None:
    """Append new hourly batches to Oracle's Bronze table."""
    records = context.streams.table("hourly_batch_records")
    hourly.ingest_oracle(
        records, *context.inputs.ingest_targets(ORACLE), context.args.interval
    )


def ingest_workday(context: Context) -> None:
    """Append new hourly batches to Workday's Bronze table, once data sharing is signed off."""
    args = context.args
    if hourly.is_signed_off(args.signed_off_at):
        records = context.streams.table("hourly_batch_records")
        hourly.ingest_workday(
            records,
            *context.inputs.ingest_targets(WORKDAY),
            args.signed_off_at,
            args.interval,
        )


def ingest_sap(context: Context) -> None:
    """Ingest new SAP change feed files. Their changes supersede the corresponding Bronze rows."""
    sap.ingest_changes(
        context.streams.table("sap_change_feed"),
        context.table(SAP.table),
        context.args.interval,
    )


def stream(context: Context) -> None:
    """Stream all Bronze tables and the SAP change feed into Silver, keeping Gold and quality checks up to date."""
    args = context.args
    lookups = Lookups.read(context.inputs)
    layers.stream_sources_to_gold(
        context.streams,
        lookups,
        context.warehouse,
        get_erps_by_name(args.sources),
        args.interval,
    )


def stream_silver(context: Context) -> None:
    """Append incoming SAP, Oracle and Workday rows to a Silver table."""
    append_to_silver(
        context.streams.history(APPEND_ONLY_ERPS),
        context.table("silver_appended"),
        context.args.interval,
    )


def stream_baan(context: Context) -> None:
    """Upsert the latest version of each Baan invoice as new loads arrive."""
    upsert_latest_baan(
        context.streams.history([BAAN]),
        context.table("baan_latest"),
        context.args.interval,
    )


def stream_sap(context: Context) -> None:
    """Apply the SAP change feed to maintain the current state of each changed invoice."""
    apply_sap_changes(
        context.streams.table("sap_change_feed"),
        context.table("sap_changed"),
        context.args.interval,
    )


def stream_quality(context: Context) -> None:
    """Count data quality violations per source system and day as Bronze rows arrive."""
    monitors.monitor_quality(
        context.streams.history(),
        context.table("quality_metrics"),
        context.args.interval,
    )


def stream_alerts(context: Context) -> None:
    """Raise one alert per high-value invoice as Bronze rows arrive."""
    alerts_table = context.table("invoice_alerts")
    monitors.raise_alerts(
        context.streams.history(), context.rates(), alerts_table, context.args.interval
    )


def stream_spend(context: Context) -> None:
    """Update spend per vendor as Bronze rows arrive."""
    tables = context.table("vendor_spend"), context.table("vendor_spend_baan_rows")
    vendor_spend.track_vendor_spend(
        context.streams.history(), context.rates(), *tables, context.args.interval
    )


def suggest_accounts(context: Context) -> None:
    """Train the account model on the stored Silver table and suggest accounts for newer and unmapped invoices."""
    account_map = context.inputs.table("gl_account_map")
    accounts.suggest_accounts(
        context.silver(), account_map, context.warehouse, context.args.train_before
    )


def forecast(context: Context) -> None:
    """Forecast daily high-value invoice counts from the stored Gold table and show days with unusually high counts."""
    args = context.args
    last_train_day = args.train_before - timedelta(days=1)
    horizon = Horizon(
        args.train_from, last_train_day, last_train_day + timedelta(days=args.days)
    )
    _show_truncated(
        forecast_high_values(context.gold(), context.warehouse, horizon).filter("alert")
    )


def report(context: Context) -> None:
    """Create or replace a report table and show its first rows, sorted by all columns."""
    table = context.table(context.args.name)
    table.replace(REPORTS[context.args.name](context))
    df = table.read()
    _show_truncated(df.orderBy(*map(F.asc_nulls_last, df.columns)))


def show(context: Context) -> None:
    """Show the schema and first rows of a stored table."""
    df = context.table(context.args.table).read()
    df.printSchema()
    _show_truncated(df)


def compact(context: Context) -> None:
    """Compact a stored table into fewer files, dropping superseded rows."""
    context.table(context.args.table).compact()


def unused(context: Context) -> None:
    """List the data directories that a stored table no longer references. Nothing is deleted."""
    print(*context.table(context.args.table).unused_folders(), sep="\n")


def _show_truncated(df: DataFrame) -> None:
    df.show(truncate=40)


def _print_all_rows(df: DataFrame) -> None:
    print(*df.columns, sep="\t")
    for row in df.toLocalIterator():
        print(*map(repr, row), sep="\t")
