"""Bronze-to-Silver lineage: dropped columns, dropped rows, control totals and a diff of the two Silver definitions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payloom.erp import BAAN, ERPS
from payloom.errors import VerificationError
from payloom.functions.money import total
from payloom.operators.frames import have_same_rows, repeat_rows, union_all
from payloom.operators.joins import join_per_key
from payloom.operators.windows import with_group_stats
from payloom.schema import SILVER_COLUMNS
from payloom.silver.publish import store_silver
from payloom.silver.rules import (
    IS_BAAN,
    STANDARD,
    TRACEABLE,
    get_baan_precedence,
    build_silver,
    deduplicate_baan,
    latest_baan,
)
from payloom.sources.inputs import SOURCE_COLUMN_ROLES, read_history
from payloom.storage.scratch import materialize
from payloom.storage.table import Table, make_row_count_verifier, publish_scratch_table


def with_system_columns(silver: DataFrame, history: DataFrame) -> DataFrame:
    """Add the six system-specific columns that Silver drops, and ``bronze_rows``, the Bronze row count for the id.

    Bronze is first deduplicated to the latest loaded row per source system and id, so duplicate ids never
    cause join fan-out. Null ids never match.
    """
    join_keys = ["source_system", "invoice_id"]
    latest_per_id = (
        history.filter("invoice_id IS NOT NULL")
        .groupBy(*join_keys)
        .agg(
            F.max(F.struct("loaded_at", *SOURCE_COLUMN_ROLES)).alias("latest"),
            F.count("*").alias("bronze_rows"),
        )
    )
    system_column_exprs = (
        f"IF(source_system = '{erp.name}', latest.{role}, NULL) AS {column}"
        for erp in ERPS
        for column, role in zip(erp.own_columns, SOURCE_COLUMN_ROLES)
    )
    joined = join_per_key(silver, latest_per_id, join_keys, "left")
    return joined.selectExpr(
        *SILVER_COLUMNS, *system_column_exprs, "coalesce(bronze_rows, 0) AS bronze_rows"
    )


def publish_lookback(silver: DataFrame, history: DataFrame, table: Table) -> DataFrame:
    """Publish Silver with its system-specific columns, provided that the lookup preserves the row count."""
    table.replace(
        with_system_columns(silver, history), verify=make_row_count_verifier(silver)
    )
    return table.read()


def find_superseded_rows(history: DataFrame) -> DataFrame:
    """Return every Baan Bronze row dropped by deduplication, with the retained row and the likely reason.

    ``COPY`` and ``RESENT`` are harmless. ``NULL_REF``, ``OTHER_VENDOR`` and ``OTHER_SIGN`` mean that a
    different document may have been dropped because of an invoice number collision.
    """
    columns = [
        "invoice_id",
        "invoice_number",
        "vendor_id",
        "invoice_amount",
        "currency_code",
        "created_at",
        "loaded_at",
    ]
    ranking_key = F.struct(*get_baan_precedence(history), "vendor_id", "invoice_amount")
    baan_rows = history.filter(IS_BAAN).select(*columns, ranking_key.alias("contender"))
    with_stats = with_group_stats(
        baan_rows,
        ["invoice_number"],
        {"kept": F.max("contender"), "contenders": F.count("*")},
    )
    reason = (
        F.when(F.expr("contender = kept"), "COPY")
        .when(F.isnull("invoice_number"), "NULL_REF")
        .when(F.expr("vendor_id != kept.vendor_id"), "OTHER_VENDOR")
        .when(
            F.expr("sign(invoice_amount) * sign(kept.invoice_amount) < 0"), "OTHER_SIGN"
        )
        .otherwise("RESENT")
    )
    duplicates = with_stats.filter("contenders > 1").select(
        *columns,
        F.col("kept.invoice_id").alias("kept_invoice_id"),
        F.col("kept.invoice_amount").alias("kept_amount"),
        reason.alias("reason"),
    )
    # The retained row is indistinguishable from its exact duplicates, so count them and subtract one.
    counts = duplicates.groupBy(*duplicates.columns).agg(
        F.expr("count(*) - int(reason = 'COPY')").alias("dropped")
    )
    return repeat_rows(counts, "dropped").select(*duplicates.columns)


def compute_control_totals(history: DataFrame, silver: DataFrame) -> DataFrame:
    """Compute counts and unconverted totals of Bronze, Silver and dropped rows per source system and currency.

    The dropped totals are derived from Bronze alone, so an error in ``silver`` can't cancel itself out.
    """
    is_baan = f"CAST({IS_BAAN} AS INT)"
    weighted = union_all(
        df.selectExpr("source_system", "currency_code", "invoice_amount", *weights)
        for df, *weights in (
            (history, "1 AS bronze", "0 AS silver", f"{is_baan} AS dropped"),
            (
                latest_baan(history.filter(IS_BAAN)),
                "0 AS bronze",
                "0 AS silver",
                "-1 AS dropped",
            ),
            (silver, "0 AS bronze", "1 AS silver", "0 AS dropped"),
        )
    )
    layers = ("bronze", "silver", "dropped")
    return weighted.groupBy("source_system", "currency_code").agg(
        *(F.sum(layer).alias(f"{layer}_rows") for layer in layers),
        *(
            total(F.expr(f"invoice_amount * nullif({layer}, 0)")).alias(
                f"{layer}_amount"
            )
            for layer in layers
        ),
    )


def reconcile(history: DataFrame, silver: DataFrame) -> DataFrame:
    """Return the control totals. Raises ``VerificationError`` unless Bronze exactly equals Silver plus dropped."""
    totals = materialize(compute_control_totals(history, silver))
    unbalanced = totals.filter(
        "bronze_rows != silver_rows + dropped_rows OR bronze_amount != silver_amount + dropped_amount"
    )
    if example := unbalanced.first():
        raise VerificationError(
            f"Bronze and Silver don't balance, for example in {example.asDict()}"
        )
    return totals


def compare_definitions(history: DataFrame) -> DataFrame:
    """Return the invoices whose status differs between the standard and traceable definitions.

    Raises ``VerificationError`` if the definitions differ in any other shared column.
    """
    shared_columns = [
        column for column in SILVER_COLUMNS if column != "approval_status"
    ]
    if not have_same_rows(
        build_silver(history, STANDARD),
        build_silver(history, TRACEABLE),
        shared_columns,
    ):
        raise VerificationError(
            "the Silver definitions differ in more than the approval status"
        )
    statuses = deduplicate_baan(history).select(
        "source_system",
        "invoice_id",
        "invoice_number",
        "source_identifier",
        "invoice_amount",
        "currency_code",
        F.col("approval_status").alias("raw_status"),
        STANDARD.status().alias("standard_status"),
        TRACEABLE.status().alias("traceable_status"),
    )
    return statuses.filter("standard_status IS DISTINCT FROM traceable_status")


def bronze_lookback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored Silver table enriched with the system-specific columns from Bronze."""
    history = read_history(spark, data_dir)
    return publish_lookback(
        store_silver(history, Table.scratch(spark)), history, Table.scratch(spark)
    )


def baan_superseded_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the audit table of Baan rows dropped from Silver by deduplication."""
    return publish_scratch_table(
        find_superseded_rows(read_history(spark, data_dir, [BAAN]))
    )


def bronze_silver_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the stored Silver table's row counts and amounts with Bronze, accounting for Baan re-sends."""
    history = read_history(spark, data_dir)
    return reconcile(history, store_silver(history, Table.scratch(spark)))


def silver_definition_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the invoices that would change if consumers switched from one Silver definition to the other."""
    return compare_definitions(read_history(spark, data_dir))
