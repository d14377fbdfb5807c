"""Silver transformation rules: deduplication and approval status mapping.

All other values pass through unchanged. Currencies, ledger codes, cost centres and payment terms keep
their source values because they are standardized in Gold.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payloom.erp import BAAN, ERPS, ORACLE, SAP, WORKDAY, Erp
from payloom.functions.text import sql_string
from payloom.operators.frames import first_per_key
from payloom.operators.key_filters import count_by_key, reduce_duplicate_keys
from payloom.schema import SILVER_COLUMNS, UNKNOWN
from payloom.sources.inputs import read_history

IS_BAAN = f"source_system = '{BAAN.name}'"
IS_NOT_BAAN = f"source_system != '{BAAN.name}'"

# Baan re-sends invoices under new IDs. Silver keeps the first row per invoice number, ordered by these
# columns descending with nulls last. Rows that tie on all three are exact duplicates.
BAAN_PRECEDENCE = ("created_at", "invoice_id", "loaded_at")

# Newly ingested extracts may violate that assumption, so their rows carry extra tie-breaker columns.
BAAN_ORIGIN = ("file_name", "line_no")


@dataclass(frozen=True)
class Definition:
    """Schema and status mapping for one variant of the Silver table.

    Attributes:
        name: identifier used on the command line.
        table: table name in the warehouse.
        columns: output columns, in order.
        unmapped_status: fallback SQL expression for unmapped statuses, per source system.
    """

    name: str
    table: str
    columns: tuple[str, ...]
    unmapped_status: Mapping[Erp, str]

    def status(self) -> Column:
        """Return an expression that maps a raw Bronze status to its Silver value."""
        source_cases = " ".join(
            f"WHEN '{erp.name}' THEN {self._status_of(erp)}" for erp in ERPS
        )
        return F.expr(f"CASE source_system {source_cases} END")

    def project(
        self, history: DataFrame, extra_columns: Sequence[str] = ()
    ) -> DataFrame:
        """Map statuses and select this definition's columns, followed by ``extra_columns``."""
        return history.withColumn("approval_status", self.status()).selectExpr(
            *self.columns, *extra_columns
        )

    def _status_of(self, erp: Erp) -> str:
        status_cases = " ".join(
            f"WHEN {sql_string(raw)} THEN '{status}'"
            for raw, status in erp.statuses.items()
        )
        return (
            f"CASE approval_status {status_cases} ELSE {self.unmapped_status[erp]} END"
        )


# 16 columns, with no source-specific fields and only three status values.
STANDARD = Definition(
    "standard",
    "silver_ap_invoices",
    SILVER_COLUMNS,
    dict.fromkeys(ERPS, sql_string(UNKNOWN)),
)

# 17 columns: includes the company or tenant, and passes through unmapped and null statuses.
TRACEABLE = Definition(
    "traceable",
    "silver_ap_invoices_traceable",
    (*SILVER_COLUMNS, "source_identifier"),
    dict.fromkeys((SAP, ORACLE, BAAN), "approval_status")
    | {WORKDAY: "upper(approval_status)"},
)

DEFINITIONS = {definition.name: definition for definition in (STANDARD, TRACEABLE)}


def get_baan_precedence(df: DataFrame) -> list[str]:
    """Return the sort columns for Baan deduplication, including any tie-breakers present in ``df``."""
    return [
        *BAAN_PRECEDENCE,
        *(column for column in BAAN_ORIGIN if column in df.columns),
    ]


def latest_baan(baan_rows: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Return the latest row per Baan invoice number and any additional key columns in ``within``.

    Null invoice numbers are treated as the same key.
    """
    sort_order = [
        F.desc_nulls_last(column) for column in get_baan_precedence(baan_rows)
    ]
    return first_per_key(baan_rows, ["invoice_number", *within], sort_order)


def deduplicate_baan(history: DataFrame, *, keys_first: bool = False) -> DataFrame:
    """Deduplicate Baan rows by invoice number. Other sources pass through, including their duplicates.

    With ``keys_first``, Baan invoice numbers are counted eagerly so that rows with a unique number skip the
    shuffle. This is worthwhile when all columns are read.
    """
    baan_df = history.filter(IS_BAAN)
    keys = ["invoice_number"]
    latest_df = (
        reduce_duplicate_keys(baan_df, count_by_key(baan_df, keys), keys, latest_baan)
        if keys_first
        else latest_baan(baan_df)
    )
    return history.filter(IS_NOT_BAAN).unionByName(latest_df)


def build_silver(
    history: DataFrame, definition: Definition = STANDARD, *, keys_first: bool = False
) -> DataFrame:
    """Build Silver from the Bronze history. Shuffles only Baan rows (with ``keys_first``, only duplicate keys)."""
    return definition.project(deduplicate_baan(history, keys_first=keys_first))


def read_silver(
    spark: SparkSession,
    data_dir: str,
    erps: Sequence[Erp] = ERPS,
    definition: Definition = STANDARD,
) -> DataFrame:
    """Build Silver from the Bronze tables in ``data_dir`` without materializing it, so reports get column pruning."""
    return build_silver(read_history(spark, data_dir, erps), definition)
