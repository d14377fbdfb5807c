"""Build a field-level audit trail of SAP invoices from the full row images in the CDC feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payloom.erp import SAP
from payloom.ingest.sap import IS_DELETE
from payloom.operators.frames import first_per_key, union_all
from payloom.operators.joins import join_per_key
from payloom.operators.windows import with_preceding_aggregate
from payloom.schema import APPROVED, COMMON_COLUMNS
from payloom.sources.inputs import Inputs
from payloom.sources.schemas import DECLARED_SCHEMAS
from payloom.storage.scratch import materialize_if_large
from payloom.storage.table import publish_scratch_table

# Maps feed column names to Bronze column names for every invoice field except the id.
_AUDITED_FIELDS = dict(
    zip(
        (*COMMON_COLUMNS[1:], *SAP.own_columns),
        (*SAP.common_columns[1:], *SAP.own_columns),
        strict=True,
    )
)

# To limit skew, frequently changed invoices are processed in blocks of this many log positions.
_POSITIONS_PER_BLOCK = 100_000


def build_audit_trail(bronze: DataFrame, change_feed: DataFrame) -> DataFrame:
    """Return one row per modified field per change event, with the old and new values as strings.

    Each change is compared with the invoice's previous change by ``change_seq``; the first is compared with its latest
    Bronze row. Comparisons involving a delete are skipped. ``after_approval`` flags edits to an invoice that was
    already approved.
    """
    changes = first_per_key(
        change_feed, ["change_seq"], [F.asc("arrived_at")]
    ).selectExpr(
        "invoice_id",
        "change_seq",
        "changed_at",
        f"IF({IS_DELETE}, NULL, struct({', '.join(_AUDITED_FIELDS)})) AS new",
    )
    versions = materialize_if_large(
        union_all([changes, _get_baseline_rows(bronze, change_feed)], fill_missing=True)
    )
    version_pairs = with_preceding_aggregate(
        versions,
        "previous",
        F.max,
        F.struct("change_seq", "new"),
        keys=["invoice_id"],
        order=[F.asc_nulls_first("change_seq")],
        block=F.expr(
            f"coalesce(change_seq DIV {_POSITIONS_PER_BLOCK}, {-(2**63) + 1})"
        ),
    ).withColumn("old", F.col("previous.new"))

    stack_args = ", ".join(
        f"'{name}', {_field_to_string_sql('old', name)}, {_field_to_string_sql('new', name)}"
        for name in _AUDITED_FIELDS
    )
    unpivoted = version_pairs.filter("old IS NOT NULL AND new IS NOT NULL").selectExpr(
        "change_seq",
        "invoice_id",
        "changed_at",
        f"stack({len(_AUDITED_FIELDS)}, {stack_args}) AS (field_name, old_value, new_value)",
        f"old.approval_status <=> '{APPROVED}' AS after_approval",
    )
    return unpivoted.filter("old_value IS DISTINCT FROM new_value")


def _get_baseline_rows(bronze: DataFrame, change_feed: DataFrame) -> DataFrame:
    """Return the most recently loaded Bronze row for each changed invoice, breaking ties by greatest field values."""
    struct_fields = ", ".join(
        f"{bronze_col} AS {feed_col}"
        for feed_col, bronze_col in _AUDITED_FIELDS.items()
    )
    bronze_rows = bronze.selectExpr(
        f"{SAP.common_columns[0]} AS invoice_id",
        "loaded_at",
        f"struct({struct_fields}) AS new",
    )
    changed_invoices = join_per_key(
        bronze_rows,
        change_feed.select("invoice_id").distinct(),
        ["invoice_id"],
        "left_semi",
    )
    return first_per_key(
        changed_invoices, ["invoice_id"], [F.desc("loaded_at"), F.desc("new")]
    ).drop("loaded_at")


def _field_to_string_sql(struct_name: str, field_name: str) -> str:
    cast_sql = f"string({struct_name}.{field_name})"
    if DECLARED_SCHEMAS["sap_change_feed"][field_name] != "timestamp_ntz":
        return cast_sql
    # Pad to six fractional digits. Avoid ``date_format``, which converts through the session time zone.
    return f"concat(split_part({cast_sql}, '.', 1), '.', rpad(split_part({cast_sql}, '.', 2), 6, '0'))"


def sap_change_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the audit trail of the SAP change feed to a scratch table and return it."""
    return publish_scratch_table(
        build_audit_trail(*Inputs(spark, data_dir).tables(SAP.table, "sap_change_feed"))
    )
