"""Load Silver into a typed table, enforcing maximum lengths and required fields."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payloom.errors import VerificationError
from payloom.schema import COMMON_FIELDS, SILVER_COLUMNS
from payloom.session import run_concurrently
from payloom.silver.rules import read_silver
from payloom.storage.catalog import CatalogTable, scratch_schema
from payloom.storage.scratch import create_scratch_folder

TYPED_COLUMNS = (
    *(
        f"{f.name} VARCHAR({f.max_length})" if f.max_length else f"{f.name} {f.type}"
        for f in COMMON_FIELDS
    ),
    "source_system STRING",
)


def with_validation_errors(silver: DataFrame) -> DataFrame:
    """Add ``faults``, such as ``null:vendor_id,long:po_number``, in column order; null for a sound row."""
    checks = []
    for field in COMMON_FIELDS:
        if field.required:
            checks.append(f"IF({field.name} IS NULL, 'null:{field.name}', NULL)")
        if field.max_length:
            checks.append(
                f"IF(length({field.name}) > {field.max_length}, 'long:{field.name}', NULL)"
            )
    return silver.withColumn(
        "faults", F.expr(f"nullif(concat_ws(',', {', '.join(checks)}), '')")
    )


def load_typed(
    silver: DataFrame, table: CatalogTable, quarantine: CatalogTable
) -> None:
    """Overwrite ``table`` with valid Silver rows and ``quarantine`` with invalid ones. Values are never truncated.

    Neither table is published until both are staged and their combined row count matches Silver.
    """
    spark = silver.sparkSession
    checked_df = with_validation_errors(silver.selectExpr(*SILVER_COLUMNS))
    valid_df = checked_df.filter("faults IS NULL").drop("faults")
    staged_table, staged_quarantine, expected_count = run_concurrently(
        spark,
        lambda: table.stage(valid_df, declared=", ".join(TYPED_COLUMNS)),
        lambda: quarantine.stage(checked_df.filter("faults IS NOT NULL")),
        silver.count,
    )
    written_count = (
        spark.table(staged_table)
        .unionByName(spark.table(staged_quarantine).drop("faults"))
        .count()
    )
    if written_count != expected_count:
        raise VerificationError(
            f"table and quarantine hold {written_count} rows, but Silver has {expected_count}"
        )
    quarantine.publish(staged_quarantine, checked_df.columns)
    table.publish(staged_table, SILVER_COLUMNS)


def silver_typed_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a typed load and return every Silver row, flagged as accepted or quarantined."""
    output_dir = create_scratch_folder(spark)
    with scratch_schema(spark) as schema:
        table = CatalogTable(spark, f"{schema}.silver_typed", output_dir)
        quarantine = CatalogTable(spark, f"{schema}.silver_quarantine", output_dir)
        load_typed(read_silver(spark, data_dir), table, quarantine)
        combined_df = table.read().unionByName(
            quarantine.read(), allowMissingColumns=True
        )
        return combined_df.selectExpr(
            *SILVER_COLUMNS, "faults IS NULL AS accepted", "faults"
        )
