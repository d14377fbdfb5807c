"""Raw data profiling: Bronze column statistics and growth in distinct values."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from payloom.functions.dates import truncate_to_month
from payloom.per_source import value_by_source
from payloom.schema import COMMON_COLUMNS, COMMON_FIELDS
from payloom.sources.inputs import read_history
from payloom.storage.table import Table

# Sketches retain 2**14 hashes: counts are exact below that cardinality, with a standard error of 0.8% above it.
_SKETCH_BITS = 14
_SKETCH_COLUMNS = {"invoice_numbers": "invoice_number", "vendor_ids": "vendor_id"}


def profile_columns(history: DataFrame) -> DataFrame:
    """Compute row, null, blank, distinct and most-frequent-value counts per source system and common column.

    All metrics are exact and come from a single scan that computes each column's value counts.
    """
    cast_exprs = ", ".join(f"CAST({field.name} AS STRING)" for field in COMMON_FIELDS)
    value_count = F.col("count")
    return (
        history.selectExpr(
            "source_system", f"posexplode(array({cast_exprs})) AS (position, value)"
        )
        .groupBy("source_system", "position", "value")
        .count()
        .groupBy(
            "source_system",
            F.lit(list(COMMON_COLUMNS))[F.col("position")].alias("column_name"),
        )
        .agg(
            F.sum(value_count).alias("row_count"),
            F.sum(F.when(F.isnull("value"), value_count).otherwise(0)).alias(
                "null_count"
            ),
            F.sum(F.when(F.trim("value") == "", value_count).otherwise(0)).alias(
                "blank_count"
            ),
            F.count("value").alias("distinct_count"),
            F.max(F.when(F.isnotnull("value"), value_count).otherwise(0)).alias(
                "top_count"
            ),
        )
    )


def update_monthly_sketches(history: DataFrame, table: Table) -> None:
    """Upsert the row count and the invoice number and vendor id sketches per source system and load month.

    Each system is read from its latest stored month onward, since that month may have been incomplete.
    Theta sketch estimates depend only on the set of values, so row order and duplicates don't affect them.
    """
    if table.exists():
        latest_months = dict(
            table.read().groupBy("source_system").agg(F.max("load_month")).collect()
        )
        watermark = value_by_source(lambda erp: latest_months.get(erp.name)).cast(
            "timestamp_ntz"
        )
        history = history.filter(watermark.isNull() | (F.col("loaded_at") >= watermark))
    # Hash the values first, because the sketch ignores empty strings.
    sketches = (
        F.theta_sketch_agg(
            F.when(F.isnotnull(column), F.xxhash64(column)), _SKETCH_BITS
        ).alias(name)
        for name, column in _SKETCH_COLUMNS.items()
    )
    by_month = history.groupBy(
        "source_system", truncate_to_month("loaded_at").alias("load_month")
    )
    table.upsert(
        by_month.agg(F.count("*").alias("row_count"), *sketches),
        ["source_system", "load_month"],
    )


def estimate_distinct_growth(sketches: DataFrame) -> DataFrame:
    """Estimate monthly and cumulative distinct counts of invoice numbers and vendor ids from the stored sketches."""
    cumulative_window = Window.partitionBy("source_system").orderBy("load_month")
    return sketches.select(
        "source_system",
        "load_month",
        "row_count",
        *(F.theta_sketch_estimate(name).alias(name) for name in _SKETCH_COLUMNS),
        *(
            F.theta_sketch_estimate(
                F.theta_union_agg(name, _SKETCH_BITS).over(cumulative_window)
            ).alias(f"{name}_to_date")
            for name in _SKETCH_COLUMNS
        ),
    )


def bronze_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every source system's raw columns, for validating a mapping specification against the data."""
    return profile_columns(read_history(spark, data_dir))


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the growth in distinct invoices and vendors per source system."""
    table = Table.scratch(spark)
    update_monthly_sketches(read_history(spark, data_dir), table)
    return estimate_distinct_growth(table.read())
