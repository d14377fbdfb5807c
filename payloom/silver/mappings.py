"""Metadata-driven Silver build: columns are mapped by rows in the mapping specification rather than by code."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from payloom.erp import BAAN, ERPS, Erp
from payloom.functions.text import sql_string
from payloom.operators.frames import first_per_key, create_small_df, union_all
from payloom.per_source import is_from_source
from payloom.schema import COMMON_COLUMNS, COMMON_TYPES, UNKNOWN
from payloom.session import run_concurrently, map_concurrently
from payloom.silver.rules import get_baan_precedence
from payloom.sources.inputs import Inputs
from payloom.sources.schemas import to_ddl
from payloom.storage.table import Table

_FINDING_SCHEMA = (
    "source_system string, source_column string, target_column string, finding string"
)


def map_silver(inputs: Inputs, mappings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Build Silver for the source systems in ``mappings`` and return it with the mapping validation findings.

    A mapping is valid if its source and target columns exist and have the same type. If a Silver column has
    several valid mappings, the source column that sorts first is used; if it has none, the column is null.
    The findings list invalid mappings and unmapped Silver columns.
    """
    spark = inputs.spark
    source_names = {
        name
        for (name,) in mappings.filter(is_from_source(*ERPS))
        .select("source_system")
        .distinct()
        .collect()
    }
    erps = [erp for erp in ERPS if erp.name in source_names]
    bronze_by_erp = dict(
        zip(
            erps, map_concurrently(spark, inputs.as_stored, [erp.table for erp in erps])
        )
    )

    validated = _validate_mappings(mappings, bronze_by_erp)
    valid_mappings = validated.filter("finding IS NULL AND target_column IS NOT NULL")
    deduplicated = first_per_key(
        valid_mappings, ["source_system", "target_column"], [F.asc("source_column")]
    )
    mapping_lookup = {
        (row.source_system, row.target_column): row for row in deduplicated.collect()
    }

    empty_df = create_small_df(
        spark, [], to_ddl(COMMON_TYPES | {"source_system": "string"})
    )
    silver = union_all(
        [
            empty_df,
            *(_project(erp, df, mapping_lookup) for erp, df in bronze_by_erp.items()),
        ]
    )
    unmapped = [
        (erp.name, None, column, "UNMAPPED_TARGET")
        for erp in erps
        for column in COMMON_COLUMNS
        if (erp.name, column) not in mapping_lookup
    ]
    findings = create_small_df(spark, unmapped, _FINDING_SCHEMA)
    return silver, findings.unionByName(
        validated.filter("finding IS NOT NULL").select(*findings.columns)
    )


def publish_mapped_silver(
    inputs: Inputs, mappings: DataFrame, target: Table, findings_table: Table
) -> DataFrame:
    """Write the Silver table built from the mapping specification, along with the validation findings."""
    silver, findings = map_silver(inputs, mappings)
    run_concurrently(
        inputs.spark,
        lambda: target.replace(silver, partition_by="source_system"),
        lambda: findings_table.replace(findings),
    )
    return target.read()


def _validate_mappings(
    mappings: DataFrame, bronze_by_erp: Mapping[Erp, DataFrame]
) -> DataFrame:
    """Add a ``finding`` to each invalid mapping. A mapping with no target intentionally drops its source column."""
    spark = mappings.sparkSession
    bronze_columns = [
        (erp.name, name, dtype)
        for erp, df in bronze_by_erp.items()
        for name, dtype in df.dtypes
    ]
    sources = create_small_df(
        spark,
        bronze_columns,
        "source_system string, source_column string, source_type string",
    )
    targets = create_small_df(
        spark, COMMON_TYPES.items(), "target_column string, silver_type string"
    )
    finding = (
        F.when(~is_from_source(*ERPS), "UNKNOWN_SYSTEM")
        .when(F.expr("source_type IS NULL"), "UNKNOWN_SOURCE_COLUMN")
        .when(
            F.expr("target_column IS NOT NULL AND silver_type IS NULL"),
            "UNKNOWN_TARGET_COLUMN",
        )
        .when(F.expr("source_type != silver_type"), "TYPES_DIFFER")
    )
    return (
        mappings.join(sources, ["source_system", "source_column"], "left")
        .join(targets, "target_column", "left")
        .withColumn("finding", finding)
    )


def _project(
    erp: Erp, bronze: DataFrame, mapping_lookup: Mapping[tuple[str, str], Row]
) -> DataFrame:
    """Project one source to Silver. Baan deduplication is a fixed Silver rule, so it uses Bronze columns, not mappings."""
    if erp is BAAN:
        bronze_names = dict(zip(COMMON_COLUMNS, erp.common_columns))
        order_by = [
            F.desc_nulls_last(bronze_names.get(column, column))
            for column in get_baan_precedence(bronze)
        ]
        bronze = first_per_key(bronze, [bronze_names["invoice_number"]], order_by)
    exprs = (
        f"{_build_mapping_expr(mapping_lookup.get((erp.name, name)), dtype)} AS {name}"
        for name, dtype in COMMON_TYPES.items()
    )
    return bronze.selectExpr(*exprs, f"'{erp.name}' AS source_system")


def _build_mapping_expr(mapping: Row | None, dtype: str) -> str:
    if mapping is None:
        return f"CAST(NULL AS {dtype})"
    column = f"`{mapping.source_column.replace('`', '``')}`"
    if dtype != "string" or mapping.value_map is None:
        return column
    when_clauses = " ".join(
        f"WHEN {sql_string(raw_value)} THEN {'NULL' if silver_value is None else sql_string(silver_value)}"
        for raw_value, silver_value in filter(None, mapping.value_map)
        if raw_value is not None
    )
    return (
        f"CASE {column} {when_clauses} ELSE '{UNKNOWN}' END"
        if when_clauses
        else f"'{UNKNOWN}'"
    )


def silver_from_field_mappings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the Silver table from the mapping specification."""
    inputs = Inputs(spark, data_dir)
    return publish_mapped_silver(
        inputs,
        inputs.table("field_mappings"),
        Table.scratch(spark),
        Table.scratch(spark),
    )
