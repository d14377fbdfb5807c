"""Full refresh of the Silver table."""

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payloom.erp import ERPS, get_erps_by_name
from payloom.functions.dates import timestamp
from payloom.session import map_concurrently
from payloom.silver.rules import STANDARD, TRACEABLE, Definition, build_silver
from payloom.sources.inputs import CatalogInputs, Inputs, read_history
from payloom.storage.catalog import CatalogTable, register_files, scratch_schema
from payloom.storage.files import is_file
from payloom.storage.scratch import create_scratch_folder
from payloom.storage.table import Table


def store_silver(
    history: DataFrame, target: Table | CatalogTable, definition: Definition = STANDARD
) -> DataFrame:
    """Create or replace the Silver table and return its rows. The previous version stays readable during the write."""
    target.replace(
        build_silver(history, definition, keys_first=True), partition_by="source_system"
    )
    return target.read()


def publish_silver(
    inputs: Inputs,
    target: Table | CatalogTable,
    definition: Definition = STANDARD,
    cleared: Iterable[str] | None = None,
) -> DataFrame:
    """Rebuild Silver from the Bronze tables and return the stored rows.

    ``cleared`` lists the source systems approved for data sharing (default: all). Other sources' Bronze
    tables are never read. Republishing after a source is approved backfills its full history.
    """
    erps = ERPS if cleared is None else get_erps_by_name(cleared)
    return store_silver(inputs.history(erps), target, definition)


def get_silver_before(
    history: DataFrame, cutoff: datetime, definition: Definition = STANDARD
) -> DataFrame:
    """Build Silver from rows loaded strictly before ``cutoff``. Later loads neither add nor replace rows."""
    return build_silver(
        history.filter(F.col("loaded_at") < timestamp(cutoff)), definition
    )


def silver_ap_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the 16-column Silver invoice table for all four source systems."""
    return publish_silver(Inputs(spark, data_dir), Table.scratch(spark))


def silver_ap_invoices_traceable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the 17-column Silver table, reading and publishing by qualified name in a temporary schema."""
    file_inputs = Inputs(spark, data_dir)
    output_dir = create_scratch_folder(spark)
    with scratch_schema(spark) as schema:
        catalog_inputs = CatalogInputs(spark, schema)

        def register_table(table: str) -> None:
            if not is_file(spark, file_inputs.address(table)):
                file_inputs.table(
                    table
                )  # Validate first: a view would hide which file is missing a column.
            register_files(
                spark, catalog_inputs.address(table), file_inputs.address(table)
            )

        map_concurrently(spark, register_table, [erp.table for erp in ERPS])
        silver = publish_silver(
            catalog_inputs,
            CatalogTable(spark, f"{schema}.silver_ap_invoices", output_dir),
            TRACEABLE,
        )
    # The temporary schema has been dropped, but the published files remain.
    return (
        spark.read.schema(silver.schema)
        .parquet(output_dir)
        .selectExpr(*TRACEABLE.columns)
    )


def silver_gated_sources(
    spark: SparkSession,
    data_dir: str,
    cleared: Iterable[str] = ("SAP", "ORACLE", "BAAN"),
) -> DataFrame:
    """Publish Silver from approved sources only. The default excludes Workday, pending its data-sharing agreement."""
    return publish_silver(
        Inputs(spark, data_dir), Table.scratch(spark), cleared=cleared
    )


def silver_as_of(
    spark: SparkSession, data_dir: str, cutoff: datetime = datetime(2025, 1, 1)
) -> DataFrame:
    """Rebuild a point-in-time view of Silver from the Bronze history loaded before ``cutoff``."""
    return get_silver_before(read_history(spark, data_dir), cutoff)
