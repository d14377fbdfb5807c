"""Readers for the input tables and the Bronze history that most jobs consume.

The *history* is the union of all sources' Bronze rows, with Silver column names and raw statuses.
It adds ``source_system``, the source-specific columns as ``source_identifier`` (company or tenant) and
``document_kind``, and ``loaded_at``. Each union branch sets its source name as a literal, so a
filter on ``source_system`` prunes the other sources' scans from the plan.
"""

from collections.abc import Sequence
from itertools import zip_longest

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payloom.erp import ERPS, Erp
from payloom.operators.frames import union_all
from payloom.schema import COMMON_COLUMNS
from payloom.session import map_concurrently
from payloom.sources.parquet import read_files, coalesce_column_aliases
from payloom.sources.schemas import resolve_column_names

SOURCE_COLUMN_ROLES = ("source_identifier", "document_kind")

# Within a source system, rows with the same load ID became visible together, as one file or one ingested batch.
LOAD_ID = "load_id"


def conform(
    erp: Erp, bronze: DataFrame, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Conform one source system's Bronze rows to the history schema, followed by ``extra_columns``."""
    column_roles = zip_longest(
        erp.own_columns, SOURCE_COLUMN_ROLES, fillvalue="CAST(NULL AS STRING)"
    )
    return bronze.selectExpr(
        *(
            f"{column} AS {name}"
            for column, name in zip(erp.common_columns, COMMON_COLUMNS)
        ),
        f"'{erp.name}' AS source_system",
        *(f"{column} AS {role}" for column, role in column_roles),
        "loaded_at",
        *extra_columns,
    )


class Inputs:
    """Reader for input tables in one directory, each a Parquet file or directory named ``<table>.parquet``."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = str(location).rstrip("/")

    def address(self, name: str) -> str:
        """Return the table's path."""
        return f"{self.location}/{name}.parquet"

    def as_stored(self, name: str) -> DataFrame:
        """Read all stored columns of a table. Raises ``SchemaError`` if its files conflict on a declared column."""
        return read_files(self.spark, self.address(name), name)

    def table(self, name: str) -> DataFrame:
        """Read only a table's declared columns. Raises ``SchemaError`` if any is missing or has the wrong type."""
        df = self.as_stored(name)
        column_mapping = resolve_column_names(name, dict(df.dtypes))
        if df.columns == list(column_mapping):
            return df
        return df.selectExpr(
            *(
                f"{stored_name} AS {column}"
                for column, stored_name in column_mapping.items()
            )
        )

    def tables(self, *names: str) -> list[DataFrame]:
        """Read several tables, listing files and validating schemas concurrently."""
        return map_concurrently(self.spark, self.table, names)

    def history_of(self, erp: Erp) -> DataFrame:
        """Read one source system's Bronze rows, conformed to the history schema."""
        return conform(erp, self.table(erp.table))

    def history(self, erps: Sequence[Erp] = ERPS) -> DataFrame:
        """Union the Bronze history of the given source systems. Other sources' tables are not read."""
        return union_all(
            map_concurrently(self.spark, self.history_of, erps), fill_missing=True
        )

    def arrivals_of(self, erp: Erp) -> DataFrame:
        """Read one source system's history with a ``load_id`` column. An overwritten file counts as a new load."""
        df = self.table(erp.table)
        file_fingerprint = F.xxhash64(
            "_metadata.file_path",
            "_metadata.file_size",
            "_metadata.file_modification_time",
        )
        try:
            df = df.withColumn(LOAD_ID, file_fingerprint)
        except AnalysisException:
            # Views don't expose _metadata. Only the file name is available, and only at scan time.
            df = df.withColumn(LOAD_ID, F.xxhash64(F.input_file_name()))
        return conform(erp, df, [LOAD_ID])

    def arrivals(self, erps: Sequence[Erp] = ERPS) -> DataFrame:
        """Read the history for incremental jobs. A filter on ``load_id`` prunes other files from the scan."""
        return union_all(
            map_concurrently(self.spark, self.arrivals_of, erps), fill_missing=True
        )


class CatalogInputs(Inputs):
    """Reader for input tables in the Spark catalog. The location is ``catalog.schema``."""

    def address(self, name: str) -> str:
        """Return the table's qualified name."""
        return f"{self.location}.{name}"

    def as_stored(self, name: str) -> DataFrame:
        """Read all stored columns of a table."""
        return coalesce_column_aliases(self.spark.table(self.address(name)), name)


def read_history(
    spark: SparkSession, data_dir: str, erps: Sequence[Erp] = ERPS
) -> DataFrame:
    """Read the Bronze history from the tables in ``data_dir``."""
    return Inputs(spark, data_dir).history(erps)
