"""Tables published under a qualified name in Spark's catalog."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from payloom.functions.text import sql_string
from payloom.storage.files import create_folder
from payloom.storage.scratch import create_scratch_folder


@dataclass(frozen=True)
class CatalogTable:
    """A table exposed to consumers as ``catalog.schema.table``.

    Each build is written to its own staging table. The public name is a view that is repointed once the
    write completes, so readers never see an empty or partially written table. Builds are stored in
    ``folder``, or in the schema's default location if it is not set.
    """

    spark: SparkSession
    name: str
    folder: str | None = None

    def read(self) -> DataFrame:
        """Read the latest published build."""
        return self.spark.table(self.name)

    def replace(self, rows: DataFrame, *, partition_by: str | None = None) -> None:
        """Create or replace the table, publishing it only after all rows are written."""
        self.publish(self.stage(rows, partition_by=partition_by), rows.columns)

    def stage(
        self,
        rows: DataFrame,
        *,
        partition_by: str | None = None,
        declared: str | None = None,
    ) -> str:
        """Write ``rows`` to an unpublished staging table and return its name.

        ``declared`` is an optional DDL schema, for types such as ``VARCHAR(20)`` that Spark enforces.
        """
        build_id = uuid4().hex
        staging_table = f"{self.name}_{build_id}"
        declared = declared or ", ".join(
            f"{name} {dtype}" for name, dtype in rows.dtypes
        )
        table_clauses = f"PARTITIONED BY ({partition_by})" if partition_by else ""
        if self.folder:
            location = f"{self.folder}/build=b{build_id}"
            create_folder(self.spark, location)
            table_clauses += f" LOCATION {sql_string(location)}"
        self.spark.sql(
            f"CREATE TABLE {staging_table} ({declared}) USING parquet {table_clauses}"
        )
        rows.selectExpr(*self.spark.table(staging_table).columns).write.insertInto(
            staging_table
        )
        return staging_table

    def publish(self, staging_table: str, columns: Sequence[str]) -> None:
        """Point the public view at ``staging_table``, selecting ``columns`` in order."""
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self.name} AS SELECT {', '.join(columns)} FROM {staging_table}"
        )


def register_files(spark: SparkSession, name: str, path: str) -> None:
    """Register Parquet files under a qualified name. Uses a view so the files cannot be modified through it."""
    spark.sql(
        f"CREATE VIEW {name} AS SELECT * FROM parquet.`{path.replace('`', '``')}` WITH (mergeSchema = true)"
    )


@contextmanager
def scratch_schema(spark: SparkSession) -> Iterator[str]:
    """Create an empty temporary schema, yield its qualified name, and drop it on exit."""
    schema = f"spark_catalog.payloom_{uuid4().hex}"
    spark.sql(
        f"CREATE SCHEMA {schema} LOCATION {sql_string(create_scratch_folder(spark))}"
    )
    try:
        yield schema
    finally:
        spark.sql(f"DROP SCHEMA {schema} CASCADE")
