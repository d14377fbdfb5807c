"""Read Parquet tables that may have schema drift between files.

By default, Spark infers the schema from one file and reads columns missing from other files as null. This module accepts
a column's declared name or its alias in each file, and rejects files that have neither or use the wrong type.

Missing columns are distinguished from real nulls by a sentinel default, which Spark applies only if the column is absent.
"""

import re
from collections.abc import Mapping, Sequence
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from payloom.errors import SchemaError
from payloom.sources.schemas import (
    DECLARED_SCHEMAS,
    get_accepted_names,
    to_ddl,
    resolve_column_names,
)
from payloom.storage.files import is_file

# Sentinel default for each declared type, far outside the range of real data. Booleans have no such value, so
# a match must be confirmed against the file's own schema.
_MISSING_COLUMN_SENTINELS = {
    "string": "'\U0010ffff missing'",
    "bigint": "-9223372036854775801L",
    "boolean": "true",
    "date": "DATE '+99999-01-01'",
    "timestamp_ntz": "TIMESTAMP_NTZ '+99999-01-01'",
    "decimal(18,2)": "-9876543210987654.32BD",
    "decimal(12,6)": "-987654.321098BD",
    DECLARED_SCHEMAS["field_mappings"][
        "value_map"
    ]: "array(named_struct('raw_value', '', 'silver_value', ''))",
}


def read_files(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read a table's files with schema merging. Raises ``SchemaError``, naming a file, if they are incompatible.

    Validation runs on the executors. The sentinel filter is pushed down to Parquet statistics, so they read little more
    than the footers.
    """
    try:
        df = spark.read.parquet(path, mergeSchema=True)
    except Py4JJavaError as error:
        if "CANNOT_MERGE" not in str(error):
            raise
        _check_column_types(spark, path, table)
        raise SchemaError(
            f"{table}: its files have different types for one column"
        ) from error
    coalesced_df = coalesce_column_aliases(df, table)
    if not is_file(spark, path):
        _check_missing_columns(df, path, table)
    return coalesced_df


def coalesce_column_aliases(df: DataFrame, table: str) -> DataFrame:
    """Where a column and its alias are both present, set both to their coalesced value."""
    alias_groups = [
        names for names in _find_present_names(df, table).values() if len(names) > 1
    ]
    if not alias_groups:
        return df
    resolve_column_names(table, dict(df.dtypes))
    return df.withColumns(
        {name: F.coalesce(*names) for names in alias_groups for name in names}
    )


def build_sentinel_schema(table: str) -> StructType:
    """Build a schema of the table's declared columns and aliases, each with a sentinel default."""
    types = {
        name: DECLARED_SCHEMAS[table][column]
        for column, names in get_accepted_names(table).items()
        for name in names
    }
    schema = StructType.fromDDL(to_ddl(types))
    for field in schema:
        field.metadata = {
            "EXISTS_DEFAULT": _MISSING_COLUMN_SENTINELS[types[field.name]]
        }
    return schema


def select_declared_columns(df: DataFrame, table: str) -> DataFrame:
    """Select the declared columns from rows read with ``build_sentinel_schema``. A file missing one fails its task."""
    names = get_accepted_names(table)
    sentinels = {
        column: _MISSING_COLUMN_SENTINELS[dtype]
        for column, dtype in DECLARED_SCHEMAS[table].items()
    }
    error_exprs = ", ".join(
        f"IF({_any_missing_expr(table, {c: names[c]})}, 'column {c} is missing', NULL)"
        for c in names
    )
    message = f"concat('{SchemaError.__name__}: ', _metadata.file_path, ': ', concat_ws('; ', {error_exprs}))"
    checked_df = df.filter(
        f"IF({_any_missing_expr(table, names)}, raise_error({message}), true)"
    )
    coalesce_args = {
        column: ", ".join(
            f"nullif({name}, {sentinels[column]})" for name in names[column]
        )
        for column in names
    }
    return checked_df.selectExpr(
        *(f"coalesce({args}) AS {column}" for column, args in coalesce_args.items())
    )


def _find_present_names(df: DataFrame, table: str) -> dict[str, list[str]]:
    stored_names = {name.lower() for name in df.columns}
    matches = {
        column: [name for name in names if name in stored_names]
        for column, names in get_accepted_names(table).items()
    }
    return {column: names for column, names in matches.items() if names}


def _any_missing_expr(table: str, columns: Mapping[str, Sequence[str]]) -> str:
    def build_missing_expr(column: str) -> str:
        return " AND ".join(
            f"{name} = {_MISSING_COLUMN_SENTINELS[DECLARED_SCHEMAS[table][column]]}"
            for name in columns[column]
        )

    return " OR ".join(map(build_missing_expr, columns)) or "false"


def _check_missing_columns(df: DataFrame, path: str, table: str) -> None:
    """Check for files missing a declared column that others have, confirming each match against the file's schema."""
    types = {name.lower(): dtype for name, dtype in df.dtypes}
    present_names = _find_present_names(df, table)
    valid_columns = {
        column: names
        for column, names in present_names.items()
        if types[names[0]] == DECLARED_SCHEMAS[table][column]
    }
    flagged_df = (
        df.sparkSession.read.schema(build_sentinel_schema(table))
        .parquet(path)
        .filter(_any_missing_expr(table, valid_columns))
    )
    for (file_path,) in (
        flagged_df.select("_metadata.file_path").distinct().toLocalIterator()
    ):
        _check_file_schema(df.sparkSession, file_path, table)


def _check_column_types(spark: SparkSession, path: str, table: str) -> None:
    """Read with the declared types to find the mismatched file, which a schema merge error doesn't identify."""
    try:
        spark.read.schema(build_sentinel_schema(table)).parquet(path).filter(
            _any_missing_expr(table, get_accepted_names(table))
        ).count()
    except Py4JJavaError as error:
        if file_match := re.search(r"while reading file (\S+)\. ", str(error)):
            _check_file_schema(spark, file_match[1], table)


def _check_file_schema(spark: SparkSession, uri: str, table: str) -> None:
    resolve_column_names(
        table, dict(spark.read.parquet(unquote(uri)).dtypes), unquote(uri)
    )
