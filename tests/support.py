"""Helpers for building small synthetic tables and comparing results."""

from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Iterable, Mapping
from contextlib import contextmanager
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path
from unittest.mock import patch
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from payloom.erp import SAP, Erp
from payloom.operators.frames import create_small_df
from payloom.schema import COMMON_COLUMNS, COMMON_TYPES
from payloom.settings import HOT_KEY_ROWS, SMALL_TABLE_BYTES
from payloom.sources.inputs import SOURCE_COLUMN_ROLES
from payloom.sources.schemas import DECLARED_SCHEMAS, to_ddl
from payloom.sql_definitions import sql_definition
from payloom.storage import files

# Force small test tables to use the query plans intended for large, skewed tables.
LARGE_TABLE_CONF = {
    SMALL_TABLE_BYTES: 0,
    HOT_KEY_ROWS: 4,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}

# Each job's output schema, which downstream consumers depend on.
_RESULT_LINES = (
    Path(__file__)
    .with_name("result_columns.txt")
    .read_text(encoding="utf-8")
    .splitlines()
)
RESULT_COLUMNS = dict(line.split(": ") for line in _RESULT_LINES)

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(18,2)": pa.decimal128(18, 2),
    "decimal(12,6)": pa.decimal128(12, 6),
    DECLARED_SCHEMAS["field_mappings"]["value_map"]: pa.list_(
        pa.struct({"raw_value": pa.string(), "silver_value": pa.string()})
    ),
}

_HISTORY_TYPES = {
    **COMMON_TYPES,
    **dict.fromkeys(("source_system", *SOURCE_COLUMN_ROLES), "string"),
    "loaded_at": "timestamp_ntz",
}


def invoice(erp: Erp, **changes) -> dict:
    """Build a synthetic Bronze history row from valid defaults, overridden by ``changes``."""
    row = {
        "invoice_id": "ID-1",
        "invoice_number": "N-1",
        "vendor_id": "V-1",
        "vendor_name": "Example Freight Ltd",
        "invoice_date": date(2025, 1, 10),
        "due_date": date(2025, 2, 9),
        "invoice_amount": 100,
        "currency_code": "EUR",
        "payment_terms": next(iter(erp.terms)),
        "po_number": "PO-1",
        "line_description": "Pallet haulage",
        "gl_account": "GL-100",
        "cost_center": "BC-100",
        "approval_status": next(iter(erp.statuses)),
        "created_at": datetime(2025, 1, 10, 12),
        "source_system": erp.name,
        "source_identifier": "C-1",
        "document_kind": None,
        "loaded_at": datetime(2025, 1, 11, 2),
    } | changes
    if row["invoice_amount"] is not None:
        row["invoice_amount"] = Decimal(row["invoice_amount"])
    return row


def history_of(spark, invoices: Iterable[dict]) -> DataFrame:
    return create_small_df(
        spark,
        ([row[name] for name in _HISTORY_TYPES] for row in invoices),
        to_ddl(_HISTORY_TYPES),
    )


def to_bronze_row(erp: Erp, row: dict) -> dict:
    """Map a history row to the source system's column names."""
    column_pairs = zip(
        (*erp.common_columns, *erp.own_columns), (*COMMON_COLUMNS, *SOURCE_COLUMN_ROLES)
    )
    return {
        source_name: row[history_name] for source_name, history_name in column_pairs
    } | {"loaded_at": row["loaded_at"]}


def add_file(data_dir: Path | str, table: str, rows: Iterable[dict]) -> None:
    """Append rows to an input table as a new Parquet file."""
    schema = pa.schema(
        {
            name: _ARROW_TYPES[data_type]
            for name, data_type in DECLARED_SCHEMAS[table].items()
        }
    )
    table_dir = Path(data_dir) / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(list(rows), schema), table_dir / f"{uuid4().hex}.parquet"
    )


def add_invoices(data_dir: Path | str, erp: Erp, *changes: dict) -> None:
    """Append a Bronze file with one invoice per dict of overrides to the valid defaults."""
    add_file(
        data_dir,
        erp.table,
        [to_bronze_row(erp, invoice(erp, **overrides)) for overrides in changes],
    )


def add_changes(data_dir: Path | str, *changes: dict) -> None:
    """Append an SAP change feed file with one invoice update per dict of overrides to the valid defaults."""
    cdc_metadata = {
        "change_type": "U",
        "changed_at": datetime(2025, 7, 1),
        "arrived_at": datetime(2025, 7, 1),
    }
    add_file(
        data_dir,
        "sap_change_feed",
        [cdc_metadata | invoice(SAP, **overrides) for overrides in changes],
    )


def write_tables(data_dir: Path, **tables: Iterable[dict]) -> str:
    """Write all input tables, leaving unspecified tables empty."""
    for name in DECLARED_SCHEMAS:
        add_file(data_dir, name, tables.get(name, []))
    return str(data_dir)


def get_file_mtimes(directory: Path | str) -> dict[Path, int]:
    """Return the modification time, in nanoseconds, of each Parquet file under a directory."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob("*.parquet")
        if path.is_file()
    }


def count_rows_written_since(
    snapshot: Mapping[Path, int], directory: Path | str
) -> int:
    """Count the rows in files added under a directory since a ``get_file_mtimes`` snapshot."""
    return sum(
        pq.read_metadata(path).num_rows
        for path in get_file_mtimes(directory).keys() - snapshot.keys()
    )


def get_shuffle_bytes(executed_df: DataFrame) -> int:
    """Return the total uncompressed shuffle bytes of a DataFrame that has already been collected."""

    def sum_shuffle_bytes(node) -> int:
        name, children = node.nodeName(), node.children()
        if name == "AdaptiveSparkPlan":
            return sum_shuffle_bytes(node.executedPlan())
        if name.endswith("QueryStage"):
            return sum_shuffle_bytes(node.plan())
        node_bytes = (
            node.metrics().apply("dataSize").value() if name == "Exchange" else 0
        )
        return node_bytes + sum(
            sum_shuffle_bytes(children.apply(index)) for index in range(children.size())
        )

    return sum_shuffle_bytes(executed_df._jdf.queryExecution().executedPlan())


def to_multiset(rows: DataFrame | Iterable) -> Counter:
    """Convert rows to a multiset for comparisons that ignore order but count duplicates."""
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return Counter(
        tuple(round(value, 9) if isinstance(value, float) else value for value in row)
        for row in rows
    )


def column(df: DataFrame, name: str) -> list:
    """Collect a column's values in ascending order, nulls first."""
    return [value for (value,) in df.select(name).orderBy(name).collect()]


def run_sql(data_dir: str, query: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over the input tables in ``data_dir`` and return the column names and rows."""
    with duckdb.connect() as connection:
        for name in DECLARED_SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        result = connection.execute(query)
        return [name for name, *_ in result.description], result.fetchall()


def assert_matches_sql(result_df: DataFrame, data_dir: str, query: str) -> None:
    expected_columns, expected_rows = run_sql(data_dir, query)
    assert result_df.columns == expected_columns
    actual = to_multiset(result_df)
    expected = to_multiset(expected_rows)
    assert (
        actual == expected
    ), f"extra: {list(actual - expected)[:3]}, missing: {list(expected - actual)[:3]}"


def assert_published_columns(result_df: DataFrame, name: str) -> None:
    assert ", ".join(map(" ".join, result_df.dtypes)) == RESULT_COLUMNS[name]


def assert_matches_definition(result_df: DataFrame, data_dir: str, name: str) -> None:
    if name in RESULT_COLUMNS:
        assert_published_columns(result_df, name)
    assert_matches_sql(result_df, data_dir, sql_definition(name))


def assert_quantiles_close(
    sorted_values: list, estimates: Mapping[float, object], tolerance: float
) -> None:
    """Assert that each estimate is an input value whose relative rank is within ``tolerance`` of its quantile."""
    assert list(estimates.values()) == sorted(estimates.values())
    max_rank_error = tolerance * len(sorted_values) + 1
    for quantile, estimate in estimates.items():
        min_rank = bisect_left(sorted_values, estimate) + 1
        max_rank = bisect_right(sorted_values, estimate)
        assert min_rank <= max_rank
        assert (
            min_rank - max_rank_error
            <= quantile * len(sorted_values)
            <= max_rank + max_rank_error
        )


@contextmanager
def spark_settings(spark, settings: Mapping[str, object]):
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, str(value))
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stopped_before_commit_to(table):
    """Inject a crash after rows are written to ``table`` but before the commit, and assert that the block fails."""
    original_create_text = files.create_text

    def create_text_or_crash(spark, path, text):
        if path.startswith(f"{table.path}/"):
            raise SimulatedCrash("job stopped")
        original_create_text(spark, path, text)

    with patch.object(files, "create_text", create_text_or_crash):
        with pytest.raises(
            (SimulatedCrash, StreamingQueryException), match="job stopped"
        ):
            yield
