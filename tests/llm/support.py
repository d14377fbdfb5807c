"""Helpers for building small test corpora. All text is synthetic."""

import random
import zlib
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame

from payloom.operators.frames import create_small_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "word",
    "12 345 -- !?",
    "ΟΔΥΣΣΕΥΣ İstanbul ǅ Straße",
    "no break and\x1fother\x85spaces \x00 nul",
    "é ́alone 👩‍👩‍👧 日本語のテキスト",
    "same line\r\nsame line\r\n\n \nsame line\n \n",
    "x" * 30_000,
    "again and " * 70_000,
]

_SCHEMAS = {
    "documents": {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "int64",
    },
    "labels": {"doc_id": "int64", "quality": "int32", "toxic": "int32"},
    "pages": {"page_id": "int64", "url": "string", "html": "string"},
    "benchmark": {"item_id": "int64", "text": "string"},
}


def generate_words(
    rng: random.Random, count: int, letters: str = "abcdefghijklmnopqrstuvwxyz"
) -> list[str]:
    return ["".join(rng.choices(letters, k=rng.randint(4, 8))) for _ in range(count)]


def create_docs_df(spark, texts: Iterable[str | None]) -> DataFrame:
    return create_small_df(spark, enumerate(texts), "doc_id long, text string")


def apply_to_texts(spark, expr: Column, texts: Iterable[str | None]) -> list:
    """Evaluate ``expr`` over the ``text`` column and return the values in the order of ``texts``."""
    return [
        value
        for _, value in sorted(
            create_docs_df(spark, texts).select("doc_id", expr).collect()
        )
    ]


def write_corpus(output_dir: Path, **tables: Iterable[dict]) -> str:
    """Write all corpus tables as Parquet. Omitted tables are empty and omitted values are null."""
    for name, columns in _SCHEMAS.items():
        table = pa.Table.from_pylist(list(tables.get(name, [])), pa.schema(columns))
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def read_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(Path(data_dir) / f"{name}.parquet").to_pylist()


def collect_by_id(df: DataFrame) -> dict:
    """Collect rows into a dict keyed by the first column, which must be unique."""
    rows = df.collect()
    assert len({row[0] for row in rows}) == len(rows)
    return {row[0]: row for row in rows}


def query_documents(data_dir: str, query: str) -> dict:
    """Run a DuckDB query on the documents table and return the rows keyed by the first column."""
    with duckdb.connect() as connection:
        connection.create_function(
            "crc32", lambda text: zlib.crc32(text.encode()), [str], int
        )
        connection.execute(
            f"CREATE VIEW documents AS FROM '{Path(data_dir) / 'documents.parquet'}'"
        )
        return {row[0]: row for row in connection.execute(query).fetchall()}
