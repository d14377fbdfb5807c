"""Common DataFrame utilities shared across jobs."""

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def union_all(dfs: Iterable[DataFrame], *, fill_missing: bool = False) -> DataFrame:
    """Union DataFrames by column name. With ``fill_missing``, missing columns are filled with nulls."""
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=fill_missing), dfs
    )


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a few Python rows via Arrow, so Spark knows its size and starts no Python worker."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column]
) -> DataFrame:
    """Return the first row for each key according to ``order``. Null keys form one group.

    Spark also applies the limit before the shuffle, so even the largest key shuffles only one row
    per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return (
        df.withColumn("_position", row_number).where("_position = 1").drop("_position")
    )


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping the left side's key columns."""
    right_keys = {key: f"_right_{key}" for key in keys}
    condition = F.expr(
        " AND ".join(f"{key} <=> {right_key}" for key, right_key in right_keys.items())
    )
    return left.join(right.withColumnsRenamed(right_keys), condition, how).drop(
        *right_keys.values()
    )


def repeat_rows(
    df: DataFrame, count_column: str, run_length: int = 100_000
) -> DataFrame:
    """Repeat each row the number of times given in ``count_column``, numbering copies from 1 in ``copy_no``.

    This reverses a group-by count. Copies are generated in chunks of ``run_length``, distributed across tasks.
    """
    chunk_starts = F.expr(f"sequence(1L, {count_column}, {run_length})")
    chunks = df.where(f"{count_column} > 0").withColumn(
        "_first", F.explode(chunk_starts)
    )
    copy_numbers = F.expr(
        f"sequence(_first, least({count_column}, _first + {run_length - 1}))"
    )
    return (
        chunks.repartition(*chunks.columns)
        .withColumn("copy_no", F.explode(copy_numbers))
        .drop("_first")
    )


def row_hash(columns: Sequence[str], seed: int = 0) -> Column:
    """Return a null-aware 64-bit hash. Spark's built-in skips nulls, so (null, 'a') and ('a', null) would collide."""
    return F.expr(
        f"xxhash64({seed}L, {', '.join(f'{column}, {column} IS NULL' for column in columns)})"
    )


def have_same_rows(left: DataFrame, right: DataFrame, columns: Sequence[str]) -> bool:
    """Check whether two DataFrames contain the same rows, including duplicates, comparing only ``columns``.

    Compares row counts and sums of row hashes, so it takes one scan and shuffles no rows.
    """
    signed_hashes = union_all(
        df.select(
            F.lit(sign).alias("sign"),
            row_hash(columns).cast("decimal(20,0)").alias("row_hash"),
        )
        for sign, df in ((1, left), (-1, right))
    )
    return not any(
        signed_hashes.selectExpr("sum(sign)", "sum(sign * row_hash)").first()
    )
