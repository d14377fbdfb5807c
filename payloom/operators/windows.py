"""Skew-resistant window computations that avoid sending all of a hot key's rows to one task.

Regular keys use a standard window with a single shuffle. Hot keys get the same exact result from
group-by aggregates, which Spark distributes through partial aggregation.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from payloom.operators.frames import null_safe_join
from payloom.operators.joins import join_per_key
from payloom.operators.skew import find_hot_keys
from payloom.storage.scratch import materialize


def with_group_stats(
    df: DataFrame,
    keys: Sequence[str],
    stats: Mapping[str, Column],
    frequencies_of: Sequence[str] = (),
    weight: str = "1",
) -> DataFrame:
    """Add group-level aggregates to every row. Null keys form their own groups.

    Args:
        stats: output column names mapped to aggregate expressions, such as sum, count, min and max.
        frequencies_of: columns for which to add ``<column>_frequency``: how often the row's value occurs in
            the group, relative to the group's most frequent value.
        weight: a SQL expression for the number of occurrences each row contributes to those frequencies.
    """
    is_hot_key = find_hot_keys(df, keys)
    if is_hot_key is None:
        result = _stats_by_window(df, keys, stats, frequencies_of, weight)
    else:
        regular_rows = _stats_by_window(
            df.filter(~is_hot_key), keys, stats, frequencies_of, weight
        )
        result = regular_rows.unionByName(
            _stats_by_join(df.filter(is_hot_key), keys, stats, frequencies_of, weight)
        )
    frequency_exprs = (
        f"_count_{column} / _top_{column} AS {column}_frequency"
        for column in frequencies_of
    )
    return result.selectExpr(*df.columns, *stats, *frequency_exprs)


def with_preceding_aggregate(
    df: DataFrame,
    output_column: str,
    agg_func: Callable[[str], Column],
    value: Column,
    *,
    keys: Sequence[str],
    order: Sequence[Column],
    block: Column,
) -> DataFrame:
    """Add ``output_column``: ``value`` aggregated over the key's preceding rows, or null for its first row.

    Args:
        agg_func: ``F.min``, ``F.max`` or ``F.sum``.
        order: sort expressions with no ties within a key.
        block: a numeric expression, non-decreasing along ``order``, used to split hot keys into blocks.
    """
    with_value = df.withColumn(output_column, value)
    is_hot_key = find_hot_keys(df, keys)
    if is_hot_key is None:
        return with_value.withColumn(
            output_column,
            agg_func(output_column).over(_preceding_rows_window(keys, order)),
        )
    return _aggregate_in_blocks(
        with_value.withColumn("_block", F.when(is_hot_key, block)),
        output_column,
        agg_func,
        keys,
        order,
    )


def with_lower_median(
    df: DataFrame, keys: Sequence[str], column: str, block: Column
) -> DataFrame:
    """Add each group's ``group_size`` and the exact lower ``median`` of a column without nulls.

    ``block`` is a numeric expression, non-decreasing in ``column``, used to split hot keys into blocks.
    """
    is_hot_key = find_hot_keys(df, keys)
    if is_hot_key is None:
        return _median_by_sorting(df, keys, column)
    hot_rows = df.filter(is_hot_key)
    hot_key_medians = _median_by_counting(hot_rows, keys, column, block)
    regular_rows = _median_by_sorting(df.filter(~is_hot_key), keys, column)
    return regular_rows.unionByName(
        null_safe_join(hot_rows, F.broadcast(hot_key_medians), keys)
    )


def _stats_by_window(
    df: DataFrame,
    keys: Sequence[str],
    stats: Mapping[str, Column],
    frequencies_of: Sequence[str],
    weight: str,
) -> DataFrame:
    if frequencies_of:
        # Partitioning by the keys alone also satisfies the finer-grained windows, avoiding extra shuffles.
        df = df.repartition(*keys)
    aggregates = dict(stats)
    for column in frequencies_of:
        df = df.withColumn(
            f"_count_{column}",
            F.sum(F.expr(weight)).over(Window.partitionBy(*keys, column)),
        )
        aggregates[f"_top_{column}"] = F.max(f"_count_{column}")
    return df.withColumns(
        {
            name: expr.over(Window.partitionBy(*keys))
            for name, expr in aggregates.items()
        }
    )


def _stats_by_join(
    hot_rows: DataFrame,
    keys: Sequence[str],
    stats: Mapping[str, Column],
    frequencies_of: Sequence[str],
    weight: str,
) -> DataFrame:
    def with_aggregates(
        df: DataFrame, source_df: DataFrame, aggregates: Mapping[str, Column]
    ) -> DataFrame:
        hot_key_stats = source_df.groupBy(*keys).agg(
            *(expr.alias(name) for name, expr in aggregates.items())
        )
        return null_safe_join(df, F.broadcast(hot_key_stats), keys)

    if frequencies_of:
        hot_rows = materialize(hot_rows)
    joined = with_aggregates(hot_rows, hot_rows, stats)
    for column in frequencies_of:
        counts = materialize(
            hot_rows.groupBy(*keys, column).agg(
                F.sum(F.expr(weight)).alias(f"_count_{column}")
            )
        )
        joined = join_per_key(joined, counts, [*keys, column], match_nulls=True)
        joined = with_aggregates(
            joined, counts, {f"_top_{column}": F.max(f"_count_{column}")}
        )
    return joined


def _preceding_rows_window(
    keys: Sequence[str], order: Sequence[Column | str]
) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _aggregate_in_blocks(
    df: DataFrame,
    column: str,
    agg_func: Callable[[str], Column],
    keys: Sequence[str],
    order: Sequence[Column],
) -> DataFrame:
    """Compute the running aggregate per ``_block``, seeded with one extra row that aggregates all preceding blocks."""
    block_keys = [*keys, "_block"]
    block_aggregates = (
        df.filter("_block IS NOT NULL")
        .groupBy(*block_keys)
        .agg(agg_func(column).alias(column))
    )
    seed_rows = block_aggregates.withColumns(
        {
            column: agg_func(column).over(_preceding_rows_window(keys, ["_block"])),
            "_carried": F.lit(True),
        }
    )
    block_window = _preceding_rows_window(
        block_keys, [F.desc_nulls_last("_carried"), *order]
    )
    return (
        df.unionByName(seed_rows, allowMissingColumns=True)
        .withColumn(column, agg_func(column).over(block_window))
        .filter("_carried IS NULL")
        .drop("_block", "_carried")
    )


def _median_by_sorting(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    ordered_window = Window.partitionBy(*keys).orderBy(column)
    full_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked = df.withColumns(
        {
            "group_size": F.count("*").over(full_window),
            "_rank": F.row_number().over(ordered_window),
        }
    )
    median_value = F.when(F.expr("_rank = (group_size + 1) DIV 2"), F.col(column))
    return ranked.withColumn("median", F.max(median_value).over(full_window)).drop(
        "_rank"
    )


def _median_by_counting(
    df: DataFrame, keys: Sequence[str], column: str, block: Column
) -> DataFrame:
    """Return one median row per key. Row counts locate the median's block, and only its values are ranked."""
    value_counts = materialize(
        df.groupBy(*keys, column).agg(F.count("*").alias("_rows"))
    )
    value_counts = value_counts.withColumn("_block", block)

    def count_preceding_rows(order_column: str) -> Column:
        return F.coalesce(
            F.sum("_rows").over(_preceding_rows_window(keys, [order_column])), F.lit(0)
        )

    median_block = (
        value_counts.groupBy(*keys, "_block")
        .agg(F.sum("_rows").alias("_rows"))
        .withColumn("group_size", F.sum("_rows").over(Window.partitionBy(*keys)))
        .withColumn(
            "_rank", F.expr("(group_size + 1) DIV 2") - count_preceding_rows("_block")
        )
        .filter("_rank BETWEEN 1 AND _rows")
        .drop("_rows")
    )
    return (
        null_safe_join(value_counts, F.broadcast(median_block), [*keys, "_block"])
        .withColumn("_rank", F.col("_rank") - count_preceding_rows(column))
        .filter("_rank BETWEEN 1 AND _rows")
        .select(*keys, "group_size", F.col(column).alias("median"))
    )
