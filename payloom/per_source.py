"""Column expressions and reporting helpers for per-source-system logic."""

from collections.abc import Callable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payloom.erp import ERPS, Erp
from payloom.functions.text import is_one_of


def create_sources_df(spark: SparkSession, erps: Sequence[Erp] = ERPS) -> DataFrame:
    """Create a DataFrame with a ``source_system`` column and one row per system."""
    values = ", ".join(f"('{erp.name}')" for erp in erps)
    return spark.sql(f"VALUES {values} AS sources (source_system)")


def fill_missing_sources(
    metrics_df: DataFrame, *, fill_with_zero: bool = True
) -> DataFrame:
    """Add a row for each ``source_system`` missing from ``metrics_df``, so that every system is reported."""
    all_sources = create_sources_df(metrics_df.sparkSession).join(
        metrics_df, "source_system", "left"
    )
    if not fill_with_zero:
        return all_sources
    metric_columns = [name for name in metrics_df.columns if name != "source_system"]
    return all_sources.selectExpr(
        "source_system", *(f"coalesce({name}, 0) AS {name}" for name in metric_columns)
    )


def is_from_source(*erps: Erp) -> Column:
    """Check whether a row comes from one of the given source systems."""
    return F.expr(f"source_system IN ({', '.join(repr(erp.name) for erp in erps)})")


def value_by_source(get_value: Callable[[Erp], object]) -> Column:
    """Map each row's source system to the literal that ``get_value`` returns for it."""
    return F.coalesce(
        *(F.when(is_from_source(erp), F.lit(get_value(erp))) for erp in ERPS)
    )


def source_bitmask() -> Column:
    """Aggregate a group's source systems into a bitmask. Counting its bits avoids a distinct count's shuffle."""
    return F.bit_or(value_by_source(lambda erp: 1 << ERPS.index(erp)))


def has_expected_currency() -> Column:
    """Check whether a row's currency is expected for its source system. Nulls never match."""
    return reduce(
        or_,
        (
            is_from_source(erp) & is_one_of("currency_code", erp.currencies)
            for erp in ERPS
        ),
    )


def has_expected_terms() -> Column:
    """Check whether a row's payment terms use its source system's format. Nulls never match."""
    return reduce(
        or_,
        (is_from_source(erp) & is_one_of("payment_terms", erp.terms) for erp in ERPS),
    )
