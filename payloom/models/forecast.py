"""Forecast daily high-value invoice counts per source system, so that alert thresholds are based on history.

High-value invoices are too sparse to estimate seasonality from, but they follow the same pattern as all invoices.
Weekday and month-end seasonality is therefore estimated from all invoices, and only the level is fitted per system.
Counts are modelled with a negative binomial distribution around that mean. Apart from the single scan that counts
invoices, every step works on one row per system and day.
"""

import logging
from dataclasses import dataclass
from datetime import date, timedelta
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from payloom.gold.rates import read_silver_with_usd
from payloom.per_source import create_sources_df
from payloom.storage.scratch import materialize
from payloom.storage.table import Warehouse

log = logging.getLogger(__name__)

_DAILY_KEY_COLUMNS = ["source_system", "created_date"]
_MONTH_END_DAYS = 3
_ALERT_QUANTILE = 0.99

# A system with this many high-value invoices has its seasonal effect shrunk by half.
_SHRINKAGE_PRIOR_COUNT = 20


@dataclass(frozen=True)
class Horizon:
    """The training period, ``first_day`` through ``last_known_day``, followed by a forecast through ``last_day``."""

    first_day: date = date(2024, 1, 1)
    last_known_day: date = date(2025, 3, 31)
    last_day: date = date(2025, 6, 30)

    def __post_init__(self) -> None:
        if (
            not self.first_day
            <= self.last_known_day
            <= self.last_day - timedelta(days=1)
        ):
            raise ValueError(
                "the horizon needs at least one day to learn from and one to predict"
            )


def compute_daily_counts(gold: DataFrame, horizon: Horizon) -> DataFrame:
    """Count all ``invoices`` and high-value ones (``actual_count``) per system and day, zero-filling missing days."""
    days = F.explode(F.sequence(F.lit(horizon.first_day), F.lit(horizon.last_day)))
    counts_df = gold.groupBy(
        "source_system", F.col("created_at").cast("date").alias("created_date")
    ).agg(
        F.count("*").alias("invoices"),
        F.count_if("is_high_value").alias("actual_count"),
    )
    return (
        create_sources_df(gold.sparkSession)
        .withColumn("created_date", days)
        .join(counts_df, _DAILY_KEY_COLUMNS, "left")
        .fillna(0)
    )


def forecast_daily_counts(
    daily_df: DataFrame, last_known_day: date, winsor_quantile: float = _ALERT_QUANTILE
) -> DataFrame:
    """Forecast ``expected_count`` and ``upper_limit`` for days after ``last_known_day``, without using their counts.

    Alerts are meant to catch rare extreme days, so those days shouldn't distort the baseline. Training values are
    therefore winsorized: capped at the ``winsor_quantile`` quantile, or at three times that value for high-value
    invoice counts. A quantile of 1 disables capping.
    """
    is_training = F.col("created_date") <= last_known_day
    is_month_end = (
        F.datediff(F.last_day("created_date"), "created_date") < _MONTH_END_DAYS
    )
    system_window = Window.partitionBy("source_system")
    seasonal_window = Window.partitionBy(F.dayofweek("created_date"), is_month_end)

    def winsorize(column: str, cap_multiplier: int = 1) -> Column:
        cap = cap_multiplier * F.greatest(
            F.percentile(column, winsor_quantile).over(system_window), F.lit(1.0)
        )
        return F.when(F.col(column) > cap, cap).otherwise(F.col(column))

    high_value_total = F.sum("actual_count").over(system_window)
    seasonal_weight = high_value_total / (high_value_total + _SHRINKAGE_PRIOR_COUNT)
    excess_variance = F.sum(F.col("deviation") ** 2 - 1).over(system_window)
    return (
        daily_df.withColumns(
            {
                name: F.when(is_training, F.col(name))
                for name in ("invoices", "actual_count")
            }
        )
        .withColumns(
            {
                "invoices": winsorize("invoices"),
                "actual_count": winsorize("actual_count", cap_multiplier=3),
            }
        )
        .withColumn(
            "busyness", F.try_divide("invoices", F.avg("invoices").over(system_window))
        )
        .withColumn(
            "rhythm", F.coalesce(F.avg("busyness").over(seasonal_window), F.lit(1.0))
        )
        .withColumn(
            "expected_count",
            F.avg("actual_count").over(system_window)
            * (1 + seasonal_weight * (F.col("rhythm") - 1)),
        )
        .withColumn(
            "deviation",
            F.expr("try_divide(actual_count - expected_count, sqrt(expected_count))"),
        )
        .withColumn("deviation", winsorize("deviation"))
        .withColumn(
            "dispersion",
            F.greatest(F.try_divide(excess_variance, high_value_total), F.lit(0.0)),
        )
        .filter(~is_training)
        .select(
            *_DAILY_KEY_COLUMNS,
            "expected_count",
            _upper_limit(F.col("expected_count"), F.col("dispersion"))
        )
    )


def with_alerts(daily_df: DataFrame, forecast_df: DataFrame) -> DataFrame:
    """Return the forecast days, with ``alert`` set where the actual count exceeds the upper limit."""
    return daily_df.join(forecast_df, _DAILY_KEY_COLUMNS).selectExpr(
        *_DAILY_KEY_COLUMNS,
        "actual_count",
        "expected_count",
        "upper_limit",
        "actual_count > upper_limit AS alert"
    )


def compute_holdout_error(daily_df: DataFrame, forecast_df: DataFrame) -> DataFrame:
    """Compute the mean squared error of the forecast and of a historical-mean baseline, plus the alert rate."""
    historical_mean = F.avg(F.when(F.isnull("expected_count"), F.col("actual_count")))
    return (
        daily_df.join(forecast_df, _DAILY_KEY_COLUMNS, "left")
        .withColumn(
            "past_mean", historical_mean.over(Window.partitionBy("source_system"))
        )
        .filter("expected_count IS NOT NULL")
        .selectExpr(
            "avg(pow(actual_count - expected_count, 2)) AS squared_error",
            "avg(pow(actual_count - past_mean, 2)) AS baseline_squared_error",
            "avg(int(actual_count > upper_limit)) AS alert_share",
        )
    )


def forecast_high_values(
    gold: DataFrame,
    warehouse: Warehouse,
    horizon: Horizon = Horizon(),
    winsor_quantile: float = _ALERT_QUANTILE,
) -> DataFrame:
    """Store the forecast and its held-out error, and return the forecast days with their alerts."""
    forecast_table = warehouse.table("high_value_expectations")
    error_table = warehouse.table("high_value_forecast_error")
    daily_df = materialize(compute_daily_counts(gold, horizon))
    forecast_table.replace(
        forecast_daily_counts(daily_df, horizon.last_known_day, winsor_quantile)
    )
    error_table.replace(compute_holdout_error(daily_df, forecast_table.read()))
    log.info(
        "high-value forecast on held-out days: %s", error_table.read().first().asDict()
    )
    return with_alerts(daily_df, forecast_table.read())


def _upper_limit(mean: Column, dispersion: Column) -> Column:
    """Approximate the alert quantile of a count with variance mean + dispersion * mean**2, using Cornish-Fisher."""
    z = NormalDist().inv_cdf(_ALERT_QUANTILE)
    variance_ratio = 1 + dispersion * mean
    quantile = (
        mean
        + z * F.sqrt(mean * variance_ratio)
        + (z * z - 1) / 6 * (2 * variance_ratio - 1)
    )
    return F.greatest(F.round(quantile), mean).alias("upper_limit")


def high_value_count_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return expected and actual high-value invoice counts per system and day for the forecast quarter."""
    return forecast_high_values(
        read_silver_with_usd(spark, data_dir), Warehouse.scratch(spark)
    )
