"""Selection of invoices for manual review. These jobs only flag rows; none are removed from Silver or Gold."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payloom.functions.dates import truncate_to_month
from payloom.gold.rates import read_silver_with_usd
from payloom.operators.sampling import stratified_sample
from payloom.storage.scratch import materialize
from payloom.storage.table import publish_scratch_table

_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99, "p999": 0.999}
_DOUBLE_PRECISION_LIMIT = 10**13


def build_review_queue(gold: DataFrame) -> DataFrame:
    """Return invoices above the USD threshold (``HIGH_VALUE``) or with a positive amount and no rate (``NO_RATE``)."""
    reason = (
        F.when(F.col("is_high_value"), "HIGH_VALUE")
        .when(F.expr("invoice_amount > 0 AND usd_rate IS NULL"), "NO_RATE")
        .alias("reason")
    )
    return gold.select(
        "source_system",
        "invoice_id",
        "invoice_number",
        "vendor_id",
        "vendor_name",
        "invoice_date",
        "invoice_amount",
        "currency_code",
        "approval_status",
        "amount_usd",
        reason,
    ).filter("reason IS NOT NULL")


def compute_monthly_alerts(
    gold: DataFrame, expected_share: Fraction = Fraction(1, 100)
) -> DataFrame:
    """Count high-value invoices per source system and month, and alert if their share exceeds ``expected_share``."""
    numerator, denominator = expected_share.as_integer_ratio()
    return (
        gold.groupBy(
            "source_system", truncate_to_month("invoice_date").alias("invoice_month")
        )
        .agg(
            F.count("*").alias("invoice_count"),
            F.count_if("is_high_value").alias("high_value_count"),
            F.count_if(F.isnull("amount_usd")).alias("unconverted_count"),
        )
        .withColumn(
            "alert",
            F.expr(f"high_value_count * {denominator} > invoice_count * {numerator}"),
        )
    )


def estimate_amount_quantiles(gold: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Estimate quantiles of the USD amounts per source system and for ``ALL``, using mergeable sketches.

    Each estimate is an actual amount from its group, with a relative rank error of at most ``1 / accuracy``.
    """
    amounts = gold.filter("amount_usd IS NOT NULL").selectExpr(
        "explode(array(source_system, 'ALL')) AS source_system", "amount_usd"
    )
    estimates = F.percentile_approx("amount_usd", list(_QUANTILES.values()), accuracy)
    quantiles = materialize(
        amounts.groupBy("source_system").agg(
            F.count("*").alias("value_count"),
            *(estimates[index].alias(name) for index, name in enumerate(_QUANTILES)),
        )
    )
    if quantiles.filter(
        F.greatest(*map(F.abs, _QUANTILES)) >= _DOUBLE_PRECISION_LIMIT
    ).isEmpty():
        return quantiles
    return _restore_decimal_precision(
        quantiles, amounts.filter(F.abs("amount_usd") >= _DOUBLE_PRECISION_LIMIT)
    )


def _restore_decimal_precision(
    quantiles: DataFrame, large_amounts: DataFrame
) -> DataFrame:
    """Replace very large estimates with their original decimal amounts, since the sketches round to doubles."""
    broadcast_quantiles = F.broadcast(quantiles)
    exact_amounts = (
        large_amounts.join(broadcast_quantiles, "source_system")
        .groupBy("source_system")
        .agg(
            *(
                F.expr(
                    f"max(IF(double(amount_usd) = double({q}), amount_usd, NULL)) AS exact_{q}"
                )
                for q in _QUANTILES
            )
        )
    )
    return quantiles.join(exact_amounts, "source_system", "left").selectExpr(
        "source_system",
        "value_count",
        *(f"coalesce(exact_{name}, {name}) AS {name}" for name in _QUANTILES),
    )


def draw_audit_sample(
    gold: DataFrame, sampling_interval: int = 50, seed: int = 0
) -> DataFrame:
    """Return all high-value invoices, plus one in ``sampling_interval`` of the rest per source system and month.

    ``weight`` is the number of invoices that a row represents, so the weights sum to Gold's row count.
    The sample is deterministic for the same rows and seed, regardless of storage layout or partitioning.
    """
    strata = ["source_system", "invoice_month"]
    output_columns = [
        "invoice_id",
        "invoice_number",
        "vendor_id",
        "approval_status",
        "amount_usd",
    ]
    invoices = gold.withColumn("invoice_month", truncate_to_month("invoice_date"))
    high_value = invoices.filter("is_high_value").selectExpr(
        *strata, "'HIGH_VALUE' AS basis", "1D AS weight", *output_columns
    )
    sampled = stratified_sample(
        invoices.filter("is_high_value IS NOT TRUE").select(*strata, *output_columns),
        strata,
        sampling_interval,
        seed,
    )
    return high_value.unionByName(sampled.withColumn("basis", F.lit("RANDOM")))


def high_value_review_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the queue of invoices that need a manual review because of their value."""
    return publish_scratch_table(
        build_review_queue(read_silver_with_usd(spark, data_dir))
    )


def high_value_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the monthly high-value invoice counts and alerts."""
    return publish_scratch_table(
        compute_monthly_alerts(read_silver_with_usd(spark, data_dir))
    )


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate quantiles of invoice amounts, for tuning the review threshold."""
    return estimate_amount_quantiles(read_silver_with_usd(spark, data_dir))


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible audit sample, stratified by source system and month."""
    return draw_audit_sample(read_silver_with_usd(spark, data_dir))
