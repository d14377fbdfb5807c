"""Score how anomalous each invoice is for its vendor, to prioritize manual review."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payloom.gold.enrich import read_gold
from payloom.operators.joins import join_per_key
from payloom.operators.windows import with_group_stats
from payloom.schema import VENDOR_KEYS
from payloom.storage.scratch import materialize, materialize_if_large

# Features compared on a log scale: name -> (SQL expression, prior standard deviation for vendors with few invoices).
_NUMERIC_FEATURES = {
    "amount": ("abs(coalesce(amount_usd, invoice_amount))", 1.0),
    "days_to_pay": ("datediff(due_date, invoice_date)", 0.5),
    "days_to_book": ("datediff(CAST(created_at AS DATE), invoice_date)", 1.0),
}
_CATEGORICAL_FEATURES = {
    "terms": "standard_terms",
    "account": "coalesce(account_code, gl_account)",
    "cost_center": "unified_cost_center",
}

# Weight of the prior standard deviation, as a pseudo-count of invoices.
_PRIOR_INVOICES = 3

# Degrees of freedom of the Student's t distribution, which keeps one extreme outlier from dominating the score.
_DEGREES_OF_FREEDOM = 30


def compute_anomaly_scores(gold: DataFrame) -> DataFrame:
    """Return one row per invoice with its component scores, their sum, and the highest-scoring component.

    Each score is the negative natural log of the value's likelihood relative to a typical value for the
    vendor: 0 is typical, and 7 is about one in a thousand. A null numeric feature or a vendor's only
    invoice scores 0. Invoices without a vendor are compared with each other.
    """
    output_cols = [
        "source_system",
        "invoice_id",
        "invoice_number",
        "vendor_id",
        "invoice_date",
        "amount_usd",
    ]
    features_df = gold.selectExpr(
        *output_cols,
        *(f"asinh({expr}) AS {name}" for name, (expr, _) in _NUMERIC_FEATURES.items()),
        *(f"{expr} AS {name}" for name, expr in _CATEGORICAL_FEATURES.items()),
    )
    features_df = materialize(features_df)
    joined_df = join_per_key(
        features_df,
        materialize(_build_vendor_profiles(features_df)),
        [*VENDOR_KEYS, *_CATEGORICAL_FEATURES],
        match_nulls=True,
    )
    joined_df = joined_df.withColumns(
        {name: _squared_deviation(name) for name in _NUMERIC_FEATURES}
    )

    scores = {
        "amount": _student_t_surprisal(F.col("amount")),
        **{name: F.expr(f"ln(1 / {name}_frequency)") for name in _CATEGORICAL_FEATURES},
        "timing": _student_t_surprisal(F.greatest("days_to_pay", "days_to_book")),
    }
    max_score = F.greatest(*(f"{name}_score" for name in scores))
    reasons = (
        F.when(F.col(f"{name}_score") == max_score, name.upper()) for name in scores
    )
    return (
        joined_df.select(
            *output_cols,
            "vendor_invoices",
            *(_round_score(s).alias(f"{name}_score") for name, s in scores.items()),
        )
        .withColumn(
            "anomaly_score",
            _round_score(F.expr(" + ".join(f"{name}_score" for name in scores))),
        )
        .withColumn("main_reason", F.when(max_score > 0, F.coalesce(*reasons)))
    )


def _build_vendor_profiles(features_df: DataFrame) -> DataFrame:
    """Compute vendor statistics for each combination of categorical values. Invoices are aggregated, never sorted."""
    aggregations = {"invoices": F.count("*")}
    for name in _NUMERIC_FEATURES:
        aggregations |= {
            f"{name}_{power}": F.sum(F.col(name) ** power) for power in (0, 1, 2)
        }
    category_stats_df = features_df.groupBy(*VENDOR_KEYS, *_CATEGORICAL_FEATURES).agg(
        *(expr.alias(name) for name, expr in aggregations.items())
    )
    vendor_totals = {f"vendor_{name}": F.sum(name) for name in aggregations}
    vendor_stats_df = with_group_stats(
        materialize_if_large(category_stats_df),
        VENDOR_KEYS,
        vendor_totals,
        list(_CATEGORICAL_FEATURES),
        weight="invoices",
    )
    moments = (
        moment
        for name in _NUMERIC_FEATURES
        for moment in (
            f"vendor_{name}_0 AS {name}_count",
            f"vendor_{name}_1 / vendor_{name}_0 AS {name}_mean",
            f"vendor_{name}_2 / vendor_{name}_0 - pow({name}_mean, 2) AS {name}_variance",
        )
    )
    return vendor_stats_df.selectExpr(
        *VENDOR_KEYS,
        *_CATEGORICAL_FEATURES,
        "vendor_invoices",
        *(f"{c}_frequency" for c in _CATEGORICAL_FEATURES),
        *moments,
    )


def _squared_deviation(feature: str) -> Column:
    """Return the squared leave-one-out z-score within the vendor, so that an outlier can't skew its own baseline."""
    count = F.nullif(F.col(f"{feature}_count"), F.lit(1))
    row_sum_sq = (F.col(feature) - F.col(f"{feature}_mean")) ** 2 * count / (count - 1)
    others_sum_sq = F.col(f"{feature}_variance") * count - row_sum_sq
    prior_sum_sq = _PRIOR_INVOICES * _NUMERIC_FEATURES[feature][1] ** 2
    return row_sum_sq * (count - 2 + _PRIOR_INVOICES) / (others_sum_sq + prior_sum_sq)


def _student_t_surprisal(squared_deviation: Column) -> Column:
    return F.coalesce(
        (_DEGREES_OF_FREEDOM + 1)
        / 2
        * F.log1p(squared_deviation / _DEGREES_OF_FREEDOM),
        F.lit(0.0),
    )


def _round_score(score: Column) -> Column:
    return F.rint(score * 1000) / 1000


def invoice_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every invoice for anomalies in amount, terms, account, cost centre and timing."""
    return compute_anomaly_scores(read_gold(spark, data_dir))
