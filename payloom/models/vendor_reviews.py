"""Evaluate the vendor matching model's probabilities against manual review labels."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from payloom.models.vendor_matching import vendor_match_model
from payloom.operators.frames import first_per_key
from payloom.sources.inputs import Inputs

_NUM_PROBABILITY_BANDS = 10


def get_latest_review_labels(reviews: DataFrame) -> DataFrame:
    """Return the latest non-null ``same_firm`` label for each ``pair``, ignoring the order of its two records."""
    labeled = reviews.filter("same_firm IS NOT NULL").withColumn(
        "pair", _sorted_record_pair("source")
    )
    return first_per_key(
        labeled, ["pair"], [F.desc("reviewed_at"), F.desc("review_id")]
    ).select("pair", "same_firm")


def compute_review_agreement(matches: DataFrame, reviews: DataFrame) -> DataFrame:
    """Count reviewed and confirmed pairs per match probability band of width 0.1, highest first.

    ``precision`` and ``recall`` use ``probability_from`` as the acceptance threshold, to help choose a cutoff for
    merging vendors automatically. Pairs that the model didn't generate come last, with a null probability.
    """
    band = (
        F.least(
            F.floor(F.col("match_probability") * _NUM_PROBABILITY_BANDS),
            F.lit(_NUM_PROBABILITY_BANDS - 1),
        )
        / _NUM_PROBABILITY_BANDS
    )
    scored = matches.select(
        _sorted_record_pair("source_system").alias("pair"),
        band.alias("probability_from"),
    )
    by_band = (
        get_latest_review_labels(reviews)
        .join(scored, "pair", "left")
        .groupBy("probability_from")
    )
    counts = by_band.agg(
        F.count("*").alias("reviewed_pairs"),
        F.count_if("same_firm").alias("confirmed_pairs"),
    )

    probability_desc = F.desc_nulls_last("probability_from")
    cumulative_window = Window.orderBy(probability_desc)
    full_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    confirmed_count = F.sum("confirmed_pairs")
    return counts.withColumns(
        {
            "precision": confirmed_count.over(cumulative_window)
            / F.sum("reviewed_pairs").over(cumulative_window),
            "recall": F.try_divide(
                confirmed_count.over(cumulative_window),
                confirmed_count.over(full_window),
            ),
        }
    ).orderBy(probability_desc)


def _sorted_record_pair(source_prefix: str) -> Column:
    records = (F.array(f"{source_prefix}_{side}", f"vendor_id_{side}") for side in "ab")
    return F.array_sort(F.array(*records))


def vendor_match_review_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the vendor model's precision and recall at each threshold, using held-out manual review labels."""
    return compute_review_agreement(
        vendor_match_model(spark, data_dir),
        Inputs(spark, data_dir).table("vendor_pair_reviews"),
    )
