"""Match vendor records across source systems and estimate a match probability for each candidate pair.

Implements the unsupervised record-linkage model of Fellegi and Sunter (1969). The prior odds of a match are
derived from the rarity of the tokens in the pair's shared name, then updated with billing features. Random pairs
provide the agreement distribution for non-matches, and expectation-maximization (EM) estimates the distribution
for matches. Spark generates, compares and counts the pairs. Fitting uses only the count of each combination
of agreement levels, of which there are a few thousand at most.
"""

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payloom.functions.text import name_key, words
from payloom.operators.edit_distance import close_pairs
from payloom.operators.joins import join_per_key
from payloom.operators.windows import with_group_stats
from payloom.schema import VENDOR_KEYS
from payloom.session import run_concurrently
from payloom.settings import shuffle_partitions
from payloom.silver.rules import read_silver
from payloom.silver.terms import payment_term_days
from payloom.storage.scratch import materialize, materialize_if_large

# Legal-form suffixes of company names, lowercased and without dots.
_LEGAL_FORMS = (
    "ag",
    "bv",
    "co",
    "corp",
    "gmbh",
    "inc",
    "limited",
    "llc",
    "ltd",
    "nv",
    "plc",
    "sa",
)

# Each allowed typo makes a chance match about this many times as likely. Short names must match exactly.
_LOOKALIKES_PER_TYPO = 10
_MIN_LENGTH_FOR_TYPOS = 8

# Two companies can share even a rare name, so cap the prior to let billing features override it.
_MAX_NAME_LOG_ODDS = 3
# A name adopted later is usually the acquirer's, and an acquired company remains a separate entity.
_MAX_ADOPTED_NAME_LOG_ODDS = -4
_MIN_NAME_LOG_ODDS = -10
_RECORDS_PER_SALT = 100

_AGREEMENT_FEATURES = ("amount_agreement", "terms_agreement", "wording_agreement")
_NUM_AGREEMENT_LEVELS = 4
_WORD_BINS = 32
_NAMES_PER_RANDOM_GROUP = 8
_FIT_STEPS = 100


def match_vendors(silver_df: DataFrame) -> DataFrame:
    """Return cross-system candidate pairs with their features and ``match_probability``.

    Candidates have used the same name, ignoring the legal form and up to two typos. Every such pair is scored,
    however many records share the name. Agreement levels range from 0 to 3, or are null if a vendor has no data.
    """
    invoices = silver_df.filter("vendor_id IS NOT NULL")
    pairs, profiles = run_concurrently(
        silver_df.sparkSession,
        lambda: _build_vendor_pairs(invoices),
        lambda: _build_vendor_profiles(invoices),
    )
    comparisons = materialize(_compute_agreement_levels(pairs, profiles))

    weights = fit_weights(
        comparisons.groupBy("name_log_odds", *_AGREEMENT_FEATURES).count().collect()
    )
    log_odds = F.col("name_log_odds")
    for feature, level_weights in zip(_AGREEMENT_FEATURES, weights):
        log_odds += F.coalesce(
            F.get(F.lit(level_weights.tolist()), feature), F.lit(0.0)
        )
    return comparisons.filter("name_log_odds IS NOT NULL").select(
        *(
            F.col(f"{side}.{key}").alias(f"{key}_{side}")
            for side in "ab"
            for key in VENDOR_KEYS
        ),
        "name_log_odds",
        *_AGREEMENT_FEATURES,
        (1 / (1 + F.exp(-log_odds))).alias("match_probability"),
    )


def fit_weights(counts: Sequence[Sequence]) -> np.ndarray:
    """Fit the log-odds match weight for each agreement level of each feature using EM.

    Each row of ``counts`` holds the name log-odds (None for random pairs), the agreement levels and the pair
    count. Add-one (Laplace) smoothing prevents infinite weights for unobserved levels.
    """
    name_log_odds = np.array([-np.inf if row[0] is None else row[0] for row in counts])
    pair_counts = np.array([row[-1] for row in counts], dtype=float)
    one_hot_levels = np.array(
        [
            [
                [observed == level for level in range(_NUM_AGREEMENT_LEVELS)]
                for observed in row[1:-1]
            ]
            for row in counts
        ]
    )
    one_hot_levels = one_hot_levels.reshape(
        len(counts), len(_AGREEMENT_FEATURES), _NUM_AGREEMENT_LEVELS
    )

    def estimate_log_probs(weighted_counts: np.ndarray) -> np.ndarray:
        smoothed_counts = np.tensordot(weighted_counts, one_hot_levels, 1) + 1
        return np.log(smoothed_counts / smoothed_counts.sum(axis=1, keepdims=True))

    weights = np.zeros((len(_AGREEMENT_FEATURES), _NUM_AGREEMENT_LEVELS))
    for _ in range(_FIT_STEPS):
        expected_matches = pair_counts / (
            1 + np.exp(-name_log_odds - np.tensordot(one_hot_levels, weights, 2))
        )
        weights = estimate_log_probs(expected_matches) - estimate_log_probs(
            pair_counts - expected_matches
        )
    return weights


def _build_vendor_pairs(invoices: DataFrame) -> DataFrame:
    """Build vendor pairs (``a``, ``b``): candidates with ``name_log_odds``, and random pairs where it is null."""
    name_variants = materialize(_spellings(invoices))
    name_count = max(name_variants.count(), 1)
    names = materialize(_with_rarity(name_variants, name_count))

    num_buckets = math.ceil(name_count / _NAMES_PER_RANDOM_GROUP)
    bucketed = names.withColumn("lot", F.pmod(F.xxhash64("vendor"), F.lit(num_buckets)))
    random_pairs = _join_on_blocking_key(
        bucketed, _to_match_partners(bucketed, "lot"), "lot"
    ).select("a", "b")
    return materialize(
        _generate_candidate_pairs(names).unionByName(
            random_pairs, allowMissingColumns=True
        )
    )


def _spellings(invoices: DataFrame) -> DataFrame:
    """Return each vendor's distinct normalized names.

    ``stem`` is the name without its legal form, ``parts`` holds its tokens, and ``is_adopted`` flags names
    first used after the vendor's earliest name.
    """
    normalized_name = F.translate(F.lower("vendor_name"), ".", "")
    base_name = F.regexp_replace(
        normalized_name, rf"(?:[\s,&]++(?:{'|'.join(_LEGAL_FORMS)})\b)++\s*\z", ""
    )
    tokens = F.array_distinct(F.regexp_extract_all("bare", F.lit(r"[\p{L}0-9]+"), 0))
    names = (
        invoices.groupBy(*VENDOR_KEYS, "vendor_name")
        .agg(F.min("invoice_date").alias("since"))
        .withColumn("bare", base_name)
        .groupBy(F.struct(*VENDOR_KEYS).alias("vendor"), name_key("bare").alias("stem"))
        .agg(F.min("since").alias("since"), F.min(tokens).alias("parts"))
        .filter("stem != ''")
    )
    with_first_seen = with_group_stats(
        materialize_if_large(names), ["vendor"], {"first": F.min("since")}
    )
    return with_first_seen.selectExpr(
        "vendor", "stem", "parts", "(since > first) IS TRUE AS is_adopted"
    )


def _with_rarity(name_variants: DataFrame, name_count: int) -> DataFrame:
    """Add ``rarity``: the negative log of the expected number of names with these tokens, assuming independence."""
    token_counts = with_group_stats(
        name_variants.withColumn("parts", F.explode("parts")),
        ["parts"],
        {"users": F.count("*")},
    )
    rarity = -F.sum(F.log(F.col("users") / name_count)) - math.log(name_count)
    return token_counts.groupBy("vendor", "stem", "is_adopted").agg(
        rarity.alias("rarity")
    )


def _to_match_partners(names: DataFrame, block: str) -> DataFrame:
    return names.selectExpr(
        block, "struct(vendor, rarity, is_adopted) AS partner", "0 AS typos"
    )


def _generate_candidate_pairs(names: DataFrame) -> DataFrame:
    stems = names.filter(F.length("stem") >= _MIN_LENGTH_FOR_TYPOS).selectExpr(
        "stem AS text"
    )
    partners = _to_match_partners(names, "stem")
    # Materialize the fuzzy search, or each large downstream join would recompute it when sampling for hot keys.
    fuzzy_partners = partners.join(
        materialize(close_pairs(stems)).withColumnRenamed("a", "stem"), "stem"
    )
    return _join_on_blocking_key(
        names,
        partners.union(fuzzy_partners.select("b", "partner", "edit_distance")),
        "stem",
    )


def _join_on_blocking_key(
    names: DataFrame, partners: DataFrame, block: str
) -> DataFrame:
    """Pair records from different systems that share a blocking key. Large blocks are salted to avoid skew."""
    salt_counts = (
        names.groupBy(block)
        .agg(F.ceil(F.count("*") / _RECORDS_PER_SALT).alias("salts"))
        .filter("salts > 1")
    )
    num_salts = F.coalesce("salts", F.lit(1))
    num_partitions = shuffle_partitions(names.sparkSession)
    row_salt = F.pmod(F.xxhash64("vendor"), num_salts)
    all_salts = F.explode(F.sequence(F.lit(0), num_salts - 1))
    salted, replicated = (
        join_per_key(side, salt_counts, [block], "left")
        .withColumn("salt", salt)
        .repartition(num_partitions, block, "salt")
        for side, salt in ((names, row_salt), (partners, all_salts))
    )
    log_odds = F.least("rarity", "partner.rarity") - F.col("typos") * math.log(
        _LOOKALIKES_PER_TYPO
    )
    max_log_odds = F.expr(
        f"IF(is_adopted OR partner.is_adopted, {_MAX_ADOPTED_NAME_LOG_ODDS}, {_MAX_NAME_LOG_ODDS})"
    )
    clamped_log_odds = F.greatest(
        F.max(F.least(log_odds, max_log_odds)), F.lit(_MIN_NAME_LOG_ODDS)
    )
    return (
        salted.join(replicated, [block, "salt"])
        .filter("vendor.source_system != partner.vendor.source_system")
        .groupBy(
            F.least("vendor", "partner.vendor").alias("a"),
            F.greatest("vendor", "partner.vendor").alias("b"),
        )
        .agg(F.round(clamped_log_odds).cast("int").alias("name_log_odds"))
    )


def _build_vendor_profiles(invoices: DataFrame) -> DataFrame:
    """Build a billing profile per vendor: mean log amount, mean payment term and description word counts.

    ``uses`` counts invoices per word bin, and ``described`` counts invoices whose description contains words.
    Feature hashing into a fixed number of bins keeps profiles small regardless of invoice volume.
    """
    bin_mask = f"aggregate(words, 0L, (bins, word) -> bins | shiftleft(1L, pmod(hash(word), {_WORD_BINS})))"
    bin_counts = (
        f"sum(bit_get(bins_used, {bin_index}))" for bin_index in range(_WORD_BINS)
    )
    return materialize(
        invoices.withColumn("words", words("line_description"))
        .withColumn("bins_used", F.expr(bin_mask))
        .groupBy(*VENDOR_KEYS)
        .agg(
            F.avg(F.log(F.abs("invoice_amount"))).alias("log_amount"),
            F.avg(payment_term_days()).alias("days"),
            F.expr("count_if(bins_used != 0)").alias("described"),
            F.array(*map(F.expr, bin_counts)).alias("uses"),
        )
    )


def _compute_agreement_levels(pairs: DataFrame, profiles: DataFrame) -> DataFrame:
    """Compute each pair's agreement levels. Wording uses the cosine similarity of mean-centered word frequencies.

    Every pair shuffles one side's word counts, so they are serialized as JSON, a quarter of the size of an array.
    """
    mean_frequencies = profiles.selectExpr(
        *(
            f"avg(try_divide(uses[{bin_index}], described))"
            for bin_index in range(_WORD_BINS)
        )
    ).first()

    def build_word_vector(bin_counts: Column, total_column: str) -> Column:
        means = F.lit(list(mean_frequencies)).cast("array<double>")
        return F.zip_with(
            bin_counts,
            means,
            lambda count, mean: F.try_divide(count, total_column) - mean,
        )

    def dot(left: Column, right: Column) -> Column:
        return F.aggregate(
            F.zip_with(left, right, lambda x, y: x * y),
            F.lit(0.0),
            lambda acc, x: acc + x,
        )

    def to_agreement_level(distance: str, *thresholds: float) -> Column:
        return F.expr(
            " + ".join(f"int({distance} <= {threshold})" for threshold in thresholds)
        )

    word_vector = build_word_vector(F.col("uses"), "described")
    serialized = profiles.withColumns(
        {"square": dot(word_vector, word_vector), "uses": F.to_json("uses")}
    )
    profile = F.struct("log_amount", "days", "described", "uses", "square")
    for side in "ab":
        pairs = join_per_key(
            pairs,
            serialized.select(
                F.struct(*VENDOR_KEYS).alias(side), profile.alias(f"of_{side}")
            ),
            [side],
        )
    pair_vectors = (
        build_word_vector(
            F.from_json(f"of_{side}.uses", "array<bigint>"), f"of_{side}.described"
        )
        for side in "ab"
    )
    cosine = F.try_divide(dot(*pair_vectors), F.expr("sqrt(of_a.square * of_b.square)"))
    levels = (
        to_agreement_level("abs(of_a.log_amount - of_b.log_amount)", 0.3, 0.7, 1.5),
        to_agreement_level("abs(of_a.days - of_b.days)", 3, 8, 16),
        to_agreement_level("wording_gap", 0.4, 0.6, 0.8),
    )
    return pairs.withColumn("wording_gap", 1 - cosine).select(
        "a",
        "b",
        "name_log_odds",
        *(level.alias(feature) for feature, level in zip(_AGREEMENT_FEATURES, levels)),
    )


def vendor_match_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cross-system vendor record pairs with the probability that they refer to the same company."""
    return match_vendors(read_silver(spark, data_dir))
