"""Tests for near-duplicate clustering, using brute-force pairwise comparison as the reference."""

import random
import re
import string
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from payloom.llm import near_duplicates
from payloom.llm.minhash import OnePermutationHasher, SimilarityConfig
from payloom.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
    near_duplicate_report,
)
from payloom.operators.frames import create_small_df
from tests.llm.support import collect_by_id, create_docs_df, generate_words
from tests.support import to_multiset


def brute_force_clusters(texts: dict, n: int) -> dict:
    def get_shingles(text):
        lowered = text.translate(
            str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
        )
        words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
        return (
            {tuple(words[pos : pos + n]) for pos in range(max(len(words) - n + 1, 1))}
            if words
            else set()
        )

    shingle_sets = {doc_id: get_shingles(text) for doc_id, text in texts.items()}
    clusters = {doc_id: {doc_id} for doc_id in shingle_sets}
    for (a, shingles_a), (b, shingles_b) in combinations(shingle_sets.items(), 2):
        overlap = len(shingles_a & shingles_b)
        if overlap and 100 * overlap >= 80 * (
            len(shingles_a) + len(shingles_b) - overlap
        ):
            clusters.update(
                dict.fromkeys(clusters[a] | clusters[b], clusters[a] | clusters[b])
            )
    return {
        doc_id: (
            doc_id,
            len(shingle_sets[doc_id]),
            min(clusters[doc_id]),
            doc_id == min(clusters[doc_id]),
        )
        for doc_id in shingle_sets
    }


def make_near_duplicate_corpus() -> list[str]:
    """Build texts with near-threshold variants, a long transitive chain, exact duplicates and shared boilerplate."""
    rng = random.Random(0)
    base = generate_words(rng, 100)
    chain = generate_words(rng, 300)
    boilerplate = generate_words(rng, 60)
    texts = [chain[start : start + 100] for start in range(0, 200, 9)] + [
        base[:50]
    ] * 30
    texts += [
        boilerplate + generate_words(rng, rng.randrange(5, 30)) for _ in range(60)
    ]
    for _ in range(120):
        replaced_positions = rng.sample(range(0, 100, 5), rng.randrange(3, 9))
        texts.append(
            [
                f"other{pos}" if pos in replaced_positions else word
                for pos, word in enumerate(base)
            ]
        )
    rng.shuffle(texts)
    return [" ".join(words) for words in texts]


def test_report_matches_brute_force(spark, corpus_dir, corpus_texts):
    assert collect_by_id(
        near_duplicate_report(spark, corpus_dir)
    ) == brute_force_clusters(corpus_texts, 2)


def test_salting_and_tiling_skewed_buckets_preserves_clusters(spark, large_plans):
    texts = make_near_duplicate_corpus()
    clusters_df = find_near_duplicate_groups(
        create_docs_df(spark, texts),
        SimilarityConfig(shingle_words=2),
        tile_shingles=2000,
    )
    assert collect_by_id(clusters_df) == brute_force_clusters(dict(enumerate(texts)), 2)


def test_clusters_are_independent_of_initial_centre_count(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "_CENTRES_TRIED_FIRST", 0)
    texts = make_near_duplicate_corpus()
    assert collect_by_id(
        find_near_duplicate_groups(create_docs_df(spark, texts))
    ) == brute_force_clusters(dict(enumerate(texts)), 5)


def test_deduplication_keeps_one_row_per_cluster_and_preserves_columns(spark):
    rows = [
        (1, "a b c d", "stays"),
        (2, "A b c d e", "just at the threshold"),
        (3, "p q r", "stays"),
        (4, "p q r s", "stays"),
        (5, "x y", "stays"),
        (5, "x y", "stays"),
        (6, "a b c d", "one id with two texts"),
        (6, "v w", "one id with two texts"),
        (7, "v w", "linked through that id"),
        (8, None, "stays"),
        (9, " ", "stays"),
        (None, "a b c d", "stays"),
    ]
    docs_df = create_small_df(
        spark, rows, "doc_id long, text string, kept string"
    ).withColumn("row", F.create_map())
    deduplicated_df = drop_near_duplicates(docs_df, SimilarityConfig(shingle_words=1))
    assert deduplicated_df.columns == docs_df.columns
    assert to_multiset(deduplicated_df.drop("row")) == to_multiset(
        {row for row in rows if row[2] == "stays"}
    )


@pytest.mark.parametrize("size", [5, 50, 5000])
def test_signatures_estimate_jaccard_similarity_regardless_of_empty_bins(size):
    hasher = OnePermutationHasher(256)
    rng = np.random.default_rng(size)
    estimates = []
    for _ in range(100):
        union = rng.integers(0, 1 << 64, size, np.uint64)
        signature_a, signature_b = (
            hasher.signature(np.sort(subset))
            for subset in (union[size // 5 :], union[: -size // 5])
        )
        assert np.isin(signature_a, union).all()
        estimates.append((signature_a == signature_b).mean())
    assert np.mean(estimates) == pytest.approx(0.6, abs=0.02)


def test_band_count_is_derived_from_threshold_and_false_negative_rate():
    config = SimilarityConfig()
    assert (1 - 0.8**6) ** config.bands <= 1e-6 < (1 - 0.8**6) ** (config.bands - 1)
    assert SimilarityConfig(threshold=1).bands == 1
    with pytest.raises(ValueError, match="out of range"):
        SimilarityConfig(threshold=0)
