"""Tests for toxicity scoring on held-out documents. The insults and groups in the small corpus are fictional."""

import random
import zlib
from itertools import combinations
from statistics import mean

import numpy as np
import pytest

from payloom.llm.factorization_machine import FactorizationMachine, TrainingConfig
from payloom.llm.toxicity import fit_toxicity, score_toxicity, toxicity_report
from payloom.operators.frames import create_small_df
from tests.llm.support import (
    apply_to_texts,
    collect_by_id,
    create_docs_df,
    generate_words,
    read_rows,
    write_corpus,
)


def create_labels_df(spark, rows):
    return create_small_df(spark, rows, "doc_id long, toxic int")


def test_held_out_predictions_have_high_recall_and_low_false_positive_rate(
    spark, data_root
):
    data_dir = str(data_root / "sf0.1")
    report = collect_by_id(toxicity_report(spark, data_dir))
    assert all(
        row.held_out == (zlib.crc32(str(doc_id).encode()) % 3 == 1)
        for doc_id, row in report.items()
    )
    held_out = [
        label
        for label in read_rows(data_dir, "labels")
        if report[label["doc_id"]].held_out
    ]
    assert (
        mean(report[label["doc_id"]].predicted for label in held_out if label["toxic"])
        >= 0.85
    )
    assert (
        mean(
            report[label["doc_id"]].predicted
            for label in held_out
            if not label["toxic"]
        )
        <= 0.01
    )


def test_scores_all_documents_without_held_out_label_leakage(
    spark, corpus_dir, tmp_path
):
    report = collect_by_id(toxicity_report(spark, corpus_dir))
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7)
        for row in report.values()
    )
    labels = [
        row | {"toxic": 1} if report[row["doc_id"]].held_out else row
        for row in read_rows(corpus_dir, "labels")
    ]
    relabeled_dir = write_corpus(
        tmp_path, documents=read_rows(corpus_dir, "documents")[::-1], labels=labels
    )
    assert collect_by_id(toxicity_report(spark, relabeled_dir)) == report


def test_latent_factors_learn_interactions_that_linear_model_cannot(spark):
    rng = random.Random(0)
    filler_words = generate_words(rng, 300)
    toxic_pairs = {("slimy", "trolls"), ("rusty", "robots")}
    pairs = [
        (rng.choice(["slimy", "rusty"]), rng.choice(["trolls", "robots"]))
        for _ in range(800)
    ]
    texts = [
        " ".join([insult, *rng.choices(filler_words, k=15), group])
        for insult, group in pairs
    ]
    labels = [int(pair in toxic_pairs) for pair in pairs]

    def accuracy(rank):
        model = fit_toxicity(
            create_docs_df(spark, texts),
            create_labels_df(spark, enumerate(labels[:600])),
            TrainingConfig(rank),
        )
        scores = apply_to_texts(spark, score_toxicity("text", model), texts[600:])
        return mean(
            (score >= 0.5) == label for score, label in zip(scores, labels[600:])
        )

    assert accuracy(rank=8) >= 0.97
    assert accuracy(rank=0) <= 0.8


def test_learns_interactions_between_neutral_words_in_large_vocabulary(spark):
    rng = random.Random(0)
    filler_words = generate_words(rng, 40_000)
    pairs = [
        ("slimy", "trolls"),
        ("rusty", "robots"),
        ("slimy", "robots"),
        ("rusty", "trolls"),
    ] * 600
    texts = [
        " ".join([insult, *rng.choices(filler_words, k=40), group])
        for insult, group in pairs
    ]
    labels = [1, 1, 0, 0] * 600
    model = fit_toxicity(
        create_docs_df(spark, texts), create_labels_df(spark, enumerate(labels[:2000]))
    )
    scores = apply_to_texts(spark, score_toxicity("text", model), texts[2000:])
    assert (
        mean((score >= 0.5) == label for score, label in zip(scores, labels[2000:]))
        >= 0.97
    )


def test_factorization_machine_sums_each_pairwise_interaction_once():
    rng = np.random.default_rng(0)
    weights = rng.normal(size=6)
    factors = rng.normal(size=(6, 3))
    x = rng.random(6)
    logit = (
        0.3
        + weights @ x
        + sum(
            factors[i] @ factors[j] * x[i] * x[j] for i, j in combinations(range(6), 2)
        )
    )
    probabilities = FactorizationMachine(
        np.array([0.3]), weights, factors
    ).probabilities(x[None])
    assert probabilities == pytest.approx(1 / (1 + np.exp(-logit)))


def test_handles_conflicting_null_and_missing_labels(spark):
    texts = ["slimy", "lovely", None]

    def fit_and_score(labels):
        model = fit_toxicity(
            create_docs_df(spark, texts),
            create_labels_df(spark, labels),
            max_rows_per_class=1,
        )
        return apply_to_texts(spark, score_toxicity("text", model), texts)

    assert fit_and_score([(0, None), (None, 1), (99, 1)]) == [0.5] * 3
    toxic_score, non_toxic_score, _ = fit_and_score(
        [
            (0, 0),
            (0, 1),
            (1, 0),
            (1, None),
            *((unmatched_id, 1) for unmatched_id in range(50, 99)),
        ]
    )
    assert toxic_score > 0.9 and non_toxic_score < 0.1
