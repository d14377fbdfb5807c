"""Tests for the language model: exact counts, gradient checks, normalization and held-out performance."""

import random
from collections import Counter

import numpy as np
import pytest

from payloom.llm.corpus import in_fold, read_table
from payloom.llm.fluency import (
    UNIGRAM_SCORES_SQL,
    LanguageModelConfig,
    fit_language_model,
    fluency_report,
    score_texts,
)
from payloom.llm.log_bilinear import LogBilinear, Scorer, compute_nce_gradient
from tests.llm.support import collect_by_id, create_docs_df, query_documents


@pytest.fixture
def network():
    rng = np.random.default_rng(0)
    untrained = LogBilinear(4, rng.dirichlet(np.ones(700)), 3)
    return untrained.with_parameters(rng.normal(0, 0.5, len(untrained.parameters)))


def compute_logits(network, parameters, second_last, last):
    context_embeddings, position_weights, target_embeddings, biases = network.parts(
        parameters
    )
    return (
        target_embeddings
        @ (
            context_embeddings[second_last] @ position_weights[0]
            + context_embeddings[last] @ position_weights[1]
        )
        + biases
    )


@pytest.mark.parametrize("common_tokens", [30, 200_000])
def test_counts_and_unigram_scores_match_sql_for_any_common_token_limit(
    spark, corpus_dir, common_tokens
):
    docs_df = read_table(spark, corpus_dir, "documents")
    model = fit_language_model(
        docs_df.filter(~in_fold(0, 10)), LanguageModelConfig(common_tokens)
    )
    actual = collect_by_id(score_texts(docs_df, model))
    expected = query_documents(corpus_dir, UNIGRAM_SCORES_SQL)
    assert {doc_id: row[1:4] for doc_id, row in actual.items()} == {
        doc_id: row[2:5] for doc_id, row in expected.items()
    }
    assert [actual[doc_id].base_score for doc_id in expected] == pytest.approx(
        [row[5] for row in expected.values()], rel=1e-9
    )
    assert all(-1e9 < row.score < 0 for row in actual.values())


def test_model_outperforms_unigram_baseline_on_held_out_documents(spark, sample_dir):
    actual = collect_by_id(fluency_report(spark, sample_dir))
    expected = query_documents(sample_dir, UNIGRAM_SCORES_SQL)
    assert {doc_id: row[:5] for doc_id, row in actual.items()} == {
        doc_id: row[:5] for doc_id, row in expected.items()
    }
    held_out = [row for row in actual.values() if row.held_out]
    assert sum(row.score - row.base_score for row in held_out) > 0.15 * sum(
        row.n_tokens for row in held_out
    )


def test_model_learns_word_order_with_parameter_averaging(spark):
    rng = random.Random(0)
    words = [f"w{i}" for i in range(40)]
    texts = [" ".join(words[rng.randrange(20) :][:20]) for _ in range(8000)]
    model = fit_language_model(
        create_docs_df(spark, texts).repartition(4), LanguageModelConfig(epochs=2)
    )
    scores = collect_by_id(
        score_texts(
            create_docs_df(spark, [" ".join(words[5:25]), " ".join(words[5:25][::-1])]),
            model,
        )
    )
    assert scores[0].base_score == pytest.approx(scores[1].base_score)
    assert scores[1].score < scores[0].base_score < scores[0].score - 10


def test_context_distinguishes_rare_words_with_same_suffix(spark):
    rng = random.Random(0)
    x_words, y_words = ([f"{language}{i}ing" for i in range(3000)] for language in "xy")
    texts = [
        " ".join(rng.choices(words, k=50))
        for _ in range(4000)
        for words in (x_words, y_words)
    ]
    model = fit_language_model(create_docs_df(spark, texts).coalesce(1))
    rarest = [word for word, _ in Counter(" ".join(texts).split()).most_common()[-200:]]
    x_words, y_words = (
        [word for word in rarest if word[0] == language][:50] for language in "xy"
    )
    grouped = " ".join(x_words + y_words)
    interleaved = " ".join(map(" ".join, zip(x_words, y_words, strict=True)))
    scores = collect_by_id(
        score_texts(create_docs_df(spark, [grouped, interleaved]), model)
    )
    assert scores[0].base_score == pytest.approx(scores[1].base_score)
    assert scores[0].score > scores[0].base_score + 10 > scores[1].score + 10


def test_context_affects_rare_and_unseen_words_via_suffix(spark):
    texts = [text for i in range(9000) for text in (f"a {i}ing", f"e {i}ung")]
    model = fit_language_model(create_docs_df(spark, texts).coalesce(1))
    scores = collect_by_id(
        score_texts(
            create_docs_df(spark, ["a 999ing", "a 999ung", "e newung", "e newing"]),
            model,
        )
    )
    assert (
        scores[0].score > scores[1].score + 0.3
        and scores[2].score > scores[3].score + 0.3
    )


def test_class_based_probabilities_sum_to_one_and_approximate_full_softmax():
    rng = np.random.default_rng(0)
    untrained = LogBilinear(4, rng.dirichlet(np.ones(20_000)), 3)
    network = untrained.with_parameters(rng.normal(0, 0.5, len(untrained.parameters)))
    scorer = Scorer(network)
    targets = np.arange(20_000)
    for context in [(0, 0), (1, 3), (3, 1)]:
        weights = (
            np.exp(compute_logits(network, network.parameters, *context))
            * network.unigram
        )
        probs = np.exp(
            scorer.log_probabilities(np.stack(np.broadcast_arrays(*context, targets)))
        )
        assert probs.sum() == pytest.approx(1, rel=1e-5)
        assert probs @ np.log(probs * weights.sum() / weights) < 0.01


def test_model_trained_on_empty_corpus_scores_zero(spark):
    scores_df = score_texts(
        create_docs_df(spark, [None, "some words"]),
        fit_language_model(create_docs_df(spark, [])),
    )
    assert sorted(scores_df.collect()) == [
        pytest.approx(row) for row in [(0, 1, 0, 0, 0, 0, 1), (1, 3, 0, 0, 0, 0, 1)]
    ]


def test_probabilities_match_softmax(network):
    scorer = Scorer(network)
    targets = np.arange(len(network.unigram))
    for context in [(0, 0), (1, 3), (3, 1)]:
        weights = (
            np.exp(compute_logits(network, network.parameters, *context))
            * network.unigram
        )
        probs = np.exp(
            scorer.log_probabilities(np.stack(np.broadcast_arrays(*context, targets)))
        )
        assert probs == pytest.approx(weights / weights.sum(), rel=1e-4)


def test_nce_gradient_matches_finite_differences(network):
    examples = np.array([[0, 1, 1, 2], [3, 3, 0, 1], [5, 5, 6, 7]])
    noise = np.array([[5, 8, 8], [9, 6, 1]])

    def objective(parameters):
        total = 0.0
        for i, (second_last, last, target) in enumerate(examples.T):
            odds = (
                np.exp(compute_logits(network, parameters, second_last, last))
                / noise.shape[1]
            )
            total += (
                np.log(odds / (1 + odds))[target]
                - np.log(1 + odds)[noise[i // 2]].sum()
            )
        return total

    gradient = compute_nce_gradient(network, examples, noise)
    for step in np.random.default_rng(1).normal(0, 1e-5, (5, len(gradient))):
        delta = objective(network.parameters + step) - objective(
            network.parameters - step
        )
        assert gradient @ step == pytest.approx(delta / 2, rel=1e-3)
