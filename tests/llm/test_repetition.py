"""Tests for repetition metrics against SQL and brute-force references, and for the filter rules based on them."""

import random

import pytest

from payloom.llm.repetition import (
    REPETITION_COUNTS_SQL,
    RepetitionThresholds,
    measure_repetition,
    repetition_report,
)
from tests.llm.support import (
    apply_to_texts,
    collect_by_id,
    generate_words,
    query_documents,
    read_rows,
)


def ngram_coverage(text, n):
    words, seen, covered = text.split(), set(), set()
    for start in range(len(words) - n + 1):
        ngram = tuple(words[start : start + n])
        if ngram in seen:
            covered.update(range(start, start + n))
        seen.add(ngram)
    return sum(len(words[pos]) for pos in covered) / max(sum(map(len, words)), 1)


def line_coverage(text):
    lines = [line for line in text.split("\n") if line.strip()]
    return sum(len(line) for i, line in enumerate(lines) if line in lines[:i]) / max(
        sum(map(len, lines)), 1
    )


def test_counts_match_reference_sql(spark, corpus_dir):
    report = collect_by_id(repetition_report(spark, corpus_dir))
    assert {doc_id: row[:7] for doc_id, row in report.items()} == query_documents(
        corpus_dir, REPETITION_COUNTS_SQL
    )
    assert not any(row.kept and row.base_failed for row in report.values())


def test_coverage_matches_brute_force(spark):
    rng = random.Random(0)
    texts = [
        " ".join(rng.choices(["a", "bb", "çé日", "\n"], k=rng.randrange(150)))
        for _ in range(200)
    ]
    thresholds = RepetitionThresholds(
        max_ngram_coverage=dict.fromkeys((1, 2, 5, 9), 1.0)
    )
    for text, metrics in zip(
        texts, apply_to_texts(spark, measure_repetition("text", thresholds), texts)
    ):
        expected = [
            line_coverage(text),
            *(ngram_coverage(text, n) for n in thresholds.max_ngram_coverage),
        ]
        assert list(metrics[7:]) == pytest.approx(expected)


def test_each_rule_rejects_independently_and_boundary_values_pass(spark):
    words = [f"w{i:03}" for i in range(100)]
    short_lines = [
        f"{word}\n{'long' * 10}" for word in generate_words(random.Random(0), 40)
    ]
    expected_by_text = {
        " ".join(words[:49]): (True, False),
        " ".join(words[:50]): (False, True),
        " ".join(words[:90] + words[:10]): (False, True),
        " ".join(words[:89] + words[:11]): (False, False),
        " ".join(words[:75] + words[:25]): (False, False),
        " ".join(words[:74] + words[:26]): (True, False),
        "\n".join(short_lines): (False, False),
    }
    actual = apply_to_texts(spark, measure_repetition("text"), expected_by_text)
    assert [(row.base_failed, row.kept) for row in actual] == list(
        expected_by_text.values()
    )


def test_keeps_high_quality_documents(spark, sample_dir):
    report = collect_by_id(repetition_report(spark, sample_dir))
    high_quality_rows = [
        report[label["doc_id"]]
        for label in read_rows(sample_dir, "labels")
        if label["quality"]
    ]
    assert sum(row.kept for row in high_quality_rows) >= 0.99 * sum(
        row.n_words >= 50 for row in high_quality_rows
    )
