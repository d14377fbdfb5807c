"""Tests for secret detection and redaction. All credentials are synthetic."""

import math
import random
import re
import string
from collections import Counter
from hashlib import sha256

import pytest

from payloom.llm.secret_scan import (
    ENTROPY,
    SecretRules,
    find_spans,
    redact_secrets,
    secret_report,
    iter_window_entropies,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_docs_df,
    read_rows,
    write_corpus,
)

KEY = "q7Zp2LxV9mKd4RtB8nWc1YhG6sFj3UeA"


def find_known_patterns(text):
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    matches = [
        (0, "assign", m)
        for m in re.finditer(assignment_pattern, text, re.ASCII | re.IGNORECASE)
        if len(m[2]) >= 8
    ]
    matches += [
        (1, "access", m) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16
    ]
    matches += [
        (2, "hex", m) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32
    ]
    return [
        f"{kind}:{m.start()}:{m.end()}"
        for _, kind, m in sorted(matches, key=lambda x: (x[2].start(), x[0]))
    ]


def test_known_pattern_spans_match_reference_regexes(spark, tmp_path):
    rng = random.Random(0)
    fragments = [
        "token",
        "API_KEY",
        "apikey",
        "Passwd",
        "ſecret",
        "toKen",
        "AKIA",
        "B7" * 6,
        "0f" * 8,
        "é😀",
        KEY,
    ]
    texts = EDGE_CASE_TEXTS + [
        "".join(rng.choices([*fragments, *"==:\"'  \n"], k=25)) for _ in range(1500)
    ]
    input_dir = write_corpus(
        tmp_path,
        documents=[
            {"doc_id": doc_id, "text": text} for doc_id, text in enumerate(texts)
        ],
    )
    rows_by_id = collect_by_id(secret_report(spark, input_dir))
    for doc_id, text in enumerate(texts):
        expected = find_known_patterns(text or "")
        kind_counts = Counter(span.split(":")[0] for span in expected)
        digest = sha256(",".join(expected).encode()).hexdigest()
        assert rows_by_id[doc_id][1:5] == (
            kind_counts["assign"],
            kind_counts["access"],
            kind_counts["hex"],
            digest,
        )
        assert (
            re.findall(r"(?:assign|access|hex):\d+:\d+", rows_by_id[doc_id].spans)
            == expected
        )
    assert all(
        sum(row[f"n_{kind}"] for row in rows_by_id.values()) > 20
        for kind in ("assign", "access", "hex", ENTROPY)
    )


def test_incremental_entropy_matches_direct_computation():
    text = "".join(random.Random(0).choices("aaaabbcdefg", k=300))
    window_counts = (Counter(text[start : start + 20]).values() for start in range(281))
    expected = [
        -sum(count / 20 * math.log2(count / 20) for count in counts)
        for counts in window_counts
    ]
    assert list(iter_window_entropies(text, 20)) == pytest.approx(expected)


@pytest.mark.parametrize(
    "alphabet",
    [
        string.ascii_letters + string.digits + "+/",
        string.ascii_uppercase + "234567",
        "0123456789ABCDEF",
    ],
)
def test_entropy_detects_random_keys_in_each_alphabet(alphabet):
    rng = random.Random(0)
    keys = ["".join(rng.choices(alphabet, k=40)) for _ in range(500)]
    assert (
        sum(
            find_spans(f"use {key} here", SecretRules()) == [(ENTROPY, 4, 44)]
            for key in keys
        )
        >= 495
    )


@pytest.mark.parametrize("length", range(16, 24))
def test_entropy_detects_keys_shorter_than_window(length):
    rng = random.Random(0)
    keys = [
        "".join(rng.choices(string.ascii_letters + string.digits + "+/", k=length))
        for _ in range(500)
    ]
    assert (
        sum(
            find_spans(f"use {key} here", SecretRules()) == [(ENTROPY, 4, 4 + length)]
            for key in keys
        )
        >= 450
    )


def test_redacts_short_key_but_not_long_words(spark):
    harmless = "uncopyrightables getUserByEmailAddress aB3aB3aB3aB3aB3aB3"
    redacted_df = redact_secrets(
        create_docs_df(spark, [f"use {KEY[:22]} here", harmless])
    )
    assert [row.text for row in sorted(redacted_df.collect())] == [
        "use [REDACTED] here",
        harmless,
    ]


def test_sliding_window_detects_key_in_low_entropy_padding():
    text = "A" * 5000 + KEY + "A" * 5000
    assert find_spans(text, SecretRules()) == [(ENTROPY, 0, len(text))]


@pytest.mark.parametrize(
    "harmless",
    [
        "QuickBrownFoxJumpsOverLazyDogFactory",
        "usr/local/share/python312/quick-brown_fox",
        "QUICK_BROWN_FOX_JUMPS_OVER_LAZY_DOG",
        f"sha256-{KEY}",
        f"{KEY}EXAMPLE",
        string.ascii_letters,
    ],
)
def test_allow_list_suppresses_entropy_false_positives(harmless):
    assert find_spans(harmless, SecretRules(allow_list=()))
    assert not find_spans(harmless, SecretRules())


def test_allow_list_does_not_suppress_known_patterns():
    assert [
        span.kind
        for span in find_spans(f"token={KEY} {KEY}", SecretRules(allow_list=[".*"]))
    ] == ["assign"]


def test_no_false_positives_in_prose(sample_dir):
    prose = [
        row["text"]
        for row in read_rows(sample_dir, "documents")
        if not re.search("[0-9]", row["text"])
    ]
    assert len(prose) > 500 and not any(
        find_spans(text, SecretRules()) for text in prose
    )


def test_redaction_merges_overlapping_spans_and_preserves_other_text(spark):
    expected_by_text = {
        f"é token: {'3e' * 20}, then {KEY}.": "é [REDACTED], then [REDACTED].",
        "plain": "plain",
        None: None,
    }
    assert [
        row.text
        for row in sorted(
            redact_secrets(create_docs_df(spark, expected_by_text)).collect()
        )
    ] == list(expected_by_text.values())
