"""Tests for the chunking, word splitting and hashing primitives used by all operators."""

import re
import subprocess
import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import functions as F

from payloom.llm.batches import CHUNK_ROWS, iter_chunks
from payloom.llm.hashing import RollingHash, find_matching_indices
from payloom.llm.html_blocks import flatten
from payloom.llm.repetition import measure_repetition
from payloom.llm.words import Terms, Words
from tests.llm.support import EDGE_CASE_TEXTS


def test_chunks_respect_size_limits_without_splitting_texts():
    texts = pa.array(["aaaa", "bbbb", "cc", "d" * 50, "", "e"])
    assert [(chunk.start, chunk.stop) for chunk in iter_chunks(texts, 8)] == [
        (0, 2),
        (2, 3),
        (3, 4),
        (4, 6),
    ]
    assert [chunk.stop for chunk in iter_chunks(pa.array([""] * (CHUNK_ROWS + 1)))] == [
        CHUNK_ROWS,
        CHUNK_ROWS + 1,
    ]


def test_words_split_on_ascii_whitespace_only():
    texts = EDGE_CASE_TEXTS[1:]
    words = Words(pa.array(texts))
    actual = [
        words.strings[start:end].to_pylist()
        for start, end in zip(words.bounds, words.bounds[1:])
    ]
    assert actual == [re.findall(r"[^\x20\x09-\x0D]+", text) for text in texts]


def test_terms_ignore_case_punctuation_and_unicode_composition():
    terms = Terms(pa.array(["Café, ΟΔΟΣ 7!", "", "café-οδος\n7"]))
    hashes = terms.hashes().tolist()
    assert terms.bounds.tolist() == [0, 3, 3, 6]
    assert hashes[:3] == hashes[3:] and len(set(hashes)) == 3


def test_rolling_hashes_match_only_for_equal_windows():
    values = np.random.default_rng(0).integers(1, 4, 500).astype(np.uint64)
    starts = np.arange(495)
    hashes = RollingHash(values).of(starts, starts + 5).tolist()
    windows = [tuple(values[start : start + 5]) for start in starts]
    assert len(set(hashes)) == len(set(windows)) == len(set(zip(hashes, windows)))


def test_find_matching_indices_returns_all_pairs():
    pairs = zip(*find_matching_indices(np.array([1, 3, 3, 7]), np.array([3, 2, 7, 9])))
    assert list(pairs) == [(1, 0), (2, 0), (3, 2)]


def test_invalid_utf8_byte_counts_as_one_character(spark):
    df = spark.range(1).select(F.unhex(F.lit("61ff2062")).cast("string").alias("text"))
    metrics = df.select(measure_repetition("text")).first()[0]
    assert (metrics.n_words, metrics.word_chars) == (2, 3)


def test_pickled_task_code_runs_without_package_installed(tmp_path):
    script = "import pickle, sys; sys.modules['payloom'] = None; print(pickle.load(sys.stdin.buffer)('<p>a')[0].text)"
    result = subprocess.run(
        [sys.executable, "-c", script],
        input=cloudpickle.dumps(flatten),
        capture_output=True,
    )
    assert result.stdout == b"a\n", result.stderr
