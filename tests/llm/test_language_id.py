"""Tests for hyperdimensional language profiles: encoding correctness and held-out accuracy."""

import random
import zlib
from collections import Counter
from statistics import mean

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from payloom.llm.hashing import splitmix64
from payloom.llm.language_id import (
    UNDETERMINED,
    bundle,
    fit_profiles,
    filter_known_languages,
    detect_language,
    language_report,
)
from payloom.operators.frames import create_small_df
from tests.llm.support import (
    apply_to_texts,
    collect_by_id,
    create_docs_df,
    generate_words,
    read_rows,
    write_corpus,
)
from tests.support import column


def fit_test_profiles(spark, *labelled_rows):
    return fit_profiles(
        create_small_df(spark, labelled_rows, "lang string, text string")
    )


def test_bundle_sums_products_of_rotated_letter_vectors():
    def letter_vector(character):
        code = 0 if character == " " else ord(character)
        return 1 - 2 * np.unpackbits(
            splitmix64(code * 128 + np.arange(2)).view(np.uint8)
        ).astype(int)

    def expected_bundle(text):
        trigram_counts = Counter(
            f" {word} "[pos : pos + 3]
            for word in text.split()
            for pos in range(len(word))
        )
        return sum(
            count.bit_length()
            * np.roll(letter_vector(a), 16)
            * np.roll(letter_vector(b), 8)
            * letter_vector(c)
            for (a, b, c), count in trigram_counts.items()
        )

    texts = [
        " ".join(generate_words(random.Random(seed), 200, "abcdefgéя日"))
        for seed in range(3)
    ]
    bundles = bundle(
        pa.array([text.upper() for text in texts]), np.array([0, 1, 0]), 128
    )
    assert bundles.tolist() == [
        list(expected_bundle(texts[0]) + expected_bundle(texts[2])),
        list(expected_bundle(texts[1])),
    ]


def test_predicts_language_of_held_out_documents(spark, sample_dir):
    report = collect_by_id(language_report(spark, sample_dir))
    assert all(
        row.held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, row in report.items()
    )
    held_out = [
        row
        for row in read_rows(sample_dir, "documents")
        if report[row["doc_id"]].held_out
    ]
    assert (
        mean(report[row["doc_id"]].lang_pred == row["lang"] for row in held_out) >= 0.98
    )


def test_only_texts_without_letters_are_undetermined_and_held_out_labels_do_not_leak(
    spark, corpus_dir, corpus_texts, tmp_path
):
    report = collect_by_id(language_report(spark, corpus_dir))
    for doc_id, text in corpus_texts.items():
        assert (report[doc_id].lang_pred == UNDETERMINED) != any(map(str.isalpha, text))
        assert 0 <= report[doc_id].score <= 1
    documents = read_rows(corpus_dir, "documents")[::-1]
    relabelled = [
        row | {"lang": "xx"} if report[row["doc_id"]].held_out else row
        for row in documents
    ]
    assert (
        collect_by_id(
            language_report(spark, write_corpus(tmp_path, documents=relabelled))
        )
        == report
    )


def test_ties_break_alphabetically_and_training_skips_rows_without_label_or_letters(
    spark,
):
    profiles = fit_test_profiles(
        spark,
        ("b", "same text"),
        ("a", "same text"),
        (None, "other"),
        ("c", None),
        ("d", "42"),
    )
    assert profiles.languages == ("a", "b")
    assert apply_to_texts(
        spark, detect_language("text", profiles)["lang_pred"], ["same text"]
    ) == ["a"]


def test_filter_drops_unknown_scripts_and_texts_without_letters(spark):
    texts = ["the weather there", "совсем другой язык", "12345", None]
    docs_df = create_docs_df(spark, texts).withColumn("found", F.lit("own"))
    filtered_df = filter_known_languages(
        docs_df,
        fit_test_profiles(spark, ("en", "the other brother gathers heather there")),
    )
    assert filtered_df.collect() == [(0, texts[0], "own")]
    assert column(
        filter_known_languages(docs_df, fit_test_profiles(spark)), "doc_id"
    ) == [0, 1]
