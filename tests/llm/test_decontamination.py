"""Tests for benchmark contamination detection, using dynamic-programming edit distance as the reference."""

import random
import re

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from payloom.llm.decontamination import (
    contamination_report,
    drop_contaminated,
    with_contamination,
)
from payloom.llm.edit_search import ItemIndex, MatchTolerance, least_edits
from payloom.llm.words import Terms
from payloom.operators.frames import create_small_df
from tests.llm.support import (
    collect_by_id,
    create_docs_df,
    generate_words,
    read_rows,
    write_corpus,
)


def reference_min_edit_distance(item, text):
    row = [0] * (len(text) + 1)
    for i, item_word in enumerate(item, start=1):
        prev_row, row = row, [i]
        for j, text_word in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (item_word != text_word),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return min(row)


def apply_random_edits(rng, words, num_edits):
    words = list(words)
    for _ in range(num_edits):
        pos, (num_deleted, num_inserted) = rng.randrange(len(words)), rng.choice(
            [(1, 0), (1, 1), (0, 1)]
        )
        words[pos : pos + num_deleted] = generate_words(rng, num_inserted)
    return words


def search(items, texts):
    index = ItemIndex(Terms(pa.array(map(" ".join, items))), MatchTolerance())
    return index.search(Terms(pa.array(map(" ".join, texts))))


def test_bit_parallel_edit_distance_matches_reference():
    rng = random.Random(0)
    for _ in range(300):
        item = rng.choices(range(3), k=rng.randint(1, 80))
        text = rng.choices(range(3), k=rng.randrange(90))
        assert least_edits(item, text) == reference_min_edit_distance(item, text)


@pytest.mark.parametrize(
    "lengths", [range(5, 12), range(15, 33), range(33, 150)], ids=str
)
def test_search_meets_target_recall_at_max_edits(lengths):
    rng = random.Random(0)
    items = [generate_words(rng, rng.choice(lengths)) for _ in range(400)]
    texts = [
        generate_words(rng, rng.randrange(9))
        + apply_random_edits(rng, item, len(item) // 5)
        + generate_words(rng, i % 9)
        for i, item in enumerate(items)
    ]
    matches = search(items, texts)
    assert len(matches) >= 0.99 * len(items)
    assert all(
        text_idx == item_idx
        and edits == reference_min_edit_distance(items[item_idx], texts[text_idx])
        for text_idx, item_idx, edits in matches
    )


def test_search_excludes_matches_beyond_tolerance():
    item = [f"w{i}" for i in range(20)]
    at_limit = [
        "other" if pos in (3, 6, 9, 12) else word for pos, word in enumerate(item)
    ]
    over_limit = [*at_limit[:15], "other", *at_limit[16:]]
    texts = [
        at_limit,
        over_limit,
        item[:10],
        item[10:],
        item[::-1],
        ["too", "short"],
        at_limit + ["x"] * 99 + item,
    ]
    assert search([item, ["too", "short"], []], texts) == [(0, 0, 4), (6, 0, 0)]


def test_report_flags_only_documents_containing_benchmark_items(
    spark, corpus_dir, corpus_texts
):
    def normalize(text):
        return f" {' '.join(re.findall(r'\w+', text.casefold()))} "

    items = {
        row["item_id"]: normalize(row["text"])
        for row in read_rows(corpus_dir, "benchmark")
    }
    texts = {doc_id: normalize(text) for doc_id, text in corpus_texts.items()}
    expected = {
        doc_id: [item_id for item_id, item in items.items() if item in text]
        for doc_id, text in texts.items()
    }
    report = collect_by_id(contamination_report(spark, corpus_dir))
    assert any(expected.values())
    assert {doc_id: row.item_ids for doc_id, row in report.items()} == expected
    assert all(row.contaminated == bool(row.item_ids) for row in report.values())


@pytest.mark.parametrize("block_bytes", [300, 4_000_000])
def test_handles_edge_cases_with_single_or_multiple_blocks(spark, block_bytes):
    first = "Which river flows through the old town?"
    second = "name three moons of the fifth planet"
    benchmark = [(2, first), (2, first), (1, first), (None, second), (3, None), (4, "")]
    texts = [
        f"{'filler ' * 200_000}WHICH RIVER, flows\nthrough the old town",
        f"{first} {second[5:]}",
        "clean",
        None,
    ]
    docs_df = create_docs_df(spark, texts * 2).withColumn("LEAKS", F.lit("replaced"))
    result_df = with_contamination(
        docs_df,
        create_small_df(spark, benchmark, "item_id long, text string"),
        block_bytes=block_bytes,
    )
    assert result_df.columns == ["doc_id", "text", "leaks"]
    expected = [[(1, 0), (2, 0)], [(None, 1), (1, 0), (2, 0)], [], []]
    assert [row.leaks for row in sorted(result_df.collect())] == expected * 2


def test_drop_contaminated_preserves_clean_rows(spark):
    item = "one two three four five six"
    docs_df = create_docs_df(spark, [item, "clean"]).withColumn("leaks", F.lit("own"))
    benchmark_df = create_small_df(
        spark, [("named", item)], "item_id string, text string"
    )
    assert drop_contaminated(docs_df, benchmark_df).collect() == [(1, "clean", "own")]
    assert drop_contaminated(docs_df, benchmark_df.limit(0)).count() == 2


def test_short_items_and_partial_matches_are_reported_separately(spark, tmp_path):
    words = [f"w{i}" for i in range(59)]
    edited_excerpt = [
        "other" if pos in (10, 20) else word for pos, word in enumerate(words[:29])
    ]
    excerpts = [words[start : start + 47] for start in range(13)] + [
        words[23:36],
        edited_excerpt,
    ]
    expected = {" ".join(excerpt): ([], [], [0]) for excerpt in excerpts} | {
        " ".join(words): ([0], [], []),
        " ".join(words[:12]): ([], [], []),
        " ".join(words[12:24]): ([], [], []),
        "The CAPITAL, of Peru is Lima": ([], [1, 2], []),
        "capital of Limassol": ([], [], []),
    }
    items = list(enumerate([" ".join(words), "capital of Peru", "Lima"]))
    data_dir = write_corpus(
        tmp_path,
        documents=[
            {"doc_id": doc_id, "text": text} for doc_id, text in enumerate(expected)
        ],
        benchmark=[{"item_id": item_id, "text": text} for item_id, text in items],
    )
    report = sorted(contamination_report(spark, data_dir).collect())
    assert [
        (row.item_ids, row.short_item_ids, row.partial_item_ids) for row in report
    ] == list(expected.values())
    clean_df = drop_contaminated(
        create_docs_df(spark, expected),
        create_small_df(spark, items, "item_id long, text string"),
    )
    assert [row.text for row in sorted(clean_df.collect())] == list(expected)[-4:]
