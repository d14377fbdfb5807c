"""End-to-end pipeline tests on sample documents with injected test cases. The embedded credential is fake."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from payloom.llm.corpus import read_table
from payloom.storage.scratch import materialize
from tests.llm.support import collect_by_id, read_rows, write_corpus
from tests.support import to_multiset


@pytest.fixture(scope="module")
def planted_dir(data_root, tmp_path_factory):
    tokenized_docs = [
        row["text"].split()
        for row in read_rows(data_root / "sf0.001", "documents")
        if row["lang"] == "en"
    ]
    unique_words = list(
        dict.fromkeys(
            word.lower() for words in tokenized_docs for word in words if word.isalpha()
        )
    )
    clean_texts = [
        " ".join(unique_words[start : start + 200]) for start in range(0, 1400, 200)
    ]
    benchmark_text = clean_texts.pop()[:200]
    texts = dict(enumerate(clean_texts[:3])) | {
        10: None,
        11: "12 + 30 = 42",
        20: clean_texts[0],
        21: f"{clean_texts[1]} more",
        30: f"{clean_texts[3]} {benchmark_text.upper()}",
        40: f"{clean_texts[4]} password=Xk29vLq8Zr",
        None: f"{clean_texts[5]} " * 500,
    }
    documents = [
        {"doc_id": doc_id, "text": text, "lang": "en" if doc_id else None}
        for doc_id, text in texts.items()
    ]
    output_dir = tmp_path_factory.mktemp("planted")
    return write_corpus(
        output_dir,
        documents=documents + documents[2:3],
        benchmark=[{"item_id": 1, "text": benchmark_text}],
    )


def test_each_stage_drops_expected_rows_and_preserves_schema(spark, planted_dir):
    extra_cols = dict.fromkeys(
        ["row", "found", "leaks", "kept", "score", "token_ids", "a.b"], F.lit("own")
    )
    docs_df = read_table(spark, planted_dir, "documents").withColumns(extra_cols)
    dropped_ids = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        output_df = materialize(stage(spark, docs_df, planted_dir))
        assert output_df.dtypes == docs_df.dtypes
        dropped_ids[name] = sorted(
            doc_id
            for (doc_id,) in to_multiset(docs_df.select("doc_id"))
            - to_multiset(output_df.select("doc_id"))
        )
        docs_df = output_df
    assert dropped_ids == {
        "language_id": [10, 11],
        "near_dedup": [2, 20, 21],
        "decontamination": [30],
        "secret_scan": [],
    }

    rows = collect_by_id(docs_df)
    assert rows[40].text.endswith(" [REDACTED]")
    assert all(
        row.n_chars == len(row.text) and set(row[5:]) == {"own"}
        for row in rows.values()
    )
    encoded = collect_by_id(corpus_pipeline.tokenize(spark, docs_df, planted_dir))
    assert all(row.n_tokens == len(row.token_ids) >= 200 for row in encoded.values())
    assert collect_by_id(corpus_pipeline.run(spark, planted_dir)) == encoded


def test_pipeline_handles_empty_tables(spark, tmp_path):
    result_df = corpus_pipeline.run(spark, write_corpus(tmp_path))
    assert result_df.columns == ["doc_id", "lang", "source", "token_ids", "n_tokens"]
    assert result_df.isEmpty()
