"""Shared corpus fixtures."""

import pytest

from tests.llm.support import EDGE_CASE_TEXTS, read_rows, write_corpus


@pytest.fixture(scope="session")
def corpus_dir(data_root, tmp_path_factory):
    """Write the smallest sample corpus with the edge-case texts appended as documents."""
    tables = {
        name: read_rows(data_root / "sf0.001", name)
        for name in ("documents", "labels", "pages", "benchmark")
    }
    tables["documents"] += [
        {"doc_id": 1000 + i, "text": text} for i, text in enumerate(EDGE_CASE_TEXTS * 2)
    ]
    return write_corpus(tmp_path_factory.mktemp("corpus"), **tables)


@pytest.fixture(scope="session")
def corpus_texts(corpus_dir):
    return {
        row["doc_id"]: row["text"] or "" for row in read_rows(corpus_dir, "documents")
    }
