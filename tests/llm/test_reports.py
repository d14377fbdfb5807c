"""Tests common to all reports: output schema, empty input, duplicate rows and conflicting column names."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from payloom.llm.bpe import token_report
from payloom.llm.decontamination import contamination_report
from payloom.llm.fluency import fluency_report
from payloom.llm.language_id import language_report
from payloom.llm.main_text import page_texts
from payloom.llm.near_duplicates import near_duplicate_report
from payloom.llm.repetition import repetition_report
from payloom.llm.secret_scan import secret_report
from payloom.llm.sharding import shard_report
from payloom.llm.toxicity import toxicity_report
from tests.llm.support import write_corpus
from tests.support import to_multiset

LEADING_COLUMNS = {
    repetition_report: "doc_id:bigint,n_words:bigint,word_chars:bigint,n_symbols:bigint,n_dup_lines:bigint,"
    "n_repeat_words:bigint,base_failed:boolean,kept:boolean",
    near_duplicate_report: "doc_id:bigint,n_shingles:bigint,component_id:bigint,kept:boolean",
    token_report: "doc_id:bigint,n_tokens:bigint,ids_sha256:string,decoded_sha256:string",
    language_report: "doc_id:bigint,held_out:boolean,lang_pred:string,score:double",
    secret_report: "doc_id:bigint,n_assign:bigint,n_access:bigint,n_hex:bigint,base_sha256:string,spans:string",
    page_texts: "page_id:bigint,url:string,text:string,n_chars:bigint",
    fluency_report: "doc_id:bigint,held_out:boolean,n_tokens:bigint,n_known:bigint,train_tokens:bigint,"
    "base_score:double,score:double",
    toxicity_report: "doc_id:bigint,held_out:boolean,score:double,predicted:int",
    contamination_report: "doc_id:bigint,contaminated:boolean",
    shard_report: "doc_id:bigint,size:bigint,text_crc32:bigint,law:string,shard:int,slot:bigint,grown_shard:int",
}

CONFLICTING_COLUMNS = "id row found score kept held_out toxic shard slot leaks spans size count bucket _salt _position".split()

parametrize_reports = pytest.mark.parametrize(
    "report", LEADING_COLUMNS, ids=lambda report: report.__name__
)


@parametrize_reports
def test_empty_input_returns_no_rows_with_expected_schema(spark, tmp_path, report):
    result_df = report(spark, write_corpus(tmp_path))
    assert result_df.schema.simpleString().startswith(
        f"struct<{LEADING_COLUMNS[report]}"
    )
    assert result_df.collect() == []


@parametrize_reports
def test_preserves_null_and_duplicate_rows_with_conflicting_columns(
    spark, tmp_path, report
):
    text = "one two three four five six"
    row_by_table = {
        "documents": {"doc_id": 2, "text": text, "lang": "en"},
        "labels": {"doc_id": 2, "toxic": 1},
        "pages": {"page_id": 2, "html": text},
        "benchmark": {"item_id": 2, "text": text},
    }
    write_corpus(
        tmp_path, **{name: [row, row, {}] for name, row in row_by_table.items()}
    )
    for path in tmp_path.glob("*.parquet"):
        table = pq.read_table(path)
        for name in set(CONFLICTING_COLUMNS) - set(table.column_names):
            table = table.append_column(name, pa.array(["clash"] * 3))
        pq.write_table(table, path)

    rows = report(spark, str(tmp_path)).drop("slot").collect()
    assert to_multiset(row[:1] for row in rows) == to_multiset([(2,), (2,), (None,)])
    assert len({repr(row) for row in rows}) == 2


@pytest.mark.parametrize(
    "report",
    [
        repetition_report,
        token_report,
        language_report,
        secret_report,
        page_texts,
        contamination_report,
    ],
)
def test_filtered_report_plan_has_one_python_eval_and_no_shuffle(
    spark, corpus_dir, capsys, report
):
    result_df = report(spark, corpus_dir)
    result_df.filter(result_df[-1].isNotNull()).explain()
    plan = capsys.readouterr().out
    assert (plan.count("ArrowEvalPython"), plan.count("Exchange")) == (1, 0)
