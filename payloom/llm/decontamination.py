"""Detect documents that contain exact or near-duplicate copies of benchmark items.

Texts are compared as sequences of alphanumeric tokens, ignoring case, punctuation and whitespace. The benchmark index
is shipped to the executors, so the scan doesn't shuffle the documents. See ``edit_search`` for the algorithm.
"""

import math
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payloom.llm.batches import map_text_chunks, sanitize_text
from payloom.llm.corpus import read_table
from payloom.llm.edit_search import PARTIAL, SHORT, WHOLE, ItemIndex, MatchTolerance
from payloom.llm.words import Terms
from payloom.operators.frames import union_all
from payloom.operators.joins import join_per_key
from payloom.storage.scratch import materialize

# Memory overhead of an item's bucket keys, in equivalent bytes of text. It applies even to very short items.
_ITEM_OVERHEAD = 100


def with_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    tolerance: MatchTolerance = MatchTolerance(),
    *,
    text: str = "text",
    block_bytes: int = 4_000_000,
    traces: bool = False,
) -> DataFrame:
    """Add a ``leaks`` column with the ``item_id`` and word-level ``edits`` of each matched item, sorted by item.

    ``benchmark`` must have ``item_id`` and ``text`` columns. If it exceeds ``block_bytes``, it is hash-partitioned into
    blocks of about that size and the documents are scanned once per block, so that each index fits in task memory.

    The edit distance threshold is inclusive. Null and empty texts never match, and an empty benchmark produces no
    matches. Benchmark items are deduplicated and may have null ids. Duplicate documents get the same result. An
    existing ``leaks`` column is replaced.

    If ``traces`` is set, two more columns are added or replaced: ``short_item_ids`` for exact matches of items shorter
    than ``tolerance.min_words``, and ``partial_item_ids`` for items that match only partially.
    """

    def filter_by_kind(kind: str) -> Column:
        return F.filter("leaks", lambda leak: leak.kind == kind)

    annotated = _with_benchmark_matches(docs, benchmark, tolerance, text, block_bytes)
    if traces:
        annotated = annotated.withColumns(
            {
                f"{kind}_item_ids": filter_by_kind(kind)["item_id"]
                for kind in (SHORT, PARTIAL)
            }
        )
    return annotated.withColumn(
        "leaks",
        F.transform(filter_by_kind(WHOLE), lambda leak: leak.dropFields("kind")),
    )


def _with_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    tolerance: MatchTolerance,
    text: str,
    block_bytes: int,
) -> DataFrame:
    """Add a ``leaks`` column with benchmark matches of every ``kind``."""
    items = benchmark.select("item_id", sanitize_text("text").alias("text")).distinct()
    estimated_bytes = (
        items.agg(F.sum(F.octet_length("text") + _ITEM_OVERHEAD)).first()[0] or 0
    )
    if estimated_bytes <= block_bytes:
        return docs.withColumn(
            "leaks", F.array_sort(_match_benchmark_items(text, items, tolerance))
        )

    n_blocks = math.ceil(estimated_bytes / block_bytes)
    items = materialize(
        items.withColumn(
            "block", F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks))
        )
    )
    digest = F.sha2(sanitize_text(text), 256).alias("digest")
    matches = union_all(
        materialize(
            docs.select(
                digest,
                F.explode(
                    _match_benchmark_items(
                        text, items.filter(f"block = {block}"), tolerance
                    )
                ),
            ).distinct()
        )
        for block in range(n_blocks)
    )
    matches_by_digest = materialize(
        matches.groupBy("digest").agg(
            F.array_sort(F.collect_list("col")).alias("leaks")
        )
    )
    joined = join_per_key(
        docs.select(F.struct("*").alias("row"), digest),
        matches_by_digest,
        ["digest"],
        "left",
    )
    passthrough_cols = [
        F.col("row")[name].alias(name)
        for name in docs.columns
        if name.lower() != "leaks"
    ]
    return joined.select(
        *passthrough_cols, F.coalesce("leaks", F.array()).alias("leaks")
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    tolerance: MatchTolerance = MatchTolerance(),
    *,
    text: str = "text",
) -> DataFrame:
    """Drop the rows of ``docs`` where ``with_contamination`` finds a full or partial match, preserving all columns.

    Matches of short items are ignored, since an item such as "yes" would remove much of any corpus.
    """
    nested_docs = docs.select(F.struct("*").alias("row"), F.col(text).alias("text"))
    annotated = with_contamination(nested_docs, benchmark, tolerance, traces=True)
    return annotated.filter(F.size("leaks") + F.size("partial_item_ids") == 0).select(
        "row.*"
    )


def _match_benchmark_items(
    text: str, items: DataFrame, tolerance: MatchTolerance
) -> Column:
    items_table = items.toArrow()
    index = ItemIndex(Terms(items_table["text"].combine_chunks()), tolerance)
    id_type = items.schema["item_id"].dataType.simpleString()
    schema = f"leaks array<struct<item_id: {id_type}, edits: int, kind: string>>"
    return map_text_chunks(
        text,
        partial(
            _search_chunk, index=index, item_ids=items_table["item_id"].to_pylist()
        ),
        schema,
    )["leaks"]


def _search_chunk(texts: pa.Array, index: ItemIndex, item_ids: list) -> dict:
    leaks = [[] for _ in range(len(texts))]
    for kind, matches in index.findings(Terms(texts)).items():
        for match in matches:
            leaks[match.text].append((item_ids[match.item], match.edits, kind))
    return {"leaks": leaks}


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, matched benchmark items and minimum word-level edit distance.

    Short-item and partial matches are listed separately and don't count towards ``contaminated``.
    """
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return with_contamination(
        documents, read_table(spark, data_dir, "benchmark"), traces=True
    ).selectExpr(
        "doc_id",
        "size(leaks) > 0 AS contaminated",
        "size(leaks) AS n_items",
        "leaks.item_id AS item_ids",
        "array_min(leaks.edits) AS least_edits",
        "short_item_ids",
        "partial_item_ids",
    )
