"""Repetition quality filters based on the fraction of a text covered by duplicate n-grams and lines."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession

from payloom.llm.batches import map_text_chunks
from payloom.llm.corpus import read_table
from payloom.llm.hashing import RollingHash, splitmix64, mark_run_starts
from payloom.llm.words import Words

SYMBOL_PATTERN = "[#*$%&|<>]"
_REPEAT_WINDOW = 3

# DuckDB SQL equivalent of the counts in ``repetition_report``.
REPETITION_COUNTS_SQL = r"""
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 1)) AS start,
        unnest([words[i] || ' ' || words[i + 1] || ' ' || words[i + 2] FOR i IN range(1, len(words) - 1)]) AS gram
    FROM split
), repeated AS (
    SELECT doc_id, start FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, gram) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT place) AS n
    FROM (SELECT doc_id, unnest(range(start, start + 3)) AS place FROM repeated) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(n, 0) AS n_repeat_words, n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM split LEFT JOIN covered USING (doc_id)
"""


@dataclass(frozen=True)
class RepetitionThresholds:
    """Thresholds that a text must meet to pass the repetition filters.

    Attributes:
        min_words: minimum word count.
        max_repeat_share: maximum fraction of words in trigrams that occur more than once.
        max_line_coverage: maximum fraction of line characters in lines that duplicate an earlier line.
        max_ngram_coverage: for each n, maximum fraction of word characters in n-grams that duplicate an earlier one.
    """

    min_words: int = 50
    max_repeat_share: float = 0.5
    # Thresholds from Rae et al., "Scaling Language Models" (2021), table A1.
    max_line_coverage: float = 0.20
    max_ngram_coverage: Mapping[int, float] = field(
        default_factory=lambda: {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}
    )


def measure_repetition(
    text: Column | str, limits: RepetitionThresholds = RepetitionThresholds()
) -> Column:
    """Compute repetition metrics and apply ``limits``. Words are split on ASCII whitespace and compared exactly.

    Returns a struct with:

    - ``n_words``, ``word_chars`` (code points in words) and ``n_symbols`` (characters matching ``SYMBOL_PATTERN``);
    - ``n_dup_lines``: number of non-blank lines that duplicate an earlier line;
    - ``n_repeat_words``: number of words in trigrams that occur more than once, including first occurrences;
    - ``base_failed``: true if the text is too short or has too many words in repeated trigrams;
    - ``kept``: true if ``base_failed`` is false and no coverage metric exceeds its threshold;
    - ``line_coverage`` and ``ngram_coverage_<n>``, where characters in overlapping n-grams are counted once.

    A null or empty text has all-zero metrics and isn't kept. A value exactly at its threshold passes.
    """
    schema = (
        "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,"
        " base_failed boolean, kept boolean, line_coverage double"
    )
    schema += "".join(f", ngram_coverage_{n} double" for n in limits.max_ngram_coverage)
    return map_text_chunks(text, partial(_measure_chunk, limits=limits), schema)


def _measure_chunk(texts: pa.Array, limits: RepetitionThresholds) -> dict:
    words = Words(texts)
    lengths = pc.utf8_length(words.strings).to_numpy()
    n_words = np.diff(words.bounds)
    word_chars = words.sum_per_text(lengths)
    duplicates = _find_duplicate_ngrams(
        words, {_REPEAT_WINDOW, *limits.max_ngram_coverage}
    )

    starts, _ = duplicates[_REPEAT_WINDOW]
    n_repeat_words = words.sum_per_text(
        _build_coverage_mask(starts, _REPEAT_WINDOW, len(lengths))
    )
    base_failed = (n_words < limits.min_words) | (
        n_repeat_words > limits.max_repeat_share * n_words
    )
    n_dup_lines, line_coverage = _measure_duplicate_lines(texts)
    metrics = {
        "n_words": n_words,
        "word_chars": word_chars,
        "n_symbols": pc.count_substring_regex(texts, SYMBOL_PATTERN).to_numpy(),
        "n_dup_lines": n_dup_lines,
        "n_repeat_words": n_repeat_words,
        "base_failed": base_failed,
        "kept": ~base_failed & (line_coverage <= limits.max_line_coverage),
        "line_coverage": line_coverage,
    }
    for n, threshold in limits.max_ngram_coverage.items():
        starts, is_repeat = duplicates[n]
        repeated_chars = words.sum_per_text(
            lengths * _build_coverage_mask(starts[is_repeat], n, len(lengths))
        )
        metrics[f"ngram_coverage_{n}"] = coverage = repeated_chars / np.maximum(
            word_chars, 1
        )
        metrics["kept"] &= coverage <= threshold
    return metrics


def _find_duplicate_ngrams(
    words: Words, ngram_sizes: set[int]
) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """For each n, return the start offsets of n-grams duplicated within a text and a mask of non-first occurrences.

    An n-gram can only be duplicated if its prefix is, so each size checks only the offsets found for the previous size.
    """
    rolling_hash = RollingHash(
        splitmix64(words.strings.dictionary_encode().indices.to_numpy())
    )
    starts = np.arange(len(words.owners))
    duplicates = {}
    for n in sorted(ngram_sizes):
        starts = starts[starts + n <= words.bounds[words.owners[starts] + 1]]
        hashes = rolling_hash.of(starts, starts + n) + words.owners[starts].astype(
            np.uint64
        )
        order = np.argsort(hashes)
        starts = starts[order]
        run_starts = np.flatnonzero(mark_run_starts(hashes[order]))
        counts = np.diff(run_starts, append=len(starts))
        is_repeat = starts > np.repeat(np.minimum.reduceat(starts, run_starts), counts)
        is_duplicated = np.repeat(counts > 1, counts)
        starts = starts[is_duplicated]
        duplicates[n] = starts, is_repeat[is_duplicated]
    return duplicates


def _build_coverage_mask(starts: np.ndarray, n: int, n_words: int) -> np.ndarray:
    mask = np.zeros(n_words, bool)
    for offset in range(n):
        mask[starts + offset] = True
    return mask


def _measure_duplicate_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """For each text, return the number of lines that duplicate an earlier line and their fraction of line characters."""
    lines_per_text = pc.split_pattern(texts, "\n")
    non_blank = pc.not_equal(pc.ascii_trim_whitespace(lines_per_text.flatten()), "")
    lines = lines_per_text.flatten().filter(non_blank)
    text_ids = pc.list_parent_indices(lines_per_text).filter(non_blank).to_numpy()
    _, first_indices = np.unique(
        text_ids * len(lines) + lines.dictionary_encode().indices.to_numpy(),
        return_index=True,
    )
    is_repeat = np.ones(len(lines), bool)
    is_repeat[first_indices] = False
    lengths = pc.utf8_length(lines).to_numpy()
    n_dup_lines, repeated_chars, total_chars = (
        np.bincount(text_ids, x, len(texts))
        for x in (is_repeat, lengths * is_repeat, lengths)
    )
    return n_dup_lines, repeated_chars / np.maximum(total_chars, 1)


def repetition_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repetition metrics and whether it passes the filters for use as training data."""
    documents = read_table(spark, data_dir, "documents")
    return documents.select("doc_id", measure_repetition("text").alias("found")).select(
        "doc_id", "found.*"
    )
