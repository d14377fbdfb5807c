"""Language identification with hyperdimensional profiles.

Each letter maps to a random vector of +1 and -1. A trigram binds its three letter vectors by rotating each by its
position and multiplying them elementwise. A text vector is the bundle (sum) of its trigrams, and a language prototype
is the bundle of its texts. Texts are assigned to the prototype with the highest cosine similarity (Joshi, Halseth and
Kanerva, "Language Geometry Using Random Indexing", 2016). Vectors are hashed from code points, so there is no fixed
alphabet.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payloom.llm.batches import iter_chunks, map_text_chunks, sanitize_text
from payloom.llm.corpus import in_fold, read_table
from payloom.llm.hashing import splitmix64
from payloom.llm.words import CodePoints

UNDETERMINED = "und"
MAX_LANGUAGES = 1000

_CODE_BITS = 21
_TRIGRAM_BATCH_SIZE = 512


@dataclass(frozen=True)
class LanguageProfiles:
    """The learned languages, sorted by name, with a unit-norm prototype vector for each."""

    languages: tuple[str, ...]
    prototypes: np.ndarray


def fit_profiles(
    docs: DataFrame, *, text: str = "text", lang: str = "lang", dimensions: int = 2048
) -> LanguageProfiles:
    """Aggregate all labelled texts into one prototype vector per language.

    Each task emits one integer vector per language, so the result is independent of partitioning. Rows with a null
    label or no letters are ignored, and duplicate rows are counted each time. Raises ``ValueError`` if there are more
    than ``MAX_LANGUAGES`` distinct labels.
    """
    if dimensions < 1 or dimensions % 64:
        raise ValueError("dimensions must be a positive multiple of 64")
    labelled = docs.select(
        F.col(lang).cast("string").alias("lang"), sanitize_text(text).alias("text")
    ).dropna()
    partial_sums = labelled.mapInArrow(
        partial(_bundle_partition, dimensions=dimensions),
        "lang string, bundle array<long>",
    )
    totals = (
        partial_sums.select("lang", F.posexplode("bundle"))
        .groupBy("lang", "pos")
        .agg(F.sum("col").alias("sum"))
    )
    table = (
        totals.limit(MAX_LANGUAGES * dimensions + 1)
        .toArrow()
        .sort_by([("lang", "ascending"), ("pos", "ascending")])
    )
    if len(table) > MAX_LANGUAGES * dimensions:
        raise ValueError(f"{lang} has more than {MAX_LANGUAGES} values")

    bundles = table["sum"].to_numpy().reshape(-1, dimensions)
    norms = np.linalg.norm(bundles, axis=1)
    nonzero_rows = np.flatnonzero(norms)
    languages = tuple(table["lang"].take(nonzero_rows * dimensions).to_pylist())
    return LanguageProfiles(
        languages, bundles[nonzero_rows] / norms[nonzero_rows, None]
    )


def detect_language(text: Column | str, profiles: LanguageProfiles) -> Column:
    """Return a struct of the predicted language (``lang_pred``) and its cosine similarity (``score``, 0 to 1).

    Ties resolve to the first language by name. Null texts and texts with no letters are ``UNDETERMINED`` with
    score 0, as is every text if ``profiles`` is empty.
    """
    return map_text_chunks(
        text,
        partial(_classify_chunk, profiles=profiles),
        "lang_pred string, score double",
    )


def filter_known_languages(
    docs: DataFrame,
    profiles: LanguageProfiles,
    *,
    text: str = "text",
    min_score: float = 0.08,
) -> DataFrame:
    """Keep the rows whose text scores at least ``min_score`` for a learned language, preserving all columns.

    Unrelated vectors have a cosine similarity of about 1 / sqrt(dimensions); the default threshold is 3.6 times that.
    Null texts and texts with no letters are always dropped. If ``profiles`` is empty, all other rows are kept.
    """
    if not profiles.languages:
        return docs.filter(F.col(text).rlike(r"\p{L}"))
    predictions = docs.select(
        F.struct("*").alias("row"), detect_language(text, profiles).alias("found")
    )
    is_known = (F.col("found.lang_pred") != UNDETERMINED) & (
        F.col("found.score") >= min_score
    )
    return predictions.filter(is_known).select("row.*")


def _bundle_partition(
    batches: Iterator[pa.RecordBatch], dimensions: int
) -> Iterator[pa.RecordBatch]:
    sums = defaultdict(int)
    for batch in batches:
        for chunk in iter_chunks(batch["text"]):
            labels = batch["lang"][chunk].dictionary_encode()
            bundles = bundle(
                batch["text"][chunk], labels.indices.to_numpy(), dimensions
            )
            for language, vector in zip(
                labels.dictionary.to_pylist(), bundles, strict=True
            ):
                sums[language] += vector.astype(np.int64)
    if sums:
        yield pa.record_batch({"lang": list(sums), "bundle": list(sums.values())})


def _classify_chunk(texts: pa.Array, profiles: LanguageProfiles) -> dict:
    if not profiles.languages:
        return {"lang_pred": [UNDETERMINED] * len(texts), "score": np.zeros(len(texts))}
    bundles = bundle(texts, np.arange(len(texts)), profiles.prototypes.shape[1])
    dot_products = np.einsum("td,ld->tl", bundles, profiles.prototypes)
    similarities = dot_products.max(axis=1) / np.maximum(
        np.linalg.norm(bundles, axis=1), 1
    )
    has_letter = np.array([any(map(str.isalpha, text)) for text in texts.to_pylist()])
    return {
        "lang_pred": np.where(
            has_letter,
            np.array(profiles.languages, object)[dot_products.argmax(axis=1)],
            UNDETERMINED,
        ),
        "score": np.where(has_letter, similarities.clip(0, 1), 0),
    }


def bundle(texts: pa.Array, group_ids: np.ndarray, dimensions: int) -> np.ndarray:
    """Sum the trigram vectors of ``texts`` into one vector per zero-based group id.

    One trigram is centred on each letter, with words padded by a blank at both ends. A trigram occurring n times in a
    text has weight floor(1 + log2(n)), so that repeated words don't dominate. Each distinct trigram is encoded only
    once, then added to all groups by matrix multiplication.
    """
    letters = CodePoints(texts, digits=False)
    codes = letters.codes.astype(np.int64)
    is_letter = codes[1:-1] != 0
    trigrams = pa.array(
        ((codes[:-2] << _CODE_BITS | codes[1:-1]) << _CODE_BITS | codes[2:])[is_letter]
    )
    trigrams = trigrams.dictionary_encode()
    text_ids = np.repeat(np.arange(len(texts)), np.diff(letters.bounds))[1:-1][
        is_letter
    ]
    pairs, counts = np.unique(
        trigrams.indices.to_numpy().astype(np.int64) * len(texts) + text_ids,
        return_counts=True,
    )
    columns, rows, (_, weights) = (
        pairs // len(texts),
        group_ids[pairs % len(texts)],
        np.frexp(counts),
    )

    distinct_trigrams = trigrams.dictionary.to_numpy()
    n_groups = group_ids.max() + 1
    negative_sums = np.zeros((n_groups, dimensions))
    for offset in range(0, len(distinct_trigrams), _TRIGRAM_BATCH_SIZE):
        bits = _bind_trigrams(
            distinct_trigrams[offset : offset + _TRIGRAM_BATCH_SIZE], dimensions
        )
        batch = slice(*np.searchsorted(columns, [offset, offset + len(bits)]))
        group_weights = np.bincount(
            rows[batch] * len(bits) + columns[batch] - offset,
            weights[batch],
            n_groups * len(bits),
        )
        negative_sums += group_weights.astype(np.float32).reshape(
            n_groups, -1
        ) @ bits.astype(np.float32)
    return np.bincount(rows, weights, n_groups)[:, None] - 2 * negative_sums


def _bind_trigrams(trigrams: np.ndarray, dimensions: int) -> np.ndarray:
    """Encode trigrams as bit vectors. A set bit represents -1, so elementwise multiplication becomes XOR."""
    packed_bits = np.zeros((len(trigrams), dimensions // 8), np.uint8)
    for position in range(3):
        codes = (trigrams >> (position * _CODE_BITS)) & ((1 << _CODE_BITS) - 1)
        vectors = splitmix64(
            codes[:, None] * dimensions + np.arange(dimensions // 64)
        ).view(np.uint8)
        packed_bits ^= np.roll(vectors, position, axis=1)
    return np.unpackbits(packed_bits, axis=1)


def language_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with profiles fitted on 80% of the corpus; the rest are flagged ``held_out``."""
    documents = read_table(spark, data_dir, "documents")
    held_out = in_fold(0, 5)
    prediction = detect_language("text", fit_profiles(documents.filter(~held_out)))
    return documents.select("doc_id", prediction.alias("found")).select(
        "doc_id", held_out.alias("held_out"), "found.*"
    )
