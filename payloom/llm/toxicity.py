"""Score texts for toxicity with a factorization machine over hashed terms.

Unlike a linear model, it can learn feature interactions: an insult combined with a mention of a group can be toxic
even if neither is alone. A term is a case-insensitive run of letters and digits, or its first five characters as an
approximate stem. Counts use BM25 saturation and length normalization, so length alone doesn't raise a score.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payloom.llm.batches import map_text_chunks
from payloom.llm.corpus import in_fold, read_table
from payloom.llm.factorization_machine import (
    FactorizationMachine,
    SparseRows,
    TrainingConfig,
    fit_factorization_machine,
)
from payloom.llm.words import Terms
from payloom.operators.frames import first_per_key
from payloom.storage.scratch import materialize

TOXICITY_THRESHOLD = 0.7

_HASH_BITS = 20
_STEM_LENGTH = 5
# BM25 parameters: k1, b, and the typical document length in terms.
_SATURATION = 1.2
_LENGTH_WEIGHT = 0.75
_USUAL_LENGTH = 300


@dataclass(frozen=True)
class ToxicityModel:
    """A factorization machine with one feature per hash bucket."""

    machine: FactorizationMachine


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    config: TrainingConfig = TrainingConfig(),
    *,
    max_rows_per_class: int = 6000,
) -> ToxicityModel:
    """Train a model on ``docs`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``toxic`` as 0 or 1).

    Up to ``max_rows_per_class`` documents per class are sampled by id hash. Their sparse feature matrix is collected
    to the driver without feature selection, since a term that is uninformative alone may matter in an interaction.

    Null ids, null labels and extra columns are ignored. Rows are deduplicated by id, keeping the maximum text, and an
    id is toxic if any of its labels is. With no labelled documents every score is 0.5; with a single class, scores
    tend toward that class.
    """
    sample_df = materialize(_sample_labelled_docs(docs, labels, max_rows_per_class))
    table = (
        sample_df.select(
            "doc_id", "toxic", _extract_term_features("text").alias("terms")
        )
        .toArrow()
        .sort_by("doc_id")
    )
    terms = table["terms"].combine_chunks()
    columns, weights = (values.to_numpy() for values in terms.flatten().flatten())
    features = SparseRows(
        pc.list_parent_indices(terms).to_numpy(),
        columns,
        weights,
        len(terms),
        1 << _HASH_BITS,
    )
    return ToxicityModel(
        fit_factorization_machine(features, table["toxic"].to_numpy(), config)
    )


def score_toxicity(text: Column | str, model: ToxicityModel) -> Column:
    """Return a toxicity score from 0 to 1 for the whole text, assuming balanced classes.

    Null or empty text gets the same score as text with no known terms.
    """

    def score_chunk(texts: pa.Array) -> dict:
        return {
            "score": model.machine.probabilities(_build_term_matrix(texts)).round(12)
        }

    return map_text_chunks(text, score_chunk, "score double")["score"]


def _sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_rows_per_class: int
) -> DataFrame:
    texts_df = docs.select("doc_id", "text")
    valid_labels_df = labels.select("doc_id", F.col("toxic").cast("boolean")).dropna()
    doc_labels_df = valid_labels_df.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    doc_labels_df = materialize(
        doc_labels_df.join(texts_df.select("doc_id").distinct(), "doc_id", "left_semi")
    )
    class_counts = dict(doc_labels_df.groupBy("toxic").count().collect())
    id_hash = F.xxhash64("doc_id")

    def sample_class(toxic: bool) -> DataFrame:
        """Take the lowest id hashes, prefiltering so that no task collects candidates from every partition."""
        fraction = (2 * max_rows_per_class + 100) / class_counts.get(toxic, 1)
        candidates_df = doc_labels_df.filter(
            (F.col("toxic") == toxic) & (id_hash < (fraction - 0.5) * 2.0**64)
        )
        return candidates_df.orderBy(id_hash, "doc_id").limit(max_rows_per_class)

    sample_df = texts_df.join(
        F.broadcast(sample_class(True).unionByName(sample_class(False))), "doc_id"
    )
    return first_per_key(sample_df, ["doc_id"], [F.desc("text")])


def _extract_term_features(text: str) -> Column:
    def featurize_chunk(texts: pa.Array) -> dict:
        matrix = _build_term_matrix(texts)
        entries = pa.StructArray.from_arrays(
            [matrix.columns, matrix.values], ["bucket", "weight"]
        )
        offsets = pa.array(
            np.searchsorted(matrix.rows, np.arange(len(texts) + 1)), pa.int32()
        )
        return {"terms": pa.ListArray.from_arrays(offsets, entries)}

    return map_text_chunks(
        text, featurize_chunk, "terms array<struct<bucket: int, weight: float>>"
    )["terms"]


def _build_term_matrix(texts: pa.Array) -> SparseRows:
    """Build a sparse matrix of term weights with one row per text and one column per hash bucket."""
    terms = Terms(texts)
    hashes = np.stack([terms.hashes(), terms.stem_hashes(_STEM_LENGTH)]) >> (
        64 - _HASH_BITS
    )
    rows = np.tile(terms.owners, 2)
    columns = hashes.ravel().astype(np.int32)
    flat_indices, counts = np.unique(rows << _HASH_BITS | columns, return_counts=True)
    rows, columns = np.divmod(flat_indices, 1 << _HASH_BITS)
    length_norm = _SATURATION * (
        1 - _LENGTH_WEIGHT + _LENGTH_WEIGHT * np.diff(terms.bounds) / _USUAL_LENGTH
    )
    weights = counts / (counts + length_norm[rows])
    return SparseRows(
        rows,
        columns.astype(np.int32),
        weights.astype(np.float32),
        len(texts),
        1 << _HASH_BITS,
    )


def toxicity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a model trained on two thirds of the documents; the rest are marked ``held_out``."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = in_fold(1, 3)
    model = fit_toxicity(
        docs, read_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    scored_df = docs.select(
        "doc_id",
        is_held_out.alias("held_out"),
        score_toxicity("text", model).alias("score"),
    )
    return scored_df.withColumn(
        "predicted", (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    )
