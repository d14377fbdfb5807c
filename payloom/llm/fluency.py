"""Text likelihood scoring with a neural language model trained on the corpus itself.

Texts are ASCII-lowercased, split on ASCII whitespace and terminated with an end token. A log-bilinear model predicts
each token from the previous two. Every token that meets a minimum count gets its own embeddings, which are added to
those of its suffix; the vocabulary size is not capped. Rare and unseen tokens are represented by their suffix alone.
A suffix's probability is divided among its rare tokens in proportion to their smoothed counts, with one extra share
reserved for unseen tokens, so probabilities sum to 1.

Counts are exact and cover every token. Counts of modelled and other frequent tokens are sent to the tasks; the long
tail stays in a table and is looked up with a join.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from payloom.llm.batches import iter_chunks, map_text_chunks, sanitize_text
from payloom.llm.corpus import in_fold, read_table
from payloom.llm.hashing import splitmix64
from payloom.llm.log_bilinear import LogBilinear, Scorer, Trainer, init_log_bilinear
from payloom.llm.words import Words
from payloom.operators.joins import salted_join
from payloom.storage.scratch import materialize

SMOOTHING = 0.1

# Tokens are ASCII-lowercased, so none can collide with this sentinel.
_END_TOKEN = "END"
_MAX_COMMON_TOKEN_LENGTH = 64
_CHUNK_BYTES = 1 << 21
_COUNTING_CHUNK_BYTES = 1 << 23
# Parameter updates are shuffled in blocks of this many parameters.
_BLOCK_SIZE = 1 << 15
# Updates are summed as fixed-point integers in this unit, so the result is independent of task order.
_PARAMETER_UNIT = 2.0**-40

# DuckDB SQL equivalent of the counts and unigram score in ``fluency_report``. Requires a ``crc32`` function.
UNIGRAM_SCORES_SQL = r"""
WITH tokens AS (
    SELECT doc_id, crc32(doc_id::VARCHAR) % 10 = 0 AS held_out, unnest(list_append(regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'), ' ')) AS token
    FROM documents
), counts AS (
    SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known,
    (SELECT coalesce(sum(c), 0)::BIGINT FROM counts) AS train_tokens,
    sum(log10(coalesce(c, 0) + 0.1))
        - count(*) * (SELECT log10(coalesce(sum(c), 0) + 0.1 * (count(*) + 1)) FROM counts) AS base_score
FROM tokens LEFT JOIN counts USING (token)
GROUP BY doc_id, held_out
"""


@dataclass(frozen=True)
class LanguageModelConfig:
    """Language model hyperparameters.

    Attributes:
        common_tokens: how many token counts to send to tasks, if fewer tokens are modelled. Does not affect results.
        min_count: the minimum count for a token to get its own target and context embeddings.
        endings: the number of hash buckets for token suffixes (the last three bytes).
        dimensions: the embedding size.
        epochs: the number of passes over the training data.
    """

    common_tokens: int = 200_000
    min_count: int = 5
    endings: int = 1 << 18
    dimensions: int = 16
    epochs: int = 1


@dataclass(frozen=True)
class Vocabulary:
    """A model's symbols: one per modelled token, one per observed suffix bucket, and one for all unseen buckets.

    Attributes:
        tokens: the most frequent tokens by descending count. The first ``modelled`` have their own symbols.
        counts: the count of each entry in ``tokens``.
        total: the total token count of the corpus; ``distinct`` is the number of unique tokens.
        endings: maps each suffix bucket to its index among the suffix symbols.
        masses: the smoothed count of each symbol.
    """

    tokens: pa.Array
    counts: np.ndarray
    modelled: int
    total: int
    distinct: int
    endings: np.ndarray
    masses: np.ndarray

    def endings_of(self, tokens: pa.StringArray) -> np.ndarray:
        """Return the suffix index of each token."""
        return self.endings[_hash_suffixes(tokens, len(self.endings))]

    def shared_rows(self) -> np.ndarray:
        """Return the embedding row that each symbol shares during training with all symbols of the same suffix."""
        suffix_indices = np.arange(len(self.masses) - self.modelled)
        return len(self.masses) + np.append(
            self.endings_of(self.tokens[: self.modelled]), suffix_indices
        )

    def look_up(self, tokens: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's frequency rank and symbol. Tokens not in ``self.tokens`` get rank ``len(self.tokens)``."""
        encoded = tokens.strings.dictionary_encode()
        dict_indices = (
            pc.index_in(self.tokens, encoded.dictionary).fill_null(-1).to_numpy()
        )
        ranks = np.full(len(encoded.dictionary), len(self.tokens))
        ranks[dict_indices[dict_indices >= 0]] = np.flatnonzero(dict_indices >= 0)
        symbols = np.where(
            ranks < self.modelled,
            ranks,
            self.modelled + self.endings_of(encoded.dictionary),
        )
        return ranks.take(encoded.indices), symbols.take(encoded.indices)


@dataclass(frozen=True)
class LanguageModel:
    """A trained language model. ``counts`` holds the ``count`` of every ``token``, materialized in scratch storage."""

    counts: DataFrame
    vocabulary: Vocabulary
    network: LogBilinear


def fit_language_model(
    docs: DataFrame,
    config: LanguageModelConfig = LanguageModelConfig(),
    *,
    text: str = "text",
) -> LanguageModel:
    """Count all tokens in ``docs`` and train a language model on them.

    In each epoch, every partition trains a model replica, and the replicas are averaged, weighted by token count.
    The result is deterministic for a given partitioning, and a failed task can be retried on its own. Null texts are
    treated as empty, duplicate rows are counted each time, and ties in token count are broken lexicographically.
    """
    texts = docs.select(sanitize_text(text).alias("text"))
    partial_counts = texts.mapInArrow(
        _count_partition_tokens, "token string, count long"
    )
    counts = materialize(
        partial_counts.groupBy("token").agg(F.sum("count").alias("count"))
    )
    vocabulary = _build_vocabulary(counts, config)
    model_factory = partial(_init_model, vocabulary, config.dimensions)
    network = model_factory()
    for epoch in range(config.epochs if vocabulary.total else 0):
        train_fn = partial(
            _train_partition, vocabulary=vocabulary, start=model_factory, epoch=epoch
        )
        updates = texts.mapInArrow(
            train_fn, "first long, weight double, changed binary, amounts binary"
        )
        avg_updates = materialize(
            updates.groupBy("first").applyInArrow(
                _average_updates, "first long, amounts binary"
            )
        )
        for offset, delta_bytes in avg_updates.toLocalIterator():
            block = network.parameters[offset : offset + _BLOCK_SIZE]
            block += np.frombuffer(delta_bytes, np.float16, len(block))
        model_factory = partial(network.with_parameters, network.parameters)
    embedding_rows = np.stack(
        [np.arange(len(vocabulary.masses)), vocabulary.shared_rows()]
    )
    return LanguageModel(
        counts, vocabulary, network.summed(embedding_rows, embedding_rows)
    )


def score_texts(
    docs: DataFrame,
    model: LanguageModel,
    *,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Score every row of ``docs``, including rows with duplicate or null ids. Other input columns are ignored.

    The output has ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``, the text's log10
    probability under the smoothed unigram baseline (``base_score``) and the model (``score``), and the model's
    ``perplexity``. A null or empty text has only the end token. A model trained on no data scores every text 0.
    """
    schema = "n_tokens long, base_score double, score double, tail array<string>"
    # A broadcast is stored once per worker; a large closure is held both serialized and deserialized per task.
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        (model.vocabulary, Scorer(model.network))
    )

    def score_chunk(texts: pa.Array) -> dict:
        return _score(texts, *broadcast_model.value)

    scored = docs.select(
        F.col(id_column).alias("doc_id"),
        map_text_chunks(text, score_chunk, schema, _CHUNK_BYTES).alias("found"),
    )
    scored = materialize(
        scored.select(F.monotonically_increasing_id().alias("row"), "doc_id", "found.*")
    )

    # Long-tail tokens were scored as unseen. Join their counts and add the same correction to both scores.
    tail_counts = salted_join(
        scored.select("row", F.explode("tail").alias("token")), model.counts, ["token"]
    )
    gain = F.sum(F.log10(1 + F.col("count") / SMOOTHING))
    corrections = tail_counts.groupBy("row").agg(
        F.count("*").alias("n_seen"), gain.alias("gain")
    )
    joined = (
        scored.withColumn("n_tail", F.size("tail"))
        .drop("tail")
        .join(corrections, "row", "left")
    )
    return joined.selectExpr(
        "doc_id",
        "n_tokens",
        "n_tokens - n_tail + coalesce(n_seen, 0) AS n_known",
        f"{model.vocabulary.total}L AS train_tokens",
        "base_score + coalesce(gain, 0) AS base_score",
        "score + coalesce(gain, 0) AS score",
    ).withColumn("perplexity", F.expr("pow(10, -score / n_tokens)"))


def _build_vocabulary(counts: DataFrame, config: LanguageModelConfig) -> Vocabulary:
    frequent = _get_most_frequent_tokens(counts, config)
    tokens = frequent["token"].combine_chunks()
    token_counts = frequent["count"].to_numpy()
    n_modelled = int((token_counts >= config.min_count).sum())

    by_suffix = counts.mapInArrow(
        partial(_hash_partition_suffixes, classes=config.endings),
        "ending int, count long",
    )
    rare_count = F.when(F.col("count") < config.min_count, F.col("count"))
    stats = by_suffix.groupBy("ending").agg(
        F.sum("count"),
        F.count("*"),
        F.zeroifnull(F.sum(rare_count)),
        F.count(rare_count),
    )
    buckets, total, distinct, rare_total, rare_distinct = (
        c.to_numpy() for c in stats.toArrow().sort_by("ending").columns
    )
    suffix_indices = np.full(config.endings, len(buckets), np.int32)
    suffix_indices[buckets] = np.arange(len(buckets))
    masses = (
        np.concatenate(
            [token_counts[:n_modelled], rare_total + SMOOTHING * rare_distinct, [0]]
        )
        + SMOOTHING
    )
    return Vocabulary(
        tokens,
        token_counts,
        n_modelled,
        int(total.sum()),
        int(distinct.sum()),
        suffix_indices,
        masses,
    )


def _get_most_frequent_tokens(
    counts: DataFrame, config: LanguageModelConfig
) -> pa.Table:
    """Return the modelled tokens and the most frequent short tokens, by descending count.

    The count cutoff comes from a histogram, so only the selected tokens are collected to the driver.
    """
    is_short = F.octet_length("token") <= _MAX_COMMON_TOKEN_LENGTH
    histogram = (
        counts.filter(is_short).groupBy("count").agg(F.count("*").alias("tokens"))
    )
    cumulative = histogram.withColumn(
        "tokens", F.sum("tokens").over(Window.orderBy(F.desc("count")))
    )
    cutoff = (
        cumulative.filter(F.col("tokens") > config.common_tokens)
        .agg(F.max("count"))
        .first()[0]
        or 0
    )
    frequent = counts.filter(
        (F.col("count") >= config.min_count) | is_short & (F.col("count") > cutoff)
    )
    return frequent.toArrow().sort_by([("count", "descending"), ("token", "ascending")])


def _init_model(vocabulary: Vocabulary, dimensions: int) -> LogBilinear:
    masses = vocabulary.masses
    return init_log_bilinear(
        masses / masses.sum(), len(masses) - vocabulary.modelled, dimensions
    )


def _build_examples(tokens: Words, symbols: np.ndarray) -> np.ndarray:
    """Return the two context symbols and the target symbol for each token, left-padding texts with end tokens."""
    prev1 = np.roll(symbols, 1)
    prev2 = np.roll(prev1, 1)
    prev2[tokens.bounds[:-1]] = symbols[-1]
    return np.stack([prev2, prev1, symbols])


def _tokenize(texts: pa.Array) -> Words:
    lowercased = pc.ascii_lower(texts).cast(pa.string())
    return Words(pc.binary_join_element_wise(lowercased, _END_TOKEN, " "))


def _hash_suffixes(tokens: pa.StringArray, classes: int) -> np.ndarray:
    if not len(tokens):
        return np.zeros(0, np.int32)
    _, offsets, data = tokens.buffers()
    offsets = np.frombuffer(offsets, np.int32)[
        tokens.offset : tokens.offset + len(tokens) + 1
    ]
    suffixes = np.zeros(len(tokens), np.uint32)
    for from_end in (1, 2, 3):
        suffixes = suffixes << 8 | np.frombuffer(data, np.uint8).take(
            np.maximum(offsets[1:] - from_end, offsets[:-1])
        )
    return ((splitmix64(suffixes) >> 32) * classes >> 32).astype(np.int32)


def _count_partition_tokens(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in iter_chunks(batch["text"], _COUNTING_CHUNK_BYTES):
            token_counts = _tokenize(batch["text"][chunk]).strings.value_counts()
            yield pa.record_batch(token_counts.flatten(), names=["token", "count"])
    # The Python worker is reused, so free Arrow memory for the model.
    pa.default_memory_pool().release_unused()


def _hash_partition_suffixes(
    batches: Iterator[pa.RecordBatch], classes: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        buckets = _hash_suffixes(batch["token"].cast(pa.string()), classes)
        yield pa.record_batch({"ending": buckets, "count": batch["count"]})


def _train_partition(
    batches: Iterator[pa.RecordBatch],
    vocabulary: Vocabulary,
    start: Callable[[], LogBilinear],
    epoch: int,
) -> Iterator[pa.RecordBatch]:
    """Train on one partition and yield, for each updated block, a bitmask of changed parameters and their deltas."""
    model, n_tokens = start(), 0
    trainer = Trainer(
        model,
        vocabulary.shared_rows(),
        seed=epoch << 32 | TaskContext.get().partitionId(),
    )
    for batch in batches:
        for chunk in iter_chunks(batch["text"], _CHUNK_BYTES):
            tokens = _tokenize(batch["text"][chunk])
            trainer.learn(_build_examples(tokens, vocabulary.look_up(tokens)[1]))
            n_tokens += len(tokens.strings)
    del trainer
    pa.default_memory_pool().release_unused()
    initial_params = start().parameters
    for offset in range(0, len(initial_params), _BLOCK_SIZE):
        deltas = (
            model.parameters[offset : offset + _BLOCK_SIZE]
            - initial_params[offset : offset + _BLOCK_SIZE]
        )
        if (changed := deltas != 0).any():
            mask = np.packbits(changed).tobytes()
            delta_bytes = deltas[changed].astype(np.float16).tobytes()
            row = {
                "first": offset,
                "weight": n_tokens / vocabulary.total,
                "changed": mask,
                "amounts": delta_bytes,
            }
            yield pa.RecordBatch.from_pylist([row])


def _average_updates(changes: pa.Table) -> pa.Table:
    sums = np.zeros(_BLOCK_SIZE, np.int64)
    for weight, mask, deltas in zip(
        changes["weight"], changes["changed"], changes["amounts"], strict=True
    ):
        weighted = np.frombuffer(deltas.as_py(), np.float16).astype(np.float64) * (
            weight.as_py() / _PARAMETER_UNIT
        )
        sums[
            np.flatnonzero(np.unpackbits(np.frombuffer(mask.as_py(), np.uint8)))
        ] += weighted.round().astype(np.int64)
    return pa.table(
        {
            "first": changes["first"][:1],
            "amounts": [(sums * _PARAMETER_UNIT).astype(np.float16).tobytes()],
        }
    )


def _score(texts: pa.Array, vocabulary: Vocabulary, scorer: Scorer) -> dict:
    tokens = _tokenize(texts)
    ranks, symbols = vocabulary.look_up(tokens)
    log_counts = np.log10(np.append(vocabulary.counts, 0)[ranks] + SMOOTHING)
    log_total = math.log10(vocabulary.total + SMOOTHING * (vocabulary.distinct + 1))
    log_p_symbol = scorer.log_probabilities(
        _build_examples(tokens, symbols)
    ) / math.log(10)
    log_p_token_given_symbol = log_counts - np.log10(vocabulary.masses[symbols])
    tail_indices = np.flatnonzero(ranks == len(vocabulary.tokens))
    offsets = pa.array(np.searchsorted(tail_indices, tokens.bounds), pa.int32())
    return {
        "n_tokens": np.diff(tokens.bounds),
        "base_score": tokens.sum_per_text(log_counts - log_total),
        "score": tokens.sum_per_text(log_p_symbol + log_p_token_given_symbol),
        "tail": pa.ListArray.from_arrays(offsets, tokens.strings.take(tail_indices)),
    }


def fluency_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a model trained on 90% of the corpus; the rest are flagged ``held_out``."""
    documents = read_table(spark, data_dir, "documents")
    held_out = in_fold(0, 10)
    scores = score_texts(documents, fit_language_model(documents.filter(~held_out)))
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])
