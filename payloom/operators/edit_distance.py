"""Find all string pairs within an edit distance of two, without a cross join.

Each string is split into six segments. Two edits affect at most two segments, so a matching pair is identical
once some two segments are masked, and can be found by an equi-join on the remainder. If many strings share a
remainder, such as a long common suffix, the masked segments are split recursively, since they must also be
within two edits. Once the masked part is short, strings are bucketed by its variants with up to two characters
deleted (symmetric delete), at least one of which a matching pair shares. No step introduces false negatives.
"""

from collections.abc import Iterator
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payloom.operators.frames import union_all
from payloom.operators.joins import join_per_key, salted_join
from payloom.settings import shuffle_partitions
from payloom.storage.files import is_small
from payloom.storage.scratch import materialize

_NUM_SEGMENTS = 6
_LONG_TEXT_THRESHOLD = 64

# Up to this many free (masked) characters, there are fewer deletion variants than segment variants.
_FREE_CHARS_THRESHOLD = 10

# Evaluates to -1 if the edit distance exceeds two.
_DISTANCE_EXPR = "levenshtein(a, b, 2)"

# How much longer the two free segments can be in the longer string of a pair. For adjacent segments
# only the sum matters, which also covers two edits within one segment.
_ADJACENT_LENGTH_DELTAS = ((0, 0), (1, 0), (1, 1))
_NON_ADJACENT_LENGTH_DELTAS = (*_ADJACENT_LENGTH_DELTAS, (0, 1), (1, -1))


def close_pairs(texts: DataFrame, crowd_size: int = 32) -> DataFrame:
    """Return all pairs ``a`` < ``b`` of ``text`` values with an ``edit_distance`` of 1 or 2.

    Buckets with more than ``crowd_size`` strings are split further. Splitting costs more for long strings, so
    beyond ten free characters the threshold grows quadratically. In both cases the work per string depends on
    its length rather than on the number of strings.
    """
    distinct_texts = materialize(texts.select("text").dropna().distinct())
    root_bucket = distinct_texts.selectExpr(
        "text", "0L AS bucket", "text AS free", "int(NULL) AS excess"
    )
    pairs = union_all(_generate_candidate_pairs(root_bucket, crowd_size))
    # Use explode because a filter would be pushed down below the distinct.
    return pairs.distinct().withColumn(
        "edit_distance", F.explode(F.expr(f"array_remove(array({_DISTANCE_EXPR}), -1)"))
    )


def _generate_candidate_pairs(texts: DataFrame, crowd_size: int) -> Iterator[DataFrame]:
    """Yield candidate pairs, including all matches that share a ``bucket`` and differ in their ``free`` characters."""
    # Each string explodes into dozens of variants, so use more partitions than the input size would suggest.
    spark = texts.sparkSession
    num_partitions = (
        spark.sparkContext.defaultParallelism
        if is_small(texts)
        else shuffle_partitions(spark)
    )
    variants = _split_by_segments(texts.repartition(num_partitions, "text"))
    bucket_sizes = (
        variants.filter("is_own")
        .groupBy("bucket", F.length("free").alias("width"))
        .count()
    )
    over_threshold = bucket_sizes.filter(
        f"count > {crowd_size} * greatest(1, pow(width / {_FREE_CHARS_THRESHOLD}, 2))"
    )
    oversized_buckets = materialize(
        over_threshold.selectExpr(
            "bucket", f"width > {_FREE_CHARS_THRESHOLD} AS is_wide"
        )
    )
    narrow_buckets = oversized_buckets.filter("NOT is_wide")
    wide_buckets = oversized_buckets.filter("is_wide")

    yield _find_pairs_in_buckets(
        join_per_key(variants, oversized_buckets, ["bucket"], "left_anti")
    )
    if not narrow_buckets.isEmpty():
        yield _find_pairs_in_buckets(
            _split_by_deletions(
                join_per_key(variants, narrow_buckets, ["bucket"], "left_semi")
            )
        )
    if not wide_buckets.isEmpty():
        wide_variants = (
            join_per_key(variants, wide_buckets, ["bucket"], "left_semi")
            .drop("is_own")
            .distinct()
        )
        yield from _generate_candidate_pairs(materialize(wide_variants), crowd_size)


def _split_by_segments(texts: DataFrame) -> DataFrame:
    """Generate a variant for each way to mask two segments of ``free``, hashing the rest into a finer ``bucket``.

    Segment boundaries follow the shorter string of a pair. ``is_own`` flags variants that use the string's own
    boundaries; the others probe for a shorter or shifted match. ``excess`` is the length difference, which the
    first split fixes for all recursive splits.
    """
    segment_structs = ", ".join(
        f"struct({i} AS i, {j} AS j, {delta_i} AS shift, {delta_i + delta_j} AS growth)"
        for i, j in combinations(range(_NUM_SEGMENTS), 2)
        for delta_i, delta_j in (
            _ADJACENT_LENGTH_DELTAS if j == i + 1 else _NON_ADJACENT_LENGTH_DELTAS
        )
    )

    def substr_expr(start: str, end: str) -> str:
        return f"substr(free, {start} + 1, {end} - {start})"

    return (
        texts.selectExpr("*", "length(free) AS n", f"inline(array({segment_structs}))")
        .filter("excess IS NULL OR growth = excess")
        .selectExpr(
            "*",
            f"i * (n - growth) DIV {_NUM_SEGMENTS} AS i_start",
            f"(i + 1) * (n - growth) DIV {_NUM_SEGMENTS} + shift AS i_end",
            f"j * (n - growth) DIV {_NUM_SEGMENTS} + shift AS j_start",
            f"(j + 1) * (n - growth) DIV {_NUM_SEGMENTS} + growth AS j_end",
        )
        .selectExpr(
            "text",
            "shift = 0 AND growth = 0 AS is_own",
            f"""xxhash64(bucket, n - growth, i, j, {substr_expr("0", "i_start")}, {substr_expr("i_end", "j_start")},
                         {substr_expr("j_end", "n")}) AS bucket""",
            f"concat({substr_expr('i_start', 'i_end')}, {substr_expr('j_start', 'j_end')}) AS free",
            "growth AS excess",
        )
    )


def _split_by_deletions(variants: DataFrame) -> DataFrame:
    """Refine buckets by hashing each variant of ``free`` with up to two characters deleted.

    A position past the end deletes nothing. Deletions within a run of one character yield duplicate variants.
    """
    bucket_expr = "xxhash64(bucket, overlay(overlay(free, '', q, 1), '', p, 1))"
    per_position_expr = (
        f"transform(sequence(p + 1, greatest(p, length(free)) + 1), q -> {bucket_expr})"
    )
    all_buckets_expr = f"array_distinct(flatten(transform(sequence(1, length(free) + 1), p -> {per_position_expr})))"
    return variants.withColumn("bucket", F.explode(F.expr(all_buckets_expr)))


def _find_pairs_in_buckets(variants: DataFrame) -> DataFrame:
    """Find pairs within two edits in each bucket. Long strings are compared on ``free`` here, and in full later."""
    texts = variants.withColumn(
        "free", F.when(F.length("text") > _LONG_TEXT_THRESHOLD, F.col("free"))
    )
    # Spark estimates the variants to be as small as the input, and would broadcast them without the merge hint.
    shorter_texts = (
        texts.filter("is_own")
        .selectExpr("bucket", "text AS other", "free AS other_free")
        .hint("merge")
    )
    return (
        salted_join(texts, shorter_texts, ["bucket"])
        .filter(
            "text != other AND coalesce(levenshtein(free, other_free, 2), levenshtein(text, other, 2)) >= 0"
        )
        .selectExpr("least(text, other) AS a", "greatest(text, other) AS b")
    )
