"""Near-duplicate detection with MinHash LSH, without an all-pairs self-join within each bucket.

1. Documents with identical shingle sets are linked by fingerprint, and only the lowest id goes on to the next step.
2. Each LSH bucket forms a star graph centred on its lowest id. A document's full shingle set is compared with the few
   centres it collides with most often, so the number of candidate pairs is linear in the number of documents.
3. Two members of a bucket can match each other without matching the centre. If a bucket still spans multiple
   connected components, each member outside the largest becomes the centre of another star. These stars are evaluated
   inside tasks, in tiles of bounded size, and only edges that merge two components are emitted. The number of shingles
   a member shares with other components bounds the size of its possible matches. This prunes most members up front,
   such as pages that share only boilerplate.

The resulting groups are the same as those from an all-pairs comparison within every bucket.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from payloom.llm.corpus import read_table
from payloom.llm.hashing import find_matching_indices
from payloom.llm.minhash import SimilarityConfig, shingle_set, minhash_sketch
from payloom.operators.frames import first_per_key
from payloom.operators.graphs import connected_components
from payloom.operators.joins import join_per_key
from payloom.operators.windows import with_group_stats
from payloom.storage.scratch import materialize

_CENTRES_TRIED_FIRST = 3
_SIZE_CLASS_WIDTH = 0.01


def find_near_duplicate_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    id_column: str = "doc_id",
    text: str = "text",
    tile_shingles: int = 500_000,
) -> DataFrame:
    """Group near duplicates, returning ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    ``component_id`` is the lowest id in the connected component, and that document is marked ``kept``. The
    similarity threshold is inclusive. Null texts and texts with no words never match. Rows with a null id never match
    either; they are kept and have no component. Rows with the same id are treated as one document, which can match
    on any of their texts. Other columns are ignored, and empty input produces an empty result.

    ``tile_shingles`` is the number of shingles on each side of a tile. It bounds memory without affecting results.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.col(text).alias("text"))
    sketches = materialize(
        texts.select("id", minhash_sketch("text", similarity).alias("found")).select(
            "id", "found.*"
        )
    )
    valid_sketches = sketches.filter("id IS NOT NULL AND n_shingles > 0").drop(
        "n_shingles"
    )
    unique_sketches = materialize(
        first_per_key(valid_sketches, ["fingerprint"], [F.col("id")])
    )
    exact_matches = join_per_key(
        valid_sketches.selectExpr("fingerprint", "id AS a"),
        unique_sketches.selectExpr("fingerprint", "id AS b"),
        ["fingerprint"],
    )

    members = materialize(_find_candidate_buckets(unique_sketches))
    shingle_sets = materialize(
        _build_candidate_shingle_sets(texts, members, similarity)
    )
    edges = (
        exact_matches.filter("a != b")
        .select("a", "b")
        .unionByName(_verify_star_edges(members, shingle_sets, similarity))
    )
    components = connected_components(materialize(edges))

    unresolved = _find_unresolved_members(members, components, shingle_sets, similarity)
    if not unresolved.isEmpty():
        missing_edges = _find_missing_edges(
            unresolved, shingle_sets, similarity, tile_shingles
        )
        components = connected_components(
            materialize(components.toDF("a", "b").unionByName(missing_edges))
        )

    labelled = _with_component(sketches.select("id", "n_shingles"), components)
    return labelled.selectExpr(
        "id AS doc_id",
        "n_shingles",
        "component AS component_id",
        "id <=> component AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return the rows of ``docs`` that ``find_near_duplicate_groups`` marks as kept, with all their columns.

    If multiple rows share a kept id, only the first is retained, ordered by their JSON representation.
    """
    groups = find_near_duplicate_groups(
        docs, similarity, id_column=id_column, text=text
    )
    id_counts = groups.filter("doc_id IS NOT NULL").groupBy("doc_id", "kept").count()
    duplicate_ids = materialize(id_counts.filter("NOT kept OR count > 1"))
    rows = docs.select(F.col(id_column).alias("doc_id"), F.struct("*").alias("row"))
    deduplicated = join_per_key(rows, duplicate_ids, ["doc_id"], "left_anti")
    if not duplicate_ids.filter("kept").isEmpty():
        repeated_id_rows = join_per_key(
            rows, duplicate_ids.filter("kept"), ["doc_id"], "left_semi"
        )
        deduplicated = deduplicated.unionByName(
            first_per_key(repeated_id_rows, ["doc_id"], [F.to_json("row")])
        )
    return deduplicated.select("row.*")


def _find_candidate_buckets(unique_sketches: DataFrame) -> DataFrame:
    """Return ``id``, ``bucket`` and ``centre`` (the bucket's lowest id) for members of multi-document buckets."""
    members = unique_sketches.select("id", F.explode("buckets").alias("bucket"))
    id_bounds = {"centre": F.min("id"), "last": F.max("id")}
    return (
        with_group_stats(members, ["bucket"], id_bounds)
        .filter("centre < last")
        .drop("last")
    )


def _build_candidate_shingle_sets(
    texts: DataFrame, members: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Recompute shingle sets for candidates only. Sets are larger than the text, so they aren't stored for all rows."""
    candidates = join_per_key(
        texts, materialize(members.select("id").distinct()), ["id"], "left_semi"
    ).distinct()
    shingle_sets = candidates.select(
        "id", shingle_set("text", similarity.shingle_words).alias("shingles")
    )
    return shingle_sets.withColumn("size", F.size("shingles").cast("long")).filter(
        "size > 0"
    )


def _verify_star_edges(
    members: DataFrame, shingle_sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    collision_counts = members.filter("id != centre").groupBy("id", "centre").count()
    rank = F.row_number().over(
        Window.partitionBy("id").orderBy(F.desc("count"), "centre")
    )
    edges = collision_counts.withColumn("rank", rank).filter(
        F.col("rank") <= _CENTRES_TRIED_FIRST
    )
    # Join the centre's shingles last so that AQE sees the true size of a skewed partition and splits it.
    centres = shingle_sets.selectExpr(
        "id AS centre", "shingles AS centre_shingles", "size AS centre_size"
    )
    pairs = edges.join(shingle_sets, "id").join(centres, "centre")
    overlap = F.size(F.array_intersect("shingles", "centre_shingles")).cast("long")
    verified_pairs = pairs.filter(
        similarity.holds(overlap, F.col("size") + F.col("centre_size") - overlap)
    )
    return verified_pairs.selectExpr("id AS a", "centre AS b")


def _with_component(rows: DataFrame, components: DataFrame) -> DataFrame:
    labelled = rows.join(components.withColumnRenamed("node", "id"), "id", "left")
    return labelled.withColumn("component", F.coalesce("component", "id"))


def _find_unresolved_members(
    members: DataFrame,
    components: DataFrame,
    shingle_sets: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Find members of multi-component buckets that could still match a document in another component.

    Buckets are merged by ``anchor``, their largest component. A large component occupies a bucket in every band, so
    merging avoids processing its members once per band.
    """
    labelled = _with_component(members, components)
    largest = F.min_by("component", F.struct(-F.col("count"), "component"))
    by_bucket = labelled.groupBy("bucket", "component").count().groupBy("bucket")
    mixed_buckets = materialize(
        by_bucket.agg(largest.alias("anchor"), F.count("*").alias("groups")).filter(
            "groups > 1"
        )
    )
    anchor_members = materialize(
        join_per_key(labelled, mixed_buckets, ["bucket"])
        .select("anchor", "id", "component")
        .distinct()
    )

    documents = shingle_sets.join(
        anchor_members.select("id", "component").distinct(), "id"
    )
    shingles = documents.select(
        "id", "component", "size", F.explode("shingles").alias("shingle")
    )
    shingle_flags = shingles.groupBy("shingle").agg(
        (F.min("component") < F.max("component")).alias("in_several")
    )
    shared_shingles = shingles.join(
        shingle_flags.filter("in_several").hint("rebalance"), "shingle", "left_semi"
    )
    candidates = (
        shared_shingles.groupBy("id", "size")
        .count()
        .filter(similarity.holds(F.col("count"), F.col("size")))
    )
    return materialize(
        anchor_members.join(candidates.withColumnRenamed("count", "shareable"), "id")
    )


def _find_missing_edges(
    unresolved: DataFrame,
    shingle_sets: DataFrame,
    similarity: SimilarityConfig,
    tile_shingles: int,
) -> DataFrame:
    """For each anchor, compare members outside the anchor component with members of compatible size, tile by tile."""
    size = F.col("size")
    is_centre = F.col("is_centre")
    min_match_size = F.greatest(F.floor(size * similarity.threshold), F.lit(1))
    max_match_size = F.round(F.col("shareable") * (1 + 1 / similarity.threshold) - size)
    match_size_classes = F.explode(
        F.sequence(_size_class(min_match_size), _size_class(max_match_size))
    )
    centres = unresolved.filter("component != anchor").select(
        "*", match_size_classes, F.lit(True)
    )
    candidates = unresolved.withColumns(
        {"size_class": _size_class(size), "is_centre": F.lit(False)}
    ).union(centres)

    def count_blocks(is_centre_side: Column) -> Column:
        return F.ceil(
            F.when(is_centre_side, F.col("centre_shingles")).otherwise(
                F.col("member_shingles")
            )
            / tile_shingles
        )

    stats = {
        "centre_shingles": F.sum(F.when(is_centre, size)),
        "member_shingles": F.sum(F.when(~is_centre, size)),
        "first": F.min("component"),
        "last": F.max("component"),
    }
    with_stats = with_group_stats(candidates, ["anchor", "size_class"], stats)
    eligible = with_stats.filter(
        "centre_shingles > 0 AND member_shingles > 0 AND first < last"
    ).join(shingle_sets, ["id", "size"])
    eligible = eligible.withColumn(
        "own", F.pmod(F.xxhash64("id"), count_blocks(is_centre))
    )
    tiled = eligible.withColumn(
        "other", F.explode(F.sequence(F.lit(0), count_blocks(~is_centre) - 1))
    ).selectExpr(
        "anchor",
        "size_class",
        "IF(is_centre, own, other) AS centre_block",
        "IF(is_centre, other, own) AS member_block",
        "is_centre",
        "component",
        "shingles",
    )
    schema = unresolved.selectExpr("component AS a", "component AS b").schema
    by_tile = tiled.groupBy("anchor", "size_class", "centre_block", "member_block")
    return by_tile.applyInArrow(lambda tile: _find_tile_edges(tile, similarity), schema)


def _size_class(size: Column) -> Column:
    return F.floor(F.log(size) / _SIZE_CLASS_WIDTH)


def _find_tile_edges(tile: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    """Return a spanning forest of the tile's centre-to-member matches, counting overlaps with an inverted index."""
    components = tile["component"].combine_chunks().dictionary_encode()
    labels = components.indices.to_numpy().copy()
    shingle_sets = tile["shingles"].combine_chunks()
    shingles = shingle_sets.flatten().to_numpy()
    row_ids = pc.list_parent_indices(shingle_sets).to_numpy()
    sizes = np.bincount(row_ids, minlength=len(labels))
    is_centre = tile["is_centre"].to_numpy()

    member_positions = np.flatnonzero(~is_centre[row_ids])
    order = member_positions[np.argsort(shingles[member_positions])]
    index_shingles = shingles[order]
    index_row_ids = row_ids[order]
    edges = []
    for centre in np.flatnonzero(is_centre):
        postings, _ = find_matching_indices(
            index_shingles, shingle_sets[centre].values.to_numpy()
        )
        overlaps = np.bincount(index_row_ids[postings], minlength=len(labels))
        is_match = similarity.holds(overlaps, sizes + sizes[centre] - overlaps)
        labels_to_merge = np.setdiff1d(labels[is_match], labels[centre])
        edges += [(labels[centre], label) for label in labels_to_merge]
        labels[np.isin(labels, labels_to_merge)] = labels[centre]
    endpoints = np.array(edges, np.int64).reshape(-1, 2)
    return pa.table(
        {
            "a": components.dictionary.take(endpoints[:, 0]),
            "b": components.dictionary.take(endpoints[:, 1]),
        }
    )


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using a Jaccard threshold of 0.8 on word bigrams."""
    return find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"), SimilarityConfig(shingle_words=2)
    )
