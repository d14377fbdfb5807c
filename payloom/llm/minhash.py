"""Word shingling and MinHash locality-sensitive hashing (LSH).

Signatures need only one hash per shingle: the hash range is split into bins, and each bin keeps its minimum (Li,
Owen and Zhang, "One Permutation Hashing", 2012). An empty bin copies the first non-empty bin in its own probe
sequence (Shrivastava, "Optimal Densification for Fast and Accurate Minwise Hashing", 2017).
"""

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column

from payloom.llm.batches import map_text_chunks
from payloom.llm.hashing import RollingHash, splitmix64, mark_run_starts
from payloom.llm.words import Words


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Attributes:
        shingle_words: number of words per shingle. A shorter text has one shingle, and a text with no words has none.
        threshold: minimum Jaccard similarity for two shingle sets to count as near duplicates.
        band_width: number of bins per band, all of which must match for two signatures to share a bucket.
        miss_rate: false negative rate for a pair exactly at the threshold; determines the number of bands.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    band_width: int = 6
    miss_rate: float = 1e-6

    def __post_init__(self):
        if not (
            0 < self.threshold <= 1
            and 0 < self.miss_rate < 1
            and min(self.shingle_words, self.band_width) > 0
        ):
            raise ValueError(f"{self} is out of range")

    @property
    def bands(self) -> int:
        """The number of LSH bands. Each text is assigned to one bucket per band."""
        if self.threshold == 1:
            return 1
        return math.ceil(
            math.log(self.miss_rate) / math.log1p(-(self.threshold**self.band_width))
        )

    def holds(
        self, intersection_size: Column | np.ndarray, union_size: Column | np.ndarray
    ) -> Column | np.ndarray:
        """Check whether the Jaccard similarity meets the threshold, using exact integer arithmetic."""
        numerator, denominator = (
            Fraction(self.threshold).limit_denominator(10_000).as_integer_ratio()
        )
        return intersection_size * denominator >= union_size * numerator


def compute_shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes. ASCII letters are lowercased first."""
    words = Words(pc.ascii_lower(texts))
    encoded = words.strings.dictionary_encode()
    vocabulary = encoded.dictionary.cast(pa.large_binary()).to_pylist()
    word_hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64)[
        encoded.indices.to_numpy()
    ]
    starts = np.arange(len(word_hashes))
    hashes = RollingHash(word_hashes).of(
        starts, np.minimum(starts + shingle_words, words.bounds[words.owners + 1])
    )

    shingle_sets = []
    for start, end in zip(
        words.bounds[:-1].tolist(), words.bounds[1:].tolist(), strict=True
    ):
        n_shingles = max(end - start - shingle_words + 1, 1) if end > start else 0
        sorted_hashes = np.sort(hashes[start : start + n_shingles])
        shingle_sets.append(sorted_hashes[mark_run_starts(sorted_hashes)])
    return shingle_sets


class OnePermutationHasher:
    """Computes MinHash signatures of ``n_bins`` values. Each value's collision probability is the Jaccard similarity."""

    def __init__(self, n_bins: int):
        self._bins = np.arange(n_bins)
        sort_keys = splitmix64(np.arange(n_bins * n_bins)).reshape(n_bins, n_bins)
        np.fill_diagonal(sort_keys, 0)
        # _probes[i] is bin i's probe sequence, starting with itself; _attempts[j, i] is bin j's position in it.
        self._probes = np.argsort(sort_keys, axis=1).astype(np.uint16)
        self._attempts = np.ascontiguousarray(
            np.argsort(self._probes, axis=1).T, np.uint16
        )

    def signature(self, sorted_hashes: np.ndarray) -> np.ndarray:
        """Return the densified signature of a sorted, non-empty set of hashes."""
        bins = ((sorted_hashes >> 32) * len(self._bins) >> 32).astype(np.intp)
        is_bin_min = mark_run_starts(bins)
        filled_bins = bins[is_bin_min]
        min_hashes = np.zeros(len(self._bins), np.uint64)
        min_hashes[filled_bins] = sorted_hashes[is_bin_min]
        return min_hashes[
            self._probes[self._bins, self._attempts[filled_bins].min(axis=0)]
        ]


def minhash_sketch(text: Column | str, similarity: SimilarityConfig) -> Column:
    """Return a struct of ``n_shingles``, the shingle set's 128-bit ``fingerprint`` and LSH ``buckets`` (one per band).

    Null texts and texts with no words have no shingles and no buckets.
    """
    hasher = OnePermutationHasher(similarity.bands * similarity.band_width)
    schema = "n_shingles long, fingerprint binary, buckets array<long>"
    return map_text_chunks(
        text, partial(_sketch_chunk, similarity=similarity, hasher=hasher), schema
    )


def _sketch_chunk(
    texts: pa.Array, similarity: SimilarityConfig, hasher: OnePermutationHasher
) -> dict:
    shingle_sets = compute_shingle_sets(texts, similarity.shingle_words)
    shape = (similarity.bands, similarity.band_width)
    weights = splitmix64(np.arange(math.prod(shape))).reshape(shape) | 1

    def compute_buckets(shingles: np.ndarray) -> np.ndarray:
        return (
            (hasher.signature(shingles).reshape(shape) * weights)
            .sum(axis=1)
            .view(np.int64)
        )

    return {
        "n_shingles": [len(shingles) for shingles in shingle_sets],
        "fingerprint": [
            xxhash.xxh3_128_digest(shingles.tobytes()) for shingles in shingle_sets
        ],
        "buckets": [
            compute_buckets(shingles) if len(shingles) else []
            for shingles in shingle_sets
        ],
    }


def shingle_set(text: Column | str, shingle_words: int) -> Column:
    """Return the hashes of a text's distinct shingles as an array of longs."""

    def shingle_chunk(texts: pa.Array) -> dict:
        return {
            "shingles": [
                shingles.view(np.int64)
                for shingles in compute_shingle_sets(texts, shingle_words)
            ]
        }

    return map_text_chunks(text, shingle_chunk, "shingles array<long>")["shingles"]
