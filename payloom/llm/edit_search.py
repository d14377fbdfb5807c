"""Find text passages within a small word-level edit distance of given items.

The CGK embedding is a random walk over a sequence: each step emits the current word, and a random bit derived from the
step and the word decides whether to advance. Walks over similar sequences diverge at an edit but stay aligned once
they resynchronize, so a small edit distance becomes a small Hamming distance (Chakraborty, Goldenberg and Koucký,
"Streaming Algorithms for Embedding and Computing Edit Distance in the Low Distance Regime", 2016). A few sampled
positions of the embedding form a locality-sensitive hashing (LSH) bucket key, and walks are repeated until the target
recall is reached. Every item that shares a bucket with a text window is then verified by exact edit distance.

Items too short for this method, and excerpts of longer items, are looked up by word n-gram hash.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from payloom.llm.hashing import RollingHash, find_matching_indices, mark_run_starts
from payloom.llm.words import Terms

WHOLE = "whole"
SHORT = "short"
PARTIAL = "partial"

_SAMPLED_POSITIONS = 5
# A walk advances with probability 1/2, so it averages two steps per word.
_STEPS_PER_WORD = 2
# Walks over long sequences rarely resynchronize, so long items are indexed in segments. If the full item is within
# the allowed edit ratio, then so is at least one segment.
_MAX_SEGMENT_LENGTH = 32
# Segments up to this multiple of the shortest segment's length share its window size.
_SIZE_SPREAD = 1.3
_TRIALS = 2000
_MAX_REPETITIONS = 2048
_WINDOW_BATCH_SIZE = 256


@dataclass(frozen=True)
class MatchTolerance:
    """Thresholds and target recall for approximate matching.

    Attributes:
        max_edit_share: maximum word insertions, deletions and substitutions, as a fraction of the item's length.
        recall: probability of finding a passage at the maximum edit distance. Exact matches are always found.
        min_words: shorter items may be common phrases, so they must match exactly and are reported separately.
        excerpt_words: number of consecutive item words that count as a partial match. A segment within the allowed
            edit ratio also counts.
    """

    max_edit_share: float = 0.2
    recall: float = 0.99
    min_words: int = 5
    excerpt_words: int = 13

    def __post_init__(self):
        if not (
            0 <= self.max_edit_share < 0.5
            and 0 < self.recall < 1
            and min(self.min_words, self.excerpt_words) > 0
        ):
            raise ValueError(f"{self} is out of range")

    def edits(self, n_words: int) -> int:
        """Return the maximum edit distance allowed for a sequence of ``n_words`` words."""
        return int(n_words * self.max_edit_share + 1e-9)


@dataclass(frozen=True)
class Walks:
    """Independent CGK random walks.

    ``coins`` holds random multipliers with shape (steps, walks). ``places`` holds the sampled embedding positions
    with shape (samples, walks).
    """

    coins: np.ndarray
    places: np.ndarray

    @classmethod
    def draw(cls, width: int, n_walks: int) -> "Walks":
        """Generate walks over windows of ``width`` words, seeded deterministically from the arguments."""
        rng = np.random.default_rng([width, n_walks])
        multipliers = (
            rng.integers(0, 1 << 64, (_STEPS_PER_WORD * width, n_walks), np.uint64) | 1
        )
        return cls(
            multipliers,
            rng.integers(0, len(multipliers), (_SAMPLED_POSITIONS, n_walks)),
        )

    @classmethod
    def calibrated(cls, width: int, length: int, tolerance: MatchTolerance) -> "Walks":
        """Return enough walks to reach the target recall on random ``length``-word segments with maximum edits."""
        rng = np.random.default_rng(length)
        originals = rng.integers(1, 1 << 64, (_TRIALS, 2 * length), np.uint64)
        edited = _apply_random_edits(originals, length, tolerance.edits(length), rng)
        n_walks = 16
        while n_walks <= _MAX_REPETITIONS:
            walks = cls.draw(width, n_walks)
            collisions = walks.keys(originals[:, :width]) == walks.keys(
                edited[:, :width]
            )
            meets_recall = (
                np.logical_or.accumulate(collisions, axis=0).mean(axis=1)
                >= tolerance.recall
            )
            if meets_recall.any():
                return cls(
                    walks.coins[:, : meets_recall.argmax() + 1],
                    walks.places[:, : meets_recall.argmax() + 1],
                )
            n_walks *= 2
        raise ValueError(f"{_MAX_REPETITIONS} walks don't reach {tolerance}")

    def keys(self, windows: np.ndarray) -> np.ndarray:
        """Compute a bucket key per walk and row of word hashes. Walks that pass the end stay on the zero padding."""
        padded = np.pad(windows, ((0, 0), (0, 1)))
        positions = np.tile(
            np.arange(len(padded)) * padded.shape[1], (self.coins.shape[1], 1)
        )
        keys = np.zeros(positions.shape, np.uint64)
        for step, multipliers in enumerate(self.coins):
            step_hashes = padded.take(positions) * multipliers[:, None]
            is_sampled = (self.places == step).any(axis=0)
            keys[is_sampled] += step_hashes[is_sampled]
            positions += (step_hashes >> 63).view(np.int64)
        return keys + self.coins[0][:, None]


def _apply_random_edits(
    rows: np.ndarray, length: int, n_edits: int, rng: np.random.Generator
) -> np.ndarray:
    """Apply ``n_edits`` random deletions, substitutions or insertions to the first ``length`` words of each row."""
    columns = np.arange(rows.shape[1])
    for _ in range(n_edits):
        position = rng.integers(0, length, (len(rows), 1))
        shift = rng.integers(-1, 2, (len(rows), 1))
        rows = np.take_along_axis(
            rows, (columns - shift * (columns >= position)).clip(0, columns[-1]), axis=1
        )
        rows = np.where(
            (columns == position) & (shift >= 0),
            rng.integers(1, 1 << 64, position.shape, np.uint64),
            rows,
        )
    return rows


def least_edits(pattern: Sequence[int], text: Sequence[int]) -> int:
    """Return the exact minimum edit distance between ``pattern`` and any passage of ``text``.

    Each column of the dynamic programming matrix is stored as two bit masks, for its positive and negative vertical
    deltas (Myers, "A Fast Bit-Vector Algorithm for Approximate String Matching", 1999).
    """
    match_masks = defaultdict(int)
    for row, word in enumerate(pattern):
        match_masks[word] |= 1 << row
    full_mask = (1 << len(pattern)) - 1
    last_bit = 1 << (len(pattern) - 1)
    vert_pos = full_mask
    vert_neg = 0
    distance = len(pattern)
    min_distance = len(pattern)
    for word in text:
        match_or_neg = match_masks.get(word, 0) | vert_neg
        diag_zero = (((match_or_neg & vert_pos) + vert_pos) ^ vert_pos) | match_or_neg
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        distance += bool(horiz_pos & last_bit) - bool(horiz_neg & last_bit)
        min_distance = min(min_distance, distance)
        vert_pos = (horiz_neg << 1 | ~(diag_zero | horiz_pos << 1)) & full_mask
        vert_neg = diag_zero & horiz_pos << 1 & full_mask
    return min_distance


class Match(NamedTuple):
    """A match between a text and an item, each identified by its index."""

    text: int
    item: int
    edits: int | None


class _Segment(NamedTuple):
    length: int
    item: int
    offset: int


class _BucketIndex:
    """An LSH index over segments of similar length. The segments must be sorted by length."""

    def __init__(
        self,
        segments: list[_Segment],
        items: list[np.ndarray],
        tolerance: MatchTolerance,
    ):
        self.width = segments[0].length
        self.max_edits = tolerance.edits(segments[-1].length)
        self._pieces = segments
        self._walks = Walks.calibrated(self.width, segments[-1].length, tolerance)
        windows = np.array(
            [
                items[segment.item][segment.offset :][: self.width]
                for segment in segments
            ]
        )
        keys = np.concatenate(
            [
                self._walks.keys(windows[batch]).T
                for batch in _iter_window_batches(len(windows))
            ]
        )
        order = np.argsort(keys, axis=None)
        self._keys = keys.ravel()[order]
        self._holders = (order // keys.shape[1]).astype(np.int32)

    def candidates(
        self, words: np.ndarray, rolling_hash: RollingHash, starts: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield items that share a bucket with a window at ``starts``, each with its implied start positions."""
        hashes = rolling_hash.of(starts, starts + self.width)
        order = np.argsort(hashes)
        starts, hashes = starts[order], hashes[order]
        unique_hashes, first_indices = np.unique(hashes, return_index=True)
        for batch in _iter_window_batches(len(unique_hashes)):
            keys = self._walks.keys(
                words[starts[first_indices[batch], None] + np.arange(self.width)]
            )
            index_hits, query_hits = find_matching_indices(self._keys, keys.ravel())
            segment_indices = self._holders[index_hits]
            window_hashes = unique_hashes[batch][query_hits % keys.shape[1]]
            for segment_idx in np.unique(segment_indices).tolist():
                occurrences, _ = find_matching_indices(
                    hashes, np.unique(window_hashes[segment_indices == segment_idx])
                )
                yield self._pieces[segment_idx].item, starts[
                    occurrences
                ] - self._pieces[segment_idx].offset


def _iter_window_batches(n_windows: int) -> Iterator[slice]:
    return (
        slice(start, start + _WINDOW_BATCH_SIZE)
        for start in range(0, n_windows, _WINDOW_BATCH_SIZE)
    )


class _NgramIndex:
    """An exact-match index of all ``width``-word n-grams in the items selected by ``item_mask``."""

    def __init__(
        self, terms: Terms, rolling_hash: RollingHash, item_mask: np.ndarray, width: int
    ):
        self.width = width
        self._hashes, self._holders = self._distinct(
            terms, rolling_hash, np.flatnonzero(item_mask[terms.owners])
        )

    def search(
        self, terms: Terms, rolling_hash: RollingHash, starts: np.ndarray
    ) -> set[tuple[int, int]]:
        """Return the (text, item) index pairs that share an n-gram beginning at one of ``starts``."""
        hashes, text_indices = self._distinct(terms, rolling_hash, starts)
        index_hits, query_hits = find_matching_indices(self._hashes, hashes)
        return set(
            zip(
                text_indices[query_hits].tolist(),
                self._holders[index_hits].tolist(),
                strict=True,
            )
        )

    def _distinct(
        self, terms: Terms, rolling_hash: RollingHash, starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return sorted n-gram hashes, deduplicated per text, and their text indices.

        N-grams that cross a text boundary are skipped.
        """
        starts = starts[starts + self.width <= terms.bounds[terms.owners[starts] + 1]]
        hashes = rolling_hash.of(starts, starts + self.width)
        order = np.argsort(hashes, kind="stable")
        hashes = hashes[order]
        text_indices = terms.owners[starts[order]].astype(np.int32)
        is_first = mark_run_starts(hashes) | mark_run_starts(text_indices)
        return hashes[is_first], text_indices[is_first]


class ItemIndex:
    """A search index over items, each represented as a sequence of word hashes."""

    def __init__(self, terms: Terms, tolerance: MatchTolerance):
        self._tolerance = tolerance
        words = terms.hashes()
        self._items = np.split(words, terms.bounds[1:-1])
        self._pair_bits = (32 * len(words) + 1).bit_length()
        self._known_pairs = np.zeros(1 << self._pair_bits, bool)
        self._known_pairs[self._pair_slots(words)] = True

        length_groups = []
        for segment in sorted(self._pieces()):
            if (
                not length_groups
                or segment.length > _SIZE_SPREAD * length_groups[-1][0].length
            ):
                length_groups.append([])
            length_groups[-1].append(segment)
        self._sizes = [
            _BucketIndex(segments, self._items, tolerance) for segments in length_groups
        ]

        lengths = np.diff(terms.bounds)
        rolling_hash = RollingHash(words)
        is_short = lengths < tolerance.min_words
        self._excerpts = _NgramIndex(
            terms, rolling_hash, ~is_short, tolerance.excerpt_words
        )
        self._short = [
            _NgramIndex(terms, rolling_hash, lengths == size, size)
            for size in np.unique(lengths[is_short])
            if size
        ]

    def search(self, terms: Terms) -> list[Match]:
        """Return only the ``WHOLE`` matches from ``findings``."""
        return self.findings(terms)[WHOLE]

    def findings(self, terms: Terms) -> dict[str, list[Match]]:
        """Return all matches, grouped by kind and sorted by text and item.

        ``WHOLE`` matches include the edit distance of the closest passage, and ``SHORT`` matches are exact. A match is
        ``PARTIAL``, with no edit distance, if the text contains an excerpt or segment but not the full item.
        """
        words = terms.hashes()
        padded = np.pad(
            words,
            (
                0,
                max(
                    _MAX_SEGMENT_LENGTH,
                    self._tolerance.min_words,
                    self._tolerance.excerpt_words,
                ),
            ),
        )
        unseen_bigram_cumsum = np.concatenate(
            [[0], np.cumsum(~self._known_pairs[self._pair_slots(padded)])]
        )

        def find_candidate_starts(width: int, max_edits: int) -> np.ndarray:
            """Return the starts of windows that could match, given that each edit adds at most two unseen bigrams."""
            return np.flatnonzero(
                unseen_bigram_cumsum[width - 1 :][: len(words)]
                - unseen_bigram_cumsum[: len(words)]
                <= 2 * max_edits
            )

        rolling_hash = RollingHash(padded)
        candidates = defaultdict(list)
        for index in self._sizes:
            for item_idx, starts in index.candidates(
                padded,
                rolling_hash,
                find_candidate_starts(index.width, index.max_edits),
            ):
                candidates[item_idx].append(starts)
        min_edits, partial_matches = self._verify(terms, words, candidates)
        partial_matches |= self._excerpts.search(
            terms, rolling_hash, find_candidate_starts(self._excerpts.width, 0)
        )
        short_matches = (
            pair
            for index in self._short
            for pair in index.search(
                terms, rolling_hash, find_candidate_starts(index.width, 0)
            )
        )
        return {
            WHOLE: sorted(Match(*pair, edits) for pair, edits in min_edits.items()),
            SHORT: sorted(Match(*pair, 0) for pair in short_matches),
            PARTIAL: sorted(
                Match(*pair, None) for pair in partial_matches - min_edits.keys()
            ),
        }

    def _verify(
        self, terms: Terms, words: np.ndarray, candidates: dict[int, list[np.ndarray]]
    ) -> tuple[dict, set]:
        """Return the minimum edit distance per (text, item) pair within tolerance, and the segment-only matches."""
        min_edits, partial_matches = {}, set()
        for item_idx, starts in candidates.items():
            item_words = self._items[item_idx].tolist()
            max_edits = self._tolerance.edits(len(item_words))
            segments = [
                item_words[offset:end]
                for offset, end in _iter_segment_bounds(len(item_words))
            ]
            for start, end in _iter_candidate_regions(
                np.unique(np.concatenate(starts)), len(item_words), len(words)
            ):
                for text_idx in range(terms.owners[start], terms.owners[end - 1] + 1):
                    passage = words[
                        max(start, terms.bounds[text_idx]) : min(
                            end, terms.bounds[text_idx + 1]
                        )
                    ].tolist()
                    edits = least_edits(item_words, passage)
                    if edits <= min_edits.get((text_idx, item_idx), max_edits):
                        min_edits[text_idx, item_idx] = edits
                    elif len(segments) > 1 and any(
                        self._holds(passage, segment) for segment in segments
                    ):
                        partial_matches.add((text_idx, item_idx))
        return min_edits, partial_matches

    def _holds(self, passage: list[int], segment: list[int]) -> bool:
        return least_edits(segment, passage) <= self._tolerance.edits(len(segment))

    def _pieces(self) -> Iterator[_Segment]:
        for item_idx, words in enumerate(self._items):
            if len(words) >= self._tolerance.min_words:
                for offset, end in _iter_segment_bounds(len(words)):
                    yield _Segment(end - offset, item_idx, offset)

    def _pair_slots(self, words: np.ndarray) -> np.ndarray:
        return ((words[:-1] * 3 + words[1:]) >> (64 - self._pair_bits)).view(np.int64)


def _iter_segment_bounds(length: int) -> Iterator[tuple[int, int]]:
    """Yield the (start, end) offsets of each segment in an item of ``length`` words."""
    n_segments = -(-length // _MAX_SEGMENT_LENGTH)
    return pairwise(length * i // n_segments for i in range(n_segments + 1))


def _iter_candidate_regions(
    starts: np.ndarray, length: int, n_words: int
) -> Iterator[tuple[int, int]]:
    """Yield the (start, end) regions to verify for a ``length``-word item beginning near the sorted ``starts``."""
    for cluster in np.split(starts, np.flatnonzero(np.diff(starts) > 2 * length) + 1):
        yield max(int(cluster[0]) - length, 0), min(
            int(cluster[-1]) + 2 * length, n_words
        )
