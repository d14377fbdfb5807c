"""Vectorized 64-bit hashing that is deterministic across processes. All arithmetic wraps on overflow."""

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_INVERSE_BASE = pow(_BASE, -1, 1 << 64)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash integers with the bijective SplitMix64 output function."""
    mixed = values.astype(np.uint64) + np.uint64(_BASE)
    mixed = (mixed ^ (mixed >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> 27)) * np.uint64(0x94D049BB133111EB)
    return mixed ^ (mixed >> 31)


class RollingHash:
    """Polynomial rolling hash that hashes any window of a sequence in O(1) after O(n) preprocessing."""

    def __init__(self, values: np.ndarray):
        self._sums = np.zeros(len(values) + 1, np.uint64)
        terms = _compute_powers(_BASE, len(values))
        terms *= values
        np.cumsum(terms, out=self._sums[1:])
        self._shifts = _compute_powers(_INVERSE_BASE, len(values) + 1)

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return the position-independent hash of ``values[start:end]`` for each (start, end) pair."""
        return splitmix64(
            (self._sums[ends] - self._sums[starts]) * self._shifts[starts]
        )


def _compute_powers(base: int, count: int) -> np.ndarray:
    powers = np.full(count, base, np.uint64)
    return np.cumprod(powers, out=powers)


def mark_run_starts(sorted_values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(sorted_values), bool)
    np.not_equal(sorted_values[1:], sorted_values[:-1], out=is_run_start[1:])
    return is_run_start


def find_matching_indices(
    sorted_keys: np.ndarray, query_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return index arrays ``i`` and ``j`` covering every pair where ``sorted_keys[i] == query_keys[j]``."""
    starts = np.searchsorted(sorted_keys, query_keys)
    counts = np.searchsorted(sorted_keys, query_keys, "right") - starts
    match_indices = np.repeat(
        starts - (np.cumsum(counts) - counts), counts
    ) + np.arange(counts.sum())
    return match_indices, np.repeat(np.arange(len(query_keys)), counts)
