"""Tokenize a chunk of texts by splitting on either whitespace or non-word characters."""

import unicodedata

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from payloom.llm.hashing import RollingHash


class Words:
    """Words split on ASCII whitespace, flattened across all texts in a chunk.

    Attributes:
        strings: the words.
        owners: the index of each word's source text in the chunk.
        bounds: word offsets; the words of text ``i`` are ``bounds[i]:bounds[i + 1]``.
    """

    def __init__(self, texts: pa.Array):
        tokens = pc.ascii_split_whitespace(texts)
        is_non_empty = pc.not_equal(tokens.flatten(), "")
        self.strings = tokens.flatten().filter(is_non_empty)
        self.owners = pc.list_parent_indices(tokens).filter(is_non_empty).to_numpy()
        self.bounds = np.searchsorted(self.owners, np.arange(len(texts) + 1))

    def sum_per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum the per-word ``values`` for each text."""
        return np.bincount(self.owners, values, len(self.bounds) - 1)


class CodePoints:
    """The concatenated, case-folded code points of all texts, with word separators mapped to 0.

    Word characters are letters, combining marks and, optionally, digits. Each text is NFC-normalized and padded with
    a 0 at both ends. The code points of text ``i`` are ``codes[bounds[i]:bounds[i + 1]]``.
    """

    def __init__(self, texts: pa.Array, *, digits: bool):
        padded = [
            f" {unicodedata.normalize('NFC', text)} " for text in texts.to_pylist()
        ]
        raw_codes = np.frombuffer(
            "".join(padded).encode("utf-32-le"), np.uint32
        ).astype(np.intp)
        code_counts = np.bincount(raw_codes)
        casefold_lookup = np.zeros(len(code_counts), np.uint32)
        for code in np.flatnonzero(code_counts).tolist():
            if unicodedata.category(chr(code))[0] in ("LMN" if digits else "LM"):
                casefold_lookup[code] = ord(_fold_case(chr(code)))
        self.codes = casefold_lookup[raw_codes]
        self.bounds = np.cumsum([0, *map(len, padded)])


def _fold_case(character: str) -> str:
    """Map all case variants of a character, such as the two lowercase sigmas, to a single lowercase character."""
    folded = character.casefold()
    return folded if len(folded) == 1 else character.lower()[0]


class Terms:
    """Case-insensitive alphanumeric tokens, ignoring surrounding punctuation.

    ``owners`` and ``bounds`` have the same meaning as in ``Words``.
    """

    def __init__(self, texts: pa.Array):
        code_points = CodePoints(texts, digits=True)
        term_boundaries = np.flatnonzero(np.diff(code_points.codes != 0)) + 1
        self._starts = term_boundaries[::2]
        self._ends = term_boundaries[1::2]
        self._rolling = RollingHash(code_points.codes)
        self.bounds = np.searchsorted(self._starts, code_points.bounds)
        self.owners = np.repeat(np.arange(len(texts)), np.diff(self.bounds))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each term."""
        return self._rolling.of(self._starts, self._ends)

    def stem_hashes(self, length: int) -> np.ndarray:
        """Hash each term's first ``length`` characters, inverting the bits to distinguish stems from whole terms."""
        return ~self._rolling.of(
            self._starts, np.minimum(self._starts + length, self._ends)
        )
