"""Detect and redact credentials using known patterns, plus entropy checks for strings that match no pattern."""

import math
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payloom.llm.batches import map_text_chunks
from payloom.llm.corpus import read_table

ENTROPY = "entropy"

# Known secret formats: kind -> (regex, minimum length of its ``value`` group).
SECRET_PATTERNS = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?(?P<value>[A-Za-z0-9+/_.=-]+)""",
        8,
    ),
    "access": (r"(?P<value>AKIA[A-Z0-9]+)", 16),
    "hex": (r"(?P<value>[0-9a-f]{32,})", 32),
}

# High-entropy strings that are not secrets.
DEFAULT_ALLOW_LIST = (
    r"[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}",  # UUIDs
    r"(?:[A-Z]?[a-z]{2,}+|[0-9]++(?![a-z])|[+/_=-])++",  # words, numbers, identifiers and paths
    r"[A-Z_-]+",  # constants and uppercase words
    r"sha(?:1|256|384|512)-.*",  # package and script checksums
    r"(?i).*(?:example|placeholder|changeme|abcdefgh|0123456789).*",  # sample values and alphabets
)


@dataclass(frozen=True)
class CharacterClass:
    """A character set used to encode keys. A run is flagged if any ``window`` has at least ``min_bits`` of entropy.

    A shorter run of at least ``min_length`` is treated as one window, with the threshold scaled to the same fraction
    of its maximum possible entropy.
    """

    characters: str
    window: int
    min_bits: float
    min_length: int = 16

    @property
    def candidates(self) -> str:
        """Regex matching runs that are long enough for an entropy check."""
        return f"[{self.characters}]{{{min(self.min_length, self.window)},}}"

    def looks_random(self, candidate: str) -> bool:
        """Return whether a candidate reaches the entropy threshold for its length."""
        window_size, threshold = min(len(candidate), self.window), self.min_bits
        if window_size < self.window:
            threshold *= math.log(window_size, self.window)
        return any(
            entropy >= threshold
            for entropy in iter_window_entropies(candidate, window_size)
        )


# Base64, base32 and its variants, and hexadecimal. At least 95% of random windows reach each threshold.
DEFAULT_CLASSES = (
    CharacterClass("A-Za-z0-9+/_=-", window=24, min_bits=3.95),
    CharacterClass("A-Z0-9", window=20, min_bits=3.45),
    CharacterClass("0-9a-fA-F", window=20, min_bits=3.0),
)


@dataclass(frozen=True)
class SecretRules:
    """Settings for entropy-based detection and for redaction.

    Attributes:
        classes: character classes whose runs are checked for entropy, broadest first.
        allow_list: regexes that exempt fully matching strings from the entropy check. They never suppress a match
            of a known pattern.
        placeholder: replacement for each secret in the redacted text.
    """

    classes: Sequence[CharacterClass] = DEFAULT_CLASSES
    allow_list: Sequence[str] = DEFAULT_ALLOW_LIST
    placeholder: str = "[REDACTED]"


class Span(NamedTuple):
    """The location of a detected secret, as code point offsets; ``end`` is exclusive."""

    kind: str
    start: int
    end: int


def detect_secrets(text: Column | str, rules: SecretRules = SecretRules()) -> Column:
    """Return a struct of the secret ``spans`` and the ``redacted`` text, which is null if no secrets are found.

    A known pattern's span covers the whole match, including the name in an assignment. Spans of different kinds may
    overlap. They are sorted by start offset, then in ``SECRET_PATTERNS`` order with ``ENTROPY`` last. Null or empty
    text has no spans.
    """
    schema = (
        "spans array<struct<kind: string, start: long, end: long>>, redacted string"
    )
    return map_text_chunks(text, partial(_scan_chunk, rules=rules), schema)


def redact_secrets(
    docs: DataFrame, rules: SecretRules = SecretRules(), *, text: str = "text"
) -> DataFrame:
    """Redact secrets in the ``text`` column, keeping all rows and columns of ``docs``. Null text stays null."""
    return docs.withColumn(
        text, F.coalesce(detect_secrets(text, rules)["redacted"], text)
    )


def _scan_chunk(texts: pa.Array, rules: SecretRules) -> dict:
    """Scan a chunk for secrets, prefiltering with one Arrow regex pass so that few texts need a full scan."""
    patterns = [pattern for pattern, _ in SECRET_PATTERNS.values()] + [
        char_class.candidates for char_class in rules.classes
    ]
    has_candidate = pc.match_substring_regex(
        texts, "|".join(patterns).replace("?P<value>", "?:")
    )
    spans = [[]] * len(texts)
    redacted = [None] * len(texts)
    for row in np.flatnonzero(has_candidate.to_numpy(zero_copy_only=False)):
        text = texts[row].as_py()
        if row_spans := find_spans(text, rules):
            spans[row], redacted[row] = row_spans, _redact(
                text, row_spans, rules.placeholder
            )
    return {"spans": spans, "redacted": redacted}


def find_spans(text: str, rules: SecretRules) -> list[Span]:
    """Find the secrets in one text. A high-entropy run is reported whole, unless fully reported or allow-listed."""
    spans = [
        Span(kind, *match.span())
        for kind, (pattern, min_length) in SECRET_PATTERNS.items()
        for match in re.finditer(pattern, text, re.ASCII)
        if len(match["value"]) >= min_length
    ]
    covered = np.zeros(len(text), bool)
    for span in spans:
        covered[span.start : span.end] = True
    for char_class in rules.classes:
        for match in re.finditer(char_class.candidates, text):
            match_covered = covered[match.start() : match.end()]
            if match_covered.all() or any(
                re.fullmatch(pattern, match[0]) for pattern in rules.allow_list
            ):
                match_covered[:] = True
            elif char_class.looks_random(match[0]):
                spans.append(Span(ENTROPY, *match.span()))
                match_covered[:] = True
    return sorted(spans, key=lambda span: span.start)


def iter_window_entropies(text: str, window_size: int) -> Iterator[float]:
    """Yield the Shannon entropy of each sliding window over ``text``, in bits per character.

    Entropy is log2(w) - sum(c * log2(c)) / w over the character counts c. Each step changes two counts, so only two
    terms of the sum need updating.
    """
    terms = [0.0, *(count * math.log2(count) for count in range(1, window_size + 1))]
    counts, total = Counter(), 0.0
    for end, char_in in enumerate(text, start=1):
        counts[char_in] += 1
        total += terms[counts[char_in]] - terms[counts[char_in] - 1]
        if end >= window_size:
            yield math.log2(window_size) - total / window_size
            char_out = text[end - window_size]
            total -= terms[counts[char_out]] - terms[counts[char_out] - 1]
            counts[char_out] -= 1


def _redact(text: str, spans: Sequence[Span], placeholder: str) -> str:
    """Replace each span with the placeholder, merging overlapping spans."""
    parts, cursor = [], 0
    for span in spans:
        if span.start >= cursor:
            parts += [text[cursor : span.start], placeholder]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secrets as ``kind:start:end``, with counts by kind and a digest of known-pattern spans."""

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter("spans", lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def format_spans(spans: Column | str) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    spans_df = read_table(spark, data_dir, "documents").select(
        "doc_id", detect_secrets("text")["spans"].alias("spans")
    )
    return spans_df.select(
        "doc_id",
        *map(count_spans, SECRET_PATTERNS),
        F.sha2(
            format_spans(F.filter("spans", lambda span: span.kind != ENTROPY)), 256
        ).alias("base_sha256"),
        format_spans("spans").alias("spans"),
        count_spans(ENTROPY),
    )
