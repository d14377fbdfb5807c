"""Byte-pair encoding and decoding with a given vocabulary, in the JSON format of the ``tokenizers`` library."""

import json
import os
import re
import unicodedata
from collections.abc import Callable, Mapping, Sequence
from functools import partial
from heapq import heapify, heappop, heappush
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payloom.llm.batches import map_text_chunks
from payloom.llm.corpus import read_table
from payloom.llm.words import Words

DEFAULT_VOCABULARY = "word_bpe_49k.json"

# The two common pre-tokenization patterns: one keeps each word's leading space, the other drops all whitespace.
_SPACE_PREFIXED_SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_NO_SPACE_SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_COLLAPSE_WHITESPACE = {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}

_CHUNK_BYTES = 1 << 20
_MAX_CACHE_ENTRIES = 300_000
_MAX_CACHED_STRING_LENGTH = 64
_NO_SYMBOL = -1
_SYMBOL_BITS = 31
_TOKEN_IDS_TYPE = pa.list_(pa.int32())
# This byte never occurs in UTF-8, so it distinguishes a special token from a pre-token with the same text.
_SPECIAL_TOKEN_MARKER = b"\xff"


def pair_key(left: int, right: int) -> int:
    """Pack two adjacent symbols into one integer, which is faster to look up and smaller than a tuple."""
    return left << _SYMBOL_BITS | right


def merge_symbols(
    symbols: list[int], ranks: Mapping[int, int], merged_ids: Sequence[int]
) -> list[int]:
    """Merge adjacent symbols until no ``pair_key`` is in ``ranks``. The pair of rank r becomes ``merged_ids[r]``.

    Pairs are merged lowest rank first, with ties broken left to right. Symbols form a doubly linked list, and
    candidate pairs are stored in a heap as ``rank * size + left``. Entries invalidated by a merge are deleted lazily:
    they stay in the heap and are skipped when popped.
    """
    # A single sentinel node follows the last symbol and, as index -1, precedes the first.
    symbols = [*symbols, _NO_SYMBOL]
    size, get_rank = len(symbols), ranks.get
    prev_links = list(range(-1, size))
    next_links = list(range(1, size))
    pair_ranks = [
        get_rank(left << _SYMBOL_BITS | right) for left, right in pairwise(symbols)
    ]
    heap = [
        rank * size + left for left, rank in enumerate(pair_ranks) if rank is not None
    ]
    pair_ranks.append(None)
    heapify(heap)
    while heap:
        rank, left = divmod(heappop(heap), size)
        if pair_ranks[left] != rank:
            continue
        right = next_links[left]
        prev_node = prev_links[left]
        next_node = next_links[right]
        next_links[left], prev_links[next_node] = next_node, left
        symbols[left] = symbol = merged_ids[rank]
        symbols[right], pair_ranks[right] = _NO_SYMBOL, None
        pair_ranks[prev_node] = rank = get_rank(
            symbols[prev_node] << _SYMBOL_BITS | symbol
        )
        if rank is not None:
            heappush(heap, rank * size + prev_node)
        pair_ranks[left] = rank = get_rank(symbol << _SYMBOL_BITS | symbols[next_node])
        if rank is not None:
            heappush(heap, rank * size + left)
    return [symbol for symbol in symbols if symbol != _NO_SYMBOL]


class _EncodingCache:
    """A per-task LRU cache of token ids for short strings.

    Entries are stored in Arrow, using a sixth of the memory of a dict, and are looked up one chunk at a time.
    """

    def __init__(self, encode_fn: Callable[[list[bytes]], pa.ListArray], capacity: int):
        self._encode, self._capacity = encode_fn, capacity
        self._held = pa.record_batch(
            {"string": pa.array([], pa.binary()), "ids": pa.array([], _TOKEN_IDS_TYPE)}
        )

    def joined(self, strings: pa.Array, offsets: np.ndarray | pa.Array) -> pa.ListArray:
        """Return the concatenated ids of each ``strings[offsets[i]:offsets[i + 1]]``, encoding only cache misses."""
        dict_encoded = strings.dictionary_encode()
        unique_strings = dict_encoded.dictionary.cast(pa.binary())
        match_indices = pc.index_in(self._held["string"], unique_strings)
        hits = match_indices.drop_null().to_numpy()
        misses = np.delete(np.arange(len(unique_strings)), hits)
        uncached = unique_strings.take(misses)
        new_entries = pa.record_batch(
            {"string": uncached, "ids": self._encode(uncached.to_pylist())}
        )
        used_entries = pa.concat_batches(
            [self._held.filter(match_indices.is_valid()), new_entries]
        )

        cacheable = used_entries.filter(
            pc.less_equal(
                pc.binary_length(used_entries["string"]), _MAX_CACHED_STRING_LENGTH
            )
        )
        self._held = pa.concat_batches(
            [cacheable, self._held.filter(match_indices.is_null())]
        )[: self._capacity]
        # Arrow's allocator would otherwise retain the replaced buffers, which add up to more than the cache itself.
        pa.default_memory_pool().release_unused()

        ids = used_entries["ids"].take(
            np.argsort(np.concatenate([hits, misses]))[dict_encoded.indices.to_numpy()]
        )
        return pa.ListArray.from_arrays(ids.offsets.take(offsets), ids.values)


class Tokenizer:
    """A byte-level BPE tokenizer with an optional end-of-word suffix.

    Special tokens are recognised in the input but never added, and there is no truncation or padding. Raises
    ``ValueError`` if the spec requires an unsupported step.

    Each task caches the ids of up to ``cached_strings`` words and as many pre-tokens, trading memory for speed.
    """

    def __init__(self, spec: Mapping, cached_strings: int = _MAX_CACHE_ENTRIES):
        model = spec["model"]
        added_tokens = spec["added_tokens"]
        _reject_unsupported_options(
            model,
            "dropout",
            "continuing_subword_prefix",
            "byte_fallback",
            "ignore_merges",
        )
        for token in added_tokens:
            _reject_unsupported_options(
                token, "single_word", "lstrip", "rstrip", "normalized"
            )
        decoders = [
            step["type"] for step in _get_stage_steps(spec["decoder"], "decoders")
        ]
        if model["type"] != "BPE" or decoders not in ([], ["ByteLevel"]):
            raise ValueError(
                f"a {model['type']} model with the decoders {decoders} isn't supported"
            )

        self._special = {token["content"]: token["id"] for token in added_tokens}
        longest_first = sorted(self._special, key=len, reverse=True)
        self._special_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._piece_pattern = regex.compile(
            _piece_pattern(_get_stage_steps(spec["pre_tokenizer"], "pretokenizers"))
        )
        # If no token contains whitespace, each distinct word can be encoded independently.
        self._by_word = (
            self._piece_pattern.pattern == _NO_SPACE_SPLIT_PATTERN
            and not re.search(r"\s", "".join(self._special))
        )
        steps = _get_stage_steps(spec["normalizer"], "normalizers")
        self._normalizers = [
            _build_normalizer(step)
            for step in steps
            if not (self._by_word and step == _COLLAPSE_WHITESPACE)
        ]

        vocab = model["vocab"]
        alphabet = _build_byte_alphabet()
        self._inner_ids = [vocab[char] for char in alphabet]
        self._final_ids = [
            vocab[char + (model["end_of_word_suffix"] or "")] for char in alphabet
        ]
        pairs = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        self._ranks = {
            pair_key(vocab[left], vocab[right]): rank
            for rank, (left, right) in enumerate(pairs)
        }
        self._merged = [vocab[left + right] for left, right in pairs]
        self._words = _EncodingCache(self._encode_texts, cached_strings)
        self._pieces = _EncodingCache(self._encode_pieces, cached_strings)

        char_to_byte = {char: byte for byte, char in enumerate(alphabet)}
        token_to_bytes = (
            (lambda token: bytes(map(char_to_byte.get, token)))
            if decoders
            else str.encode
        )
        id_to_bytes = {
            token_id: token_to_bytes(token)
            for token, token_id in vocab.items()
            if token not in self._special
        }
        id_to_bytes |= {
            token["id"]: token["content"].encode() for token in added_tokens
        }
        self._spellings = pa.array(
            map(id_to_bytes.get, range(max(id_to_bytes) + 1)), pa.binary()
        )
        self._separator = b"" if decoders else b" "

    @classmethod
    def load(
        cls, path: str | Path | None = None, cached_strings: int = _MAX_CACHE_ENTRIES
    ) -> "Tokenizer":
        """Load a vocabulary file, defaulting to ``DEFAULT_VOCABULARY`` in the ``$TOKENIZER_DIR`` directory."""
        path = (
            Path(path)
            if path
            else Path(os.environ["TOKENIZER_DIR"]) / DEFAULT_VOCABULARY
        )
        return cls(json.loads(path.read_text(encoding="utf-8")), cached_strings)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""
        if not self._by_word:
            return self._encode_texts(texts.cast(pa.binary()).to_pylist())
        words = Words(texts)
        return self._words.joined(words.strings, words.bounds)

    def decode(self, ids: pa.ListArray) -> list[str | None]:
        """Decode each list of token ids into a string.

        With a byte-level decoder, this restores the original text. Without one, the raw vocabulary tokens are
        joined with spaces.
        """
        offsets = pc.subtract(ids.offsets, ids.offsets[0])
        token_bytes = pa.ListArray.from_arrays(
            offsets, self._spellings.take(ids.flatten()), mask=ids.is_null()
        )
        joined = pc.binary_join(token_bytes, self._separator).to_pylist()
        return [
            None if text is None else text.decode(errors="replace") for text in joined
        ]

    def _encode_texts(self, texts: list[bytes]) -> pa.ListArray:
        pretokens = pa.array(
            [self._cut(text.decode()) for text in texts], pa.list_(pa.binary())
        )
        return self._pieces.joined(pretokens.values, pretokens.offsets)

    def _cut(self, text: str) -> list[str | bytes]:
        pretokens = []
        for part in self._special_pattern.split(text):
            if part in self._special:
                pretokens.append(_SPECIAL_TOKEN_MARKER + part.encode())
                continue
            for normalize in self._normalizers:
                part = normalize(part)
            pretokens += self._piece_pattern.findall(part, concurrent=False)
        return pretokens

    def _encode_pieces(self, pretokens: list[bytes]) -> pa.ListArray:
        return pa.array(
            [self._encode_piece(pretoken) for pretoken in pretokens], _TOKEN_IDS_TYPE
        )

    def _encode_piece(self, pretoken: bytes) -> list[int]:
        if pretoken.startswith(_SPECIAL_TOKEN_MARKER):
            return [
                self._special[pretoken.removeprefix(_SPECIAL_TOKEN_MARKER).decode()]
            ]
        symbols = [self._inner_ids[byte] for byte in pretoken]
        symbols[-1] = self._final_ids[pretoken[-1]]
        return merge_symbols(symbols, self._ranks, self._merged)


def _get_stage_steps(stage: Mapping | None, steps_key: str) -> list[Mapping]:
    return [] if stage is None else stage.get(steps_key, [stage])


def _reject_unsupported_options(settings: Mapping, *names: str) -> None:
    if enabled := [name for name in names if settings.get(name)]:
        raise ValueError(f"the options {enabled} aren't supported")


def _build_normalizer(step: Mapping) -> Callable[[str], str]:
    match step:
        case {"type": "NFC" | "NFD" | "NFKC" | "NFKD" as form}:
            return partial(unicodedata.normalize, form)
        case {"type": "Lowercase"}:
            # ``tokenizers`` lowercases each character independently, so sigma must not take its word-final form.
            return lambda text: text.replace("Σ", "σ").lower()
    raise ValueError(f"the normalizer {step} isn't supported")


def _piece_pattern(steps: list[Mapping]) -> str:
    match steps:
        case [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}]:
            return _SPACE_PREFIXED_SPLIT_PATTERN
        case [
            {
                "type": "Split",
                "pattern": {"Regex": pattern},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
        ] if not regex.compile(pattern).groups:
            return pattern
    raise ValueError(f"the pre-tokenizer {steps} isn't supported")


def _build_byte_alphabet() -> list[str]:
    """Map each byte to a character: itself if visible, otherwise the next unused code point from U+0100."""
    fallback_chars = map(chr, range(256, 512))
    return [
        char if char.isprintable() and char != " " else next(fallback_chars)
        for char in map(chr, range(256))
    ]


def encode(text: Column | str, tokenizer: Tokenizer) -> Column:
    """Encode each full text as an array of token ids. Null or empty text produces an empty array."""
    return map_text_chunks(
        text,
        lambda texts: {"ids": tokenizer.encode(texts)},
        "ids array<int>",
        _CHUNK_BYTES,
    )["ids"]


def decode(ids: Column | str, tokenizer: Tokenizer) -> Column:
    """Decode token ids to text, or null if the array or any id is null. Out-of-vocabulary ids raise an error."""

    def decode_batch(batch: pa.Array) -> pa.Array:
        return pa.array(tokenizer.decode(batch), pa.string())

    return F.arrow_udf(decode_batch, "string")(ids)


def encode_and_decode(text: Column | str, tokenizer: Tokenizer) -> Column:
    """Encode and decode in one pass, returning a struct of ``n_tokens``, ``packed_ids`` and ``decoded``.

    Ids are packed as little-endian 32-bit integers. Null text is treated as empty.
    """

    def round_trip_chunk(texts: pa.Array) -> dict:
        ids = tokenizer.encode(texts)
        packed_ids = [row.values.to_numpy().astype("<u4").tobytes() for row in ids]
        return {
            "n_tokens": np.diff(ids.offsets),
            "packed_ids": packed_ids,
            "decoded": tokenizer.decode(ids),
        }

    return map_text_chunks(
        text,
        round_trip_chunk,
        "n_tokens long, packed_ids binary, decoded string",
        _CHUNK_BYTES,
    )


def token_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded text."""
    documents = read_table(spark, data_dir, "documents")
    return documents.select(
        "doc_id", encode_and_decode("text", Tokenizer.load()).alias("found")
    ).select(
        "doc_id",
        "found.n_tokens",
        F.sha2("found.packed_ids", 256).alias("ids_sha256"),
        F.sha2("found.decoded", 256).alias("decoded_sha256"),
    )
