"""Tests for BPE: parity with the ``tokenizers`` library and a naive merge loop, and lossless round trips."""

import json
import os
import random
import struct
import unicodedata
from hashlib import sha256
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pytest
import tokenizers

from payloom.llm.bpe import (
    DEFAULT_VOCABULARY,
    Tokenizer,
    decode,
    encode,
    merge_symbols,
    pair_key,
    token_report,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    apply_to_texts,
    collect_by_id,
    generate_words,
)

LOSSLESS_VOCABULARY = "byte_bpe_50k.json"


def vocabulary(name: str) -> str:
    return str(Path(os.environ["TOKENIZER_DIR"]) / name)


def test_token_report_matches_reference_tokenizer(spark, corpus_dir, corpus_texts):
    reference = tokenizers.Tokenizer.from_file(vocabulary(DEFAULT_VOCABULARY))

    def expected_row(doc_id, text):
        ids = reference.encode(text, add_special_tokens=False).ids
        decoded = reference.decode(ids, skip_special_tokens=False).encode()
        return (
            doc_id,
            len(ids),
            sha256(struct.pack(f"<{len(ids)}I", *ids)).hexdigest(),
            sha256(decoded).hexdigest(),
        )

    assert collect_by_id(token_report(spark, corpus_dir)) == {
        doc_id: expected_row(doc_id, text) for doc_id, text in corpus_texts.items()
    }


@pytest.mark.parametrize("name", [DEFAULT_VOCABULARY, LOSSLESS_VOCABULARY])
def test_random_unicode_matches_reference_on_cache_overflow(name):
    rng = random.Random(0)
    assigned_chars = [
        chr(code)
        for code in range(0x20000)
        if unicodedata.category(chr(code)) not in ("Cn", "Cs")
    ]
    common_fragments = [
        *" \n\t\x1c\x85 Σİa1'.́",
        "'LL",
        "'s",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
        "<|startoftext|>",
    ]
    texts = [
        "".join(
            rng.choice(rng.choice([assigned_chars, common_fragments]))
            for _ in range(30)
        )
        for _ in range(1000)
    ]

    tokenizer = Tokenizer.load(vocabulary(name), cached_strings=50)
    reference = tokenizers.Tokenizer.from_file(vocabulary(name))
    expected = [reference.encode(text, add_special_tokens=False).ids for text in texts]
    ids = tokenizer.encode(pa.array(texts))
    assert ids.to_pylist() == expected
    assert tokenizer.decode(ids[3:]) == [
        reference.decode(row, skip_special_tokens=False) for row in expected[3:]
    ]


@pytest.mark.parametrize("name", [DEFAULT_VOCABULARY, LOSSLESS_VOCABULARY])
@pytest.mark.parametrize("cached_strings", [0, 20, 10_000])
def test_cache_reuse_across_chunks_does_not_change_token_ids(name, cached_strings):
    rng = random.Random(0)
    words = [
        *generate_words(rng, 60),
        "It's",
        "naïve,",
        "long" * 40,
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
    ]
    tokenizer = Tokenizer.load(vocabulary(name), cached_strings)
    reference = tokenizers.Tokenizer.from_file(vocabulary(name))
    for _ in range(100):
        texts = [
            " ".join(rng.choices(words, k=rng.randrange(15)))
            for _ in range(rng.randrange(4))
        ]
        chunk = pa.array(texts, rng.choice([pa.string(), pa.large_string()]))
        assert tokenizer.encode(chunk).to_pylist() == [
            reference.encode(text, add_special_tokens=False).ids for text in texts
        ]


def test_priority_queue_merge_matches_naive_merge():
    rng = random.Random(0)
    for _ in range(300):
        pairs = list(
            dict.fromkeys(
                (rng.randrange(2 + rank), rng.randrange(2 + rank)) for rank in range(12)
            )
        )
        rng.shuffle(pairs)
        ranks, merged_ids = {pair: rank for rank, pair in enumerate(pairs)}, range(
            2, 20
        )
        symbols = rng.choices([0, 1], k=rng.randrange(40))
        expected = list(symbols)
        while candidates := [
            (ranks[pair], pos)
            for pos, pair in enumerate(pairwise(expected))
            if pair in ranks
        ]:
            rank, pos = min(candidates)
            expected[pos : pos + 2] = [merged_ids[rank]]
        assert (
            merge_symbols(
                symbols,
                {pair_key(*pair): rank for pair, rank in ranks.items()},
                merged_ids,
            )
            == expected
        )


def test_byte_level_vocabulary_round_trips_losslessly(spark):
    tokenizer = Tokenizer.load(vocabulary(LOSSLESS_VOCABULARY))
    assert apply_to_texts(
        spark, decode(encode("text", tokenizer), tokenizer), EDGE_CASE_TEXTS
    ) == [text or "" for text in EDGE_CASE_TEXTS]
    assert tokenizer.decode(pa.array([None, [], [None]], pa.list_(pa.int32()))) == [
        None,
        "",
        None,
    ]


@pytest.mark.parametrize("stage", ["normalizer", "pre_tokenizer", "decoder"])
def test_rejects_unsupported_tokenizer_component(stage):
    spec = json.loads(Path(vocabulary(DEFAULT_VOCABULARY)).read_text(encoding="utf-8"))
    with pytest.raises(ValueError, match="isn't supported"):
        Tokenizer(spec | {stage: {"type": "Metaspace"}})
