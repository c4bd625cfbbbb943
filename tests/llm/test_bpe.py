"""Tests for BPE encoding and decoding against the tokenizers library and a sequential merge implementation."""

import json
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from moodmill.llm.bpe import Codec, decode, encode, round_trip
from moodmill.llm.bpe_trie import TrieEncoder
from moodmill.llm.tasks import WordCache
from moodmill.llm.tokenizer_files import tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    with_conflicting_columns,
)
from tests.support import to_multiset, create_df, get_physical_plan

WORDS = "word_bpe_49k.json"
BYTES = "byte_bpe_50k.json"
TEXT_FRAGMENTS = (
    st.text(max_size=8)
    | st.text("aZsÀßÿ×.,!' ")
    | st.sampled_from(EDGE_CASE_TEXTS[1:-2])
)


@pytest.fixture(scope="module", params=[WORDS, BYTES])
def codec_and_library(request) -> tuple[Codec, Tokenizer]:
    path = tokenizer_path(request.param)
    return Codec(Path(path).read_bytes()), Tokenizer.from_file(path)


def apply_merges_sequentially(word: str, merges: list[tuple[str, str]]) -> list[str]:
    tokens = list(word)
    while candidates := [
        (merges.index(pair), i)
        for i, pair in enumerate(pairwise(tokens))
        if pair in merges
    ]:
        _, i = min(candidates)
        tokens[i : i + 2] = [tokens[i] + tokens[i + 1]]
    return tokens


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.randoms(use_true_random=False),
    st.lists(st.text("ab", min_size=1, max_size=50), min_size=1),
)
def test_trie_encoder_matches_sequential_merges(rng, words):
    vocab, merges = ["a", "b"], []
    for _ in range(20):
        if "".join(pair := (rng.choice(vocab), rng.choice(vocab))) not in vocab:
            merges.append(pair)
            vocab.append("".join(pair))
    encodings = TrieEncoder(
        {token: i for i, token in enumerate(vocab)}, merges, "ab", ""
    ).encode(words)
    assert all(
        [vocab[i] for i in encodings[word]] == apply_merges_sequentially(word, merges)
        for word in words
    )


@settings(max_examples=150, deadline=None, database=None)
@given(st.lists(st.lists(TEXT_FRAGMENTS).map("".join), min_size=1))
def test_encode_and_decode_match_tokenizers_library(codec_and_library, texts):
    codec, tokenizer = codec_and_library
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    ids = codec.encode(pa.array(texts))
    assert ids.to_pylist() == expected
    assert codec.decode(ids).to_pylist() == tokenizer.decode_batch(
        expected, skip_special_tokens=False
    )


def test_round_trip_handles_edge_case_long_and_duplicate_rows_without_shuffle(spark):
    path = tokenizer_path(WORDS)
    texts = [*EDGE_CASE_TEXTS, random_text(1, 3_000) * 200]
    tokenizer = Tokenizer.from_file(path)
    df = with_conflicting_columns(
        create_df(
            spark, "doc_id long, text string", [(None, text) for text in [*texts, "a"]]
        ),
        "token_ids",
    )
    result = round_trip(df, path)
    ids = [
        tokenizer.encode(text or "", add_special_tokens=False).ids
        for text in [*texts, "a"]
    ]
    expected = zip(
        ids, tokenizer.decode_batch(ids, skip_special_tokens=False), ["mine"] * len(ids)
    )
    assert to_multiset(
        result.select("token_ids", "decoded", "_computed")
    ) == to_multiset(expected)
    assert "Exchange" not in get_physical_plan(result)


def test_byte_level_round_trip_restores_text(spark):
    path = tokenizer_path(BYTES)
    result = decode(encode(documents(spark, EDGE_CASE_TEXTS), path), path)
    assert [row.decoded for row in sorted(result.collect())] == [
        text or "" for text in EDGE_CASE_TEXTS
    ]


def test_decode_skips_null_and_unknown_ids(spark):
    df = create_df(
        spark,
        "token_ids array<long>",
        [(None,), ([],), ([None, 320, -1, 10**12, 49407],)],
    )
    assert [row.decoded for row in decode(df, tokenizer_path(WORDS)).collect()] == [
        "",
        "",
        "a</w> <|endoftext|>",
    ]


def test_word_cache_returns_correct_results_when_full():
    cache_misses = []
    cache = WordCache(
        lambda words: cache_misses.extend(words)
        or pa.array(map(len, words), pa.int64()),
        capacity=3,
    )
    for _ in range(2):
        assert cache(pa.array(["a", "bb", "a", "ccc"])).to_pylist() == [1, 2, 1, 3]
    assert cache_misses == ["a", "bb", "ccc", "ccc"]


def test_rejects_unsupported_tokenizer_config():
    config = json.loads(Path(tokenizer_path(WORDS)).read_bytes())
    config["model"]["dropout"] = 0.1
    with pytest.raises(ValueError, match="dropout"):
        Codec(json.dumps(config).encode())
