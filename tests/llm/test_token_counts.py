"""Tests for token counts against the reference tokenizers, and for the token count cache."""

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from moodmill.llm.token_counts import PieceCounter, count_tokens
from moodmill.llm.tokenizer_files import tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    with_conflicting_columns,
)
from tests.support import to_multiset, create_df

PIECES = "piece_bpe_32k.model"
BYTES = "byte_bpe_50k.json"


@pytest.fixture(scope="module")
def pieces() -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=tokenizer_path(PIECES))


@pytest.fixture(scope="module")
def counter(pieces) -> PieceCounter:
    return PieceCounter(pieces.serialized_model_proto())


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.text(" \n▁aÁé1") | st.text(), min_size=1))
def test_per_word_counting_matches_full_text_encoding(pieces, counter, texts):
    assert counter.count(pa.array(texts)).to_pylist() == list(
        map(len, pieces.encode(texts))
    )


@pytest.mark.parametrize("name", [PIECES, BYTES])
def test_counts_tokens_for_edge_case_rows(spark, pieces, name):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, random_text(1, 50_000)]),
        (None, "no id"),
        (None, "no id"),
        (4, "a"),
        (4, "same id"),
    ]
    encode = (
        pieces.encode
        if name == PIECES
        else Tokenizer.from_file(tokenizer_path(name)).encode
    )
    df = with_conflicting_columns(
        create_df(spark, "doc_id long, text string", rows), "n_tokens"
    )
    counts_df = count_tokens(df, tokenizer_path(name))
    assert to_multiset(counts_df) == to_multiset(
        (doc_id, len((text or "").encode()), len(encode(text or "")))
        for doc_id, text in rows
    )


def test_cache_adds_only_distinct_misses_and_is_keyed_by_tokenizer(spark, pieces, out):
    def run_and_get_cache_size(texts, tokenizer_name=PIECES):
        counts_df = count_tokens(
            documents(spark, texts), tokenizer_path(tokenizer_name), out
        )
        if tokenizer_name == PIECES:
            assert [row.n_tokens for row in sorted(counts_df.collect())] == list(
                map(len, pieces.encode(texts))
            )
        return spark.read.parquet(out).count()

    texts = [random_text(seed, 5) for seed in range(30)]
    assert run_and_get_cache_size(texts + texts[:1] * 2_000) == 30
    assert run_and_get_cache_size(texts[::-1]) == 30
    assert run_and_get_cache_size([*texts, "one more"]) == 31
    assert run_and_get_cache_size(texts[:2], BYTES) == 33
