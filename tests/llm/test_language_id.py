"""Tests for language span detection on synthetic languages, and for Viterbi decoding against brute force."""

from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest

from moodmill.llm.arrays import lengths_to_offsets
from moodmill.llm.language_id import (
    identify_languages,
    filter_identified,
    train_language_model,
    viterbi,
)
from moodmill.llm.words import Words
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    with_conflicting_columns,
)
from tests.support import create_df, get_physical_plan

ALPHABETS = {"aa": "abcdeiou", "bb": "eioustvw", "ru": "абвгдежз"}


def random_text_in_language(lang: str, num_words: int, seed: int = 0) -> str:
    return random_text(seed, num_words, ALPHABETS[lang])


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (random_text_in_language(lang, 50, seed), lang)
        for lang in ALPHABETS
        for seed in range(1, 40)
    ]
    return train_language_model(
        create_df(
            spark, "text string, lang string", [*rows, (None, "xx"), ("abc", None)]
        )
    )


def test_viterbi_finds_best_path_for_each_text():
    def score_path(path, word_ids):
        return scores[list(path), word_ids].sum() - 1.5 * sum(
            prev != curr for prev, curr in pairwise(path)
        )

    rng = np.random.default_rng(0)
    scores = rng.normal(0, 2, (3, 20)).astype(np.float32)
    offsets = lengths_to_offsets(rng.integers(0, 7, 60))
    ids = rng.integers(20, size=offsets[-1])
    labels = viterbi(scores, ids, offsets, 1.5)
    for start, stop in pairwise(offsets):
        best_score = max(
            score_path(path, ids[start:stop])
            for path in product(range(3), repeat=stop - start)
        )
        assert score_path(labels[start:stop], ids[start:stop]) == pytest.approx(
            best_score, abs=1e-4
        )


def test_words_split_on_script_change_and_keep_combining_marks():
    words = Words.of(pa.array(["\u0301 Ab猫e\u0301\u0302, 😀ab1", "", "\u0301हिन्दी"]))
    vocabulary = [
        "".join(map(chr, words.letters[start:stop]))
        for start, stop in pairwise(words.letter_offsets)
    ]
    assert [vocabulary[word_id] for word_id in words.ids] == [
        "ab",
        "猫",
        "e\u0301\u0302",
        "ab",
        "हिन्दी",
    ]
    assert (list(words.starts), list(words.offsets)) == ([2, 4, 5, 11, 1], [0, 4, 4, 5])


def test_spans_split_on_foreign_passage_or_single_word_in_different_script(
    spark, model
):
    parts = [
        f"😀 {random_text_in_language('aa', 30)} stvw {random_text_in_language('aa', 9)} abcd. ",
        f"stvw {random_text_in_language('bb', 12)} stvw ",
    ]
    parts += ["абв ", "abcd " * 9]
    (row,) = identify_languages(documents(spark, ["".join(parts)]), model).collect()
    assert [row.text[span.start : span.stop] for span in row.spans] == parts
    assert [span.lang for span in row.spans] == ["aa", "bb", "ru", "aa"]
    assert (row.lang_pred, row.score) == ("aa", pytest.approx(50 / 65))


def test_long_text_is_not_truncated(spark, model):
    (row,) = identify_languages(
        documents(
            spark,
            [
                f"{random_text_in_language('aa', 30_000)} {random_text_in_language('bb', 40_000)}"
            ],
        ),
        model,
    ).collect()
    assert (row.lang_pred, row.score) == ("bb", pytest.approx(4 / 7, abs=0.001))


def test_only_texts_without_letters_are_undetermined(spark, model):
    df = with_conflicting_columns(
        documents(spark, [*EDGE_CASE_TEXTS, "12 ² _ \u0301!", "ไทย"] * 2),
        "score",
        "spans",
    )
    labelled_df = identify_languages(df, model)
    assert labelled_df.count() == df.count() and "Exchange" not in get_physical_plan(
        labelled_df
    )
    for row in labelled_df.collect():
        if any(map(str.isalpha, row.text or "")):
            assert row.lang_pred in ALPHABETS and 0 < row.score <= 1
        else:
            assert (row.lang_pred, row.score, row.spans) == ("und", 0, [])


def test_filter_drops_unidentified_documents_and_preserves_columns(spark, model):
    df = with_conflicting_columns(
        documents(spark, [random_text_in_language("bb", 9), None, "1234", "ไทย"]),
        "score",
        "lang_pred",
    )
    assert filter_identified(df, model).collect() == df.filter("doc_id = 0").collect()


def test_filter_keeps_mix_of_known_languages_without_majority(spark, model):
    df = documents(
        spark, [" ".join(random_text_in_language(lang, 30) for lang in ALPHABETS)]
    )
    (row,) = identify_languages(df, model).collect()
    assert (
        row.score < 0.4
        and row.recognised == pytest.approx(1)
        and filter_identified(df, model).count() == 1
    )


def test_filter_drops_text_mostly_in_unknown_script(spark, model):
    df = documents(spark, ["ไทย " * 45 + "abcd " * 5])
    (row,) = identify_languages(df, model).collect()
    assert (row.lang_pred, row.score, row.recognised) == (
        "aa",
        pytest.approx(0.4),
        pytest.approx(0.1),
    )
    assert filter_identified(df, model).isEmpty()


def test_model_without_training_examples_predicts_undetermined(spark):
    untrained_model = train_language_model(
        create_df(spark, "text string, lang string", [("abc", None)])
    )
    assert identify_languages(documents(spark, ["abc"]), untrained_model).first()[
        2:
    ] == ("und", 0, 0, [])
