"""Tests for the GRU toxicity classifier and its training. The toxic words are nonsense made up for the tests."""

from random import Random

import numpy as np
import pytest

from moodmill.llm.arrays import lengths_to_offsets
from moodmill.llm.gru import PADDING, AttentiveGru
from moodmill.llm.toxicity import SampleBounds, score_toxicity, train_toxicity_model
from moodmill.llm.toxicity_model import WINDOW_STRIDE, WINDOW_WORDS, sliding_windows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    with_conflicting_columns,
)
from tests.support import create_df, get_physical_plan

VOCABULARY = random_text(0, 300).split()
LABEL_SCHEMA = "doc_id long, toxic int"


def make_sentence(seed: int, *toxic_words: str) -> str:
    rng = Random(seed)
    words = rng.choices(VOCABULARY, k=rng.randint(5, 90))
    for toxic_word in toxic_words:
        words.insert(rng.randrange(len(words)), toxic_word)
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        make_sentence(n, f"zorx{'qrstu'[n % 5]}") if n % 4 == 0 else make_sentence(n)
        for n in range(600)
    ]
    labels = [(n, int(n % 4 == 0)) for n in range(600)] + [
        (0, 1),
        (None, 1),
        (1, None),
        (600, 0),
        (999, 1),
    ]
    bounds = SampleBounds(toxic_documents=100, clean_documents=300)
    return train_toxicity_model(
        documents(spark, [*texts, None]), create_df(spark, LABEL_SCHEMA, labels), bounds
    )


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(0)
    network = AttentiveGru(
        *(
            values.astype(float)
            for values in AttentiveGru.random(3, 2, rng).parameters()
        )
    )
    vectors = rng.normal(size=(5, 3))
    labels = np.array([1, 0, 1])
    windows = np.array([[0, 1, 4], [2, 1, PADDING], [3, PADDING, PADDING]])

    def compute_loss() -> float:
        logits = network.logits(network.project(vectors), windows)
        return (np.logaddexp(0, logits) - labels * logits).mean()

    param_grads, vector_grads = network.gradients(vectors, windows, labels)
    for values, gradient in zip(
        [*network.parameters(), vectors], [*param_grads, vector_grads], strict=True
    ):
        for index in np.ndindex(values.shape):
            base_loss = compute_loss()
            values[index] += 1e-7
            assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
                gradient[index], abs=1e-5
            )


@pytest.mark.parametrize("words", [0, 1, WINDOW_WORDS, WINDOW_WORDS + 1, 1_000])
def test_sliding_windows_overlap_and_cover_all_words(words):
    starts, stops, _ = sliding_windows(lengths_to_offsets([words]))
    assert {
        index for start, stop in zip(starts, stops) for index in range(start, stop)
    } == set(range(words))
    assert (stops[:-1] - starts[1:] >= WINDOW_WORDS - WINDOW_STRIDE).all()


def test_classifies_unseen_texts_and_spellings_correctly(spark, model):
    texts = [
        make_sentence(1_000 + n, *["Zorxq!", "zorxwy"][: n % 3][-1:])
        for n in range(150)
    ]
    scored_df = score_toxicity(documents(spark, texts), model)
    assert [row.predicted for row in sorted(scored_df.collect())] == [0, 1, 1] * 50


def test_detects_single_toxic_word_at_end_of_long_text(spark, model):
    long_text = " ".join(VOCABULARY * 1_500)
    clean, toxic = sorted(
        score_toxicity(
            documents(spark, [long_text, f"😀 {long_text} zorxr"]), model
        ).collect()
    )
    assert (clean.predicted, toxic.predicted) == (0, 1)
    assert toxic.text[toxic.worst_start : toxic.worst_stop].split() == [
        *VOCABULARY[1 - WINDOW_WORDS :],
        "zorxr",
    ]


def test_scores_edge_case_rows_without_shuffle(spark, model):
    scored_df = score_toxicity(
        with_conflicting_columns(
            documents(spark, EDGE_CASE_TEXTS * 2), "score", "predicted"
        ),
        model,
    )
    scores = [row.score for row in scored_df.orderBy("doc_id").collect()]
    assert (
        scores[:4] == [0] * 4
        and all(0 <= score < 0.3 for score in scores)
        and len(scores) == 2 * len(EDGE_CASE_TEXTS)
    )
    assert "Exchange" not in get_physical_plan(scored_df)


@pytest.mark.parametrize(
    ("labels", "predicted"), [([], 0), ([(0, 0)], 0), ([(1, 1)], 0), ([(0, 1)], 1)]
)
def test_training_handles_missing_classes(spark, labels, predicted):
    df = documents(spark, ["some words", None])
    trained_model = train_toxicity_model(df, create_df(spark, LABEL_SCHEMA, labels))
    assert [
        row.predicted for row in sorted(score_toxicity(df, trained_model).collect())
    ] == [predicted, 0]
