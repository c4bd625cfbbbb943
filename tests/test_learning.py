"""Evaluate trained models on held-out examples."""

import json
from collections import Counter, defaultdict
from itertools import combinations, product
from pathlib import Path
from random import Random
from statistics import correlation

import pytest

from moodmill.functions.sentiment import LABELS
from moodmill.learning.linear import SCORE, SENTIMENT, ClassifierScorer, fit, predict
from moodmill.learning.sentiment import (
    TRAINING_CUTOFF,
    distill_model_scores,
    learn_entity_sentiment,
    learn_overall_sentiment,
)
from moodmill.learning.terms import entity_terms
from moodmill.learning.topics import complaint_topics
from tests.support import START, to_multiset, exact, create_df, make_post

WORD_BY_LABEL = {"positif": "senang", "negatif": "kesal", "netral": "biasa"}
TRAINING_LABELS_SQL = f"post_labels WHERE labeled_at < '{TRAINING_CUTOFF}' AND lower(trim({{}}_label, ' ')) IN {LABELS}"
TRAINING_SCORES_SQL = f"""answers WHERE requested_at < '{TRAINING_CUTOFF}' AND prompt_kind = 'overall'
    AND abs(score) <= 1 AND json_type(document, '$.score') != 'VARCHAR'"""


def make_label(
    label_id: int, post_id: str, label: str, entity: str = "Abc", labeled_at=START
) -> dict:
    label_fields = {
        "overall_label": label,
        "entity_label": label,
        "labeled_at": labeled_at,
    }
    return {
        "label_id": label_id,
        "platform": "twitter",
        "post_id": post_id,
        "entity": entity,
    } | label_fields


@pytest.mark.parametrize(
    ("job", "keys", "column"),
    [
        (learn_overall_sentiment, "platform, post_id", "overall"),
        (learn_entity_sentiment, "platform, post_id, entity", "entity"),
    ],
)
def test_classifiers_beat_majority_baseline_and_report_accuracy(
    spark, sample_dir, out, job, keys, column
):
    held_out_df = (
        job(spark, sample_dir, output_dir=out)
        .filter("NOT in_training")
        .select(*keys.split(", "), "sentiment")
    )
    predictions = {row[:-1]: row[-1] for row in held_out_df.collect()}
    labels = exact(
        sample_dir, f"SELECT {keys}, lower(trim({column}_label)) FROM post_labels"
    )
    pairs = [
        (row[-1], predictions[row[:-1]])
        for row in labels
        if row[:-1] in predictions and row[-1] in WORD_BY_LABEL
    ]
    accuracy = sum(label == prediction for label, prediction in pairs) / len(pairs)
    assert (
        accuracy > max(Counter(label for label, _ in pairs).values()) / len(pairs) + 0.2
    )
    assert json.loads(Path(out, "held_out.json").read_text()) == {
        "accuracy": pytest.approx(accuracy)
    }


def test_distilled_scores_correlate_with_logged_scores(spark, sample_dir):
    held_out_df = distill_model_scores(spark, sample_dir).filter("NOT in_training")
    predictions = {row[:2]: row.score for row in held_out_df.collect()}
    logged_scores = exact(
        sample_dir,
        "SELECT platform, post_id, score FROM answers WHERE prompt_kind = 'overall' AND abs(score) <= 1",
    )
    assert (
        correlation(
            *zip(
                *(
                    (row[2], predictions[row[:2]])
                    for row in logged_scores
                    if row[:2] in predictions
                )
            )
        )
        > 0.5
    )
    assert all(-1 <= score <= 1 for score in predictions.values())


@pytest.mark.parametrize(
    ("job", "keys", "examples"),
    [
        (
            learn_overall_sentiment,
            "platform, post_id",
            TRAINING_LABELS_SQL.format("overall"),
        ),
        (
            learn_entity_sentiment,
            "platform, post_id, entity",
            TRAINING_LABELS_SQL.format("entity"),
        ),
        (distill_model_scores, "platform, post_id", TRAINING_SCORES_SQL),
    ],
    ids=["overall", "entity", "score"],
)
def test_edge_case_posts_get_one_prediction_from_latest_text_only(
    spark, odd_dir, job, keys, examples
):
    latest_posts = exact(
        odd_dir,
        f"""SELECT {keys}, trained IS NOT NULL, text
        FROM post_rows LEFT JOIN (SELECT DISTINCT {keys}, true AS trained FROM {examples}) USING ({keys})
        WHERE list_count([{keys}, text]) = len([{keys}, text])
        QUALIFY row_number() OVER (PARTITION BY {keys} ORDER BY scraped_at DESC, text DESC) = 1""",
    )
    predictions_by_input = defaultdict(set)
    for row, (*key, in_training, text) in zip(
        sorted(job(spark, odd_dir).collect()), sorted(latest_posts), strict=True
    ):
        assert row[: len(key) + 1] == (*key, in_training) and None not in row
        predictions_by_input[text, *key[2:]].add(row[len(key) + 1 :])
    assert all(len(predictions) == 1 for predictions in predictions_by_input.values())


def test_classifier_learns_negation_and_ignores_labels_at_cutoff(spark, tables):
    examples = [*WORD_BY_LABEL.items(), ("negatif", "tidak senang")] * 25
    posts = [
        make_post(f"p{i}", f"Saya {phrase}") for i, (_, phrase) in enumerate(examples)
    ]
    posts += [
        make_post("new", "TIDAK senang!"),
        make_post("blank", ""),
        make_post("lost", None),
        make_post(None, "senang"),
    ]
    training_labels = [
        make_label(i, f"p{i}", label) for i, (label, _) in enumerate(examples)
    ]
    late_labels = [
        make_label(1000 + i, "new", "positif", labeled_at=TRAINING_CUTOFF)
        for i in range(99)
    ]
    predictions_df = learn_overall_sentiment(
        spark, tables(twitter_posts=posts, post_labels=training_labels + late_labels)
    )
    actual_df = predictions_df.filter("post_id IN ('new', 'p0')").select(
        "in_training", "sentiment"
    )
    assert to_multiset(actual_df) == to_multiset(
        [(False, "negatif"), (True, "positif")]
    )
    assert (
        predictions_df.filter("confidence BETWEEN 1 / 3 AND 1").count()
        == len(examples) + 2
    )
    assert to_multiset(predictions_df) == to_multiset(
        learn_overall_sentiment(
            spark, tables(twitter_posts=posts, post_labels=training_labels)
        )
    )


def test_entity_classifier_scores_each_entity_and_can_be_reloaded(spark, tables, out):
    label_pairs = [
        (label, other) for label in WORD_BY_LABEL for other in WORD_BY_LABEL
    ] * 12
    posts = [
        make_post(f"p{i}", f"Abc {WORD_BY_LABEL[label]}. Lain {WORD_BY_LABEL[other]}")
        for i, (label, other) in enumerate(label_pairs)
    ]
    posts += [
        make_post("new", "#BankSatu senang! Dua (mikro kesal", entity)
        for entity in ("Bank Satu", "Dua (Mikro")
    ]
    labels = [make_label(i, f"p{i}", label) for i, (label, _) in enumerate(label_pairs)]
    predictions_df = learn_entity_sentiment(
        spark, tables(twitter_posts=posts, post_labels=labels), output_dir=out
    )
    held_out_df = predictions_df.filter("NOT in_training").select("entity", "sentiment")
    assert to_multiset(held_out_df) == to_multiset(
        [("Bank Satu", "positif"), ("Dua (Mikro", "negatif")]
    )

    input_df = create_df(
        spark, "text string, entity string", [("Xyz kesal", "Xyz"), (None, None)]
    )
    negative_row, null_row = (
        ClassifierScorer(out, entity_terms()).score(input_df).collect()
    )
    assert (
        negative_row.sentiment == "negatif"
        and negative_row.score < -0.5 < null_row.score
    )


def test_recovers_synthetic_topics_despite_stop_words_and_duplicate_text(spark, tables):
    rng = Random(4)
    topic_words = {
        "Abc": ["kartu", "limit", "blokir", "gesek", "pin"],
        "Xyz": ["antre", "cabang", "kasir", "parkir", "loket"],
    }
    posts = [
        make_post(
            f"p{i}",
            " ".join([entity, "buruk yang dan", *rng.sample(words, rng.randint(2, 4))]),
            entity,
        )
        for entity, words in topic_words.items()
        for i in range(100)
    ]
    posts += [make_post(f"v{i}", "buruk kartu limit yang dan") for i in range(300)]
    posts += [
        make_post("bare", "buruk https://x.invalid/kartu"),
        make_post("happy", "bagus kartu"),
    ]
    actual = defaultdict(dict)
    for row in complaint_topics(
        spark, tables(twitter_posts=posts), topics=2, words_per_topic=5
    ).collect():
        actual[row.entity][
            row.typical_words and frozenset(row.typical_words.split())
        ] = row.posts
    assert actual == {
        "Abc": {frozenset(topic_words["Abc"]): 400, None: 1},
        "Xyz": {frozenset(topic_words["Xyz"]): 100},
    }


def test_no_two_topics_share_half_of_their_words(spark, sample_dir):
    topics = (
        complaint_topics(spark, sample_dir)
        .select("typical_words")
        .dropna()
        .distinct()
        .collect()
    )
    assert len(topics) > 3
    assert all(
        len(set(left.split()) & set(right.split())) < 4
        for (left,), (right,) in combinations(topics, 2)
    )


def test_rarest_word_in_large_vocabulary_is_assigned_a_topic(spark, tables):
    common_words = " ".join(map("".join, product("abcdefghijk", repeat=4)))
    posts = [
        make_post(f"c{suffix}", f"buruk {common_words} {suffix}") for suffix in "wxyz"
    ]
    posts += [
        make_post(f"r{suffix}", f"buruk langka {suffix}", "Rare") for suffix in "uvw"
    ]
    rare_df = complaint_topics(
        spark, tables(twitter_posts=posts), topics=2, iterations=1
    ).filter("entity = 'Rare'")
    assert [(row.topic is not None, row.posts) for row in rare_df.collect()] == [
        (True, 3)
    ]


@pytest.mark.parametrize("target", [SENTIMENT, SCORE], ids=["classifier", "regression"])
def test_feature_selection_keeps_weakest_predictive_term_in_large_vocabulary(
    spark, target
):
    strong_terms_sql = "transform(sequence(1, 40000), term -> label || ':' || term)"
    examples_df = spark.range(0, 90, 1, 1).selectExpr("id", "double(id >= 45) AS label")
    model = fit(
        examples_df.selectExpr(
            "label", f"if(id < 72, {strong_terms_sql}, array('weak')) AS terms"
        ),
        target,
    )
    assert len(model.stages[1].getIndices()) > 2**16
    weak_row, empty_row = predict(
        model, create_df(spark, "terms array<string>", [(["weak"],), ([],)])
    ).collect()
    assert (
        weak_row.prediction > 0.9
        and weak_row.features.numNonzeros() == 1 + empty_row.features.numNonzeros()
    )
