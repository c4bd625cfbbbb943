"""Tests with hand-computed results covering ties, window boundaries and nulls. Posts and model replies are synthetic."""

import json
from datetime import date

from moodmill.learning.calibration import calibrate_model_scores
from moodmill.plans.calls.reliability import model_usage_counters
from moodmill.plans.calls.replies import (
    extract_replies,
    model_accuracy_report,
    repeat_scoring_vote,
)
from moodmill.plans.calls.requests import extract_prompts
from moodmill.plans.reports.causes import (
    negative_driver_words,
    overall_vs_entity_sentiment,
    rival_mentions,
)
from moodmill.plans.reports.lexicon import lexicon_word_audit
from moodmill.plans.reports.trends import (
    daily_sentiment_trend,
    entity_period_report,
    negative_spike_alerts,
    share_of_voice,
)
from moodmill.plans.scoring.recorded import recorded_replies_job
from moodmill.plans.selection.entities import entity_pattern_audit
from moodmill.plans.selection.periods import period_coverage
from moodmill.plans.selection.records import search_term_yield, selection_funnel
from moodmill.plans.storing.history import post_sentiment_history
from tests.support import START, at, to_multiset, make_call, make_post

HOUR, DAY = 3_600, 86_400


def make_january_date(day: int) -> date:
    return date(2024, 1, day)


def make_post_on_day(
    post_id: str, text: str, day: int, entity: str = "Abc", second: int = 0
) -> dict:
    return make_post(
        post_id,
        text,
        entity,
        post_timestamp=int(START.timestamp()) + (day - 15) * DAY + second,
    )


def make_period(start_day: int | None, end_day: int, entity: str = "Abc") -> dict:
    return {
        "entity": entity,
        "date_from": start_day and make_january_date(start_day),
        "date_to": make_january_date(end_day),
    }


def make_sentiment_call(
    call_id: int, sentiment: str, score: float | str = 0.5, **overrides
) -> dict:
    return make_call(
        call_id, reply=json.dumps({"sentiment": sentiment, "score": score}), **overrides
    )


def label(label_id: int, post_id: str, overall_label: str | None, **overrides) -> dict:
    return {
        "label_id": label_id,
        "platform": "facebook",
        "post_id": post_id,
        "overall_label": overall_label,
    } | overrides


def test_record_is_scored_from_latest_logged_call(spark, tables):
    posts = [
        make_post("p1", "a"),
        make_post("p2", "b"),
        make_post("p3", "c"),
        make_post(None, "d"),
    ]
    calls = [
        make_sentiment_call(1, "positif", requested_at=at(9)),
        make_sentiment_call(2, "Negatif", "-2", requested_at=at(9)),
    ]
    calls += [
        make_sentiment_call(3, "positif", post_id="p2"),
        make_call(4, status_code=429, post_id="p2"),
    ]
    calls += [
        make_sentiment_call(5, "positif", post_id="p3", prompt_kind="entity"),
        make_sentiment_call(6, "positif", post_id=None),
    ]
    published_df = recorded_replies_job(
        spark, tables(facebook_posts=posts, model_calls=calls)
    )
    error_rows = [(text, "inference_error", None) for text in "bcd"]
    assert to_multiset(
        published_df.select("text", "sentiment", "score")
    ) == to_multiset([("a", "Negatif", -2.0), *error_rows])


def test_reply_parsing_tolerates_duplicate_json_keys(spark, tables):
    replies = [
        '{"sentiment": "positif", "score": 0.5, "x": {"a": 1, "a": 2}}',
        '{"x": 1, "x": 2, "sentiment": "netral"}',
        '{"sentiment": "positif", "sentiment": "negatif", "score": 1}',
        '{}],"list":[{},{"sentiment": "positif"}',
    ]
    extracted_df = extract_replies(
        spark,
        tables(
            model_calls=[make_call(i, reply=reply) for i, reply in enumerate(replies)]
        ),
    )
    assert [row[2:] for row in sorted(extracted_df.collect())] == [
        ("positif", 0.5, "ok"),
        ("netral", None, "incomplete"),
        ("negatif", 1.0, "ok"),
        ("inference_error", None, "unparsable"),
    ]


def test_period_bounds_are_inclusive_and_shared_day_counts_as_overlap(spark, tables):
    periods = [
        make_period(1, 5),
        make_period(1, 5),
        make_period(5, 6),
        make_period(7, 7),
        make_period(9, 8),
        make_period(None, 3),
    ]
    posts = [
        make_post_on_day("p1", "a", 1),
        make_post_on_day("p1", "a", 5, second=DAY - 1),
        make_post_on_day("p2", "a", 6),
        make_post_on_day(None, "a", 7),
    ]
    coverage_df = period_coverage(
        spark, tables(twitter_posts=posts, reporting_periods=periods)
    )
    assert to_multiset(coverage_df.drop("entity", "date_from")) == to_multiset(
        [
            (make_january_date(5), 2, "ok", 1, 1, 3),
            (make_january_date(6), 1, "ok", 1, 2, 0),
            (make_january_date(7), 1, "ok", 0, 0, 1),
            (make_january_date(8), 1, "reversed", None, None, None),
            (make_january_date(3), 1, "incomplete", None, None, None),
        ]
    )


def test_entity_audit_compares_regex_and_literal_matches(spark, tables):
    posts = [
        make_post("p", text, "a.b") for text in ("A.B", "A.B", "axb", "none", None)
    ]
    posts += [
        make_post("p", "(x", "(x"),
        make_post("p", "any", ""),
        make_post("p", "any", None),
    ]
    assert to_multiset(
        entity_pattern_audit(spark, tables(tiktok_posts=posts)).drop("platform")
    ) == to_multiset(
        [("a.b", True, 3, 2, 1, 1), ("(x", False, 1, 0, 1, 0), ("", True, 1, 1, 1, 1)]
    )


def test_extraction_is_pending_until_it_succeeds_in_same_attempt(spark, tables):
    calls = [
        make_call(1, "classify", reply=""),
        make_call(2, status_code=503),
        make_call(3, "classify", reply="ya", attempt=2),
    ]
    calls += [
        make_call(4, attempt=2),
        make_call(5, "classify", request_id=2),
        make_call(6, "classify", 429, reply="busy"),
    ]
    prompt_template = (
        "\n        Ektraks sentiment dan score dari text berikut\n        {}\n        "
    )
    assert to_multiset(
        extract_prompts(spark, tables(model_calls=calls * 2))
    ) == to_multiset(
        [
            (1, 1, 1, prompt_template.format(""), True),
            (3, 1, 2, prompt_template.format("ya"), False),
        ]
    )


def test_selection_funnel_accounts_for_every_row(spark, tables):
    posts = [
        make_post("p1", "abc"),
        make_post("p1", "abc"),
        make_post("p1", "abc", keyword=None),
        make_post("p2", "ABC"),
    ]
    posts += [
        make_post("p3", "other"),
        make_post("p4", None),
        make_post("p5", "abc", None),
    ]
    assert to_multiset(
        selection_funnel(spark, tables(tiktok_posts=posts, twitter_posts=posts[4:]))
    ) == to_multiset(
        [
            ("tiktok", "Abc", 6, 1, 1, 1, 3, 2),
            ("tiktok", None, 1, 0, 1, 0, 0, 0),
            ("twitter", "Abc", 2, 1, 0, 0, 1, 1),
            ("twitter", None, 1, 0, 0, 0, 1, 1),
        ]
    )


def test_post_matched_by_two_search_terms_is_not_counted_as_exclusive(spark, tables):
    posts = [
        make_post("p1", "abc"),
        make_post("p1", "edited"),
        make_post("p2", "other"),
        make_post("p1", "edited", search_term=None),
    ]
    yield_df = search_term_yield(
        spark, tables(twitter_posts=[*posts, make_post(None, "abc")])
    )
    assert to_multiset(yield_df.drop("platform", "entity", "keyword")) == to_multiset(
        [("s", 2, 1, 1, 0.5), (None, 1, 0, 0, 0.0)]
    )


def test_usage_counters_roll_up_across_day_boundary(spark, tables):
    calls = [
        make_call(1, requested_at=at(-0.001), prompt_tokens=7),
        make_call(2, status_code=429, throttled_secs=5),
    ]
    calls += [
        make_call(3, status_code=599, prompt_tokens=1, reply_tokens=2),
        make_call(4, status_code=None, platform="tiktok"),
    ]
    assert to_multiset(
        model_usage_counters(spark, tables(model_calls=calls * 2))
    ) == to_multiset(
        [
            ("day", "facebook", make_january_date(14), 1, 1, 0, 0, 0, 7, 0),
            ("day", "facebook", make_january_date(15), 2, 0, 1, 1, 0, 3, 5),
            ("day", "tiktok", make_january_date(15), 1, 0, 0, 0, 1, 0, 0),
            ("platform", "facebook", None, 3, 1, 1, 1, 0, 10, 5),
            ("platform", "tiktok", None, 1, 0, 0, 0, 1, 0, 0),
            ("job", None, None, 4, 1, 1, 1, 1, 10, 5),
        ]
    )


def test_accuracy_report_joins_each_label_to_latest_valid_prediction(spark, tables):
    calls = [
        make_sentiment_call(1, "negatif"),
        make_sentiment_call(2, " Positif"),
        make_sentiment_call(3, "unsure"),
    ]
    calls += [make_sentiment_call(4, "netral", prompt_kind="entity", entity="Abc")]
    labels = [
        label(1, "p1", "POSITIF "),
        label(2, "p1", "positif", entity="Abc", entity_label="negatif"),
    ]
    labels += [
        label(3, "p1", "ragu", entity="abc", entity_label="netral"),
        label(4, "p2", "positif"),
    ]
    assert to_multiset(
        model_accuracy_report(
            spark, tables(model_calls=calls, post_labels=labels)
        ).drop("platform")
    ) == to_multiset(
        [
            ("overall", "positif", "positif", 2, 1.0),
            ("entity", "negatif", "netral", 1, 1.0),
        ]
    )


def test_vote_tie_is_broken_by_latest_label(spark, tables):
    calls = [
        make_sentiment_call(i, vote)
        for i, vote in enumerate(["positif", "negatif", "Positif", "negatif", "netral"])
    ]
    calls += [make_sentiment_call(9, "positif", post_id="asked once")] * 2
    assert to_multiset(
        repeat_scoring_vote(spark, tables(model_calls=calls))
    ) == to_multiset([("facebook", "p1", None, "overall", 5, 3, "negatif", 0.4)])


def test_period_over_period_change_is_null_for_empty_period_and_next_period(
    spark, tables
):
    periods = [
        make_period(1, 2),
        make_period(2, 3),
        make_period(4, 4),
        make_period(5, 5),
    ]
    posts = [
        make_post_on_day("p1", "bagus", 1),
        make_post_on_day("p2", "biasa", 2),
        make_post_on_day("p3", "buruk", 3),
        make_post_on_day("p4", "bagus", 5),
    ]
    report_df = entity_period_report(
        spark, tables(twitter_posts=posts, reporting_periods=periods)
    )
    assert [row[3:] for row in sorted(report_df.collect())] == [
        (2, 1, 0, 1, 0.5, None),
        (2, 0, 1, 1, -0.5, -1.0),
        (0, 0, 0, 0, None, None),
        (1, 1, 0, 0, 1.0, None),
    ]


def test_rolling_window_covers_current_and_previous_six_days(spark, tables):
    posts = [
        make_post_on_day("p1", "bagus", 1),
        make_post_on_day("p2", "buruk", 7, second=DAY - 1),
        make_post_on_day("p3", "biasa", 8),
    ]
    trend_df = daily_sentiment_trend(
        spark,
        tables(twitter_posts=[*posts, make_post("p4", "bagus", post_timestamp=None)]),
    )
    assert to_multiset(trend_df.drop("entity")) == to_multiset(
        [
            (make_january_date(1), 1, 1.0, 1, 1.0),
            (make_january_date(7), 1, -1.0, 2, 0.0),
            (make_january_date(8), 1, 0.0, 2, -0.5),
        ]
    )


def test_spike_alert_requires_five_active_days_in_previous_fourteen(spark, tables):
    baseline_days = {"Abc": (2, 12, 13, 14, 15), "Xyz": (1, 12, 13, 14, 15)}
    posts = [
        make_post_on_day(f"q{day}", "biasa", day, entity)
        for entity, days in baseline_days.items()
        for day in days
    ]
    posts += [
        make_post_on_day(f"n{i}", "buruk", 16, entity)
        for entity in baseline_days
        for i in range(3)
    ]
    posts += [make_post_on_day(f"b{i}", "buruk", 2) for i in range(14)]
    assert to_multiset(
        negative_spike_alerts(spark, tables(twitter_posts=posts))
    ) == to_multiset(
        [
            ("Abc", make_january_date(2), 15, 14, 0.0, False),
            ("Abc", make_january_date(16), 3, 3, 1.0, True),
            ("Xyz", make_january_date(16), 3, 3, 0.0, False),
        ]
    )


def test_share_of_voice_ranks_ties_equally_and_starts_weeks_on_monday(spark, tables):
    posts = [
        make_post_on_day("p1", "buruk", 15, "A"),
        make_post_on_day("p2", "biasa", 21, "A", DAY - 1),
        make_post_on_day("p3", "biasa", 16, "B"),
    ]
    posts += [
        make_post_on_day("p4", "biasa", 17, "B"),
        make_post_on_day("p5", "buruk", 18, "C"),
        make_post_on_day("p6", "bagus", 22, "A"),
    ]
    assert to_multiset(
        share_of_voice(spark, tables(twitter_posts=posts)).drop("platform")
    ) == to_multiset(
        [
            (make_january_date(15), "A", 2, 0.4, 0.5, 1),
            (make_january_date(15), "B", 2, 0.4, 0.0, 1),
            (make_january_date(15), "C", 1, 0.2, 0.5, 3),
            (make_january_date(22), "A", 1, 1.0, None, 1),
        ]
    )


def test_words_with_equal_lift_are_ranked_alphabetically(spark, tables):
    texts = [
        "buruk pin kartu yang Kartu",
        "buruk pin kartu yang dua",
        "lambat pin kartu yang dua",
        "yang",
    ]
    posts = [make_post(f"p{i}", text) for i, text in enumerate(texts)]
    assert to_multiset(
        negative_driver_words(spark, tables(twitter_posts=posts)).drop("entity")
    ) == to_multiset(
        [(1, "kartu", 3, 0, 2.4), (2, "pin", 3, 0, 2.4), (3, "yang", 3, 1, 1.2)]
    )


def test_overall_and_entity_sentiment_can_differ(spark, tables):
    texts = ["abc buruk! bagus cepat", "bagus", "bagus\nABC", "abc bagus"]
    posts = [make_post(f"p{i}", text) for i, text in enumerate(texts)] + [
        make_post("p9", "bagus", None)
    ]
    assert to_multiset(
        overall_vs_entity_sentiment(spark, tables(twitter_posts=posts)).drop("entity")
    ) == to_multiset(
        [
            ("positif", "negatif", 1, 0.25),
            ("positif", "netral", 2, 0.5),
            ("positif", "positif", 1, 0.25),
        ]
    )


def test_calibration_pools_score_magnitudes_with_non_monotonic_accuracy(spark, tables):
    scores = {"weak": 0.3, "middle": -0.6, "strong": 1, "quoted": "0.9"}
    calls = [
        make_sentiment_call(i, "positif", score, post_id=post_id)
        for i, (post_id, score) in enumerate(scores.items())
    ]
    annotations = [("weak", "positif"), *[("middle", "netral")] * 3, ("middle", None)]
    annotations += [("strong", "Positif"), ("quoted", "netral")]
    labels = [label(i, *annotation) for i, annotation in enumerate(annotations)]
    assert to_multiset(
        calibrate_model_scores(
            spark, tables(model_calls=calls, post_labels=labels)
        ).drop("sentiment")
    ) == to_multiset([(0.3, 1, 1, 0.25), (0.6, 3, 0, 0.25), (1.0, 1, 1, 1.0)])


def test_lexicon_audit_flags_words_at_two_standard_deviations_or_more(spark, tables):
    posts = [
        make_post(f"p{i}", "cepat cepat buruk" + " bagus" * (i < 3)) for i in range(4)
    ] + [make_post("split", "lambat")]
    labels = [label(i, f"p{i}", "negatif") for i in range(4)]
    labels += [label(8, "split", "positif"), label(9, "split", "negatif")]
    assert to_multiset(
        lexicon_word_audit(
            spark, tables(facebook_posts=posts, post_labels=labels)
        ).drop("polarity")
    ) == to_multiset(
        [
            ("cepat", 0, 4, True),
            ("bagus", 0, 3, False),
            ("buruk", 4, 0, False),
            ("lambat", 0, 0, False),
            ("élok", 0, 0, False),
        ]
    )


def test_rival_mentions_ignore_matches_within_own_entity_name(spark, tables):
    short_name = "Bank Abc"
    long_name = "Bank Abc Digital"
    posts = [
        make_post("p1", "bank abc digital bagus", long_name),
        make_post("p2", "Bank Abc Digital bagus. Bank Abc buruk", long_name),
    ]
    posts += [make_post("p3", "Bank Abc Digital cepat", short_name)]
    data_dir = tables(
        twitter_posts=posts,
        reporting_periods=[make_period(1, 2, short_name), make_period(1, 2, long_name)],
    )
    assert to_multiset(rival_mentions(spark, data_dir)) == to_multiset(
        [(long_name, short_name, 1, 0, 1, 0), (short_name, long_name, 1, 1, 0, 0)]
    )


def test_history_versions_span_hours_and_reverted_text_creates_new_version(
    spark, tables
):
    scrapes = [
        (0, "bagus"),
        (1, "bagus"),
        (HOUR, "bagus"),
        (2 * HOUR, "bagus"),
        (2 * HOUR + 1, "Buruk"),
    ]
    scrapes += [
        (2 * HOUR + 1, "buruk"),
        (3 * HOUR, None),
        (4 * HOUR, "buruk"),
        (5 * HOUR, "bagus"),
        (5 * HOUR + 1, ""),
    ]
    posts = [
        make_post(post_id, text, scraped_at=at(offset_secs))
        for offset_secs, text in scrapes
        for post_id in ("p", None)
    ]
    assert to_multiset(
        post_sentiment_history(spark, tables(twitter_posts=posts)).drop(
            "platform", "post_id", "score"
        )
    ) == to_multiset(
        [
            (1, "bagus", at(0), at(2 * HOUR + 1), "positif", None),
            (2, "buruk", at(2 * HOUR + 1), at(5 * HOUR), "negatif", "positif"),
            (3, "bagus", at(5 * HOUR), at(5 * HOUR + 1), "positif", "negatif"),
            (4, "", at(5 * HOUR + 1), None, "netral", "positif"),
        ]
    )
