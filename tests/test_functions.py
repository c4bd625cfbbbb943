"""Tests for column expressions on hand-picked values. The malformed JSON is synthetic test data."""

from datetime import date

import pytest

from moodmill.functions.columns import digest
from moodmill.functions.dates import post_day, week_start
from moodmill.functions.patterns import (
    is_valid_pattern,
    mentions_entity,
    extract_entity_sentences,
)
from moodmill.functions.prompts import ENTITY_PROMPT, render_prompt
from moodmill.functions.replies import extract_label, extract_score
from moodmill.functions.text import mentioned_handles, words
from moodmill.inference.model import Request
from moodmill.operators.call_log import with_answers
from tests.support import create_df


@pytest.fixture
def check(spark):
    """Return a helper asserting that `column` maps each key of `cases` (a row of `schema`) to its expected value."""

    def assert_cases(column, schema, cases):
        rows = [key if isinstance(key, tuple) else (key,) for key in cases]
        assert (
            dict(
                zip(
                    cases,
                    (
                        row[0]
                        for row in create_df(spark, schema, rows)
                        .select(column)
                        .collect()
                    ),
                )
            )
            == cases
        )

    return assert_cases


def test_words_tokenises_into_lowercase_letter_sequences(check):
    cases = {
        "Bagus2x, ÉLOK_sekali": ["bagus", "x", "élok", "sekali"],
        "猫😡мило ok": ["猫", "мило", "ok"],
        "İbagus": ["i\u0307bagus"],
        "": [],
        None: None,
    }
    check(words("text"), "text string", cases)


def test_mentions_exclude_email_addresses(check):
    check(
        mentioned_handles("text"),
        "text string",
        {"@Ann é@b_1 me@cy @@dee @e@f @": ["ann", "b_1", "dee", "e"]},
    )


def test_entity_matches_as_unicode_case_insensitive_regex(check):
    cases = {
        ("ÉCLAIR enak", "éclair"): True,
        ("pt- abc", "PT. Abc"): True,
        ("a\rc", "a.c"): True,
        ("a\nc", "a.c"): False,
        ("xyz", "Abc|XYZ"): True,
        ("", ""): True,
        ("eclair", "éclair"): False,
        ("*c", "*c"): False,
        ("ab", "a)(b"): False,
        ("anything", None): False,
        (None, "abc"): False,
    }
    check(mentions_entity(), "text string, entity string", cases)


def test_pattern_validity(check):
    cases = {
        "Abc": True,
        "": True,
        "A (b)": True,
        "A (b": False,
        "[a": False,
        "a\\": False,
        "+a": False,
        None: None,
    }
    check(is_valid_pattern("entity"), "entity string", cases)


def test_extracts_sentences_that_mention_entity(check):
    text = "Abc bagus. Xyz buruk!\nabc cepat?"
    cases = {
        (text, "abc"): "Abc bagus\nabc cepat",
        (text, "bagus. xyz"): "",
        (text, None): "",
        (text, "(a"): "",
    }
    check(extract_entity_sentences(), "text string, entity string", cases)


def test_post_day_is_utc_date_or_null_when_out_of_range(check):
    cases = {
        1_704_067_199: date(2023, 12, 31),
        1_704_067_200: date(2024, 1, 1),
        -1: date(1969, 12, 31),
        253_402_300_799: date(9999, 12, 31),
        253_402_300_800: None,
        -(2**63): None,
        None: None,
    }
    check(post_day(), "post_timestamp bigint", cases)


def test_weeks_start_on_monday(check):
    check(
        week_start("day"),
        "day date",
        {date(2024, 1, 7): date(2024, 1, 1), date(2024, 1, 8): date(2024, 1, 8)},
    )


def test_digest_distinguishes_nulls_and_column_boundaries(spark):
    rows = [
        ("ab", ""),
        ("a", "b"),
        ("ab", None),
        (None, "ab"),
        ("", "ab"),
        ("1:a", None),
        ("-1", ""),
    ]
    assert create_df(spark, "a string, b string", rows).select(
        digest("a", "b")
    ).distinct().count() == len(rows)


def test_rendered_prompts_match_live_request_prompts(check):
    inputs = [("{entity} 100% \\n", 'A"b'), ("", None)]
    cases = {args: Request(ENTITY_PROMPT, *args).prompt for args in inputs}
    check(
        render_prompt(ENTITY_PROMPT, text="text", entity="entity"),
        "text string, entity string",
        cases,
    )
    assert 'entitas "None" menjadi' in cases["", None]


def test_extracts_label_and_score_from_free_text_replies(check):
    check(
        extract_label("reply"),
        "reply string",
        {"kepositifan **NETRAL** negatif": "netral", "no": None, None: None},
    )
    scores = {
        "skor -0,75.": -0.75,
        "(15%) 3": 0.15,
        "15 %": 15.0,
        "--.5": 5.0,
        "1. lalu": 1.0,
        "٣": None,
        None: None,
    }
    check(extract_score("reply"), "reply string", scores)


def test_structured_replies_are_parsed_strictly(spark):
    not_an_object = (False, None, None)
    cases = {
        ' {"score": -5E-1, "sentiment": "neg\\u0061tif"}\n': (True, "negatif", -0.5),
        '{"sentiment": "3", "score": "1e2"}': (True, "3", 100.0),
        '{"sentiment": 3, "score": " 1"}': (True, None, None),
        '{"sentiment": ["netral"], "score": "NaN"}': (True, None, None),
        '{"Score": 1, "more": {"score": 1}}': (True, None, None),
        '{"score": 1,}': not_an_object,
        '{"score": NaN}': not_an_object,
        '{"score": 01}': not_an_object,
        '{"score": 1}, 2]': not_an_object,
        '{"score": 1} // sure': not_an_object,
        '{"sentiment": "two\nlines"}': not_an_object,
        '"{}"': not_an_object,
    }
    calls_df = create_df(
        spark,
        "step string, status_code int, reply string",
        [("extract", 200, reply) for reply in cases],
    )
    assert {
        row.reply: (row.is_object, row.sentiment, row.score)
        for row in with_answers(calls_df).collect()
    } == cases
