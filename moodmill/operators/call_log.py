"""Queries over the model call log, which may contain duplicate rows from redelivery."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodmill.functions.calls import SUCCEEDED
from moodmill.functions.columns import expand_struct
from moodmill.functions.replies import ANSWER_KEYS, parse_structured_answer
from moodmill.functions.sentiment import valid_label_or_null
from moodmill.functions.strict_json import with_json_object
from moodmill.operators.ranking import greatest_per_key

ATTEMPT_KEY = ("request_id", "attempt")
CLASSIFIED = f"step = 'classify' AND {SUCCEEDED}"
EXTRACTED = f"step = 'extract' AND {SUCCEEDED}"


def deduplicate_calls(calls: DataFrame, *columns: str) -> DataFrame:
    """Select `call_id` and the given SQL expressions, then deduplicate. Only those columns are shuffled."""
    return calls.selectExpr("call_id", *columns).distinct()


def get_latest_calls(
    calls: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return `columns` from the latest call per key, ordered by `requested_at` and then `call_id`."""
    return greatest_per_key(calls, keys, by=["requested_at", "call_id", *columns]).drop(
        "requested_at", "call_id"
    )


def with_answers(calls: DataFrame) -> DataFrame:
    """Add the `parse_structured_answer` fields to `calls`. Only replies to successful extract calls are parsed."""
    with_replies = calls.withColumn("_reply", F.expr(f"if({EXTRACTED}, reply, NULL)"))
    parsed = with_json_object(
        with_replies, "_reply", "_document", dict.fromkeys(ANSWER_KEYS)
    )
    return parsed.select(
        *calls.columns, expand_struct(parse_structured_answer("_document"))
    )


def verdicts(calls: DataFrame) -> DataFrame:
    """Return calls with a valid label, with the normalised label in `sentiment`."""
    answers = with_answers(calls.filter(EXTRACTED))
    return answers.withColumn("sentiment", valid_label_or_null("sentiment")).filter(
        "sentiment IS NOT NULL"
    )


def get_overall_scores(calls: DataFrame) -> DataFrame:
    """Return overall-prompt calls whose `score` is an unquoted number between -1 and 1."""
    answers = with_answers(calls.filter(f"prompt_kind = 'overall' AND {EXTRACTED}"))
    return answers.filter("score BETWEEN -1 AND 1 AND NOT score_is_quoted")


def get_latest_overall_answers(calls: DataFrame, platform: str) -> DataFrame:
    """Return `sentiment` and `score` (possibly null) from the latest overall call per `post_id` on `platform`."""
    overall_calls = calls.filter(F.col("platform") == platform).filter(
        "prompt_kind = 'overall' AND post_id IS NOT NULL"
    )
    latest_calls = get_latest_calls(
        overall_calls, ["post_id"], ["step", "status_code", "reply"]
    )
    return with_answers(latest_calls).select("post_id", "sentiment", "score")
