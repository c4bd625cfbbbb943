"""Scoring from the response table of a batch inference run on the hosted model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodmill.functions.calls import SUCCEEDED, MAX_RETRIES, RETRYABLE
from moodmill.functions.columns import digest
from moodmill.functions.prompts import EXTRACT_PROMPT, OVERALL_PROMPT, render_prompt
from moodmill.functions.sentiment import INFERENCE_ERROR
from moodmill.operators.call_log import with_answers
from moodmill.operators.joins import lookup_join
from moodmill.operators.selection import records
from moodmill.plans.scoring.runs import PlatformResults
from moodmill.sources.posts import read_scorable
from moodmill.sources.tables import read_table
from moodmill.storage import store


def bulk_responses_job(
    spark: SparkSession,
    data_dir: str,
    *,
    retries: int = MAX_RETRIES,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish records for all platforms, looking up their answers in `service_responses` by prompt.

    A record whose text has no answer under the retry policy is published as inference_error.
    """
    answers = answers_by_prompt(
        read_table(spark, data_dir, "service_responses"), retries
    )
    keyed_records = _with_prompt_key(
        records(read_scorable(spark, data_dir)), OVERALL_PROMPT, "text", "prompt_key"
    )
    results = PlatformResults(spark, output_dir)
    results.replace(
        lookup_join(keyed_records, answers, ["prompt_key"]).fillna(
            {"sentiment": INFERENCE_ERROR}
        )
    )
    return results.read()


def answers_by_prompt(responses: DataFrame, retries: int) -> DataFrame:
    """Resolve the final `sentiment` and `score` (nullable) of each classify prompt, keyed by its digest `prompt_key`.

    An attempt consists of the first classify response and, if it succeeded with a reply, the first response to the
    extract prompt built from that reply. Only rate limits and server errors are retried; a missing response is terminal.
    """
    is_classify = F.col("prompt").startswith(OVERALL_PROMPT.partition("{text}")[0])
    valid_attempts = responses.filter(F.col("attempt").between(1, 1 + retries))
    grouped = valid_attempts.groupBy(
        digest("prompt").alias("key"), "attempt", is_classify.alias("opens")
    )
    first_responses = grouped.agg(
        F.min(F.struct("response_id", "status_code", "reply")).alias("first")
    )
    calls = store(
        first_responses.select(
            "key", "attempt", "opens", "first.status_code", "first.reply"
        ),
        "responses",
    )

    classify_calls = calls.filter("opens").withColumn(
        "goes_on", F.expr(f"{SUCCEEDED} AND reply IS NOT NULL")
    )
    extract_calls = calls.filter("NOT opens").selectExpr(
        "key AS next_key", "attempt", "(status_code, reply) AS follow_up"
    )
    joined = lookup_join(
        _with_prompt_key(classify_calls, EXTRACT_PROMPT, "reply", "next_key"),
        extract_calls,
        ["next_key", "attempt"],
    )
    outcomes = joined.selectExpr(
        "key AS prompt_key",
        "attempt",
        "if(goes_on, 'extract', 'classify') AS step",
        "if(goes_on, follow_up.status_code, status_code) AS status_code",
        "follow_up.reply",
    )
    retry_summary = outcomes.groupBy("prompt_key").agg(
        F.expr(
            f"min((attempt, step, status_code, reply)) FILTER (WHERE {RETRYABLE} IS NOT TRUE) AS last"
        ),
        F.expr(f"collect_list(attempt) FILTER (WHERE {RETRYABLE}) AS retried"),
    )
    final_attempts = retry_summary.filter(
        "size(filter(retried, earlier -> earlier < last.attempt)) = last.attempt - 1"
    )
    return with_answers(final_attempts.select("prompt_key", "last.*")).select(
        "prompt_key", "sentiment", "score"
    )


def _with_prompt_key(
    df: DataFrame, template: str, text_col: str, key_col: str
) -> DataFrame:
    return df.withColumn(key_col, render_prompt(template, text=text_col)).withColumn(
        key_col, digest(key_col)
    )
