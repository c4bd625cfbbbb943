"""Scoring that avoids repeat inference costs by reusing answers from the call log and a table of scored texts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodmill.functions.calls import CALLS_PER_REQUEST
from moodmill.functions.sentiment import INFERENCE_ERROR
from moodmill.operators.call_log import EXTRACTED, get_latest_overall_answers
from moodmill.operators.joins import lookup_join
from moodmill.operators.selection import records
from moodmill.plans.scoring.runs import publish
from moodmill.sinks.published import result_folder
from moodmill.sources.lexicon import lexicon_scorer
from moodmill.sources.posts import read_records, read_scorable
from moodmill.sources.tables import read_table
from moodmill.storage import store


def recorded_replies_job(
    spark: SparkSession,
    data_dir: str,
    *,
    platform: str = "facebook",
    output_dir: str | None = None,
) -> DataFrame:
    """Publish a platform's records with the answer from the latest logged call for each post.

    A record whose latest call failed, or that was never sent, is published as inference_error.
    """
    answers = get_latest_overall_answers(
        read_table(spark, data_dir, "model_calls"), platform
    )
    scored = lookup_join(read_records(spark, data_dir, platform), answers, ["post_id"])
    return publish(
        scored.fillna({"sentiment": INFERENCE_ERROR}),
        result_folder(platform),
        output_dir,
    )


def score_distinct_texts(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Store one answer per distinct text, with its record count and the model calls saved by deduplication.

    Later runs reuse the table through `CachedScorer`.
    """
    texts = (
        records(read_scorable(spark, data_dir))
        .groupBy("text")
        .agg(F.count("*").alias("records"))
    )
    answers = lexicon_scorer(spark, data_dir).explain(texts)
    savings = answers.selectExpr(
        "* EXCEPT (records)",
        "records",
        f"{CALLS_PER_REQUEST} * (records - 1) AS calls_saved",
    )
    return store(savings, "text_answers", output_dir)


def scoring_backlog(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Reconcile scorable posts with the call log, and write the backlog for the next run.

    Each post's state is answered, failed, never_sent or not_due (present only in the log). Failed and
    never_sent posts are written to the `list=work` partition, and the rest to `list=settled`.
    """
    scorable = read_scorable(spark, data_dir).selectExpr(
        "platform", "post_id", "true AS is_due"
    )
    calls = read_table(spark, data_dir, "model_calls").filter("prompt_kind = 'overall'")
    requests = calls.selectExpr(
        "platform",
        "post_id",
        "request_id",
        "requested_at",
        f"{EXTRACTED} AS is_answered",
    )
    state_expr = """CASE
        WHEN count(is_due) = 0 THEN 'not_due'
        WHEN count(request_id) = 0 THEN 'never_sent'
        WHEN any(is_answered) THEN 'answered'
        ELSE 'failed' END AS state"""
    post_states = (
        scorable.unionByName(requests, allowMissingColumns=True)
        .filter("post_id IS NOT NULL")
        .groupBy("platform", "post_id")
        .agg(
            F.expr(state_expr),
            F.count_distinct("request_id").alias("requests"),
            F.max("requested_at").alias("last_requested_at"),
        )
    )
    backlog = post_states.withColumn(
        "list", F.expr("if(state IN ('never_sent', 'failed'), 'work', 'settled')")
    )
    return store(backlog, "backlog", output_dir, split_by=["list"]).drop("list")
