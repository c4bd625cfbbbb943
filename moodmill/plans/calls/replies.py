"""Jobs that parse model replies, validate them against the prompt contract and measure label quality."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moodmill.functions.replies import extract_label, extract_score
from moodmill.functions.sentiment import (
    INFERENCE_ERROR,
    LABELS,
    NEUTRAL,
    NEUTRAL_BAND,
    valid_label_or_null,
    normalise_label,
)
from moodmill.operators.call_log import (
    ATTEMPT_KEY,
    CLASSIFIED,
    EXTRACTED,
    deduplicate_calls,
    get_latest_calls,
    verdicts,
    with_answers,
)
from moodmill.operators.joins import lookup_join
from moodmill.operators.ranking import greatest_per_key
from moodmill.sources.tables import read_spread, read_table
from moodmill.storage import store

_REPLY_COLUMNS = ("step", "status_code", "reply")


def extract_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the typed sentiment and score of each extract call, with a `status` explaining any default value."""
    extract_calls = read_table(spark, data_dir, "model_calls").filter(
        "step = 'extract'"
    )
    status_expr = f"""CASE
        WHEN ({EXTRACTED}) IS NOT TRUE THEN 'call_failed'
        WHEN NOT is_object THEN 'unparsable'
        WHEN sentiment IS NULL OR score IS NULL THEN 'incomplete'
        ELSE 'ok' END AS status"""
    parsed = with_answers(
        deduplicate_calls(extract_calls, "request_id", *_REPLY_COLUMNS)
    )
    with_status = parsed.selectExpr(
        "call_id", "request_id", "sentiment", "score", status_expr
    )
    return with_status.fillna({"sentiment": INFERENCE_ERROR})


def parse_free_text_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the label and score from each classify reply and flag whether the extract call `agrees`.

    If agreement is high, the extract call could be skipped, saving half the cost.
    """
    calls = read_table(spark, data_dir, "model_calls")
    replies = deduplicate_calls(calls.filter(CLASSIFIED), *ATTEMPT_KEY, "reply")
    extract_results = with_answers(
        greatest_per_key(
            calls.filter(EXTRACTED), ATTEMPT_KEY, by=["call_id", *_REPLY_COLUMNS]
        )
    )
    joined = lookup_join(
        replies,
        extract_results.select(
            *ATTEMPT_KEY, normalise_label("sentiment").alias("extracted")
        ),
        ATTEMPT_KEY,
    )
    parsed = joined.withColumn(
        "sentiment", F.coalesce(extract_label("reply"), F.lit(INFERENCE_ERROR))
    )
    labels_match = F.col("extracted") == F.col("sentiment")
    return parsed.select(
        "call_id",
        "sentiment",
        extract_score("reply").alias("score"),
        labels_match.alias("agrees"),
    )


def score_contract_check(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Validate each parsed reply against the prompt contract and write it with the result in `finding`.

    Valid rows go to the `shelf=clean` partition. Invalid rows go to `shelf=quarantine` with their raw reply.
    """
    parsed = with_answers(
        deduplicate_calls(
            read_table(spark, data_dir, "model_calls").filter(EXTRACTED),
            *_REPLY_COLUMNS,
        )
    )
    label = F.col("sentiment")
    abs_score = F.abs("score")
    finding = (
        F.when(label.isNull(), "no_label")
        .when(~label.isin(*LABELS), "bad_label")
        .when(abs_score.isNull(), "no_score")
        .when(abs_score > 1, "out_of_range")
        .when((label == NEUTRAL) != (abs_score <= NEUTRAL_BAND), "band_mismatch")
        .otherwise("ok")
    )
    validated = parsed.withColumn("finding", finding).selectExpr(
        "call_id",
        "sentiment",
        "score",
        "finding",
        "if(finding = 'ok', NULL, reply) AS raw_reply",
        "if(finding = 'ok', 'clean', 'quarantine') AS shelf",
    )
    return store(validated, "checked_answers", output_dir, split_by=["shelf"]).drop(
        "raw_reply", "shelf"
    )


def repeat_scoring_vote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the majority-vote label for each prompt scored more than once, breaking ties by the latest label."""
    prompt_keys = ["platform", "post_id", "entity", "prompt_kind"]
    extract_calls = read_table(spark, data_dir, "model_calls").filter(
        f"post_id IS NOT NULL AND {EXTRACTED}"
    )
    votes = verdicts(
        deduplicate_calls(extract_calls, *prompt_keys, "requested_at", *_REPLY_COLUMNS)
    ).groupBy(*prompt_keys, "sentiment")
    vote_counts = votes.agg(
        F.expr("count(*) AS votes"),
        F.expr("max((requested_at, call_id)) AS last_given"),
    )
    majority_labels = vote_counts.groupBy(*prompt_keys).agg(
        F.expr("sum(votes) AS verdicts"),
        F.expr("count(*) AS distinct_labels"),
        F.expr("max_by(sentiment, (votes, last_given)) AS sentiment"),
        F.expr("max(votes) / sum(votes) AS agreement"),
    )
    return majority_labels.filter("verdicts >= 2")


def model_accuracy_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a confusion matrix of human labels against the latest model label, per platform and prompt kind.

    Both sides are pre-aggregated to a few rows per join key, so no single post can skew the join.
    """
    join_keys = ["platform", "post_id", "prompt_kind", "about"]
    target_entity = F.expr("if(prompt_kind = 'entity', entity, '')")
    predictions = verdicts(read_spread(spark, data_dir, "model_calls")).withColumn(
        "about", target_entity
    )
    model_labels = get_latest_calls(
        predictions, join_keys, ["sentiment"]
    ).withColumnRenamed("sentiment", "model_label")
    annotations = read_table(spark, data_dir, "post_labels").selectExpr(
        "*",
        "stack(2, 'overall', overall_label, 'entity', entity_label) AS (prompt_kind, label)",
    )
    human_labels = annotations.withColumns(
        {"about": target_entity, "human_label": valid_label_or_null("label")}
    )
    label_counts = (
        human_labels.filter("human_label IS NOT NULL")
        .groupBy(*join_keys, "human_label")
        .count()
    )
    row_keys = ["platform", "prompt_kind", "human_label"]
    matrix = (
        label_counts.join(model_labels, join_keys)
        .groupBy(*row_keys, "model_label")
        .agg(F.sum("count").alias("judgements"))
    )
    return matrix.withColumn(
        "label_share",
        F.col("judgements") / F.sum("judgements").over(Window.partitionBy(*row_keys)),
    )
