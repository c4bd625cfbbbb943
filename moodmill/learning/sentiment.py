"""Local models that label and score every post without calling the hosted model.

Each model is trained on examples from before `cutoff`, saved to `output_dir`, and evaluated on later
examples whose posts are not in the training set.
"""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodmill.functions.sentiment import LABELS, NEGATIVE, POSITIVE, normalise_label
from moodmill.learning.linear import SCORE, SENTIMENT, train_and_predict
from moodmill.learning.terms import entity_terms, sentiment_terms
from moodmill.operators.call_log import deduplicate_calls, get_overall_scores
from moodmill.operators.selection import get_latest_texts
from moodmill.schemas import POST_KEY
from moodmill.sources.tables import read_posts, read_spread, read_table
from moodmill.storage import checkpoint

TRAINING_CUTOFF = datetime(2024, 3, 1, tzinfo=UTC)


def learn_overall_sentiment(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: datetime = TRAINING_CUTOFF,
    output_dir: str | None = None
) -> DataFrame:
    """Train an overall sentiment classifier on human labels and classify each post's latest text."""
    examples = _read_human_labels(spark, data_dir, POST_KEY, "overall_label", cutoff)
    posts = get_latest_texts(read_posts(spark, data_dir), POST_KEY)
    predictions = train_and_predict(
        posts, examples, POST_KEY, sentiment_terms(), SENTIMENT, output_dir
    )
    return predictions.select(*POST_KEY, "in_training", "sentiment", "confidence")


def learn_entity_sentiment(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: datetime = TRAINING_CUTOFF,
    output_dir: str | None = None
) -> DataFrame:
    """Train an entity-level sentiment classifier on human labels and classify each (post, entity) pair."""
    keys = (*POST_KEY, "entity")
    examples = _read_human_labels(spark, data_dir, keys, "entity_label", cutoff)
    posts = get_latest_texts(read_posts(spark, data_dir), keys)
    predictions = train_and_predict(
        posts, examples, keys, entity_terms(), SENTIMENT, output_dir
    )
    return predictions.select(*keys, "in_training", "sentiment")


def distill_model_scores(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: datetime = TRAINING_CUTOFF,
    output_dir: str | None = None
) -> DataFrame:
    """Train a regression model on the hosted model's logged scores and score each post's latest text.

    The prompt does not specify the sign of a score, so training derives it from the accompanying sentiment label.
    """
    scores = get_overall_scores(read_spread(spark, data_dir, "model_calls"))
    sign = F.when(normalise_label("sentiment") == POSITIVE, 1).when(
        normalise_label("sentiment") == NEGATIVE, -1
    )
    label = F.coalesce(F.when(F.col("is_training"), sign * F.abs("score")), "score")
    labelled = scores.select("*", _is_before_cutoff("requested_at", cutoff)).withColumn(
        "label", label
    )
    examples = deduplicate_calls(labelled, *POST_KEY, "label", "is_training")
    posts = get_latest_texts(read_posts(spark, data_dir), POST_KEY)
    predictions = train_and_predict(
        posts, checkpoint(examples), POST_KEY, sentiment_terms(), SCORE, output_dir
    )
    return predictions.selectExpr(*POST_KEY, "in_training", "prediction AS score")


def _read_human_labels(
    spark: SparkSession,
    data_dir: str,
    keys: tuple[str, ...],
    label_column: str,
    cutoff: datetime,
) -> DataFrame:
    label = F.array_position(F.lit(list(LABELS)), normalise_label(label_column)) - 1
    post_labels = read_table(spark, data_dir, "post_labels")
    return post_labels.select(
        "label_id", *keys, label.alias("label"), _is_before_cutoff("labeled_at", cutoff)
    ).filter("label >= 0")


def _is_before_cutoff(timestamp_column: str, cutoff: datetime) -> Column:
    return (F.col(timestamp_column) < cutoff).alias("is_training")
