"""Probability calibration: map the magnitude of the model's score to the probability that its label is correct."""

from functools import reduce

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodmill.functions.sentiment import NEGATIVE, POSITIVE, valid_label_or_null
from moodmill.operators.call_log import get_latest_calls, get_overall_scores
from moodmill.schemas import POST_KEY
from moodmill.session import run_in_parallel
from moodmill.sources.tables import read_spread, read_table
from moodmill.storage import checkpoint, store

_CALIBRATED = (POSITIVE, NEGATIVE)


def calibrate_model_scores(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Compute and store the agreement rate between model and human labels at each `strength` (absolute score).

    `probability` is the isotonic regression of those rates: the closest fit that is non-decreasing
    in `strength`.
    """
    scores = get_overall_scores(read_spread(spark, data_dir, "model_calls"))
    latest_scores = get_latest_calls(
        scores.filter(F.col("sentiment").isin(*_CALIBRATED)),
        POST_KEY,
        ["sentiment", "score"],
    )
    labels = read_table(spark, data_dir, "post_labels").withColumn(
        "human_label", valid_label_or_null("overall_label")
    )
    label_counts = (
        labels.filter("human_label IS NOT NULL")
        .groupBy(*POST_KEY, "human_label")
        .count()
    )
    labelled_scores = label_counts.join(latest_scores, list(POST_KEY))
    points = checkpoint(
        labelled_scores.groupBy("sentiment", F.abs("score").alias("strength")).agg(
            F.expr("sum(count) AS judgements"),
            F.expr("sum(if(human_label = sentiment, count, 0)) AS confirmed"),
        )
    )
    points_per_label = [
        points.filter(F.col("sentiment") == label) for label in _CALIBRATED
    ]
    curves = run_in_parallel(spark, _with_isotonic_fit, points_per_label)
    return store(reduce(DataFrame.unionByName, curves), "calibration", output_dir)


def _with_isotonic_fit(points: DataFrame) -> DataFrame:
    agreement_rates = points.withColumn("label", F.expr("confirmed / judgements"))
    regression = IsotonicRegression(
        featuresCol="strength", weightCol="judgements", predictionCol="probability"
    )
    return regression.fit(agreement_rates).transform(points)
