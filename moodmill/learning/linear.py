"""Linear models on hashed text features: training, persistence, prediction and held-out evaluation."""

import json
import logging
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, Normalizer, VectorSlicer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodmill.functions.sentiment import LABELS, NEGATIVE, POSITIVE
from moodmill.operators.joins import lookup_join
from moodmill.storage import (
    FileSystemClient,
    checkpoint,
    checkpoint_with_metric,
    new_folder,
)

# Number of hash buckets. Feature hashing bounds the model size without dropping any terms.
NUM_TERM_FEATURES = 1 << 19
# Minimum squared z-score against the labels for a feature to be selected. Few features reach it by chance.
_MIN_EVIDENCE = 7.0
# L2 regularisation strength, equal for all terms and expressed as an equivalent number of examples.
_PRIOR_EXAMPLES = 0.5
_FIT_SETTINGS = {
    "weightCol": "weight",
    "standardization": False,
    "maxIter": 60,
    "tol": 1e-4,
}

_log = logging.getLogger(__name__)


class Target(NamedTuple):
    """Training and evaluation settings for a numeric `label` column.

    Attributes:
        estimator: factory for the Spark estimator.
        norm: p-norm used to normalise term counts; 1 makes a prediction a mean over terms.
        signals: SQL expressions over `label`. Feature selection keeps the terms that shift their means.
        anchors: labels that each get one placeholder example without terms, so any training set can be fitted.
        metric: the evaluation metric's name and its SQL aggregate over `label` and `prediction`.
    """

    estimator: Callable[[], Estimator]
    norm: float
    signals: Sequence[str]
    anchors: Sequence[int]
    metric: tuple[str, str]


# Each sentiment is encoded as its index in LABELS.
SENTIMENT = Target(
    LogisticRegression,
    norm=2.0,
    signals=[f"double(label = {label})" for label in range(len(LABELS))],
    anchors=range(len(LABELS)),
    metric=("accuracy", "avg(double(prediction = label))"),
)
SCORE = Target(
    lambda: LinearRegression(solver="l-bfgs"),
    norm=1.0,
    signals=["label"],
    anchors=(-1, 1),
    metric=(
        "correlation",
        "try_divide(covar_pop(prediction, label), stddev_pop(prediction) * stddev_pop(label))",
    ),
)


def train_and_predict(
    posts: DataFrame,
    examples: DataFrame,
    keys: Sequence[str],
    terms: Column,
    target: Target,
    model_dir: str | None,
) -> DataFrame:
    """Fit a model on the `examples` marked `is_training`, save it, and apply the saved model to all `posts`.

    `posts` must be unique on `keys` and contain the columns that `terms` references. `examples` must contain the
    keys, a `label` and a unique row ID. The output's `in_training` column flags the posts used for training.
    The metric on the remaining posts' examples is logged and saved with the model as `held_out.json`.
    """
    training_keys = (
        examples.filter("is_training")
        .selectExpr(*keys, "true AS in_training")
        .distinct()
    )
    posts = checkpoint(
        posts.join(training_keys, list(keys), "left").fillna({"in_training": False})
    )
    matched = lookup_join(examples, posts, keys, "inner")
    labelled = checkpoint(
        matched.select(
            terms.alias("terms"), F.expr("double(label)"), "is_training", "in_training"
        )
    )

    model_dir = model_dir or new_folder(posts.sparkSession, "model")
    fit(labelled.filter("is_training"), target).save(model_dir)
    model = PipelineModel.load(model_dir)

    metric_name, metric_expr = target.metric
    metric_value = (
        predict(model, labelled.filter("NOT in_training"))
        .agg(F.expr(metric_expr))
        .first()[0]
    )
    _log.info(
        "Held-out %s of the model in %s: %s", metric_name, model_dir, metric_value
    )
    FileSystemClient(posts.sparkSession, model_dir).create(
        f"{model_dir}/held_out.json", json.dumps({metric_name: metric_value}).encode()
    )
    return predict(model, posts.withColumn("terms", terms))


def fit(examples: DataFrame, target: Target) -> PipelineModel:
    """Fit a pipeline that predicts `label` from the informative `terms` in `examples`."""
    placeholders = examples.sparkSession.range(1, numPartitions=1).select(
        F.lit([""]).alias("terms"),
        F.explode(F.lit([float(label) for label in target.anchors])).alias("label"),
    )
    grouped = (
        examples.select("terms", "label")
        .unionByName(placeholders)
        .groupBy("terms", "label")
    )
    # Sort so that the fit does not depend on the input row order.
    deduplicated = grouped.agg(F.count("*").alias("weight")).sortWithinPartitions(
        "terms", "label"
    )
    weighted, total_weight = checkpoint_with_metric(deduplicated, F.sum("weight"))
    hasher = HashingTF(
        numFeatures=NUM_TERM_FEATURES, inputCol="terms", outputCol="slots"
    )
    feature_indices = select_features(hasher.transform(weighted), target)
    slicer = VectorSlicer(indices=feature_indices, inputCol="slots", outputCol="counts")
    scaler = Normalizer(p=target.norm, inputCol="counts", outputCol="features")
    estimator = target.estimator().setParams(
        regParam=_PRIOR_EXAMPLES / total_weight, **_FIT_SETTINGS
    )
    return Pipeline(stages=[hasher, slicer, scaler, estimator]).fit(weighted)


def select_features(examples: DataFrame, target: Target) -> list[int]:
    """Return the feature indices in `slots` that are significantly associated with the label, by weighted z-score.

    Dropping the other features prevents overfitting to rare words. Falls back to index 0 if none qualify.
    """

    def weighted_mean_sql(expr: str) -> str:
        return f"sum(weight * {expr}) / sum(weight)"

    moments = [
        F.expr(
            f"({weighted_mean_sql(signal)}, {weighted_mean_sql(f'pow({signal}, 2)')})"
        )
        for signal in target.signals
    ]
    squared_z_scores = [
        F.sum(F.col("weight") * (F.expr(signal) - mean)) ** 2
        / (F.sum("weight") + 1)
        / (mean_square - mean**2)
        for signal, (mean, mean_square) in zip(
            target.signals, examples.agg(*moments).first()
        )
    ]
    occurrences = examples.select(
        "label", "weight", F.explode(F.unwrap_udt("slots")["indices"]).alias("slot")
    )
    feature_scores = occurrences.groupBy("slot").agg(
        (sum(squared_z_scores) / len(squared_z_scores)).alias("evidence")
    )
    return sorted(
        feature_scores.filter(F.col("evidence") >= _MIN_EVIDENCE)
        .toArrow()["slot"]
        .to_pylist()
    ) or [0]


def predict(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add a `prediction` from `terms`: a score clipped to [-1, 1], or a class with `sentiment` and `confidence`."""
    predictions = model.transform(df)
    if "probability" not in predictions.columns:
        return predictions.withColumn(
            "prediction", F.expr("least(greatest(prediction, -1), 1)")
        )
    sentiment = F.lit(list(LABELS))[F.col("prediction").cast("int")]
    return predictions.withColumns(
        {
            "sentiment": sentiment,
            "confidence": F.array_max(vector_to_array("probability")),
        }
    )


class ClassifierScorer:
    """Wraps a saved sentiment classifier as a scorer. `terms` must match the expression used in training."""

    def __init__(self, model_dir: str, terms: Column):
        self._model = PipelineModel.load(model_dir)
        self._terms = terms

    def score(self, df: DataFrame) -> DataFrame:
        """Add `sentiment` and `score` columns, where `score` is P(positive) - P(negative)."""
        predictions = predict(
            self._model, df.withColumn("terms", F.coalesce(self._terms, F.array()))
        )
        probabilities = vector_to_array("probability")
        score = (
            probabilities[LABELS.index(POSITIVE)]
            - probabilities[LABELS.index(NEGATIVE)]
        )
        return predictions.select(*df.columns, "sentiment", score.alias("score"))
