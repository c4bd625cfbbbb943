"""Scoring jobs that run a model on the records of one or all platforms and publish the results as JSON Lines."""

from collections.abc import Sequence
from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegerType, StructField

from moodmill.functions.calls import THROTTLE_DELAY_SECS
from moodmill.inference.hosted import HostedModel
from moodmill.inference.model import (
    OVERALL_SENTIMENT,
    ENTITY_SENTIMENT,
    ModelOptions,
    PromptSpec,
)
from moodmill.inference.offline import LexiconTableModel
from moodmill.inference.scorer import CallPolicy, ModelScorer, RunStopped
from moodmill.operators.batching import BatchLimits
from moodmill.operators.periods import filter_posts_in_period
from moodmill.operators.scoring import Scorer
from moodmill.operators.selection import records
from moodmill.schemas import PLATFORMS
from moodmill.sinks.jsonl import JsonLinesSink
from moodmill.sinks.published import (
    RESULT_SINK,
    Publication,
    PublishStats,
    result_folder,
)
from moodmill.sources.lexicon import lexicon_scorer
from moodmill.sources.posts import read_records, read_scorable
from moodmill.sources.tables import read_table, union_platforms
from moodmill.storage import new_folder

# The batched job sends large batches and fails instead of publishing error rows.
BATCHED_POLICY = CallPolicy(batch=BatchLimits(50, 1000), fail_on_error=True)


def offline_scorer(
    spark: SparkSession,
    data_dir: str,
    prompt_spec: PromptSpec = OVERALL_SENTIMENT,
    policy: CallPolicy = CallPolicy(),
    answers_dir: str | None = None,
) -> ModelScorer:
    """Build a scorer backed by the `sentiment_lexicon` table instead of the hosted model."""
    model = LexiconTableModel(read_table(spark, data_dir, "sentiment_lexicon"))
    return ModelScorer(model, prompt_spec, policy=policy, answers_dir=answers_dir)


class PlatformResults:
    """The published records of all platforms under one output folder."""

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str | None = None,
        sink: JsonLinesSink = RESULT_SINK,
    ):
        root = output_dir or new_folder(spark, "results")
        self.publications = {
            name: Publication(spark, f"{root}/{result_folder(name)}", sink)
            for name in PLATFORMS
        }

    def replace(
        self, scored: DataFrame, platforms: Sequence[str] = PLATFORMS
    ) -> PublishStats:
        """Overwrite the published records of `platforms` with `scored`, leaving other platforms' files unchanged."""
        if len(platforms) == 1:
            return self.publications[platforms[0]].replace(scored)
        return Publication.replace_each(
            scored, "platform", {name: self.publications[name] for name in platforms}
        )

    def read(self) -> DataFrame:
        """Read all published records, with a `platform` column."""
        return union_platforms(
            {
                name: publication.read()
                for name, publication in self.publications.items()
            }
        )


def run_platform(
    spark: SparkSession,
    data_dir: str,
    platform: str,
    *,
    throttle_delay: int = THROTTLE_DELAY_SECS,
    output_dir: str | None = None,
    scorer: Scorer | None = None,
) -> DataFrame:
    """Score the overall sentiment of one platform's records, publish them and read them back.

    Without a `scorer`, the offline model is called like a hosted one: classify, then extract,
    with retries and a backoff of `throttle_delay` seconds whenever it is overloaded.
    """
    scorer = scorer or offline_scorer(
        spark, data_dir, policy=CallPolicy(throttle_delay=throttle_delay)
    )
    return publish(
        scorer.score(read_records(spark, data_dir, platform)),
        result_folder(platform),
        output_dir,
    )


def publish(
    scored: DataFrame, folder: str, output_dir: str | None, *extra_fields: StructField
) -> DataFrame:
    """Publish `scored` to `folder` under `output_dir`, replacing existing records, and read it back."""
    root = output_dir or new_folder(scored.sparkSession, "results")
    publication = Publication(
        scored.sparkSession, f"{root}/{folder}", RESULT_SINK, extra_fields
    )
    publication.replace(scored)
    return publication.read()


def facebook_sentiment_job(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Score and publish the Facebook records. `options` are passed to `run_platform`."""
    return run_platform(spark, data_dir, "facebook", **options)


def twitter_sentiment_job(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Score and publish the Twitter records. `options` are passed to `run_platform`."""
    return run_platform(spark, data_dir, "twitter", **options)


def tiktok_sentiment_job(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Score and publish the TikTok records that mention their entity. `options` are passed to `run_platform`."""
    return run_platform(spark, data_dir, "tiktok", **options)


def instagram_sentiment_job(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Score and publish the Instagram records. `options` are passed to `run_platform`."""
    return run_platform(spark, data_dir, "instagram", **options)


def entity_sentiment_batched_job(
    spark: SparkSession,
    data_dir: str,
    *,
    platform: str = "facebook",
    output_dir: str | None = None,
    scorer: Scorer | None = None,
) -> DataFrame:
    """Score each record's sentiment toward its entity in batches and publish the individual records.

    If a request fails permanently, the job fails before anything is published.
    """
    scorer = scorer or offline_scorer(spark, data_dir, ENTITY_SENTIMENT, BATCHED_POLICY)
    scored = scorer.score(read_records(spark, data_dir, platform))
    return publish(scored, result_folder(platform, toward_entity=True), output_dir)


def all_platforms_sentiment_job(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    scorer: Scorer | None = None,
) -> DataFrame:
    """Score all platforms together, so that shared texts are scored only once, and publish results per platform."""
    results = PlatformResults(spark, output_dir)
    results.replace(
        (scorer or offline_scorer(spark, data_dir)).score(
            records(read_scorable(spark, data_dir))
        )
    )
    return results.read()


def run_hosted_model(
    spark: SparkSession,
    data_dir: str,
    model: HostedModel,
    *,
    output_dir: str | None = None,
    options: ModelOptions = ModelOptions(),
    policy: CallPolicy = CallPolicy(),
) -> DataFrame:
    """Score and publish all platforms with a hosted model, caching its answers next to the results.

    A rerun with the same `output_dir` only calls the model for new texts and earlier failures.
    """
    root = output_dir or new_folder(spark, "results")
    scorer = ModelScorer(
        model, OVERALL_SENTIMENT, options, policy, answers_dir=f"{root}/answers"
    )
    return all_platforms_sentiment_job(spark, data_dir, output_dir=root, scorer=scorer)


def rerun_replaces_platform(
    spark: SparkSession,
    data_dir: str,
    *,
    platform: str = "twitter",
    output_dir: str | None = None,
    scorer: Scorer | None = None,
) -> DataFrame:
    """Publish all platforms, then republish `platform` with only the posts within its reporting periods.

    The output folder is the only state shared between the two runs.
    """
    root = output_dir or new_folder(spark, "results")
    scorer = scorer or lexicon_scorer(spark, data_dir)
    PlatformResults(spark, root).replace(
        scorer.score(records(read_scorable(spark, data_dir)))
    )
    periods = read_table(spark, data_dir, "reporting_periods")
    in_period_posts = filter_posts_in_period(
        read_scorable(spark, data_dir, [platform]), periods
    )
    PlatformResults(spark, root).replace(
        scorer.score(records(in_period_posts)), [platform]
    )
    return PlatformResults(spark, root).read()


def resume_stopped_job(
    spark: SparkSession,
    data_dir: str,
    *,
    platform: str = "twitter",
    output_dir: str | None = None,
) -> DataFrame:
    """Score a platform in two runs: the first stops halfway and the second resumes from the cached answers.

    The runs share only the answers folder. `scored_in_run` identifies the run that produced each answer.
    """
    root = output_dir or new_folder(spark, "results")

    def score_and_publish(policy: CallPolicy) -> DataFrame:
        scorer = offline_scorer(
            spark, data_dir, policy=policy, answers_dir=f"{root}/answers"
        )
        scored = scorer.score_with_run(read_records(spark, data_dir, platform))
        return publish(
            scored,
            result_folder(platform),
            root,
            StructField("scored_in_run", IntegerType()),
        )

    with suppress(RunStopped):
        return score_and_publish(CallPolicy(instalments=2, stop_after=1))
    return score_and_publish(CallPolicy())
