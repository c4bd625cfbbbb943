"""Streaming jobs that score and aggregate scraped posts.

Each `*_stream` function builds a job that can be started on any stream of scraped rows. The
`stream_*` functions replay a stored table through the corresponding job.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodmill.functions.dates import post_day, post_hour
from moodmill.functions.sentiment import LABELS, count_label
from moodmill.operators.periods import PERIOD_COLUMNS, join_valid_periods
from moodmill.operators.scoring import Scorer
from moodmill.operators.selection import RECORD_FIELDS, filter_scorable
from moodmill.sinks.published import PublishedLog
from moodmill.sinks.tables import KeyedTable
from moodmill.sources.lexicon import lexicon_scorer
from moodmill.sources.tables import post_table_name, read_spread, read_table
from moodmill.storage import new_folder
from moodmill.streaming.job import StreamJob
from moodmill.streaming.repeats import deduplicate_stream
from moodmill.streaming.replay import replay_table

_COUNTS = ("posts", *LABELS)
_COUNTS_SCHEMA = ", ".join(f"{name} bigint" for name in _COUNTS)


def scoring_stream(
    spark: SparkSession, folder: str, platform: str, scorer: Scorer
) -> StreamJob:
    """Build a job that deduplicates and scores incoming records, and appends them as JSON Lines."""
    return StreamJob(
        PublishedLog(spark, f"{folder}/records"),
        f"{folder}/progress",
        on_stream=lambda scrapes: deduplicate_stream(
            filter_scorable(scrapes, platform).selectExpr(*RECORD_FIELDS)
        ),
        on_batch=lambda records, _: scorer.score(records),
    )


def hourly_counts_stream(
    spark: SparkSession, folder: str, platform: str, scorer: Scorer
) -> StreamJob:
    """Build a job that maintains hourly sentiment counts per entity. Late posts update the hour they were posted in."""
    key_cols = ["entity", "hour_start"]
    table = KeyedTable(
        spark,
        f"{folder}/counts",
        f"entity string, hour_start timestamp, {_COUNTS_SCHEMA}",
        key_cols,
    )

    def compute_counts(posts: DataFrame, _: int) -> DataFrame:
        return _accumulate_counts(
            table, key_cols, scorer.score(posts).withColumn("hour_start", post_hour())
        )

    return StreamJob(
        table,
        f"{folder}/progress",
        lambda scrapes: _new_dated_posts(scrapes, platform),
        compute_counts,
    )


def period_totals_stream(
    spark: SparkSession, folder: str, platform: str, scorer: Scorer, periods: DataFrame
) -> StreamJob:
    """Build a job that maintains sentiment counts per reporting period. A post counts in every period it falls in."""
    schema = f"entity string, date_from date, date_to date, {_COUNTS_SCHEMA}"
    table = KeyedTable(spark, f"{folder}/totals", schema, PERIOD_COLUMNS)

    def compute_totals(posts: DataFrame, _: int) -> DataFrame:
        scored_posts = scorer.score(posts).withColumn("post_day", post_day())
        return _accumulate_counts(
            table, PERIOD_COLUMNS, join_valid_periods(scored_posts, periods)
        )

    return StreamJob(
        table,
        f"{folder}/progress",
        lambda scrapes: _new_dated_posts(scrapes, platform),
        compute_totals,
    )


def stream_sentiment_job(
    spark: SparkSession,
    data_dir: str,
    *,
    platform: str = "twitter",
    output_dir: str | None = None,
) -> DataFrame:
    """Replay a platform's scrapes through `scoring_stream` and return the published records."""
    folder = output_dir or new_folder(spark, "stream")
    job = scoring_stream(spark, folder, platform, lexicon_scorer(spark, data_dir))
    return replay_table(job, read_spread(spark, data_dir, post_table_name(platform)))


def stream_hourly_sentiment(
    spark: SparkSession,
    data_dir: str,
    *,
    platform: str = "twitter",
    output_dir: str | None = None,
) -> DataFrame:
    """Replay a platform's scrapes through `hourly_counts_stream` and return the counts."""
    folder = output_dir or new_folder(spark, "stream")
    job = hourly_counts_stream(spark, folder, platform, lexicon_scorer(spark, data_dir))
    return replay_table(job, read_spread(spark, data_dir, post_table_name(platform)))


def stream_period_totals(
    spark: SparkSession,
    data_dir: str,
    *,
    platform: str = "tiktok",
    output_dir: str | None = None,
) -> DataFrame:
    """Replay a platform's scrapes through `period_totals_stream` and return the totals."""
    folder = output_dir or new_folder(spark, "stream")
    periods = read_table(spark, data_dir, "reporting_periods")
    job = period_totals_stream(
        spark, folder, platform, lexicon_scorer(spark, data_dir), periods
    )
    return replay_table(job, read_spread(spark, data_dir, post_table_name(platform)))


def _new_dated_posts(scrapes: DataFrame, platform: str) -> DataFrame:
    valid_df = scrapes.filter(F.isnotnull("entity") & F.isnotnull(post_day()))
    return deduplicate_stream(
        filter_scorable(valid_df, platform).select(
            "post_id", "entity", "text", "post_timestamp"
        )
    )


def _accumulate_counts(
    table: KeyedTable, key_cols: Sequence[str], scored_posts: DataFrame
) -> DataFrame:
    """Return the running totals for each key in `scored_posts`, adding its counts to those stored in `table`."""
    count_exprs = [
        F.expr("count(sentiment) AS posts"),
        *(count_label(label, label) for label in LABELS),
    ]
    joined = table.meet(scored_posts.select(*key_cols, "sentiment"), *count_exprs)
    return joined.selectExpr(
        *key_cols,
        *(f"{name} + coalesce(stored.{name}, 0) AS {name}" for name in _COUNTS),
    )
