"""Scored posts used as input to the reports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from moodmill.functions.dates import post_day
from moodmill.operators.scoring import Scorer
from moodmill.schemas import PLATFORMS
from moodmill.sources.lexicon import lexicon_scorer
from moodmill.sources.posts import read_entity_posts


def scored_posts(
    spark: SparkSession,
    data_dir: str,
    scorer: Scorer | None,
    *columns: str,
    platforms: Sequence[str] = PLATFORMS
) -> DataFrame:
    """Return `read_entity_posts` with `sentiment` and `score` added. `scorer` defaults to the lexicon scorer."""
    scorer = scorer or lexicon_scorer(spark, data_dir)
    return scorer.score(
        read_entity_posts(spark, data_dir, *columns, platforms=platforms)
    )


def read_dated_scored_posts(
    spark: SparkSession, data_dir: str, scorer: Scorer | None
) -> DataFrame:
    """Return `scored_posts` with a non-null `post_day`. A post counts once per distinct `post_timestamp`."""
    posts = scored_posts(spark, data_dir, scorer, "post_timestamp")
    return posts.withColumn("post_day", post_day()).filter("post_day IS NOT NULL")
