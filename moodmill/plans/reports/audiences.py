"""Sentiment reports that weight accounts by influence or exclude account groups that post identical texts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodmill.functions.sentiment import NET_SENTIMENT, sentiment_counts
from moodmill.operators.joins import lookup_join
from moodmill.operators.scoring import Scorer
from moodmill.plans.networks.accounts import (
    copied_text_author_groups,
    mention_influence,
)
from moodmill.plans.reports.posts import scored_posts
from moodmill.storage import checkpoint


def influence_weighted_sentiment(
    spark: SparkSession,
    data_dir: str,
    *,
    platform: str = "twitter",
    scorer: Scorer | None = None,
) -> DataFrame:
    """Compute net sentiment per entity, both unweighted and weighted by each author's `mention_influence`.

    Accounts that are not in the mention graph have zero weight.
    """
    counts = _counts_per_account(
        spark, data_dir, platform, scorer, "lower(author.username)"
    )
    influence = mention_influence(spark, data_dir, platform=platform).withColumnRenamed(
        "handle", "account"
    )
    return (
        lookup_join(counts, influence, ["account"])
        .groupBy("entity")
        .agg(
            F.expr("sum(posts) AS posts"),
            F.expr(f"sum({NET_SENTIMENT}) / sum(posts) AS net_sentiment"),
            F.expr("sum(if(influence IS NULL, 0, posts)) AS weighted_posts"),
            F.expr(
                f"sum({NET_SENTIMENT} * influence) / sum(posts * influence) AS weighted_net_sentiment"
            ),
        )
    )


def organic_sentiment(
    spark: SparkSession,
    data_dir: str,
    *,
    platform: str = "twitter",
    min_ring: int = 3,
    scorer: Scorer | None = None,
) -> DataFrame:
    """Compute net sentiment per entity, with and without copied-text groups of at least `min_ring` accounts."""
    counts = _counts_per_account(spark, data_dir, platform, scorer, "author.id")
    groups = copied_text_author_groups(spark, data_dir, platform=platform).filter(
        F.col("group_size") >= min_ring
    )
    return (
        lookup_join(
            counts, groups.selectExpr("author_id AS account", "group_id"), ["account"]
        )
        .groupBy("entity")
        .agg(
            F.expr("sum(posts) AS posts"),
            F.expr(f"sum({NET_SENTIMENT}) / sum(posts) AS net_sentiment"),
            F.expr("sum(if(group_id IS NULL, 0, posts)) AS ring_posts"),
            F.expr(
                f"sum(nvl2(group_id, NULL, {NET_SENTIMENT})) / sum(nvl2(group_id, NULL, posts)) AS organic_net_sentiment"
            ),
        )
    )


def _counts_per_account(
    spark: SparkSession,
    data_dir: str,
    platform: str,
    scorer: Scorer | None,
    account_expr: str,
) -> DataFrame:
    posts = scored_posts(
        spark, data_dir, scorer, f"{account_expr} AS account", platforms=[platform]
    )
    return checkpoint(posts.groupBy("entity", "account").agg(*sentiment_counts()))
