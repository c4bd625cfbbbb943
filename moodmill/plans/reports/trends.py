"""Sentiment trends over time.

Posts are pre-aggregated by entity and day before any window or period join, so those steps process at
most one row per entity and calendar day, regardless of post volume.
"""

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from moodmill.functions.dates import week_start
from moodmill.functions.sentiment import (
    NET_SENTIMENT,
    LABELS,
    NEGATIVE,
    sentiment_counts,
)
from moodmill.operators.periods import (
    PERIOD_COLUMNS,
    join_valid_periods,
    usable_periods,
)
from moodmill.operators.scoring import Scorer
from moodmill.plans.reports.posts import read_dated_scored_posts
from moodmill.sources.tables import read_table
from moodmill.storage import store


def entity_period_report(
    spark: SparkSession,
    data_dir: str,
    *,
    scorer: Scorer | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Store the sentiment of each valid reporting period, with the change from the entity's previous period."""
    periods = read_table(spark, data_dir, "reporting_periods")
    daily_counts = join_valid_periods(_daily_counts(spark, data_dir, scorer), periods)
    with_empty_periods = daily_counts.unionByName(
        usable_periods(periods), allowMissingColumns=True
    )
    totals = with_empty_periods.groupBy(*PERIOD_COLUMNS).agg(
        *(F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in ("posts", *LABELS)),
        F.expr(f"sum({NET_SENTIMENT}) / sum(posts) AS net_sentiment"),
    )
    prev_sentiment = F.lag("net_sentiment").over(
        Window.partitionBy("entity").orderBy("date_from", "date_to")
    )
    return store(
        totals.withColumn("net_change", F.col("net_sentiment") - prev_sentiment),
        "period_report",
        output_dir,
    )


def daily_sentiment_trend(
    spark: SparkSession, data_dir: str, *, scorer: Scorer | None = None
) -> DataFrame:
    """Compute net sentiment per entity for each day with posts, and over a trailing window of seven calendar days."""
    window_7d = _day_range_window(-6, 0)
    return _daily_counts(spark, data_dir, scorer).select(
        "entity",
        "post_day",
        "posts",
        F.expr(f"{NET_SENTIMENT} / posts AS net_sentiment"),
        F.sum("posts").over(window_7d).alias("posts_7d"),
        (
            F.sum(F.expr(NET_SENTIMENT)).over(window_7d)
            / F.sum("posts").over(window_7d)
        ).alias("net_sentiment_7d"),
    )


def negative_spike_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    baseline_days: int = 14,
    min_negatives: int = 3,
    min_ratio: int = 3,
    min_active_days: int = 5,
    scorer: Scorer | None = None,
) -> DataFrame:
    """Return each entity's days with negative posts, setting `alert` where the count spikes above the baseline.

    An alert requires at least `min_negatives` negative posts and `min_ratio` times the daily mean of the preceding
    `baseline_days`. At least `min_active_days` of those must have posts, so previously inactive entities do not alert.
    """
    baseline_window = _day_range_window(-baseline_days, -1)
    daily_counts = _daily_counts(spark, data_dir, scorer).withColumnRenamed(
        NEGATIVE, "negatives"
    )
    negatives = F.col("negatives")
    baseline_total = F.coalesce(F.sum("negatives").over(baseline_window), F.lit(0))
    is_spike = (
        (negatives >= min_negatives)
        & (negatives * baseline_days >= baseline_total * min_ratio)
        & (F.count("*").over(baseline_window) >= min_active_days)
    )
    flagged = daily_counts.withColumns(
        {"baseline": baseline_total / baseline_days, "alert": is_spike}
    )
    return flagged.filter(negatives > 0).select(
        "entity", "post_day", "posts", "negatives", "baseline", "alert"
    )


def share_of_voice(
    spark: SparkSession, data_dir: str, *, scorer: Scorer | None = None
) -> DataFrame:
    """Compute each entity's share of posts, rank by post count and share of negative posts, per platform and week."""
    posts = read_dated_scored_posts(spark, data_dir, scorer).withColumn(
        "week_start", week_start("post_day")
    )
    platform_week_window = Window.partitionBy("platform", "week_start")
    return (
        posts.groupBy("platform", "week_start", "entity")
        .agg(*sentiment_counts())
        .select(
            "platform",
            "week_start",
            "entity",
            "posts",
            (F.col("posts") / F.sum("posts").over(platform_week_window)).alias(
                "voice_share"
            ),
            F.try_divide(NEGATIVE, F.sum(NEGATIVE).over(platform_week_window)).alias(
                "negative_share"
            ),
            F.rank()
            .over(platform_week_window.orderBy(F.desc("posts")))
            .alias("voice_rank"),
        )
    )


def _daily_counts(
    spark: SparkSession, data_dir: str, scorer: Scorer | None
) -> DataFrame:
    return (
        read_dated_scored_posts(spark, data_dir, scorer)
        .groupBy("entity", "post_day")
        .agg(*sentiment_counts())
    )


def _day_range_window(start_offset: int, end_offset: int) -> WindowSpec:
    return (
        Window.partitionBy("entity")
        .orderBy(F.unix_date("post_day"))
        .rangeBetween(start_offset, end_offset)
    )
