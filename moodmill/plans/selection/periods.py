"""Match posts to the reporting periods of their entity."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodmill.functions.dates import post_day
from moodmill.operators.periods import (
    PERIOD_COLUMNS,
    count_overlaps,
    join_periods,
    join_valid_periods,
    with_period_position,
    filter_posts_in_period,
)
from moodmill.operators.selection import records
from moodmill.sources.posts import read_scorable
from moodmill.sources.tables import read_posts, read_table


def period_join_fanout(
    spark: SparkSession, data_dir: str, *, platform: str = "twitter"
) -> DataFrame:
    """Return each scraped row once per matching period row, or once with null bounds if none matches."""
    posts = _with_text_and_day(read_posts(spark, data_dir, [platform]))
    joined = join_periods(
        posts, read_table(spark, data_dir, "reporting_periods"), "left"
    )
    return joined.select(
        "post_id", "entity", "keyword", "post_day", "date_from", "date_to"
    )


def posts_in_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records of all platforms that were posted within a reporting period of their entity."""
    return records(
        filter_posts_in_period(
            read_scorable(spark, data_dir),
            read_table(spark, data_dir, "reporting_periods"),
        )
    )


def posts_outside_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the posts outside all periods, with the `reason` and the distance in days to the nearest period."""
    posts = _with_text_and_day(read_posts(spark, data_dir)).select(
        "platform", "post_id", "entity", "post_day"
    )
    with_position = with_period_position(
        posts, read_table(spark, data_dir, "reporting_periods")
    )
    reason = """CASE
        WHEN entity IS NULL THEN 'no_entity'
        WHEN post_day IS NULL THEN 'undated'
        ELSE coalesce(position, 'no_period') END AS reason"""
    return (
        with_position.selectExpr(*posts.columns, reason, "days_off")
        .filter("reason != 'covered'")
        .distinct()
    )


def period_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the validity, overlap count and post coverage of each distinct period."""
    periods = read_table(spark, data_dir, "reporting_periods")
    posts = _with_text_and_day(read_posts(spark, data_dir)).filter(
        "post_id IS NOT NULL"
    )
    # Deduplicate before the period join fans out rows. Active days are counted from one row per entity and day.
    distinct_posts = posts.select(
        "entity", "post_day", "platform", "post_id"
    ).distinct()
    distinct_days = posts.select("entity", "post_day").distinct()

    def aggregate_by_period(df: DataFrame, agg_expr: Column) -> DataFrame:
        return join_valid_periods(df, periods).groupBy(*PERIOD_COLUMNS).agg(agg_expr)

    activity = aggregate_by_period(
        distinct_posts, F.count_distinct("platform", "post_id").alias("posts")
    )
    activity = activity.join(
        aggregate_by_period(distinct_days, F.count("*").alias("active_days")),
        PERIOD_COLUMNS,
    )
    metrics = (
        count_overlaps(periods)
        .join(activity, PERIOD_COLUMNS, "left")
        .selectExpr(
            *PERIOD_COLUMNS,
            "overlapping",
            "coalesce(posts, 0) AS posts",
            "datediff(date_to, date_from) + 1 - coalesce(active_days, 0) AS empty_days",
        )
    )
    status = """CASE
        WHEN entity IS NULL OR date_from IS NULL OR date_to IS NULL THEN 'incomplete'
        WHEN date_from > date_to THEN 'reversed'
        ELSE 'ok' END AS status"""
    period_statuses = periods.groupBy(*PERIOD_COLUMNS).agg(
        F.expr("count(*) AS copies"), F.expr(status)
    )
    return period_statuses.join(metrics, PERIOD_COLUMNS, "left")


def _with_text_and_day(posts: DataFrame) -> DataFrame:
    return posts.filter("text IS NOT NULL").withColumn("post_day", post_day())
