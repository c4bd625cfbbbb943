"""Test the physical plan properties that keep jobs efficient on large tables."""

import re

from moodmill.plans.calls.reliability import throttle_probability
from moodmill.plans.reports.trends import daily_sentiment_trend
from moodmill.plans.selection.periods import period_join_fanout, posts_in_period
from moodmill.plans.selection.records import (
    search_term_yield,
    select_posts,
    selection_funnel,
)
from moodmill.sources import tables
from tests.support import get_physical_plan


def get_shuffle_keys(df) -> list[list[str]]:
    """Return the keys of each hash-partitioned shuffle, last shuffle first."""
    return [
        re.findall(r"(\w+)#\d+", keys)
        for keys in re.findall(
            r"Exchange hashpartitioning\((.*)", get_physical_plan(df)
        )
    ]


def get_file_scans(df) -> list[str]:
    return re.findall("FileScan .*", get_physical_plan(df))


def test_selection_pushes_down_filters_prunes_columns_and_shuffles_once(
    spark, sample_dir
):
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", 1_000)
    posts_df = select_posts(session, sample_dir)
    assert (
        len(get_file_scans(posts_df)) == 4
        and len(get_shuffle_keys(posts_df)) == 1
        and "Join" not in get_physical_plan(posts_df)
    )
    for scan in get_file_scans(posts_df):
        assert re.search(
            r"PushedFilters: \[IsNotNull\(text\)(, IsNotNull\(entity\))?\]", scan
        )
        assert scan.endswith("search_term:string,author:struct<id:string>>")


def test_platform_filter_prunes_other_table_scans(spark, sample_dir):
    assert (
        len(
            get_file_scans(
                select_posts(spark, sample_dir).filter("platform = 'facebook'")
            )
        )
        == 1
    )


def test_periods_are_joined_without_shuffling_posts_by_entity(spark, sample_dir):
    assert not get_shuffle_keys(period_join_fanout(spark, sample_dir))
    in_period_df = posts_in_period(spark, sample_dir)
    assert (
        re.search("BroadcastHashJoin.*LeftSemi", get_physical_plan(in_period_df))
        and len(get_shuffle_keys(in_period_df)) == 1
    )


def test_selection_funnel_scans_each_table_once(spark, sample_dir):
    assert len(get_file_scans(selection_funnel(spark, sample_dir))) == 4


def test_reports_push_down_filters_score_once_and_aggregate_before_window(
    spark, sample_dir
):
    trend_df = daily_sentiment_trend(spark, sample_dir)
    assert all("IsNotNull(entity)" in scan for scan in get_file_scans(trend_df))
    assert get_physical_plan(trend_df).count("filter(_runs") == 1
    assert get_shuffle_keys(trend_df)[:2] == [["entity"], ["entity", "post_day"]]


def test_only_small_tables_are_repartitioned_on_read(spark, sample_dir, monkeypatch):
    assert "Exchange" in get_physical_plan(
        tables.read_spread(spark, sample_dir, "twitter_posts")
    )
    monkeypatch.setattr(tables, "LARGE_TABLE_BYTES", 1_000)
    assert "Exchange" not in get_physical_plan(
        tables.read_spread(spark, sample_dir, "twitter_posts")
    )


def test_reused_aggregate_scans_each_table_once(spark, sample_dir):
    yield_df = search_term_yield(spark, sample_dir)
    yield_df.collect()
    assert len(get_file_scans(yield_df)) == 4


def test_throttle_window_is_partitioned_by_worker_and_time_bucket(spark, sample_dir):
    assert get_shuffle_keys(throttle_probability(spark, sample_dir))[0] == [
        "worker_id",
        "_slice",
    ]
