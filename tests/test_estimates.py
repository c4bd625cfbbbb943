"""Check that estimates stay within their stated error bounds of exact DuckDB results."""

import pytest

from moodmill.operators.frequent import find_frequent_values
from moodmill.plans.estimates import sketches
from moodmill.plans.estimates.samples import sampled_sentiment_estimate
from tests.support import to_multiset, exact


@pytest.fixture(params=["odd_dir", "sample_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_call_budget(spark, data_dir):
    expected_rows = exact(
        data_dir,
        """SELECT coalesce(platform, 'all'), count(*), 2 * count(DISTINCT text), 2 * count(DISTINCT [text, entity])
        FROM scorable GROUP BY ROLLUP (platform)""",
    )
    estimates = sorted(sketches.approx_call_budget(spark, data_dir).collect())
    for estimate, expected in zip(estimates, sorted(expected_rows), strict=True):
        assert estimate[:2] == expected[:2]
        assert estimate[2:] == pytest.approx(expected[2:], rel=0.05)


def test_author_reach(spark, data_dir):
    expected_rows = exact(
        data_dir,
        """SELECT entity, date_from, date_to, count(DISTINCT post_day), count(DISTINCT [platform, author_id])
        FROM scorable JOIN usable_periods USING (entity)
        WHERE author_id IS NOT NULL AND post_day BETWEEN date_from AND date_to GROUP BY ALL""",
    )
    estimates = sorted(sketches.approx_author_reach(spark, data_dir).collect())
    for estimate, expected in zip(estimates, sorted(expected_rows), strict=True):
        assert estimate[:4] == expected[:4]
        assert estimate.authors == pytest.approx(expected[4], rel=0.05)


def test_daily_sketches_stay_small_and_merge_without_double_counting(spark):
    posts_df = spark.range(900_000).selectExpr(
        "'twitter' AS platform",
        "'Abc' AS entity",
        "named_struct('id', string(id div 2)) AS author",
        "id % 3 * 86400 AS post_timestamp",
    )
    periods_df = spark.sql(
        "SELECT 'Abc' AS entity, DATE '1970-01-01' AS date_from, DATE '1970-01-03' AS date_to"
    )
    daily_df = sketches.daily_author_sketches(posts_df)
    assert all(len(row.accounts) < 300_000 for row in daily_df.collect())
    assert sketches.reach_per_period(
        daily_df, periods_df
    ).first().authors == pytest.approx(450_000, rel=0.05)


def test_latency_percentiles(spark, data_dir):
    expected_rows = exact(
        data_dir,
        """SELECT CAST(requested_utc AS DATE), step, list(latency_ms)
        FROM logged_calls WHERE is_answered AND latency_ms IS NOT NULL GROUP BY ALL""",
    )
    estimates = sorted(sketches.approx_latency_percentiles(spark, data_dir).collect())
    for row, (day, step, latencies) in zip(
        estimates, sorted(expected_rows), strict=True
    ):
        assert (row.call_day, row.step, row.calls, row.max_ms) == (
            day,
            step,
            len(latencies),
            max(latencies),
        )
        for quantile, value in (
            (0.5, row.p50_ms),
            (0.95, row.p95_ms),
            (0.99, row.p99_ms),
        ):
            assert value in latencies
            assert (
                sum(latency < value for latency in latencies)
                <= (quantile + 0.005) * row.calls
            )
            assert (
                sum(latency <= value for latency in latencies)
                >= (quantile - 0.005) * row.calls
            )


def test_frequent_texts(spark, data_dir):
    counts = dict(
        exact(
            data_dir,
            "SELECT text, count(*) FROM scraped WHERE text IS NOT NULL GROUP BY text",
        )
    )
    estimates = dict(sketches.approx_frequent_texts(spark, data_dir).collect())
    total = sum(counts.values())
    assert {
        text for text, count in counts.items() if count >= total / 1000
    } <= estimates.keys()
    assert all(
        counts[text] >= total / 2000 >= abs(counts[text] - estimate)
        for text, estimate in estimates.items()
    )


def test_frequent_values_at_support_thresholds_with_high_cardinality(spark):
    text_expr = "CASE WHEN id % 1000 = 1 THEN 'even' WHEN id < 1001 THEN 'burst' WHEN id % 2004 = 2 THEN 'rare' END"
    df = spark.range(0, 1_000_000, 1, 20).selectExpr(
        f"coalesce({text_expr}, string(id)) AS text"
    )
    assert dict(find_frequent_values(df, "text", 0.001).collect()) == pytest.approx(
        {"even": 1000, "burst": 1000}, abs=250
    )


def test_sampled_shares_are_exact_for_small_entities_and_approximate_for_large(
    spark, data_dir, out
):
    expected_rows = exact(
        data_dir,
        "SELECT entity, count(*), avg((sentiment = 'negatif')::INT) FROM scored_posts GROUP BY 1",
    )
    estimates = sorted(
        sampled_sentiment_estimate(spark, data_dir, output_dir=out).collect()
    )
    for row, (entity, post_count, share) in zip(
        estimates, sorted(expected_rows), strict=True
    ):
        assert row[:3] == (entity, post_count, min(post_count, 400))
        assert row.negative_share == pytest.approx(
            share, abs=0.125 if post_count > 400 else 1e-12
        )
    assert spark.read.parquet(f"{out}/scored_sample").distinct().count() == sum(
        row.sampled for row in estimates
    )


def test_sampling_is_deterministic_per_seed(spark, odd_dir):
    def estimate(seed):
        return to_multiset(
            sampled_sentiment_estimate(spark, odd_dir, sample_size=9, seed=seed)
        )

    assert estimate(1) == estimate(1) != estimate(2)
