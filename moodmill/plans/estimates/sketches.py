"""Approximate aggregations using mergeable sketches. Tasks pre-aggregate their rows, so only sketches are shuffled."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodmill.functions.calls import SUCCEEDED, CALLS_PER_REQUEST
from moodmill.functions.dates import post_day, utc_day
from moodmill.operators.call_log import deduplicate_calls
from moodmill.operators.frequent import find_frequent_values
from moodmill.operators.periods import PERIOD_COLUMNS, join_valid_periods
from moodmill.sources.posts import read_scorable
from moodmill.sources.tables import read_posts, read_table
from moodmill.storage import store

# A sketch with 2 ** 14 slots counts distinct values with a standard error of 0.8%.
_SKETCH_BITS = 14
# The relative rank error of a percentile is at most 1 / _RANK_ACCURACY.
_RANK_ACCURACY = 2_000
_PERCENTILES = (50, 95, 99)


def approx_call_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the model calls needed after deduplicating prompts, per platform and in total (`all`)."""
    prompt_keys = {
        "overall_calls": "text_hash",
        "entity_calls": "xxhash64(text_hash, entity, entity IS NULL)",
    }
    hashed = read_scorable(spark, data_dir).withColumn("text_hash", F.xxhash64("text"))
    sketches = hashed.groupBy("platform").agg(
        F.count("*").alias("rows_selected"),
        *(
            F.hll_sketch_agg(F.expr(key_expr), _SKETCH_BITS).alias(name)
            for name, key_expr in prompt_keys.items()
        ),
    )
    budgets = sketches.rollup("platform").agg(
        F.sum("rows_selected").alias("rows_selected"),
        *(
            (CALLS_PER_REQUEST * F.hll_sketch_estimate(F.hll_union_agg(name))).alias(
                name
            )
            for name in prompt_keys
        ),
    )
    return budgets.fillna({"platform": "all"})


def approx_author_reach(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Store daily author sketches per entity, then merge them to estimate distinct authors per period."""
    sketches = store(
        daily_author_sketches(read_scorable(spark, data_dir)),
        "daily_authors",
        output_dir,
    )
    return reach_per_period(sketches, read_table(spark, data_dir, "reporting_periods"))


def daily_author_sketches(posts: DataFrame) -> DataFrame:
    """Build a bounded-size theta sketch, `accounts`, per entity and day. Duplicates and row order do not affect it."""
    valid_posts = posts.filter("entity IS NOT NULL AND author.id IS NOT NULL")
    dated_posts = valid_posts.withColumn("post_day", post_day()).filter(
        "post_day IS NOT NULL"
    )
    account_sketch = F.theta_sketch_agg(
        F.xxhash64("platform", "author.id"), _SKETCH_BITS
    )
    return dated_posts.groupBy("entity", "post_day").agg(
        account_sketch.alias("accounts")
    )


def reach_per_period(sketches: DataFrame, periods: DataFrame) -> DataFrame:
    """Aggregate `daily_author_sketches` into `active_days` and estimated distinct `authors` per period."""
    return (
        join_valid_periods(sketches, periods)
        .groupBy(*PERIOD_COLUMNS)
        .agg(
            F.count("*").alias("active_days"),
            F.theta_sketch_estimate(F.theta_union_agg("accounts", _SKETCH_BITS)).alias(
                "authors"
            ),
        )
    )


def approx_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail latencies of successful calls, per day and step."""
    succeeded = read_table(spark, data_dir, "model_calls").filter(
        f"{SUCCEEDED} AND latency_ms IS NOT NULL"
    )
    calls = deduplicate_calls(
        succeeded.withColumn("call_day", utc_day("requested_at")),
        "call_day",
        "step",
        "latency_ms",
    )
    quantiles = F.percentile_approx(
        "latency_ms", [percentile / 100 for percentile in _PERCENTILES], _RANK_ACCURACY
    )
    return calls.groupBy("call_day", "step").agg(
        F.count("*").alias("calls"),
        *(
            quantiles[i].alias(f"p{percentile}_ms")
            for i, percentile in enumerate(_PERCENTILES)
        ),
        F.max("latency_ms").alias("max_ms"),
    )


def approx_frequent_texts(
    spark: SparkSession, data_dir: str, *, min_share: float = 0.001
) -> DataFrame:
    """Find frequent texts: all that make up at least `min_share` of the scraped rows, and none below half of that."""
    return find_frequent_values(read_posts(spark, data_dir), "text", min_share)
