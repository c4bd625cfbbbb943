"""Estimates that limit model cost by scoring only a random sample."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodmill.functions.sentiment import NEGATIVE
from moodmill.operators.ranking import top_per_group
from moodmill.operators.scoring import Scorer
from moodmill.sources.lexicon import lexicon_scorer
from moodmill.sources.posts import read_entity_posts
from moodmill.storage import store


def sampled_sentiment_estimate(
    spark: SparkSession,
    data_dir: str,
    *,
    sample_size: int = 400,
    seed: int = 0,
    scorer: Scorer | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Estimate each entity's share of negative posts by scoring and storing a sample of up to `sample_size` posts.

    Selecting the posts with the lowest seeded hashes gives a uniform sample without replacement
    that is deterministic regardless of partitioning or task retries.
    """
    posts = read_entity_posts(spark, data_dir)
    hashed_posts = posts.withColumn("lot", F.xxhash64(F.lit(seed), *posts.columns))
    sample = top_per_group(
        hashed_posts, ["entity"], ["lot", *posts.columns], sample_size
    ).select(*posts.columns)
    with_post_counts = sample.join(
        posts.groupBy("entity").agg(F.count("*").alias("posts")), "entity"
    )
    scored_sample = store(
        (scorer or lexicon_scorer(spark, data_dir)).score(with_post_counts),
        "scored_sample",
        output_dir,
    )
    return scored_sample.groupBy("entity", "posts").agg(
        F.expr("count(*) AS sampled"),
        F.expr(f"count_if(sentiment = '{NEGATIVE}') / count(*) AS negative_share"),
    )
