"""Audit entity names used as regex patterns and find the posts that they match."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodmill.functions.patterns import (
    is_valid_pattern,
    mentions_entity,
    mentions_entity_literally,
)
from moodmill.operators.mentions import find_mentioned_entities
from moodmill.sources.tables import read_posts, read_spread, read_table


def entity_pattern_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct texts that match their entity as a regex, as a literal and as both, by platform and entity."""
    posts = read_posts(spark, data_dir).filter(
        "entity IS NOT NULL AND text IS NOT NULL"
    )
    texts = posts.select("platform", "entity", "text").distinct()
    matched = texts.withColumns(
        {"as_pattern": mentions_entity(), "literally": mentions_entity_literally()}
    )
    hits = matched.groupBy("platform", "entity").agg(
        F.expr("count(*) AS texts"),
        F.expr("count_if(as_pattern) AS pattern_hits"),
        F.expr("count_if(literally) AS literal_hits"),
        F.expr("count_if(as_pattern AND literally) AS both_hits"),
    )
    return hits.select(
        "platform",
        "entity",
        is_valid_pattern("entity").alias("valid_pattern"),
        *hits.columns[2:]
    )


def entity_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each post's mentions of entities that have a reporting period, flagging those it was `collected` for."""
    posts = read_posts(spark, data_dir, read=read_spread).filter(
        "post_id IS NOT NULL AND text IS NOT NULL"
    )
    tracked_entities = read_table(spark, data_dir, "reporting_periods").filter(
        "entity != ''"
    )
    with_mentions = posts.withColumn(
        "named", find_mentioned_entities("text", tracked_entities)
    )
    # Include the row's own entity, which may be mentioned only in another text of the same post.
    exploded = with_mentions.withColumn(
        "involved", F.expr("explode(array_union(named, array(entity)))")
    )
    return (
        exploded.groupBy("platform", "post_id", "involved")
        .agg(
            F.expr("any(array_contains(named, involved)) AS is_named"),
            F.expr("any(entity <=> involved) AS collected"),
        )
        .filter("is_named")
        .selectExpr("platform", "post_id", "involved AS entity", "collected")
    )
