"""Account graphs: groups that post identical texts, and mention-based influence."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodmill.functions.columns import digest
from moodmill.functions.text import mentioned_handles
from moodmill.operators.components import connected_components
from moodmill.operators.joins import lookup_join
from moodmill.operators.page_rank import page_rank
from moodmill.sources.tables import post_table_name, read_table
from moodmill.storage import checkpoint


def copied_text_author_groups(
    spark: SparkSession,
    data_dir: str,
    *,
    platform: str = "twitter",
    min_length: int = 30
) -> DataFrame:
    """Find the connected components of accounts linked by identical texts.

    Texts shorter than `min_length` are ignored because they can match by chance. Each author of a text is
    linked to its minimum author ID, which gives the same components as pairwise edges with one edge per author.
    """
    posts = read_table(spark, data_dir, post_table_name(platform))
    eligible = posts.filter(
        F.col("author.id").isNotNull() & (F.length("text") >= min_length)
    )
    text_authors = checkpoint(
        eligible.select(digest("text"), "author.id")
        .toDF("text_key", "author_id")
        .distinct()
    )
    stats = text_authors.groupBy("text_key").agg(
        F.expr("min(author_id) AS first_author"), F.expr("count(*) AS authors")
    )
    edges = checkpoint(
        lookup_join(
            text_authors, stats.filter("authors > 1"), ["text_key"], "inner"
        ).drop("text_key")
    )
    members = connected_components(edges.select("author_id", "first_author")).toDF(
        "author_id", "group_id"
    )
    with_sizes = lookup_join(
        members,
        members.groupBy("group_id").agg(F.count("*").alias("group_size")),
        ["group_id"],
    )
    return with_sizes.join(
        edges.groupBy("author_id").agg(F.count("*").alias("shared_texts")), "author_id"
    )


def mention_influence(
    spark: SparkSession,
    data_dir: str,
    *,
    platform: str = "twitter",
    iterations: int = 20,
    damping: float = 0.85
) -> DataFrame:
    """Compute the PageRank of each account in the mention graph."""
    posts = read_table(spark, data_dir, post_table_name(platform)).filter(
        F.col("text").contains("@")
    )
    mentions = posts.select(
        F.lower("author.username"), F.explode(mentioned_handles("text"))
    ).toDF("source", "target")
    ranks = page_rank(
        mentions.filter("source != target").distinct(), iterations, damping
    )
    return ranks.toDF("handle", "mentioned_by", "influence")
