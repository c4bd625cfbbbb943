"""Reports on the authors, words and mentions that drive an entity's sentiment."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moodmill.functions.patterns import mentions_other_entity, extract_entity_sentences
from moodmill.functions.sentiment import NEGATIVE, count_label, sentiment_counts
from moodmill.functions.text import sentences, words
from moodmill.operators.joins import broadcast_if_small
from moodmill.operators.lexicon import LexiconScorer
from moodmill.operators.mentions import find_mentioned_entities
from moodmill.operators.ranking import top_with_totals
from moodmill.operators.scoring import Scorer
from moodmill.plans.reports.posts import scored_posts
from moodmill.sources.lexicon import lexicon_scorer
from moodmill.sources.posts import read_entity_posts
from moodmill.sources.tables import read_table


def top_negative_authors(
    spark: SparkSession, data_dir: str, *, limit: int = 10, scorer: Scorer | None = None
) -> DataFrame:
    """Return each entity's top accounts by negative post count, with their share of its negative posts."""
    posts = scored_posts(spark, data_dir, scorer, "author.id AS author_id")
    group_cols = ["entity", "platform", "author_id"]
    counts = posts.groupingSets([group_cols, ["entity"]], *group_cols).agg(
        F.expr("grouping(platform) = 1 AS is_total"),
        F.expr("count(*) AS posts"),
        count_label(NEGATIVE, "negatives"),
    )
    candidates = counts.filter("is_total OR (author_id IS NOT NULL AND negatives > 0)")
    order_by = [F.desc("negatives"), "platform", "author_id"]
    top_authors = top_with_totals(
        candidates, ["entity"], order_by, limit, totals=["negatives"]
    )
    share_expr = "negatives / total_negatives AS negative_share"
    return top_authors.selectExpr(
        "entity", "place", "platform", "author_id", "posts", "negatives", share_expr
    )


def negative_driver_words(
    spark: SparkSession, data_dir: str, *, limit: int = 20, min_posts: int = 3
) -> DataFrame:
    """Return the non-lexicon words that are most over-represented in each entity's negative posts.

    `lift` is the ratio of a word's smoothed frequency in negative posts to that in all other posts.
    """
    lexicon = read_table(spark, data_dir, "sentiment_lexicon")
    posts = scored_posts(spark, data_dir, LexiconScorer(lexicon))
    flagged = posts.select(
        "entity", "text", (F.col("sentiment") == NEGATIVE).alias("is_negative")
    )
    # Add an empty-string sentinel to every post, so that its counts give the entity's totals.
    occurrences = flagged.withColumn(
        "word", F.explode(F.array_union(words("text"), F.lit([""])))
    )
    counts = occurrences.groupBy("entity", "word").agg(
        F.expr("word = '' AS is_total"),
        F.expr("count_if(is_negative) AS negative_posts"),
        F.expr("count_if(NOT is_negative) AS other_posts"),
    )
    frequent_words = counts.filter(
        F.col("is_total") | (F.col("negative_posts") >= min_posts)
    )
    candidates = frequent_words.join(
        broadcast_if_small(lexicon.filter("word != ''")), "word", "left_anti"
    )
    odds_expr = "(negative_posts + 1) / (other_posts + 1)"
    order_by = [F.expr(odds_expr).desc(), "word"]
    top_words = top_with_totals(
        candidates,
        ["entity"],
        order_by,
        limit,
        totals=["negative_posts", "other_posts"],
    )
    lift_expr = (
        f"{odds_expr} * ((total_other_posts + 2) / (total_negative_posts + 2)) AS lift"
    )
    return top_words.selectExpr(
        "entity", "place", "word", "negative_posts", "other_posts", lift_expr
    )


def overall_vs_entity_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each entity, cross-tabulate whole-post sentiment against that of the sentences that mention it."""
    lexicon = read_table(spark, data_dir, "sentiment_lexicon")
    posts = scored_posts(spark, data_dir, LexiconScorer(lexicon))
    entity_scorer = LexiconScorer(lexicon, extract_entity_sentences())
    scored = entity_scorer.score(
        posts.selectExpr("entity", "text", "sentiment AS overall_sentiment")
    )
    grouped = scored.groupBy(
        "entity", "overall_sentiment", F.col("sentiment").alias("entity_sentiment")
    )
    counts = grouped.agg(F.count("*").alias("posts"))
    return counts.withColumn(
        "post_share", F.col("posts") / F.sum("posts").over(Window.partitionBy("entity"))
    )


def rival_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each entity's posts that mention another tracked entity (`rival`), by sentiment toward that rival.

    Matches that are only part of the entity's own name are ignored.
    """
    tracked = read_table(spark, data_dir, "reporting_periods").filter("entity != ''")
    posts = read_entity_posts(spark, data_dir).withColumn(
        "rival", F.explode(find_mentioned_entities("text", tracked))
    )
    candidates = posts.filter("lower(trim(rival)) != lower(trim(entity))").withColumn(
        "own_name", F.trim("entity")
    )
    rival_posts = candidates.filter(mentions_other_entity("text", "rival", "own_name"))
    rival_sentences = F.filter(
        sentences("text"),
        lambda sentence: mentions_other_entity(sentence, "rival", "own_name"),
    )
    rival_scorer = lexicon_scorer(spark, data_dir, F.array_join(rival_sentences, "\n"))
    return (
        rival_scorer.score(rival_posts)
        .groupBy("entity", "rival")
        .agg(*sentiment_counts())
    )
