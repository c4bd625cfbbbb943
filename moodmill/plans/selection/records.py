"""Select the records to score and report why other rows were filtered out."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodmill.functions.columns import digest
from moodmill.functions.patterns import mentions_entity
from moodmill.operators.selection import PLATFORMS_REQUIRING_MENTION, records
from moodmill.sources.posts import read_scorable
from moodmill.sources.query import read_query
from moodmill.sources.tables import read_posts

# One row per Twitter record and matching reporting period; the bounds are null if no period matches.
RECORDS_WITH_PERIODS = """
    SELECT DISTINCT post_id, text, posts.entity, keyword, search_term, author.id AS author_id, date_from, date_to
    FROM {twitter_posts} AS posts
    LEFT JOIN {reporting_periods} AS periods
        ON posts.entity = periods.entity
        AND floor(post_timestamp / 86400) BETWEEN unix_date(date_from) AND unix_date(date_to)
    WHERE text IS NOT NULL
"""


def select_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct records of all platforms, regardless of reporting periods."""
    return records(read_scorable(spark, data_dir))


def source_query(
    spark: SparkSession, data_dir: str, *, sql: str = RECORDS_WITH_PERIODS
) -> DataFrame:
    """Select records with a SQL query. The default returns Twitter records with their reporting periods."""
    return read_query(spark, data_dir, sql)


def selection_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count scraped rows per platform and entity by outcome: null text, unmatched, duplicate or selected record.

    A single scan feeds three successively coarser aggregations: by record, by text and by entity.
    Texts are hashed before the shuffle, and the record keys of rejected rows are nulled so they aggregate together.
    """
    is_unmatched = F.when(
        F.col("platform").isin(*PLATFORMS_REQUIRING_MENTION), ~mentions_entity()
    )
    outcome = (
        F.when(F.isnull("text"), "null_text")
        .when(is_unmatched, "unmatched")
        .otherwise("selected")
    )
    key_cols = {
        "text_key": digest("text"),
        "find": F.struct("post_id", "keyword", "search_term", "author.id"),
    }
    classified = read_posts(spark, data_dir).withColumn("fate", outcome)
    keyed = classified.withColumns(
        {
            name: F.when(F.col("fate") == "selected", col)
            for name, col in key_cols.items()
        }
    )
    by_record = keyed.groupBy("platform", "entity", "fate", "text_key", "find").count()
    by_text = by_record.groupBy("platform", "entity", "fate", "text_key").agg(
        F.expr("sum(count) AS scraped"), F.expr("count(*) AS different")
    )
    return by_text.groupBy("platform", "entity").agg(
        F.expr("sum(scraped) AS rows_read"),
        F.expr("sum(if(fate = 'null_text', scraped, 0)) AS null_text"),
        F.expr("sum(if(fate = 'unmatched', scraped, 0)) AS unmatched"),
        F.expr("sum(if(fate = 'selected', scraped - different, 0)) AS duplicates"),
        F.expr("sum(if(fate = 'selected', different, 0)) AS records"),
        F.expr("count_if(fate = 'selected') AS distinct_texts"),
    )


def search_term_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the posts each search found, those that mention the entity, and those that no other search found."""
    search_key = ["platform", "entity", "keyword", "search_term"]
    posts = read_posts(spark, data_dir).filter(
        "post_id IS NOT NULL AND entity IS NOT NULL AND text IS NOT NULL"
    )
    hits = (
        posts.withColumn("naming", mentions_entity())
        .groupBy(*search_key, "post_id")
        .agg(F.expr("any(naming) AS naming"))
    )
    exclusive_hits = (
        hits.groupBy("platform", "entity", "post_id")
        .agg(
            F.expr("count(*) AS searches"),
            F.expr("any_value((keyword, search_term, naming)) AS find"),
        )
        .filter("searches = 1")
        .selectExpr("platform", "entity", "post_id", "find.*", "true AS is_only")
    )
    counts = (
        hits.withColumn("is_only", F.lit(False))
        .unionByName(exclusive_hits)
        .groupBy(*search_key)
        .agg(
            F.expr("count_if(NOT is_only) AS posts"),
            F.expr("count_if(NOT is_only AND naming) AS naming_posts"),
            F.expr("count_if(is_only) AS exclusive_posts"),
        )
    )
    return counts.withColumn("naming_rate", F.expr("naming_posts / posts"))
