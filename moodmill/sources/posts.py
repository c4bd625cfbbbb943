"""Post table readers that filter to scorable rows and deduplicate them for jobs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from moodmill.operators.selection import records, filter_scorable
from moodmill.schemas import DEFAULT_PLATFORM, PLATFORMS
from moodmill.sources.tables import read_post_tables, union_platforms


def resolve_platform(name: str) -> str:
    """Return `name` if it exactly matches a known platform, otherwise the default platform."""
    return name if name in PLATFORMS else DEFAULT_PLATFORM


def read_scorable(
    spark: SparkSession, data_dir: str, platforms: Sequence[str] = PLATFORMS
) -> DataFrame:
    """Read the rows of `platforms` that pass `filter_scorable`, with a `platform` column. Duplicates are kept."""
    tables = read_post_tables(spark, data_dir, platforms)
    return union_platforms(
        {
            platform: filter_scorable(posts_df, platform)
            for platform, posts_df in tables.items()
        }
    )


def read_records(spark: SparkSession, data_dir: str, platform: str) -> DataFrame:
    """Read the deduplicated records to send to the model for one platform."""
    return records(read_scorable(spark, data_dir, [platform]).drop("platform"))


def read_entity_posts(
    spark: SparkSession,
    data_dir: str,
    *columns: str,
    platforms: Sequence[str] = PLATFORMS
) -> DataFrame:
    """What reports count: the distinct platform, post_id, entity, text and `columns` (SQL expressions).

    Unlike a record, a post is counted once however many searches found it.
    """
    entity_posts_df = read_scorable(spark, data_dir, platforms).filter(
        "entity IS NOT NULL"
    )
    return entity_posts_df.selectExpr(
        "platform", "post_id", "entity", "text", *columns
    ).distinct()
