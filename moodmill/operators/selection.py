"""Filtering scraped rows for scoring and deduplicating them into records and posts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from moodmill.functions.patterns import mentions_entity
from moodmill.operators.ranking import greatest_per_key

# Search results on these platforms include posts that never mention the queried brand.
PLATFORMS_REQUIRING_MENTION = ("tiktok",)

RECORD_FIELDS = (
    "post_id",
    "text",
    "entity",
    "keyword",
    "search_term",
    "author.id AS author_id",
)


def filter_scorable(posts: DataFrame, platform: str) -> DataFrame:
    """Keep a platform's rows that have non-null text and, if the platform requires it, mention their entity."""
    with_text = posts.filter("text IS NOT NULL")
    return (
        with_text.filter("entity IS NOT NULL").filter(mentions_entity())
        if platform in PLATFORMS_REQUIRING_MENTION
        else with_text
    )


def records(posts: DataFrame) -> DataFrame:
    """Select and deduplicate the record fields of scraped rows, including `platform` if present."""
    platform_cols = ["platform"] if "platform" in posts.columns else []
    return posts.selectExpr(*platform_cols, *RECORD_FIELDS).distinct()


def get_latest_texts(posts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the most recently scraped `text` for each non-null key, breaking ties by the greatest text."""
    non_null = posts.dropna(subset=[*keys, "text"])
    return greatest_per_key(non_null, keys, by=["scraped_at", "text"]).drop(
        "scraped_at"
    )
