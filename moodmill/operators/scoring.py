"""The scorer interface used by jobs, and incremental scoring that reuses stored results."""

from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodmill.operators.joins import lookup_join


class Scorer(Protocol):
    """Interface for sentiment scorers, such as a lexicon, a language model or a trained classifier."""

    def score(self, df: DataFrame) -> DataFrame:
        """Add `sentiment` and `score` to a DataFrame with a `text` column, preserving every row."""


class CachedScorer:
    """Looks up texts in `cached_scores` (one row per text) and uses `fallback` only for cache misses."""

    def __init__(self, cached_scores: DataFrame, fallback: Scorer):
        self._answers = cached_scores.select(
            "text", F.struct("text", "sentiment", "score").alias("stored")
        )
        self._fallback = fallback

    def score(self, df: DataFrame) -> DataFrame:
        """Add `sentiment` and `score` columns."""
        joined = lookup_join(
            df.selectExpr("text", "struct(*) AS row"), self._answers, ["text"]
        )
        return score_changed_texts(joined, self._fallback).select(
            "row.*", "sentiment", "score"
        )


def score_changed_texts(df: DataFrame, scorer: Scorer) -> DataFrame:
    """Add `sentiment` and `score`, reusing the values in the `stored` struct when `text` is unchanged.

    Unchanged texts are masked with null, which costs nothing to score. This processes the data in a
    single pass instead of splitting it and unioning the results.
    """
    masked = df.withColumns(
        {"_text": F.col("text"), "text": F.expr("nullif(text, stored.text)")}
    )
    result_cols = {
        name: F.expr(f"if(text IS NULL, stored.{name}, {name})")
        for name in ("sentiment", "score")
    }
    return (
        scorer.score(masked)
        .withColumns({**result_cols, "text": F.col("_text")})
        .drop("_text")
    )
