"""Track each post's version history and how edits changed its sentiment."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moodmill.functions.columns import digest
from moodmill.operators.scoring import Scorer
from moodmill.schemas import POST_KEY
from moodmill.sources.lexicon import lexicon_scorer
from moodmill.sources.tables import read_posts
from moodmill.storage import checkpoint, store

SLICE_SECS = 3_600

_SLICE_KEY = (*POST_KEY, "slice")


def post_sentiment_history(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    scorer: Scorer | None = None,
) -> DataFrame:
    """Store each post `version` (consecutive scrapes with the same text) with its validity range and sentiment."""
    versions = build_post_versions(
        read_posts(spark, data_dir), scorer or lexicon_scorer(spark, data_dir)
    )
    return store(versions, "post_history", output_dir)


def build_post_versions(posts: DataFrame, scorer: Scorer) -> DataFrame:
    """Build the SCD Type 2 history of `posts`, ignoring null texts and breaking timestamp ties by the greatest text.

    To avoid skew from frequently scraped posts, runs of identical text are detected within time slices. Only
    per-slice summaries are then compared across a post, to merge the runs that cross slice boundaries.
    """
    scrapes = posts.dropna(subset=["post_id", "text"]).groupBy(
        *POST_KEY, F.col("scraped_at").alias("valid_from")
    )
    time_slice = F.floor(F.unix_seconds("valid_from") / SLICE_SECS)
    texts = scrapes.agg(F.max("text").alias("text")).withColumn("slice", time_slice)
    slice_window = Window.partitionBy(*_SLICE_KEY).orderBy("valid_from")
    edits = texts.withColumn(
        "repeats", F.lag("text").over(slice_window).eqNullSafe(F.col("text"))
    ).filter("NOT repeats")
    window_cols = {
        "place": F.row_number().over(slice_window),
        "valid_to": F.lead("valid_from").over(slice_window),
        "previous_sentiment": F.lag("sentiment").over(slice_window),
    }
    runs = checkpoint(scorer.score(edits.drop("repeats")).withColumns(window_cols))
    versions = runs.join(_slice_context(runs), list(_SLICE_KEY)).filter(
        "place > 1 OR NOT continues"
    )
    return versions.selectExpr(
        *POST_KEY,
        "int(versions_before + place - int(continues)) AS version",
        "text",
        "valid_from",
        "coalesce(valid_to, next_edit) AS valid_to",
        "sentiment",
        "score",
        "coalesce(previous_sentiment, sentiment_before) AS previous_sentiment",
    )


def _slice_context(runs: DataFrame) -> DataFrame:
    """Return, per slice, whether it continues a run, the prior version count and sentiment, and the next edit time."""
    is_first = F.col("place") == 1
    is_last = F.isnull("valid_to")
    slices = (
        runs.withColumn("text_key", F.hex(digest("text")))
        .groupBy(*_SLICE_KEY)
        .agg(
            F.count("*").alias("runs"),
            F.max(F.when(is_first, F.col("text_key"))).alias("first_text"),
            F.max(F.when(is_last, F.struct("text_key", "sentiment"))).alias("last"),
            F.min("valid_from").alias("first_from"),
            F.min("valid_to").alias("second_from"),
        )
    )
    post_window = Window.partitionBy(*POST_KEY)
    earlier_slices = post_window.orderBy("slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    later_slices = post_window.orderBy(F.desc("slice")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    prev_run = F.lag("last").over(post_window.orderBy("slice"))
    lagged = slices.withColumns(
        {
            "before": prev_run,
            "continues": prev_run["text_key"].eqNullSafe(F.col("first_text")),
        }
    )
    return lagged.select(
        *_SLICE_KEY,
        "continues",
        F.col("before.sentiment").alias("sentiment_before"),
        F.coalesce(
            F.sum(F.expr("runs - int(continues)")).over(earlier_slices), F.lit(0)
        ).alias("versions_before"),
        F.min(F.expr("if(continues, second_from, first_from)"))
        .over(later_slices)
        .alias("next_edit"),
    )
