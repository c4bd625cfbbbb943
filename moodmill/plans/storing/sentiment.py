"""Maintain sentiment tables with upserts that apply new scrapes and rescore failed posts."""

from collections.abc import Sequence
from datetime import UTC, datetime
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodmill.functions.sentiment import INFERENCE_ERROR, valid_label_or_null
from moodmill.operators.call_log import get_latest_overall_answers
from moodmill.operators.scoring import Scorer, score_changed_texts
from moodmill.operators.selection import get_latest_texts
from moodmill.sinks.tables import KeyedTable
from moodmill.sources.lexicon import lexicon_scorer
from moodmill.sources.tables import post_table_name, read_table
from moodmill.storage import new_folder

LOAD_BOUNDARIES = (datetime(2024, 2, 1, tzinfo=UTC), datetime(2024, 3, 1, tzinfo=UTC))

_CURRENT_SENTIMENT_SCHEMA = (
    "post_id string, entity string, text string, sentiment string, score double, "
    "first_scraped_at timestamp, last_scraped_at timestamp"
)


def incremental_sentiment_upsert(
    spark: SparkSession,
    data_dir: str,
    *,
    platform: str = "twitter",
    boundaries: Sequence[datetime] = LOAD_BOUNDARIES,
    output_dir: str | None = None,
    scorer: Scorer | None = None,
) -> DataFrame:
    """Build the current sentiment table from incremental loads, split by scrape time at `boundaries`.

    The first load is replayed at the end to simulate a redelivery. This is a no-op, as upserts are idempotent.
    """
    table = current_sentiment_table(
        spark, output_dir or new_folder(spark, "current_sentiment")
    )
    scorer = scorer or lexicon_scorer(spark, data_dir)
    loads = _split_by_scrape_time(
        read_table(spark, data_dir, post_table_name(platform)), boundaries
    )
    for load in (*loads, loads[0]):
        upsert_scrapes(table, load, scorer)
    return table.read()


def current_sentiment_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the table of the latest text and sentiment for each post and entity."""
    return KeyedTable(spark, folder, _CURRENT_SENTIMENT_SCHEMA, ["post_id", "entity"])


def upsert_scrapes(table: KeyedTable, scrapes: DataFrame, scorer: Scorer) -> DataFrame:
    """Upsert one load into a `current_sentiment_table` and return the changed rows.

    Only new or edited texts are scored. The upsert is idempotent, and loads may arrive in any order.
    """
    valid_scrapes = scrapes.select("post_id", "entity", "text", "scraped_at").dropna()
    with_stored = table.meet(
        valid_scrapes,
        F.expr("max((scraped_at, text)) AS newest"),
        F.expr("min(scraped_at) AS earliest"),
    )
    stored_scrape = F.expr(
        "named_struct('scraped_at', stored.last_scraped_at, 'text', stored.text)"
    )
    changes = with_stored.filter(
        (F.col("newest") > stored_scrape) | F.expr("earliest < stored.first_scraped_at")
    )
    merged = changes.withColumn(
        "newest", F.greatest("newest", stored_scrape)
    ).selectExpr(
        "post_id",
        "entity",
        "newest.text",
        "least(earliest, stored.first_scraped_at) AS first_scraped_at",
        "newest.scraped_at AS last_scraped_at",
        "stored",
    )
    return table.commit(score_changed_texts(merged, scorer))


def rescore_failed_merge(
    spark: SparkSession,
    data_dir: str,
    *,
    platform: str = "facebook",
    output_dir: str | None = None,
) -> DataFrame:
    """Store each post's label from the model call log, then rescore the failed posts with the lexicon."""
    table = labels_table(spark, output_dir or new_folder(spark, "labels"))
    answers = get_latest_overall_answers(
        read_table(spark, data_dir, "model_calls"), platform
    )
    labels = answers.withColumn("sentiment", valid_label_or_null("sentiment"))
    initial_labels = labels.withColumn(
        "origin", F.expr("if(sentiment IS NULL, 'none', 'model')")
    )
    table.commit(initial_labels.fillna({"sentiment": INFERENCE_ERROR}))
    fallback_scorer = lexicon_scorer(spark, data_dir)
    repair_failures(
        table,
        read_table(spark, data_dir, post_table_name(platform)),
        fallback_scorer,
        origin="lexicon",
    )
    return table.read()


def labels_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the table of each post's `sentiment` and its `origin`, the scorer that produced it."""
    return KeyedTable(
        spark, folder, "post_id string, sentiment string, origin string", ["post_id"]
    )


def repair_failures(
    table: KeyedTable, posts: DataFrame, scorer: Scorer, origin: str
) -> DataFrame:
    """Rescore the latest text of each failed post in a `labels_table`, then upsert and return the results."""
    failed = table.read().filter(F.col("sentiment") == INFERENCE_ERROR)
    texts = get_latest_texts(posts, ["post_id"]).join(failed, "post_id", "left_semi")
    return table.commit(scorer.score(texts).withColumn("origin", F.lit(origin)))


def _split_by_scrape_time(
    scrapes: DataFrame, boundaries: Sequence[datetime]
) -> list[DataFrame]:
    at_or_after = [
        F.lit(True),
        *(F.col("scraped_at") >= boundary for boundary in boundaries),
        F.lit(False),
    ]
    return [scrapes.filter(start & ~end) for start, end in pairwise(at_or_after)]
