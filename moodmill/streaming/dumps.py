"""Streaming ingestion of new scraper dumps from a bucket."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from moodmill.operators.scoring import Scorer, score_changed_texts
from moodmill.schemas import DUMP_POST_SCHEMA
from moodmill.sinks.tables import AppendTable, KeyedTable
from moodmill.sources.dumps import parse_lines
from moodmill.sources.lexicon import lexicon_scorer
from moodmill.sources.tables import read_spread
from moodmill.storage import new_folder
from moodmill.streaming.job import StreamJob
from moodmill.streaming.replay import replay_dumps

_REQUIRED_SCHEMA = StructType(
    [DUMP_POST_SCHEMA[name] for name in ("post_id", "text", "scrape_timestamp")]
)
_VALID_CONDITION = " AND ".join(
    f"{name} IS NOT NULL" for name in _REQUIRED_SCHEMA.names
)
_LATEST_TEXT_SCHEMA = "platform string, post_id string, text string, scrape_timestamp bigint, sentiment string, score double"


def latest_text_stream(spark: SparkSession, folder: str, scorer: Scorer) -> StreamJob:
    """Build a job that upserts each post's latest text and sentiment from a `BucketPrefix.read_stream` source.

    Stale records are ignored, and invalid lines are written to the `quarantine_table`.
    """
    table = KeyedTable(
        spark, f"{folder}/posts", _LATEST_TEXT_SCHEMA, ["platform", "post_id"]
    )
    quarantine = quarantine_table(spark, folder)

    def process_batch(lines: DataFrame, batch_id: int) -> DataFrame:
        if batch_id >= quarantine.commits.next_version():
            quarantine.commit(lines.filter(f"NOT ({_VALID_CONDITION})"), batch_id)
        valid_posts = lines.filter(_VALID_CONDITION).select(
            "platform", *_REQUIRED_SCHEMA.names
        )
        joined = table.meet(
            valid_posts, F.expr("max((scrape_timestamp, text)) AS newest")
        )
        updates = joined.filter("newest > (stored.scrape_timestamp, stored.text)")
        return score_changed_texts(
            updates.select("platform", "post_id", "newest.*", "stored"), scorer
        )

    return StreamJob(
        table,
        f"{folder}/progress",
        lambda lines: parse_lines(lines, _REQUIRED_SCHEMA, integers_as_text=False),
        process_batch,
    )


def quarantine_table(spark: SparkSession, folder: str) -> AppendTable:
    """Return the table of invalid lines rejected by the `latest_text_stream` job in `folder`."""
    return AppendTable(spark, f"{folder}/quarantine", "platform string, line string")


def stream_bucket_sentiment(
    spark: SparkSession,
    data_dir: str,
    *,
    bucket_name: str = "landing",
    prefix: str = "posts/",
    output_dir: str | None = None,
) -> DataFrame:
    """Materialize `bucket_lines` as dump files and replay them through `latest_text_stream`."""
    scorer = lexicon_scorer(spark, data_dir)
    job = latest_text_stream(spark, output_dir or new_folder(spark, "stream"), scorer)
    return replay_dumps(
        job,
        read_spread(spark, data_dir, "bucket_lines", "object_path"),
        bucket_name,
        prefix,
    )
