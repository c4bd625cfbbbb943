"""Ingest scraper dumps into tables and quarantine invalid lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodmill.functions.dates import from_epoch_seconds
from moodmill.operators.ranking import greatest_per_key
from moodmill.schemas import DUMP_POST_SCHEMA, DUMP_POST_WITH_PROFILE_SCHEMA
from moodmill.sinks.tables import KeyedTable
from moodmill.sources.dumps import (
    BucketPrefix,
    MaterializedPrefix,
    materialize_dumps,
    select_prefix_lines,
    parse_lines,
)
from moodmill.sources.tables import post_table_name, read_spread, read_table
from moodmill.storage import WorkFolder, new_folder, store

# A search hit is one post returned by one search for an entity. Its latest scrape is the current one.
SEARCH_HIT_KEY = ("post_id", "entity", "keyword", "search_term")
_LATEST_SCRAPE_ORDER = ("scraped_at", "text", "author_id")
_SEARCH_HIT_SCHEMA = (
    "post_id string, entity string, keyword string, search_term string, "
    "text string, author_id string, scraped_at timestamp, outcome string"
)


def bucket_prefix_ingest(
    spark: SparkSession,
    data_dir: str,
    *,
    bucket_name: str = "landing",
    prefix: str = "posts/",
    scheme: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Ingest the scraper dumps under one bucket prefix, quarantining malformed lines.

    `scheme`, such as s3a, selects the object store. If omitted, the `bucket_lines` table is first
    materialized as dump files.
    """
    if scheme:
        return ingest_dumps(
            BucketPrefix(f"{scheme}://{bucket_name}", prefix).read(spark), output_dir
        )
    with WorkFolder(spark, "buckets") as temp_dir:
        materialize_dumps(
            read_spread(spark, data_dir, "bucket_lines", "object_path"), temp_dir
        )
        return ingest_dumps(
            MaterializedPrefix(bucket_name, prefix, store=temp_dir).read(spark),
            output_dir,
        )


def ingest_dumps(lines: DataFrame, output_dir: str | None = None) -> DataFrame:
    """Parse dump `lines` once and write them partitioned by status and platform.

    The `status=ok` partition holds the posts. `status=malformed` is the quarantine, where the parsed
    columns are null and `bad_line` holds the raw line.
    """
    parsed = parse_lines(lines, DUMP_POST_SCHEMA)
    value_cols = [
        name for name in parsed.columns if name not in (*lines.columns, "fits")
    ]
    classified = parsed.selectExpr(
        "platform",
        "if(fits, 'ok', 'malformed') AS status",
        *(f"if(fits, {name}, NULL) AS {name}" for name in value_cols),
        "if(fits, NULL, line) AS bad_line",
    )
    return store(
        classified, "dumped_posts", output_dir, split_by=["status", "platform"]
    )


def merge_scraped_posts(
    spark: SparkSession,
    data_dir: str,
    *,
    platform: str = "twitter",
    bucket_name: str = "landing",
    output_dir: str | None = None,
) -> DataFrame:
    """Merge a platform's new dumps into its search hits table and return each hit with its merge outcome.

    If the table does not exist yet, it is first seeded from the platform's post table.
    """
    root = output_dir or new_folder(spark, "finds")
    table = search_hits_table(spark, f"{root}/finds")
    if not table.commits.live():
        table.commit(
            _get_latest_scrapes(read_table(spark, data_dir, post_table_name(platform)))
        )
    lines = select_prefix_lines(
        read_spread(spark, data_dir, "bucket_lines"), bucket_name, f"posts/{platform}/"
    )
    return merge_scrapes(
        table,
        _validate_and_store_lines(lines, WorkFolder(spark, "load", parent=root).path),
    )


def search_hits_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the table of each search hit's latest scrape. `outcome` records whether it was inserted or updated."""
    return KeyedTable(spark, folder, _SEARCH_HIT_SCHEMA, SEARCH_HIT_KEY)


def merge_scrapes(table: KeyedTable, scrapes: DataFrame) -> DataFrame:
    """Upsert search hits that are new or scraped strictly later, and return the table with this merge's outcomes."""
    valid_scrapes = scrapes.dropna(subset=["post_id", "text"]).select(
        *SEARCH_HIT_KEY, *_LATEST_SCRAPE_ORDER
    )
    with_stored = table.meet(
        valid_scrapes, F.max(F.struct(*_LATEST_SCRAPE_ORDER)).alias("newest")
    )
    changes = with_stored.filter(
        "stored IS NULL OR newest.scraped_at > stored.scraped_at"
    )
    version = table.commits.next_version()
    table.commit(
        changes.selectExpr(
            *SEARCH_HIT_KEY,
            "newest.*",
            "if(stored IS NULL, 'inserted', 'updated') AS outcome",
        )
    )
    outcome = F.when(F.col("version") == version, F.col("outcome")).otherwise("kept")
    return table.read_versioned().withColumn("outcome", outcome).drop("version")


def _get_latest_scrapes(posts: DataFrame) -> DataFrame:
    scrapes = posts.dropna(subset=["post_id", "text"]).withColumn(
        "author_id", F.col("author.id")
    )
    return greatest_per_key(
        scrapes, SEARCH_HIT_KEY, by=_LATEST_SCRAPE_ORDER
    ).withColumn("outcome", F.lit("inserted"))


def _validate_and_store_lines(lines: DataFrame, output_dir: str) -> DataFrame:
    """The scrapes among `lines`. All lines are stored, the unfit ones in the sub-folder `status=quarantined`."""
    parsed = parse_lines(lines, DUMP_POST_WITH_PROFILE_SCHEMA)
    timestamped = parsed.withColumn(
        "scraped_at", from_epoch_seconds("scrape_timestamp")
    )
    classified = timestamped.withColumn(
        "status", F.expr("if(fits AND scraped_at IS NOT NULL, 'ok', 'quarantined')")
    )
    output = classified.selectExpr(
        *SEARCH_HIT_KEY,
        *_LATEST_SCRAPE_ORDER,
        "status",
        "if(status = 'ok', NULL, line) AS bad_line",
    )
    return store(output, "lines", output_dir, split_by=["status"]).filter(
        "status = 'ok'"
    )
