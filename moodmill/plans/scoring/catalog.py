"""Full-refresh scoring of a catalog table that receives appends."""

import uuid
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodmill.operators.scoring import Scorer
from moodmill.operators.selection import records, filter_scorable
from moodmill.schemas import DEFAULT_PLATFORM
from moodmill.sinks.published import Publication, PublishStats
from moodmill.sources.lexicon import lexicon_scorer
from moodmill.sources.tables import post_table_name, read_catalog_posts, read_table
from moodmill.storage import FileSystemClient, WorkFolder, new_folder

FIRST_RUN_AT = datetime(2024, 3, 1, tzinfo=UTC)


def score_catalog_table(
    spark: SparkSession,
    table: str,
    output_dir: str,
    scorer: Scorer,
    platform: str = DEFAULT_PLATFORM,
) -> PublishStats:
    """Score the posts currently in the catalog `table` and overwrite the published results in `output_dir`."""
    input_records = records(filter_scorable(read_catalog_posts(spark, table), platform))
    return Publication(spark, output_dir).replace(scorer.score(input_records))


def catalog_sentiment_job(
    spark: SparkSession,
    data_dir: str,
    *,
    platform: str = DEFAULT_PLATFORM,
    first_run_at: datetime = FIRST_RUN_AT,
    output_dir: str | None = None,
) -> DataFrame:
    """Load a platform's posts into a catalog table in two batches, refreshing the same output directory after each.

    The table is dropped when the job ends. The result is read back using only the output directory.
    """
    path = output_dir or new_folder(spark, "results")
    posts = read_table(spark, data_dir, post_table_name(platform))
    table = f"spark_catalog.default.posts_{uuid.uuid4().hex}"
    is_initial = F.col("scraped_at") < first_run_at
    with WorkFolder(spark, "catalog") as location:
        try:
            posts.filter(is_initial).write.saveAsTable(
                table,
                "parquet",
                path=FileSystemClient(spark, location).absolute(location),
            )
            score_catalog_table(
                spark, table, path, lexicon_scorer(spark, data_dir), platform
            )
            posts.filter(~is_initial.eqNullSafe(True)).write.insertInto(table)
            score_catalog_table(
                spark, table, path, lexicon_scorer(spark, data_dir), platform
            )
        finally:
            spark.sql(f"DROP TABLE IF EXISTS {table}")
    return Publication(spark, path).read()
