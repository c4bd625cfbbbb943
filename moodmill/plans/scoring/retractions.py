"""Remove posts that were deleted on their platform from the published results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodmill.operators.joins import MAX_BROADCAST_ROWS, lookup_join
from moodmill.operators.selection import records
from moodmill.plans.scoring.runs import PlatformResults
from moodmill.schemas import PLATFORMS, POST_KEY
from moodmill.sources.lexicon import lexicon_scorer
from moodmill.sources.posts import read_scorable
from moodmill.sources.tables import read_posts
from moodmill.storage import WorkFolder, new_folder, store


def retract_deleted_posts(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Publish all platforms, retract the records of deleted posts, and return the remaining records."""
    root = output_dir or new_folder(spark, "results")
    PlatformResults(spark, root).replace(
        lexicon_scorer(spark, data_dir).score(records(read_scorable(spark, data_dir)))
    )
    retract(find_deleted_posts(read_posts(spark, data_dir)), root)
    return PlatformResults(spark, root).read()


def find_deleted_posts(posts: DataFrame) -> DataFrame:
    """Return the `platform` and `post_id` of posts whose latest scrapes all have null (not just empty) text."""
    posts_with_id = posts.filter("post_id IS NOT NULL")
    latest = posts_with_id.groupBy(*POST_KEY).agg(
        F.expr("max((scraped_at, text IS NOT NULL AS found)).found AS found")
    )
    return latest.filter("NOT found").drop("found")


def retract(posts: DataFrame, output_dir: str) -> DataFrame:
    """Republish the results in `output_dir` without the records of the distinct `posts`. Nothing is rescored.

    Only affected platforms are rewritten. The keys and `records` counts of the retracted posts are written to a new
    folder under `retractions` and returned. Their texts remain in the superseded version until it is deleted.
    """
    spark = posts.sparkSession
    results = PlatformResults(spark, output_dir)
    published = results.read()
    counts = (
        published.groupBy(*POST_KEY)
        .agg(F.count("*").alias("records"))
        .join(posts, list(POST_KEY), "left_semi")
    )
    retractions = store(
        counts,
        "posts",
        WorkFolder(spark, "retraction", parent=f"{output_dir}/retractions").path,
    )
    posts_per_platform = dict(
        retractions.groupBy("platform").count().take(len(PLATFORMS))
    )
    if posts_per_platform:
        to_rewrite = published.filter(F.col("platform").isin(*posts_per_platform))
        if sum(posts_per_platform.values()) <= MAX_BROADCAST_ROWS:
            remaining = to_rewrite.join(
                F.broadcast(retractions), list(POST_KEY), "left_anti"
            )
        else:
            remaining = lookup_join(to_rewrite, retractions, POST_KEY, "left_anti")
        results.replace(remaining, sorted(posts_per_platform))
    return retractions
