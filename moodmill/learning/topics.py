"""Topic modelling of complaints (posts with negative sentiment)."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moodmill.functions.columns import digest
from moodmill.functions.sentiment import NEGATIVE
from moodmill.functions.text import words
from moodmill.learning.mixture import TopicModel
from moodmill.learning.terms import subject_words
from moodmill.operators.joins import broadcast_if_small, lookup_join
from moodmill.operators.lexicon import LexiconScorer
from moodmill.sources.posts import read_entity_posts
from moodmill.sources.tables import read_table
from moodmill.storage import checkpoint

# Number of hash buckets. Feature hashing bounds the model size without dropping any words.
NUM_WORD_FEATURES = 1 << 18
_MIN_DOC_FREQUENCY = 3


def complaint_topics(
    spark: SparkSession,
    data_dir: str,
    *,
    topics: int = 16,
    words_per_topic: int = 8,
    iterations: int = 10,
    seed: int = 0,
) -> DataFrame:
    """Cluster negative posts into at most `topics` topics and return per-entity counts with `typical_words`.

    Topics are shared across entities, so their sizes are comparable. Training documents are deduplicated so
    that a viral post does not become its own topic. Topics that share at least half of their top words are
    merged. Posts with no in-vocabulary words get a null topic.
    """
    lexicon = read_table(spark, data_dir, "sentiment_lexicon")
    negative_posts = (
        LexiconScorer(lexicon)
        .score(read_entity_posts(spark, data_dir))
        .filter(F.col("sentiment") == NEGATIVE)
    )
    complaints = checkpoint(
        negative_posts.groupBy("entity", subject_words().alias("words")).agg(
            F.count("*").alias("posts")
        )
    )
    complaints = complaints.withColumn("wording", digest("words"))

    # Treat sentiment words and brand names as stop words, since they do not identify a complaint's subject.
    entity_words = (
        complaints.select("entity")
        .distinct()
        .select(F.explode(words("entity")).alias("word"))
    )
    all_tokens = (
        complaints.select("wording", "words")
        .distinct()
        .select("wording", F.explode("words").alias("word"))
    )
    tokens = all_tokens.join(
        broadcast_if_small(lexicon.select("word").unionByName(entity_words)),
        "word",
        "left_anti",
    )
    tokens = tokens.withColumn("slot", F.pmod(F.hash("word"), NUM_WORD_FEATURES))
    docs = checkpoint(
        tokens.groupBy("wording").agg(
            F.sort_array(F.collect_set("slot")).alias("words")
        )
    )

    doc_frequencies = (
        docs.select(F.explode("words").alias("slot")).groupBy("slot").count()
    )
    vocabulary = (
        doc_frequencies.filter(F.col("count") >= _MIN_DOC_FREQUENCY)
        .toArrow()
        .sort_by("slot")
    )
    model = TopicModel.fit(
        docs, dict(zip(*vocabulary.to_pydict().values())), topics, iterations, seed
    )
    model = model.without_repeats(docs, words_per_topic)

    assignments = docs.select("wording", model.topic_of("words").alias("topic"))
    grouped = lookup_join(complaints.drop("words"), assignments, ["wording"]).groupBy(
        "entity", "topic"
    )
    return grouped.agg(F.sum("posts").alias("posts")).select(
        "entity",
        "topic",
        F.get(
            F.lit(_describe_topics(model.typical_words(words_per_topic), tokens)),
            "topic",
        ).alias("typical_words"),
        "posts",
        (F.col("posts") / F.sum("posts").over(Window.partitionBy("entity"))).alias(
            "post_share"
        ),
    )


def _describe_topics(topics: list[list[int]], tokens: DataFrame) -> list[str]:
    """Describe each topic by concatenating the most frequent word from each of its hash buckets."""
    bucket_ids = sorted({bucket for buckets in topics for bucket in buckets})
    word_counts = (
        tokens.filter(F.col("slot").isin(bucket_ids)).groupBy("slot", "word").count()
    )
    word_by_bucket = dict(
        word_counts.groupBy("slot")
        .agg(F.max(F.struct("count", "word"))["word"])
        .take(len(bucket_ids))
    )
    return [
        " ".join(word_by_bucket[bucket] for bucket in buckets) for buckets in topics
    ]
