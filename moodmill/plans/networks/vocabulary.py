"""Lexicon expansion based on word co-occurrence."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodmill.functions.text import words
from moodmill.operators.joins import lookup_join_with_size
from moodmill.session import estimate_num_partitions
from moodmill.sources.tables import read_posts, read_table
from moodmill.storage import cached, checkpoint, checkpoint_with_metric

_TEXTS_PER_PARTITION = (10_000, 500_000)


def lexicon_expansion(
    spark: SparkSession, data_dir: str, *, iterations: int = 5, min_texts: int = 5
) -> DataFrame:
    """Suggest a polarity for each non-lexicon word that appears in at least `min_texts` distinct texts."""
    texts = (
        read_posts(spark, data_dir).filter("text IS NOT NULL").select("text").distinct()
    )
    return propagate_polarity(
        texts, read_table(spark, data_dir, "sentiment_lexicon"), iterations, min_texts
    )


def propagate_polarity(
    texts: DataFrame, lexicon: DataFrame, iterations: int, min_texts: int
) -> DataFrame:
    """Run label propagation between distinct `texts` and their words, using `lexicon` as fixed seed labels.

    Each iteration sets a text's score to the mean of its words, then each unlabeled word's score to the
    mean of its texts. Texts are encoded as numeric IDs and partitioned once, so if the vocabulary is small
    enough to broadcast, an iteration shuffles only one partial sum per word and task.
    """
    with_ids = texts.select(
        F.monotonically_increasing_id(), F.array_distinct(words("text"))
    ).toDF("text_id", "words")
    tokenized, text_count = checkpoint_with_metric(with_ids, F.count("*"))
    occurrences = tokenized.select("text_id", F.explode("words").alias("word"))
    doc_freq = (
        occurrences.groupBy("word")
        .agg(F.count("*").alias("texts"))
        .join(lexicon, "word", "left")
    )
    terms = doc_freq.filter(
        F.col("polarity").isNotNull() | (F.col("texts") >= min_texts)
    )
    vocab, vocab_size = checkpoint_with_metric(
        terms.withColumn("word_id", F.monotonically_increasing_id()), F.count("*")
    )

    text_features = (
        lookup_join_with_size(occurrences, vocab, ["word"], vocab_size)
        .groupBy("text_id")
        .agg(
            F.expr("count(*) AS words"),
            F.expr("coalesce(sum(polarity), 0) AS fixed_total"),
            F.expr("collect_list(if(polarity IS NULL, word_id, NULL)) AS free_words"),
        )
    )
    unlabeled_word = F.explode("free_words").alias("word_id")
    scores = vocab.filter("polarity IS NULL").selectExpr("word_id", "0D AS value")
    num_partitions = estimate_num_partitions(
        texts.sparkSession, text_count, _TEXTS_PER_PARTITION
    )
    with cached(
        text_features.repartition(num_partitions, "text_id").sortWithinPartitions(
            "text_id"
        )
    ) as partitioned:
        for _ in range(iterations):
            scored = lookup_join_with_size(
                partitioned.select("text_id", unlabeled_word),
                scores,
                ["word_id"],
                vocab_size,
            )
            unlabeled_totals = scored.groupBy("text_id").agg(
                F.sum("value").alias("free_total")
            )
            totals = partitioned.join(unlabeled_totals.hint("merge"), "text_id")
            text_scores = totals.select(
                unlabeled_word, F.expr("(fixed_total + free_total) / words AS value")
            )
            scores = checkpoint(
                text_scores.groupBy("word_id").agg(F.avg("value").alias("value"))
            )
    return vocab.join(scores, "word_id").selectExpr(
        "word", "texts", "value AS polarity"
    )
