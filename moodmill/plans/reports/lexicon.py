"""Validation of the lexicon against human labels."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodmill.functions.sentiment import (
    NET_SENTIMENT,
    valid_label_or_null,
    sentiment_counts,
)
from moodmill.functions.text import words
from moodmill.operators.joins import broadcast_if_small
from moodmill.operators.selection import get_latest_texts
from moodmill.schemas import POST_KEY
from moodmill.sources.tables import read_posts, read_table


def lexicon_word_audit(
    spark: SparkSession, data_dir: str, *, min_deviations: float = 2.0
) -> DataFrame:
    """Count the labeled posts that agree with and contradict each lexicon word's polarity.

    A post's polarity is the majority vote of its positive and negative labels. A word is `suspect` if the
    excess of contradicting posts has a z-score of at least `min_deviations` under a 50/50 null hypothesis.
    """
    lexicon = read_table(spark, data_dir, "sentiment_lexicon")
    labels = read_table(spark, data_dir, "post_labels").withColumn(
        "sentiment", valid_label_or_null("overall_label")
    )
    votes = (
        labels.groupBy(*POST_KEY)
        .agg(*sentiment_counts())
        .selectExpr(*POST_KEY, f"{NET_SENTIMENT} AS leaning")
    )
    labeled = get_latest_texts(read_posts(spark, data_dir), POST_KEY).join(
        votes.filter("leaning != 0"), list(POST_KEY)
    )
    occurrences = labeled.select(
        "leaning", F.explode(F.array_distinct(words("text"))).alias("word")
    )
    matches = occurrences.join(broadcast_if_small(lexicon), "word")
    with_unused_words = matches.unionByName(lexicon, allowMissingColumns=True)
    counts = with_unused_words.groupBy("word", "polarity").agg(
        F.expr("count_if(sign(leaning) * polarity > 0) AS agreeing"),
        F.expr("count_if(sign(leaning) * polarity < 0) AS contradicting"),
    )
    z_score = F.expr(
        "(contradicting - agreeing) / sqrt(greatest(contradicting + agreeing, 1))"
    )
    return counts.withColumn("suspect", z_score >= min_deviations)
