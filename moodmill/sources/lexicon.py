"""The default scorer for jobs."""

from pyspark.sql import SparkSession

from moodmill.functions.columns import ColumnOrName
from moodmill.operators.lexicon import LexiconScorer
from moodmill.sources.tables import read_table


def lexicon_scorer(
    spark: SparkSession, data_dir: str, text_col: ColumnOrName = "text"
) -> LexiconScorer:
    """Build a scorer for `text_col` from the `sentiment_lexicon` table."""
    return LexiconScorer(read_table(spark, data_dir, "sentiment_lexicon"), text_col)
