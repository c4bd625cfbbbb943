"""Five-stage pipeline that turns raw documents into a tokenised training mix.

Each stage takes the Spark session, the previous stage's output and the input table directory. All but the last
preserve the input columns, including extra ones, and every stage returns an empty result for empty input. Texts are
never truncated. See the operators in `moodmill.llm` for edge case handling.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodmill.llm.bpe import round_trip
from moodmill.llm.exact_dedup import drop_exact_duplicates
from moodmill.llm.jaccard_join import drop_near_duplicates
from moodmill.llm.jobs import (
    ENCODING_TOKENIZER,
    alternating_weights,
    read_repartitioned,
)
from moodmill.llm.language_id import filter_identified, train_language_model
from moodmill.llm.mixing import mix_sources
from moodmill.llm.tokenizer_files import tokenizer_path
from moodmill.storage import store


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language identifier on `docs` and keep the documents whose language it recognises.

    Drops texts that are null, empty or contain no letters. A null `lang` only excludes a document from training.
    """
    return filter_identified(docs, train_language_model(docs))


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring whitespace and keeping the lowest id. Also drops duplicate rows and null ids."""
    return drop_exact_duplicates(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id per near-duplicate group. Retains texts without words; drops duplicate rows and null ids."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights, returning one row per draw and at most three per document.

    Null is treated as its own source. Documents without an id or words are never sampled; duplicate rows count once.
    """
    return mix_sources(docs, alternating_weights).documents()


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add `token_ids`, `n_tokens` and the `decoded` text, replacing any existing columns with those names.

    A null text produces no tokens.
    """
    encoded_df = round_trip(docs, tokenizer_path(ENCODING_TOKENIZER))
    return encoded_df.withColumn("n_tokens", F.size("token_ids").cast("long"))


STAGES = [
    ("language_id", identify_language),
    ("exact_dedup", remove_copies),
    ("near_dedup", remove_near_duplicates),
    ("source_mixing", mix),
    ("bpe_encoding", tokenise),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table.

    Each stage is checkpointed to a Parquet table named after it, in `output_dir` (default: the shared directory).
    The next stage reads that table, so losing an executor only requires recomputing the current stage.
    """
    docs = read_repartitioned(spark, sf_dir, "documents", "doc_id")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name, output_dir)
    return docs
