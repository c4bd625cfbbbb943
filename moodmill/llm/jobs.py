"""Jobs that run the corpus operators with production settings, given a Spark session and a data directory.

The input tables are `documents` (doc_id, text, lang, source), `labels` (doc_id, toxic), `pages` (page_id, url, html)
and `embeddings` (vec_id, embedding). Each job processes its entire table.
"""

from collections.abc import Sequence
from itertools import cycle, islice

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodmill.llm.bpe import round_trip
from moodmill.llm.exact_dedup import find_exact_duplicates
from moodmill.llm.html_extraction import extract_main_text
from moodmill.llm.jaccard_join import near_duplicate_groups
from moodmill.llm.language_id import identify_languages, train_language_model
from moodmill.llm.mixing import Source, mix_sources
from moodmill.llm.nearest_neighbours import nearest_neighbours
from moodmill.llm.token_counts import count_tokens
from moodmill.llm.tokenizer_files import tokenizer_path
from moodmill.llm.toxicity import score_toxicity, train_toxicity_model
from moodmill.llm.url_filter import ALLOW, BLOCK, filter_urls, rule_table
from moodmill.session import estimate_num_partitions
from moodmill.storage import FileSystemClient

ENCODING_TOKENIZER = "word_bpe_49k.json"
COUNTING_TOKENIZER = "piece_bpe_32k.model"
CONTEXT_TOKENS = 4096
SOURCE_WEIGHTS = (5, 2, 1)
QUERY_EVERY = 20
NEIGHBOURS = 20
URL_RULES = (
    (ALLOW, "com/"),
    (BLOCK, "example.com/en/"),
    (ALLOW, "www.example.com/en/"),
    (BLOCK, "net/es/"),
    (BLOCK, "net/fr/"),
)

_MIN_BYTES_PER_TASK = 1 << 20
_SMALL_TABLE_BYTES = 128 << 20


def read_corpus(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table from a Parquet file or directory."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def read_repartitioned(
    spark: SparkSession, data_dir: str, table_name: str, partition_key: str
) -> DataFrame:
    """Read a corpus table, repartitioning a single small file by `partition_key` to parallelise costly per-row work."""
    df = read_corpus(spark, data_dir, table_name)
    path = f"{data_dir}/{table_name}.parquet"
    size_bytes = FileSystemClient(spark, path).size(path)
    if size_bytes >= _SMALL_TABLE_BYTES or len(df.inputFiles()) > 1:
        return df
    n_partitions = estimate_num_partitions(
        spark, size_bytes, (_MIN_BYTES_PER_TASK, _SMALL_TABLE_BYTES)
    )
    return df.repartition(n_partitions, partition_key) if n_partitions > 1 else df


def in_fold(fold: int, n_folds: int) -> Column:
    """Return a predicate for rows where the CRC32 of `doc_id` modulo `n_folds` is `fold`. Null ids are in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def alternating_weights(sources: Sequence[Source]) -> list[int]:
    """Return one weight per source, cycling through `SOURCE_WEIGHTS`."""
    return list(islice(cycle(SOURCE_WEIGHTS), len(sources)))


def encoded_documents(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded text."""
    documents = read_repartitioned(spark, data_dir, "documents", "doc_id")
    return round_trip(
        documents, tokenizer_path(ENCODING_TOKENIZER, tokenizer_dir)
    ).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity. The labels of a quarter of the documents are `held_out` from training."""
    held_out = in_fold(2, 4)
    train_labels = read_corpus(spark, data_dir, "labels").filter(~held_out)
    model = train_toxicity_model(
        read_corpus(spark, data_dir, "documents"), train_labels
    )
    predictions = score_toxicity(
        read_repartitioned(spark, data_dir, "documents", "doc_id"), model
    )
    return predictions.select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        "predicted",
        "worst_start",
        "worst_stop",
    )


def token_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    tokenizer_dir: str | None = None,
    cache_dir: str | None = None,
) -> DataFrame:
    """Count each document's bytes and tokens, and flag those that exceed the context window as `over_limit`."""
    path = tokenizer_path(COUNTING_TOKENIZER, tokenizer_dir)
    counts = count_tokens(read_corpus(spark, data_dir, "documents"), path, cache_dir)
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, using five-word shingles and Jaccard similarity >= 0.75."""
    return near_duplicate_groups(read_corpus(spark, data_dir, "documents"))


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's main text and its character count."""
    pages = extract_main_text(read_repartitioned(spark, data_dir, "pages", "page_id"))
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document contributes to a corpus-sized data mix, with up to three repeats."""
    return mix_sources(
        read_corpus(spark, data_dir, "documents"), alternating_weights
    ).report()


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for every 20th vector, excluding self-matches."""
    vectors = read_corpus(spark, data_dir, "embeddings")
    return nearest_neighbours(
        vectors.filter(F.col("vec_id") % QUERY_EVERY == 0), vectors, NEIGHBOURS
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the first document with the same text, ignoring whitespace differences."""
    return find_exact_duplicates(read_corpus(spark, data_dir, "documents"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether `URL_RULES` allow or block each page, directly or through an alias."""
    return filter_urls(
        read_corpus(spark, data_dir, "pages"), rule_table(spark, URL_RULES)
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and language spans. A third of the documents are `held_out` from training."""
    held_out = in_fold(1, 3)
    model = train_language_model(
        read_corpus(spark, data_dir, "documents").filter(~held_out)
    )
    predictions = identify_languages(
        read_repartitioned(spark, data_dir, "documents", "doc_id"), model
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "spans"
    )
