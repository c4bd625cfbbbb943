"""Token counting backed by a persistent cache.

The cache is keyed by text digest and tokenizer version digest. Each run joins its digests against the cache,
tokenizes one copy of each uncached text, and appends the new counts. Recounting a corpus after a small change
therefore takes two scans and only tokenizes new or changed texts.
"""

import hashlib
from importlib.metadata import version

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from moodmill.llm.arrays import to_binary_array, to_byte_buffer, reduce_rows
from moodmill.llm.frames import salted_join
from moodmill.llm.tasks import WordCache, sanitise_text, with_arrow_columns
from moodmill.llm.tokenizer_files import TokenizerFile
from moodmill.operators.joins import broadcast_if_few
from moodmill.storage import FileSystemClient, new_folder, store

_SLICE_BYTES = 4 << 20
_LOW_MISS_RATIO = 0.1
_SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"


def count_tokens(
    documents: DataFrame, tokenizer_path: str, cache_dir: str | None = None
) -> DataFrame:
    """Return `doc_id`, `n_bytes` and `n_tokens` for the full `text` of each row in `documents`.

    The tokenizer is a SentencePiece `.model` or a Hugging Face tokenizers `.json` file. Special tokens, truncation
    and padding are disabled. Runs that share a `cache_dir` reuse cached counts.

    Normalisation before hashing never affects the count: null becomes an empty string (zero tokens), and invalid
    UTF-8 becomes U+FFFD. Duplicate rows and null ids are preserved, other columns are ignored, and empty input
    produces empty output.
    """
    spark = documents.sparkSession
    counter_cls = PieceCounter if tokenizer_path.endswith(".model") else JsonCounter
    tokenizer_file = TokenizerFile.ship(spark, tokenizer_path, counter_cls)
    cache = CountCache(
        spark,
        cache_dir or new_folder(spark, "token-counts"),
        tokenizer_file.digest,
        counter_cls.LIBRARY,
    )

    texts = documents.select("doc_id", sanitise_text().alias("text")).withColumn(
        "digest", F.unhex(F.sha2("text", 256))
    )
    digests = store(
        texts.select(
            "doc_id", "digest", F.octet_length("text").cast("long").alias("n_bytes")
        ),
        "digests",
    )
    unique_digests = digests.groupBy("digest").agg(F.min("doc_id").alias("first_id"))
    misses = store(
        unique_digests.join(cache.read(), "digest", "left_anti").toDF(
            "missed", "first_id"
        ),
        "misses",
    )
    if miss_count := misses.count():
        # Broadcast a small set of cache misses to filter the scan. Otherwise shuffle, which also balances tokenization.
        miss_keys = (
            broadcast_if_few(misses, miss_count)
            if miss_count < _LOW_MISS_RATIO * digests.count()
            else misses
        )
        to_encode = texts.join(
            miss_keys, F.expr("digest = missed AND doc_id <=> first_id"), "left_semi"
        )
        new_counts = with_arrow_columns(
            to_encode,
            F.col("text"),
            lambda counter, batch: [counter.count(batch)],
            "n_tokens long",
            _SLICE_BYTES,
            tokenizer_file,
        )
        cache.append(new_counts)
    return salted_join(digests, cache.read().distinct(), "digest", "doc_id").select(
        "doc_id", "n_bytes", "n_tokens"
    )


class CountCache:
    """Cached token counts for one tokenizer version, identified by its file digest, library and library version.

    The Parquet table in `cache_dir` is append-only and partitioned by tokenizer version. Duplicate counts left by
    an interrupted run are harmless. Assumes a single writer at a time.
    """

    SCHEMA = "digest binary, n_tokens long"

    def __init__(
        self, spark: SparkSession, cache_dir: str, file_digest: str, library: str
    ):
        tokenizer_digest = hashlib.sha256(
            f"{file_digest} {library} {version(library)}".encode()
        ).hexdigest()
        self._spark = spark
        self._path = f"{cache_dir}/tokenizer={tokenizer_digest}"

    def read(self) -> DataFrame:
        if not FileSystemClient(self._spark, self._path).exists(self._path):
            return self._spark.sql(
                "SELECT binary(NULL) AS digest, bigint(NULL) AS n_tokens LIMIT 0"
            )
        return self._spark.read.schema(self.SCHEMA).parquet(self._path)

    def append(self, counts: DataFrame) -> None:
        counts.select("digest", "n_tokens").write.mode("append").parquet(self._path)


class PieceCounter:
    """SentencePiece token counter. Caches counts per word when no piece can span a word boundary."""

    LIBRARY = "sentencepiece"

    def __init__(self, content: bytes):
        self._model = SentencePieceProcessor(model_proto=content)
        pieces = self._model.id_to_piece(list(range(self._model.vocab_size())))
        probe = "A\t\N{LATIN SMALL LIGATURE FI}  \N{NO-BREAK SPACE}\x01 "
        only_escapes_spaces = self._model.normalize(probe) == f" {probe}".replace(
            " ", _SPACE_MARK
        )
        self._by_word = only_escapes_spaces and not any(
            _SPACE_MARK in piece.lstrip(_SPACE_MARK) for piece in pieces
        )
        self._count_words = WordCache(self._count_each)

    def count(self, texts: pa.Array) -> pa.Array:
        if not self._by_word:
            return self._count_each(texts.to_pylist())
        words, offsets = _split_at_spaces(texts)
        return pa.array(
            reduce_rows(np.add, self._count_words(words).to_numpy(), offsets)
        )

    def _count_each(self, texts: list[str]) -> pa.Array:
        return pa.array(
            (
                [len(ids) for ids in self._model.encode(texts, num_threads=1)]
                if texts
                else []
            ),
            pa.int64(),
        )


class JsonCounter:
    """Token counter backed by the Hugging Face tokenizers library."""

    LIBRARY = "tokenizers"

    def __init__(self, content: bytes):
        self._tokenizer = Tokenizer.from_buffer(content)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def count(self, texts: pa.Array) -> pa.Array:
        encodings = (
            self._tokenizer.encode(text, add_special_tokens=False)
            for text in texts.to_pylist()
        )
        return pa.array([len(encoding) for encoding in encodings], pa.int64())


def _split_at_spaces(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on spaces and return the flattened segments with per-text offsets.

    Each split drops the first space after a word, unless it ends the text. Encoding the next segment restores it.
    """
    content, offsets = to_byte_buffer(texts)
    is_split = np.zeros(len(content) + 1, bool)
    is_split[1:-1] = (
        (content[1:] == ord(" "))
        & (content[:-1] != ord(" "))
        & (content[:-1] != _SPACE_MARK.encode()[-1])
    )
    is_split[offsets] = is_split[offsets - 1] = False
    splits = np.flatnonzero(is_split)
    splits_before = np.searchsorted(splits, offsets)
    bounds = np.insert(
        splits - np.arange(len(splits)), splits_before, offsets - splits_before
    )
    return to_binary_array(bounds, content[~is_split[:-1]]).view(
        pa.string()
    ), splits_before + np.arange(len(offsets))
