"""Lexicon-based substitutes for the hosted model that run the full inference path without network access or cost."""

import hashlib
import re
from collections.abc import Mapping, Sequence
from functools import lru_cache

import pyarrow.parquet as pq
from pyspark import SparkFiles
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from moodmill.functions.calls import OK
from moodmill.functions.sentiment import NEGATIVE, NEUTRAL, NEUTRAL_BAND, POSITIVE
from moodmill.functions.text import SENTENCE_END
from moodmill.inference.model import (
    ENTITY_SENTIMENT,
    Model,
    ModelOptions,
    Reply,
    Request,
)
from moodmill.storage import FileSystemClient, new_folder

_split_sentences = re.compile(SENTENCE_END).split


class _LettersOnly(dict):
    """A lazily populated `str.translate` table that maps non-letter characters to spaces."""

    def __missing__(self, code_point: int) -> int:
        self[code_point] = code_point if chr(code_point).isalpha() else ord(" ")
        return self[code_point]


_LETTERS_ONLY = _LettersOnly()


class OfflineModel(Model):
    """Scores a text by the mean polarity of its words found in the lexicon, matching `LexiconScorer`."""

    def __init__(self, polarities: Mapping[str, int]):
        self._polarities = dict(polarities)

    @property
    def name(self) -> str:
        """Model identifier that includes a hash of the lexicon, so editing the lexicon invalidates saved answers."""
        return (
            "lexicon-"
            + hashlib.sha256(
                repr(sorted(self._polarities.items())).encode()
            ).hexdigest()[:12]
        )

    def classify(self, batch: Sequence[Request], options: ModelOptions) -> list[Reply]:
        return [Reply(OK, self._judge(_passage(request))) for request in batch]

    def extract(self, batch: Sequence[Request], options: ModelOptions) -> list[Reply]:
        classifications = (request.text.split() for request in batch)
        return [
            Reply(OK, f'{{"sentiment": "{label}", "score": {score}}}')
            for label, score in classifications
        ]

    def _judge(self, text: str) -> str:
        lexicon = self._polarities
        polarities = [
            lexicon[word]
            for word in text.translate(_LETTERS_ONLY).lower().split()
            if word in lexicon
        ]
        score = sum(polarities) / len(polarities) if polarities else 0.0
        label = (
            POSITIVE
            if score > NEUTRAL_BAND
            else NEGATIVE if score < -NEUTRAL_BAND else NEUTRAL
        )
        return f"{label} {score!r}"


class LexiconTableModel(Model):
    """Wraps an `OfflineModel` loaded from a lexicon table of any size.

    The table is written to the shared directory and downloaded once per executor. It is never collected to the
    driver or serialised with a task.
    """

    def __init__(self, lexicon_df: DataFrame):
        spark = lexicon_df.sparkSession
        observation = Observation()
        folder = new_folder(spark, "lexicon")
        entries_df = lexicon_df.select("word", "polarity").dropna()
        entries_df.observe(
            observation, F.expr("bit_xor(xxhash64(word, polarity)) AS hash")
        ).coalesce(1).write.parquet(folder)
        (path,) = FileSystemClient(spark, folder).glob(folder, "part-*")
        spark.sparkContext.addFile(path)
        self._file_name = path.rpartition("/")[2]
        self._hash = observation.get["hash"]

    @property
    def name(self) -> str:
        return f"lexicon-{self._hash}"

    def classify(self, batch: Sequence[Request], options: ModelOptions) -> list[Reply]:
        return _load_lexicon_model(self._file_name).classify(batch, options)

    def extract(self, batch: Sequence[Request], options: ModelOptions) -> list[Reply]:
        return _load_lexicon_model(self._file_name).extract(batch, options)


@lru_cache(maxsize=1)
def _load_lexicon_model(file_name: str) -> OfflineModel:
    with pq.ParquetFile(SparkFiles.get(file_name)) as file:
        return OfflineModel(
            dict(zip(*file.read(use_threads=False).to_pydict().values()))
        )


def _passage(request: Request) -> str:
    """Return the text to score: the sentences mentioning the entity for entity prompts, otherwise the full text."""
    if request.template != ENTITY_SENTIMENT.template:
        return request.text
    pattern = _entity_pattern(request.entity)
    return (
        "\n".join(filter(pattern.search, _split_sentences(request.text)))
        if pattern
        else ""
    )


@lru_cache(maxsize=4096)
def _entity_pattern(entity: str | None) -> re.Pattern | None:
    try:
        return None if entity is None else re.compile(entity, re.IGNORECASE)
    except (re.error, OverflowError):
        return None
