"""The published format of scored records: eight keys per line, and an empty string for a missing score."""

import logging
import re
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from moodmill.functions.sentiment import INFERENCE_ERROR, count_label
from moodmill.schemas import RECORD_SCHEMA
from moodmill.sinks.commits import CommitLog
from moodmill.sinks.jsonl import JsonLinesSink, read_json_lines

RESULT_SINK = JsonLinesSink(prefix="inference", suffix=".json")
# `score` is a number or "" in the files, so it is read as a string first.
_PUBLISHED_FIELDS = [
    *RECORD_SCHEMA,
    StructField("sentiment", StringType()),
    StructField("score", StringType()),
]
# Readers skip names that start with _ or a dot, a slash is a path separator, and Hadoop paths cannot contain a colon.
_FOLDER_NAME_PATTERN = r"(?![_.])[^/:\0]+"

_log = logging.getLogger(__name__)


class PublishStats(NamedTuple):
    """Counts of published records and of the inference errors among them."""

    records: int
    inference_errors: int


def result_folder(platform: str, toward_entity: bool = False) -> str:
    """Return the result directory for `platform`, relative to the output directory."""
    if not re.fullmatch(_FOLDER_NAME_PATTERN, platform):
        raise ValueError(f"{platform!r} cannot name an output folder")
    return f"{platform}/inference" if toward_entity else f"{platform}/alt/inference"


class Publication:
    """Scored records stored as JSON Lines in one result directory. `extra_fields` follow the eight standard keys."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        sink: JsonLinesSink = RESULT_SINK,
        extra_fields: Sequence[StructField] = (),
    ):
        self.folder = folder
        self._spark = spark
        self._sink = sink
        self._schema = StructType([*_PUBLISHED_FIELDS, *extra_fields])

    def replace(self, scored_df: DataFrame) -> PublishStats:
        """Overwrite all published records with `scored_df`, which may be derived from them."""
        return _report_stats(
            self._sink.write(
                _to_published_format(scored_df, self._schema),
                self.folder,
                _count_errors(),
            )
        )

    @staticmethod
    def replace_each(
        scored_df: DataFrame, route_col: str, publications: Mapping[str, "Publication"]
    ) -> PublishStats:
        """Overwrite several publications that share a format in a single pass, routing records by `route_col`."""
        first = next(iter(publications.values()))
        folders = {
            name: publication.folder for name, publication in publications.items()
        }
        return _report_stats(
            first._sink.write_routed(
                _to_published_format(scored_df, first._schema, route_col),
                route_col,
                folders,
                _count_errors(),
            )
        )

    def read(self) -> DataFrame:
        """Read the published records with a numeric `score`, which is null where missing."""
        return _from_published_format(
            read_json_lines(self._spark, [self.folder], self._schema)
        )


class PublishedLog:
    """Scored records published incrementally, with each commit in an immutable, versioned subdirectory."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self.commits = CommitLog(spark, folder)

    def commit(self, scored_df: DataFrame, version: int | None = None) -> PublishStats:
        """Append `scored_df` as the next commit, or as commit `version` if given."""
        with self.commits.writing(version) as commit_dir:
            return Publication(self._spark, commit_dir).replace(scored_df)

    def read(self) -> DataFrame:
        """Read the records of all live commits, in the same format as `Publication.read`."""
        return _from_published_format(
            read_json_lines(
                self._spark, self.commits.live(), StructType(_PUBLISHED_FIELDS)
            )
        )


def _to_published_format(
    scored_df: DataFrame, schema: StructType, *route_cols: str
) -> DataFrame:
    score_or_empty = F.expr("coalesce(cast(score AS variant), cast('' AS variant))")
    return scored_df.select(*route_cols, *schema.names).withColumn(
        "score", score_or_empty
    )


def _from_published_format(published_df: DataFrame) -> DataFrame:
    return published_df.withColumn("score", F.expr("cast(nullif(score, '') AS double)"))


def _count_errors() -> Column:
    return count_label(INFERENCE_ERROR, "inference_errors")


def _report_stats(metrics: Mapping[str, int]) -> PublishStats:
    stats = PublishStats(**metrics)
    level = logging.WARNING if stats.inference_errors else logging.INFO
    _log.log(level, "Published %d records, %d of them as %s", *stats, INFERENCE_ERROR)
    return stats
