"""Persistent log of the outcome of every request attempt."""

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from moodmill.inference.attempt import OUTCOME_SCHEMA
from moodmill.operators.call_log import EXTRACTED
from moodmill.operators.joins import MAX_BROADCAST_ROWS, HotKeys
from moodmill.storage import FileSystemClient, glob_literal

_SCHEMA = f"{OUTCOME_SCHEMA}, sentiment string, score double, run int, attempt int"
# Move each task's output to its final location on task commit instead of job commit.
_COMMIT_EACH_TASK = {"mapreduce.fileoutputcommitter.algorithm.version": "2"}
# Other committers, such as those for object stores, may ignore that option.
_STANDARD_COMMITTER = {
    "spark.sql.sources.commitProtocolClass": ".SQLHadoopMapReduceCommitProtocol",
    "spark.sql.parquet.output.committer.class": ".ParquetOutputCommitter",
}


class AnswerLog:
    """Append-only log of independent Parquet files. Model calls cost money, so files from failed writes are kept."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark, self._folder = spark, folder

    def exists(self) -> bool:
        return FileSystemClient(self._spark, self._folder).exists(self._folder)

    def saves_each_task(self) -> bool:
        """Return whether a failed `append` is guaranteed to keep the output of its completed tasks."""
        return all(
            self._spark.conf.get(key).endswith(suffix)
            for key, suffix in _STANDARD_COMMITTER.items()
        )

    def append(self, outcomes_df: DataFrame) -> DataFrame:
        """Write `outcomes_df`, committing each task as it completes, and read the stored rows back."""
        output_path = f"{self._folder}/{uuid.uuid4().hex}"
        outcomes_df.to(StructType.fromDDL(_SCHEMA)).write.options(
            **_COMMIT_EACH_TASK
        ).parquet(output_path)
        return self._scan([output_path])

    def read(self) -> DataFrame:
        """Read all logged outcomes, including failures with their status code and error text."""
        return self._scan([self._folder] if self.exists() else [])

    def answers(self) -> DataFrame:
        """Return `sentiment`, `score` and `scored_in_run` from the first run that answered each `request_key`."""
        return _first_answers(self.read(), ["request_key"])

    def join_to(
        self, df: DataFrame, request_key: Column, hot_keys: HotKeys, max_answers: int
    ) -> DataFrame:
        """Left join `df` to `answers` on the key computed by the `request_key` expression.

        `max_answers` is a known upper bound on the number of answered keys, which avoids a scan to count them.
        If there are too many to broadcast, each side is shuffled once. The key is dropped from `df` before the shuffle
        and recomputed afterwards. Answers for `hot_keys` are replicated before grouping, so the join reuses that shuffle.
        """
        outcomes_df = self.read()
        keyed_df = df.withColumn("request_key", request_key)
        if max_answers <= MAX_BROADCAST_ROWS:
            answers_df = _first_answers(outcomes_df, ["request_key"])
            return keyed_df.join(F.broadcast(answers_df), "request_key", "left").drop(
                "request_key"
            )
        _, *salt_cols = hot_keys.join_keys
        salted_df = (
            hot_keys.deal(keyed_df)
            .drop("request_key")
            .repartition(request_key, *salt_cols)
        )
        answers_df = _first_answers(
            hot_keys.copy(outcomes_df), hot_keys.join_keys
        ).hint("merge")
        return (
            salted_df.withColumn("request_key", request_key)
            .join(answers_df, hot_keys.join_keys, "left")
            .drop(*hot_keys.join_keys)
        )

    def _scan(self, folders: list[str]) -> DataFrame:
        return self._spark.read.schema(_SCHEMA).parquet(
            *map(glob_literal, folders), recursiveFileLookup=True
        )


def _first_answers(outcomes_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    first_answer = F.min(F.struct("run", "sentiment", "score")).alias("first")
    answers_df = outcomes_df.filter(EXTRACTED).groupBy(*keys).agg(first_answer)
    return answers_df.selectExpr(
        *keys, "first.sentiment", "first.score", "first.run AS scored_in_run"
    )
