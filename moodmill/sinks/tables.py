"""Versioned Parquet tables that support appends and upserts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from moodmill.operators.ranking import greatest_per_key
from moodmill.sinks.buckets import BucketedStore
from moodmill.sinks.commits import CommitLog
from moodmill.storage import (
    SUCCESS_MARKER_OPTIONS,
    FileSystemClient,
    checkpoint_with_metric,
    glob_literal,
)

MAX_LIVE_COMMITS = 32

_KEY = "_key"
_KEY_FORMAT_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}
# Use a shuffle hash join for up to this many incoming keys per bucket, to avoid sorting the stored rows.
_MAX_HASHED_KEYS = 200_000


class AppendTable:
    """An append-only table.

    Once `MAX_LIVE_COMMITS` is exceeded, the newest commits are compacted into one. An older commit is only rewritten
    once the newer ones reach half its size, so write amplification is logarithmic in the table size.
    """

    def __init__(self, spark: SparkSession, folder: str, schema: str):
        self._spark = spark
        self._files = FileSystemClient(spark, folder)
        self._schema = StructType.fromDDL(schema)
        self._stored_schema = StructType(
            [*self._schema, StructField("version", LongType())]
        )
        self.commits = CommitLog(spark, folder)

    def commit(self, df: DataFrame, version: int | None = None) -> DataFrame:
        """Write `df` as the next commit, or as commit `version` if given, and return the rows as stored."""
        version = self.commits.next_version() if version is None else version
        with self.commits.writing(version) as commit_dir:
            self._write(
                self._arranged(
                    df.to(self._schema).withColumn("version", F.expr(f"{version}L"))
                ),
                commit_dir,
            )
        if len(live_commits := self.commits.live()) > MAX_LIVE_COMMITS:
            sizes = list(map(self._files.size, live_commits))
            start = len(live_commits) // 2
            while start and sizes[start - 1] <= 2 * sum(sizes[start:]):
                start -= 1
            self._fold(live_commits[start:])
        return self._spark.read.schema(self._schema).parquet(glob_literal(commit_dir))

    def read(self) -> DataFrame:
        """Read the current snapshot of the table."""
        return self.read_versioned().drop("version")

    def read_versioned(self) -> DataFrame:
        """Like `read`, with the `version` of the commit that wrote each row."""
        return self._merged(self.commits.live()).select(*self._schema.names, "version")

    def compact(self) -> None:
        """Compact all live commits into one, so that reads open fewer files and need no merge."""
        if len(live_commits := self.commits.live()) > 1:
            self._fold(live_commits)

    def _fold(self, commits: list[str]) -> None:
        with self.commits.folding(commits) as commit_dir:
            self._write(self._merged(commits), commit_dir)

    def _arranged(self, df: DataFrame) -> DataFrame:
        return df

    def _write(self, df: DataFrame, folder: str) -> None:
        df.write.options(**SUCCESS_MARKER_OPTIONS).parquet(folder)

    def _merged(self, commits: Sequence[str]) -> DataFrame:
        return self._spark.read.schema(self._stored_schema).parquet(
            *map(glob_literal, commits)
        )


class KeyedTable(AppendTable):
    """A merge-on-read table with one row per key, where each commit is an upsert. Key comparison is null-safe.

    A commit writes only changed rows, at most one per key, and reads return the latest row for each key. All commits
    are bucketed identically by key, so reads, compactions and joins with incoming data never shuffle stored rows.
    The first commit fixes the number of `buckets`, which defaults to the session's shuffle partition count.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        key: Sequence[str],
        buckets: int | None = None,
    ):
        super().__init__(spark, folder, schema)
        self._key = list(key)
        self._values = [name for name in self._schema.names if name not in key]
        keyed_schema = StructType(
            [StructField(_KEY, StringType()), *self._stored_schema]
        )
        self._buckets = BucketedStore(spark, folder, keyed_schema, _KEY, buckets)

    def meet(self, incoming_df: DataFrame, *aggregates: Column) -> DataFrame:
        """Compute `aggregates` per key of `incoming_df` and left join the table's current values as `stored`.

        `stored` is a struct, null for a new key. The batch is aggregated first to reduce hot keys before the
        shuffle, and only the buckets containing its keys are read.
        """
        batch_df = incoming_df.groupBy(*self._key).agg(*aggregates)
        stored_cols = ["version", *self._values]
        if not (live_commits := self.commits.live()):
            stored_type = StructType(
                [self._stored_schema[name] for name in stored_cols]
            )
            return batch_df.withColumn("stored", F.lit(None).cast(stored_type))
        batch_stats = F.struct(F.count("*"), F.collect_set(self._buckets.number()))
        batch_df, (num_keys, bucket_ids) = checkpoint_with_metric(
            self._with_key(batch_df), batch_stats
        )
        history_df = self._buckets.read(live_commits, bucket_ids).select(
            _KEY, F.struct(*stored_cols).alias("stored")
        )
        join_hint = (
            "shuffle_hash"
            if num_keys <= _MAX_HASHED_KEYS * self._buckets.count
            else "merge"
        )
        joined_df = (
            self._buckets.deal(batch_df).hint(join_hint).join(history_df, _KEY, "left")
        )
        version_rank = F.row_number().over(
            Window.partitionBy(_KEY).orderBy(F.desc("stored.version"))
        )
        return (
            joined_df.withColumn("_age", version_rank)
            .filter("_age = 1")
            .drop("_age", _KEY)
        )

    def _with_key(self, df: DataFrame) -> DataFrame:
        """Add a single non-null join key column, because a null-safe join cannot use the bucketing."""
        key_cols = (
            F.col(name).cast(self._schema[name].dataType).alias(str(i))
            for i, name in enumerate(self._key)
        )
        return df.withColumn(_KEY, F.to_json(F.struct(*key_cols), _KEY_FORMAT_OPTIONS))

    def _arranged(self, df: DataFrame) -> DataFrame:
        return self._buckets.deal(self._with_key(df))

    def _write(self, df: DataFrame, folder: str) -> None:
        self._buckets.write(df, folder)

    def _merged(self, commits: Sequence[str]) -> DataFrame:
        if len(commits) <= 1:
            return super()._merged(commits)
        return greatest_per_key(
            self._buckets.read(commits), [_KEY], by=["version", *self._schema.names]
        )
