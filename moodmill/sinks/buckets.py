"""Bucketed Parquet folders, which Spark joins and groups by their key without a shuffle.

Spark keeps bucketing metadata only in its catalog, so a folder is temporarily registered as an external table
while it is written or a read is planned. Its files are the only persistent state.
"""

import uuid
from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from moodmill.storage import SUCCESS_MARKER_OPTIONS, FileSystemClient, glob_literal

_BUCKET_IN_FILE_NAME = r"_(\d+)\.[^_]*$"


class BucketedStore:
    """Subfolders of `folder` that share the same `schema`, bucket column `key` and bucket count."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType,
        key: str,
        num_buckets: int | None = None,
    ):
        self._spark = spark
        self._schema = schema
        self._key = key
        self._wanted = num_buckets
        self._files = FileSystemClient(spark, folder)
        self._count_file = f"{folder}/_buckets"

    @cached_property
    def count(self) -> int:
        """The number of buckets, chosen and persisted on first use."""
        if not self._files.exists(self._count_file):
            shuffle_partitions = self._spark.conf.get(
                "spark.sql.shuffle.partitions", None
            )
            num_buckets = (
                self._wanted
                or shuffle_partitions
                or self._spark.sparkContext.defaultParallelism
            )
            self._files.create(self._count_file, str(num_buckets).encode())
        return int(self._files.read_text(self._count_file))

    def number(self) -> Column:
        """Return an expression for each row's bucket id."""
        return F.pmod(F.hash(self._key), self.count)

    def deal(self, df: DataFrame) -> DataFrame:
        """Repartition `df` into one partition per bucket."""
        return df.repartition(self.count, self._key)

    def write(self, df: DataFrame, subfolder: str) -> None:
        """Write `df`, which should have one partition per bucket, to the new absolute path `subfolder`."""
        with _temp_table_name(df.sparkSession) as name:
            writer = df.write.bucketBy(self.count, self._key).options(
                path=subfolder, **SUCCESS_MARKER_OPTIONS
            )
            writer.saveAsTable(name, "parquet")

    def read(
        self, subfolders: Sequence[str], buckets: Collection[int] | None = None
    ) -> DataFrame:
        """Read `subfolders` as one DataFrame. If `buckets` is given, the files of all other buckets are pruned."""
        parents, _, names = zip(*(path.rpartition("/") for path in subfolders))
        pattern = f"{glob_literal(parents[0])}/{{{','.join(names)}}}"
        with _temp_table_name(self._spark) as name:
            layout = (
                f"USING parquet CLUSTERED BY ({self._key}) INTO {self.count} BUCKETS"
            )
            self._spark.sql(
                f"CREATE TABLE {name} ({self._schema.toDDL()}) {layout} LOCATION :path",
                {"path": pattern},
            )
            df = self._spark.table(name)
            if buckets is None or len(buckets) == self.count:
                return df
            return df.filter(
                F.regexp_extract("_metadata.file_name", _BUCKET_IN_FILE_NAME, 1)
                .cast("int")
                .isin(buckets)
            )


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique name for an external table and drop the table on exit. Its files are not deleted."""
    name = f"spark_catalog.default.moodmill_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
