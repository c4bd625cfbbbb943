"""JSON Lines sink with configurable shard naming, sizing and compression."""

import re
import uuid
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from moodmill.functions.columns import column_named
from moodmill.functions.json_lines import (
    JSON_OPTIONS,
    to_spaced_json,
    normalise_escapes,
)
from moodmill.sinks.editions import publish_snapshot
from moodmill.storage import FileSystemClient, WorkFolder, glob_literal

SHARD_TEMPLATE = "-SSSSS-of-NNNNN"

_COMPRESSION_BY_SUFFIX = {".gz": "gzip", ".bz2": "bzip2", ".deflate": "deflate"}


@dataclass(frozen=True)
class JsonLinesSink:
    """Writes rows as one JSON object per line, in files named prefix + shard template + suffix.

    Shards are staged before they replace the directory's previous snapshot (see `editions`), so a failed write
    leaves the output unchanged.

    A size limit can produce millions of shards, too many to rename individually. Unless a template is given, those
    keep the file names and compact format of Spark's JSON writer, and are moved as a single partition directory.

    Attributes:
        shard_template: a run of S is replaced by the shard index and a run of N by the shard count.
        num_shards: write exactly this many files; 0 writes one per task and avoids a shuffle.
        max_records_per_shard: start a new file after this many lines.
        max_bytes_per_shard: start a new file once the current one reaches this many uncompressed bytes.
        compression: auto (inferred from the suffix), none, gzip, bzip2 or deflate.
        skip_if_empty: write no shards, rather than empty ones, when there are no rows.
    """

    prefix: str = "part"
    suffix: str = ".json"
    shard_template: str | None = None
    num_shards: int = 0
    max_records_per_shard: int | None = None
    max_bytes_per_shard: int | None = None
    compression: str = "auto"
    skip_if_empty: bool = False

    def __post_init__(self) -> None:
        if self.num_shards < 0 or any(limit < 1 for limit in self._limits):
            raise ValueError(
                "shard limits must be positive, and num_shards must not be negative"
            )
        if self.num_shards and self._limits:
            raise ValueError(
                "a fixed number of shards cannot be combined with a limit on their size"
            )
        if "S" not in self._template and self.num_shards != 1:
            raise ValueError("a shard template without S can only name a single shard")
        if not re.fullmatch(r"[^_./][^/]*", self.shard_name(0, 1)):
            raise ValueError(
                "shard names must not contain / or start with _ or ., which readers skip"
            )
        if self.compression not in ("auto", "none", *_COMPRESSION_BY_SUFFIX.values()):
            raise ValueError(f"unknown compression {self.compression!r}")

    @property
    def codec(self) -> str:
        """The effective compression codec, with `auto` resolved from the suffix."""
        if self.compression != "auto":
            return self.compression
        return next(
            (
                codec
                for ext, codec in _COMPRESSION_BY_SUFFIX.items()
                if self.suffix.endswith(ext)
            ),
            "none",
        )

    @property
    def _limits(self) -> list[int]:
        return [
            limit
            for limit in (self.max_records_per_shard, self.max_bytes_per_shard)
            if limit is not None
        ]

    @property
    def _template(self) -> str:
        return SHARD_TEMPLATE if self.shard_template is None else self.shard_template

    @property
    def _names_shards(self) -> bool:
        return self.shard_template is not None or not self._limits

    def shard_name(self, index: int, total: int) -> str:
        """Return the file name of the shard at zero-based `index` out of `total` shards."""

        def fill_placeholder(match: re.Match) -> str:
            return str(index if match[0][0] == "S" else total).zfill(len(match[0]))

        return (
            self.prefix
            + re.sub("S+|N+", fill_placeholder, self._template)
            + self.suffix
        )

    def write(
        self, df: DataFrame, folder: str, *metric_exprs: Column
    ) -> dict[str, Any]:
        """Write `df` to `folder`. Return the `records` count and the named aggregates in `metric_exprs`."""
        with WorkFolder(df.sparkSession, "_staging", parent=folder) as staging_dir:
            metrics = self._stage(df, f"{staging_dir}/shards", metric_exprs)
            self._publish(
                FileSystemClient(df.sparkSession, folder),
                f"{staging_dir}/shards",
                metrics["records"] > 0,
                folder,
            )
        return metrics

    def write_routed(
        self,
        df: DataFrame,
        route_col: str,
        folders: Mapping[str, str],
        *metric_exprs: Column,
    ) -> dict[str, Any]:
        """Like `write`, but route rows to `folders` by `route_col` in a single pass. That column is not written."""
        target_dirs = list(folders.values())
        fs = FileSystemClient(df.sparkSession, target_dirs[0])
        route_map = F.create_map(
            *(
                F.lit(item)
                for route_id, value in enumerate(folders)
                for item in (value, route_id)
            )
        )
        unknown_route_error = F.raise_error(
            F.format_string(f"no folder for {route_col} %s", route_col)
        )
        routed_df = df.withColumn(
            "_route", F.coalesce(route_map[F.col(route_col)], unknown_route_error)
        ).drop(route_col)
        with WorkFolder(
            df.sparkSession, "_staging", parent=target_dirs[0]
        ) as staging_dir:
            metrics = self._stage(routed_df, staging_dir, metric_exprs, "_route")
            for route_id, folder in enumerate(target_dirs):
                partition_dir = f"{staging_dir}/_route={route_id}"
                self._publish(fs, partition_dir, fs.exists(partition_dir), folder)
        return metrics

    def _stage(
        self,
        df: DataFrame,
        staging_dir: str,
        metric_exprs: Sequence[Column],
        *partition_cols: str,
    ) -> dict[str, Any]:
        """Stage the shards. Metrics are observed after the shuffle: Spark drops those upstream of an empty shuffle."""
        partitioned_df = df.repartition(self.num_shards) if self.num_shards else df
        observation = Observation()
        observed_df = partitioned_df.observe(
            observation, F.count("*").alias("records"), *metric_exprs
        )
        fields = [field for field in df.schema if field.name not in partition_cols]
        if self._names_shards:
            json_df = observed_df.select(
                *partition_cols, to_spaced_json(fields).alias("line")
            )
            output_df = json_df.withColumn("line", normalise_escapes(F.col("line")))
            line = F.col("line")
        else:
            output_df = observed_df
            line = F.to_json(
                F.struct(*(column_named(field.name) for field in fields)), JSON_OPTIONS
            )
        if self.max_bytes_per_shard is not None:
            partition_cols = (*partition_cols, "_shard")
            shard_id = _assign_shards_by_bytes(
                F.octet_length(line) + 1, self.max_bytes_per_shard
            )
            sharded_df = output_df.withColumn(
                "_position", F.monotonically_increasing_id()
            ).withColumn("_shard", shard_id)
            output_df = sharded_df.sortWithinPartitions(
                *partition_cols, "_position"
            ).drop("_position")
        writer = (
            output_df.write.partitionBy(*partition_cols)
            if partition_cols
            else output_df.write
        )
        writer.options(
            maxRecordsPerFile=self.max_records_per_shard or 0,
            compression=self.codec,
            lineSep="\n",
        )
        writer.save(
            staging_dir, "text" if self._names_shards else "json", **JSON_OPTIONS
        )
        return observation.get

    def _publish(
        self, fs: FileSystemClient, staging_dir: str, has_rows: bool, folder: str
    ) -> None:
        """Move the shards from `staging_dir` to `folder`, padding with empty shards up to the required count."""
        if has_rows and not self._names_shards:
            publish_snapshot(fs, folder, {staging_dir: f"edition={uuid.uuid4()}"})
            return
        pattern = "part-*" if self.max_bytes_per_shard is None else "_shard=*/part-*"
        shards = fs.glob(staging_dir, pattern) if has_rows else []
        total = (
            max(len(shards), self.num_shards, 1)
            if has_rows or not self.skip_if_empty
            else 0
        )
        for index in range(len(shards), total):
            shards.append(f"{staging_dir}/empty-{index}")
            fs.create(shards[-1], compression=self.codec)
        publish_snapshot(
            fs,
            folder,
            {path: self.shard_name(index, total) for index, path in enumerate(shards)},
        )


def read_json_lines(
    spark: SparkSession, folders: Sequence[str], schema: StructType | str
) -> DataFrame:
    """Read the JSON Lines shards in `folders`, failing on any line that does not match `schema`."""
    return spark.read.json(
        list(map(glob_literal, folders)),
        schema=schema,
        mode="FAILFAST",
        recursiveFileLookup=True,
    )


def read_shard_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read each raw `line` in `folder`, with the `file_name` and `file_bytes` of its shard."""
    lines_df = spark.read.text(glob_literal(folder), recursiveFileLookup=True)
    return lines_df.select(
        F.col("value").alias("line"),
        shard_file_name(),
        F.expr("_metadata.file_size AS file_bytes"),
    )


def shard_file_name() -> Column:
    """Return a `file_name` column identifying each row's shard. Shards split by bytes include their directory."""
    relative_path = F.substring_index("_metadata.file_path", "/", -2)
    name = F.when(relative_path.startswith("_shard="), relative_path).otherwise(
        F.col("_metadata.file_name")
    )
    return name.alias("file_name")


def _assign_shards_by_bytes(line_bytes: Column, max_bytes: int) -> Column:
    """Assign shard IDs within each task, starting a new shard once the current one reaches `max_bytes`.

    A window function would shuffle every line to compute this running total. Here only the sizes leave the JVM.
    """

    @F.arrow_udf("int")
    def assign_shard_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        shard_id, rollover_offset = 0, max_bytes
        for batch in batches:
            end_offsets = np.cumsum(batch.to_numpy(), dtype=np.int64)
            shard_ids = np.empty(len(end_offsets), dtype=np.int32)
            start = 0
            while (last := int(np.searchsorted(end_offsets, rollover_offset))) < len(
                end_offsets
            ):
                shard_ids[start : last + 1] = shard_id
                shard_id = shard_id + 1
                rollover_offset = int(end_offsets[last]) + max_bytes
                start = last + 1
            shard_ids[start:] = shard_id
            rollover_offset -= int(end_offsets[-1]) if len(end_offsets) else 0
            yield pa.array(shard_ids)

    return assign_shard_ids.asNondeterministic()(line_bytes)
