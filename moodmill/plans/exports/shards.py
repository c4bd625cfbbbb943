"""Export jobs that use the JSON Lines sink directly. Each job builds its result by reading back its output files."""

from collections.abc import Mapping
from datetime import UTC, datetime
from itertools import product

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodmill.operators.joins import broadcast_if_small
from moodmill.schemas import PLATFORMS, POST_SCHEMA, RECORD_SCHEMA
from moodmill.sinks.jsonl import (
    SHARD_TEMPLATE,
    JsonLinesSink,
    read_json_lines,
    read_shard_lines,
    shard_file_name,
)
from moodmill.sources.posts import read_records
from moodmill.sources.tables import post_table_name, read_posts, read_spread
from moodmill.storage import FileSystemClient, checkpoint, new_folder

QUARTER = (datetime(2024, 1, 1, tzinfo=UTC), datetime(2024, 4, 1, tzinfo=UTC))
_SLICES = ("earlier", "quarter", "later")


def jsonl_export_job(
    spark: SparkSession,
    data_dir: str,
    *,
    platform: str = "instagram",
    prefix: str = "posts",
    output_dir: str | None = None,
) -> DataFrame:
    """Export all scraped rows for a platform, excluding `scraped_at`, and return the written lines."""
    export_dir = output_dir or new_folder(spark, "export")
    posts = read_spread(spark, data_dir, post_table_name(platform)).drop("scraped_at")
    JsonLinesSink(prefix).write(posts, export_dir)
    return read_shard_lines(spark, export_dir).selectExpr(
        "json_tuple(line, 'post_id') AS post_id", "line"
    )


def jsonl_fixed_shards(
    spark: SparkSession,
    data_dir: str,
    *,
    platform: str = "twitter",
    num_shards: int = 8,
    prefix: str = "inference",
    shard_template: str = SHARD_TEMPLATE,
    suffix: str = ".json",
    output_dir: str | None = None,
) -> DataFrame:
    """Export a platform's records to a fixed number of shards, and return each record with its `file_name`."""
    sink = JsonLinesSink(prefix, suffix, shard_template, num_shards)
    return _read_records_with_file_name(
        spark, _export_records(spark, data_dir, platform, sink, output_dir)
    )


def jsonl_max_records(
    spark: SparkSession,
    data_dir: str,
    *,
    platform: str = "twitter",
    max_records_per_shard: int = 2_000,
    output_dir: str | None = None,
) -> DataFrame:
    """Export a platform's records with a record limit per shard, and return them with per-file record counts."""
    sink = JsonLinesSink("records", max_records_per_shard=max_records_per_shard)
    export_dir = _export_records(spark, data_dir, platform, sink, output_dir)
    counts = (
        read_shard_lines(spark, export_dir)
        .groupBy("file_name")
        .agg(F.count("*").alias("file_records"))
    )
    joined = _read_records_with_file_name(spark, export_dir).join(
        broadcast_if_small(checkpoint(counts)), "file_name"
    )
    return joined.select(*RECORD_SCHEMA.names, "file_name", "file_records")


def jsonl_max_bytes(
    spark: SparkSession,
    data_dir: str,
    *,
    platform: str = "facebook",
    max_bytes_per_shard: int = 128 * 1024,
    output_dir: str | None = None,
) -> DataFrame:
    """Export a platform's records with a byte limit per shard, and return them with line and file sizes."""
    sink = JsonLinesSink("records", max_bytes_per_shard=max_bytes_per_shard)
    lines = read_shard_lines(
        spark, _export_records(spark, data_dir, platform, sink, output_dir)
    )
    parsed = lines.withColumn(
        "record", F.from_json("line", RECORD_SCHEMA, {"mode": "FAILFAST"})
    )
    return parsed.selectExpr(
        "record.*", "file_name", "octet_length(line) + 1L AS line_bytes", "file_bytes"
    )


def jsonl_gzip_archive(
    spark: SparkSession,
    data_dir: str,
    *,
    quarter: tuple[datetime, datetime] = QUARTER,
    output_dir: str | None = None,
) -> DataFrame:
    """Archive all scraped rows as gzip files partitioned by PLATFORM/SLICE, and return statistics per partition.

    The slices hold rows scraped before, during and after `quarter`. All partitions are written in a
    single pass, and empty ones produce no data file.
    """
    root = output_dir or new_folder(spark, "archive")
    archive_dirs = {
        f"{platform}/{name}": f"{root}/{platform}/{name}"
        for platform, name in product(PLATFORMS, _SLICES)
    }
    posts = read_posts(spark, data_dir, read=read_spread)
    slice_index = sum(
        (F.col("scraped_at") >= boundary).cast("int") for boundary in quarter
    )
    archive_key = F.concat_ws("/", "platform", F.lit(list(_SLICES))[slice_index])
    sink = JsonLinesSink("posts", ".json.gz", skip_if_empty=True)
    sink.write_routed(
        posts.withColumn("archive", archive_key).drop("platform"),
        "archive",
        archive_dirs,
    )
    return _summarize_archives(spark, archive_dirs, sink.suffix)


def _summarize_archives(
    spark: SparkSession, archive_dirs: Mapping[str, str], suffix: str
) -> DataFrame:
    """Compute statistics for each archive. `archive_dirs` is keyed by the last two segments of each path."""
    fs = FileSystemClient(spark, next(iter(archive_dirs.values())))
    has_files = [bool(fs.glob(path, f"*{suffix}")) for path in archive_dirs.values()]
    archives = spark.createDataFrame(
        pa.table({"archive": list(archive_dirs), "has_files": has_files})
    )
    archive_key = F.expr(
        "substring_index(substring_index(_metadata.file_path, '/', -3), '/', 2) AS archive"
    )
    lines = read_json_lines(spark, list(archive_dirs.values()), POST_SCHEMA).select(
        archive_key, "text"
    )
    stats = lines.groupBy("archive").agg(
        F.expr("count(*) AS records"),
        F.expr("count_if(text IS NULL) AS null_texts"),
        F.expr("sum(octet_length(text)) AS text_bytes"),
    )
    summary = archives.join(stats, "archive", "left").fillna(0)
    return summary.selectExpr(
        "split_part(archive, '/', 1) AS platform",
        "split_part(archive, '/', 2) AS slice_name",
        "* EXCEPT (archive)",
    )


def _export_records(
    spark: SparkSession,
    data_dir: str,
    platform: str,
    sink: JsonLinesSink,
    path: str | None,
) -> str:
    """Write a platform's records to `path`, overwriting existing shards, and return the output directory."""
    path = path or new_folder(spark, "export")
    sink.write(read_records(spark, data_dir, platform), path)
    return path


def _read_records_with_file_name(spark: SparkSession, path: str) -> DataFrame:
    return read_json_lines(spark, [path], RECORD_SCHEMA).select("*", shard_file_name())
