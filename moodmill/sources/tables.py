"""Readers for the input tables. Each table is a `NAME.parquet` file or directory in the data directory."""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodmill import schemas
from moodmill.schemas import PLATFORMS, check_schema
from moodmill.session import run_in_parallel, estimate_num_partitions
from moodmill.storage import FileSystemClient

TableReader = Callable[[SparkSession, str, str], DataFrame]

_MIN_BYTES_PER_TASK = 128 << 10
LARGE_TABLE_BYTES = 128 << 20


def post_table_name(platform: str) -> str:
    """Return the name of the post table for `platform`."""
    return f"{platform}_posts"


TABLE_SCHEMAS = {
    **{post_table_name(platform): schemas.POST_SCHEMA for platform in PLATFORMS},
    "reporting_periods": schemas.REPORTING_PERIOD_SCHEMA,
    "sentiment_lexicon": schemas.LEXICON_SCHEMA,
    "model_calls": schemas.MODEL_CALL_SCHEMA,
    "post_labels": schemas.POST_LABEL_SCHEMA,
    "bucket_lines": schemas.BUCKET_LINE_SCHEMA,
    "service_responses": schemas.SERVICE_RESPONSE_SCHEMA,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with exactly its declared columns, failing fast on a schema mismatch."""
    path = _path(data_dir, name)
    expected_schema = TABLE_SCHEMAS[name]
    df = spark.read.parquet(path)
    check_schema(df.schema, expected_schema, source=path)
    return (
        df
        if df.schema == expected_schema
        else spark.read.schema(expected_schema).parquet(path)
    )


def read_catalog_posts(spark: SparkSession, table: str) -> DataFrame:
    """Read posts from a catalog table by qualified name, refreshing it first to pick up external writes."""
    spark.catalog.refreshTable(table)
    posts_df = spark.table(table)
    check_schema(posts_df.schema, schemas.POST_SCHEMA, source=table)
    return posts_df.select(*schemas.POST_SCHEMA.names)


def read_spread(spark: SparkSession, data_dir: str, name: str, *keys: str) -> DataFrame:
    """Like `read_table`, but repartition small tables for expensive per-row work with no upstream shuffle.

    A small table is often a single row group, which only one task can read, so it is repartitioned
    across the cores, by `keys` if given. A large table already has enough splits and is not shuffled.
    """
    df = read_table(spark, data_dir, name)
    path = _path(data_dir, name)
    if df.rdd.getNumPartitions() > spark.sparkContext.defaultParallelism:
        return df
    size_bytes = FileSystemClient(spark, path).size(path)
    num_partitions = estimate_num_partitions(
        spark, size_bytes, (_MIN_BYTES_PER_TASK, LARGE_TABLE_BYTES)
    )
    return (
        df.repartition(num_partitions, *keys)
        if num_partitions > 1 and size_bytes < LARGE_TABLE_BYTES
        else df
    )


def read_table_stream(
    spark: SparkSession, data_dir: str, name: str, **options: str
) -> DataFrame:
    """Stream a table's directory, reading each new file once. `options` are passed to Spark's file source."""
    return (
        spark.readStream.schema(TABLE_SCHEMAS[name])
        .options(**options)
        .parquet(_path(data_dir, name))
    )


def read_post_tables(
    spark: SparkSession,
    data_dir: str,
    platforms: Sequence[str] = PLATFORMS,
    read: TableReader = read_table,
) -> dict[str, DataFrame]:
    """Read each platform's post table, listing files and validating schemas in parallel."""
    tables = run_in_parallel(
        spark,
        lambda platform: read(spark, data_dir, post_table_name(platform)),
        platforms,
    )
    return dict(zip(platforms, tables))


def union_platforms(dfs_by_platform: Mapping[str, DataFrame]) -> DataFrame:
    """Union per-platform DataFrames with a leading `platform` column. Filtering on it prunes the other inputs."""
    labelled_dfs = [
        df.select(F.lit(platform).alias("platform"), "*")
        for platform, df in dfs_by_platform.items()
    ]
    return reduce(DataFrame.unionByName, labelled_dfs)


def read_posts(
    spark: SparkSession,
    data_dir: str,
    platforms: Sequence[str] = PLATFORMS,
    read: TableReader = read_table,
) -> DataFrame:
    """Read all scraped rows for the given platforms, with a `platform` column."""
    return union_platforms(read_post_tables(spark, data_dir, platforms, read))


def _path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"
