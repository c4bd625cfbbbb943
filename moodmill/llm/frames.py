"""DataFrame helpers shared by the corpus operators. All of them run in the JVM."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moodmill.operators import joins
from moodmill.session import session_settings
from moodmill.storage import WorkFolder, store

# Words are separated by runs of space, tab, line feed, vertical tab, form feed and carriage return.
WHITE_SPACE = r"\x20\x09-\x0D"

ROWS_PER_PIECE = 256
_ROWS_PER_PROBE = 16
_MAX_HOT_KEYS = 10_000
_MERGE_BUCKETS = 256


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column of `df`."""
    existing_names = {name.lower() for name in df.columns}
    while base_name.lower() in existing_names:
        base_name += "_"
    return base_name


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def scratch_space(spark: SparkSession, label: str) -> Iterator[str]:
    """Yield a shared temporary folder for a job's intermediate tables, and delete it on exit.

    Within the context, a table's shuffle files are cleaned up as soon as the table is written.
    """
    cleanup_conf = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    with WorkFolder(spark, label) as folder, session_settings(spark, cleanup_conf):
        yield folder


def deduplicate_by_key(
    df: DataFrame, key: str = "doc_id", order_col: str = "text"
) -> DataFrame:
    """Drop rows with a null `key` and keep the row with the greatest `order_col` for each key.

    The initial check for duplicates shuffles only the keys.
    """
    non_null_df = df.filter(F.col(key).isNotNull())
    if non_null_df.groupBy(key).count().filter("count > 1").isEmpty():
        return non_null_df
    rank_col = unique_column_name(df, "_place")
    window = Window.partitionBy(key).orderBy(
        F.desc_nulls_last(order_col), F.xxhash64(F.to_json(F.struct("*")))
    )
    return (
        non_null_df.withColumn(rank_col, F.row_number().over(window))
        .filter(F.col(rank_col) == 1)
        .drop(rank_col)
    )


def exclude_ids(documents: DataFrame, excluded: DataFrame) -> DataFrame:
    """Anti-join `documents` to `excluded` on `doc_id`. No text is shuffled if the ids are few enough to broadcast."""
    id_col = unique_column_name(documents, "_dropped")
    ids = store(excluded.select(F.col("doc_id").alias(id_col)), "dropped")
    return documents.join(
        joins.broadcast_if_few(ids, ids.count()),
        F.col("doc_id") == F.col(id_col),
        "left_anti",
    )


def salted_join(
    df: DataFrame, lookup_df: DataFrame, key: str, salt_by: str, how: str = "inner"
) -> DataFrame:
    """Join `df`, which may be heavily skewed on `key`, to a `lookup_df` of any size with few rows per key.

    Rows with the hottest keys are salted by a hash of the `salt_by` column, and matching lookup rows are replicated
    for every salt value. Hot keys are detected from a sample, which affects partitioning but not the result.
    """
    hash_col, num_salts_col, salt_col = (
        unique_column_name(df, name) for name in ("_key_hash", "_pieces", "_piece")
    )
    num_partitions = shuffle_partitions(df.sparkSession)
    sample_df = df.filter(F.pmod(F.xxhash64(salt_by, key), _ROWS_PER_PROBE) == 0)
    estimated_salts = F.ceil(F.count("*") * _ROWS_PER_PROBE / ROWS_PER_PIECE)
    capped_salts = F.least(estimated_salts, F.lit(4 * num_partitions)).cast("int")
    salt_counts = sample_df.groupBy(F.xxhash64(key).alias(hash_col)).agg(
        capped_salts.alias(num_salts_col)
    )
    skewed_keys = salt_counts.filter(F.col(num_salts_col) > 1)
    # A single task merges the top keys from every partition, so cap the number of partitions.
    candidate_keys = (
        skewed_keys.repartition(_MERGE_BUCKETS)
        if num_partitions > _MERGE_BUCKETS
        else skewed_keys
    )
    hot_keys = F.broadcast(
        candidate_keys.orderBy(F.desc(num_salts_col), hash_col).limit(_MAX_HOT_KEYS)
    )
    num_salts = F.coalesce(num_salts_col, F.lit(1))

    def add_salt(input_df: DataFrame, salt: Column) -> DataFrame:
        joined = input_df.join(hot_keys, F.xxhash64(key) == F.col(hash_col), "left")
        return joined.withColumn(salt_col, salt).drop(hash_col, num_salts_col)

    salted_df = add_salt(df, F.pmod(F.hash(salt_by), num_salts))
    replicated_df = add_salt(lookup_df, F.explode(F.sequence(F.lit(0), num_salts - 1)))
    return salted_df.join(replicated_df, [key, salt_col], how).drop(salt_col)


def broadcast_or_salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    lookup_row_count: int,
    key: str,
    salt_by: str,
    how: str = "inner",
) -> DataFrame:
    """Use a broadcast join if `lookup_df`, assumed narrow, has few enough rows; otherwise use `salted_join`."""
    if lookup_row_count <= joins.MAX_BROADCAST_ROWS:
        return df.join(F.broadcast(lookup_df), key, how)
    return salted_join(df, lookup_df, key, salt_by, how)
