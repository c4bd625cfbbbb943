"""Broadcast and salted join helpers for skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_BROADCAST_ROWS = 200_000

# Keys with more rows than this are considered hot and are split into salt buckets of about this size.
ROWS_PER_PIECE = 5_000
_MAX_SALT_BUCKETS = 65_536
_MAX_HOT_KEYS = 10_000
_ROWS_PER_PROBE = 128


def is_broadcastable(df: DataFrame) -> bool:
    """Whether a narrow `frame` may be broadcast. It is read no further than `MAX_BROADCAST_ROWS`."""
    return df.offset(MAX_BROADCAST_ROWS).isEmpty()


def broadcast_if_small(df: DataFrame, bounded_by: DataFrame | None = None) -> DataFrame:
    """Add a broadcast hint to a narrow DataFrame if it passes `is_broadcastable`.

    A larger one is returned unchanged and uses a shuffle join, where adaptive query execution handles skew.
    If given, `bounded_by` is checked instead. It should be cheaper to compute and roughly bound the size of `df`.
    """
    return (
        F.broadcast(df)
        if is_broadcastable(df if bounded_by is None else bounded_by)
        else df
    )


def broadcast_if_few(df: DataFrame, row_count: int) -> DataFrame:
    """Like `broadcast_if_small`, for a DataFrame already known to have at most `row_count` rows."""
    return F.broadcast(df) if row_count <= MAX_BROADCAST_ROWS else df


class HotKeys:
    """Salts the most skewed join keys, based on the `rows` column of `counts`. A no-op if no key is hot.

    Rows with a hot key are distributed across salt buckets, and the matching lookup row is replicated to each
    bucket, adding up to `extra_copies` rows. The counts only affect partitioning, so estimates are sufficient.
    """

    def __init__(
        self, counts: DataFrame, keys: Sequence[str], key_hash: Column | None = None
    ):
        self._key_hash = F.xxhash64(*keys)
        num_buckets = F.expr(
            f"int(least(ceil(rows / {ROWS_PER_PIECE}), {_MAX_SALT_BUCKETS})) AS _pieces"
        )
        hash_col = (self._key_hash if key_hash is None else key_hash).alias("_key_hash")
        hot_keys = counts.filter(F.col("rows") > ROWS_PER_PIECE).select(
            hash_col, num_buckets
        )
        top_keys = hot_keys.orderBy(F.desc("_pieces")).limit(_MAX_HOT_KEYS).toArrow()
        self._pieces = (
            counts.sparkSession.createDataFrame(top_keys) if top_keys.num_rows else None
        )
        self.join_keys = list(keys) if self._pieces is None else [*keys, "_salt"]
        self.extra_copies = sum(top_keys["_pieces"].to_pylist()) - top_keys.num_rows

    @classmethod
    def among(cls, df: DataFrame, keys: Sequence[str]) -> "HotKeys":
        """Estimate the hot keys of a deduplicated DataFrame by sampling the rows with the lowest hashes.

        Spark pushes the sampling filter below any `distinct`, so this costs a scan but no large shuffle.
        """
        sample = df.filter(
            F.xxhash64(*df.columns) < -(2**63) + 2**64 // _ROWS_PER_PROBE
        )
        counts = sample.groupBy(F.xxhash64(*keys).alias("hash")).agg(
            (F.count("*") * _ROWS_PER_PROBE).alias("rows")
        )
        return cls(counts, keys, F.col("hash"))

    def join(self, df: DataFrame, table: DataFrame, how: str) -> DataFrame:
        """Run a salted, null-safe join of `df` to `table`, which must have one row per key."""
        return join_nulls_equal(
            self.deal(df), self.copy(table), self.join_keys, how
        ).drop("_salt")

    def deal(self, df: DataFrame) -> DataFrame:
        """Assign a salt to each row of the skewed side, for a join on `join_keys`."""
        return self._salted(df, F.pmod(F.hash(*df.columns), "_pieces"))

    def copy(self, table: DataFrame) -> DataFrame:
        """Replicate the lookup side (one row per key) across its salt buckets, for a join on `join_keys`."""
        return self._salted(table, F.expr("explode(sequence(0, _pieces - 1))"))

    def _salted(self, df: DataFrame, salt: Column) -> DataFrame:
        if self._pieces is None:
            return df
        with_buckets = df.join(
            F.broadcast(self._pieces), self._key_hash == F.col("_key_hash"), "left"
        )
        return (
            with_buckets.fillna({"_pieces": 1})
            .withColumn("_salt", salt)
            .drop("_key_hash", "_pieces")
        )


def lookup_join(
    df: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a deduplicated `df` to a large lookup `table` with one row per key, using null-safe equality.

    `HotKeys` salts skewed keys, such as a viral text or a null id. All other keys join as usual.
    """
    return HotKeys.among(df, keys).join(df, table, how)


def lookup_join_with_size(
    df: DataFrame, table: DataFrame, keys: Sequence[str], table_rows: int
) -> DataFrame:
    """Inner join on non-null keys, broadcasting a narrow `table` if `table_rows` allows, else using `lookup_join`."""
    if table_rows <= MAX_BROADCAST_ROWS:
        return df.join(F.broadcast(table), list(keys))
    return lookup_join(df, table, keys, "inner")


def join_nulls_equal(
    df: DataFrame, other: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on `keys` using null-safe equality and drop the key columns of `other`."""
    key_aliases = {key: f"_other_{key}" for key in keys}
    condition = F.expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in key_aliases.items())
    )
    return df.join(other.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )
