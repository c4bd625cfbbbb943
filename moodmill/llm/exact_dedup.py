"""Incremental exact deduplication of a corpus that arrives in batches.

The new texts in each batch form an immutable `Snapshot`, with one binary fuse filter per key bucket. The next
batch is first grouped by digest. Its distinct digests are probed against the filters, and only the positives are
joined to the buckets and compared with the earlier text byte by byte.

Texts are duplicates if they are identical after collapsing each whitespace run to one space; null is treated as
empty. Texts are hashed without truncation. Rows with a null `doc_id` are dropped, and among rows that share a
`doc_id`, the one whose text sorts last is kept. Empty input gives empty output. Columns other than `doc_id` and
`text` are ignored when matching.
"""

import math
from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass, replace
from functools import reduce
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moodmill.llm.frames import (
    WHITE_SPACE,
    deduplicate_by_key,
    salted_join,
    shuffle_partitions,
    exclude_ids,
)
from moodmill.llm.fuse_filter import FuseFilter
from moodmill.operators.joins import broadcast_if_few
from moodmill.session import ship_package
from moodmill.storage import new_folder, store

KEYS_PER_TASK = 1_000_000
KEY_HEX_DIGITS = 15

_FILTER_SCHEMA = (
    "bucket long, buckets long, seed long, segment_length long, table binary"
)


def find_exact_duplicates(documents: DataFrame, batches: int = 2) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept` and `text_sha256` for each document.

    The lowest id in each duplicate group is kept. The input is split into `batches` ascending id ranges, each
    checked against the snapshots of earlier batches. The number of batches does not affect the result.
    """
    documents = deduplicate_by_key(documents.select("doc_id", "text"))
    digests = _digests(documents)
    results: list[CheckedBatch] = []
    snapshots: list[Snapshot] = []
    for in_batch in _id_ranges(digests, batches):
        if results:
            snapshots.append(results[-1].snapshot())
        results.append(
            _check_duplicates(
                documents.filter(in_batch), digests.filter(in_batch), snapshots
            )
        )
    groups = _union_all(
        batch.groups.withColumn("batch", F.lit(index))
        for index, batch in enumerate(results)
    )
    # Each `keep_id` has at most one group per batch, so the window partitions are tiny.
    totals = store(
        groups.withColumn(
            "copies", F.sum("copies").over(Window.partitionBy("keep_id"))
        ),
        "totals",
    )
    return _union_all(
        replace(batch, groups=totals.filter(F.col("batch") == index)).verdicts()
        for index, batch in enumerate(results)
    )


def drop_exact_duplicates(documents: DataFrame) -> DataFrame:
    """Return the documents kept by `find_exact_duplicates`, with all their columns."""
    return exclude_ids(
        deduplicate_by_key(documents),
        find_exact_duplicates(documents).filter("NOT kept"),
    )


def check_batch(
    documents: DataFrame, snapshots: Sequence["Snapshot"] = ()
) -> "CheckedBatch":
    """Find duplicates within `documents` and against earlier `snapshots`, which take precedence regardless of id."""
    documents = deduplicate_by_key(documents.select("doc_id", "text"))
    return _check_duplicates(documents, _digests(documents), snapshots)


@dataclass(frozen=True)
class Snapshot:
    """Index of a batch's distinct texts: `filters` per bucket, `entries` from key to `keep_id`, and `texts` by id."""

    filters: DataFrame
    entries: DataFrame
    texts: DataFrame

    def save(self, folder: str) -> "Snapshot":
        """Write the snapshot to a new `folder`, so that it no longer depends on the batch's source table."""
        texts = self.texts.join(
            self.entries, F.col("doc_id") == F.col("keep_id"), "left_semi"
        )
        tables = {"texts": texts, "entries": self.entries, "filters": self.filters}
        return Snapshot(
            **{name: store(table, name, folder) for name, table in tables.items()}
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Snapshot":
        return cls(
            *(
                spark.read.parquet(f"{folder}/{name}")
                for name in ("filters", "entries", "texts")
            )
        )

    def screen(self, groups: DataFrame) -> DataFrame:
        """Return the `bucket`, `key` and `first_id` of the `groups` that the filters report as possible matches.

        Keys are cogrouped with their bucket's filter. If the batch is much larger than the snapshot, buckets are
        salted and each filter is replicated across several tasks.
        """
        keyed = groups.select(_key().alias("key"), "first_id")
        first_row = self.filters.select("buckets").first()
        num_buckets = first_row.buckets if first_row else 1
        num_salts = max(1, math.ceil(groups.count() / num_buckets / KEYS_PER_TASK))
        probes = keyed.withColumns(
            {
                "bucket": F.col("key") % num_buckets,
                "piece": F.pmod(F.hash("key"), num_salts),
            }
        )
        filters = self.filters.withColumn(
            "piece", F.explode(F.sequence(F.lit(0), F.lit(num_salts - 1)))
        )
        cogrouped = probes.groupBy("bucket", "piece").cogroup(
            filters.groupBy("bucket", "piece")
        )
        return cogrouped.applyInArrow(_probe_filter, probes.schema).drop("piece")

    def find(self, groups: DataFrame, documents: DataFrame) -> DataFrame:
        """Return `first_id` and the matching `keep_id` for each group whose text is already in the snapshot."""
        positives = store(self.screen(groups), "positives")
        pairs = store(
            self.entries.join(
                broadcast_if_few(positives, positives.count()), ["bucket", "key"]
            ),
            "pairs",
        )
        candidate_ids = broadcast_if_few(
            pairs.select("first_id", "keep_id"), pairs.count()
        )

        def fetch_content(texts: DataFrame, id_col: str) -> DataFrame:
            joined = texts.join(candidate_ids, F.col("doc_id") == F.col(id_col))
            return joined.select(
                "first_id",
                "keep_id",
                _normalised_text().cast("binary").alias("content"),
            )

        incoming = fetch_content(documents, "first_id")
        existing = fetch_content(self.texts, "keep_id")
        return incoming.join(
            existing, ["first_id", "keep_id", "content"], "left_semi"
        ).drop("content")


@dataclass(frozen=True)
class CheckedBatch:
    """A batch's `documents`, their `digests`, and one `groups` row per digest with `copies` and `keep_id`."""

    documents: DataFrame
    digests: DataFrame
    groups: DataFrame

    def verdicts(self) -> DataFrame:
        """Return the same columns as `find_exact_duplicates`. `group_size` counts the copies in this batch."""
        joined = salted_join(
            self.digests,
            self.groups.select("digest", "keep_id", "copies"),
            "digest",
            "doc_id",
        )
        return joined.selectExpr(
            "doc_id",
            "keep_id",
            "copies AS group_size",
            "doc_id = keep_id AS kept",
            "lower(hex(digest)) AS text_sha256",
        )

    def snapshot(self) -> Snapshot:
        """Build a snapshot of this batch's new texts. Keys are distinct and uniform, so buckets are not skewed."""
        spark = self.documents.sparkSession
        new_keys = self.groups.filter("is_new").select(_key().alias("key"), "keep_id")
        num_buckets = max(
            shuffle_partitions(spark), math.ceil(self.groups.count() / KEYS_PER_TASK)
        )
        folder = new_folder(spark, "snapshot")
        bucketed = new_keys.withColumn(
            "bucket", F.col("key") % num_buckets
        ).repartition("bucket")
        entries = store(
            bucketed.sortWithinPartitions("bucket", "key"), "entries", folder
        )

        def build_filter(bucket: pa.Table) -> pa.Table:
            fuse = FuseFilter.of(bucket["key"].to_numpy())
            return pa.Table.from_pylist(
                [
                    {
                        "bucket": bucket["bucket"][0].as_py(),
                        "buckets": num_buckets,
                        **asdict(fuse),
                    }
                ]
            )

        filters = (
            entries.select("bucket", "key")
            .groupBy("bucket")
            .applyInArrow(build_filter, _FILTER_SCHEMA)
        )
        return Snapshot(store(filters, "filters", folder), entries, self.documents)


def _check_duplicates(
    documents: DataFrame, digests: DataFrame, snapshots: Sequence[Snapshot]
) -> CheckedBatch:
    ship_package(documents.sparkSession)
    grouped = digests.groupBy("digest").agg(
        F.min("doc_id").alias("first_id"), F.count("*").alias("copies")
    )
    groups = store(grouped, "groups")
    if snapshots:
        matches = _union_all(snapshot.find(groups, documents) for snapshot in snapshots)
        earlier_ids = store(
            matches.groupBy("first_id").agg(F.min("keep_id").alias("earlier_id")),
            "found",
        )
        groups = groups.join(earlier_ids, "first_id", "left")
    else:
        groups = groups.withColumn("earlier_id", F.lit(None))
    result_cols = {
        "keep_id": F.coalesce("earlier_id", "first_id"),
        "is_new": F.isnull("earlier_id"),
    }
    return CheckedBatch(
        documents, digests, groups.withColumns(result_cols).drop("earlier_id")
    )


def _union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def _probe_filter(probes: pa.Table, filters: pa.Table) -> pa.Table:
    if not probes.num_rows or not filters.num_rows:
        return probes.slice(0, 0)
    (fields,) = filters.select(["seed", "segment_length", "table"]).to_pylist()
    return probes.filter(FuseFilter(**fields).may_hold(probes["key"].to_numpy()))


def _normalised_text() -> Column:
    """Collapse whitespace runs to one space. The pattern skips single spaces, the common case, which need no change."""
    return F.regexp_replace(
        F.coalesce("text", F.lit("")),
        rf"[{WHITE_SPACE}](?:[{WHITE_SPACE}]+|(?<!\x20))",
        " ",
    )


def _digests(documents: DataFrame) -> DataFrame:
    return store(
        documents.select(
            "doc_id", F.unhex(F.sha2(_normalised_text(), 256)).alias("digest")
        ),
        "digests",
    )


def _key() -> Column:
    """Return the digest's leading bits as a key. Keys can collide, so matches are verified byte by byte."""
    return F.conv(F.substring(F.hex("digest"), 1, KEY_HEX_DIGITS), 16, 10).cast("long")


def _id_ranges(df: DataFrame, num_batches: int) -> list[Column]:
    """Return predicates splitting `df` into ascending `doc_id` ranges of similar size. Each row matches exactly one."""
    if num_batches < 1:
        raise ValueError("there must be at least one batch")
    quantiles = [i / num_batches for i in range(1, num_batches)]
    bounds = (
        df.agg(F.percentile_approx("doc_id", quantiles)).first()[0]
        if quantiles
        else None
    )
    predicates = [
        F.lit(False),
        *(F.col("doc_id") <= bound for bound in sorted(set(bounds or []))),
        F.lit(True),
    ]
    return [
        ~up_to_lower & up_to_upper for up_to_lower, up_to_upper in pairwise(predicates)
    ]
