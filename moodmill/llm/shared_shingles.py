"""Find the shingles that each document shares with other documents, ordered rarest first.

This is the only step of the Jaccard join that shuffles every shingle in the corpus: first by shingle to count
occurrences, then by document for those that are shared. The most frequent shingles (hot keys) are counted beforehand
with map-side aggregation and partitioned directly by document to avoid skew.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodmill.llm.arrays import (
    to_binary_array,
    to_list_array,
    reduce_rows,
    run_offsets,
    mix64,
    text_slices,
)
from moodmill.llm.postings import POSTING_BATCH_SCHEMA, Postings, PostingPartitioner
from moodmill.llm.shingles import shingle_sets
from moodmill.llm.tasks import SLICE_BYTES, with_arrow_columns
from moodmill.session import estimate_num_partitions

SHINGLES_PER_BUCKET = (100_000, 1_500_000)
MAX_HOT_SHINGLES = 200_000
HOT_SHINGLE_THRESHOLD = 4


def compute_shingle_stats(texts: DataFrame, width: int) -> DataFrame:
    """Compute `n_shingles` and `set_digest` per `doc_id`. Each slice's first row also lists the slice's `hot` shingles."""

    def compute_stats(batch: pa.Array) -> list[pa.Array | np.ndarray]:
        shingles, offsets = shingle_sets(batch, width)
        sums = np.column_stack(
            [
                reduce_rows(np.add, values, offsets)
                for values in (shingles, mix64(shingles))
            ]
        )
        distinct, counts = np.unique(shingles, return_counts=True)
        is_hot = counts >= HOT_SHINGLE_THRESHOLD
        hot_counts = pa.StructArray.from_arrays(
            [distinct[is_hot].view(np.int64), counts[is_hot]], ["shingle", "documents"]
        )
        row_idx = np.arange(len(offsets))
        return [
            np.diff(offsets),
            to_binary_array(2 * row_idx, sums.ravel()),
            to_list_array((row_idx > 0) * len(hot_counts), hot_counts),
        ]

    output_schema = "n_shingles long, set_digest binary, hot array<struct<shingle: long, documents: long>>"
    return with_arrow_columns(texts, F.col("text"), compute_stats, output_schema).drop(
        "text"
    )


def shared_shingles(texts: DataFrame, stats_df: DataFrame, width: int) -> DataFrame:
    """Return the `shingles` that each `doc_id` shares with another document in `texts`, packed as eight bytes each.

    Documents with no shared shingles are omitted. All documents use the same shingle order: by ascending log-scale
    document frequency, then by value.
    """
    spark = texts.sparkSession
    total_shingles = stats_df.agg(F.sum("n_shingles")).first()[0] or 0
    num_buckets = estimate_num_partitions(spark, total_shingles, SHINGLES_PER_BUCKET)
    counts_df = (
        stats_df.select(F.inline("hot"))
        .groupBy("shingle")
        .agg(F.sum("documents").alias("documents"))
    )
    # At most MAX_HOT_SHINGLES shingles can exceed this fraction of the total.
    hot_shingles = counts_df.where(
        F.col("documents") > total_shingles / MAX_HOT_SHINGLES
    ).toArrow()
    hot_levels = spark.sparkContext.broadcast(
        _FrequencyLevels(
            hot_shingles["shingle"].to_numpy().view(np.uint64),
            hot_shingles["documents"].to_numpy(),
        )
    )
    shingle_partitioner = PostingPartitioner(_shingle_partition_hash, num_buckets)
    doc_partitioner = PostingPartitioner(_document_partition_hash, num_buckets)

    def emit_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in text_slices(batch["text"], SLICE_BYTES):
                shingles, offsets = shingle_sets(batch["text"][row_slice], width)
                doc_ids = np.repeat(
                    batch["doc_id"][row_slice].to_numpy(), np.diff(offsets)
                )
                yield shingle_partitioner.send(
                    Postings(doc_ids, shingles, hot_levels.value.of(shingles))
                )

    def filter_shared(parcels: pa.Table) -> pa.Table:
        postings = Postings.unpacked(parcels)
        distinct, counts = np.unique(postings.shingles, return_counts=True)
        local_levels = _FrequencyLevels(distinct[counts > 1], counts[counts > 1]).of(
            postings.shingles
        )
        with_levels = postings._replace(
            levels=np.where(postings.levels > 0, postings.levels, local_levels)
        )
        return pa.table(
            doc_partitioner.send(with_levels.take(np.flatnonzero(with_levels.levels)))
        )

    shared_df = shingle_partitioner.delivered(
        texts.mapInArrow(emit_postings, POSTING_BATCH_SCHEMA)
    ).applyInArrow(filter_shared, POSTING_BATCH_SCHEMA)
    return doc_partitioner.delivered(shared_df).applyInArrow(
        _collect_document_shingles, "doc_id long, shingles binary"
    )


class _FrequencyLevels:
    """Document frequencies of the given repeated `shingles`, quantised to one byte. All other shingles have level 0."""

    def __init__(self, shingles: np.ndarray, doc_counts: np.ndarray):
        self._shingles = pd.Index(shingles)
        self._levels = np.append(
            np.minimum(np.ceil(4 * np.log2(doc_counts)), 255), 0
        ).astype(np.uint8)

    def of(self, shingles: np.ndarray) -> np.ndarray:
        return self._levels[self._shingles.get_indexer(shingles)]


def _document_partition_hash(postings: Postings) -> np.ndarray:
    return mix64(postings.doc_ids.view(np.uint64))


def _shingle_partition_hash(postings: Postings) -> np.ndarray:
    hashes = postings.shingles.copy()
    hot_idx = np.flatnonzero(postings.levels)
    hashes[hot_idx] = _document_partition_hash(postings.take(hot_idx))
    return hashes


def _collect_document_shingles(parcels: pa.Table) -> pa.Table:
    postings = Postings.unpacked(parcels)
    doc_ids, shingles, levels = postings.take(
        np.argsort(postings.doc_ids, kind="stable")
    )
    offsets = run_offsets(doc_ids)
    for start, stop in pairwise(offsets.tolist()):
        doc_shingles = shingles[start:stop]
        doc_shingles[:] = doc_shingles[np.lexsort([doc_shingles, levels[start:stop]])]
    return pa.table(
        {
            "doc_id": doc_ids[offsets[:-1]],
            "shingles": to_binary_array(offsets, shingles),
        }
    )
