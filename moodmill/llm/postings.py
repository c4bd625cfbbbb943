"""Shuffle billions of small records with minimal per-record overhead.

A posting records that a document contains a shingle. Postings are packed into batches, one row per map task and
bucket, and each bucket is processed by one task. With very many buckets the batches would be nearly empty, so no task
writes to more than `FAN_OUT` of them: it sends each batch to an intermediate bucket in the target range, which
repartitions it in the next shuffle stage.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, GroupedData

from moodmill.llm.arrays import to_binary_array, to_byte_buffer, run_offsets

FAN_OUT = 8_192
POSTING_BATCH_SCHEMA = (
    "bucket int, doc_ids binary, counts binary, shingles binary, levels binary"
)


class Postings(NamedTuple):
    """Postings stored as parallel arrays. `levels` holds one byte of metadata per shingle."""

    doc_ids: np.ndarray
    shingles: np.ndarray
    levels: np.ndarray

    @classmethod
    def unpacked(cls, batches: pa.Table) -> "Postings":
        def decode_column(column: str, dtype: type) -> np.ndarray:
            return np.concatenate(
                [to_byte_buffer(chunk)[0] for chunk in batches[column].chunks]
            ).view(dtype)

        doc_ids = np.repeat(
            decode_column("doc_ids", np.int64), decode_column("counts", np.int32)
        )
        return cls(
            doc_ids,
            decode_column("shingles", np.uint64),
            decode_column("levels", np.uint8),
        )

    def take(self, indices: np.ndarray) -> "Postings":
        return Postings(*(column[indices] for column in self))

    def packed(self, buckets: np.ndarray) -> pa.RecordBatch:
        """Pack the postings into one row per distinct value in `buckets`, run-length encoding the document ids."""
        order = np.argsort(
            buckets.astype(np.min_scalar_type(buckets.max(initial=0))), kind="stable"
        )
        buckets, (doc_ids, shingles, levels) = buckets[order], self.take(order)
        batch_offsets = run_offsets(buckets)
        doc_offsets = np.union1d(batch_offsets, run_offsets(doc_ids))
        batch_run_offsets = np.searchsorted(doc_offsets, batch_offsets)
        return pa.record_batch(
            {
                "bucket": buckets[batch_offsets[:-1]].astype(np.int32),
                "doc_ids": to_binary_array(
                    batch_run_offsets, doc_ids[doc_offsets[:-1]]
                ),
                "counts": to_binary_array(
                    batch_run_offsets, np.diff(doc_offsets).astype(np.int32)
                ),
                "shingles": to_binary_array(batch_offsets, shingles),
                "levels": to_binary_array(batch_offsets, levels),
            }
        )


class PostingPartitioner:
    """Partitions postings into at least `buckets` buckets by the hash that `hash_fn` returns."""

    def __init__(self, hash_fn: Callable[[Postings], np.ndarray], buckets: int):
        self._destination, self._ranges = hash_fn, [1]
        while buckets > self._ranges[0] * FAN_OUT:
            self._ranges.insert(
                0,
                self._ranges[0]
                * min(FAN_OUT, -(-buckets // (self._ranges[0] * FAN_OUT))),
            )
        self._buckets = buckets + -buckets % self._ranges[0]

    def send(self, postings: Postings, stage: int = 0) -> pa.RecordBatch:
        """Pack `postings` into batches for one shuffle stage.

        The task's partition id selects the bucket within a range, so task retries are deterministic.
        """
        final_buckets = self._destination(postings) % self._buckets
        span = self._ranges[stage]
        return postings.packed(
            final_buckets
            if span == 1
            else final_buckets // span * span + TaskContext.get().partitionId() % span
        )

    def delivered(self, batches_df: DataFrame, stage: int = 0) -> GroupedData:
        """Shuffle the batches packed for `stage` through the remaining stages and group them by final bucket."""
        grouped = batches_df.repartitionById(self._buckets, "bucket").groupBy("bucket")
        if stage == len(self._ranges) - 1:
            return grouped

        def repack(batches: pa.Table) -> pa.Table:
            return pa.table(self.send(Postings.unpacked(batches), stage + 1))

        return self.delivered(
            grouped.applyInArrow(repack, POSTING_BATCH_SCHEMA), stage + 1
        )
