"""Group rows into batches for model inference and flatten batches back into rows."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import islice
from time import monotonic
from typing import TypeVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Item = TypeVar("Item")

_FULL_BATCHES_PER_BUCKET = 10


@dataclass(frozen=True)
class BatchLimits:
    """Target batch size range. Only remainder batches can be smaller than `min_size`.

    `max_duration_secs` reduces the batch size for slow models so that each batch takes about that long.
    """

    min_size: int = 50
    max_size: int = 1000
    max_duration_secs: float | None = None

    def __post_init__(self) -> None:
        if not 1 <= self.min_size <= self.max_size:
            raise ValueError(
                f"batch sizes need 1 <= minimum <= maximum, not {self.min_size} and {self.max_size}"
            )

    def cut(self, items: Iterable[Item]) -> Iterator[list[Item]]:
        """Yield a task's items in batches. Each batch is timed until the consumer requests the next one."""
        items = iter(items)
        size = self.max_size if self.max_duration_secs is None else self.min_size
        while batch := list(islice(items, size)):
            start_time = monotonic()
            yield batch
            if self.max_duration_secs is not None:
                target_size = (
                    len(batch)
                    * self.max_duration_secs
                    / max(monotonic() - start_time, 1e-9)
                )
                size = max(self.min_size, min(self.max_size, int(target_size)))


def pack_batches(df: DataFrame, limits: BatchLimits) -> DataFrame:
    """Deduplicate `df` and return one row per batch, with a job-wide unique `batch_id` and a `records` array.

    Rows are hashed into buckets of about ten full batches, so an approximate count is enough for sizing. Collecting
    each bucket as a set deduplicates and batches in one shuffle. Buckets are split evenly to avoid a remainder;
    if that would fall below the minimum size, they are split into full batches plus one remainder batch.
    """
    estimated_rows = df.agg(F.expr("approx_count_distinct(xxhash64(*))")).first()[0]
    num_buckets = max(1, estimated_rows // (limits.max_size * _FULL_BATCHES_PER_BUCKET))
    bucketed = df.selectExpr(
        f"pmod(xxhash64(*), {num_buckets}) AS lane", "struct(*) AS record"
    )
    buckets = bucketed.groupBy("lane").agg(F.collect_set("record").alias("records"))
    bucket_size = F.size("records").cast("long")
    num_batches = F.ceil(bucket_size / limits.max_size)

    def get_offset(batch_index: Column) -> Column:
        even_offset = F.floor(batch_index * bucket_size / num_batches)
        full_offset = batch_index * limits.max_size
        return (
            F.when(bucket_size >= num_batches * limits.min_size, even_offset)
            .otherwise(full_offset)
            .cast("int")
        )

    def slice_batch(batch_index: Column) -> Column:
        return F.slice(
            "records",
            get_offset(batch_index) + 1,
            get_offset(batch_index + 1) - get_offset(batch_index),
        )

    batches = buckets.select(
        "lane",
        F.posexplode(F.transform(F.sequence(F.lit(0), num_batches - 1), slice_batch)),
    )
    return batches.selectExpr(
        f"pos * {num_buckets}L + lane AS batch_id", "col AS records"
    )


def flatten_batches(batches: DataFrame) -> DataFrame:
    """Explode `batches` into one row per record, with its `batch_id` and `batch_size`."""
    with_sizes = batches.selectExpr(
        "batch_id", "size(records) AS batch_size", "records"
    )
    return with_sizes.selectExpr("inline(records)", "batch_id", "batch_size")
