"""Stateful deduplication of streaming DataFrames."""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from moodmill.functions.columns import digest


def deduplicate_stream(df: DataFrame, key: str | None = None) -> DataFrame:
    """Deduplicate by `key`, or by all columns, keeping the first occurrence. No watermark is applied.

    The state store holds only the key or a hash of the row. Streaming `dropDuplicates` does no map-side
    aggregation, so each Arrow batch is deduplicated first to avoid shuffling large numbers of duplicates.
    """
    if key is None:
        return deduplicate_stream(
            df.withColumn("_row_key", digest(*df.columns)), "_row_key"
        ).drop("_row_key")

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            batch.take(pc.index_in(batch[key].unique(), batch[key]))
            for batch in batches
        )

    return df.mapInArrow(deduplicate_batches, df.schema).dropDuplicates([key])
