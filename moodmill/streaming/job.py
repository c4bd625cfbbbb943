"""A streaming job that writes to a persistent sink and can be safely stopped and restarted at any time."""

from collections.abc import Callable
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from moodmill.session import session_settings
from moodmill.sinks.published import PublishedLog
from moodmill.sinks.tables import AppendTable, KeyedTable
from moodmill.storage import cached

# There is no watermark, so state is never evicted. RocksDB keeps it off-heap and checkpoints only the changelog.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.join.stateFormatVersion": "3",
}


@dataclass(frozen=True)
class StreamJob:
    """A streaming job that commits each micro-batch to `output` under its batch ID, making retries idempotent.

    Attributes:
        output: The sink. Rows are upserted if it is a `KeyedTable`.
        progress_dir: Checkpoint location for offsets and state. Keep or delete it together with `output`.
        on_stream: Transformation applied to the streaming DataFrame. May be stateful.
        on_batch: Transformation called with each micro-batch and its ID, for batch-only work such as model calls.
    """

    output: AppendTable | PublishedLog
    progress_dir: str
    on_stream: Callable[[DataFrame], DataFrame]
    on_batch: Callable[[DataFrame, int], DataFrame] | None = None

    def start(
        self, source: DataFrame, num_partitions: int | None = None, **trigger: Any
    ) -> StreamingQuery:
        """Start the query, resuming from any checkpoint. `trigger` is passed to `DataStreamWriter.trigger`.

        `num_partitions` fixes the state partition count on the first start; it defaults to the session setting.
        """
        shuffle_conf = (
            {"spark.sql.shuffle.partitions": str(num_partitions)}
            if num_partitions
            else {}
        )
        with session_settings(source.sparkSession, STATE_SETTINGS | shuffle_conf):
            writer = self.on_stream(source).writeStream.foreachBatch(self._save)
            writer.outputMode(
                "update" if isinstance(self.output, KeyedTable) else "append"
            )
            return (writer.trigger(**trigger) if trigger else writer).start(
                checkpointLocation=self.progress_dir
            )

    def catch_up(self, source: DataFrame, num_partitions: int | None = None) -> None:
        """Process all available data, then stop."""
        self.start(source, num_partitions, availableNow=True).awaitTermination()

    def _save(self, batch_df: DataFrame, batch_id: int) -> None:
        expected_id = self.output.commits.next_version()
        if batch_id == expected_id:
            self._commit(batch_df, batch_id)
        elif batch_id == expected_id - 1:
            # This batch is already committed, but it must still be evaluated to update the state store.
            batch_df.write.format("noop").mode("append").save()
        else:
            raise RuntimeError(
                f"{self.progress_dir} is at batch {batch_id}, but its output expects batch {expected_id}"
            )

    def _commit(self, batch_df: DataFrame, batch_id: int) -> None:
        """Commit a micro-batch. It must be evaluated exactly once, whether `on_batch` reads it twice or not at all."""
        if self.on_batch is None:
            self.output.commit(batch_df, batch_id)
            return
        with cached(batch_df):
            batch_df.count()
            self.output.commit(self.on_batch(batch_df, batch_id), batch_id)
