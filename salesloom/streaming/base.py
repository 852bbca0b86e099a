"""Base class for the streaming jobs.

Sales can arrive months late and must still be counted exactly once, so no watermark could safely
evict state. The jobs therefore keep no state on executors. Each micro-batch is merged only into
the affected partitions of a stored table, not the full history. Writes are idempotent: each
overwrites any earlier attempt, so a batch replayed after a restart is not applied twice.
"""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from salesloom.runtime import files
from salesloom.runtime.scratch import temporary_tables
from salesloom.sinks.batches import BatchTable
from salesloom.sinks.partitioned import PartitionedTable


class StreamJob(ABC):
    """Incrementally updates `table`. All job tables and the checkpoint are stored under `output`."""

    def __init__(self, output: str, table: BatchTable | PartitionedTable) -> None:
        self.output = output
        self.table = table

    @abstractmethod
    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the stored tables."""

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Resume from the checkpoint, triggering every `interval` or, if unset, with `availableNow`."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            stream_df.writeStream.foreachBatch(self._absorb_and_tidy_up)
            .option("checkpointLocation", files.join(self.output, "checkpoint"))
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all input that has arrived since the last run and return the table."""
        self.start(stream_df).awaitTermination()
        return self.table.read()

    def _absorb_and_tidy_up(self, batch_df: DataFrame, batch_id: int) -> None:
        with temporary_tables():
            self.absorb(batch_df, batch_id)
