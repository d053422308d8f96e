"""Base class for the streaming jobs.

Chain data can arrive days late and must never be dropped, so there is no watermark, and state
keyed by event or day would grow unbounded in Spark's state store. State is kept in the target
table instead: each micro-batch is reduced and merged into the affected partitions. Spark replays
an unfinished batch with the same batch ID, and the tables apply each batch ID only once.
"""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery


class StreamJob(ABC):
    """A streaming job that maintains tables under ``folder`` and resumes from its checkpoint."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Return the single stream whose micro-batches are passed to ``absorb``.

        Apply filters and projections here, so they can be pushed down to the file scan.
        """
        (stream_df,) = streams
        return stream_df

    @abstractmethod
    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the target tables. Must be idempotent."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's output table."""

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with trigger interval ``every``, or process available files and stop."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self.prepare(*streams)
            .writeStream.foreachBatch(self._take)
            .option("checkpointLocation", f"{self.folder}/offsets")
            .trigger(**trigger)
            .start()
        )

    def _take(self, batch_df: DataFrame, batch_id: int) -> None:
        """Cache and process a batch. Caching avoids rescans and gives the planner its true size."""
        batch_df.persist().count()
        try:
            self.absorb(batch_df, batch_id)
        finally:
            batch_df.unpersist()

    def catch_up(self, *streams: DataFrame) -> DataFrame:
        """Process all available data and return the result."""
        self.start(*streams).awaitTermination()
        return self.result()
