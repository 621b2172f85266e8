"""Base class for streaming jobs, with checkpointing and processing-time or available-now triggers."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


class StreamJob(ABC):
    """A streaming job that stores its tables and checkpoint under one folder.

    When restarted with the same folder, it resumes from the checkpoint without data loss or duplicates.
    Results do not depend on micro-batch boundaries or order.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def start(self, stream_df: DataFrame, interval: str = "1 minute") -> StreamingQuery:
        """Process new input at every ``interval`` until the returned query is stopped."""
        return self._checkpointed(stream_df).trigger(processingTime=interval).start()

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all available input, stop the query, and return ``result``."""
        query = self._checkpointed(stream_df).trigger(availableNow=True).start()
        try:
            query.awaitTermination()
        finally:
            query.stop()
        return self.result()

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output for the input processed so far, read from its stored tables."""

    @abstractmethod
    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Apply the job's transformations and configure its sink."""

    def _checkpointed(self, stream_df: DataFrame) -> DataStreamWriter:
        return self._writer(stream_df).option(
            "checkpointLocation", f"{self.folder}/_checkpoint"
        )
