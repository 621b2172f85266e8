"""Streaming ingestion of JSON Lines files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, count_if, lit, nullif
from pyspark.sql.streaming import DataStreamWriter

from titlemill.operators.frames import empty_frame
from titlemill.schema import LINES_SCHEMA, UNKNOWN
from titlemill.sources import filesystem, lines
from titlemill.sources.quarantine import OUTCOME, QuarantineResult, with_outcome
from titlemill.streaming.job import StreamJob


class JsonIngest(StreamJob):
    """Appends valid records to a raw table and quarantines invalid lines with their text and rejection reason.

    Both outputs are partitions of one file sink, so each micro-batch commits to both atomically and exactly once.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._records = f"{folder}/records"

    def records(self) -> QuarantineResult:
        """Return the accepted and quarantined records ingested so far."""
        empty_df = _parse_with_outcome(empty_frame(self.spark, LINES_SCHEMA))
        if not filesystem.exists(self.spark, self._records):
            return QuarantineResult(empty_df)
        return QuarantineResult(
            self.spark.read.schema(empty_df.schema).parquet(self._records)
        )

    def result(self) -> DataFrame:
        """Return line counts by status and the number of distinct accepted ids for each input file."""
        status = col("status")
        grouped_by_file = self.records().all_rows.groupBy("file_name")
        return grouped_by_file.agg(
            count("*").alias("lines"),
            count_if(status == lines.OK).alias("accepted"),
            count_if(status == lines.MALFORMED).alias("malformed"),
            count_if(status == lines.BAD_YEAR).alias("bad_year"),
            count_distinct(nullif("show_id", lit(UNKNOWN))).alias("distinct_ids"),
        )

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return (
            _parse_with_outcome(stream_df)
            .writeStream.format("parquet")
            .partitionBy(OUTCOME)
            .option("path", self._records)
        )


def _parse_with_outcome(lines_df: DataFrame) -> DataFrame:
    return with_outcome(lines.parse_json(lines_df), lines.is_valid_record())
