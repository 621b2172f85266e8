"""Streaming upsert jobs that keep one message per title, which a later micro-batch can supersede.

The target table serves as the state: each micro-batch looks up its ids there and writes only changed rows.
A duplicate never takes precedence over its stored copy, so these jobs need not track processed message ids.
"""

from __future__ import annotations

from abc import abstractmethod

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from titlemill.catalog import cleaning
from titlemill.catalog.analyses import FIRST_CHARTED_YEAR
from titlemill.jobs.incremental import LiveCatalog, IncrementalCounts
from titlemill.operators.merging import (
    Precedence,
    compute_count_deltas,
    select_upsert_rows,
)
from titlemill.operators.ranking import with_percent_of_total
from titlemill.schema import (
    ENVELOPE_SCHEMA,
    MOVIE,
    TITLE_COLUMNS,
    TITLE_SCHEMA,
    TV_SHOW,
)
from titlemill.sources.versioned import VersionedTable
from titlemill.streaming.job import StreamJob

FIRST_RECEIVED = Precedence(("received_at", "message_id"), highest_wins=False)


class MergeJob(StreamJob):
    """Merges each micro-batch into versioned tables. Version 0 is reserved for the initial load."""

    @abstractmethod
    def merge(self, batch_df: DataFrame, version: int) -> None:
        """Apply one micro-batch idempotently: replaying the same version is a no-op."""

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return stream_df.writeStream.foreachBatch(
            lambda batch_df, batch_id: self.merge(batch_df, batch_id + 1)
        )


class CleanTitlesJob(MergeJob):
    """Deduplicates messages by ``show_id``, storing the earliest received as a cleaned title."""

    def __init__(self, spark: SparkSession, folder: str, as_of_year: int | None = None):
        super().__init__(spark, folder)
        schema = StructType([*TITLE_SCHEMA, *ENVELOPE_SCHEMA])
        self.titles = VersionedTable(spark, f"{folder}/titles", schema, ["show_id"])
        self._as_of_year = as_of_year

    def merge(self, batch_df: DataFrame, version: int) -> None:
        incoming_df = cleaning.standardize(batch_df)
        upserts_df = select_upsert_rows(
            incoming_df, self.titles.lookup(incoming_df), "show_id", FIRST_RECEIVED
        )
        self.titles.commit_changes(
            cleaning.enrich(upserts_df, self._as_of_year), version
        )

    def result(self) -> DataFrame:
        return self.titles.read().select(*TITLE_COLUMNS, "message_id")


class YearlyAdditionsJob(MergeJob):
    """Maintains counts of titles added per year. Each ``show_id`` is counted once, using its earliest message."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        group_ddl = "added_year int, type string"
        schema = f"show_id string, received_at timestamp_ntz, message_id bigint, {group_ddl}, replaced struct<{group_ddl}>"
        self.first_messages = VersionedTable(
            spark, f"{folder}/first_messages", schema, ["show_id"]
        )
        self.counts = IncrementalCounts(spark, f"{folder}/yearly_counts", group_ddl)

    def merge(self, batch_df: DataFrame, version: int) -> None:
        target = self.first_messages
        group_keys = self.counts.keys
        incoming_df = cleaning.standardize(batch_df)
        upserts_df = select_upsert_rows(
            incoming_df,
            target.lookup(incoming_df),
            "show_id",
            FIRST_RECEIVED,
            group_keys,
        )
        target.commit_changes(cleaning.enrich(upserts_df), version)
        self.counts.apply(
            compute_count_deltas(target.changes(version), group_keys), version
        )

    def result(self) -> DataFrame:
        def sum_additions(content_type: str) -> Column:
            return F.sum(when(col("type") == content_type, col("count")).otherwise(0))

        grouped_by_year = (
            self.counts.read()
            .filter(col("added_year") >= FIRST_CHARTED_YEAR)
            .groupBy("added_year")
        )
        return grouped_by_year.agg(
            F.sum("count").alias("total_added"),
            sum_additions(MOVIE).alias("movies_added"),
            sum_additions(TV_SHOW).alias("shows_added"),
        ).orderBy("added_year")


class LiveSummaryJob(MergeJob):
    """Applies corrections to a stored catalog and incrementally updates its counts by type and rating."""

    def __init__(self, spark: SparkSession, folder: str, as_of_year: int | None = None):
        super().__init__(spark, folder)
        self.catalog = LiveCatalog(spark, f"{folder}/titles", as_of_year)
        self.counts = IncrementalCounts(
            spark, f"{folder}/counts", "type string, rating string"
        )

    def initialize(self, raw_df: DataFrame) -> None:
        """Load the initial catalog and counts from a raw export. This is a no-op after a restart."""
        self.catalog.initialize(raw_df)
        self.counts.apply(
            self.catalog.table.read().groupBy(*self.counts.keys).count(), 0
        )

    def merge(self, batch_df: DataFrame, version: int) -> None:
        self.counts.apply(
            compute_count_deltas(
                self.catalog.merge(batch_df, version), self.counts.keys
            ),
            version,
        )

    def result(self) -> DataFrame:
        return with_percent_of_total(
            self.counts.read().withColumnRenamed("count", "titles"), "titles", 2, "pct"
        )
