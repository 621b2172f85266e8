"""Streaming aggregations over the feed, each materialized to a table.

Messages can arrive weeks late and must all be counted, so there is no watermark and state is never evicted.
To limit state size, messages are projected to a few columns before any stateful operation.
"""

from __future__ import annotations

from abc import abstractmethod

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    expr,
    inline,
    lag,
    max_by,
    struct,
    when,
)
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from titlemill.catalog import cleaning
from titlemill.catalog.audit import count_placeholder_cells
from titlemill.functions.dates import parse_date
from titlemill.functions.text import list_entries
from titlemill.jobs.incremental import IncrementalCounts
from titlemill.operators.frames import normalize_columns
from titlemill.operators.ranking import keep_first, top_per_group
from titlemill.sources.scratch import ScratchTable, create_scratch_dir
from titlemill.sources.versioned import VersionedTable
from titlemill.streaming.job import StreamJob
from titlemill.streaming.merges import MergeJob


class AggregateJob(StreamJob):
    """Runs a stateful aggregation in update mode and upserts the groups updated by each micro-batch."""

    SCHEMA: str
    KEYS: tuple[str, ...]

    def __init__(self, spark: SparkSession, base_dir: str):
        super().__init__(spark, base_dir)
        self.table = VersionedTable(spark, f"{base_dir}/table", self.SCHEMA, self.KEYS)

    def result(self) -> DataFrame:
        return self.table.read()

    @abstractmethod
    def _aggregate(self, feed: DataFrame) -> DataFrame:
        """Build the streaming aggregation, with columns matching ``SCHEMA``."""

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        if not self.table.commit_changes(batch_df, batch_id):
            _advance_state(batch_df)

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        return (
            self._aggregate(stream)
            .writeStream.outputMode("update")
            .foreachBatch(self._store)
        )


class NewTitlesJob(AggregateJob):
    """Reports show IDs missing from the catalog, with the first message and message count for each."""

    SCHEMA = "show_id string, message_id bigint, received_at timestamp_ntz, type string, title string, messages bigint"
    KEYS = ("show_id",)

    def __init__(self, spark: SparkSession, base_dir: str, catalog: DataFrame):
        super().__init__(spark, base_dir)
        self._catalog = catalog
        self._known_ids = VersionedTable(
            spark, create_scratch_dir(spark, "known-ids"), "show_id string", self.KEYS
        )

    def _aggregate(self, feed: DataFrame) -> DataFrame:
        columns = ["received_at", "message_id", "type", "title"]
        messages = _deduplicate_messages(
            cleaning.standardize(feed)
            .dropna(subset="show_id")
            .select("show_id", *columns)
        )
        agg_df = messages.groupBy("show_id").agg(
            F.min(struct(*columns)).alias("first"), count("*").alias("messages")
        )
        return agg_df.select("show_id", "first.*", "messages")

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        # The first batch after startup writes a sorted snapshot of catalog IDs; each batch looks up only its own keys.
        self._known_ids.commit_snapshot(self._catalog.select("show_id").distinct(), 0)
        updates = ScratchTable(batch_df, "changed-ids")
        known_ids = self._known_ids.lookup(updates.rows)
        self.table.commit_changes(
            updates.rows.join(known_ids, "show_id", "left_anti"), batch_id
        )
        updates.drop()


class DailyQualityJob(AggregateJob):
    """Counts missing IDs, placeholder values, unparseable dates and late-arriving messages by change date."""

    SCHEMA = "day date, messages bigint, missing_ids bigint, null_dates bigint, unknown_cells bigint, late_messages bigint"
    KEYS = ("day",)
    LATE_AFTER = "24 hours"

    def _aggregate(self, feed: DataFrame) -> DataFrame:
        records = cleaning.standardize(
            normalize_columns(feed).withColumn(
                "unknown_cells", count_placeholder_cells()
            )
        )
        quality_checks = records.select(
            "message_id",
            "unknown_cells",
            coalesce("changed_at", "received_at").cast("date").alias("day"),
            col("show_id").isNull().alias("no_id"),
            parse_date("date_added").isNull().alias("no_date"),
            expr(f"received_at > changed_at + INTERVAL {self.LATE_AFTER}").alias(
                "late"
            ),
        )
        by_day = _deduplicate_messages(quality_checks).groupBy("day")
        return by_day.agg(
            count("*").alias("messages"),
            count_if("no_id").alias("missing_ids"),
            count_if("no_date").alias("null_dates"),
            F.sum("unknown_cells").alias("unknown_cells"),
            count_if("late").alias("late_messages"),
        )


class TrendingGenresJob(MergeJob):
    """Ranks genres by distinct count of changed titles, over four-week sliding windows starting each Thursday.

    A state table tracks the (window, genre, title) keys already seen. Only new keys are inserted into it and
    added to the stored counts.
    """

    # Spark aligns windows to the Unix epoch, 1970-01-01, which was a Thursday.
    WINDOW = "28 days"
    SLIDE = "7 days"
    GENRES_SHOWN = 5

    def __init__(self, spark: SparkSession, base_dir: str):
        super().__init__(spark, base_dir)
        self.counts = IncrementalCounts(
            spark, f"{base_dir}/counts", "window_start date, genre string"
        )
        schema = "window_start date, genre string, show_id string"
        self.seen = VersionedTable(
            spark, f"{base_dir}/seen", schema, [*self.counts.keys, "show_id"]
        )

    def result(self) -> DataFrame:
        top_genres = top_per_group(
            self.counts.read(),
            ["window_start"],
            [desc("count"), "genre"],
            self.GENRES_SHOWN,
        )
        return top_genres.select(
            "window_start", "position", "genre", col("count").alias("titles")
        )

    def merge(self, messages: DataFrame, version: int) -> None:
        window = F.window("changed_at", self.WINDOW, self.SLIDE)
        batch_keys = (
            cleaning.standardize(messages)
            .dropna(subset=["show_id", "changed_at"])
            .select(
                "show_id",
                "changed_at",
                explode(list_entries("listed_in")).alias("genre"),
            )
            .select(window.start.cast("date").alias("window_start"), "genre", "show_id")
            .distinct()
        )
        self.seen.commit_changes(
            batch_keys.join(self.seen.lookup(batch_keys), self.seen.keys, "left_anti"),
            version,
        )
        self.counts.apply(
            self.seen.changes(version).groupBy(*self.counts.keys).count(), version
        )


class EditSessionsJob(AggregateJob):
    """Sessionizes each title's corrections, ending a session after an inactivity gap longer than ``GAP``.

    The stream aggregates messages by title and slot (a tumbling window of length ``GAP``), so a slot never spans
    two sessions. The table stores slots and sessions per title and day, and each batch recomputes only the
    affected days. This splits hot keys by day and leaves ``result`` to merge only the sessions near midnight.
    """

    _SPAN = "first_change timestamp_ntz, last_change timestamp_ntz, messages bigint, final_message_id bigint"
    SCHEMA = f"show_id string, day date, slots array<struct<slot timestamp_ntz, {_SPAN}>>, sessions array<struct<{_SPAN}>>"
    KEYS = ("show_id", "day")
    GAP = "30 minutes"

    def result(self) -> DataFrame:
        sessions = self.table.read().select("show_id", inline("sessions"))
        gap = expr(f"INTERVAL {self.GAP}")
        near_midnight = (col("first_change") - gap).cast("date") < (
            col("last_change") + gap
        ).cast("date")
        return sessions.filter(~near_midnight).unionByName(
            self._chain(sessions.filter(near_midnight), ["show_id"])
        )

    def _aggregate(self, feed: DataFrame) -> DataFrame:
        messages = _deduplicate_messages(
            cleaning.standardize(feed)
            .select("message_id", "show_id", "changed_at")
            .dropna()
        )
        slots = messages.groupBy("show_id", F.window("changed_at", self.GAP)).agg(
            F.min("changed_at").alias("first_change"),
            F.max("changed_at").alias("last_change"),
            count("*").alias("messages"),
            F.max(struct("changed_at", "message_id"))["message_id"].alias(
                "final_message_id"
            ),
        )
        window_start = col("window.start")
        return slots.withColumns(
            {"slot": window_start, "day": window_start.cast("date")}
        ).drop("window")

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        keys = list(self.KEYS)
        span_cols = StructType.fromDDL(self._SPAN).names
        updates = ScratchTable(batch_df, "changed-slots")
        existing_slots = self.table.lookup(updates.rows).select(*keys, inline("slots"))
        slots = keep_first(
            updates.rows.unionByName(existing_slots),
            [*keys, "slot"],
            [desc("messages")],
        )
        daily_slots = slots.groupBy(keys).agg(
            collect_list(struct("slot", *span_cols)).alias("slots")
        )
        sessions = (
            self._chain(slots, keys)
            .groupBy(keys)
            .agg(collect_list(struct(*span_cols)).alias("sessions"))
        )
        self.table.commit_changes(daily_slots.join(sessions, keys), batch_id)
        updates.drop()

    def _chain(self, spans: DataFrame, keys: list[str]) -> DataFrame:
        """Merge each key's consecutive time spans into one session when they are at most ``GAP`` apart."""
        window_spec = Window.partitionBy(keys).orderBy("first_change")
        within_gap = col("first_change") <= lag("last_change").over(window_spec) + expr(
            f"INTERVAL {self.GAP}"
        )
        flagged_spans = spans.withColumn("opens", when(within_gap, 0).otherwise(1))
        sessions = flagged_spans.withColumn(
            "session", F.sum("opens").over(window_spec)
        ).groupBy(*keys, "session")
        return sessions.agg(
            F.min("first_change").alias("first_change"),
            F.max("last_change").alias("last_change"),
            F.sum("messages").alias("messages"),
            max_by("final_message_id", "last_change").alias("final_message_id"),
        ).drop("session")


def _deduplicate_messages(messages: DataFrame) -> DataFrame:
    """Deduplicate by ``message_id`` within and across batches, since delivery is at-least-once."""
    return messages.dropDuplicates(["message_id"])


def _advance_state(batch_df: DataFrame) -> None:
    """Force evaluation of a replayed batch. It is already committed, but must still run to update streaming state."""
    batch_df.write.format("noop").mode("append").save()
