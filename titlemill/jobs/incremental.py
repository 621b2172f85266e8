"""Incremental updates to stored tables. All of these jobs are idempotent."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_first, col, lit, when
from pyspark.sql.types import LongType, StringType, StructType, TimestampNTZType

from titlemill.catalog import changes, cleaning
from titlemill.jobs.steps import load_summaries
from titlemill.operators.frames import empty_frame
from titlemill.operators.joins import broadcast_if_small
from titlemill.operators.merging import (
    Precedence,
    apply_count_deltas,
    select_upsert_rows,
)
from titlemill.operators.ranking import keep_first
from titlemill.schema import INGEST_SEQ, TITLE_COLUMNS, TITLE_SCHEMA, build_schema
from titlemill.sources.scratch import ScratchTable
from titlemill.sources.versioned import VersionedTable
from titlemill.sources.warehouse import TITLES, Warehouse

LATEST_CHANGE = Precedence(("changed_at", "message_id"), highest_wins=True)

# Warehouse table that records the last message applied to each title upserted from the feed.
TITLE_CHANGES = "title_changes"
_CHANGE_SCHEMA = build_schema(
    show_id=StringType(),
    action=StringType(),
    message_id=LongType(),
    changed_at=TimestampNTZType(),
)


def append_new_titles(
    raw: DataFrame, source: str, warehouse: Warehouse, as_of_year: int | None = None
) -> None:
    """Append titles whose IDs are not yet in the warehouse, recording their ``source`` and ``ingest_seq``.

    Existing IDs sort first during deduplication, so a single shuffle removes both duplicates within
    the export and titles already stored. The summaries are published together with the new titles.
    """
    records = cleaning.standardize(raw)
    table_exists = TITLES in warehouse.table_names()
    if table_exists:
        records = records.unionByName(
            warehouse.table(TITLES).select("show_id"), allowMissingColumns=True
        )
    new_rows = keep_first(records, ["show_id"], [asc_nulls_first(INGEST_SEQ)]).filter(
        col(INGEST_SEQ).isNotNull()
    )
    titles = cleaning.enrich(new_rows, as_of_year).select(
        *TITLE_COLUMNS, lit(source).alias("source"), INGEST_SEQ
    )
    with warehouse.loading():
        if table_exists:
            warehouse.append_titles(titles, keep=[TITLE_CHANGES])
        else:
            warehouse.replace_titles(titles)
        load_summaries(warehouse)
    warehouse.register_views()


def title_changes(warehouse: Warehouse) -> DataFrame:
    """Return the last ``action`` and feed message applied to each title since the warehouse was loaded."""
    if TITLE_CHANGES in warehouse.table_names():
        return warehouse.table(TITLE_CHANGES)
    return empty_frame(warehouse.spark, _CHANGE_SCHEMA)


def upsert_titles(
    messages: DataFrame, warehouse: Warehouse, as_of_year: int | None = None
) -> int:
    """Upsert the latest feed message for each title into the warehouse and return the number of titles changed.

    The main table is rewritten and published together with its summaries. Late-arriving changes never
    overwrite newer ones, and no-op batches skip the write. For frequent merges, use ``LiveCatalog``.
    """
    incoming = cleaning.standardize(messages).dropna(subset="show_id")
    titles = warehouse.table(TITLES)
    prior_changes = title_changes(warehouse)
    upsert_rows = select_upsert_rows(
        incoming, prior_changes, "show_id", LATEST_CHANGE
    ).drop("replaced")
    upserts = ScratchTable(cleaning.enrich(upsert_rows, as_of_year), "winners")
    if upserts.count:
        ids = broadcast_if_small(upserts.select("show_id"))
        updated = titles.join(ids, "show_id", "left_semi").select(
            "show_id", lit("updated").alias("action")
        )
        new_changes = upserts.rows.join(updated, "show_id", "left").fillna(
            "inserted", "action"
        )

        def merge_rows(target: DataFrame, source: DataFrame) -> DataFrame:
            return target.join(ids, "show_id", "left_anti").unionByName(
                source.to(target.schema)
            )

        with warehouse.loading():
            warehouse.replace_titles(merge_rows(titles, upserts.rows))
            warehouse.replace_tables(
                {TITLE_CHANGES: lambda: merge_rows(prior_changes, new_changes)}
            )
            load_summaries(warehouse)
    upserts.drop()
    warehouse.register_views()
    return upserts.count


class LiveCatalog:
    """A versioned table of cleaned titles, upserted with the latest change from the feed.

    A merge writes only the changed titles. Each title stores the ``message_id`` and ``changed_at`` of
    its last applied message, so late-arriving changes never overwrite newer ones.
    """

    # Columns whose previous values are retained on update, so that their group counts can be decremented.
    REMEMBERED = ("type", "rating")

    def __init__(self, spark: SparkSession, folder: str, as_of_year: int | None = None):
        metadata_schema = build_schema(
            action=StringType(),
            message_id=LongType(),
            changed_at=TimestampNTZType(),
            replaced=StructType([TITLE_SCHEMA[name] for name in self.REMEMBERED]),
        )
        self.table = VersionedTable(
            spark, folder, StructType([*TITLE_SCHEMA, *metadata_schema]), ["show_id"]
        )
        self._as_of_year = as_of_year

    def initialize(self, raw: DataFrame) -> None:
        """Clean an export and commit it as version 0, unless the table is already initialized."""
        if self.table.latest_version() is None:
            titles = cleaning.clean_titles(raw, self._as_of_year, ids_first=True)
            self.table.commit_snapshot(titles.withColumn("action", lit("kept")), 0)

    def merge(self, messages: DataFrame, version: int | None = None) -> DataFrame:
        """Upsert feed messages as ``version`` (default: the next version) and return the changed titles."""
        if version is None:
            version = (self.table.latest_version() or 0) + 1
        incoming = cleaning.standardize(messages).dropna(subset="show_id")
        upserts = select_upsert_rows(
            incoming,
            self.table.lookup(incoming),
            "show_id",
            LATEST_CHANGE,
            self.REMEMBERED,
        )
        action = when(col("replaced").isNull(), "inserted").otherwise("updated")
        self.table.commit_changes(
            cleaning.enrich(upserts, self._as_of_year).withColumn("action", action),
            version,
        )
        return self.table.changes(version)


class IncrementalCounts:
    """A persisted ``count`` per group, updated with signed deltas. Each version is applied exactly once."""

    def __init__(self, spark: SparkSession, folder: str, key_schema: str):
        self.keys = StructType.fromDDL(key_schema).fieldNames()
        self.table = VersionedTable(
            spark, folder, f"{key_schema}, count bigint", self.keys
        )

    def read(self) -> DataFrame:
        """Return the current counts. Groups with a zero count are omitted."""
        return self.table.read()

    def has_applied(self, version: int) -> bool:
        """Return whether this version has already been applied."""
        latest = self.table.latest_version()
        return latest is not None and latest >= version

    def apply(self, deltas: DataFrame, version: int) -> DataFrame:
        """Apply the deltas unless this version is already committed, and return the counts at that version."""
        return self.table.commit_snapshot(
            apply_count_deltas(self.read(), deltas, self.keys), version
        )


class SummaryCounts(IncrementalCounts):
    """The full counts underlying the summary tables, updated incrementally between exports."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder, "summary string, label string")

    def initialize(self, raw: DataFrame) -> DataFrame:
        """Compute counts for a full export and commit them as version 0."""
        return self.table.commit_snapshot(
            changes.compute_summary_counts(cleaning.clean_titles(raw)), 0
        )

    def refresh(self, prior: DataFrame, current: DataFrame, version: int) -> DataFrame:
        """Update the counts with the deltas between the ``prior`` and ``current`` exports."""
        return self.apply(changes.compute_summary_deltas(prior, current), version)
