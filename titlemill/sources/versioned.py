"""Merge-on-read Parquet tables that support upserts by key without a full rewrite."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr, lit, xxhash64
from pyspark.sql.types import LongType, StructField, StructType

from titlemill.operators.frames import empty_frame, union_all
from titlemill.operators.joins import join_null_safe
from titlemill.operators.ranking import keep_first
from titlemill.sources import datasets, filesystem

# Number of change segments at one level that are compacted into one segment at the next. This keeps both
# write amplification and the number of segments per read logarithmic.
COMPACTION_THRESHOLD = 8

# Maximum number of keys to push down to the Parquet reader, which skips pages that contain none of them.
MAX_PUSHDOWN_KEYS = 10_000

# Snapshots and compacted segments are sorted by this key hash, so each key falls in one page of one file.
_KEY_HASH = "_key_hash"


class _Segment(NamedTuple):
    """A dataset covering versions ``first`` to ``last``: a snapshot, or changes compacted ``level`` times."""

    kind: str
    first: int
    last: int
    level: int = 0

    @property
    def name(self) -> str:
        return "_".join(map(str, self))


_SNAPSHOT = "snapshot"
_CHANGES = "changes"


class VersionedTable:
    """A table with one row per key, stored as a snapshot followed by versioned change segments.

    A version is committed once its marker file exists, and is then immutable. A crash therefore leaves
    the previous version current, and commits are idempotent, so a restarted stream can replay them.
    Only one job may commit changes at a time. Only ``compact`` rewrites the snapshot.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType | str,
        keys: Sequence[str],
    ):
        self.spark = spark
        self.folder = folder
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.keys = list(keys)
        self._made: set[_Segment] = set()

    def latest_version(self) -> int | None:
        """Return the highest committed version, or None if there are no commits."""
        return max((segment.last for segment in self._parts()), default=None)

    def commit_snapshot(self, df: DataFrame, version: int) -> DataFrame:
        """Replace the table's contents with ``df``, and return that version as stored."""
        segment = _Segment(_SNAPSHOT, version, version)
        self._commit(df, segment)
        return self._read(segment)

    def commit_changes(self, df: DataFrame, version: int) -> bool:
        """Upsert ``df``, which must have unique keys. Return False if the version was already committed."""
        committed = self._commit(df, _Segment(_CHANGES, version, version))
        while (
            len(recent := self._live_parts()[1][-COMPACTION_THRESHOLD:])
            == COMPACTION_THRESHOLD
            and recent[0].level == recent[-1].level
        ):
            compacted_segment = _Segment(
                _CHANGES, recent[0].first, recent[-1].last, recent[0].level + 1
            )
            self._commit(self._latest_changes(recent), compacted_segment)
        return committed

    def changes(self, version: int) -> DataFrame:
        """Return the rows that ``commit_changes`` wrote for this version."""
        return self._read(_Segment(_CHANGES, version, version))

    def read(self) -> DataFrame:
        """Return the current rows. While the changes are small, the snapshot is scanned without a shuffle."""
        return self._merged(*self._live_parts())

    def lookup(self, df: DataFrame) -> DataFrame:
        """Return the current rows for the keys in ``df``. Small key sets are pushed down to skip Parquet pages."""
        keys_df = df.select(*self.keys).distinct()
        hashes = [
            str(row[0])
            for row in keys_df.select(xxhash64(*self.keys))
            .limit(MAX_PUSHDOWN_KEYS + 1)
            .collect()
        ]
        predicate = (
            f"{_KEY_HASH} IN ({', '.join(hashes)})"
            if 0 < len(hashes) <= MAX_PUSHDOWN_KEYS
            else str(bool(hashes))
        )
        return join_null_safe(
            self._merged(*self._live_parts(), expr(predicate)),
            keys_df,
            self.keys,
            "left_semi",
        )

    def compact(self, *columns: Column) -> tuple[DataFrame, DataFrame]:
        """Compact all changes into a new snapshot. Return the latest version as read before and after compaction.

        If ``columns`` are given, both results contain only the keys and those columns, computed before any shuffle.
        """

        def project(df: DataFrame) -> DataFrame:
            return df.select(*self.keys, *columns) if columns else df

        snapshot, changes = self._live_parts()
        snapshot_df = self._merged(snapshot, [])
        if not changes:
            return project(snapshot_df), project(snapshot_df)
        changes_df = self._latest_changes(changes)
        segment = _Segment(_SNAPSHOT, changes[-1].last, changes[-1].last)
        self._store(self._overlaid_in_order(snapshot_df, changes_df), segment)
        return self._overlaid(project(snapshot_df), project(changes_df)), project(
            self._read(segment)
        )

    def drop_superseded(self) -> list[str]:
        """Delete this instance's segments that the latest snapshot supersedes. Return all superseded paths.

        Segments written by other jobs are left to the storage retention policy. The change segment at the
        snapshot's own version is retained, because a restarted stream reads it again.
        """
        snapshot = self._live_parts()[0]
        older_segments = [
            segment
            for segment in self._parts()
            if snapshot and segment.first < snapshot.last >= segment.last
        ]
        superseded = [
            segment
            for segment in older_segments
            if filesystem.exists(self.spark, self._path(segment))
        ]
        for segment in self._made.intersection(superseded):
            filesystem.remove(self.spark, self._path(segment))
        return [self._path(segment) for segment in superseded]

    def _merged(
        self,
        snapshot: _Segment | None,
        changes: list[_Segment],
        predicate: Column | None = None,
    ) -> DataFrame:
        if not changes:
            return (
                empty_frame(self.spark, self.schema)
                if snapshot is None
                else self._read(snapshot, predicate)
            )
        changes_df = self._latest_changes(changes, predicate)
        return (
            changes_df
            if snapshot is None
            else self._overlaid(self._read(snapshot, predicate), changes_df)
        )

    def _overlaid(self, snapshot_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        return join_null_safe(
            snapshot_df, changes_df.select(*self.keys), self.keys, "left_anti"
        ).unionByName(changes_df)

    def _overlaid_in_order(
        self, snapshot_df: DataFrame, changes_df: DataFrame
    ) -> DataFrame:
        """Upsert like ``_overlaid``, adding the key hash and sorting by it. The merge and sort share one shuffle."""
        combined_df = snapshot_df.withColumn("_layer", lit(1)).unionByName(
            changes_df.withColumn("_layer", lit(0))
        )
        partitioned_df = self._hashed(combined_df).repartitionByRange(_KEY_HASH)
        min_layer = F.min("_layer").over(Window.partitionBy(_KEY_HASH, *self.keys))
        merged_df = (
            partitioned_df.withColumn("_top", min_layer)
            .filter("_layer = _top")
            .drop("_layer", "_top")
        )
        return merged_df.sortWithinPartitions(_KEY_HASH)

    def _latest_changes(
        self, segments: list[_Segment], predicate: Column | None = None
    ) -> DataFrame:
        if len(segments) == 1:
            return self._read(segments[0], predicate)
        versioned_df = union_all(
            self._read(segment, predicate).withColumn("_version", lit(segment.last))
            for segment in segments
        )
        return keep_first(versioned_df, self.keys, [desc("_version")]).drop("_version")

    def _live_parts(self) -> tuple[_Segment | None, list[_Segment]]:
        """Return the latest snapshot and the fewest change segments covering all later versions, oldest first."""
        segments = self._parts()
        snapshot = max(
            (segment for segment in segments if segment.kind == _SNAPSHOT), default=None
        )
        changes = []
        covered_version = snapshot.last if snapshot else -1
        for segment in sorted(
            segments, key=lambda segment: (segment.first, -segment.last)
        ):
            if segment.kind == _CHANGES and segment.last > covered_version:
                changes.append(segment)
                covered_version = segment.last
        return snapshot, changes

    def _parts(self) -> list[_Segment]:
        marker_fields = (
            name.split("_")
            for name in filesystem.list_names(self.spark, f"{self.folder}/_committed")
        )
        return [_Segment(kind, *map(int, numbers)) for kind, *numbers in marker_fields]

    def _path(self, segment: _Segment) -> str:
        return f"{self.folder}/{segment.name}"

    def _hashed(self, df: DataFrame) -> DataFrame:
        return df.withColumn(_KEY_HASH, xxhash64(*self.keys))

    def _commit(self, df: DataFrame, segment: _Segment) -> bool:
        hashed_df = self._hashed(df.to(self.schema))
        should_sort = segment.kind == _SNAPSHOT or segment.level > 0
        return self._store(
            hashed_df.orderBy(_KEY_HASH) if should_sort else hashed_df, segment
        )

    def _store(self, hashed_df: DataFrame, segment: _Segment) -> bool:
        marker_path = f"{self.folder}/_committed/{segment.name}"
        if filesystem.exists(self.spark, marker_path):
            return False
        datasets.write_dataset(hashed_df, self.folder, segment.name)
        filesystem.write_text(self.spark, marker_path, "")
        self._made.add(segment)
        return True

    def _read(self, segment: _Segment, predicate: Column | None = None) -> DataFrame:
        storage_schema = StructType([*self.schema, StructField(_KEY_HASH, LongType())])
        df = datasets.read_dataset(
            self.spark, self.folder, segment.name, storage_schema
        )
        return (df if predicate is None else df.filter(predicate)).drop(_KEY_HASH)
