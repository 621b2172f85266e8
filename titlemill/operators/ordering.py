"""Row numbers and lag/lead values over data too large to sort in a single task.

A plain window sends a whole group, or the whole table, to one task. These operators instead range-partition
the rows evenly, compute within each partition, and use small aggregates to correct for partition boundaries.
The boundaries come from sampling, so the partitioned rows are materialized before anything is counted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from titlemill.sources.scratch import ScratchTable, checkpoint

_SLICE = "_slice"


def number_rows(rows: DataFrame, order: Sequence[str], output_column: str) -> DataFrame:
    """Prepend a column of zero-based row numbers, assigned in ascending ``order`` with nulls first."""
    sorted_df = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    partitioned_df = checkpoint(
        sorted_df.withColumns(
            {_SLICE: spark_partition_id(), "_id": monotonically_increasing_id()}
        )
    )
    sizes_df = partitioned_df.groupBy(_SLICE).agg(
        count("*").alias("rows"), F.min("_id").alias("first_id")
    )
    rows_before = F.sum("rows").over(Window.orderBy(_SLICE)) - col("rows")
    # Safe to broadcast: one row per partition, regardless of table size.
    offsets_df = broadcast(
        sizes_df.select(_SLICE, (rows_before - col("first_id")).alias("_shift"))
    )
    return partitioned_df.join(offsets_df, _SLICE).select(
        (col("_id") + col("_shift")).alias(output_column), *rows.columns
    )


class OrderedGroups:
    """Rows grouped by a non-null ``key``, in an ascending ``order`` that has no ties within a group."""

    def __init__(self, rows: DataFrame, key: str, order: Sequence[str]):
        self._key, self._order = key, list(order)
        partitioned_df = rows.repartitionByRange(key, *order).withColumn(
            _SLICE, spark_partition_id()
        )
        self.rows = ScratchTable(partitioned_df, "slices").rows

    def with_neighbours(self, rows: DataFrame, column: str) -> DataFrame:
        """Add per-group window columns to ``rows``, which must be ``self.rows`` or a subset of it.

        Sets ``position`` (one-based), ``group_size``, and the lag and lead of ``column`` as ``previous``
        and ``following``, which are null for a group's first and last row respectively.
        """
        local_window = Window.partitionBy(self._key, _SLICE).orderBy(*self._order)
        unbounded_window = local_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        windowed_df = rows.withColumns(
            {
                "position": row_number().over(local_window),
                "group_size": count("*").over(unbounded_window),
                "previous": lag(column).over(local_window),
                "following": lead(column).over(local_window),
            }
        )
        position = col("position")
        size = col("group_size")
        joined_df = windowed_df.join(
            broadcast(self._across_cuts(rows, column)), [self._key, _SLICE], "left"
        )
        return joined_df.withColumns(
            {
                "position": position + coalesce("_rows_before", lit(0)),
                "group_size": coalesce("_group_rows", size),
                "previous": when(position == 1, col("_before")).otherwise(
                    col("previous")
                ),
                "following": when(position == size, col("_after")).otherwise(
                    col("following")
                ),
            }
        ).drop("_rows_before", "_group_rows", "_before", "_after")

    def _across_cuts(self, rows: DataFrame, column: str) -> DataFrame:
        """Return row counts and boundary values for groups that span partitions, at most two rows per partition."""
        boundary_keys_df = (
            self.rows.groupBy(_SLICE)
            .agg(F.max(self._key).alias(self._key))
            .select(self._key)
        )
        sort_key = struct(*self._order)
        partition_stats_df = (
            rows.join(broadcast(boundary_keys_df), self._key, "left_semi")
            .groupBy(self._key, _SLICE)
            .agg(
                count("*").alias("rows"),
                min_by(column, sort_key).alias("head"),
                max_by(column, sort_key).alias("tail"),
            )
        )
        group_window = Window.partitionBy(self._key)
        ordered_window = group_window.orderBy(_SLICE)
        return partition_stats_df.select(
            self._key,
            _SLICE,
            (F.sum("rows").over(ordered_window) - col("rows")).alias("_rows_before"),
            F.sum("rows").over(group_window).alias("_group_rows"),
            lag("tail").over(ordered_window).alias("_before"),
            lead("head").over(ordered_window).alias("_after"),
        )
