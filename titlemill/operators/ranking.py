"""Deduplication, top-N ranking and percent-of-total operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from titlemill.functions.columns import ColumnOrName
from titlemill.functions.ratios import percent


def validate_limit(limit: int | None) -> None:
    """Raise ``ValueError`` unless ``limit`` is a non-negative integer or None (no limit)."""
    if limit is not None and (
        isinstance(limit, bool) or not isinstance(limit, int) or limit < 0
    ):
        raise ValueError(f"a limit must be a whole number of at least 0, not {limit!r}")


def top_groups(
    df: DataFrame, metric_col: str, label_col: str, limit: int | None = None
) -> DataFrame:
    """Return the top groups by descending ``metric_col``, breaking ties by ascending ``label_col``, nulls first."""
    validate_limit(limit)
    sorted_df = df.orderBy(desc(metric_col), label_col)
    return sorted_df if limit is None else sorted_df.limit(limit)


def top_per_group(
    df: DataFrame,
    keys: Sequence[ColumnOrName],
    order_by: Sequence[ColumnOrName],
    limit: int,
    rank_col: str = "position",
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with a 1-based row number in ``rank_col``.

    Spark applies the limit within each task before the shuffle, so even a heavily skewed group
    shuffles only ``limit`` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= limit)


def keep_first(
    df: DataFrame, keys: Sequence[ColumnOrName], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the first row by ``order_by``. Null keys form one group.

    Requires a single shuffle, which includes only the columns used downstream.
    """
    return top_per_group(df, keys, order_by, 1, "_rank").drop("_rank")


def with_percent_of_total(
    df: DataFrame, count_col: str, decimals: int, output_col: str
) -> DataFrame:
    """Add each group's percentage of the total. The total is a scalar subquery that reuses the input's shuffle."""
    with_total_df = df.withColumn(output_col, df.agg(F.sum(count_col)).scalar())
    return with_total_df.withColumn(
        output_col, percent(count_col, output_col, decimals)
    )
