"""Exact quantiles for low-cardinality columns, such as years or minutes.

Pre-aggregating by value produces a small histogram per group, regardless of the group's row count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when


def cumulative_counts(
    histogram_df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Add the running and total counts for ``quantile`` to a histogram of ``keys``, ``value_col`` and ``count``."""
    window = Window.partitionBy(*keys)
    return histogram_df.withColumns(
        {
            "_at_or_below": F.sum("count").over(window.orderBy(value_col)),
            "_total": F.sum("count").over(window),
        }
    )


def quantile(value_col: str, percent: int) -> Column:
    """Aggregate ``cumulative_counts`` output to the lowest value whose cumulative share is at least ``percent``."""
    return F.min(
        when(col("_at_or_below") * 100 >= col("_total") * percent, col(value_col))
    )
