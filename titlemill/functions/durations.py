"""Bucketing and validation of movie runtimes and TV show season counts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, expr, lit, when

from titlemill.functions.columns import ColumnOrName, as_column
from titlemill.schema import MOVIE, TV_SHOW, UNKNOWN

# Runtimes outside this range are treated as data entry errors.
MIN_MINUTES = 1
MAX_MINUTES = 999

# All categories returned by ``length_category``.
LENGTH_CATEGORIES = (
    *("Short Film", "Standard", "Long Film", "Epic"),
    *("Mini-Series", "Short Series", "Medium Series", "Long-Running"),
    UNKNOWN,
)


def length_category(
    type_column: str, length_column: str, other_label: str | None = UNKNOWN
) -> Column:
    """Return a title's duration category, given the names of its type and length columns.

    Length is in minutes for movies and seasons for TV shows. A null length maps to ``Unknown``,
    and a non-null length for any other content type maps to ``other_label``.
    """
    category_sql = f"""CASE
        WHEN {length_column} IS NULL THEN '{UNKNOWN}'
        WHEN {type_column} = '{MOVIE}' THEN CASE
            WHEN {length_column} < 60 THEN 'Short Film'
            WHEN {length_column} < 100 THEN 'Standard'
            WHEN {length_column} < 150 THEN 'Long Film'
            ELSE 'Epic'
        END
        WHEN {type_column} = '{TV_SHOW}' THEN CASE
            WHEN {length_column} = 1 THEN 'Mini-Series'
            WHEN {length_column} <= 3 THEN 'Short Series'
            WHEN {length_column} <= 6 THEN 'Medium Series'
            ELSE 'Long-Running'
        END
    END"""
    return coalesce(expr(category_sql), lit(other_label))


def valid_length_or_null(length: ColumnOrName) -> Column:
    """Return the length as an integer if it is within the valid range, otherwise null."""
    length = as_column(length)
    return when(length.between(MIN_MINUTES, MAX_MINUTES), length).cast("int")
