"""Predicates and aggregations shared across reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    when,
    zeroifnull,
)

from titlemill.functions.durations import valid_length_or_null
from titlemill.functions.text import parse_leading_integer, list_entries
from titlemill.schema import MOVIE, NOT_AVAILABLE, TV_SHOW, UNKNOWN

_TITLE_COUNT_COLUMN = "_titles"


def preaggregate_titles(titles: DataFrame) -> DataFrame:
    """Count titles by their categorical columns. Reports grouped by any of these can use the result as input."""
    grouped = titles.groupBy(
        "type", "rating", "added_year", "added_month", "duration_category"
    )
    return grouped.agg(count("*").alias(_TITLE_COUNT_COLUMN))


def count_titles(titles: DataFrame, condition: Column | None = None) -> Column:
    """Return a title count expression for row-level or pre-aggregated input, optionally filtered by ``condition``."""
    row_weight = (
        col(_TITLE_COUNT_COLUMN) if _TITLE_COUNT_COLUMN in titles.columns else lit(1)
    )
    return zeroifnull(
        F.sum(row_weight if condition is None else when(condition, row_weight))
    )


def count_by_type(
    movies_alias: str = "movies", tv_shows_alias: str = "tv_shows"
) -> list[Column]:
    """Return aggregate expressions that count movies and TV shows, using the given aliases."""
    content_type = col("type")
    return [
        count_if(content_type == MOVIE).alias(movies_alias),
        count_if(content_type == TV_SHOW).alias(tv_shows_alias),
    ]


def is_credited(column_name: str) -> Column:
    """Check that a cleaned credit column is neither empty nor the default fill value."""
    return ~col(column_name).isin(NOT_AVAILABLE, "")


def title_join_key() -> Column:
    """Return ``show_id`` as a null-safe join key. Nulls map to the placeholder, which never collides with a real ID."""
    return coalesce("show_id", lit(UNKNOWN))


def count_titles_per_entry(
    list_counts: DataFrame, list_column: str, entry_column: str, *keys: str
) -> DataFrame:
    """Explode ``list_column`` and sum the per-list ``count`` into ``titles``, grouped by entry and ``keys``.

    Country and genre lists are highly repetitive, so pre-aggregating them avoids most of the string splitting.
    """
    entries = list_counts.select(
        explode(list_entries(list_column)).alias(entry_column), *keys, "count"
    )
    return entries.groupBy(entry_column, *keys).agg(F.sum("count").alias("titles"))


def with_length(titles: DataFrame, output_column: str) -> DataFrame:
    """Add the duration in minutes (movies) or seasons (TV shows); null if missing, unparseable or out of range."""
    return titles.withColumn(
        output_column, parse_leading_integer("duration")
    ).withColumn(output_column, valid_length_or_null(output_column))
