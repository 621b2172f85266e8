"""Aggregations that build the five warehouse summary tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode

from titlemill.catalog.measures import count_by_type, count_titles
from titlemill.functions.text import split_list
from titlemill.operators.frames import filter_not_null
from titlemill.operators.ranking import top_groups
from titlemill.schema import NOT_AVAILABLE

SUMMARY_LIMIT = 20


def by_year(titles: DataFrame) -> DataFrame:
    """Count additions per year. ``total_content`` excludes null IDs; the per-type counts include them."""
    grouped = filter_not_null(titles, "added_year").groupBy("added_year")
    return grouped.agg(
        count("show_id").alias("total_content"), *count_by_type()
    ).orderBy("added_year")


def by_country(titles: DataFrame, limit: int | None = SUMMARY_LIMIT) -> DataFrame:
    """Return the top countries by title count. Co-productions count toward each listed country."""
    counts = count_list_entries(
        titles, "country", "country", exclude=(NOT_AVAILABLE, "")
    )
    return top_groups(counts, "count", "country", limit).withColumnRenamed(
        "count", "content_count"
    )


def by_rating(titles: DataFrame, limit: int | None = None) -> DataFrame:
    """Count titles per audience rating."""
    return top_groups(
        titles.groupBy("rating").agg(count_titles(titles).alias("count")),
        "count",
        "rating",
        limit,
    )


def by_genre(titles: DataFrame, limit: int | None = SUMMARY_LIMIT) -> DataFrame:
    """Return the most common genres. Entries are not filtered, so trailing commas produce an empty genre."""
    return top_groups(
        count_list_entries(titles, "listed_in", "genre"), "count", "genre", limit
    )


def top_directors(titles: DataFrame, limit: int | None = SUMMARY_LIMIT) -> DataFrame:
    """Return the top directors by title count. Lists are not split, and empty strings form their own group."""
    grouped = titles.filter(col("director") != NOT_AVAILABLE).groupBy("director")
    return top_groups(
        grouped.agg(count("*").alias("titles_directed")),
        "titles_directed",
        "director",
        limit,
    )


def count_list_entries(
    titles: DataFrame, list_column: str, entry_column: str, exclude: Sequence[str] = ()
) -> DataFrame:
    """Return the ``count`` of each entry in a comma-separated column, including duplicates within a list.

    Identical lists are pre-aggregated so that each is split only once.
    """
    list_counts = titles.groupBy(list_column).count()
    entries = list_counts.select(
        explode(split_list(list_column)).alias(entry_column), "count"
    )
    return (
        entries.filter(~col(entry_column).isin(list(exclude)))
        .groupBy(entry_column)
        .agg(F.sum("count").alias("count"))
    )


SUMMARIES = {
    "summary_by_year": by_year,
    "summary_by_country": by_country,
    "summary_by_rating": by_rating,
    "summary_by_genre": by_genre,
    "summary_top_directors": top_directors,
}
