"""Standard business queries, one function per query.

The analysis export and the dashboard share these queries, using different limits, precision and column names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    expr,
    lag,
    try_divide,
)

from titlemill.catalog.measures import count_by_type, count_titles, is_credited
from titlemill.functions.dates import month_name
from titlemill.functions.ratios import mean
from titlemill.operators.frames import filter_not_null
from titlemill.operators.ranking import top_groups, with_percent_of_total
from titlemill.schema import MOVIE, TV_SHOW


def total_titles(titles: DataFrame) -> DataFrame:
    """Count all titles in the catalog."""
    return titles.agg(count("*").alias("total_titles"))


def type_share(titles: DataFrame, decimals: int = 1) -> DataFrame:
    """Return the title count and percentage for each content type."""
    return _compute_shares(titles, "type", decimals).toDF(
        "content_type", "total", "percentage"
    )


def rating_share(titles: DataFrame, decimals: int = 1) -> DataFrame:
    """Return the title count and percentage for each audience rating."""
    return _compute_shares(titles, "rating", decimals).toDF("rating", "total", "pct")


def top_countries(titles: DataFrame, limit: int | None = 10) -> DataFrame:
    """Return the top countries by title count. Lists are not split, so a co-production is its own group."""
    by_country = titles.filter(is_credited("country")).groupBy("country")
    counts = by_country.agg(count("*").alias("total_titles"), *count_by_type())
    return top_groups(counts, "total_titles", "country", limit)


def top_directors(titles: DataFrame, limit: int | None = 15) -> DataFrame:
    """Return the top director credits by title count, with their content types and release year range."""
    by_director = titles.filter(is_credited("director")).groupBy("director")
    director_stats = by_director.agg(
        count("*").alias("titles_directed"),
        expr("listagg(DISTINCT type, ',') WITHIN GROUP (ORDER BY type)").alias(
            "content_types"
        ),
        F.min("release_year").alias("first_title_year"),
        F.max("release_year").alias("latest_title_year"),
    )
    return top_groups(director_stats, "titles_directed", "director", limit)


def top_genres(genre_summary: DataFrame, limit: int | None = 15) -> DataFrame:
    """Return the top genres by count from the genre summary."""
    return top_groups(genre_summary, "count", "genre", limit)


def added_per_year(titles: DataFrame, first_year: int | None = None) -> DataFrame:
    """Count the titles, movies and TV shows added per year, starting at ``first_year`` if given."""
    dated = filter_not_null(titles, "added_year")
    if first_year is not None:
        dated = dated.filter(col("added_year") >= first_year)
    conditions = {
        "total_added": None,
        "movies_added": col("type") == MOVIE,
        "shows_added": col("type") == TV_SHOW,
    }
    counts = [
        count_titles(titles, condition).alias(name)
        for name, condition in conditions.items()
    ]
    return dated.groupBy("added_year").agg(*counts).orderBy("added_year")


def added_per_month(titles: DataFrame) -> DataFrame:
    """Count the titles added per calendar month across all years."""
    by_month = filter_not_null(titles, "added_month").groupBy("added_month")
    counts = by_month.agg(
        month_name("added_month").alias("added_month_name"),
        count_titles(titles).alias("total_added"),
    )
    return counts.orderBy("added_month")


def duration_mix(titles: DataFrame) -> DataFrame:
    """Count titles by content type and duration category."""
    counts = titles.groupBy("type", "duration_category").agg(
        count_titles(titles).alias("count")
    )
    return counts.orderBy("type", desc("count"), "duration_category")


def age_by_type(titles: DataFrame) -> DataFrame:
    """Return the mean, minimum and maximum content age for each content type."""
    return titles.groupBy("type").agg(
        mean("content_age", 1).alias("avg_age_years"),
        F.min("content_age").alias("newest_content_age"),
        F.max("content_age").alias("oldest_content_age"),
    )


def top_release_years(titles: DataFrame, limit: int | None = 10) -> DataFrame:
    """Return the top release years by title count. Null years form their own group."""
    counts = titles.groupBy("release_year").agg(count("*").alias("titles_released"))
    return top_groups(counts, "titles_released", "release_year", limit)


def kpis(titles: DataFrame, age_decimals: int = 1) -> DataFrame:
    """Return a single row of KPIs. Distinct counts use unsplit values and include missing-value placeholders."""
    return titles.agg(
        count("*").alias("total_titles"),
        *count_by_type("total_movies", "total_tv_shows"),
        count_distinct("country").alias("unique_countries"),
        count_distinct("director").alias("unique_directors"),
        count_distinct("rating").alias("unique_ratings"),
        F.min("release_year").alias("oldest_release_year"),
        F.max("release_year").alias("newest_release_year"),
        mean("content_age", age_decimals).alias("avg_content_age"),
    )


def yearly_growth(year_summary: DataFrame, with_percent: bool = False) -> DataFrame:
    """Compare each year's additions in the yearly summary with the most recent earlier year that has any.

    The unpartitioned window contains only one row per year.
    """
    previous_total = lag("total_content").over(Window.orderBy("added_year"))
    growth = year_summary.select(
        "added_year",
        col("total_content").alias("total_added"),
        previous_total.alias("prev_year"),
        (col("total_content") - previous_total).alias("yoy_growth"),
    ).orderBy("added_year")
    if with_percent:
        return growth.withColumn(
            "yoy_pct", try_divide(col("yoy_growth") * 100, "prev_year")
        )
    return growth


def _compute_shares(titles: DataFrame, column: str, decimals: int) -> DataFrame:
    counts = titles.groupBy(column).agg(count_titles(titles).alias("count"))
    return top_groups(
        with_percent_of_total(counts, "count", decimals, "share"), "count", column
    )
