"""The nine standard analyses, with the column names used in the analysis export."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import row_number

from titlemill.catalog import questions
from titlemill.operators.frames import union_labelled
from titlemill.operators.ranking import validate_limit

# Yearly charts start here; the few earlier additions would only stretch the axis.
FIRST_CHARTED_YEAR = 2008

COUNTRY_LIMIT = 10
DIRECTOR_LIMIT = 15


class _IndexEntry(NamedTuple):
    """SQL expressions that map an exported dataset to the index schema."""

    label: str
    titles: str
    pct: str = "NULL"
    section: str = "NULL"
    order: str | None = None

    def columns(self) -> list[str]:
        """Return the select expressions. Rows in a ``section`` sort by ``order``, or by title count descending."""
        sort_expr = self.order or f"-{self.titles}"
        return [
            f"string({self.label}) AS label",
            f"{self.titles} AS titles",
            f"double({self.pct}) AS pct",
            f"string({self.section}) AS section",
            f"bigint({sort_expr}) AS number",
        ]


_INDEX = {
    "KPI_Summary": _IndexEntry(label="NULL", titles="total_titles"),
    "Content_Type": _IndexEntry(label="content_type", titles="total", pct="percentage"),
    "Top_Countries": _IndexEntry(label="country", titles="total_titles"),
    "Content_Per_Year": _IndexEntry(
        label="added_year", titles="total_added", order="added_year"
    ),
    "Ratings": _IndexEntry(label="rating", titles="count", pct="pct"),
    "Top_Directors": _IndexEntry(label="director", titles="titles_count"),
    "Top_Genres": _IndexEntry(label="genre", titles="count"),
    "Monthly_Additions": _IndexEntry(
        label="added_month_name", titles="total_added", order="added_month"
    ),
    "Duration_Categories": _IndexEntry(
        label="duration_category", titles="count", section="type"
    ),
}


def kpis(titles: DataFrame) -> DataFrame:
    """Return the summary KPIs, excluding the distinct rating count."""
    column_renames = {
        "oldest_release_year": "oldest_year",
        "newest_release_year": "newest_year",
        "avg_content_age": "avg_content_age_yrs",
    }
    return (
        questions.kpis(titles).drop("unique_ratings").withColumnsRenamed(column_renames)
    )


def content_type(titles: DataFrame) -> DataFrame:
    """Return the percentage of titles per content type, rounded to two decimals."""
    return questions.type_share(titles, decimals=2)


def per_year(titles: DataFrame) -> DataFrame:
    """Count titles added per year, starting from ``FIRST_CHARTED_YEAR``."""
    return questions.added_per_year(titles, FIRST_CHARTED_YEAR)


def ratings(titles: DataFrame) -> DataFrame:
    """Return the percentage of titles per rating, rounded to two decimals."""
    return questions.rating_share(titles, decimals=2).withColumnRenamed(
        "total", "count"
    )


def top_directors(titles: DataFrame, limit: int | None = DIRECTOR_LIMIT) -> DataFrame:
    """Return the top director credits with their content types and release years."""
    return questions.top_directors(titles, limit).withColumnRenamed(
        "titles_directed", "titles_count"
    )


def get_analysis_builders(
    titles: DataFrame,
    preaggregated_df: DataFrame,
    genre_summary_df: DataFrame,
    country_limit: int | None = COUNTRY_LIMIT,
    director_limit: int | None = DIRECTOR_LIMIT,
) -> dict[str, Callable[[], DataFrame]]:
    """Return a builder for each analysis, keyed by dataset name. Five of them need only ``preaggregated_df``."""
    validate_limit(country_limit)
    validate_limit(director_limit)
    return {
        "KPI_Summary": partial(kpis, titles),
        "Content_Type": partial(content_type, preaggregated_df),
        "Top_Countries": partial(questions.top_countries, titles, country_limit),
        "Content_Per_Year": partial(per_year, preaggregated_df),
        "Ratings": partial(ratings, preaggregated_df),
        "Top_Directors": partial(top_directors, titles, director_limit),
        "Top_Genres": partial(questions.top_genres, genre_summary_df),
        "Monthly_Additions": partial(questions.added_per_month, preaggregated_df),
        "Duration_Categories": partial(questions.duration_mix, preaggregated_df),
    }


def build_export_index(datasets: Mapping[str, DataFrame]) -> DataFrame:
    """Union the exported analyses into a common schema: dataset, position, label, titles and pct."""
    index_dfs = {
        name: datasets[name].selectExpr(*entry.columns())
        for name, entry in _INDEX.items()
    }
    position = row_number().over(
        Window.partitionBy("dataset").orderBy("section", "number", "label")
    )
    return union_labelled(index_dfs, "dataset").select(
        "dataset", position.alias("position"), "label", "titles", "pct"
    )
