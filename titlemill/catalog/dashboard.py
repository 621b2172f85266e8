"""Dashboard datasets in formats that any charting tool can read."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, concat, format_number, lit, row_number, stack

from titlemill.catalog import analyses, questions, summaries
from titlemill.catalog.measures import count_titles
from titlemill.operators.frames import union_labelled
from titlemill.operators.ranking import top_groups

PANEL_LIMIT = 10

# KPI cards that show a count, from left to right. The average age card follows them.
COUNT_CARDS = {
    "Total Titles": "total_titles",
    "Total Movies": "total_movies",
    "Total TV Shows": "total_tv_shows",
    "Countries": "unique_countries",
    "Directors": "unique_directors",
}
AGE_CARD = "Avg Content Age"

# Panel name -> (category column, {series label: value column}).
PANEL_SERIES = {
    "content_type": ("type", {"Count": "count"}),
    "top_countries": ("country", {"Titles": "total"}),
    "per_year": (
        "added_year",
        {"Movies": "movies", "TV Shows": "tv_shows", "Total": "total"},
    ),
    "ratings": ("rating", {"Count": "count"}),
    "top_directors": ("director", {"Titles": "titles"}),
    "top_genres": ("genre", {"Count": "count"}),
}
CHARTED_PANELS = ("content_type", "top_countries", "per_year", "ratings")


def kpis(titles: DataFrame) -> DataFrame:
    """Return the six KPIs, with the average content age rounded to a whole number."""
    return questions.kpis(titles, age_decimals=0).select(
        *COUNT_CARDS.values(), "avg_content_age"
    )


def content_type(titles: DataFrame) -> DataFrame:
    """Count titles per content type."""
    return top_groups(
        titles.groupBy("type").agg(count_titles(titles).alias("count")), "count", "type"
    )


def top_countries(titles: DataFrame) -> DataFrame:
    """Return the top ``country`` values by title count."""
    return questions.top_countries(titles, PANEL_LIMIT).selectExpr(
        "country", "total_titles AS total"
    )


def per_year(titles: DataFrame) -> DataFrame:
    """Count the movies, TV shows and total titles added in each charted year."""
    select_exprs = [
        "added_year",
        "movies_added AS movies",
        "shows_added AS tv_shows",
        "total_added AS total",
    ]
    return analyses.per_year(titles).selectExpr(*select_exprs)


def ratings(titles: DataFrame) -> DataFrame:
    """Return the most frequent ratings."""
    return summaries.by_rating(titles, PANEL_LIMIT)


def top_directors(titles: DataFrame) -> DataFrame:
    """Return the top ``director`` values by title count."""
    return questions.top_directors(titles, PANEL_LIMIT).selectExpr(
        "director", "titles_directed AS titles"
    )


def top_genres(genre_summary: DataFrame) -> DataFrame:
    """Return the top genres from the genre summary."""
    return questions.top_genres(genre_summary, PANEL_LIMIT)


def get_panel_builders(
    titles: DataFrame, title_counts: DataFrame, genre_summary: DataFrame
) -> dict[str, Callable[[], DataFrame]]:
    """Return a builder for each table based on the titles or their aggregates. Cards and charts derive from these."""
    return {
        "kpis": partial(kpis, titles),
        "content_type": partial(content_type, title_counts),
        "top_countries": partial(top_countries, titles),
        "per_year": partial(per_year, title_counts),
        "ratings": partial(ratings, title_counts),
        "top_directors": partial(top_directors, titles),
        "top_genres": partial(top_genres, genre_summary),
    }


def kpi_cards(kpi_row: DataFrame) -> DataFrame:
    """Unpivot the ``kpis`` row into six cards, each with a position, label, value and display text."""
    age = col("avg_content_age").cast("long")
    cards = [
        (label, col(name), format_number(name, 0))
        for label, name in COUNT_CARDS.items()
    ]
    cards.append((AGE_CARD, age, concat(age.cast("string"), lit(" yrs"))))
    stack_exprs = [
        expr
        for position, (label, value, display) in enumerate(cards, start=1)
        for expr in (lit(position), lit(label), value, display)
    ]
    return kpi_row.select(
        stack(lit(len(cards)), *stack_exprs).alias(
            "position", "label", "value", "display"
        )
    )


def to_chart_points(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Unpivot the panel tables into chart points: dataset, series, position, category and value.

    The yearly panel is ordered chronologically; all other panels are ordered by descending value.
    """
    points = {}
    for name, (category, series) in PANEL_SERIES.items():
        if name in tables:
            values = [col(column).alias(label) for label, column in series.items()]
            sort_key = category if name == "per_year" else "-value"
            long_form = tables[name].unpivot(category, values, "series", "value")
            points[name] = long_form.selectExpr(
                "series",
                f"string({category}) AS category",
                "value",
                f"{sort_key} AS number",
            )
    position = row_number().over(
        Window.partitionBy("dataset", "series").orderBy("number", "category")
    )
    ranked = union_labelled(points, "dataset").withColumn("position", position)
    return ranked.select("dataset", "series", "position", "category", "value")


def chart_series(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the points for the four charts. The yearly chart includes movies and TV shows but not their total."""
    points = to_chart_points({name: tables[name] for name in CHARTED_PANELS})
    return points.filter(col("series") != "Total").withColumnRenamed("dataset", "chart")
