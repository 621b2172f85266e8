"""Standard business reports, and their variants for the analysis export and the dashboard."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from titlemill.catalog import analyses, dashboard, questions, summaries
from titlemill.plans import inputs, storage
from titlemill.sources.scratch import ScratchTable


def total_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the titles in the cleaned catalog."""
    return questions.total_titles(inputs.titles(spark, data_dir))


def type_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and share of films, series and other content types."""
    return questions.type_share(inputs.titles(spark, data_dir))


def top_countries(
    spark: SparkSession, data_dir: str, limit: int = analyses.COUNTRY_LIMIT
) -> DataFrame:
    """Return the most frequent country credits, with film and series counts."""
    return questions.top_countries(inputs.titles(spark, data_dir), limit)


def added_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the titles, films and series added per year."""
    return questions.added_per_year(inputs.titles(spark, data_dir))


def rating_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the title count and share for each audience rating."""
    return questions.rating_share(inputs.titles(spark, data_dir))


def top_directors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 director credits by title count, with their content types."""
    return questions.top_directors(inputs.titles(spark, data_dir)).drop(
        "first_title_year", "latest_title_year"
    )


def added_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the titles added per calendar month, across all years."""
    return questions.added_per_month(inputs.titles(spark, data_dir))


def duration_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count titles by content type and duration bucket."""
    return questions.duration_mix(inputs.titles(spark, data_dir))


def age_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean, minimum and maximum content age per type."""
    return questions.age_by_type(inputs.titles(spark, data_dir))


def top_release_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 release years by title count."""
    return questions.top_release_years(inputs.titles(spark, data_dir))


def kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the executive summary KPIs as a single row."""
    return questions.kpis(inputs.titles(spark, data_dir))


def yearly_growth(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    with_percent: bool = False,
) -> DataFrame:
    """Compute the year-over-year change in additions, and optionally its rate, from the stored yearly summary."""
    return questions.yearly_growth(
        storage.summary_by_year(spark, data_dir, output), with_percent
    )


def analysis_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the executive summary KPIs with the analysis export's column names."""
    return analyses.kpis(inputs.titles(spark, data_dir))


def analysis_content_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each content type's share, rounded to two decimals."""
    return analyses.content_type(inputs.titles(spark, data_dir))


def analysis_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the titles, films and series added per year, from 2008 onward."""
    return analyses.per_year(inputs.titles(spark, data_dir))


def analysis_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rating's share, rounded to two decimals."""
    return analyses.ratings(inputs.titles(spark, data_dir))


def analysis_top_directors(
    spark: SparkSession, data_dir: str, limit: int = analyses.DIRECTOR_LIMIT
) -> DataFrame:
    """Return the top director credits with their content types and release year range."""
    return analyses.top_directors(inputs.titles(spark, data_dir), limit)


def analysis_top_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15 most frequent genres."""
    return questions.top_genres(summaries.by_genre(inputs.titles(spark, data_dir)))


def dashboard_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the six dashboard KPIs as a single row."""
    return dashboard.kpis(inputs.titles(spark, data_dir))


def dashboard_content_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count titles per content type for the dashboard."""
    return dashboard.content_type(inputs.titles(spark, data_dir))


def dashboard_top_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 country credits for the dashboard."""
    return dashboard.top_countries(inputs.titles(spark, data_dir))


def dashboard_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the titles added per year for the dashboard."""
    return dashboard.per_year(inputs.titles(spark, data_dir))


def dashboard_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 ratings for the dashboard."""
    return dashboard.ratings(inputs.titles(spark, data_dir))


def dashboard_top_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 genres for the dashboard."""
    return dashboard.top_genres(summaries.by_genre(inputs.titles(spark, data_dir)))


def dashboard_top_directors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 director credits for the dashboard."""
    return dashboard.top_directors(inputs.titles(spark, data_dir))


def dashboard_kpi_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the six dashboard KPI cards with their display text."""
    return dashboard.kpi_cards(dashboard.kpis(inputs.titles(spark, data_dir)))


def dashboard_chart_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data points for the four dashboard charts."""
    chart_input_df = inputs.titles(spark, data_dir).select(
        "type", "country", "added_year", "rating", "listed_in"
    )
    titles_df = ScratchTable(chart_input_df, "titles").rows
    panel_builders = dashboard.get_panel_builders(
        titles_df, titles_df, summaries.by_genre(titles_df)
    )
    return dashboard.chart_series(
        {name: panel_builders[name]() for name in dashboard.CHARTED_PANELS}
    )
