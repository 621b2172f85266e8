"""Additional analytics reports: trends, countries, people, similar titles and estimates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from titlemill.catalog import countries, discovery, estimates, people, trends
from titlemill.plans import inputs


def catalog_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute dashboard metrics for every combination of type, rating and added year, with subtotals."""
    return trends.catalog_cube(inputs.titles(spark, data_dir))


def monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly additions, catalog size and year-over-year growth."""
    return trends.monthly_growth(inputs.titles(spark, data_dir))


def country_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each country's yearly additions, growth, running total and rank."""
    return trends.country_growth(inputs.titles(spark, data_dir))


def country_growth_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a growth rate for each country and forecast next year's additions."""
    return trends.forecast_country_growth(inputs.titles(spark, data_dir))


def genre_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each genre's share of yearly additions with its share in the previous year."""
    return trends.genre_trend(inputs.titles(spark, data_dir))


def release_to_catalog_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lag in years from release to catalog addition, by type and added year."""
    return trends.release_to_catalog_lag(inputs.titles(spark, data_dir))


def country_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the KPIs for each production country."""
    return countries.build_scorecard(inputs.titles(spark, data_dir))


def top_genres_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's top 3 genres and its affinity for each."""
    return countries.top_genres(inputs.titles(spark, data_dir))


def top_cast_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's top 10 cast members by credit count."""
    return countries.top_cast(inputs.titles(spark, data_dir))


def coproduction_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count co-productions for each pair of countries."""
    return countries.coproduction_pairs(inputs.titles(spark, data_dir))


def people_careers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the career of each director and cast member."""
    return people.summarize_careers(inputs.titles(spark, data_dir))


def director_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each director credit's titles ordered by date added, with the gaps between them."""
    return people.build_director_timeline(inputs.titles(spark, data_dir))


def frequent_collaborators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of people who worked together more than once."""
    return people.find_frequent_collaborators(inputs.numbered_titles(spark, data_dir))


def collaboration_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the collaboration graph, which links people who share a title."""
    return people.find_collaboration_components(inputs.numbered_titles(spark, data_dir))


def collaboration_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each person's degrees of separation from the most credited person."""
    return people.compute_collaboration_distance(
        inputs.numbered_titles(spark, data_dir)
    )


def people_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each person's PageRank centrality in the collaboration graph."""
    return people.compute_pagerank(inputs.numbered_titles(spark, data_dir))


def similar_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find up to five similar titles for each title, based on shared cast and genres."""
    return discovery.find_similar_titles(inputs.numbered_titles(spark, data_dir))


def genre_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sets of genres that frequently co-occur (frequent itemsets)."""
    return discovery.find_frequent_genre_sets(inputs.titles(spark, data_dir))


def approx_people_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of credited people, per added year and cumulatively."""
    return estimates.estimate_people_by_year(inputs.titles(spark, data_dir))


def runtime_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute film runtime quantiles for each genre."""
    return estimates.runtime_quantiles(inputs.titles(spark, data_dir))


def frequent_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cast members who appear in a significant share of the catalog (heavy hitters)."""
    return estimates.find_frequent_cast(inputs.titles(spark, data_dir))
