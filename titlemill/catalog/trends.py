"""Catalog trends over time. Windows run over yearly or monthly aggregates, never over individual titles."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    exp,
    expm1,
    greatest,
    grouping,
    lag,
    lead,
    lit,
    log1p,
    rank,
    trunc,
    try_divide,
    zeroifnull,
)

from titlemill.catalog.measures import count_titles_per_entry
from titlemill.functions.text import concat_matching_names
from titlemill.operators.frames import filter_not_null
from titlemill.operators.quantiles import cumulative_counts, quantile
from titlemill.sources.scratch import ScratchTable

CUBE_DIMENSIONS = ("type", "rating", "added_year")


def catalog_cube(titles: DataFrame) -> DataFrame:
    """Compute title count, distinct director credits and mean age for every combination of cube dimensions.

    ``grouped_by`` lists the grouping dimensions, which distinguishes subtotals from groups with a null key.
    Titles are pre-aggregated by director so that the cube expands aggregates rather than individual titles.
    """
    director_stats = titles.groupBy(*CUBE_DIMENSIONS, "director").agg(
        count("*").alias("titles"),
        F.sum("content_age").alias("age_sum"),
        count("content_age").alias("ages"),
    )
    cube = director_stats.cube(*CUBE_DIMENSIONS).agg(
        concat_matching_names(
            {name: grouping(name) == 0 for name in CUBE_DIMENSIONS}
        ).alias("grouped_by"),
        F.sum("titles").alias("titles"),
        count_distinct("director").alias("unique_directors"),
        try_divide(F.sum("age_sum"), F.sum("ages")).alias("avg_content_age"),
    )
    return cube.select(
        "grouped_by", *CUBE_DIMENSIONS, "titles", "unique_directors", "avg_content_age"
    )


def monthly_growth(titles: DataFrame) -> DataFrame:
    """Compute monthly additions, cumulative size and year-over-year growth, including months with no additions."""
    counts = (
        filter_not_null(titles, "date_added")
        .groupBy(trunc("date_added", "month").alias("month"))
        .count()
    )
    fill_end_month = coalesce(
        add_months(lead("month").over(Window.orderBy("month")), -1), "month"
    )
    months = (
        counts.withColumn("until", fill_end_month)
        .selectExpr(
            "month",
            "count",
            "explode(sequence(0, int(months_between(until, month)))) AS step",
        )
        .selectExpr(
            "add_months(month, step) AS month_start", "if(step = 0, count, 0) AS added"
        )
    )
    month_window = Window.orderBy("month_start")
    prior_year_added = lag("added", 12).over(month_window)
    return months.withColumns(
        {
            "catalog_size": F.sum("added").over(month_window),
            "added_year_before": prior_year_added,
            "yoy_pct": try_divide(
                (col("added") - prior_year_added) * 100, prior_year_added
            ),
        }
    ).orderBy("month_start")


def country_growth(titles: DataFrame) -> DataFrame:
    """Compute additions, change from the prior calendar year, running total and rank per country and year."""
    counts = count_titles_per_entry(
        _count_lists_per_year(titles, "country"), "country", "country", "added_year"
    )
    window = Window.partitionBy("country").orderBy("added_year")
    return counts.withColumns(
        {
            "yoy_growth": col("titles")
            - coalesce(F.sum("titles").over(window.rangeBetween(-1, -1)), lit(0)),
            "titles_to_date": F.sum("titles").over(window),
            "year_rank": rank().over(
                Window.partitionBy("added_year").orderBy(desc("titles"))
            ),
        }
    )


def genre_trend(titles: DataFrame) -> DataFrame:
    """Compute each genre's share of yearly additions and its share in the prior calendar year.

    The prior share is 0 if the genre had no additions that year, and null if the year had no additions at all.
    """
    list_counts = ScratchTable(_count_lists_per_year(titles, "listed_in"), "lists").rows
    totals = list_counts.groupBy("added_year").agg(F.sum("count").alias("total"))
    prior_year_totals = totals.selectExpr(
        "added_year + 1 AS added_year", "total AS total_before"
    )
    prior_year_window = (
        Window.partitionBy("genre").orderBy("added_year").rangeBetween(-1, -1)
    )
    return (
        count_titles_per_entry(list_counts, "listed_in", "genre", "added_year")
        .withColumn("before", zeroifnull(F.sum("titles").over(prior_year_window)))
        .join(totals, "added_year")
        .join(prior_year_totals, "added_year", "left")
        .selectExpr(
            "genre",
            "added_year",
            "titles",
            "titles / total AS share",
            "before / total_before AS prev_share",
        )
    )


def release_to_catalog_lag(titles: DataFrame) -> DataFrame:
    """Compute the exact mean, median and p90 of years from release to addition, per type and year added."""
    keys = ["type", "added_year"]
    lag_years = col("added_year").cast("long") - col("release_year")
    dated = filter_not_null(titles, "added_year").filter(
        col("release_year").isNotNull()
    )
    histogram = dated.groupBy(*keys, greatest(lag_years, lit(0)).alias("lag")).agg(
        count("*").alias("count"), count_if(lag_years < 0).alias("early")
    )
    return (
        cumulative_counts(histogram, keys, "lag")
        .groupBy(*keys)
        .agg(
            F.sum("count").alias("titles"),
            F.sum("early").alias("added_before_release"),
            (F.sum(col("lag") * col("count")) / F.sum("count")).alias("avg_lag"),
            quantile("lag", 50).try_cast("int").alias("median_lag"),
            quantile("lag", 90).try_cast("int").alias("p90_lag"),
        )
    )


def forecast_country_growth(titles: DataFrame) -> DataFrame:
    """Estimate each country's annual growth factor and forecast its additions for the next year.

    Fits a least-squares line to ln(1 + titles) over the catalog's full year range. Empty years contribute zero
    to the sums, and the sum of squared deviations of consecutive years has a closed form, so no gap filling is needed.
    """
    year = col("added_year")
    list_counts = ScratchTable(
        _count_lists_per_year(titles, "country"),
        "lists",
        first=F.min(year),
        last=F.max(year),
    )
    first_year = list_counts.measures["first"] or 0
    last_year = list_counts.measures["last"] or 0
    num_years = last_year - first_year + 1
    mean_year = (first_year + last_year) / 2
    sum_sq_deviations = num_years * (num_years**2 - 1) / 12

    log_count = log1p("titles")
    slope = (
        F.sum((year - mean_year) * log_count) / sum_sq_deviations
        if sum_sq_deviations
        else lit(0.0)
    )
    log_forecast = F.sum(log_count) / num_years + slope * (last_year + 1 - mean_year)
    by_country = count_titles_per_entry(
        list_counts.rows, "country", "country", "added_year"
    ).groupBy("country")
    return by_country.agg(
        F.sum("titles").alias("titles"),
        exp(slope).alias("growth_factor"),
        lit(last_year + 1).alias("forecast_year"),
        greatest(expm1(log_forecast), lit(0.0)).alias("forecast_titles"),
    )


def _count_lists_per_year(titles: DataFrame, list_column: str) -> DataFrame:
    return (
        filter_not_null(titles, "added_year").groupBy(list_column, "added_year").count()
    )
