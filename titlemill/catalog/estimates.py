"""Metrics from sketches and other mergeable summaries, for catalogs where sorts or distinct counts are too costly."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    coalesce,
    col,
    count_if,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    posexplode_outer,
    spark_partition_id,
    when,
)

from titlemill.catalog.measures import with_length
from titlemill.functions.text import list_entries
from titlemill.operators.frames import filter_not_null
from titlemill.operators.profiling import SKETCH_BITS, SKETCH_MERGERS
from titlemill.operators.quantiles import cumulative_counts, quantile
from titlemill.schema import MOVIE


def estimate_people_by_year(titles: DataFrame) -> DataFrame:
    """Estimate the yearly and cumulative distinct count of directors and cast members by ``added_year``.

    Builds one HyperLogLog sketch per year and uses a running union of the sketches for the cumulative estimate.
    """
    people = posexplode_outer(list_entries("director", "cast")).alias("index", "person")
    credits = filter_not_null(titles, "added_year").select("added_year", people)
    # Aggregate in two stages so that no task receives a sketch from every partition of a large table.
    partials = credits.groupBy("added_year", spark_partition_id() % SKETCH_MERGERS).agg(
        count_if(coalesce("index", lit(0)) == 0).alias("titles"),
        hll_sketch_agg("person", SKETCH_BITS).alias("sketch"),
    )
    by_year = partials.groupBy("added_year").agg(
        F.sum("titles").alias("titles"), hll_union_agg("sketch").alias("sketch")
    )
    cumulative_sketch = hll_union_agg("sketch").over(Window.orderBy("added_year"))
    return by_year.select(
        "added_year",
        "titles",
        hll_sketch_estimate("sketch").alias("people_estimate"),
        hll_sketch_estimate(cumulative_sketch).alias("people_to_date_estimate"),
    )


def runtime_quantiles(titles: DataFrame) -> DataFrame:
    """Compute the 10th, 50th and 90th percentiles of movie runtime per genre.

    There are fewer than a thousand valid runtimes, so a histogram is both exact and smaller than a
    quantile sketch.
    """
    movies = filter_not_null(
        with_length(titles.filter(col("type") == MOVIE), "minutes"), "minutes"
    )
    by_genre = movies.select(
        explode(list_entries("listed_in")).alias("genre"), "minutes"
    )
    histogram = cumulative_counts(
        by_genre.groupBy("genre", "minutes").count(), ["genre"], "minutes"
    )
    quantiles = [
        quantile("minutes", percent).alias(f"p{percent}_minutes")
        for percent in (10, 50, 90)
    ]
    return histogram.groupBy("genre").agg(F.sum("count").alias("films"), *quantiles)


def find_frequent_cast(titles: DataFrame, support_denominator: int = 500) -> DataFrame:
    """Find cast members who appear in at least ``1 / support_denominator`` of titles, using exact counts.

    A null sentinel is appended to every cast list, so the largest count in the same aggregate is the title total.
    """
    cast_with_sentinel = array_append(list_entries("cast"), lit(None).cast("string"))
    counts = (
        titles.select(explode(cast_with_sentinel).alias("person"))
        .groupBy("person")
        .count()
    )
    total = counts.agg(F.max("count")).scalar()
    # A separate null filter would be pushed below the aggregate, preventing its reuse for the total.
    is_frequent = (
        when(col("person").isNotNull(), col("count")) * support_denominator >= total
    )
    return counts.filter(is_frequent).withColumnRenamed("count", "titles_estimate")
