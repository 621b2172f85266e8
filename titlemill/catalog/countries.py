"""Reports per producing country. A co-production counts once for each of its countries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    col,
    count,
    count_if,
    desc,
    explode,
    explode_outer,
    lit,
    size,
    struct,
    when,
)

from titlemill.catalog.measures import count_by_type, count_titles_per_entry
from titlemill.functions.ratios import ratio
from titlemill.functions.text import list_entries
from titlemill.operators.pairs import tiled_pairs
from titlemill.operators.ranking import top_per_group
from titlemill.sources.scratch import ScratchTable


def build_scorecard(titles: DataFrame) -> DataFrame:
    """Compute KPIs per country in a single pass over the titles.

    For each of its countries, a title is exploded into one row per director plus one with a null director. Only
    the null-director row carries the title's attributes, so titles with several directors are not double counted.
    """
    directors = array_append(list_entries("director"), lit(None).cast("string"))
    title_attributes = struct(
        "type", "rating", "content_age", (size("countries") > 1).alias("shared")
    )
    exploded = (
        titles.withColumn("countries", list_entries("country"))
        .withColumn("director", explode(directors))
        .select(
            "countries",
            "director",
            when(col("director").isNull(), title_attributes).alias("title"),
        )
        .select(explode_outer("countries").alias("country"), "director", "title.*")
        .filter(col("country").isNotNull())
    )
    partial_aggregates = exploded.groupBy("country", "director", "rating").agg(
        count("shared").alias("titles"),
        *count_by_type(),
        count_if("shared").alias("coproductions"),
        F.sum("content_age").alias("age_sum"),
        count("content_age").alias("ages"),
    )
    most_frequent = F.min(struct((-col("titles")).alias("rank"), "rating"))
    return partial_aggregates.groupBy("country").agg(
        *[
            F.sum(name).alias(name)
            for name in ("titles", "movies", "tv_shows", "coproductions")
        ],
        count("director").alias("unique_directors"),
        ratio(F.sum("age_sum"), F.sum("ages"), 1).alias("avg_content_age"),
        most_frequent["rating"].alias("top_rating"),
    )


def top_genres(titles: DataFrame, limit: int = 3) -> DataFrame:
    """Return the top genres per country. ``lift`` is the genre's share in the country divided by its overall share."""
    list_counts = ScratchTable(
        titles.groupBy("country", "listed_in").count(), "lists", titles=F.sum("count")
    )
    by_country = list_counts.rows.withColumn(
        "country", explode(list_entries("country"))
    )
    counts = count_titles_per_entry(by_country, "listed_in", "genre", "country")
    top_ranked = top_per_group(counts, ["country"], [desc("titles"), "genre"], limit)
    country_totals = count_titles_per_entry(
        list_counts.rows, "country", "country"
    ).toDF("country", "country_titles")
    genre_totals = count_titles_per_entry(list_counts.rows, "listed_in", "genre").toDF(
        "genre", "genre_titles"
    )
    lift = (col("titles") / col("country_titles")) / (
        col("genre_titles") / lit(list_counts.measures["titles"])
    )
    with_totals = top_ranked.join(country_totals, "country").join(genre_totals, "genre")
    return with_totals.select(
        "country", "position", "genre", "titles", lift.alias("lift")
    )


def top_cast(titles: DataFrame, limit: int = 10) -> DataFrame:
    """Return the most credited cast members per country."""
    credits = (
        titles.select("type", "country", list_entries("cast").alias("people"))
        .withColumn("country", explode(list_entries("country")))
        .select("type", "country", explode_outer("people").alias("person"))
        .filter(col("person").isNotNull())
    )
    counts = credits.groupBy("country", "person").agg(
        count("*").alias("titles"), *count_by_type()
    )
    top_ranked = top_per_group(counts, ["country"], [desc("titles"), "person"], limit)
    return top_ranked.select(
        "country", "position", "person", "titles", "movies", "tv_shows"
    )


def coproduction_pairs(titles: DataFrame) -> DataFrame:
    """Count co-productions per country pair. ``overlap`` is the Jaccard similarity of the two countries' titles.

    Titles are pre-aggregated by country list, so pairs are generated only once per distinct list.
    """
    aggregated = titles.groupBy("country").agg(
        count("*").alias("count"),
        F.min("release_year").alias("first"),
        F.max("release_year").alias("last"),
    )
    list_stats = ScratchTable(aggregated, "lists").rows
    pairs = (
        tiled_pairs(
            list_stats.withColumn("country", list_entries("country")), "country"
        )
        .groupBy("a", "b")
        .agg(
            F.sum("count").alias("titles"),
            F.min("first").alias("first"),
            F.max("last").alias("last"),
        )
    )
    country_totals = count_titles_per_entry(list_stats, "country", "country")
    return (
        pairs.join(country_totals.toDF("a", "titles_a"), "a")
        .join(country_totals.toDF("b", "titles_b"), "b")
        .selectExpr(
            "a AS country_a",
            "b AS country_b",
            "titles",
            "titles / (titles_a + titles_b - titles) AS overlap",
            "first AS first_release_year",
            "last AS last_release_year",
        )
    )
