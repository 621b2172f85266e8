"""Content discovery: link tables, frequent genre itemsets and similar titles."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, array_join, col, lit, posexplode, size

from titlemill.functions.text import list_entries
from titlemill.operators.itemsets import find_frequent_itemsets
from titlemill.operators.similarity import most_similar
from titlemill.schema import INGEST_SEQ
from titlemill.sources.scratch import ScratchTable


def link_table(titles: DataFrame, list_column: str) -> DataFrame:
    """Explode a list column into rows of ``show_id``, 1-based ``position`` and ``entry``."""
    entries = titles.select(
        "show_id", posexplode(list_entries(list_column)).alias("index", "entry")
    )
    return entries.selectExpr("show_id", "index + 1 AS position", "entry")


def find_frequent_genre_sets(
    titles: DataFrame, support_denominator: int = 500, min_titles: int = 2
) -> DataFrame:
    """Find sets of genres that are frequently listed together.

    A set must occur in at least ``min_titles`` titles and at least ``1 / support_denominator`` of titles with a genre.
    ``lift`` is its observed frequency divided by the frequency expected if genres were independent.
    """
    list_counts = titles.groupBy("listed_in").count()
    parsed = list_counts.select(
        col("listed_in").alias("basket"),
        list_entries("listed_in").alias("items"),
        "count",
    )
    baskets = ScratchTable(
        parsed.filter(size("items") > 0), "baskets", titles=F.sum("count")
    )
    total = baskets.measures["titles"] or 0
    itemsets = find_frequent_itemsets(
        baskets.rows, max(min_titles, math.ceil(total / support_denominator))
    )
    expected_count = aggregate(
        "item_counts", lit(float(total)), lambda product, count: product * count / total
    )
    return itemsets.select(
        array_join("items", ",").alias("genres"),
        size("items").alias("genre_count"),
        col("count").alias("titles"),
        (col("count") / expected_count).alias("lift"),
    )


def find_similar_titles(titles: DataFrame, limit: int = 5) -> DataFrame:
    """Find each title's closest matches by cast and genre overlap, among titles that share a cast member.

    Requires the ``ingest_seq`` column.
    """
    items = titles.dropna(subset="show_id").select(
        col("show_id").alias("id"),
        col(INGEST_SEQ).alias("number"),
        list_entries("cast").alias("members"),
        list_entries("listed_in").alias("labels"),
    )
    return most_similar(items, limit).toDF(
        "show_id", "similar_show_id", "position", "similarity"
    )
