"""Frequent itemset mining over weighted baskets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    sort_array,
    struct,
    to_json,
)

from titlemill.operators.frames import union_all
from titlemill.operators.joins import lookup
from titlemill.sources.scratch import ScratchTable


def find_frequent_itemsets(baskets: DataFrame, min_count: int) -> DataFrame:
    """Return all itemsets of two or more items with a weighted support of at least ``min_count``.

    ``baskets`` has a unique ``basket``, its distinct ``items`` and its weight as ``count``. The result has
    the sorted ``items``, their support as ``count``, and each item's individual support in ``item_counts``.

    Itemsets grow by one item per pass, and only frequent itemsets are extended, using frequent items. Unlike
    MLlib's FP-growth, this accepts weights, so identical baskets can be pre-aggregated.
    """
    items_df = baskets.select("basket", "count", explode("items").alias("item"))
    item_counts_df = items_df.groupBy("item").agg(F.sum("count").alias("own"))
    frequent_items = ScratchTable(
        item_counts_df.filter(col("own") >= min_count), "items"
    )
    by_basket = lookup(items_df, frequent_items, ["item"], "basket").groupBy(
        "basket", "count"
    )
    sorted_items_df = by_basket.agg(
        sort_array(collect_list(struct("item", "own"))).alias("rest")
    )

    prefixes_df = _extend(sorted_items_df.withColumn("chosen", F.slice("rest", 1, 0)))
    itemset_dfs, previous = [], None
    while True:
        candidates = ScratchTable(_extend(prefixes_df), "candidates")
        if previous:
            previous.drop()
        previous = candidates
        counts_df = candidates.rows.groupBy("key", "chosen").agg(
            F.sum("count").alias("count")
        )
        frequent_sets = ScratchTable(
            counts_df.filter(col("count") >= min_count), "sets"
        )
        itemset_dfs.append(frequent_sets.rows)
        if frequent_sets.count == 0:
            return union_all(itemset_dfs).selectExpr(
                "chosen.item AS items", "count", "chosen.own AS item_counts"
            )
        prefixes_df = lookup(
            candidates.rows, frequent_sets.select("key"), ["key"], "basket", "left_semi"
        )


def _extend(itemsets: DataFrame) -> DataFrame:
    """Generate one candidate itemset per item in ``rest`` by appending that item to ``chosen``."""
    exploded_df = itemsets.selectExpr(
        "basket", "count", "chosen", "rest", "posexplode(rest) AS (index, item)"
    )
    extended_df = exploded_df.selectExpr(
        "basket",
        "count",
        "array_append(chosen, item) AS chosen",
        "slice(rest, index + 2, size(rest)) AS rest",
    )
    return extended_df.withColumn("key", to_json("chosen"))
