"""Nearest-neighbour search by Jaccard similarity among items that share a member.

An item's tags are its members and labels. Items in a large group with identical tags are each other's nearest
neighbours, so only a few representatives are searched. The search has three parts, each linear in the number of tags:

* A rare member appears in at most ``RARE_MEMBER_ITEMS`` items. Those items are compared within one task,
  which emits only the top candidates for each item.
* An item with more than ``LONG_ITEM`` tags is not replicated for each of its members. Its overlap with
  items that share one of its rare members is computed with joins.
* Items that share only popular members are never compared exhaustively. Of all items that contain a given set
  of tags, the smallest are the most similar to any other item containing it. So for every subset of its
  popular members and labels, an item looks up the few smallest items that contain that subset.

The result is exact when no item is wide, meaning it has more than ``FEW_MEMBERS`` popular members or
``FEW_LABELS`` labels. A wide item has too many subsets to enumerate, so it looks up MinHash bands over all its
popular members and labels instead, from single tags up to the whole set. Identical items always collide, the
collision probability increases with similarity, and similarity scores remain exact.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_union,
    bit_get,
    col,
    collect_list,
    concat,
    count,
    desc,
    explode,
    explode_outer,
    expr,
    flatten,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from titlemill.operators.frames import union_all
from titlemill.operators.joins import lookup, salted_join, repartition_for_fanout
from titlemill.operators.kernels import top_k_partners, compare_peers
from titlemill.operators.ranking import top_per_group
from titlemill.sources.scratch import ScratchTable

MANY_COPIES = 64
RARE_MEMBER_ITEMS = 256
LONG_ITEM = 512
FEW_MEMBERS = 5
FEW_LABELS = 4

# Number of MinHash permutations of a wide item's tags. Each band is a prefix of one permutation.
HASH_ORDERS = 16
BAND_WIDTHS = (1, 2, 3, 4, 5, 6, 8, 11, 16, 32)

# Approximate rows per bucket passed to Python. A "seat" is an inverted index posting: one (item, member) pair.
SEATS_PER_BUCKET = 4_000

_CANDIDATE_SCHEMA = (
    "id string, number bigint, partners array<bigint>, scores array<double>"
)
_NEIGHBOUR_SCHEMA = "id string, number bigint, position int, similarity double"


def most_similar(items: DataFrame, limit: int) -> DataFrame:
    """Return up to ``limit`` neighbours per item as ``id``, ``other_id``, 1-based ``position`` and ``similarity``.

    ``items`` must have a unique string ``id``, a unique surrogate key ``number`` used in candidate lists, and
    arrays of distinct ``members`` and ``labels``.
    """
    items_table = ScratchTable(
        _add_signatures(items),
        "items",
        seats=F.sum(F.size("members")),
        longest=F.max("size"),
    )
    search_df, candidate_dfs = _split_duplicate_items(
        items_table.rows.filter(F.size("members") > 0), limit
    )
    tagged_df = search_df.withColumn(
        "tags", expr("concat(transform(members, member -> xxhash64(member)), labels)")
    )
    member_counts_df = (
        search_df.select(explode("members").alias("member")).groupBy("member").count()
    )
    popular_members = ScratchTable(
        member_counts_df.filter(col("count") > RARE_MEMBER_ITEMS), "popular"
    )

    estimated_rows = items_table.measures["seats"] or 0
    postings_df = _seats(
        tagged_df.filter(~_is_long()), popular_members, "left_anti", "id", "tags"
    )
    candidate_dfs.append(
        _apply_in_buckets(
            postings_df,
            "member",
            estimated_rows,
            lambda bucket: compare_peers(bucket, limit),
            _CANDIDATE_SCHEMA,
        )
    )
    if (items_table.measures["longest"] or 0) > LONG_ITEM:
        candidate_dfs.append(_pairs_with_long_items(tagged_df, popular_members, limit))
    if popular_members.count:
        subsets_table = ScratchTable(
            _explode_subsets(
                _seats(tagged_df, popular_members, "left_semi", "id", "size", "labels")
            ),
            "subsets",
        )
        candidate_dfs.append(_smallest_item_candidates(subsets_table.rows, limit))
        estimated_rows += subsets_table.count

    top_k_df = _apply_in_buckets(
        union_all(candidate_dfs),
        "id",
        estimated_rows,
        lambda bucket: top_k_partners(bucket, limit),
        _NEIGHBOUR_SCHEMA,
    )
    id_lookup = items_table.select("number", "id").renamed("number", "other_id")
    return lookup(top_k_df, id_lookup, ["number"], "id").select(
        "id", "other_id", "position", "similarity"
    )


def _add_signatures(items: DataFrame) -> DataFrame:
    """Hash the labels, then add each item's tag count (``size``) and a 128-bit ``signature`` of its tags."""
    labels = sort_array(
        transform("labels", lambda label: xxhash64(lit("label"), label))
    )
    signature = struct(
        *[
            xxhash64(lit(half), "members", "labels").alias(half)
            for half in ("high", "low")
        ]
    )
    normalized_df = items.withColumns(
        {"members": sort_array("members"), "labels": labels}
    )
    return normalized_df.withColumns(
        {"size": F.size("members") + F.size("labels"), "signature": signature}
    )


def _split_duplicate_items(
    items: DataFrame, limit: int
) -> tuple[DataFrame, list[DataFrame]]:
    """Return the items to search, and precomputed candidates for items in large duplicate groups.

    Each such group keeps ``limit + 1`` representatives in the search so other items still find enough neighbours.
    """
    key = ["signature"]
    hot_keys = ScratchTable(
        items.groupBy(key).count().filter(col("count") > MANY_COPIES), "crowded"
    )
    if hot_keys.count == 0:
        return items, []
    duplicates_df, remaining_df = (
        lookup(items, hot_keys, key, "number", how, hot_keys.rows)
        for how in ("left_semi", "left_anti")
    )
    representatives_df = ScratchTable(
        top_per_group(duplicates_df, key, ["number"], limit + 1).drop("position"),
        "first-copies",
    ).rows
    neighbours_df = representatives_df.groupBy(key).agg(
        collect_list("number").alias("partners")
    )
    matched_df = salted_join(
        duplicates_df, neighbours_df, key, "number", key_counts=hot_keys.rows
    )
    candidates_df = matched_df.selectExpr(
        "id", "number", "partners", "array_repeat(1D, size(partners)) AS scores"
    )
    return remaining_df.unionByName(representatives_df), [candidates_df]


def _is_long() -> Column:
    return col("size") > LONG_ITEM


def _jaccard(intersection_size: Column, other_size: Column) -> Column:
    return intersection_size / (col("size") + other_size - intersection_size)


def _seats(
    items: DataFrame, popular_members: ScratchTable, how: str, *columns: str
) -> DataFrame:
    """Return the (item, member) postings for popular members (``left_semi``) or rare members (``left_anti``)."""
    postings_df = items.select("number", *columns, explode("members").alias("member"))
    return lookup(
        postings_df,
        popular_members,
        ["member"],
        "number",
        how,
        key_counts=popular_members.rows,
    )


def _apply_in_buckets(
    rows: DataFrame,
    key: str,
    size: int,
    step: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Hash about ``size`` rows into buckets by ``key`` and apply ``step`` to each. Every key must have few rows."""
    num_buckets = max(math.ceil(size / SEATS_PER_BUCKET), 1)
    bucketed_df = rows.withColumn("bucket", pmod(xxhash64(key), lit(num_buckets)))
    return (
        repartition_for_fanout(bucketed_df, "bucket")
        .groupBy("bucket")
        .applyInArrow(step, schema)
    )


def _pairs_with_long_items(
    items: DataFrame, popular_members: ScratchTable, limit: int
) -> DataFrame:
    """Generate candidates in both directions between each long item and the items that share a rare member with it."""
    postings_df = _seats(items, popular_members, "left_anti", "size")
    long_postings_df = postings_df.filter(_is_long()).selectExpr(
        "member", "number AS long_number"
    )
    pairs_df = (
        postings_df.join(long_postings_df, "member")
        .filter("number != long_number")
        .select("number", "long_number")
        .distinct()
    )

    tags_df = items.select("id", "number", "size", explode_outer("tags").alias("tag"))
    long_item_tags_df = tags_df.filter(_is_long()).toDF(
        "long_id", "long_number", "long_size", "tag"
    )
    overlap_df = (
        pairs_df.join(tags_df, "number")
        .join(long_item_tags_df, ["long_number", "tag"])
        .drop("tag")
    )
    scored_df = overlap_df.groupBy(*overlap_df.columns).agg(
        _jaccard(count("*"), col("long_size")).alias("score")
    )

    both_directions = "stack(2, id, number, long_number, long_id, long_number, number) AS (id, number, partner)"
    top_k_df = top_per_group(
        scored_df.selectExpr(both_directions, "score").distinct(),
        ["number"],
        [desc("score"), "partner"],
        limit,
    )
    return top_k_df.selectExpr(
        "id", "number", "array(partner) AS partners", "array(score) AS scores"
    )


def _explode_subsets(popular_postings_df: DataFrame) -> DataFrame:
    """Return one row per item and ``subset`` of its ``common`` tags (its popular members and its labels).

    A ``wide`` item emits its MinHash bands. Any other item emits every subset that contains a member.
    """
    member_hashes = sort_array(collect_list(xxhash64("member")))
    grouped_df = (
        repartition_for_fanout(popular_postings_df, "number")
        .groupBy("number", "id", "size", "labels")
        .agg(member_hashes.alias("stars"))
    )
    is_wide = (F.size("stars") > FEW_MEMBERS) | (F.size("labels") > FEW_LABELS)
    items = grouped_df.withColumns(
        {"common": concat("stars", "labels"), "wide": is_wide}
    )
    exploded_df = items.withColumn(
        "chosen", explode(when(col("wide"), _bands()).otherwise(_subsets()))
    )
    return exploded_df.select(
        *("id", "number", "size", "common", "wide"),
        xxhash64("chosen").alias("subset"),
        col("chosen")[0].alias("star"),
        F.size("chosen").alias("width"),
    )


def _subsets() -> Column:
    """Enumerate the subsets of ``common`` that contain a popular member. Those members (``stars``) must come first."""
    masks = expr(
        "filter(sequence(1, shiftleft(1, size(common)) - 1), mask -> mask % shiftleft(1, size(stars)) > 0)"
    )
    return transform(
        masks,
        lambda mask: F.filter("common", lambda _, index: bit_get(mask, index) == 1),
    )


def _bands() -> Column:
    """Build bands: all of ``common``, each popular member, and each permutation's prefixes, led by a popular member."""

    def bands_for_seed(seed: Column) -> Column:
        def sort_by_hash(tags_col: str) -> Column:
            hashed_tags = transform(
                tags_col, lambda tag: struct(xxhash64(seed, tag), tag.alias("tag"))
            )
            return sort_array(hashed_tags)["tag"]

        permutation = array_union(
            F.slice(sort_by_hash("stars"), 1, 1), sort_by_hash("common")
        )
        widths = lit(list(BAND_WIDTHS))
        return transform(
            widths,
            lambda width: array_intersect("common", F.slice(permutation, 1, width)),
        )

    minhash_bands = flatten(
        transform(sequence(lit(1), lit(HASH_ORDERS)), bands_for_seed)
    )
    return array_distinct(
        concat(
            array("common"),
            transform("stars", lambda member: array(member)),
            minhash_bands,
        )
    )


def _smallest_item_candidates(subsets_df: DataFrame, limit: int) -> DataFrame:
    """For each item and subset, return the smallest items containing that subset as candidates.

    When all subsets are enumerated, the score treats the subset as the whole intersection. This underestimates
    pairs with a larger overlap, but those pairs also match on the larger subset or on a rare member, and only
    the highest score is kept.
    """
    key = ["subset", "star"]
    # Keep limit + 1 candidates, since an item may match itself.
    candidates_df = (
        top_per_group(
            subsets_df, key, ["size", xxhash64("subset", "number")], limit + 1
        )
        .groupBy(*key)
        .agg(
            collect_list(struct("number", "size", "common")).alias("list"),
            F.max("wide").alias("any_wide"),
        )
        .filter(F.size("list") > 1)
        .selectExpr(
            *key,
            "any_wide",
            "list.number AS partners",
            "list.size AS sizes",
            "list.common AS commons",
        )
    )
    intersection_scores = zip_with(
        "commons",
        "sizes",
        lambda common, size: _jaccard(F.size(array_intersect("common", common)), size),
    )
    subset_scores = transform("sizes", lambda size: _jaccard(col("width"), size))
    scores = when(col("wide") | col("any_wide"), intersection_scores).otherwise(
        subset_scores
    )
    return salted_join(subsets_df, candidates_df, key, "number").select(
        "id", "number", "partners", scores.alias("scores")
    )
