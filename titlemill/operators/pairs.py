"""Count co-occurrences of list members while avoiding quadratic cost on long lists.

Members are paired directly only on lists of at most ``LONG_LIST`` entries, so that work stays
proportional to the number of entries. Longer lists are handled exactly through ``Cohorts``.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    bit_xor,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    expr,
    inline,
    lit,
    posexplode,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from titlemill.operators.frames import union_all
from titlemill.operators.joins import (
    SaltedRows,
    lookup,
    salted_join,
    repartition_for_fanout,
)
from titlemill.session import min_shuffle_partitions
from titlemill.sources.scratch import ScratchTable

LONG_LIST = 256

# Up to this length, generating a list's pairs is cheaper than the shuffle needed to deduplicate lists.
TINY_LIST = 16

# Target number of pairs per task, which bounds task memory.
PAIRS_PER_TASK = 2_000_000

# A cohort on more long lists than this is a hub. It has too many list pairs, so it is joined to other cohorts directly.
HUB_LISTS = 32

# Decides from two members' roles on a list whether that list counts as ``marked``. Must be symmetric.
RolePredicate = Callable[[Column, Column], Column]

_COHORT_PAIR_COLUMNS = ("group", "cohort_a", "role_a", "cohort_b", "role_b")


def pair_count(members: str) -> Column:
    """Return the number of unordered pairs in an array column."""
    length = size(members).cast("long")
    return shiftright(length * (length - 1), 1)


def deduplicate_lists(
    lists_df: DataFrame, members: str, *other_arrays: str
) -> DataFrame:
    """Deduplicate lists longer than ``TINY_LIST``, keeping the lowest ``group`` and the number of ``copies``."""
    is_tiny = size(members) <= TINY_LIST
    grouped = lists_df.filter(~is_tiny).groupBy(members, *other_arrays)
    deduplicated_df = grouped.agg(
        F.min("group").alias("group"), count("*").alias("copies")
    )
    return (
        lists_df.filter(is_tiny)
        .withColumn("copies", lit(1))
        .unionByName(repartition_for_fanout(deduplicated_df, "group"))
    )


def tiled_pairs(lists_df: DataFrame, column: str) -> DataFrame:
    """Explode an array of distinct entries into its pairs ``a < b``. Use when every pair is needed in the output.

    Lists are split into blocks and the block pairs (tiles) are distributed across tasks, so no single row
    expands to more than ``LONG_LIST`` squared pairs.
    """
    other_columns = [name for name in lists_df.columns if name != column]

    def explode_block_starts(start: Column) -> Column:
        return explode(sequence(start, size(column), lit(LONG_LIST)))

    tiles_df = (
        lists_df.withColumn(column, sort_array(column))
        .filter(size(column) > 1)
        .withColumn("_i", explode_block_starts(lit(1)))
        .withColumn("_j", explode_block_starts(col("_i")))
        .select(
            *other_columns,
            F.slice(column, "_i", LONG_LIST).alias("a"),
            F.slice(column, "_j", LONG_LIST).alias("b"),
        )
    )
    return (
        repartition_for_fanout(tiles_df, "a", "b")
        .withColumn("a", explode("a"))
        .withColumn("b", explode("b"))
        .filter("a < b")
    )


class Cohorts:
    """Members of long lists, grouped by exactly which long lists they are on, and in which role.

    Members of a cohort are interchangeable, so two members' co-occurrences on long lists depend only on their
    cohorts. A list of 50,000 names that overlaps no other is one cohort, not a billion pairs.

    The input has ``group``, ``member`` and ``role``. ``members`` maps each member to its ``cohort`` and its number of
    ``lists``. ``overlaps`` holds only the cohort pairs that co-occur on multiple lists, in both directions and
    including self-pairs, with the number of lists ``shared`` and of those ``marked`` by the role predicate. Pairs come
    from the intersections of two lists, so cohorts that co-occur only once are never paired, unless one is a hub.
    """

    def __init__(
        self, memberships: DataFrame, is_marked: RolePredicate = lambda a, b: lit(False)
    ):
        # Two independent 64-bit digests of the member's lists. XOR avoids sorting or collecting them into an array.
        digests = [bit_xor(xxhash64(lit(seed), "group", "role")) for seed in (1, 2)]
        cohort_id = concat_ws(":", *digests).alias("cohort")
        cohorts_df = memberships.groupBy("member").agg(
            cohort_id, count("*").alias("lists")
        )
        self.members = ScratchTable(cohorts_df, "cohorts")
        cohort_lists_df = lookup(memberships, self.members, ["member"], "group").select(
            "group", "cohort", "role", "lists"
        )
        self._seats = ScratchTable(cohort_lists_df.distinct(), "seats").rows
        self._counts = _pair_counts(is_marked(col("role_a"), col("role_b")), lit(1))

        self_pairs_df = self._seats.select(
            "group", "cohort", "role", "cohort", "role"
        ).toDF(*_COHORT_PAIR_COLUMNS)
        cooccurrences_df = union_all(
            [
                self_pairs_df,
                self._meetings_in_intersections(),
                self._meetings_with_hubs(),
            ]
        )
        pair_counts_df = (
            cooccurrences_df.groupBy("cohort_a", "cohort_b")
            .agg(*self._counts)
            .filter("shared > 1")
        )
        both_directions = array_distinct(
            array(array("cohort_a", "cohort_b"), array("cohort_b", "cohort_a"))
        )
        overlaps_df = pair_counts_df.withColumn("ends", explode(both_directions))
        self.overlaps = ScratchTable(
            overlaps_df.selectExpr(
                "ends[0] AS cohort_a", "ends[1] AS cohort_b", "shared", "marked"
            ),
            "overlaps",
        )

    def annotate(self, pairs: DataFrame) -> DataFrame:
        """Add ``long_shared`` and ``long_marked`` to member pairs ``a``, ``b``; 0 if no long list has both.

        The lookup starts from the member with fewer lists and matches them against the other member's lists.
        """
        annotated_df = pairs
        for end, other in (("a", "b"), ("b", "a")):
            cohorts = self.members.renamed(end, f"cohort_{end}", f"lists_{end}")
            annotated_df = lookup(
                ScratchTable(annotated_df, "pairs").rows, cohorts, [end], other, "left"
            )
        join_keys = ["cohort_a", "cohort_b"]
        fewer_lists_first = {
            end: expr(f"if(lists_a > lists_b, {other}, {end})")
            for end, other in (join_keys, join_keys[::-1])
        }
        keyed_df = annotated_df.withColumns(
            {**fewer_lists_first, "_pair": xxhash64("a", "b")}
        ).drop("lists_a", "lists_b")
        annotated_df = ScratchTable(keyed_df, "pairs").rows

        candidates_df = salted_join(
            annotated_df.select(join_keys).dropna().distinct(),
            self._seats_as("a"),
            ["cohort_a"],
            "cohort_b",
        )
        counts_df = (
            candidates_df.join(self._seats_as("b"), ["group", "cohort_b"])
            .groupBy(join_keys)
            .agg(*self._counts)
        )
        counts_table = ScratchTable(counts_df, "shared").renamed(
            *join_keys, "long_shared", "long_marked"
        )
        joined_df = lookup(annotated_df, counts_table, join_keys, "_pair", "left")
        return joined_df.drop(*join_keys, "_pair").fillna(
            0, ["long_shared", "long_marked"]
        )

    def pairs(self, min_shared: int) -> DataFrame:
        """Return the member pairs ``a < b`` that share at least ``min_shared`` long lists, which must be 2 or more."""
        pairs_df = self.overlaps.rows.filter(col("shared") >= min_shared)
        for end in ("a", "b"):
            members_df = self.members.rows.drop("lists").toDF(end, f"cohort_{end}")
            pairs_df = salted_join(
                repartition_for_fanout(members_df, end),
                pairs_df,
                [f"cohort_{end}"],
                end,
                rows_per_salt=LONG_LIST,
            )
        return pairs_df.filter("a < b").select("a", "b", "shared", "marked")

    def sum_over_partners(self, values_df: DataFrame) -> DataFrame:
        """For each ``member``, count the ``partners`` it shares a long list with and sum their ``value``.

        Each list's total is added to all its members, then the overlaps are used to correct for double counting.
        """
        by_cohort, by_list, overlaps = self._fixed_sides
        sum_exprs = [F.sum("total").alias("total"), F.sum("size").alias("size")]
        member_values_df = values_df.join(self.members.rows, "member")
        cohort_totals_df = member_values_df.groupBy("cohort").agg(
            F.sum("value").alias("total"), count("*").alias("size")
        )
        list_totals_df = by_list.join(
            by_cohort.join(cohort_totals_df).groupBy("group").agg(*sum_exprs)
        ).select("cohort", "total", "size")
        corrections_df = overlaps.join(cohort_totals_df).selectExpr(
            "cohort_a", "(1 - shared) * total", "(1 - shared) * size"
        )
        # A cohort is no larger than one list, so this join has no hot key.
        member_totals_df = member_values_df.join(
            list_totals_df.union(corrections_df).groupBy("cohort").agg(*sum_exprs),
            "cohort",
        )
        return member_totals_df.selectExpr(
            "member", "total - value AS value", "size - 1 AS partners"
        )

    @cached_property
    def _fixed_sides(self) -> tuple[SaltedRows, SaltedRows, SaltedRows]:
        cohort_lists_df = self._seats.select("group", "cohort")
        overlaps_df = self.overlaps.rows.selectExpr(
            "cohort_a", "cohort_b AS cohort", "shared"
        )
        return (
            SaltedRows(cohort_lists_df, ["cohort"], "group"),
            SaltedRows(cohort_lists_df, ["group"], "cohort"),
            SaltedRows(overlaps_df, ["cohort"], "cohort_a"),
        )

    def _seats_as(self, end: str) -> DataFrame:
        return self._seats.toDF("group", f"cohort_{end}", f"role_{end}", f"lists_{end}")

    def _meetings_in_intersections(self) -> DataFrame:
        """Return one row per shared list for each pair of non-hub cohorts that share at least two lists."""
        non_hubs_df = self._seats.filter(col("lists").between(2, HUB_LISTS))
        collected_df = non_hubs_df.groupBy("cohort").agg(
            collect_list(struct("group", "role")).alias("places")
        )
        list_pairs_df = collected_df.withColumn("one", explode("places")).withColumn(
            "other", explode("places")
        )
        intersections_df = (
            list_pairs_df.filter("one < other")
            .groupBy(array("one.group", "other.group").alias("groups"))
            .agg(
                collect_list(
                    struct("cohort", array("one.role", "other.role").alias("roles"))
                ).alias("seats")
            )
        )
        pairs_df = tiled_pairs(intersections_df, "seats").select(
            "a", "b", posexplode("groups").alias("side", "group")
        )
        cooccurrences_df = pairs_df.selectExpr(
            "`group`", "a.cohort", "a.roles[side]", "b.cohort", "b.roles[side]"
        )
        return cooccurrences_df.toDF(*_COHORT_PAIR_COLUMNS).distinct()

    def _meetings_with_hubs(self) -> DataFrame:
        hubs_df = self._seats_as("a").filter(col("lists_a") > HUB_LISTS)
        candidates_df = self._seats_as("b").filter("lists_b > 1")
        cooccurrences_df = salted_join(
            candidates_df, hubs_df, ["group"], "cohort_b", rows_per_salt=LONG_LIST
        )
        return cooccurrences_df.filter(
            (col("lists_b") <= HUB_LISTS) | (col("cohort_a") < col("cohort_b"))
        ).select(*_COHORT_PAIR_COLUMNS)


def find_frequent_pairs(
    lists_df: DataFrame, min_shared: int, is_marked: RolePredicate
) -> DataFrame:
    """Return the member pairs ``a < b`` on at least ``min_shared`` lists, with ``shared`` and ``marked`` list counts.

    ``lists_df`` has a unique ``group``, the array of its distinct ``members``, and the array of their ``roles``.
    """
    if min_shared < 2:
        raise ValueError(f"a repeated pair shares at least two lists, not {min_shared}")
    length = size("members")
    lists_table = ScratchTable(lists_df, "lists", longest=F.max(length))
    short_lists_df = lists_table.rows.filter(length.between(2, LONG_LIST))
    if (lists_table.measures["longest"] or 0) <= LONG_LIST:
        return _direct_pairs(short_lists_df, min_shared, is_marked)

    short_list_pairs_df = _direct_pairs(short_lists_df, 1, is_marked)
    exploded_members = inline(arrays_zip("members", "roles")).alias("member", "role")
    cohorts = Cohorts(
        lists_table.rows.filter(length > LONG_LIST).select("group", exploded_members),
        is_marked,
    )
    total_counts_df = cohorts.annotate(short_list_pairs_df).selectExpr(
        "a", "b", "shared + long_shared AS shared", "marked + long_marked AS marked"
    )
    candidates_df = total_counts_df.filter(col("shared") >= min_shared).unionByName(
        cohorts.pairs(min_shared)
    )
    return candidates_df.groupBy("a", "b").agg(
        F.max("shared").alias("shared"), F.max("marked").alias("marked")
    )


def _direct_pairs(
    lists_df: DataFrame, min_shared: int, is_marked: RolePredicate
) -> DataFrame:
    """Compute and materialize the result of ``find_frequent_pairs`` for short lists.

    Tasks on both sides of the shuffle hold the pairs they count in memory, and pairs take many times the space of
    their lists, so the number of tasks scales with the number of pairs.
    """
    deduplicated_df = deduplicate_lists(lists_df, "members", "roles")
    num_tasks = math.ceil(
        (deduplicated_df.agg(F.sum(pair_count("members"))).first()[0] or 0)
        / PAIRS_PER_TASK
    )
    with min_shuffle_partitions(lists_df.sparkSession, num_tasks):
        pair_counts_df = (
            repartition_for_fanout(deduplicated_df, "group", "members")
            .selectExpr("*", "explode(sequence(1, size(members) - 1)) AS i")
            .selectExpr("*", "explode(sequence(0, i - 1)) AS j")
            .groupBy(
                expr("least(members[i], members[j]) AS a"),
                expr("greatest(members[i], members[j]) AS b"),
            )
            .agg(
                *_pair_counts(
                    is_marked(expr("roles[i]"), expr("roles[j]")), col("copies")
                )
            )
        )
        return ScratchTable(
            pair_counts_df.filter(col("shared") >= min_shared), "pairs"
        ).rows


def _pair_counts(is_marked: Column, weight: Column) -> list[Column]:
    return [
        F.sum(weight).alias("shared"),
        F.sum(when(is_marked, weight).otherwise(0)).alias("marked"),
    ]
