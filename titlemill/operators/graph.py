"""Connected components, shortest distances and PageRank on a graph whose members are linked by sharing a group.

Intermediate results are materialized in the shared folder, which keeps query plans short and limits
recomputation after executor loss.
"""

from __future__ import annotations

import math
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    every,
    explode,
    get,
    lit,
    min_by,
    posexplode,
    size,
    spark_partition_id,
    transform,
    when,
    xxhash64,
)

from titlemill.operators import pairs
from titlemill.operators.frames import union_all
from titlemill.operators.joins import (
    MAX_HOT_KEYS,
    broadcast_if_small,
    fits_broadcast,
    lookup,
)
from titlemill.operators.kernels import connect_in_chunks, search_block
from titlemill.operators.link_blocks import LinkBlocks
from titlemill.operators.ranking import top_groups
from titlemill.sources.scratch import (
    BYTES_PER_FIELD,
    BlobTable,
    SizedDataFrame,
    ScratchTable,
)

# Number of edges a task processes at a time, which bounds its memory use.
EDGES_PER_CHUNK = 2_000_000

# BFS expands one level per pass for this many levels, which covers everything but a graph's long chains. The rest is
# partitioned into blocks of about this many memberships, and each pass then traverses a whole block.
SINGLE_LEVELS = 10
BLOCK_MEMBERSHIPS = 500_000

# A member of more groups than this is a hub: it connects many partitions of the graph and is assigned to none.
GROUPS_PER_PART = 2048

# Number of PageRank iterations between checkpoints.
CHECKPOINT_INTERVAL = 5


class Network:
    """A graph built from rows with a unique numeric ``group`` and the distinct ``names`` of its members.

    Iterations shuffle numeric ids instead of names. A member's ``node`` id is a hash of its name, so ids
    are assigned without a join; the rare hash collisions are detected and resolved by rehashing.

    ``nodes`` has ``name``, ``node``, the member's group count (``groups``) and the number of groups that list it first
    (``groups_led``).
    """

    def __init__(self, groups_df: DataFrame):
        groups = ScratchTable(groups_df, "lists", longest=F.max(size("names")))
        self.longest_group: int = groups.measures["longest"] or 0
        by_name = groups.rows.select(
            posexplode("names").alias("place", "name")
        ).groupBy("name")
        counts_df = by_name.agg(
            count("*").alias("groups"), count_if(col("place") == 0).alias("groups_led")
        )
        members = ScratchTable(counts_df, "members")

        self._clashes: list[list[int]] = []
        while colliding_ids := self._shared_numbers(members.rows):
            self._clashes.append(colliding_ids)
        self.nodes = members.rows.withColumn("node", self._number(col("name")))
        self._lists = groups.rows

    def memberships(self) -> DataFrame:
        """Return one row per ``group`` and member ``node``, with the group's ``first`` node."""
        exploded_df = self._lists.select(
            "group", get("names", 0).alias("first"), explode("names").alias("node")
        )
        return exploded_df.withColumns(
            {name: self._number(col(name)) for name in ("first", "node")}
        )

    def short_groups(self) -> DataFrame:
        """Return ``group`` and ``nodes`` for groups small enough to expand into pairs. Duplicates may be dropped."""
        return self._numbered(
            pairs.deduplicate_lists(
                self._lists.filter(size("names") <= pairs.LONG_LIST), "names"
            )
        )

    def long_groups(self) -> DataFrame:
        """Return ``group`` and ``nodes`` for groups too large to expand into pairs."""
        return self._numbered(self._lists.filter(size("names") > pairs.LONG_LIST))

    def _numbered(self, groups_df: DataFrame) -> DataFrame:
        return groups_df.select(
            "group", transform("names", self._number).alias("nodes")
        )

    def _number(self, name: Column) -> Column:
        node_id = hash_name(name, 0)
        for attempt, colliding_ids in enumerate(self._clashes, start=1):
            node_id = when(
                node_id.isin(colliding_ids), hash_name(name, attempt)
            ).otherwise(node_id)
        return node_id

    def _shared_numbers(self, members: DataFrame) -> list[int]:
        """Return colliding node ids. Expect none for a billion members, and a few hundred for a hundred billion."""
        counts_df = members.groupBy(self._number(col("name")).alias("node")).count()
        return [row.node for row in counts_df.filter("count > 1").collect()]


def hash_name(name: Column, attempt: int) -> Column:
    """Return a 64-bit hash of the name, salted so that each attempt is independent."""
    return xxhash64(lit(attempt), name)


def components(network: Network) -> DataFrame:
    """Return each member's ``name``, ``component`` and ``groups_led``, which sums to the component's group count.

    Each group is modelled as a star centred on its first member, which gives the same connectivity as a clique.
    """
    labels_df = _compose_merges(
        _contract(network.memberships().selectExpr("first AS a", "node AS b"))
    )
    return network.nodes.join(labels_df, "node").selectExpr(
        "name", "leader AS component", "groups_led"
    )


def _contract(edges: DataFrame) -> list[ScratchTable]:
    """Return successive ``node`` to ``leader`` mappings that give each component of edges ``a``, ``b`` one label.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each node is relabelled with the lowest-ranked
    node it is known to be connected to, using a new hash for each pass, and the merged graph is contracted
    again. Even for long chains the expected number of passes is logarithmic, each on a smaller graph.
    """
    merges: list[ScratchTable] = []
    labels = ScratchTable(_local_components(edges, seed=0), "ties")
    while labels.count:
        min_leader = min_by("leader", _rank("leader", seed=len(merges)))
        merges.append(
            ScratchTable(
                labels.rows.groupBy("node").agg(min_leader.alias("leader")), "merges"
            )
        )
        previous = labels
        labels = ScratchTable(
            _local_components(_merged(labels.rows, merges[-1]), seed=len(merges)),
            "ties",
        )
        previous.drop()
    return merges or [labels]


def _merged(edges: DataFrame, merges: ScratchTable) -> DataFrame:
    """Relabel both endpoints of each edge and return the distinct edges ``a``, ``b``, without self-loops."""
    relabelled_df = edges
    for endpoint, other in (("node", "leader"), ("leader", "node")):
        relabelled_df = lookup(
            relabelled_df,
            merges.renamed(endpoint, f"new_{endpoint}"),
            [endpoint],
            other,
            key_counts=edges.groupBy(endpoint).count(),
        )
    cross_edges_df = relabelled_df.filter("new_node != new_leader")
    return cross_edges_df.selectExpr(
        "least(new_node, new_leader) AS a", "greatest(new_node, new_leader) AS b"
    ).distinct()


def _rank(node: str, seed: int) -> Column:
    return xxhash64(lit(seed), node)


def _local_components(edges: DataFrame, seed: int) -> DataFrame:
    """Map each ``node`` to the lowest-ranked node (``leader``) connected to it within a partition.

    This acts as a partial aggregation for contraction: without a shuffle, it drops duplicate edges
    and follows transitive connections, while preserving connectivity.
    """
    ranked_df = edges.select(
        "a", "b", _rank("a", seed).alias("rank_a"), _rank("b", seed).alias("rank_b")
    )
    return ranked_df.mapInArrow(
        partial(connect_in_chunks, chunk_size=EDGES_PER_CHUNK), "node long, leader long"
    )


def _compose_merges(merges: list[ScratchTable]) -> DataFrame:
    """Compose successive label mappings, from the last and smallest back to the first."""
    composed: SizedDataFrame = merges[-1]
    for merge in reversed(merges[:-1]):
        joined_df = lookup(
            merge.rows, composed.renamed("leader", "final"), ["leader"], "node", "left"
        )
        composed = SizedDataFrame(
            joined_df.selectExpr("node", "coalesce(final, leader) AS leader"),
            merge.size_bytes,
        )
    return composed.rows


def distances(network: Network, sources: DataFrame) -> DataFrame:
    """Return each member's ``name``, ``groups`` and ``distance`` in hops from ``sources`` (null if unreachable).

    ``sources`` is a subset of ``network.nodes``. The breadth-first search (BFS) alternates between members and
    their groups, without generating member pairs, and runs until it finds no new nodes.
    """

    def materialize_level(members: DataFrame) -> ScratchTable:
        return ScratchTable(
            members.select("node", "groups"), "level", memberships=F.sum("groups")
        )

    memberships = ScratchTable(
        network.memberships().select("group", "node"), "memberships"
    )
    levels = [materialize_level(sources)]
    unpruned: list[ScratchTable] = []
    while levels[-1].count and len(levels) <= SINGLE_LEVELS:
        unpruned.append(levels[-1])
        levels.append(
            materialize_level(
                network.nodes.join(
                    _next_level(memberships.rows, levels), "node", "left_semi"
                )
            )
        )
        # Prune visited members whenever that halves a large table, so that later levels scan less data.
        visited_count = sum(level.measures["memberships"] for level in unpruned)
        if 2 * visited_count > memberships.count and not fits_broadcast(
            sources.sparkSession, memberships.size_bytes
        ):
            memberships, unpruned = _remove_visited(memberships, unpruned), []

    distances_df = union_all(
        level.rows.select("node", lit(depth).alias("distance"))
        for depth, level in enumerate(levels)
    )
    if levels[-1].count:
        frontier_df = levels[-1].rows.select(
            "node", lit(len(levels) - 1).alias("distance")
        )
        block_distances_df = _search_by_blocks(
            _assign_blocks(
                _remove_visited(memberships, unpruned) if unpruned else memberships
            ),
            frontier_df,
        )
        distances_df = distances_df.unionByName(
            block_distances_df.filter(col("distance") >= len(levels))
        )
    return network.nodes.join(distances_df, "node", "left").select(
        "name", "groups", "distance"
    )


def _assign_blocks(memberships: ScratchTable) -> DataFrame:
    """Assign each membership a ``block``, range-partitioning by contraction path to co-locate neighbouring groups."""
    paths_df = memberships.rows.withColumn(
        "step_0", F.min("node").over(Window.partitionBy("group"))
    )
    merges = _contract(paths_df.selectExpr("step_0 AS a", "node AS b"))
    for step, merge in enumerate(merges):
        mapping = merge.renamed(f"step_{step}", f"step_{step + 1}")
        paths_df = ScratchTable(
            lookup(paths_df, mapping, [f"step_{step}"], "group"), "paths"
        ).rows
    path_columns = [f"step_{step}" for step in range(len(merges), -1, -1)]
    partitioned_df = paths_df.repartitionByRange(
        math.ceil(memberships.count / BLOCK_MEMBERSHIPS), *path_columns, "group"
    )
    return ScratchTable(
        partitioned_df.select("group", "node", spark_partition_id().alias("block")),
        "blocks",
    ).rows


def _search_by_blocks(memberships: DataFrame, frontier: DataFrame) -> DataFrame:
    """Return each reachable ``node``'s ``distance``, searching blocks with improved distances until convergence."""
    best_distances = improved = ScratchTable(frontier, "distances")
    while improved.count:
        active_blocks_df = (
            lookup(memberships, improved, ["node"], "group", "left_semi")
            .select("block")
            .distinct()
        )
        active_df = memberships.join(
            broadcast_if_small(ScratchTable(active_blocks_df, "touched")), "block"
        )
        by_block = lookup(active_df, best_distances, ["node"], "group", "left").groupBy(
            "block"
        )
        improved = ScratchTable(
            by_block.applyInArrow(search_block, "node long, distance int"), "nearer"
        )
        shortest_df = (
            best_distances.rows.union(improved.rows)
            .groupBy("node")
            .agg(F.min("distance").alias("distance"))
        )
        previous = best_distances
        best_distances = ScratchTable(shortest_df, "distances")
        previous.drop()
    return best_distances.rows


def _next_level(memberships: DataFrame, levels: list[ScratchTable]) -> DataFrame:
    """Return the unvisited nodes one hop from the last BFS level."""
    frontier = levels[-1]
    counts_df = frontier.rows.toDF("node", "count")
    groups_df = lookup(
        memberships, frontier, ["node"], "group", "left_semi", counts_df
    ).select("group")
    frontier_groups = SizedDataFrame(
        groups_df, frontier.measures["memberships"] * BYTES_PER_FIELD
    )
    neighbours_df = memberships.join(
        broadcast_if_small(frontier_groups), "group", "left_semi"
    ).selectExpr("node", "true AS is_new")
    # The graph is undirected, so a neighbour is either unvisited or in one of the last two levels.
    visited_dfs = [
        level.rows.selectExpr("node", "false AS is_new") for level in levels[-2:]
    ]
    return (
        union_all([neighbours_df, *visited_dfs])
        .groupBy("node")
        .agg(every("is_new").alias("is_new"))
        .filter("is_new")
    )


def _remove_visited(
    memberships: ScratchTable, levels: list[ScratchTable]
) -> ScratchTable:
    """Return the memberships of nodes that are not in ``levels``, and drop the input table."""
    visited = SizedDataFrame(
        union_all(level.rows for level in levels),
        sum(level.size_bytes for level in levels),
    )
    unvisited_df = lookup(
        memberships.rows,
        visited,
        ["node"],
        "group",
        "left_anti",
        visited.rows.toDF("node", "count"),
    )
    remaining = ScratchTable(unvisited_df, "memberships")
    memberships.drop()
    return remaining


def pagerank(network: Network, iterations: int, damping: float) -> DataFrame:
    """Return each linked member's ``name``, ``degree`` and PageRank ``score``. Edges are undirected and unweighted."""
    links = _links(network)
    uniform_score = 1 / max(links.count, 1)
    contributions = None
    base_score = uniform_score
    checkpoint = None
    for iteration in range(1, iterations + 1):
        contributions = links.pass_on(contributions, base_score, damping)
        base_score = (1 - damping) * uniform_score
        if iteration % CHECKPOINT_INTERVAL == 0:
            previous = checkpoint
            checkpoint = BlobTable(contributions, "inflow")
            contributions = checkpoint.rows
            if previous is not None:
                previous.drop()
    return (
        links.scores(contributions, base_score, damping)
        .join(network.nodes, "node")
        .select("name", "degree", "score")
    )


def _links(network: Network) -> LinkBlocks:
    """Represent each edge exactly once: in the cohorts of the long groups, or else in a block of short groups."""
    cohorts = None
    if network.longest_group > pairs.LONG_LIST:
        cohorts = pairs.Cohorts(
            network.long_groups().selectExpr(
                "`group`", "explode(nodes) AS member", "0 AS role"
            )
        )
    hubs_df = top_groups(
        network.nodes.filter(col("groups") > GROUPS_PER_PART),
        "groups",
        "node",
        MAX_HOT_KEYS,
    )
    return LinkBlocks(
        network.short_groups(),
        [row.node for row in hubs_df.select("node").collect()],
        cohorts,
    )
