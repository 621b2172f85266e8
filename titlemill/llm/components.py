"""Connected components using alternating large-star and small-star steps, implemented with DataFrame operations only.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Adjacency lists are never
collected: each node's minimum neighbour is computed with partial aggregation and joined back to the edges
with a skew-aware join. Every step is materialized in the shared scratch directory.
"""

from __future__ import annotations

from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_if,
    greatest,
    isnotnull,
    when,
)

from titlemill.operators.joins import lookup
from titlemill.sources.scratch import SizedDataFrame, ScratchTable


def connected_components(edges: DataFrame) -> SizedDataFrame:
    """Map each ``node`` to its ``leader``, the minimum node of its component. Leaders get no row of their own.

    ``edges`` must have two columns of the same orderable type. Self-loops, duplicate edges and edges with a null
    endpoint are ignored.
    """
    oriented = edges.select(
        greatest(*edges.columns).alias("node"), F.least(*edges.columns).alias("leader")
    )
    links = ScratchTable(
        oriented.filter(col("node") != col("leader")).distinct(), "links"
    )
    steps = cycle([_large_star, _small_star])
    stable_steps = 0
    # Once neither step changes an edge, the graph has converged to disjoint stars.
    while links.count and stable_steps < 2:
        previous = links.select("node", "leader")
        relinked = next(steps)(previous.rows, _find_min_neighbours(previous)).groupBy(
            "node", "leader"
        )
        updated = ScratchTable(
            relinked.agg(bool_or("moved").alias("moved")),
            "stars",
            moves=count_if("moved"),
        )
        links.drop()
        links = updated
        stable_steps = 0 if updated.measures["moves"] else stable_steps + 1
    return links.select("node", "leader")


def merge_components(leaders: SizedDataFrame, edges: DataFrame) -> SizedDataFrame:
    """Update the components with new ``edges``, whose endpoints must be leaders or previously isolated nodes.

    Only the new edges are iterated over. Members of existing components are reassigned in a single join.
    """
    merged = connected_components(edges)
    return ScratchTable(
        _large_star(leaders.rows, merged).drop("moved").unionByName(merged.rows),
        "leaders",
    )


def _find_min_neighbours(links: SizedDataFrame) -> SizedDataFrame:
    """Return each node's minimum neighbour. The size of ``links`` bounds the result, so it need not be materialized."""
    return SizedDataFrame(
        links.rows.groupBy("node").agg(F.min("leader").alias("least")), links.size_bytes
    )


def _large_star(links: DataFrame, least: SizedDataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its minimum neighbour."""
    joined = lookup(links, least.renamed("leader", "least"), ["leader"], "node", "left")
    return joined.select(
        "node",
        coalesce("least", "leader").alias("leader"),
        isnotnull("least").alias("moved"),
    )


def _small_star(links: DataFrame, least: SizedDataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    moved = col("leader") != col("least")
    node = when(moved, col("leader")).otherwise(col("node"))
    joined = lookup(links, least, ["node"], "leader")
    return joined.select(
        node.alias("node"), col("least").alias("leader"), moved.alias("moved")
    )
