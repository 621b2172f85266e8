"""Graph links partitioned into fixed blocks, so that each iteration shuffles only node values.

This is a vertex cut, as in PowerGraph (Gonzalez et al., 2012). Each link belongs to one block, and each node to one
node partition (its ``home``). A node partition sends a node's value to the blocks that hold its links, and these
reply with the sum of its incoming contributions. Both sides know the order of the nodes in a message, so it is a
plain array of values. A node costs two values per block that holds one of its groups, regardless of its degree.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    arrays_zip,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    inline,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from titlemill.operators.joins import lookup
from titlemill.operators.pairs import Cohorts, pair_count
from titlemill.session import (
    min_shuffle_partitions,
    shuffle_partitions,
    temporary_settings,
)
from titlemill.sources.scratch import BlobTable, ScratchTable, checkpoint

# Target number of member pairs per block, which bounds task memory.
BLOCK_PAIRS = 2_000_000
_BLOCKS_PER_TASK = 8

# A cluster of groups with more pairs than this fraction of a block is split into chunks to keep blocks balanced.
_CHUNK_FRACTION = 1 / 8

# Rounds of pointer jumping: n rounds follow a chain of leaders for 2**n steps. Affects only message size.
_LEADER_JUMPS = 2

# Sentinel block ID that node partitions use to exchange messages with the cohorts.
_COHORT_BLOCK_ID = -1

# Link dtypes: a pair of node IDs, and a pair of indices into the block's sorted nodes.
_ENDS = np.dtype(("<i8", 2))
_PLACES = np.dtype(("<i4", 2))

_BLOCK_SCHEMA = "block long, nodes array<long>, links binary"
_PACKED_LINKS_SCHEMA = "block long, peer long, links binary"
_ROUTE_SCHEMA = "block long, peer long, nodes array<long>, degrees array<long>"
_NODE_PARTITION_SCHEMA = "block long, nodes array<long>, degrees array<long>, peers array<long>, sizes array<long>, places binary"
_MESSAGE_SCHEMA = "block long, peer long, numbers array<double>"


class LinkBlocks:
    """The distinct links within short ``groups`` (``group``, ``nodes``) and among the ``cohorts`` of long ones.

    ``hubs`` are nodes that appear in too many groups to be useful for clustering them. ``count`` is the number of
    linked nodes. A node's score is ``base`` plus ``damping`` times the sum of its contributions in ``inflow``, which
    is the result of ``pass_on``, or None before the first iteration.
    """

    def __init__(self, groups: DataFrame, hubs: Sequence[int], cohorts: Cohorts | None):
        leader = coalesce(
            array_min(F.filter("nodes", lambda node: ~node.isin(hubs))),
            array_min("nodes"),
        )
        annotated_df = groups.withColumns(
            {"leader": leader, "pairs": pair_count("nodes")}
        )
        groups_table = ScratchTable(annotated_df, "groups", pairs=F.sum("pairs"))
        self._cohorts = cohorts
        self._blocks = math.ceil((groups_table.measures["pairs"] or 1) / BLOCK_PAIRS)
        # Use at least two partitions, since Spark would reshuffle a single partition for every join.
        parallelism = min(self._blocks, shuffle_partitions(groups.sparkSession))
        self._tasks = max(2, parallelism, self._blocks // _BLOCKS_PER_TASK)

        with min_shuffle_partitions(groups.sparkSession, self._tasks):
            groups_by_block = self._by_block(
                _assign_blocks(groups_table.rows.filter("pairs > 0"), self._blocks)
            )
            links_table = BlobTable(
                groups_by_block.applyInArrow(_build_link_block, _BLOCK_SCHEMA), "links"
            )
            duplicates_table = BlobTable(self._surplus(links_table.rows), "surplus")
        cogrouped = self._by_block(links_table.rows).cogroup(
            self._by_block(duplicates_table.rows)
        )
        self._links = self._pinned(
            cogrouped.applyInArrow(_drop_duplicate_links, _BLOCK_SCHEMA)
        )
        for table in (groups_table, links_table, duplicates_table):
            table.drop()

        routes = _map_blocks(
            self._links, partial(_build_routes, homes=self._blocks), _ROUTE_SCHEMA
        )
        if cohorts:
            degrees_df = cohorts.sum_over_partners(
                cohorts.members.rows.selectExpr("member", "0 AS value")
            )
            self._cohort_routes = BlobTable(
                self._from_cohorts(degrees_df, "partners"), "routes"
            ).rows
            routes = routes.union(self._cohort_routes)
        self._homes = self._pinned(
            self._by_block(routes).applyInArrow(
                _build_node_partition, _NODE_PARTITION_SCHEMA
            )
        )
        self.count: int = self._homes.agg(F.sum(F.size("nodes"))).first()[0] or 0

    def pass_on(
        self, inflow: DataFrame | None, base: float, damping: float
    ) -> DataFrame:
        """Distribute each node's score evenly across its links and return the next iteration's ``inflow``."""
        sent_df = self._at_homes(
            inflow,
            partial(_compute_contributions, base=base, damping=damping),
            _MESSAGE_SCHEMA,
        )
        if self._cohorts:
            sent_df = BlobTable(sent_df, "shares").rows
        cogrouped = self._links.groupBy("block").cogroup(
            self._by_block(sent_df.filter(col("block") != _COHORT_BLOCK_ID))
        )
        num_partitions = self._blocks
        received_df = cogrouped.applyInArrow(
            lambda block, messages: _propagate_contributions(
                block, messages, num_partitions
            ),
            _MESSAGE_SCHEMA,
        )
        if not self._cohorts:
            return received_df
        members_df = self._cohort_routes.selectExpr(
            "peer AS block", "block AS peer", "member"
        )
        values_df = sent_df.join(members_df, ["block", "peer"]).select(
            inline(arrays_zip("member", "numbers"))
        )
        sums_df = self._cohorts.sum_over_partners(values_df.toDF("member", "value"))
        return received_df.union(self._from_cohorts(sums_df, "value").drop("member"))

    def scores(
        self, inflow: DataFrame | None, base: float, damping: float
    ) -> DataFrame:
        """Return every linked ``node`` with its ``degree`` and ``score``."""
        step = partial(_compute_scores, base=base, damping=damping)
        return self._at_homes(inflow, step, "node long, degree long, score double")

    def _at_homes(
        self, inflow: DataFrame | None, step: Callable[..., pa.Table], schema: str
    ) -> DataFrame:
        if inflow is None:
            return _map_blocks(self._homes, lambda home: step(home, 0.0), schema)
        cogrouped = self._homes.groupBy("block").cogroup(self._by_block(inflow))
        return cogrouped.applyInArrow(
            lambda home, messages: step(home, _sum_messages(home, messages)), schema
        )

    def _surplus(self, blocks_df: DataFrame) -> DataFrame:
        """Return the duplicate links each block must drop: those also in a lower-numbered block or a long group."""
        partitioned_df = _map_blocks(
            blocks_df,
            partial(_partition_links, judges=self._blocks),
            _PACKED_LINKS_SCHEMA,
        )
        duplicates_df = self._by_block(partitioned_df).applyInArrow(
            _find_duplicate_links, _PACKED_LINKS_SCHEMA
        )
        if not self._cohorts:
            return duplicates_df
        links_df = self._cohorts.annotate(
            _map_blocks(blocks_df, _link_rows, "block long, a long, b long")
        )
        long_group_links = self._by_block(
            links_df.filter("long_shared > 0").select("block", "a", "b")
        )
        return duplicates_df.union(
            long_group_links.applyInArrow(_pack_link_rows, _PACKED_LINKS_SCHEMA)
        )

    def _from_cohorts(self, sums_df: DataFrame, column: str) -> DataFrame:
        """Collect the sorted cohort members of each node partition, along with their ``column`` values."""
        by_partition = sums_df.groupBy(pmod("member", lit(self._blocks)).alias("block"))
        collected_df = by_partition.agg(
            sort_array(collect_list(struct("member", column))).alias("all")
        )
        return collected_df.selectExpr(
            "block", f"{_COHORT_BLOCK_ID}L AS peer", "`all`.member", f"`all`.{column}"
        )

    def _by_block(self, rows: DataFrame) -> GroupedData:
        return rows.repartition(self._tasks, "block").groupBy("block")

    def _pinned(self, rows: DataFrame) -> DataFrame:
        # A checkpoint preserves its partitioning only when adaptive query execution is disabled.
        with temporary_settings(
            rows.sparkSession, {"spark.sql.adaptive.enabled": "false"}
        ):
            return checkpoint(
                rows.repartition(self._tasks, "block").sortWithinPartitions("block")
            )


def _assign_blocks(groups: DataFrame, num_blocks: int) -> DataFrame:
    """Assign each group's ``nodes`` to a ``block``, aiming to co-locate groups that share members.

    Each node points to the lower-numbered node that is most often the leader of its groups. A cluster (``circle``)
    consists of the groups whose leaders reach the same node after a few steps along these pointers.
    """
    if num_blocks == 1:
        return groups.selectExpr("0L AS block", "nodes")
    memberships_df = groups.select(explode("nodes").alias("node"), "leader").filter(
        "leader < node"
    )
    leader_ranks_df = memberships_df.groupBy("node", "leader").agg(
        (-count("*")).alias("rank")
    )
    top_leaders_df = leader_ranks_df.groupBy("node").agg(
        F.min(struct("rank", "leader"))["leader"].alias("leader")
    )
    parents = ScratchTable(top_leaders_df, "leaders")

    def with_cluster(rows: DataFrame, salt_column: str) -> DataFrame:
        joined_df = lookup(
            rows, parents.renamed("leader", "circle"), ["leader"], salt_column, "left"
        )
        return joined_df.withColumn("circle", coalesce("circle", "leader"))

    for _ in range(_LEADER_JUMPS):
        parents = ScratchTable(
            with_cluster(parents.rows, "node").selectExpr("node", "circle AS leader"),
            "leaders",
        )
    pair_counts_df = groups.groupBy("leader").agg(F.sum("pairs").alias("pairs"))
    leaders_df = ScratchTable(with_cluster(pair_counts_df, "pairs"), "circles").rows
    chunk_counts_df = leaders_df.groupBy("circle").agg(
        ceil(F.sum("pairs") / (BLOCK_PAIRS * _CHUNK_FRACTION)).alias("pieces")
    )
    clusters = ScratchTable(
        lookup(
            leaders_df.drop("pairs"),
            ScratchTable(chunk_counts_df, "pieces"),
            ["circle"],
            "leader",
        ),
        "circles",
    )
    chunk_hash = xxhash64("circle", pmod(xxhash64("group"), "pieces"))
    return lookup(groups, clusters, ["leader"], "group").select(
        pmod(chunk_hash, lit(num_blocks)).alias("block"), "nodes"
    )


def _map_blocks(
    rows: DataFrame, step: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    def apply_per_row(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_idx in range(len(batch)):
                yield from step(pa.table(batch.slice(row_idx, 1))).to_batches()

    return rows.mapInArrow(apply_per_row, schema)


def _build_link_block(groups: pa.Table) -> pa.Table:
    """Build a block holding the sorted nodes and distinct links of the given groups."""
    nodes, node_idx = np.unique(_flatten_lists(groups["nodes"]), return_inverse=True)
    sizes = pc.list_value_length(groups["nodes"]).to_numpy()
    starts, link_keys = np.cumsum(sizes) - sizes, []
    for size in np.unique(sizes):
        members = np.sort(node_idx[starts[sizes == size, None] + np.arange(size)])
        lower, higher = np.triu_indices(size, 1)
        link_keys.append((members[:, higher] << 32 | members[:, lower]).ravel())
    links = np.sort(np.concatenate(link_keys))
    return _make_block(
        groups, nodes, links[np.append(True, links[1:] != links[:-1])].astype("<i8")
    )


def _partition_links(block: pa.Table, judges: int) -> pa.Table:
    """Hash a block's links into ``judges`` partitions, so copies of a link from any block are co-located."""
    endpoints = _link_endpoints(block)
    return _pack_links(block, (endpoints[:, 0] ^ endpoints[:, 1]) % judges, endpoints)


def _find_duplicate_links(claims: pa.Table) -> pa.Table:
    """Route each duplicate link back to every block that contains it, except the lowest-numbered one."""
    claims = claims.sort_by("peer")
    endpoints = _unpack_blobs(claims["links"], _ENDS)
    block_ids = np.repeat(
        claims["peer"].to_numpy(),
        pc.binary_length(claims["links"]).to_numpy() // _ENDS.itemsize,
    )
    sort_order = np.lexsort(endpoints.T)
    duplicate_idx = sort_order[1:][
        (endpoints[sort_order[1:]] == endpoints[sort_order[:-1]]).all(axis=1)
    ]
    return _pack_links(claims, block_ids[duplicate_idx], endpoints[duplicate_idx])


def _link_rows(block: pa.Table) -> pa.Table:
    links = _link_endpoints(block)
    return pa.table(
        {
            "block": pa.repeat(block["block"][0], len(links)),
            "a": links[:, 0],
            "b": links[:, 1],
        }
    )


def _pack_link_rows(links: pa.Table) -> pa.Table:
    return _pack_links(
        links,
        links["block"].to_numpy(),
        np.column_stack([links["a"].to_numpy(), links["b"].to_numpy()]),
    )


def _drop_duplicate_links(block: pa.Table, surplus: pa.Table) -> pa.Table:
    nodes = _flatten_lists(block["nodes"])
    links = _unpack_blobs(block["links"], "<i8")
    lower, higher = np.searchsorted(nodes, _unpack_blobs(surplus["links"], _ENDS)).T
    return _make_block(
        block, nodes, np.delete(links, np.searchsorted(links, higher << 32 | lower))
    )


def _build_routes(block: pa.Table, homes: int) -> pa.Table:
    """Build a block's routing table: its nodes and their local degrees, grouped by node partition."""
    nodes = _flatten_lists(block["nodes"])
    degrees = np.bincount(
        _unpack_blobs(block["links"], _PLACES).ravel(), minlength=len(nodes)
    )
    return _group_by_receiver(block, nodes % homes, nodes=nodes, degrees=degrees)


def _build_node_partition(routes: pa.Table) -> pa.Table:
    """Build a node partition: sorted nodes, their degrees, and the node indices of its peers' concatenated messages."""
    routes = routes.sort_by("peer")
    nodes, node_idx = np.unique(_flatten_lists(routes["nodes"]), return_inverse=True)
    arrays = {
        "nodes": nodes,
        "degrees": np.bincount(node_idx, _flatten_lists(routes["degrees"])),
        "peers": routes["peer"].to_numpy(),
        "sizes": pc.list_value_length(routes["nodes"]).to_numpy(),
    }
    columns = {
        name: _to_single_list_array(items.astype(np.int64))
        for name, items in arrays.items()
    }
    return pa.table(
        {
            "block": routes["block"][:1],
            **columns,
            "places": [node_idx.astype("<i4").tobytes()],
        }
    )


def _sum_messages(home: pa.Table, messages: pa.Table) -> np.ndarray:
    return np.bincount(
        _unpack_blobs(home["places"], "<i4"),
        _flatten_lists(messages.sort_by("peer")["numbers"]),
    )


def _compute_scores(
    home: pa.Table, inflow: np.ndarray | float, base: float, damping: float
) -> pa.Table:
    nodes = _flatten_lists(home["nodes"])
    scores = np.full(len(nodes), base) + damping * inflow
    return pa.table(
        {"node": nodes, "degree": _flatten_lists(home["degrees"]), "score": scores}
    )


def _compute_contributions(
    home: pa.Table, inflow: np.ndarray | float, base: float, damping: float
) -> pa.Table:
    contributions = ((base + damping * inflow) / _flatten_lists(home["degrees"]))[
        _unpack_blobs(home["places"], "<i4")
    ]
    peers = _flatten_lists(home["peers"])
    offsets = np.append(0, np.cumsum(_flatten_lists(home["sizes"])))
    payloads = pa.ListArray.from_arrays(offsets, contributions)
    return pa.table(
        {
            "block": peers,
            "peer": pa.repeat(home["block"][0], len(peers)),
            "numbers": payloads,
        }
    )


def _propagate_contributions(
    block: pa.Table, messages: pa.Table, homes: int
) -> pa.Table:
    """Propagate contributions along the block's links and route each node's sum back to its node partition."""
    partition_ids = _flatten_lists(block["nodes"]) % homes
    contributions = np.empty(len(partition_ids))
    contributions[np.argsort(partition_ids, kind="stable")] = _flatten_lists(
        messages.sort_by("peer")["numbers"]
    )
    a, b = _unpack_blobs(block["links"], _PLACES).T.astype(np.intp, order="C")
    sums = np.bincount(a, contributions[b], len(partition_ids)) + np.bincount(
        b, contributions[a], len(partition_ids)
    )
    return _group_by_receiver(block, partition_ids, numbers=sums.astype(np.float64))


def _make_block(source: pa.Table, nodes: np.ndarray, links: np.ndarray) -> pa.Table:
    return pa.table(
        {
            "block": source["block"][:1],
            "nodes": _to_single_list_array(nodes),
            "links": [links.tobytes()],
        }
    )


def _link_endpoints(block: pa.Table) -> np.ndarray:
    return _flatten_lists(block["nodes"])[_unpack_blobs(block["links"], _PLACES)]


def _group_by_receiver(
    sender: pa.Table, receivers: np.ndarray, **columns: np.ndarray
) -> pa.Table:
    """Group column values into one row per receiving ``block``, preserving order, with the sender as ``peer``."""
    sort_order = np.argsort(receivers, kind="stable")
    block_ids, starts = np.unique(receivers[sort_order], return_index=True)
    offsets = np.append(starts, len(receivers))
    list_columns = {
        name: pa.ListArray.from_arrays(offsets, items[sort_order])
        for name, items in columns.items()
    }
    return pa.table(
        {
            "block": block_ids,
            "peer": pa.repeat(sender["block"][0], len(block_ids)),
            **list_columns,
        }
    )


def _pack_links(
    sender: pa.Table, receivers: np.ndarray, endpoints: np.ndarray
) -> pa.Table:
    grouped = _group_by_receiver(sender, receivers, rows=np.arange(len(endpoints)))
    links = pa.array(
        [endpoints[rows.values.to_numpy()].tobytes() for rows in grouped["rows"]],
        pa.binary(),
    )
    return grouped.drop_columns("rows").append_column("links", links)


def _unpack_blobs(blobs: pa.ChunkedArray, dtype: np.dtype | str) -> np.ndarray:
    return np.frombuffer(b"".join(blobs.to_pylist()), dtype)


def _flatten_lists(lists: pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(lists).to_numpy()


def _to_single_list_array(items: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays([0, len(items)], items)
