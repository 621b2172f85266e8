"""NumPy kernels that run on executors, each on a bounded chunk of data that Spark has partitioned and shuffled."""

from __future__ import annotations

import heapq
import sys
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle these functions by value, so executors need NumPy and PyArrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Number of tag occurrences per batch of the self-join on tags, regardless of how similar the rows are.
TAGS_PER_STEP = 40_000


def connect_in_chunks(
    batches: Iterator[pa.RecordBatch], chunk_size: int
) -> Iterator[pa.RecordBatch]:
    """Run ``connected_components`` on chunks of about ``chunk_size`` edges."""
    chunk, num_edges = [], 0
    for batch in batches:
        chunk.append(batch)
        num_edges += len(batch)
        if num_edges >= chunk_size:
            yield connected_components(pa.Table.from_batches(chunk))
            chunk, num_edges = [], 0
    if chunk:
        yield connected_components(pa.Table.from_batches(chunk))


def connected_components(edges: pa.Table) -> pa.RecordBatch:
    """Label each ``node`` of the edges ``a``, ``b`` with the lowest-ranked node in its component, as ``leader``."""
    encoded = (
        pa.chunked_array(edges["a"].chunks + edges["b"].chunks)
        .combine_chunks()
        .dictionary_encode()
    )
    endpoints = encoded.indices.to_numpy()
    ranks = np.empty(len(encoded.dictionary), dtype=np.int64)
    ranks[endpoints] = np.concatenate(
        [edges["rank_a"].to_numpy(), edges["rank_b"].to_numpy()]
    )
    rank_order = np.argsort(ranks)
    nodes = encoded.dictionary.to_numpy()[rank_order]
    src, dst = np.argsort(rank_order).astype(np.int32)[endpoints].reshape(2, -1)

    # Union-find: attach each edge's higher root to the lower, compress paths, and repeat for edges between trees.
    parent = np.arange(len(nodes), dtype=np.int32)
    while len(src):
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        src, dst = parent[src], parent[dst]
        roots_differ = src != dst
        src, dst = src[roots_differ], dst[roots_differ]
    return pa.record_batch({"node": nodes, "leader": nodes[parent]})


def search_block(memberships: pa.Table) -> pa.Table:
    """Run Dijkstra's algorithm on one block's groups and return each improved ``node`` with its new ``distance``."""
    groups_by_node = defaultdict(list)
    nodes_by_group = defaultdict(list)
    distances = {}
    for group, node, distance in zip(
        *(memberships[name].to_pylist() for name in ("group", "node", "distance"))
    ):
        groups_by_node[node].append(group)
        nodes_by_group[group].append(node)
        if distance is not None:
            distances[node] = distance
    updates = {}
    queue = sorted((distance, node) for node, distance in distances.items())
    while queue:
        distance, node = heapq.heappop(queue)
        for neighbour in (
            n
            for group in groups_by_node.pop(node, ())
            for n in nodes_by_group.pop(group, ())
        ):
            if distance + 1 < distances.get(neighbour, sys.maxsize):
                distances[neighbour] = updates[neighbour] = distance + 1
                heapq.heappush(queue, (distance + 1, neighbour))
    return pa.table(
        {
            "node": pa.array(list(updates), pa.int64()),
            "distance": pa.array(updates.values(), pa.int32()),
        }
    )


def compare_peers(seats: pa.Table, limit: int) -> pa.Table:
    """Return each row's top ``limit`` peers by Jaccard similarity of tags, as the lists ``partners`` and ``scores``.

    ``seats`` has one row per item (``id``, ``number``, ``tags``) and ``member``. Peers are rows with the same member.
    """
    seats = seats.sort_by([("member", "ascending"), ("number", "ascending")])
    member_codes = _factorize(seats["member"].combine_chunks())
    tags = seats["tags"].combine_chunks()
    tag_counts = tags.value_lengths().to_numpy()

    # Each row has a segment of a flat array, with one entry per peer. The pair (i, j) is at row_offsets[i] + j.
    peer_starts, peer_counts = _run_extents(member_codes)
    segment_starts = np.cumsum(peer_counts) - peer_counts
    row_offsets = segment_starts - peer_starts
    peer_idx = _concat_ranges(peer_starts, peer_counts)

    matches = _pairs_sharing_tag(member_codes, tags)
    shared_counts = sum(
        np.bincount(row_offsets[left] + right, minlength=len(peer_idx))
        for left, right in matches
    )
    similarity = shared_counts / (
        np.repeat(tag_counts, peer_counts) + tag_counts[peer_idx] - shared_counts
    )
    similarity[row_offsets + np.arange(len(seats))] = 0

    scores, top_idx = _pop_top_k(similarity, segment_starts, peer_counts, limit)
    is_match = scores > 0
    offsets = np.r_[0, np.cumsum(is_match.sum(axis=1))]
    return pa.table(
        {
            "id": seats["id"],
            "number": seats["number"],
            "partners": pa.ListArray.from_arrays(
                offsets, seats["number"].to_numpy()[peer_idx[top_idx[is_match]]]
            ),
            "scores": pa.ListArray.from_arrays(offsets, scores[is_match]),
        }
    )


def top_k_partners(partner_lists: pa.Table, limit: int) -> pa.Table:
    """Return the top ``limit`` distinct ``partners`` per ``id`` by max score, ranked from 1, excluding self-matches."""
    ids = partner_lists["id"].combine_chunks().dictionary_encode()
    partners = partner_lists["partners"].combine_chunks()
    scores = partner_lists["scores"].combine_chunks()
    row_idx = partners.value_parent_indices().to_numpy()
    numbers = partners.flatten().to_numpy()
    candidates = pa.table(
        {
            "item": ids.indices.to_numpy()[row_idx],
            "number": numbers,
            "score": scores.flatten(),
        }
    )
    without_self = candidates.filter(
        numbers != partner_lists["number"].to_numpy()[row_idx]
    )
    deduplicated = without_self.group_by(
        ["item", "number"], use_threads=False
    ).aggregate([("score", "max")])
    ranked = deduplicated.sort_by(
        [("item", "ascending"), ("score_max", "descending"), ("number", "ascending")]
    )

    position = (
        np.arange(1, len(ranked) + 1) - _run_extents(ranked["item"].to_numpy())[0]
    )
    top_k = ranked.append_column("position", pa.array(position, pa.int32())).filter(
        position <= limit
    )
    columns = [
        ids.dictionary.take(top_k["item"]),
        top_k["number"],
        top_k["position"],
        top_k["score_max"],
    ]
    return pa.table(columns, names=["id", "number", "position", "similarity"])


def _pairs_sharing_tag(
    member: np.ndarray, tags: pa.ListArray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Self-join rows on member and tag, yielding batches of row index pairs, one pair per shared tag."""
    tag_codes = _factorize(tags.flatten())
    row_idx = np.repeat(np.arange(len(member)), tags.value_lengths().to_numpy())
    join_keys = member[row_idx] * len(tag_codes) + tag_codes
    key_order = np.argsort(join_keys)
    row_idx = row_idx[key_order]
    starts, lengths = _run_extents(join_keys[key_order])
    for offset in range(0, len(row_idx), TAGS_PER_STEP):
        batch = slice(offset, offset + TAGS_PER_STEP)
        yield np.repeat(row_idx[batch], lengths[batch]), row_idx[
            _concat_ranges(starts[batch], lengths[batch])
        ]


def _pop_top_k(
    values: np.ndarray, starts: np.ndarray, lengths: np.ndarray, limit: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``limit`` largest values of each segment and their indices, zeroing them in ``values`` in place."""
    top_values = np.empty((len(starts), limit))
    top_idx = np.empty((len(starts), limit), dtype=np.int64)
    for rank in range(limit):
        segment_max = np.maximum.reduceat(values, starts)
        max_idx = np.flatnonzero(values == np.repeat(segment_max, lengths))
        top_values[:, rank], top_idx[:, rank] = (
            segment_max,
            max_idx[np.searchsorted(max_idx, starts)],
        )
        values[top_idx[:, rank]] = 0
    return top_values, top_idx


def _factorize(values: pa.Array) -> np.ndarray:
    """Encode values as zero-based integer codes, one per distinct value."""
    return values.dictionary_encode().indices.to_numpy().astype(np.int64)


def _run_extents(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return, for each of the sorted keys, the start index and length of its run of equal keys."""
    starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    lengths = np.diff(np.r_[starts, len(keys)])
    return np.repeat(starts, lengths), np.repeat(lengths, lengths)


def _concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    return np.arange(lengths.sum()) + np.repeat(
        starts - (np.cumsum(lengths) - lengths), lengths
    )
