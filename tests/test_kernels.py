"""Property-based tests comparing the NumPy kernels with plain Python implementations."""

from collections import defaultdict

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from titlemill.operators import kernels

NODES = st.integers(-20, 20)


def rank(node):
    return (node * 37) % 41


@settings(deadline=None, database=None)
@given(edges=st.lists(st.tuples(NODES, NODES), min_size=1, max_size=40))
def test_connected_components_are_labeled_by_min_rank_node(edges):
    components = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        merged = components[a] | components[b]
        components |= dict.fromkeys(merged, merged)

    table = pa.Table.from_pylist(
        [{"a": a, "b": b, "rank_a": rank(a), "rank_b": rank(b)} for a, b in edges]
    )
    labels = {
        row["node"]: row["leader"]
        for row in kernels.connected_components(table).to_pylist()
    }
    assert labels == {
        node: min(component, key=rank) for node, component in components.items()
    }


@settings(deadline=None, database=None)
@given(
    items=st.lists(st.sets(st.integers(0, 8), min_size=1), min_size=1, max_size=15),
    limit=st.integers(1, 4),
)
def test_top_k_candidates_match_brute_force_jaccard_ranking(items, limit):
    memberships = [
        {"member": f"m{member}", "id": f"i{index}", "number": index, "tags": list(tags)}
        for index, tags in enumerate(items)
        for member in tags
    ]
    candidates = kernels.compare_peers(pa.Table.from_pylist(memberships), limit)
    actual = defaultdict(list)
    for row in kernels.top_k_partners(candidates, limit).to_pylist():
        actual[row["id"]].append((-row["similarity"], row["number"]))
        assert row["position"] == len(actual[row["id"]])

    for index, tags in enumerate(items):
        neighbors = [
            (other, other_tags)
            for other, other_tags in enumerate(items)
            if other != index and tags & other_tags
        ]
        expected = sorted(
            (-len(tags & other_tags) / len(tags | other_tags), other)
            for other, other_tags in neighbors
        )
        assert actual[f"i{index}"] == expected[:limit]
