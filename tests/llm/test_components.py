import random

from titlemill.llm.components import connected_components, merge_components

from ..helpers import make_df, collect_tuples


def test_connected_components_handles_chains_stars_and_degenerate_edges(spark):
    chain = random.Random(3).sample(range(40), 40)
    edges = [*zip(chain, chain[1:]), *((900, leaf) for leaf in range(500, 800))]
    edges += [(5, 5), (None, 3), (61, 60), (60, 61)]
    actual = collect_tuples(
        connected_components(make_df(spark, edges, "a long, b long")).rows
    )
    expected = (
        [(node, 0) for node in range(1, 40)]
        + [(61, 60)]
        + [(node, 500) for node in (*range(501, 800), 900)]
    )
    assert sorted(actual) == expected


def test_string_node_ids_without_broadcast_joins(spark, no_broadcasts):
    edges_df = make_df(
        spark, [("c", "a"), ("c", "b"), ("y", "x")], "one string, other string"
    )
    assert sorted(collect_tuples(connected_components(edges_df).rows)) == [
        ("b", "a"),
        ("c", "a"),
        ("y", "x"),
    ]


def test_new_edges_merge_existing_components(spark):
    components = connected_components(
        make_df(spark, [(2, 3), (4, 5), (5, 6), (8, 9)], "a long, b long")
    )
    merged = merge_components(
        components, make_df(spark, [(4, 2), (4, 1), (11, 10)], "a long, b long")
    )
    assert sorted(collect_tuples(merged.rows)) == [
        *((node, 1) for node in range(2, 7)),
        (9, 8),
        (11, 10),
    ]
