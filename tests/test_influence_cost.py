"""Test that PageRank's shuffle size per iteration scales with the number of vertices (people), not edges."""

import random
from itertools import permutations

import numpy as np
import pytest

from titlemill.catalog import people
from titlemill.operators import joins
from titlemill.session import temporary_settings

from .costs import total_shuffle_bytes, stages_run
from .helpers import assert_same_rows, collect_tuples, make_titles_df


def test_iteration_shuffle_size_is_bounded_per_vertex(spark):
    num_casts, cast_size = 100, 40
    casts = [
        ",".join(f"p{cast_id}-{member_id}" for member_id in range(cast_size))
        for cast_id in range(num_casts)
    ]
    titles_df = make_titles_df(spark, [{"cast": cast} for cast in casts])

    def measure_shuffle_bytes(iterations):
        with temporary_settings(spark, {joins.BROADCAST_SETTING: -1}), stages_run(
            spark
        ) as stages:
            people.compute_pagerank(titles_df, iterations).collect()
        return total_shuffle_bytes(stages)

    assert (
        measure_shuffle_bytes(3) - measure_shuffle_bytes(1)
    ) / 2 < 24 * num_casts * cast_size


@pytest.mark.parametrize("iterations", [0, 2])
def test_deduplicates_edges_across_blocks(spark, monkeypatch, iterations):
    monkeypatch.setattr("titlemill.operators.link_blocks.BLOCK_PAIRS", 20)
    rng, num_people = random.Random(3), 30
    casts = [[0, 1]] * 200 + [
        [person, *rng.sample(range(num_people), 2)] for person in range(num_people)
    ]
    adjacency = np.zeros((num_people, num_people))
    for edge in (edge for cast in casts for edge in permutations(set(cast), 2)):
        adjacency[edge] = 1
    degrees, scores = adjacency.sum(axis=0), np.full(num_people, 1 / num_people)
    for _ in range(iterations):
        scores = 0.15 / num_people + 0.85 * adjacency @ (scores / degrees)
    titles_df = make_titles_df(
        spark, [{"cast": ",".join(map(str, cast))} for cast in casts]
    )
    expected = [
        (str(person), int(degrees[person]), float(scores[person]))
        for person in range(num_people)
    ]
    assert_same_rows(
        collect_tuples(people.compute_pagerank(titles_df, iterations)), expected
    )
