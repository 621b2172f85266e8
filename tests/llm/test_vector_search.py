import math

import numpy as np
import pytest

from titlemill.llm.vector_search import (
    VectorApproximationIndex,
    cell_corners,
    quantise,
    refine_top_k,
    score_bounds,
)

from ..helpers import assert_same_rows, make_df, collect_tuples
from .corpus import with_conflicting_columns


def clamp_to_int64(score):
    return max(-(2**63), min(score, 2**63 - 1)) if isinstance(score, int) else score


def brute_force_top_k(vectors: dict, query_ids, k):
    for query_id in query_ids:
        scores = {
            vec_id: sum(a * b for a, b in zip(vectors[query_id], vector))
            for vec_id, vector in vectors.items()
        }
        scores = {
            vec_id: clamp_to_int64(score)
            for vec_id, score in scores.items()
            if vec_id != query_id
        }
        top_ids = sorted(scores, key=lambda vec_id: (-scores[vec_id], vec_id))[:k]
        yield from (
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, start=1)
        )


@pytest.mark.parametrize(("cell_bits", "share_read"), [(1, 1.0), (6, 0.1)])
def test_score_upper_bounds_hold_and_prune_candidates(cell_bits, share_read):
    vectors = np.random.default_rng(0).normal(0, 8, (4000, 32)).astype(np.int64)
    queries = vectors[:20]
    ids = np.arange(len(vectors))
    bounds = score_bounds(queries, cell_corners(*quantise(vectors, cell_bits)))
    assert (bounds >= queries @ vectors.T).all()
    _, top_ids, _ = refine_top_k(queries, bounds, ids, vectors, 10)
    assert (
        top_ids.reshape(20, 10).tolist()
        == np.argsort(-queries @ vectors.T, kind="stable")[:, :10].tolist()
    )
    assert np.isinf(bounds).mean() <= share_read


def test_multi_file_search_matches_brute_force(spark):
    vectors = dict(
        enumerate(np.random.default_rng(1).integers(-3, 4, (200, 6)).tolist())
    )
    vectors |= {vec_id: [3, 3, 3, 0, 0, 0] for vec_id in range(200, 330)}
    vectors |= {
        400: [0] * 6,
        410: [],
        420: [2, -1],
        430: [1] * 9,
        440: [2**62, 1],
        450: [-(2**62), 2**55 + 1],
    }
    invalid_rows = [
        (500, None),
        (510, [1, None]),
        (None, [9] * 6),
        (0, vectors[0]),
        (10, [-9]),
    ]
    vectors_df = with_conflicting_columns(
        make_df(
            spark,
            [*vectors.items(), *invalid_rows],
            "vec_id long, embedding array<long>",
        )
    )
    index = VectorApproximationIndex(vectors_df, file_values=1100)
    result_df = index.search(vectors_df.filter("vec_id % 10 = 0"), 7, block_values=200)
    assert_same_rows(
        collect_tuples(result_df),
        brute_force_top_k(
            vectors, [vec_id for vec_id in vectors if vec_id % 10 == 0], 7
        ),
    )


def test_search_with_float_embeddings_and_fewer_than_k_vectors(spark):
    vectors = {1: [0.5, 1.0], 2: [-0.25, 2.0], 3: [4.0, 0.0], 7: [-(2.0**80), 0.0]}
    rows = [*vectors.items(), (4, [math.nan, 1.0]), (5, [-math.inf, 1.0])]
    vectors_df = make_df(spark, rows, "vec_id long, embedding array<float>")
    assert_same_rows(
        collect_tuples(VectorApproximationIndex(vectors_df).search(vectors_df, 20)),
        brute_force_top_k(vectors, vectors, 20),
    )


def test_handles_empty_input(spark):
    empty_df = make_df(spark, [], "vec_id long, embedding array<long>")
    assert not VectorApproximationIndex(empty_df).search(empty_df, 3).collect()
