import numpy as np
import pyarrow as pa
import pytest

from titlemill.llm.quality import FourierFeatures, fit_quality_model, fit_isotonic_curve
from titlemill.llm.text_statistics import STATISTICS, compute_statistics

from ..helpers import make_df
from .corpus import assert_extra_columns_preserved, make_documents_df, random_text


def make_corrupted_text(seed: int) -> str:
    """Generate deliberately corrupted synthetic text."""
    return (
        random_text(seed, 60).replace(" ", "### ")
        if seed % 2
        else f"{random_text(seed, 2)} " * 40
    )


def make_labels_df(spark, rows):
    return make_df(spark, rows, "doc_id long, quality int")


def test_statistics_match_hand_computed_values():
    actual = compute_statistics(pa.array(["", "A b a b.\nA b 12#45", None, " "]))
    expected = [
        np.log(8),
        np.log1p(12 / 7),
        np.log(4.5),
        2 / 18,
        4 / 18,
        1 / 18,
        1 / 7,
        6 / 7,
        2 / 7,
        4 / 7,
        6 / 7,
    ]
    assert actual[1] == pytest.approx(expected)
    assert not actual[[0, 2, 3]].any()
    assert compute_statistics(pa.array([None], pa.string())).shape == (
        1,
        len(STATISTICS),
    )


def test_fourier_features_approximate_gaussian_kernel():
    points = np.random.default_rng(1).normal(size=(6, 2))
    bandwidths = np.array([1.0, 3.0])
    features = FourierFeatures.draw(bandwidths, 20_000, seed=0)(points)[:, :-1]
    kernel = np.exp(-(((points[:, None] - points) / bandwidths) ** 2).sum(axis=2) / 2)
    assert features @ features.T == pytest.approx(kernel, abs=0.03)


def test_isotonic_curve_pools_adjacent_violators():
    curve = fit_isotonic_curve([(0.3, 1, 0), (0.1, 2, 0), (0.2, 3, 3), (0.9, 1, 1)])
    assert np.interp([-5, 0.1, 0.2, 0.3, 0.9, 5], *curve).tolist() == [
        0,
        0,
        0.75,
        0.75,
        1,
        1,
    ]


def test_model_solves_ridge_normal_equations_and_drops_unseen_corrupted_text(
    spark, no_broadcasts
):
    positives = [(n, random_text(n, 40 + n)) for n in range(120)]
    negatives = [(n, make_corrupted_text(n)) for n in range(200, 240)]
    labels = (
        [(n, 1) for n, _ in positives]
        + [(n, 0) for n, _ in negatives]
        + [(0, 1), (1, None), (2, 7), (None, 0), (999, 0)]
    )
    model = fit_quality_model(
        make_documents_df(spark, [*positives, *negatives, (None, "no id")]),
        make_labels_df(spark, labels),
        64,
        penalty=0.1,
    )

    features = model.features(
        compute_statistics(pa.array([text for _, text in positives + negatives]))
    )
    targets = np.repeat([1, 0], [len(positives), len(negatives)])
    assert features.T @ (targets - features @ model.weights) == pytest.approx(
        0.1 * model.weights, abs=1e-8
    )

    unseen_docs = [(1, random_text("new", 90))] * 2 + [
        (2, make_corrupted_text(301)),
        (3, make_corrupted_text(302)),
    ]
    accepted_rows = model.keep_good(make_documents_df(spark, unseen_docs)).collect()
    assert [row.doc_id for row in accepted_rows] == [1, 1]
    assert_extra_columns_preserved(accepted_rows)
    edge_case_rows = model.score(
        make_documents_df(spark, [(1, None), (None, ""), (3, random_text(3, 300_000))])
    ).collect()
    assert edge_case_rows[0].score == edge_case_rows[1].score and all(
        0 <= row.score <= 1 for row in edge_case_rows
    )


def test_score_defaults_to_half_without_training_data(spark):
    model = fit_quality_model(make_documents_df(spark, []), make_labels_df(spark, []))
    assert [
        row.score
        for row in model.score(
            make_documents_df(spark, [(1, "any text"), (2, None)])
        ).collect()
    ] == [0.5, 0.5]
