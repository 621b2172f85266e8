"""Evaluate the models on held-out titles, computing the metrics independently of the library."""

from collections import Counter
from statistics import mean

import pytest

from titlemill.learning import proposals
from titlemill.plans import inputs

from .helpers import make_titles_df

MODELS = [
    proposals.propose_ratings,
    proposals.propose_main_genres,
    proposals.propose_runtimes,
]


def collect_split_predictions(result, split):
    return [
        (actual, predicted)
        for _, row_split, actual, predicted in result.rows.collect()
        if row_split == split
    ]


@pytest.mark.parametrize(
    ("propose", "margin"),
    [(proposals.propose_ratings, 0.15), (proposals.propose_main_genres, 0.2)],
)
def test_classifiers_beat_majority_class_baseline(spark, medium_data, propose, margin):
    result = propose(inputs.numbered_titles(spark, medium_data))
    label_counts = Counter(
        actual for actual, _ in collect_split_predictions(result, "train")
    )
    test_predictions = collect_split_predictions(result, "test")
    accuracy = mean(actual == predicted for actual, predicted in test_predictions)
    baseline = mean(
        actual == label_counts.most_common(1)[0][0] for actual, _ in test_predictions
    )
    assert len(test_predictions) >= 500 and accuracy >= baseline + margin
    assert (result.quality.score, result.quality.baseline) == pytest.approx(
        (accuracy, baseline)
    )
    assert {row[3] for row in result.rows.collect()} <= set(label_counts)


def test_runtime_model_beats_mean_baseline(spark, medium_data):
    result = proposals.propose_runtimes(inputs.numbered_titles(spark, medium_data))
    train_mean = mean(
        actual for actual, _ in collect_split_predictions(result, "train")
    )
    test_predictions = collect_split_predictions(result, "test")
    mae = mean(abs(actual - predicted) for actual, predicted in test_predictions)
    baseline = mean(abs(actual - train_mean) for actual, _ in test_predictions)
    assert len(test_predictions) >= 500 and mae <= 0.9 * baseline
    assert (result.quality.score, result.quality.baseline) == pytest.approx(
        (mae, baseline)
    )
    assert all(1 <= row.predicted_minutes <= 999 for row in result.rows.collect())


@pytest.mark.parametrize(
    ("propose", "learned"),
    list(zip(MODELS, ["PG", "Drama", pytest.approx(90)], strict=True)),
)
def test_held_out_titles_do_not_leak_into_training(spark, propose, learned):
    train_record = {
        "type": "Movie",
        "rating": "PG",
        "listed_in": "Drama",
        "duration": "90 min",
        "description": "tears",
    }
    test_record = {
        "type": "Movie",
        "rating": "R",
        "listed_in": "War",
        "duration": "200 min",
        "description": "tanks",
    }
    result = propose(
        make_titles_df(
            spark, [*[train_record] * 4, test_record] * 3 + [{"type": "Movie"}]
        )
    )
    assert [row[3] for row in result.rows.collect()] == [learned] * 16


@pytest.mark.parametrize("propose", MODELS)
@pytest.mark.parametrize("size", [0, 2])
def test_predictions_are_null_without_training_data(spark, propose, size):
    result = propose(
        make_titles_df(
            spark,
            [{"type": "Movie", "rating": "Not Rated", "duration": "0 min"}] * size,
        )
    )
    assert [row[2:] for row in result.rows.collect()] == [(None, None)] * size
    assert (result.quality.test_titles, result.quality.score) == (0, None)


def test_classifiers_support_high_cardinality_labels(spark):
    records = [
        {
            "listed_in": f"genre{n}",
            "rating": f"code{n}",
            "description": f"a tale of topic{n}",
        }
        for n in range(401)
    ]
    titles = make_titles_df(spark, records * 5)
    assert [propose(titles).quality.score for propose in MODELS[:2]] == [1.0, 1.0]


def test_rare_genre_affects_runtime_prediction(spark):
    common_records = [
        {"type": "Movie", "listed_in": f"genre{i}", "duration": "90 min"}
        for i in range(301)
    ] * 5
    rare_record = {"type": "Movie", "listed_in": "Saga"}
    result = proposals.propose_runtimes(
        make_titles_df(
            spark, [rare_record | {"duration": "400 min"}, *common_records, rare_record]
        )
    )
    assert collect_split_predictions(result, "unknown")[0][1] > 120
