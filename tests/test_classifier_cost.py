"""Test that Naive Bayes predictions do not depend on how the model is split between the matrix and the join."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql.functions import col

from titlemill.learning import estimators
from titlemill.operators import joins
from titlemill.session import temporary_settings

from .costs import stages_run
from .helpers import make_df, collect_tuples


@pytest.mark.parametrize(
    ("labels", "cells"),
    [(100, 10_000), (100, 40), (0, 0)],
    ids=["matrix", "both", "join"],
)
def test_predictions_match_reference_naive_bayes(spark, monkeypatch, labels, cells):
    monkeypatch.setattr(estimators, "MATRIX_LABELS", labels)
    monkeypatch.setattr(estimators, "MATRIX_CELLS", cells)
    rng = random.Random(7)
    words = [f"w{i}" for i in range(70)]
    train_rows = [
        (rng.choice("abcdef"), rng.randint(1, 999), rng.sample(words[:60], 4))
        for _ in range(40)
    ]
    train_rows += [("é", 1, ["tie"]), ("z", 1, ["tie"])]
    test_samples = [
        ["tie"],
        *(rng.choices(words, k=rng.randrange(7)) for _ in range(200)),
    ]
    label_counts = Counter()
    token_totals = Counter()
    token_counts = Counter()
    for label, count, tokens in train_rows:
        label_counts[label] += count
        token_totals[label] += count * len(tokens)
        token_counts.update({(label, token): count for token in tokens})
    smoothing = estimators.SMOOTHING
    vocab_size = len({token for _, token in token_counts}) + 1

    def predict_label(tokens):
        def score(label):
            likelihoods = [
                (token_counts[label, token] + smoothing)
                / (token_totals[label] + smoothing * vocab_size)
                for token in tokens
            ]
            return label_counts[label] * math.prod(likelihoods)

        candidate_labels = sorted(
            {label for label, token in token_counts if token in tokens}
        )
        return max(
            candidate_labels, key=score, default=label_counts.most_common(1)[0][0]
        )

    model = estimators.NaiveBayesClassifier(
        make_df(spark, train_rows, "known string, count long, words array<string>"),
        col("words"),
    )
    predictions_df = model.predict(
        make_df(spark, enumerate(test_samples), "id long, words array<string>")
    )
    assert dict(collect_tuples(predictions_df.drop("words"))) == dict(
        enumerate(map(predict_label, test_samples))
    )


def test_token_shared_by_all_labels_does_not_cause_join_fanout(spark):
    num_rows = 5000
    df = spark.range(num_rows).selectExpr(
        "id", "string(id % 50) AS known", "1 AS count", "array('a', hex(id)) AS words"
    )
    settings = {joins.BROADCAST_SETTING: -1, "spark.sql.autoBroadcastJoinThreshold": -1}
    model = estimators.NaiveBayesClassifier(df, col("words"))
    with temporary_settings(spark, settings), stages_run(spark) as stages:
        assert model.predict(df).filter("predicted = known").count() == num_rows
    assert max(stage.shuffleWriteRecords() for stage in stages) < 3 * num_rows
