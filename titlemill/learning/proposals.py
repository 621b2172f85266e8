"""Predict a missing rating, main genre or runtime from a title's other fields.

Titles must have ``ingest_seq``, which determines the train/test split: labelled titles whose sequence number
is a multiple of five are held out and used to evaluate the model against a naive baseline.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    coalesce,
    col,
    concat,
    count,
    get,
    lit,
    pmod,
    when,
)

from titlemill.catalog.measures import with_length
from titlemill.functions.durations import MAX_MINUTES, MIN_MINUTES
from titlemill.functions.text import list_entries, extract_words
from titlemill.learning.estimators import NaiveBayesClassifier, RidgeRegressor
from titlemill.learning.traits import feature_token, feature_tokens
from titlemill.operators.joins import lookup
from titlemill.schema import INGEST_SEQ, MOVIE, NOT_RATED
from titlemill.sources.scratch import ScratchTable

log = logging.getLogger(__name__)

TRAIN = "train"
TEST = "test"
HOLD_OUT_EVERY = 5

# Tokens are hashed into this many features, so the regression model's size is independent of the catalog's.
REGRESSION_FEATURES = 2**14


@dataclass(frozen=True)
class EvaluationResult:
    """The test-set ``metric`` for a model and for its baseline (the majority class or the mean)."""

    target: str
    metric: str
    test_titles: int
    score: float | None
    baseline: float | None


@dataclass(frozen=True)
class PredictionResult:
    """Per-title predictions (``show_id``, ``split``, actual and predicted value) with the model's evaluation."""

    rows: DataFrame
    quality: EvaluationResult


def propose_ratings(titles: DataFrame) -> PredictionResult:
    """Predict the audience rating from the type, the main genre and all other genres."""
    label = when(~col("rating").isin("", NOT_RATED), col("rating"))
    features = {name: _null_to_empty(col(name)) for name in ("type", "listed_in")}
    examples = _prepare_examples(titles, label, features, "unrated")
    base_tokens = array(
        feature_token("type", "type"),
        feature_token("genre", _main_genre()),
        feature_token("type+genre", "type", _main_genre()),
    )
    tokens = concat(base_tokens, feature_tokens("genres", list_entries("listed_in")))
    model = NaiveBayesClassifier(
        _filter_train_split(examples).groupBy("known", *features).count(), tokens
    )
    return _evaluate_accuracy(model.predict(examples), "rating", model)


def propose_main_genres(titles: DataFrame) -> PredictionResult:
    """Predict the first-listed genre from the distinct words in the description."""
    examples = _prepare_examples(
        titles,
        _main_genre(),
        {"words": array_distinct(extract_words("description"))},
        "unlisted",
    )
    model = NaiveBayesClassifier(
        _filter_train_split(examples).withColumn("count", lit(1)), col("words")
    )
    return _evaluate_accuracy(model.predict(examples), "main_genre", model)


def propose_runtimes(titles: DataFrame) -> PredictionResult:
    """Predict each movie's runtime in minutes from its genres and rating."""
    movies = with_length(titles.filter(col("type") == MOVIE), "minutes")
    features = {name: _null_to_empty(col(name)) for name in ("rating", "listed_in")}
    examples = _prepare_examples(movies, col("minutes"), features, "unknown")
    tokens = concat(
        array(feature_token("genre", _main_genre()), feature_token("rating", "rating")),
        feature_tokens("genres", list_entries("listed_in")),
    )
    train_df = (
        _filter_train_split(examples)
        .groupBy(*features)
        .agg(avg("known").alias("known"), count("*").alias("count"))
    )
    model = RidgeRegressor(
        train_df, tokens, REGRESSION_FEATURES, MIN_MINUTES, MAX_MINUTES
    )
    predictions = _predict_on_distinct_inputs(examples, list(features), model)
    error = F.abs(col("known") - col("predicted"))
    baseline_error = F.abs(col("known") - model.usual)
    return _store_and_evaluate(
        predictions, "minutes", "mean_absolute_error", error, baseline_error
    )


def _main_genre() -> Column:
    return get(list_entries("listed_in"), 0)


def _null_to_empty(text: Column) -> Column:
    return coalesce(text, lit(""))


def _prepare_examples(
    titles: DataFrame,
    label: Column,
    features: Mapping[str, Column],
    unlabelled_split: str,
) -> DataFrame:
    """Materialize ``show_id``, ``known``, ``split`` and the features, so the export is cleaned only once."""
    is_holdout = pmod(INGEST_SEQ, lit(HOLD_OUT_EVERY)) == 0
    split = (
        when(col("known").isNull(), unlabelled_split)
        .when(is_holdout, TEST)
        .otherwise(TRAIN)
    )
    examples = titles.withColumns({"known": label, **features}).select(
        "show_id", "known", split.alias("split"), *features
    )
    return ScratchTable(examples, "examples").rows


def _filter_train_split(examples: DataFrame) -> DataFrame:
    return examples.filter(col("split") == TRAIN)


def _predict_on_distinct_inputs(
    examples: DataFrame, feature_columns: Sequence[str], model: RidgeRegressor
) -> DataFrame:
    """Score distinct feature rows and join back, which is cheaper at low cardinality. Features must be non-null."""
    predictions = ScratchTable(
        model.predict(examples.select(*feature_columns).distinct()), "answers"
    )
    return lookup(examples, predictions, feature_columns, "show_id")


def _evaluate_accuracy(
    predictions: DataFrame, target: str, model: NaiveBayesClassifier
) -> PredictionResult:
    label = col("known")
    return _store_and_evaluate(
        predictions, target, "accuracy", label == col("predicted"), label == model.usual
    )


def _store_and_evaluate(
    predictions: DataFrame, target: str, metric: str, score: Column, baseline: Column
) -> PredictionResult:
    """Materialize the predictions, averaging ``score`` and ``baseline`` over the test split in the same pass."""
    is_test = col("split") == TEST
    materialized = ScratchTable(
        predictions.select("show_id", "split", "known", "predicted"),
        "predictions",
        test_titles=count(when(is_test, 1)),
        score=avg(when(is_test, score.cast("double"))),
        baseline=avg(when(is_test, baseline.cast("double"))),
    )
    evaluation = EvaluationResult(target, metric, **materialized.measures)
    log.info("%s", evaluation)
    return PredictionResult(
        materialized.rows.toDF("show_id", "split", target, f"predicted_{target}"),
        evaluation,
    )
