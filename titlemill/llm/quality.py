"""A quality classifier: kernel ridge regression on text statistics, calibrated to a probability.

Random Fourier features (Rahimi and Recht, 2007) approximate a Gaussian kernel with a fixed number of linear features.
The normal equations are accumulated per partition and summed by Spark, and only the resulting fixed-size system is
solved on the driver. Training therefore uses every labelled document, regardless of dataset size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, avg, broadcast, col, stddev_pop

from titlemill.llm.arrays import flatten_lists
from titlemill.llm.rows import unique_column_name
from titlemill.llm.text_statistics import STATISTICS, compute_statistics
from titlemill.operators.joins import fits_broadcast, lookup
from titlemill.sources.scratch import ScratchTable

KEEP_THRESHOLD = 0.3

# Ridge scores are clipped to this range and binned at this width, which bounds the size of the calibration table.
_BIN_WIDTH = 0.002
_SCORE_RANGE = (-1.0, 2.0)

# Maximum number of rows whose features are held in memory at once.
_ROWS_PER_BATCH = 2048

# Lower bound on a statistic's scale, so one that is nearly constant in training cannot make a text an outlier.
_MIN_STDDEV = 0.05


@dataclass(frozen=True)
class FourierFeatures:
    """Random features whose inner products approximate a Gaussian kernel on scaled statistics."""

    frequencies: np.ndarray
    phases: np.ndarray

    @classmethod
    def draw(
        cls, bandwidths: np.ndarray, feature_count: int, seed: int
    ) -> FourierFeatures:
        """Sample ``feature_count`` features for a kernel with per-statistic standard deviations ``bandwidths``."""
        rng = np.random.default_rng(seed)
        return cls(
            rng.normal(size=(len(bandwidths), feature_count)) / bandwidths[:, None],
            rng.uniform(0, 2 * np.pi, feature_count),
        )

    def __call__(self, stats: np.ndarray) -> np.ndarray:
        """Return the features for each row of statistics, followed by a constant 1 for the intercept."""
        cosines = np.sqrt(2 / len(self.phases)) * np.cos(
            stats @ self.frequencies + self.phases
        )
        return np.column_stack([cosines, np.ones(len(stats))])


@dataclass(frozen=True)
class QualityModel:
    """Ridge ``weights`` over ``features``, with an isotonic calibration from ``ridge_scores`` to ``probabilities``."""

    features: FourierFeatures
    weights: np.ndarray
    ridge_scores: np.ndarray
    probabilities: np.ndarray

    def score(
        self, docs: DataFrame, text_column: str = "text", score_column: str = "score"
    ) -> DataFrame:
        """Add the predicted probability of a good label. It depends only on the text; null is scored as empty."""

        @arrow_udf("double")
        def predict_probability(texts: pa.Array) -> pa.Array:
            stats = compute_statistics(texts)
            raw_scores = [
                self.features(stats[row_slice]) @ self.weights
                for row_slice in _batch_slices(len(stats))
            ]
            return pa.array(
                np.interp(
                    np.concatenate([[], *raw_scores]),
                    self.ridge_scores,
                    self.probabilities,
                )
            )

        # Marked nondeterministic so Catalyst does not inline the UDF into a later filter and score each text twice.
        return docs.withColumn(
            score_column, predict_probability.asNondeterministic()(text_column)
        )

    def keep_good(
        self,
        docs: DataFrame,
        min_score: float = KEEP_THRESHOLD,
        text_column: str = "text",
    ) -> DataFrame:
        """Return the rows that score at least ``min_score``, with their columns unchanged."""
        score_column = unique_column_name(docs, "score")
        return (
            self.score(docs, text_column, score_column)
            .filter(col(score_column) >= min_score)
            .drop(score_column)
        )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    feature_count: int = 256,
    kernel_width: float = 4.0,
    penalty: float = 0.1,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
) -> QualityModel:
    """Fit a quality model on every document whose id has a label (1 for good, 0 for bad).

    ``kernel_width`` is in standard deviations of each statistic. The calibration is an isotonic regression on
    leave-one-out scores, which ridge regression provides without refitting.

    Null ids and labels outside [0, 1] are ignored, and multiple labels for one id are averaged. Duplicate documents
    each count as an example. If no document is labelled, every text scores 0.5.
    """
    examples = _build_training_examples(
        docs, labels, id_column, text_column, label_column
    )
    stddevs = np.fmax(np.array(examples.measures["spreads"], dtype=float), _MIN_STDDEV)
    features = FourierFeatures.draw(kernel_width * stddevs, feature_count, seed)

    equations = _normal_equations(examples.rows, features)
    # Invert by eigendecomposition, because the threaded LU routine of some OpenBLAS builds hangs after a fork.
    gram_inverse = np.linalg.pinv(
        equations[:, :-1] + penalty * np.eye(len(equations)), hermitian=True
    )
    weights = gram_inverse @ equations[:, -1]
    calibration_curve = fit_isotonic_curve(
        _leave_one_out_bins(examples.rows, features, weights, gram_inverse)
    )
    examples.drop()
    return QualityModel(features, weights, *calibration_curve)


def fit_isotonic_curve(
    bins: list[tuple[float, float, float]],
) -> tuple[np.ndarray, np.ndarray]:
    """Fit an isotonic regression with the pool adjacent violators algorithm and return its breakpoints.

    Each bin is a tuple of (score, example count, label sum).
    """
    pools: list[tuple[float, float, float, float]] = []
    for score, count, label_sum in sorted(bins) or [(0.0, 2, 1)]:
        min_score = score
        while pools and pools[-1][3] * count >= label_sum * pools[-1][2]:
            min_score, _, pooled_count, pooled_label_sum = pools.pop()
            count = count + pooled_count
            label_sum = label_sum + pooled_label_sum
        pools.append((min_score, score, count, label_sum))
    pool_array = np.array(pools)
    return pool_array[:, :2].ravel(), np.repeat(
        np.clip(pool_array[:, 3] / pool_array[:, 2], 0, 1), 2
    )


def _build_training_examples(
    docs: DataFrame,
    labels: DataFrame,
    id_column: str,
    text_column: str,
    label_column: str,
) -> ScratchTable:
    """Materialize the statistics vector (``point``) and ``label`` of each labelled document."""

    @arrow_udf("array<double>")
    def vectorize(texts: pa.Array) -> pa.Array:
        vectors = pa.FixedSizeListArray.from_arrays(
            compute_statistics(texts).ravel(), len(STATISTICS)
        )
        return vectors.cast(pa.list_(pa.float64()))

    label = col(label_column).cast("double")
    mean_labels = (
        labels.filter(label.between(0, 1))
        .groupBy(col(id_column).alias("id"))
        .agg(avg(label).alias("label"))
    )
    texts = docs.select(col(id_column).alias("id"), col(text_column).alias("text"))
    label_table = ScratchTable(mean_labels, "labels")
    # A small label table filters texts during the scan. A large one needs a shuffle join, so compute the
    # statistics first to avoid shuffling the text.
    if fits_broadcast(docs.sparkSession, label_table.size_bytes):
        texts = texts.join(broadcast(label_table.rows), "id", "left_semi")
    doc_stats = texts.select(
        "id", vectorize.asNondeterministic()("text").alias("point")
    )
    labelled = lookup(
        doc_stats, label_table, ["id"], "point", key_counts=texts.groupBy("id").count()
    ).drop("id")
    stddevs = array(*[stddev_pop(col("point")[i]) for i in range(len(STATISTICS))])
    return ScratchTable(labelled, "examples", spreads=stddevs)


def _batch_slices(num_rows: int) -> Iterator[slice]:
    return (
        slice(start, start + _ROWS_PER_BATCH)
        for start in range(0, num_rows, _ROWS_PER_BATCH)
    )


def _featurize_batches(
    batches: Iterator[pa.RecordBatch], features: FourierFeatures
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for batch in batches:
        stats, labels = (
            flatten_lists(batch["point"])[0].reshape(-1, len(STATISTICS)),
            batch["label"].to_numpy(),
        )
        yield from (
            (features(stats[row_slice]), labels[row_slice])
            for row_slice in _batch_slices(len(batch))
        )


def _normal_equations(examples: DataFrame, features: FourierFeatures) -> np.ndarray:
    """Return the augmented matrix ``[X.T @ X | X.T @ y]`` for the features X and labels y of all examples."""
    num_weights = len(features.phases) + 1

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_sum = np.zeros((num_weights, num_weights + 1))
        for feature_matrix, labels in _featurize_batches(batches, features):
            partial_sum += feature_matrix.T @ np.column_stack([feature_matrix, labels])
        yield pa.record_batch(
            {"cell": np.arange(partial_sum.size), "value": partial_sum.ravel()}
        )

    cells = (
        examples.mapInArrow(sum_partition, "cell long, value double")
        .groupBy("cell")
        .sum("value")
        .toArrow()
    )
    equations = np.zeros((num_weights, num_weights + 1))
    equations.flat[cells[0].to_numpy()] = cells[1].to_numpy()
    return equations


def _leave_one_out_bins(
    examples: DataFrame,
    features: FourierFeatures,
    weights: np.ndarray,
    gram_inverse: np.ndarray,
) -> list[tuple[float, float, float]]:
    """Return a histogram of leave-one-out scores as (score, example count, label sum) tuples."""

    def score_leave_one_out(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for feature_matrix, labels in _featurize_batches(batches, features):
            leverage = np.einsum(
                "ij,ij->i", feature_matrix @ gram_inverse, feature_matrix
            )
            scores = np.clip(
                (feature_matrix @ weights - leverage * labels) / (1 - leverage),
                *_SCORE_RANGE,
            )
            yield pa.record_batch(
                {"score": np.round(scores / _BIN_WIDTH) * _BIN_WIDTH, "label": labels}
            )

    scored = examples.mapInArrow(score_leave_one_out, "score double, label double")
    return [
        tuple(row)
        for row in scored.groupBy("score").agg(F.count("*"), F.sum("label")).collect()
    ]
