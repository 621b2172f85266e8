"""Estimators that predict the label column ``known`` from an array of text tokens. No tokens or labels are pruned.

Training rows are weighted by ``count``, so identical examples can be pre-aggregated. Each model also exposes a
token-independent baseline prediction (``usual``), and predicts null if the training set was empty.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.feature import HashingTF
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    broadcast,
    coalesce,
    col,
    collect_list,
    explode,
    first,
    greatest,
    least,
    lit,
    log,
    log1p,
    size,
    struct,
    try_divide,
    when,
    xxhash64,
)

from titlemill.operators.joins import lookup, repartition_for_fanout
from titlemill.operators.ranking import top_groups
from titlemill.sources.scratch import ScratchTable

# Additive smoothing that naive Bayes applies to every (token, label) count.
SMOOTHING = 0.01

# Label and cell limits for scoring frequent tokens with a dense matrix. They do not affect predictions.
MATRIX_LABELS = 4096
MATRIX_CELLS = 2**21

# Scores computed per batch, sized to fit in the CPU cache.
_CELLS_PER_BATCH = 2**15


class NaiveBayesClassifier:
    """Multinomial naive Bayes, stored as a sparse table with one row per observed (token, label) pair.

    A label's score is its log prior, plus the unseen-token log likelihood for each input token, plus the log
    likelihood ratio (``evidence``) of each token observed with that label. Only labels that share a token with
    the input are candidates. If there are none, the prediction falls back to the majority class.
    """

    def __init__(self, train_df: DataFrame, tokens: Column):
        self._tokens = tokens
        # Append a null sentinel token to each example, so one pass counts both tokens and examples.
        token = explode(array_append(tokens, lit(None).cast("string")))
        exploded_df = train_df.select("known", "count", token.alias("token"))
        is_example = col("token").isNull()
        count = col("count")
        token_counts = ScratchTable(
            exploded_df.groupBy("known", "token").agg(F.sum("count").alias("count")),
            "token-counts",
            usual=F.min(when(is_example, struct((-count).alias("rank"), "known")))[
                "known"
            ],
        )
        self.usual = lit(token_counts.measures["usual"]).cast("string")

        vocabulary_size = token_counts.rows.select("token").distinct().count()
        smoothed_total = (
            F.sum(when(is_example, 0).otherwise(count)) + SMOOTHING * vocabulary_size
        )
        label_stats = token_counts.rows.groupBy("known").agg(
            log(F.sum(when(is_example, count))).alias("prior"),
            log(SMOOTHING / smoothed_total).alias("unseen"),
        )
        self._labels = ScratchTable(label_stats, "labels")
        joined_df = lookup(
            token_counts.rows.filter(~is_example), self._labels, ["known"], "token"
        )
        evidence = log1p(count / SMOOTHING).alias("evidence")
        self._model = ScratchTable(
            joined_df.select("token", "known", "prior", "unseen", evidence), "evidence"
        )
        token_counts.drop()

    def predict(self, rows: DataFrame) -> DataFrame:
        """Add the most likely label as ``predicted``. Each distinct token array is scored once."""
        keyed_rows = ScratchTable(
            rows.withColumn("tokens", self._tokens).withColumn(
                "case", xxhash64("tokens")
            ),
            "cases",
        )
        samples = repartition_for_fanout(
            keyed_rows.rows.select("case", "tokens").distinct(), "case"
        )
        use_matrix = 0 < self._labels.count <= MATRIX_LABELS
        predictions = (
            self._best_by_matrix(samples) if use_matrix else self._best_by_join(samples)
        )
        joined_df = lookup(
            keyed_rows.rows,
            ScratchTable(predictions, "answers"),
            ["case"],
            rows.columns[0],
            "left",
        )
        return joined_df.select(
            *rows.columns, coalesce("predicted", self.usual).alias("predicted")
        )

    def _best_by_join(self, samples: DataFrame) -> DataFrame:
        """Predict with a join. Supports any number of labels, but fans out to a row per token and matching label."""
        tokens_df = samples.select(
            "case", size("tokens").alias("size"), explode("tokens").alias("token")
        )
        score = first(col("prior") + col("size") * col("unseen")) + F.sum("evidence")
        scored_df = (
            lookup(tokens_df, self._model, ["token"], "case")
            .groupBy("case", "known")
            .agg((-score).alias("rank"))
        )
        return scored_df.groupBy("case").agg(
            F.min(struct("rank", "known"))["known"].alias("predicted")
        )

    def _best_by_matrix(self, samples: DataFrame) -> DataFrame:
        """Predict with a size-bounded broadcast matrix for the highest-fanout tokens and a join for the rest."""
        model = self._model.rows.select("token", "known", "evidence")
        labels = self._labels.rows.toArrow()
        token_weights = model.groupBy("token").agg(F.sum("evidence").alias("weight"))
        top_tokens = top_groups(
            token_weights, "weight", "token", MATRIX_CELLS // len(labels)
        )
        common_tokens = broadcast(
            ScratchTable(top_tokens.select("token"), "common-tokens").rows
        )
        matrix = samples.sparkSession.sparkContext.broadcast(
            _EvidenceMatrix(labels, model.join(common_tokens, "token").toArrow())
        )

        rare_evidence = ScratchTable(
            model.join(common_tokens, "token", "left_anti"), "rare-evidence"
        )
        if rare_evidence.count:
            rare_tokens = samples.select("case", explode("tokens").alias("token")).join(
                common_tokens, "token", "left_anti"
            )
            grouped = lookup(
                ScratchTable(rare_tokens, "rare-tokens").rows,
                rare_evidence,
                ["token"],
                "case",
            ).groupBy("case")
            evidence_by_sample = grouped.agg(
                collect_list(struct("known", "evidence")).alias("rare")
            )
            samples = samples.join(evidence_by_sample.hint("merge"), "case", "left")
        return samples.mapInArrow(
            lambda batches: matrix.value.best(batches), "case long, predicted string"
        )


class _EvidenceMatrix:
    """Dense token-by-label evidence matrix for a subset of tokens. All other tokens map to a final row of zeros."""

    def __init__(self, labels: pa.Table, model: pa.Table):
        labels = labels.sort_by("known")
        self._labels = labels["known"].combine_chunks()
        self._tokens = pc.unique(model["token"])
        self._prior = labels["prior"].to_numpy()
        self._unseen = labels["unseen"].to_numpy()
        self._evidence = np.zeros((len(self._tokens) + 1, len(labels)))
        cell_indices = _lookup_indices(model["token"], self._tokens), _lookup_indices(
            model["known"], self._labels
        )
        self._evidence[cell_indices] = model["evidence"].to_numpy()

    def best(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Predict a label for each ``case`` from its ``tokens`` and ``rare`` evidence. Skip those with no evidence."""
        chunk_size = max(_CELLS_PER_BATCH // len(self._labels), 1)
        for batch in batches:
            token_counts = pc.list_value_length(batch["tokens"]).fill_null(0).to_numpy()
            token_indices = _lookup_indices(
                pc.list_flatten(batch["tokens"]), self._tokens
            )
            index_lists = pa.ListArray.from_arrays(
                np.append(0, np.cumsum(token_counts)), token_indices
            )
            longest_first = (
                batch.drop_columns("tokens")
                .append_column("rows", index_lists)
                .take(np.argsort(-token_counts))
            )
            for start in range(0, len(batch), chunk_size):
                yield self._best_of(longest_first.slice(start, chunk_size))

    def _best_of(self, samples: pa.RecordBatch) -> pa.RecordBatch:
        token_counts = pc.list_value_length(samples["rows"]).to_numpy()
        token_indices = pc.list_flatten(samples["rows"]).to_numpy()
        starts = np.cumsum(token_counts) - token_counts
        evidence = np.zeros((len(samples), len(self._labels)))
        for position in range(token_counts[0]):
            num_active = np.count_nonzero(token_counts > position)
            evidence[:num_active] += self._evidence[
                token_indices[starts[:num_active] + position]
            ]
        if "rare" in samples.schema.names:
            rare_entries = pc.list_flatten(samples["rare"])
            counts = pc.list_value_length(samples["rare"]).fill_null(0).to_numpy()
            cell_indices = np.repeat(np.arange(len(samples)), counts), _lookup_indices(
                rare_entries.field("known"), self._labels
            )
            np.add.at(evidence, cell_indices, rare_entries.field("evidence").to_numpy())
        scores = np.where(
            evidence > 0,
            self._prior + token_counts[:, None] * self._unseen + evidence,
            -np.inf,
        )
        predictions = pa.record_batch(
            {
                "case": samples["case"],
                "predicted": self._labels.take(scores.argmax(axis=1)),
            }
        )
        return predictions.filter(evidence.any(axis=1))


def _lookup_indices(values: pa.Array | pa.ChunkedArray, known: pa.Array) -> np.ndarray:
    """Return the index of each value in ``known``, or ``len(known)`` if it is not found."""
    return pc.index_in(values, known).fill_null(len(known)).to_numpy()


class RidgeRegressor:
    """Ridge regression over all tokens, hashed into a fixed-size feature vector."""

    def __init__(
        self,
        train_df: DataFrame,
        tokens: Column,
        num_features: int,
        lower_bound: float,
        upper_bound: float,
    ):
        self._tokens = tokens
        self._lowest = lower_bound
        self._highest = upper_bound
        weighted_mean = try_divide(F.sum(col("known") * col("count")), F.sum("count"))
        examples = ScratchTable(
            train_df.withColumn("tokens", tokens), "cases", mean=weighted_mean
        )
        self.usual = lit(examples.measures["mean"]).cast("double")

        self._hashing = HashingTF(
            inputCol="tokens", outputCol="features", numFeatures=num_features
        )
        ridge = LinearRegression(
            labelCol="known",
            weightCol="count",
            regParam=0.01,
            standardization=False,
            maxIter=25,
        )
        self._model = (
            ridge.fit(self._hashing.transform(examples.rows))
            if examples.count
            else None
        )

    def predict(self, rows: DataFrame) -> DataFrame:
        """Add the prediction, clipped to the lower and upper bounds, as ``predicted``."""
        if self._model is None:
            return rows.withColumn("predicted", self.usual)
        predictions = self._model.transform(
            self._hashing.transform(rows.withColumn("tokens", self._tokens))
        )
        clipped = least(greatest("prediction", lit(self._lowest)), lit(self._highest))
        return predictions.select(*rows.columns, clipped.alias("predicted"))
