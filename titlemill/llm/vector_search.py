"""Exact top-k search by inner product with vector-approximation files (Weber, Schek and Blott, 1998).

Vectors are hash-partitioned into files of bounded size. Each file quantizes every dimension into roughly
equal-frequency cells and stores the cell indices alongside each vector. A search scans the cells to compute an upper
bound on each vector's score (equivalently, a lower bound on its distance, the negated score). It then scores exact
vectors in order of that bound, and stops when no remaining candidate can reach the k-th best score.

Queries are cogrouped with the files in blocks, and only each file's top k results per query are shuffled.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from titlemill.llm.arrays import flatten_lists
from titlemill.operators.joins import repartition_for_fanout
from titlemill.sources.scratch import BlobTable, ScratchTable

# Target number of vector components per file and per query block.
FILE_VALUES = 2**20
QUERY_BLOCK_VALUES = 2**17

# Number of bounds a task holds in memory, and of exact vectors read per query between termination checks.
_BOUNDS_PER_SCAN = 2**21
_READS_PER_STEP = 48

_LONG = np.iinfo(np.int64)


class VectorApproximationIndex:
    """A vector-approximation file (VA-file) index over a table of vectors, stored in the shared folder.

    Integer components give exact ``long`` scores, clamped to that type's range; other types give doubles. Indexed
    rows and queries are skipped if the id or vector is null, or if any component is null or non-finite. Shorter
    vectors are zero-padded. Rows are deduplicated by id, keeping the greatest vector. Ids must be integers.
    """

    def __init__(
        self,
        vectors: DataFrame,
        cell_bits: int = 6,
        file_values: int = FILE_VALUES,
        id_column: str = "vec_id",
        vector_column: str = "embedding",
    ):
        if not 1 <= cell_bits <= 8:
            raise ValueError(f"cell_bits must be from 1 to 8, not {cell_bits}")
        self._columns = id_column, vector_column
        self._number_type = _number_type(vectors, vector_column)
        valid_vectors = self._usable(vectors)
        self._file_count = _block_count(valid_vectors, file_values)

        def build_file(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
            matrix = _to_padded_matrix(table["vector"])
            edges, cells = quantise(matrix, cell_bits)
            fields = {
                "ids": table["id"].to_numpy(),
                "edges": edges,
                "cells": cells,
                "exact": matrix,
            }
            return pa.table(
                {
                    "file": [key[0]],
                    **{name: [array.tobytes()] for name, array in fields.items()},
                }
            )

        by_file = valid_vectors.rows.withColumn(
            "file", _block_id(self._file_count)
        ).groupBy("file")
        files_df = by_file.applyInArrow(
            build_file,
            "file long, ids binary, edges binary, cells binary, exact binary",
        )
        self._files = BlobTable(files_df, "approximations")
        valid_vectors.drop()

    def search(
        self,
        queries: DataFrame,
        k: int,
        exclude_self: bool = True,
        block_values: int = QUERY_BLOCK_VALUES,
    ) -> DataFrame:
        """Return up to ``k`` top matches per query as ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

        ``queries`` must have the same id and vector columns as the index. Ties go to the smaller id. With
        ``exclude_self``, the vector with the same id as the query is excluded.
        """
        if k < 1:
            raise ValueError(f"k must be positive, not {k}")
        if (
            self._number_type == "long"
            and _number_type(queries, self._columns[1]) != "long"
        ):
            raise ValueError("an index of whole numbers takes queries of whole numbers")
        valid_queries = self._usable(queries)
        num_blocks = _block_count(valid_queries, block_values)
        blocks_df = valid_queries.rows.withColumn(
            "block", _block_id(num_blocks)
        ).withColumn("file", _explode_block_ids(self._file_count))
        files_df = self._files.rows.withColumn("block", _explode_block_ids(num_blocks))
        left, right = (
            repartition_for_fanout(df, "file", "block").groupBy("file", "block")
            for df in (blocks_df, files_df)
        )
        matches_df = left.cogroup(right).applyInArrow(
            lambda block, file: _search_file(block, file, k, exclude_self),
            f"query_id long, vec_id long, score {self._number_type}",
        )
        rank = row_number().over(
            Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        )
        return matches_df.select(
            "query_id", rank.alias("rank"), "vec_id", "score"
        ).filter(col("rank") <= k)

    def _usable(self, df: DataFrame) -> ScratchTable:
        id_column, vector_column = self._columns
        vector = col(vector_column).cast(f"array<{self._number_type}>")
        typed_df = df.select(
            col(id_column).cast("long").alias("id"), vector.alias("vector")
        )
        is_finite = forall(
            "vector", lambda component: F.abs(component.cast("double")) < math.inf
        )
        deduped_df = (
            typed_df.filter(col("id").isNotNull() & is_finite)
            .groupBy("id")
            .agg(F.max("vector").alias("vector"))
        )
        return ScratchTable(deduped_df, "vectors", dimensions=F.max(size("vector")))


def _number_type(df: DataFrame, column: str) -> str:
    return (
        "long"
        if isinstance(df.select(column).schema[0].dataType.elementType, IntegralType)
        else "double"
    )


def _block_count(vectors: ScratchTable, values_per_block: int) -> int:
    return max(
        1,
        math.ceil(
            vectors.count * (vectors.measures["dimensions"] or 1) / values_per_block
        ),
    )


def _block_id(num_blocks: int) -> Column:
    return pmod(xxhash64("id"), lit(num_blocks))


def _explode_block_ids(num_blocks: int) -> Column:
    return explode(sequence(lit(0).cast("long"), lit(num_blocks - 1)))


def _to_padded_matrix(vectors: pa.ChunkedArray, min_width: int = 1) -> np.ndarray:
    """Convert the vectors to a zero-padded matrix with one row per vector."""
    values, offsets = flatten_lists(vectors)
    lengths = np.diff(offsets)
    matrix = np.zeros(
        (len(lengths), lengths.max(initial=min_width)), dtype=values.dtype
    )
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix


def quantise(vectors: np.ndarray, cell_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the cell edges of each dimension and the cell index of each vector component."""
    ranks = np.linspace(0, len(vectors) - 1, 2**cell_bits + 1).round().astype(int)
    edges = np.sort(vectors, axis=0)[ranks]
    cells = [
        np.searchsorted(splits, column, side="right")
        for splits, column in zip(edges[1:-1].T, vectors.T, strict=True)
    ]
    return edges.astype(np.float64), np.column_stack(cells).astype(np.uint8)


def cell_corners(edges: np.ndarray, cells: np.ndarray) -> np.ndarray:
    """Return each vector's upper cell edges followed by its lower edges, widened to cover rounding error."""
    tolerance = 1e-9 * np.abs(edges)
    dimensions = np.arange(cells.shape[1])
    return np.hstack(
        [
            (edges + tolerance)[1:][cells, dimensions],
            (edges - tolerance)[cells, dimensions],
        ]
    )


def score_bounds(queries: np.ndarray, corners: np.ndarray) -> np.ndarray:
    """Return, for each query and vector, an upper bound on the score of any point in the vector's cell."""
    bounds = (
        np.hstack([np.maximum(queries, 0), np.minimum(queries, 0)]).astype(np.float64)
        @ corners.T
    )
    return np.fmax(bounds, _LONG.min, out=bounds)


def _search_file(
    block: pa.Table, file: pa.Table, k: int, exclude_self: bool
) -> pa.Table:
    """Return the top ``k`` vectors in one file for each query in a block."""
    score_type = block.schema.field("vector").type.value_type
    schema = pa.schema(
        {"query_id": pa.int64(), "vec_id": pa.int64(), "score": score_type}
    )
    if not len(block) or not len(file):
        return schema.empty_table()
    file_row = file.to_pylist()[0]
    ids = np.frombuffer(file_row["ids"], dtype=np.int64)
    cells = np.frombuffer(file_row["cells"], dtype=np.uint8).reshape(len(ids), -1)
    width = cells.shape[1]
    query_ids = block["id"].to_numpy()
    queries = _to_padded_matrix(block["vector"], width)[:, :width]
    vectors = np.frombuffer(file_row["exact"], dtype=queries.dtype).reshape(cells.shape)
    corners = cell_corners(np.frombuffer(file_row["edges"]).reshape(-1, width), cells)

    results = []
    batch_size = max(1, _BOUNDS_PER_SCAN // max(len(ids), _READS_PER_STEP * width))
    for start in range(0, len(queries), batch_size):
        batch = slice(start, start + batch_size)
        bounds = score_bounds(queries[batch], corners)
        if exclude_self:
            bounds[query_ids[batch, None] == ids] = -np.inf
        query_idx, vector_ids, scores = refine_top_k(
            queries[batch], bounds, ids, vectors, k
        )
        results.append(
            pa.table([query_ids[batch][query_idx], vector_ids, scores], schema=schema)
        )
    return pa.concat_tables(results)


def refine_top_k(
    queries: np.ndarray,
    bounds: np.ndarray,
    ids: np.ndarray,
    vectors: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the query indices, vector ids and exact scores of each query's top ``k`` matches.

    ``bounds`` is modified in place. A bound of ``-inf`` marks a vector that is excluded or already scored.
    """
    query_idx, top_ids, scores = (
        np.empty(0, dtype=int),
        np.empty(0, dtype=np.int64),
        np.empty(0, dtype=vectors.dtype),
    )
    active_queries = np.arange(len(queries))
    batch_size = min(_READS_PER_STEP, len(ids))
    while len(active_queries):
        vector_rows = np.argpartition(bounds[active_queries], -batch_size, axis=1)[
            :, -batch_size:
        ].ravel()
        query_rows = np.repeat(active_queries, batch_size)
        is_candidate = bounds[query_rows, vector_rows] > -np.inf
        query_rows = query_rows[is_candidate]
        vector_rows = vector_rows[is_candidate]
        bounds[query_rows, vector_rows] = -np.inf

        query_idx, top_ids = np.concatenate([query_idx, query_rows]), np.concatenate(
            [top_ids, ids[vector_rows]]
        )
        scores = np.concatenate(
            [scores, _inner_products(queries[query_rows], vectors[vector_rows])]
        )
        order = np.lexsort((~top_ids, scores, -query_idx))[::-1]
        rank = np.arange(len(order)) - np.searchsorted(
            query_idx[order], query_idx[order]
        )
        kth_score = np.full(len(queries), -np.inf)
        kth_score[query_idx[order[rank == k - 1]]] = scores[order[rank == k - 1]]
        query_idx, top_ids, scores = (
            column[order[rank < k]] for column in (query_idx, top_ids, scores)
        )

        max_bounds = bounds.max(axis=1)
        active_queries = np.flatnonzero(
            (max_bounds > -np.inf) & (max_bounds >= kth_score)
        )
    return query_idx, top_ids, scores


def _inner_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Compute row-wise inner products. Integer rows that may overflow use arbitrary precision, clamped to int64."""
    products = np.einsum("ij,ij->i", a, b)
    if products.dtype == np.int64:
        may_overflow = np.abs(a.astype(np.float64) * b).sum(axis=1) >= 2.0**62
        products[may_overflow] = np.clip(
            (a[may_overflow].astype(object) * b[may_overflow]).sum(axis=1),
            _LONG.min,
            _LONG.max,
        )
    return products
