"""Sharding by jump consistent hashing (Lamping and Veach, 2014).

A row's shard depends only on its key and the shard count, with no hash ring or lookup table to maintain. When
shards are added, a row either keeps its shard or moves to a new one, and only the minimum fraction of rows moves.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    row_number,
    shiftright,
    struct,
    xxhash64,
)
from pyspark.sql.types import BinaryType, IntegralType, NumericType, StringType

from titlemill.functions.columns import quoted
from titlemill.llm.rows import annotate, unique_column_name
from titlemill.session import shuffle_partitions
from titlemill.sources.scratch import ScratchTable

# The multiplier of the published algorithm's linear congruential generator.
_MULTIPLIER = 2862933555777941757

# Rows are numbered in about this many slices per shuffle partition, to balance load across tasks.
_SLICES_PER_TASK = 8

_PLAIN_TYPES = (NumericType, StringType, BinaryType)


def jump_hash(keys: np.ndarray, num_shards: int) -> np.ndarray:
    """Return the shard of each 64-bit key, matching other implementations of the published algorithm."""
    rng_state = keys.astype(np.uint64)
    shard_ids = np.zeros(len(keys), dtype=np.int32)
    active_indices = np.arange(len(keys))
    while len(active_indices):
        rng_state = rng_state * np.uint64(_MULTIPLIER) + np.uint64(1)
        next_shard = (shard_ids[active_indices] + 1.0) * (
            2.0**31 / ((rng_state >> np.uint64(33)) + 1.0)
        )
        in_range = next_shard < num_shards
        active_indices = active_indices[in_range]
        rng_state = rng_state[in_range]
        shard_ids[active_indices] = next_shard[in_range]
    return shard_ids


def shard_id(df: DataFrame, key: str, num_shards: int) -> Column:
    """Return the zero-based shard id for the column ``key``.

    Integer keys are used directly; other types are hashed with xxHash64 first. All null keys share one shard.
    """
    if not 0 < num_shards < 2**31:
        raise ValueError(f"shards must be a positive 32-bit number, not {num_shards}")

    @arrow_udf("int")
    def jump_hash_udf(keys: pa.Array) -> pa.Array:
        return pa.array(jump_hash(keys.fill_null(0).to_numpy(), num_shards))

    is_integral = isinstance(df.select(key).schema[0].dataType, IntegralType)
    return jump_hash_udf(col(key).cast("long") if is_integral else xxhash64(key))


def assign_shards(
    df: DataFrame,
    num_shards: int,
    key: str = "doc_id",
    shuffle_by: Sequence[str] | None = None,
) -> DataFrame:
    """Add each row's ``shard`` and ``slot``, a contiguous zero-based position within the shard.

    Slots are ordered by the hash of the key and the ``shuffle_by`` columns, giving a deterministic pseudorandom
    order. Each shard is numbered in slices of the hash range to avoid a single-task window. By default all numeric,
    string and binary columns are hashed, which spreads out hot keys; with unique keys, pass an empty ``shuffle_by``
    so the other columns are read only once.
    Duplicate rows share a shard, as do all rows with a null key, but every row gets its own slot.
    """
    if shuffle_by is None:
        shuffle_by = [
            quoted(field.name)
            for field in df.schema
            if isinstance(field.dataType, _PLAIN_TYPES)
        ]
    sort_hash = xxhash64(key, *shuffle_by)
    slice_bits = max(
        1,
        math.ceil(
            math.log2(
                _SLICES_PER_TASK
                * shuffle_partitions(df.sparkSession)
                / max(num_shards, 1)
            )
        ),
    )
    slice_column = unique_column_name(df, "place")
    leading_bits = shiftright(sort_hash, 64 - slice_bits)
    shard_and_slice = struct(
        shard_id(df, key, num_shards).alias("shard"), leading_bits.alias("slice")
    )
    sliced_df = df.withColumn(slice_column, shard_and_slice)

    running_count = F.sum("count").over(
        Window.partitionBy(f"{slice_column}.shard").orderBy(f"{slice_column}.slice")
    )
    slice_offsets = (
        sliced_df.groupBy(slice_column)
        .count()
        .select(slice_column, (running_count - col("count")).alias("first_slot"))
    )
    index_in_slice = (
        row_number().over(Window.partitionBy(slice_column).orderBy(sort_hash, key)) - 1
    )
    return annotate(
        sliced_df,
        col(slice_column),
        ScratchTable(slice_offsets, "slots"),
        lambda finding: {
            "shard": col(slice_column)["shard"],
            "slot": finding["first_slot"] + index_in_slice,
        },
    ).drop(slice_column)


def rows_to_move(
    df: DataFrame, num_shards: int, new_num_shards: int, key: str = "doc_id"
) -> DataFrame:
    """Return the rows that move when the shard count changes, with ``shard`` and ``new_shard``. Does not shuffle."""
    sharded_df = df.withColumns(
        {
            "shard": shard_id(df, key, num_shards),
            "new_shard": shard_id(df, key, new_num_shards),
        }
    )
    return sharded_df.filter(col("shard") != col("new_shard"))
