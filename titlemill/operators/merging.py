"""Select the source rows to upsert into a target table, and update counts incrementally from the result."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, desc, lit, struct

from titlemill.operators.joins import join_null_safe
from titlemill.operators.ranking import keep_first


@dataclass(frozen=True)
class Precedence:
    """Rule for choosing among rows with the same key: keep the lowest or highest by ``columns``. Nulls sort lowest."""

    columns: tuple[str, ...]
    highest_wins: bool


def select_upsert_rows(
    source_df: DataFrame,
    target_df: DataFrame,
    key: str,
    precedence: Precedence,
    tracked_columns: Sequence[str] = (),
) -> DataFrame:
    """Return the top-ranked source row for each key, if the key is new or the row outranks the target row.

    ``target_df`` only needs to contain the source keys. The added struct ``replaced`` holds the ``tracked_columns``
    of the replaced row, and is null for inserts. Ties keep the target row, so the upsert is idempotent.
    """
    direction = desc if precedence.highest_wins else asc
    deduplicated_df = keep_first(
        source_df, [key], [direction(name) for name in precedence.columns]
    )
    rank = struct(*precedence.columns)
    existing_df = target_df.select(
        key, rank.alias("_held"), struct(*tracked_columns).alias("replaced")
    )
    existing_rank = col("_held")
    should_update = (
        rank > existing_rank if precedence.highest_wins else rank < existing_rank
    )
    return (
        join_null_safe(deduplicated_df, existing_df, [key], "left")
        .filter(existing_rank.isNull() | should_update)
        .drop("_held")
    )


def compute_count_deltas(upserts_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Turn ``select_upsert_rows`` output into count deltas by ``keys``: +1 per upserted row, -1 per replaced row."""
    replaced_df = upserts_df.filter(col("replaced").isNotNull()).select(
        *[f"replaced.{key}" for key in keys]
    )
    return (
        upserts_df.select(*keys)
        .withColumn("count", lit(1))
        .unionByName(replaced_df.withColumn("count", lit(-1)))
    )


def apply_count_deltas(
    counts_df: DataFrame, deltas_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Apply signed deltas to the ``count`` per ``keys``, dropping groups that reach zero."""
    totals_df = (
        counts_df.unionByName(deltas_df)
        .groupBy(*keys)
        .agg(F.sum("count").alias("count"))
    )
    return totals_df.filter(col("count") != 0)
