"""Broadcast and salted joins for data with skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from titlemill.session import shuffle_partitions, temporary_settings
from titlemill.sources.scratch import SizedDataFrame, ScratchTable, checkpoint

# Session config key for the broadcast threshold, in bytes of measured table size.
BROADCAST_SETTING = "spark.titlemill.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 1024**2

# A hot key is split into salt buckets of about this many rows, up to MAX_SALTS buckets.
ROWS_PER_SALT = 20_000
MAX_SALTS = 10_000

# At most this many keys are salted, which bounds the size of the hot key broadcast. Any other key is joined
# unsalted, and accounts for less than 1 / MAX_HOT_KEYS of the rows.
MAX_HOT_KEYS = 10_000


def fits_broadcast(spark: SparkSession, size_bytes: int | None) -> bool:
    """Return whether ``size_bytes`` is known and within the broadcast threshold."""
    threshold = int(spark.conf.get(BROADCAST_SETTING, str(DEFAULT_BROADCAST_BYTES)))
    return size_bytes is not None and size_bytes <= threshold


def broadcast_if_small(table: SizedDataFrame) -> DataFrame:
    """Add a broadcast hint if the table is small enough. Use for joins whose keys cannot be skewed."""
    return (
        broadcast(table.rows)
        if fits_broadcast(table.rows.sparkSession, table.size_bytes)
        else table.rows
    )


def join_null_safe(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Perform an inner or left join with null-safe key equality, keeping the key columns of ``rows``."""
    key_aliases = {key: f"_matched_{key}" for key in keys}
    condition = [col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()]
    return rows.join(table.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    how: str = "inner",
    key_counts: DataFrame | None = None,
    rows_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """Join ``rows`` to ``table``, salting hot keys to spread their rows across tasks.

    The salt is derived from a hash of ``salt_by``, so it is deterministic across task retries, and the matching
    ``table`` rows are replicated for every salt. ``how`` is inner, left, left_semi or left_anti.
    Pass ``key_counts`` (the keys and their ``count`` in ``rows``) if already available, to save a scan.
    """
    hot_keys = _find_hot_keys(
        rows.groupBy(*keys).count() if key_counts is None else key_counts,
        keys,
        rows_per_salt,
    )
    return (
        _salt_by_hash(rows, hot_keys, keys, salt_by)
        .join(_replicate_per_salt(table, hot_keys, keys), [*keys, "_salt"], how)
        .drop("_salt")
    )


class SaltedRows:
    """The static side of a ``salted_join`` reused across iterations. It is salted, shuffled and sorted only once."""

    def __init__(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        salt_by: str,
        key_counts: DataFrame | None = None,
    ):
        self._keys = list(keys)
        key_counts = rows.groupBy(*keys).count() if key_counts is None else key_counts
        self._hot = ScratchTable(
            _find_hot_keys(key_counts, keys, ROWS_PER_SALT), "hot-keys"
        ).rows
        # A checkpoint preserves its partitioning only when adaptive query execution is disabled.
        with temporary_settings(
            rows.sparkSession, {"spark.sql.adaptive.enabled": "false"}
        ):
            salted_df = repartition_for_fanout(
                _salt_by_hash(rows, self._hot, keys, salt_by), *keys, "_salt"
            )
            self._rows = checkpoint(salted_df.sortWithinPartitions(*keys, "_salt"))

    def join(self, table: DataFrame) -> DataFrame:
        """Inner join with ``table``, shuffling only that side."""
        replicated_df = _replicate_per_salt(table, self._hot, self._keys)
        return (
            self._rows.hint("merge")
            .join(replicated_df, [*self._keys, "_salt"])
            .drop("_salt")
        )


def _find_hot_keys(
    key_counts: DataFrame, keys: Sequence[str], rows_per_salt: int
) -> DataFrame:
    return (
        key_counts.filter(col("count") > rows_per_salt)
        .orderBy(desc("count"), *keys)
        .limit(MAX_HOT_KEYS)
        .groupBy(xxhash64(*keys).alias("_hot"))
        .agg(
            least(ceil(F.max("count") / rows_per_salt), lit(MAX_SALTS)).alias("_salts")
        )
    )


def _add_salt(
    rows: DataFrame, hot_keys: DataFrame, keys: Sequence[str], salt: Column
) -> DataFrame:
    joined_df = rows.join(broadcast(hot_keys), xxhash64(*keys) == col("_hot"), "left")
    return joined_df.withColumn("_salt", salt).drop("_hot", "_salts")


def _salt_by_hash(
    rows: DataFrame, hot_keys: DataFrame, keys: Sequence[str], salt_by: str
) -> DataFrame:
    return _add_salt(
        rows, hot_keys, keys, pmod(xxhash64(salt_by), coalesce("_salts", lit(1)))
    )


def _replicate_per_salt(
    table: DataFrame, hot_keys: DataFrame, keys: Sequence[str]
) -> DataFrame:
    return _add_salt(
        table, hot_keys, keys, explode(sequence(lit(0), coalesce("_salts", lit(1)) - 1))
    )


def lookup(
    rows: DataFrame,
    table: SizedDataFrame,
    keys: Sequence[str],
    salt_by: str,
    how: str = "inner",
    key_counts: DataFrame | None = None,
) -> DataFrame:
    """Join ``rows`` to ``table`` with a broadcast join if the table is small enough, otherwise with ``salted_join``."""
    if fits_broadcast(rows.sparkSession, table.size_bytes):
        return rows.join(broadcast(table.rows), list(keys), how)
    return salted_join(rows, table.rows, keys, salt_by, how, key_counts)


def repartition_for_fanout(rows: DataFrame, *columns: str) -> DataFrame:
    """Repartition across all shuffle partitions before a step that multiplies the row count.

    Adaptive query execution coalesces partitions by input size, which would leave such a step with too few tasks.
    """
    return rows.repartition(shuffle_partitions(rows.sparkSession), *columns)
