"""Scratch storage in the cluster's shared checkpoint directory.

Intermediate results are written here rather than to executor disks, so they survive executor loss.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, expr
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    BinaryType,
    DataType,
    StringType,
    StructType,
)

from titlemill.functions.columns import quoted
from titlemill.session import temporary_settings
from titlemill.sources.filesystem import hadoop_path, remove

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Shuffle files are not needed once the result is written. Without this setting they remain until the
# next garbage collection, so a long iterative job accumulates the shuffle files of every iteration.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

# In-memory size of a value excluding variable-length data, with room for padding and null flags.
BYTES_PER_FIELD = 16


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory. Only a local session may fall back to a temporary one."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="titlemill-"))
    return sc.getCheckpointDir()


def create_scratch_dir(spark: SparkSession, label: str) -> str:
    """Create a unique subdirectory of the checkpoint directory. It is deleted when the application exits."""
    path = (
        f"{get_checkpoint_dir(spark).rstrip('/')}/titlemill-{label}-{uuid.uuid4().hex}"
    )
    fs, fs_path = hadoop_path(spark, path)
    fs.mkdirs(fs_path)
    fs.deleteOnExit(fs_path)
    return path


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared directory, preserving partitioning and row order."""
    spark = rows.sparkSession
    checkpoint_dir = get_checkpoint_dir(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return rows.checkpoint()


@dataclass
class SizedDataFrame:
    """A DataFrame with an upper bound on its uncompressed size. ``size_bytes`` is None if no bound is known."""

    rows: DataFrame
    size_bytes: int | None

    def renamed(self, *names: str) -> SizedDataFrame:
        """Return a copy with renamed columns and the same size bound."""
        return SizedDataFrame(self.rows.toDF(*names), self.size_bytes)


class ScratchTable(SizedDataFrame):
    """A DataFrame written to a scratch directory and read back, to truncate its lineage and collect metrics.

    ``count``, ``size_bytes`` and any aggregates passed as keyword arguments (``measures``) are observed during
    the write, without an extra pass. Sizes are not estimated for map columns.
    """

    _WRITE_OPTIONS = {"parquet.enable.dictionary": "false"}

    def __init__(self, rows: DataFrame, label: str, **measures: Column):
        self._spark = rows.sparkSession
        self._folder = create_scratch_dir(self._spark, label)
        observation = Observation()
        sizes = expr(
            f"array({', '.join(_total_bytes_expr(field.dataType, quoted(field.name)) for field in rows.schema)})"
        )
        measures = {"_count": count("*"), "_sizes": sizes, **measures}
        observed_df = rows.observe(
            observation, *[measure.alias(name) for name, measure in measures.items()]
        )
        with temporary_settings(self._spark, _SHUFFLE_CLEANUP_CONF):
            observed_df.write.mode("append").options(**self._WRITE_OPTIONS).parquet(
                self._folder
            )
        self.measures = dict(observation.get)
        self.count: int = self.measures.pop("_count")
        self._column_bytes = dict(
            zip(rows.columns, self.measures.pop("_sizes"), strict=True)
        )
        super().__init__(
            self._spark.read.schema(rows.schema).parquet(self._folder),
            self._size_of(rows.columns),
        )

    def select(self, *columns: str) -> SizedDataFrame:
        """Select the given columns, with a size bound for those columns only."""
        return SizedDataFrame(self.rows.select(*columns), self._size_of(columns))

    def drop(self) -> None:
        """Delete this table's scratch directory. Call only when ``rows`` will not be read again."""
        remove(self._spark, self._folder)

    def _size_of(self, columns: Sequence[str]) -> int | None:
        sizes = [self._column_bytes[column] for column in columns]
        return None if None in sizes else sum(sizes)


class BlobTable(ScratchTable):
    """A scratch table for rows that may be megabytes each. Small row groups limit memory usage."""

    _WRITE_OPTIONS = {
        **ScratchTable._WRITE_OPTIONS,
        "compression": "zstd",
        "parquet.compression.codec.zstd.level": "1",
        "parquet.block.size": str(4 * 1024**2),
        "parquet.page.size.row.check.min": "1",
        "parquet.page.size.row.check.max": "8",
        "parquet.column.statistics.enabled": "false",
    }


def _total_bytes_expr(data_type: DataType, column: str) -> str:
    """Build a SQL aggregate for a column's total size in bytes. It evaluates to null for unsupported types."""
    size_expr = _value_bytes_expr(data_type, column)
    return "bigint(NULL)" if size_expr is None else f"coalesce(sum({size_expr}), 0)"


def _value_bytes_expr(data_type: DataType, value_expr: str) -> str | None:
    """Build a SQL expression for the size of one value in bytes, or return None for unsupported types."""
    if isinstance(data_type, StructType):
        field_sizes = [
            _value_bytes_expr(field.dataType, f"{value_expr}.{quoted(field.name)}")
            for field in data_type
        ]
        return None if None in field_sizes else " + ".join(field_sizes)
    if isinstance(data_type, ArrayType):
        element_size = _value_bytes_expr(data_type.elementType, "element")
        total_size = (
            f"aggregate({value_expr}, 0L, (total, element) -> total + {element_size})"
        )
        return element_size and f"{BYTES_PER_FIELD}L + coalesce({total_size}, 0)"
    if isinstance(data_type, StringType | BinaryType):
        return f"{BYTES_PER_FIELD}L + coalesce(octet_length({value_expr}), 0)"
    return f"{BYTES_PER_FIELD}L" if isinstance(data_type, AtomicType) else None
