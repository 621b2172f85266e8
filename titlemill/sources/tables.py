"""Batch and streaming Parquet readers with schema enforcement."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from titlemill.schema import enforce_schema
from titlemill.sources import filesystem

# Caps the micro-batch size, which also limits how much data a hot key can send to a single stateful task.
DEFAULT_BATCH_BYTES = 4 * 1024**3


def read_table(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read a Parquet file or directory. A missing input or schema mismatch fails before any rows are read."""
    filesystem.require_input(spark, path)
    df = spark.read.parquet(path)
    return df if schema is None else enforce_schema(df, schema, path)


def read_table_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    max_batch_bytes: int = DEFAULT_BATCH_BYTES,
) -> DataFrame:
    """Read a Parquet directory, or a single file, as a stream.

    Each micro-batch reads whole files up to ``max_batch_bytes``, and at least one file. The schema of any
    existing files is validated first, because a stream would read a missing column as null.
    """
    filesystem.require_input(spark, path)
    is_file = filesystem.is_file(spark, path)
    if is_file or filesystem.exists(spark, f"{path}/*.parquet"):
        read_table(spark, path, schema)
    if is_file:
        # The file stream source requires a directory or a glob pattern, so convert the file path to a glob.
        path = f"{path[:-1]}[{path[-1]}]"
    return (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", max_batch_bytes)
        .parquet(path)
    )
