"""Read raw exports and text files, recording the input order that determines which duplicate is kept."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, monotonically_increasing_id, row_number
from pyspark.sql.types import DateType, IntegralType, TimestampNTZType, TimestampType

from titlemill.operators.frames import normalize_columns
from titlemill.operators.joins import lookup
from titlemill.schema import (
    EXPORT_SCHEMA,
    INGEST_SEQ,
    RAW_COLUMNS,
    RECORD_COLUMNS,
    enforce_schema,
    require_columns,
)
from titlemill.sources import filesystem
from titlemill.sources.datasets import CSV_READ_OPTIONS
from titlemill.sources.scratch import ScratchTable

# Number of low bits in a position that hold the offset within the file. The high bits hold the file's rank.
_POSITION_BITS = 40

# Number of low bits that ``monotonically_increasing_id`` uses for the row number within a task.
_TASK_ROW_BITS = 33

EXPORT_FORMATS = ("parquet", "csv", "json")


def read_export(
    spark: SparkSession,
    path: str,
    file_format: str = "parquet",
    multi_line: bool = False,
) -> DataFrame:
    """Read a raw export as ``ingest_seq`` plus the 12 source columns.

    Columns are matched by normalized name; a missing or colliding column is an error. In JSON, a column is
    missing if no record has its key. Parquet must have the expected types; in text formats, a non-numeric year
    becomes null. If the input has no ``ingest_seq``, it is derived from the file path and the position in the file.
    ``multi_line`` allows line breaks in CSV fields but limits parallelism to one task per file. A malformed record
    fails the read; to quarantine such records instead, use ``read_lines`` and the line parsers.
    """
    filesystem.require_input(spark, path)
    if file_format == "parquet":
        raw_df = spark.read.parquet(path)
    elif file_format == "csv":
        raw_df = spark.read.options(**CSV_READ_OPTIONS).csv(
            path, multiLine=multi_line, enforceSchema=False
        )
    elif file_format == "json":
        raw_df = spark.read.json(path, primitivesAsString=True, mode="FAILFAST")
    else:
        raise ValueError(
            f"the format must be one of {', '.join(EXPORT_FORMATS)}, not {file_format!r}"
        )

    normalized_df = normalize_columns(raw_df)
    require_columns(normalized_df, RECORD_COLUMNS, path)
    if INGEST_SEQ not in normalized_df.columns:
        normalized_df = _with_position(normalized_df, path, file_format, INGEST_SEQ)
    return _to_export_schema(normalized_df, file_format, path)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as rows of ``line_seq``, ``file_name`` and ``line_text`` for the line parsers."""
    filesystem.require_input(spark, path)
    lines_df = _with_position(spark.read.text(path), path, "text", "line_seq")
    return lines_df.selectExpr("line_seq", "_file AS file_name", "value AS line_text")


def input_signature(spark: SparkSession, path: str) -> str:
    """Return a fingerprint that changes when an input file is added, removed or rewritten. Reads only metadata."""
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    return files_df.selectExpr(
        "concat(count(*), ':', bit_xor(xxhash64(path, length, modificationTime)))"
    ).first()[0]


def _with_position(
    df: DataFrame, path: str, file_format: str, seq_col: str
) -> DataFrame:
    """Add each row's source ``_file`` and a sequence number, ``seq_col``, that preserves input order.

    Text formats have no row index, so use the split's byte offset plus the row number within the task. This works
    because a split is read sequentially, has fewer rows than bytes, and shares a task only if it is last in its file.
    """
    file_path = col("_metadata.file_path")
    files_df = (
        df.sparkSession.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(path)
    )
    rank = row_number().over(Window.orderBy("_file")).cast("long")
    base_offsets = ScratchTable(
        files_df.select(file_path.alias("_file")).withColumn(
            "_base", (rank - 1) * 2**_POSITION_BITS
        ),
        "files",
    )
    text_offset = (
        col("_metadata.file_block_start")
        + monotonically_increasing_id() % 2**_TASK_ROW_BITS
    )
    row_offset = col("_metadata.row_index") if file_format == "parquet" else text_offset
    joined_df = lookup(
        df.withColumns({"_file": file_path, seq_col: row_offset}),
        base_offsets,
        ["_file"],
        seq_col,
    )
    return joined_df.withColumn(seq_col, col("_base") + col(seq_col)).drop("_base")


def _to_export_schema(df: DataFrame, file_format: str, path: str) -> DataFrame:
    casts = {INGEST_SEQ: col(INGEST_SEQ).cast("long")}
    if isinstance(
        df.schema["date_added"].dataType, DateType | TimestampType | TimestampNTZType
    ):
        casts["date_added"] = col("date_added").cast("date").cast("string")
    if file_format != "parquet" or isinstance(
        df.schema["release_year"].dataType, IntegralType
    ):
        casts["release_year"] = col("release_year").try_cast("int")
    export_df = (
        df.withColumns(casts)
        .select(INGEST_SEQ, *RECORD_COLUMNS)
        .toDF(INGEST_SEQ, *RAW_COLUMNS)
    )
    return enforce_schema(export_df, EXPORT_SCHEMA, path)
