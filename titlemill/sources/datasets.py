"""Write results as named datasets and read them back losslessly."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from titlemill.errors import JobError

FORMATS = ("parquet", "orc", "json", "csv")

# RFC 4180 quoting, with whitespace preserved. Null is written as an empty field and an empty string as "".
CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# With the default ``charToEscapeQuoteEscaping``, the parser drops NUL characters from quoted fields.
CSV_READ_OPTIONS = {**CSV_DIALECT, "mode": "FAILFAST", "charToEscapeQuoteEscaping": '"'}

# Disable dictionary encoding for these high-cardinality columns; attempting it takes a quarter of the write time.
_FREE_TEXT_COLUMNS = ("show_id", "title", "director", "cast", "description")
PARQUET_OPTIONS = {
    f"parquet.enable.dictionary#{name}": "false" for name in _FREE_TEXT_COLUMNS
}

# Multiline CSV is not splittable, so cap the number of rows per file.
ROWS_PER_CSV_FILE = 1_000_000


def write_dataset(
    df: DataFrame, folder: str, name: str, file_format: str = "parquet"
) -> DataFrame:
    """Overwrite the dataset ``name`` in ``folder`` and read it back."""
    if file_format not in FORMATS:
        raise ValueError(
            f"the format must be one of {', '.join(FORMATS)}, not {file_format!r}"
        )
    writer = df.write.mode("overwrite").format(file_format)
    if file_format == "csv":
        writer = writer.options(**CSV_DIALECT, maxRecordsPerFile=ROWS_PER_CSV_FILE)
    elif file_format == "parquet":
        writer = writer.options(**PARQUET_OPTIONS)
    writer.save(_dataset_path(folder, name))
    return read_dataset(df.sparkSession, folder, name, df.schema, file_format)


def read_dataset(
    spark: SparkSession,
    folder: str,
    name: str,
    schema: StructType,
    file_format: str = "parquet",
) -> DataFrame:
    """Read a dataset written by ``write_dataset``."""
    reader = spark.read.schema(schema).format(file_format)
    if file_format == "csv":
        # With the default ``nullValue``, Spark also reads "" as null. Use a random sentinel that no field matches.
        reader = reader.options(
            **CSV_READ_OPTIONS, multiLine=True, nullValue=uuid.uuid4().hex
        )
    return reader.load(_dataset_path(folder, name))


def write_datasets(
    spark: SparkSession,
    builders: Mapping[str, Callable[[], DataFrame]],
    folder: str,
    file_format: str = "parquet",
) -> dict[str, DataFrame]:
    """Build and overwrite several datasets concurrently, so that their jobs share the cluster.

    Return the datasets read back from storage. Raise ``JobError`` with the dataset name if a build or write fails.
    """

    def build_and_write(name: str) -> DataFrame:
        try:
            return write_dataset(builders[name](), folder, name, file_format)
        except Exception as error:
            raise JobError(f"dataset {name}", error) from error

    with ThreadPoolExecutor() as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(build_and_write), name)
            for name in builders
        }
        return {name: future.result() for name, future in futures.items()}


def write_partitioned(
    df: DataFrame, folder: str, name: str, partition_col: str, mode: str = "overwrite"
) -> DataFrame:
    """Overwrite or append to a Parquet dataset partitioned by ``partition_col``, and read it back.

    Overwriting removes stale partitions regardless of the session's partition overwrite mode.
    """
    writer = df.write.mode(mode).options(
        **PARQUET_OPTIONS, partitionOverwriteMode="static"
    )
    writer.partitionBy(partition_col).parquet(_dataset_path(folder, name))
    return read_dataset(df.sparkSession, folder, name, df.schema)


def _dataset_path(folder: str, name: str) -> str:
    """Return a dedicated subdirectory for the dataset, so that overwriting it never affects other datasets."""
    if not name.isidentifier():
        raise ValueError(
            f"a dataset name holds only letters, digits and underscores, unlike {name!r}"
        )
    return f"{folder.rstrip('/')}/{name}"
