"""Readers for the input tables in a data directory, each a Parquet file or directory named ``<table>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from titlemill.catalog.cleaning import clean_titles
from titlemill.schema import EXPORT_SCHEMA, FEED_SCHEMA, INGEST_SEQ, LINES_SCHEMA
from titlemill.sources.scratch import create_scratch_dir
from titlemill.sources.tables import read_table, read_table_stream
from titlemill.sources.warehouse import Warehouse

CURRENT_EXPORT = "raw_titles"
PRIOR_EXPORT = "prior_titles"
FEED = "title_feed"
CSV_LINES = "title_csv_lines"
JSON_LINES = "title_json_lines"

# Plans compute ages relative to a fixed year so that results do not depend on the run date.
AS_OF_YEAR_SETTING = "spark.titlemill.asOfYear"
DEFAULT_AS_OF_YEAR = 2025


def as_of_year(spark: SparkSession) -> int:
    """Return the reference year used to compute content age."""
    return int(spark.conf.get(AS_OF_YEAR_SETTING, str(DEFAULT_AS_OF_YEAR)))


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of an input table."""
    return f"{data_dir}/{table_name}.parquet"


def load_export(
    spark: SparkSession, data_dir: str, table_name: str = CURRENT_EXPORT
) -> DataFrame:
    """Read a raw export, defaulting to the current one."""
    return read_table(spark, table_path(data_dir, table_name), EXPORT_SCHEMA)


def titles(
    spark: SparkSession, data_dir: str, table_name: str = CURRENT_EXPORT
) -> DataFrame:
    """Read an export and return its cleaned titles."""
    return clean_titles(load_export(spark, data_dir, table_name), as_of_year(spark))


def numbered_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current export's cleaned titles with their ingestion sequence numbers."""
    return clean_titles(
        load_export(spark, data_dir), as_of_year(spark), keep=[INGEST_SEQ]
    )


def load_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all change feed messages as a batch."""
    return read_table(spark, table_path(data_dir, FEED), FEED_SCHEMA)


def load_feed_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the change feed as a stream."""
    return read_table_stream(spark, table_path(data_dir, FEED), FEED_SCHEMA)


def load_lines(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the raw lines of the input text files as a batch."""
    return read_table(spark, table_path(data_dir, table_name), LINES_SCHEMA)


def load_lines_stream(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the raw lines of the input text files as a stream."""
    return read_table_stream(spark, table_path(data_dir, table_name), LINES_SCHEMA)


def output_folder(spark: SparkSession, output: str | None) -> str:
    """Return ``output`` if provided, otherwise a new scratch directory."""
    return output or create_scratch_dir(spark, "output")


def warehouse(spark: SparkSession, output: str | None) -> Warehouse:
    """Return the warehouse under the output directory."""
    return Warehouse(spark, f"{output_folder(spark, output)}/warehouse")
