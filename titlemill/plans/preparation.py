"""Cleaning plans: run a single rule to inspect its effect, or build the full cleaned catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from titlemill.catalog import audit, cleaning, quality
from titlemill.operators import frames
from titlemill.operators.ordering import number_rows
from titlemill.plans import inputs
from titlemill.schema import INGEST_SEQ


def normalize_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the raw export's column names."""
    return frames.normalize_columns(inputs.load_export(spark, data_dir))


def placeholders_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace every "Unknown" placeholder in the raw export with null."""
    return cleaning.standardize(inputs.load_export(spark, data_dir))


def fill_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing credits, countries and ratings in the raw export with default labels."""
    return cleaning.fill_defaults(
        cleaning.standardize(inputs.load_export(spark, data_dir))
    )


def drop_repeated_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the raw export by id, keeping the earliest row."""
    return cleaning.deduplicate_by_id(
        cleaning.standardize(inputs.load_export(spark, data_dir))
    )


def parse_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw row's added date as both source text and parsed date."""
    df = cleaning.standardize(inputs.load_export(spark, data_dir)).withColumn(
        "date_text", col("date_added")
    )
    return cleaning.parse_date_added(df).select(INGEST_SEQ, "date_text", "date_added")


def calendar_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each title's added date with its year, month and month name."""
    date_parts = ["added_year", "added_month", "added_month_name"]
    return inputs.titles(spark, data_dir).select("show_id", "date_added", *date_parts)


def content_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each title's release year and age."""
    return inputs.titles(spark, data_dir).select(
        "show_id", "release_year", "content_age"
    )


def duration_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each title's duration and duration category."""
    return inputs.titles(spark, data_dir).select(
        "show_id", "type", "duration", "duration_category"
    )


def clean_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned catalog, with one row per id and 17 columns."""
    return inputs.titles(spark, data_dir)


def sort_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order the cleaned catalog by added date, nulls first, with a zero-based row index."""
    titles_df = inputs.titles(spark, data_dir).select("show_id", "title", "date_added")
    return number_rows(titles_df, ["date_added", "show_id"], "row_index")


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the effects of cleaning: placeholders replaced, values filled, rows dropped and dates left null."""
    return audit.audit_cleaning(inputs.load_export(spark, data_dir))


def cleaned_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the cleaned catalog in one row: size, movie and TV show counts, and the range of added dates."""
    return audit.summarize_cleaned_titles(inputs.titles(spark, data_dir))


def fill_country_from_director(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing countries from other titles by the same director."""
    return quality.fill_country_from_director(inputs.titles(spark, data_dir))
