"""Audit metrics for the catalog before and after cleaning."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, struct, when, zeroifnull

from titlemill.catalog.cleaning import clean_titles
from titlemill.catalog.measures import count_by_type
from titlemill.functions.dates import detect_date_format, parse_date
from titlemill.functions.text import trim
from titlemill.operators.frames import normalize_columns
from titlemill.schema import FILL_LABELS, RECORD_COLUMNS, UNKNOWN


def count_placeholder_cells() -> Column:
    """Count the ``UNKNOWN`` placeholders in each raw record. Expects normalized column names."""
    string_columns = [name for name in RECORD_COLUMNS if name != "release_year"]
    return expr(
        " + ".join(f"int(string(`{name}`) <=> '{UNKNOWN}')" for name in string_columns)
    )


def input_metric_exprs() -> list[Column]:
    """Return aggregates that count raw rows, placeholders and missing values. Expects normalized column names."""
    placeholder_count = zeroifnull(F.sum(count_placeholder_cells()))
    null_count = zeroifnull(
        F.sum(expr(" + ".join(f"int(`{name}` IS NULL)" for name in RECORD_COLUMNS)))
    )
    return [
        count("*").alias("rows_in"),
        placeholder_count.alias("unknown_replaced"),
        (placeholder_count + null_count).alias("null_cells"),
        *[
            expr(
                f"count_if(`{name}` IS NULL OR `{name}` = '{UNKNOWN}') AS filled_{name}"
            )
            for name in FILL_LABELS
        ],
    ]


def output_metric_exprs() -> list[Column]:
    """Return aggregates that count rows and null dates in the cleaned titles."""
    row_count = count("*")
    return [
        row_count.alias("rows_out"),
        (row_count - count("date_added")).alias("null_dates"),
    ]


def unpivot_metrics(metrics_df: DataFrame) -> DataFrame:
    """Add ``rows_removed`` to a row of input and output metrics, then unpivot it to ``metric`` and ``value``."""
    all_metrics_df = metrics_df.withColumn(
        "rows_removed", col("rows_in") - col("rows_out")
    )
    return all_metrics_df.unpivot([], None, "metric", "value")


def audit_cleaning(raw_df: DataFrame) -> DataFrame:
    """Report what cleaning would change in an export, as rows of ``metric`` and ``value``."""
    output_metrics = clean_titles(raw_df).agg(struct(*output_metric_exprs())).scalar()
    metrics_df = (
        normalize_columns(raw_df)
        .agg(*input_metric_exprs())
        .withColumn("after", output_metrics)
    )
    return unpivot_metrics(metrics_df.select("*", "after.*").drop("after"))


def summary_metric_exprs(titles: DataFrame) -> list[Column]:
    """Return aggregates for the cleaned catalog: row, column, movie and TV show counts, and ``date_added`` range."""
    return [
        count("*").alias("total_records"),
        lit(len(titles.columns)).alias("total_columns"),
        *count_by_type(),
        F.min("date_added").alias("first_date"),
        F.max("date_added").alias("last_date"),
    ]


def summarize_cleaned_titles(titles: DataFrame) -> DataFrame:
    """Aggregate the cleaned titles into a single row using ``summary_metric_exprs``."""
    return titles.agg(*summary_metric_exprs(titles))


def audit_date_formats(raw_df: DataFrame) -> DataFrame:
    """Return the row count, distinct value count and date range for each ``date_added`` format.

    Each distinct value is parsed only once.
    """
    date_str = col("date_added")
    date_counts_df = (
        normalize_columns(raw_df)
        .groupBy(date_str)
        .count()
        .withColumn("day", parse_date("date_added"))
    )
    date_format = (
        when(
            date_str.isNull() | (date_str == UNKNOWN) | (trim(date_str) == ""),
            "missing",
        )
        .when(col("day").isNull(), "unreadable")
        .otherwise(detect_date_format("date_added"))
    )
    return date_counts_df.groupBy(date_format.alias("form")).agg(
        F.sum("count").alias("row_count"),
        count(date_str).alias("distinct_texts"),
        F.min("day").alias("first_date"),
        F.max("day").alias("last_date"),
    )
