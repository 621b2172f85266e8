"""Warehouse consistency checks, for example after a restore, a copy or a manual repair."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, zeroifnull

from titlemill.catalog.summaries import SUMMARIES
from titlemill.operators.frames import union_labelled
from titlemill.sources.warehouse import STANDARD_TABLES, SUBSETS, TITLES, Warehouse


def verify_warehouse(warehouse: Warehouse) -> DataFrame:
    """Return ``table_name``, ``row_count`` and ``faulty_rows`` (0 if consistent) for each standard table.

    A title is faulty if it duplicates an id or is in the subset for another content type. A summary row is
    faulty if it appears in the stored summary but not in the one recomputed from the titles, or vice versa.
    """
    titles = warehouse.table(TITLES)
    checks = {
        TITLES: titles.groupBy("show_id")
        .count()
        .selectExpr("count AS stored", "count - 1 AS faulty")
    }
    for name, content_type in SUBSETS.items():
        is_wrong_type = ~col("type").eqNullSafe(content_type)
        checks[name] = warehouse.table(name).select(
            lit(1).alias("stored"), is_wrong_type.cast("int").alias("faulty")
        )
    for name, build_summary in SUMMARIES.items():
        checks[name] = _diff_row_counts(warehouse.table(name), build_summary(titles))
    total_exprs = [
        "coalesce(sum(stored), 0) AS row_count",
        "coalesce(sum(faulty), 0) AS faulty_rows",
    ]
    return union_labelled(
        {name: df.selectExpr(*total_exprs) for name, df in checks.items()}, "table_name"
    )


def summarize_table_contents(warehouse: Warehouse) -> DataFrame:
    """Return each title table's row count and each summary's rows as ``table_name``, ``label`` and ``value``."""
    tables = warehouse.tables()
    contents = {
        name: tables[name].selectExpr("string(NULL) AS label", "count(*) AS value")
        for name in (TITLES, *SUBSETS)
    }
    for name in SUMMARIES:
        label_col, value_col = tables[name].columns[:2]
        contents[name] = tables[name].select(
            col(label_col).cast("string").alias("label"), col(value_col).alias("value")
        )
    return union_labelled(contents, "table_name")


def compute_control_totals(warehouse: Warehouse) -> DataFrame:
    """Return ``table_name``, ``row_count`` and ``titles_counted`` (titles those rows represent) per standard table."""
    tables, totals = warehouse.tables(), {}
    for name in STANDARD_TABLES:
        titles_per_row = col(tables[name].columns[1]) if name in SUMMARIES else lit(1)
        title_count = zeroifnull(F.sum(titles_per_row)).alias("titles_counted")
        totals[name] = tables[name].agg(count("*").alias("row_count"), title_count)
    return union_labelled(totals, "table_name")


def _diff_row_counts(stored_df: DataFrame, expected_df: DataFrame) -> DataFrame:
    """Return each distinct row's ``stored`` count and its absolute difference from the expected count (``faulty``)."""
    is_stored = col("_side") == "stored"
    grouped = union_labelled(
        {"stored": stored_df, "expected": expected_df}, "_side"
    ).groupBy(*stored_df.columns)
    count_diff = count_if(is_stored) - count_if(~is_stored)
    return grouped.agg(
        count_if(is_stored).alias("stored"), F.abs(count_diff).alias("faulty")
    )
