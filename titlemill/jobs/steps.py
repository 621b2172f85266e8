"""The five pipeline steps, from raw export to dashboard data. Each overwrites its output and can run standalone."""

from __future__ import annotations

import json
import logging
from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, to_json, when

from titlemill.catalog import analyses, audit, dashboard, profile, questions
from titlemill.catalog.cleaning import (
    to_cleaned_titles,
    to_cleaned_titles_by_date,
    get_earliest_records,
)
from titlemill.catalog.measures import preaggregate_titles
from titlemill.catalog.summaries import SUMMARIES
from titlemill.functions.durations import LENGTH_CATEGORIES
from titlemill.operators.frames import literal_rows, normalize_columns
from titlemill.operators.joins import fits_broadcast
from titlemill.operators.profiling import describe_columns
from titlemill.schema import (
    INGEST_SEQ,
    RAW_SCHEMA,
    RECORD_COLUMNS,
    enforce_schema,
    require_columns,
)
from titlemill.sources.datasets import write_dataset, write_datasets
from titlemill.sources.scratch import ScratchTable
from titlemill.sources.warehouse import TITLES, Warehouse

log = logging.getLogger(__name__)

GENRE_SUMMARY = "summary_by_genre"

_SUMMARY_SCHEMA = "total_records long, total_columns int, movies long, tv_shows long, first_date date, last_date date"


def publish_profile(
    raw_df: DataFrame, output_dir: str, file_format: str = "parquet"
) -> dict[str, DataFrame]:
    """Profile a raw export and write three datasets: ``metrics``, ``columns`` and ``preview``."""
    records = enforce_schema(raw_df, RAW_SCHEMA)
    log.info("profiling the columns %s", records.schema.simpleString())
    builders = {
        "metrics": partial(profile.export_profile, raw_df),
        "columns": partial(describe_columns, records),
        "preview": lambda: profile.preview(raw_df).drop(INGEST_SEQ),
    }
    return write_datasets(raw_df.sparkSession, builders, output_dir, file_format)


def export_cleaned(
    raw_df: DataFrame,
    output_dir: str,
    as_of_year: int | None = None,
    reuse_deduplicated: bool = False,
) -> dict[str, DataFrame]:
    """Write the cleaned catalog (``titles``) as CSV, with its ``audit``, ``summary`` and ``length_bands``.

    Read in filename order, the ``titles`` part files are sorted by added date, nulls first.
    Metrics are collected with observations to avoid a second scan. If ``reuse_deduplicated`` is set, the returned
    titles are derived from the deduplicated records instead of being read back from the CSV.
    """
    records = normalize_columns(raw_df)
    require_columns(records, RECORD_COLUMNS)
    spark = raw_df.sparkSession
    input_obs = Observation()
    output_obs = Observation()
    deduplicated_df = get_earliest_records(
        records, records.observe(input_obs, *audit.input_metric_exprs())
    )
    sorted_df = to_cleaned_titles_by_date(deduplicated_df, as_of_year)

    summary_expr = to_json(struct(*audit.summary_metric_exprs(sorted_df))).alias(
        "summary"
    )
    band_exprs = [
        F.count(when(col("duration_category") == band, 1)).alias(band)
        for band in LENGTH_CATEGORIES
    ]
    titles = write_dataset(
        sorted_df.observe(
            output_obs, *audit.output_metric_exprs(), summary_expr, *band_exprs
        ),
        output_dir,
        "titles",
        "csv",
    )

    counts = _get_verified_input_counts(records, input_obs) | output_obs.get
    log.info("exported the cleaned titles: %s", counts)
    summary_row = json.loads(counts.pop("summary"))
    band_rows = [
        {"duration_category": band, "count": count}
        for band in LENGTH_CATEGORIES
        if (count := counts.pop(band))
    ]
    builders = {
        "audit": lambda: audit.unpivot_metrics(
            literal_rows(spark, [counts], ", ".join(f"{name} long" for name in counts))
        ),
        "summary": partial(literal_rows, spark, [summary_row], _SUMMARY_SCHEMA),
        "length_bands": partial(
            literal_rows, spark, band_rows, "duration_category string, count long"
        ),
    }
    reports = write_datasets(spark, builders, output_dir, "csv")
    return {
        "titles": (
            to_cleaned_titles(deduplicated_df, as_of_year)
            if reuse_deduplicated
            else titles
        ),
        **reports,
    }


def load_summaries(
    warehouse: Warehouse, names: Iterable[str] = tuple(SUMMARIES)
) -> dict[str, DataFrame]:
    """Rebuild summary tables from the stored titles. Each scans only the columns it needs."""
    titles = warehouse.table(TITLES)
    return warehouse.replace_tables(
        {name: partial(SUMMARIES[name], titles) for name in names}
    )


def load_warehouse(
    titles: DataFrame, warehouse: Warehouse, origin: str | None = None
) -> DataFrame:
    """Overwrite all eight tables from the cleaned titles, which are evaluated once, and register SQL views.

    Return the row counts of the written tables. The previous tables stay readable until all eight are complete.
    If a load of the same ``origin`` stopped after the main table, reuse that table, as it dominates the load cost.
    """
    with warehouse.loading(origin):
        if origin is not None and warehouse.origin() == origin:
            log.info("resuming the load in %s after its main table", warehouse.folder)
        else:
            warehouse.replace_titles(titles, origin)
        load_summaries(warehouse)
    warehouse.register_views()
    return warehouse.row_counts()


def materialize_title_counts(titles: DataFrame) -> DataFrame:
    """Pre-aggregate counts for the small reports in one scan. Coalesce a small result so reports avoid a shuffle."""
    counts = ScratchTable(preaggregate_titles(titles), "tally")
    return (
        counts.rows.coalesce(1)
        if fits_broadcast(titles.sparkSession, counts.size_bytes)
        else counts.rows
    )


def export_analyses(
    warehouse: Warehouse,
    output_dir: str,
    file_format: str = "parquet",
    country_limit: int | None = analyses.COUNTRY_LIMIT,
    director_limit: int | None = analyses.DIRECTOR_LIMIT,
) -> dict[str, DataFrame]:
    """Run the nine standard analyses against the warehouse and write each as a dataset."""
    titles = warehouse.table(TITLES)
    genres = warehouse.table(GENRE_SUMMARY)
    builders = analyses.get_analysis_builders(
        titles, materialize_title_counts(titles), genres, country_limit, director_limit
    )
    return write_datasets(warehouse.spark, builders, output_dir, file_format)


def export_growth(
    warehouse: Warehouse, output_dir: str, file_format: str = "parquet"
) -> DataFrame:
    """Write ``yearly_growth`` from the yearly summary: the absolute and percent year-over-year change in additions."""
    growth = questions.yearly_growth(
        warehouse.table("summary_by_year"), with_percent=True
    )
    return write_dataset(growth, output_dir, "yearly_growth", file_format)


def publish_dashboard(
    warehouse: Warehouse, output_dir: str, file_format: str = "parquet"
) -> dict[str, DataFrame]:
    """Write the dashboard's panels and drill-down tables, then its ``kpi_cards`` and ``chart_series``."""
    titles = warehouse.table(TITLES)
    builders = dashboard.get_panel_builders(
        titles, materialize_title_counts(titles), warehouse.table(GENRE_SUMMARY)
    )
    panels = write_datasets(warehouse.spark, builders, output_dir, file_format)
    derived_builders = {
        "kpi_cards": partial(dashboard.kpi_cards, panels["kpis"]),
        "chart_series": partial(dashboard.chart_series, panels),
    }
    return panels | write_datasets(
        warehouse.spark, derived_builders, output_dir, file_format
    )


def _get_verified_input_counts(
    records: DataFrame, input_obs: Observation
) -> dict[str, int]:
    """Return the input metrics, recomputing them on a count mismatch: retries after executor loss observe rows twice."""
    rows_in = records.count()
    if rows_in and input_obs.get["rows_in"] == rows_in:
        return input_obs.get
    return records.agg(*audit.input_metric_exprs()).first().asDict()
