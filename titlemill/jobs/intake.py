"""Ingestion jobs that load valid records and quarantine the rest with a rejection reason."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct

from titlemill.catalog import cleaning, quality
from titlemill.jobs.steps import load_warehouse
from titlemill.operators.frames import union_all
from titlemill.schema import INGEST_SEQ, RECORD_COLUMNS, TITLE_COLUMNS
from titlemill.sources import lines
from titlemill.sources.quarantine import QuarantineResult, write_with_quarantine
from titlemill.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ReloadResult:
    """The outcome of a reload: whether the export was published, and bad line counts by rejection reason."""

    published: bool
    bad_lines: dict[str, int]


def validate_and_store_export(
    raw: DataFrame, folder: str, as_of_year: int
) -> QuarantineResult:
    """Validate export rows and write them unchanged, quarantining invalid rows with their rule violations."""
    return write_with_quarantine(
        quality.validate(raw, as_of_year), col("accepted"), folder, "export_rows"
    )


def validate_and_store_csv(csv_lines: DataFrame, folder: str) -> QuarantineResult:
    """Parse and write CSV records, quarantining rejected lines with their raw text and rejection reason."""
    return write_with_quarantine(
        lines.parse_csv(csv_lines), lines.is_valid_record(), folder, "csv_records"
    )


def validate_and_store_json(json_lines: DataFrame, folder: str) -> QuarantineResult:
    """Parse and write JSON records, quarantining rejected lines with their raw text and rejection reason."""
    return write_with_quarantine(
        lines.parse_json(json_lines), lines.is_valid_record(), folder, "json_records"
    )


def reload_export(
    raw: DataFrame, warehouse: Warehouse, as_of_year: int | None = None
) -> ReloadResult:
    """Reload all eight tables from a raw export. Its rows are already parsed, so there are no bad lines."""
    load_warehouse(cleaning.clean_titles(raw, as_of_year), warehouse)
    return ReloadResult(published=True, bad_lines={})


def reload_lines(
    validated: QuarantineResult,
    warehouse: Warehouse,
    max_bad_lines: int = 0,
    as_of_year: int | None = None,
) -> ReloadResult:
    """Reload all eight tables from validated CSV or JSON lines, unless over ``max_bad_lines`` are quarantined."""
    bad_lines = dict(validated.quarantined.groupBy("status").count().collect())
    if sum(bad_lines.values()) > max_bad_lines:
        log.warning(
            "refused an export, whose bad lines are in quarantine: %s", bad_lines
        )
        return ReloadResult(published=False, bad_lines=bad_lines)
    reload_export(
        validated.accepted.withColumnRenamed("line_seq", INGEST_SEQ),
        warehouse,
        as_of_year,
    )
    return ReloadResult(published=True, bad_lines=bad_lines)


def load_mixed_sources(
    raw: DataFrame,
    csv: QuarantineResult,
    json: QuarantineResult,
    warehouse: Warehouse,
    as_of_year: int | None = None,
) -> int:
    """Overwrite the titles table with the first record per ID, in source priority order: export, CSV, JSON.

    Each title includes its lineage (``source``, ``source_seq``) and the number of ``records`` that shared its ID.
    """
    sources = [
        ("export", raw, INGEST_SEQ),
        ("csv", csv.accepted, "line_seq"),
        ("json", json.accepted, "line_seq"),
    ]
    value_columns = [name for name in RECORD_COLUMNS if name != "show_id"]
    records = union_all(
        cleaning.standardize(df).select(
            "show_id",
            struct(
                lit(rank).alias("rank"),
                col(seq_column).alias("source_seq"),
                lit(name).alias("source"),
                *value_columns,
            ).alias("record"),
        )
        for rank, (name, df, seq_column) in enumerate(sources)
    )
    deduplicated = records.groupBy("show_id").agg(
        F.min("record").alias("record"), count("*").alias("records")
    )
    titles = cleaning.enrich(
        deduplicated.select("show_id", "record.*", "records"), as_of_year
    )
    return warehouse.replace_titles(
        titles.select(*TITLE_COLUMNS, "source", "source_seq", "records")
    )
