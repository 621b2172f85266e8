"""Clean the 12-column raw export into a 17-column titles table with one row per ID."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, month, xxhash64
from pyspark.sql.types import DateType, StringType, TimestampNTZType, TimestampType

from titlemill.functions.columns import quoted
from titlemill.functions.dates import month_name, parse_date
from titlemill.functions.durations import length_category
from titlemill.functions.text import parse_leading_integer
from titlemill.operators.frames import normalize_columns
from titlemill.operators.joins import fits_broadcast
from titlemill.operators.ranking import keep_first
from titlemill.schema import (
    FILL_LABELS,
    INGEST_SEQ,
    RECORD_COLUMNS,
    TITLE_COLUMNS,
    UNKNOWN,
    require_columns,
)
from titlemill.sources.scratch import ScratchTable


def placeholders_to_null(
    rows: DataFrame, placeholder: str = UNKNOWN, columns: Sequence[str] | None = None
) -> DataFrame:
    """Replace exact matches of ``placeholder`` with null in string columns, optionally limited to ``columns``."""
    string_columns = [
        name
        for name in columns or rows.columns
        if isinstance(rows.schema[name].dataType, StringType)
    ]
    return rows.replace(
        placeholder, None, subset=[quoted(name) for name in string_columns]
    )


def fill_defaults(
    rows: DataFrame, labels: Mapping[str, str] = FILL_LABELS
) -> DataFrame:
    """Fill nulls with the per-column defaults in ``labels``, skipping columns that are not present."""
    fill_values = {
        name: label for name, label in labels.items() if name in rows.columns
    }
    return rows.fillna(fill_values) if fill_values else rows


def deduplicate_by_id(rows: DataFrame, order_column: str = INGEST_SEQ) -> DataFrame:
    """Keep the earliest row for each ``show_id``. Rows with a null ID are treated as one title."""
    require_columns(rows, ["show_id", order_column])
    return keep_first(rows, ["show_id"], [order_column])


def parse_date_added(rows: DataFrame) -> DataFrame:
    """Convert ``date_added`` to a date. Unparseable values become null, and any time component is dropped."""
    source_type = rows.schema["date_added"].dataType
    if isinstance(source_type, DateType | TimestampType | TimestampNTZType):
        return rows.withColumn("date_added", col("date_added").cast("date"))
    if not isinstance(source_type, StringType):
        rows = rows.withColumn("date_added", col("date_added").cast("string"))
    return rows.withColumn("date_added", parse_date("date_added"))


def add_calendar_parts(rows: DataFrame) -> DataFrame:
    """Add the year, month and month name of the parsed ``date_added``."""
    with_year_month = rows.withColumns(
        {"added_year": F.year("date_added"), "added_month": month("date_added")}
    )
    return with_year_month.withColumn("added_month_name", month_name("added_month"))


def add_content_age(rows: DataFrame, as_of_year: int | None = None) -> DataFrame:
    """Add ``content_age``: years from release to ``as_of_year`` (default: the current year), floored at 0."""
    year = date.today().year if as_of_year is None else as_of_year
    age = expr(f"if(release_year > {year:d}, 0, try_subtract({year:d}, release_year))")
    return rows.withColumn("content_age", age)


def add_duration_category(
    rows: DataFrame, other_label: str | None = UNKNOWN
) -> DataFrame:
    """Add ``duration_category`` based on the content type and the leading integer in ``duration``."""
    with_parsed_duration = rows.withColumn(
        "duration_category", parse_leading_integer("duration")
    )
    return with_parsed_duration.withColumn(
        "duration_category", length_category("type", "duration_category", other_label)
    )


def standardize(raw: DataFrame) -> DataFrame:
    """Normalize column names and replace placeholders with null. Extra columns pass through."""
    records = normalize_columns(raw)
    require_columns(records, RECORD_COLUMNS)
    return placeholders_to_null(records, columns=RECORD_COLUMNS)


def enrich(records: DataFrame, as_of_year: int | None = None) -> DataFrame:
    """Fill, parse and derive columns for standardized records. All steps are row-level and streaming-safe."""
    return (
        records.transform(fill_defaults)
        .transform(parse_date_added)
        .transform(add_calendar_parts)
        .transform(add_content_age, as_of_year)
        .transform(add_duration_category)
    )


def clean_titles(
    raw: DataFrame,
    as_of_year: int | None = None,
    keep: Sequence[str] = (),
    ids_first: bool = False,
) -> DataFrame:
    """Clean a raw export, returning the title columns followed by the input columns named in ``keep``.

    Enrichment runs after deduplication, so only raw columns are shuffled and dropped rows are never enriched.
    Jobs that write all columns perform better with ``ids_first``, which uses ``get_earliest_records``.
    """
    titles = enrich(
        get_earliest_records(raw) if ids_first else deduplicate_by_id(standardize(raw)),
        as_of_year,
    )
    return titles.selectExpr(*[quoted(name) for name in (*TITLE_COLUMNS, *keep)])


def get_earliest_records(
    raw: DataFrame, observed_raw: DataFrame | None = None
) -> DataFrame:
    """Return the earliest standardized record per ID, optimized for jobs that read all columns repeatedly.

    An initial scan finds the duplicate IDs. If they are small enough to broadcast, only their rows are shuffled;
    otherwise all rows are shuffled once and the result is materialized. If given, ``observed_raw`` (``raw`` with
    an observation attached) is used for the initial scan.
    """
    records = standardize(raw)
    id_hash = xxhash64("show_id")
    require_columns(records, [INGEST_SEQ])
    id_counts = (
        (records if observed_raw is None else standardize(observed_raw))
        .groupBy(id_hash.alias("_id"))
        .count()
    )
    duplicate_ids = ScratchTable(
        id_counts.filter("count > 1").select("_id"), "repeated-ids"
    )
    if not fits_broadcast(raw.sparkSession, duplicate_ids.size_bytes):
        return ScratchTable(deduplicate_by_id(records), "records").rows
    join_duplicate_ids = partial(
        records.join,
        broadcast(duplicate_ids.rows),
        id_hash == duplicate_ids.rows["_id"],
    )
    return join_duplicate_ids("left_anti").unionByName(
        deduplicate_by_id(join_duplicate_ids("left_semi"))
    )


def to_cleaned_titles(records: DataFrame, as_of_year: int | None = None) -> DataFrame:
    """Build the cleaned catalog from the output of ``get_earliest_records``."""
    return enrich(records, as_of_year).select(*TITLE_COLUMNS)


def to_cleaned_titles_by_date(
    records: DataFrame, as_of_year: int | None = None
) -> DataFrame:
    """Build the cleaned catalog from the output of ``get_earliest_records``, sorted by ``date_added``, nulls first.

    The secondary sort on ID lets Spark split a skewed date across partitions. Derived columns are added after the sort.
    """
    return to_cleaned_titles(
        parse_date_added(records).orderBy("date_added", "show_id"), as_of_year
    )
