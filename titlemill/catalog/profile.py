"""Data profiling for raw exports, before any cleaning."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    base64,
    col,
    explode,
    lit,
    map_from_arrays,
    when,
)
from pyspark.sql.types import IntegralType

from titlemill.catalog.measures import count_by_type
from titlemill.functions.columns import fingerprint
from titlemill.operators import profiling
from titlemill.operators.frames import normalize_columns, union_all
from titlemill.operators.ranking import validate_limit
from titlemill.schema import INGEST_SEQ, RAW_COLUMNS

PREVIEW_ROWS = 3

# The ``subject`` value for table-level metrics, as opposed to column-level ones.
TABLE_SCOPE = "table"

_COLUMN_METRICS = (
    "non_null_count",
    "null_count",
    "unknown_count",
    "null_pct",
    "distinct_count",
)


def preview(raw: DataFrame, limit: int = PREVIEW_ROWS) -> DataFrame:
    """Return the first ``limit`` rows in ingestion order, with column names normalized and values unchanged."""
    validate_limit(limit)
    if isinstance(raw.schema[INGEST_SEQ].dataType, IntegralType):
        # Compute an upper bound from the sequence column alone, so the scan of all columns skips most row groups.
        first_seqs = raw.select(INGEST_SEQ).orderBy(INGEST_SEQ).limit(limit)
        raw = raw.filter(col(INGEST_SEQ) <= first_seqs.agg(F.max(INGEST_SEQ)).scalar())
    return normalize_columns(raw.orderBy(INGEST_SEQ).limit(limit))


def count_raw_types(raw: DataFrame) -> DataFrame:
    """Return a single row with the movie and TV show counts of the raw export."""
    return raw.agg(*count_by_type("movies_count", "tvshows_count"))


def export_profile(raw: DataFrame) -> DataFrame:
    """Return the full profile as ``metric``, ``subject``, ``value`` rows. Long text columns are scanned only once."""
    records = raw.select(*RAW_COLUMNS)
    distributions = [
        count_raw_types(records).withColumn("subject", lit(TABLE_SCOPE)),
        profiling.numeric_range(records, "release_year").withColumn(
            "subject", lit("release_year")
        ),
        records.groupBy("type").count().dropna().toDF("subject", "type_count"),
        records.groupBy("rating").count().dropna().toDF("subject", "rating_count"),
    ]
    metrics = [
        report.unpivot("subject", None, "metric", "value") for report in distributions
    ]
    return union_all([_compute_column_metrics(records), *metrics]).select(
        "metric", "subject", col("value").cast("double")
    )


def _compute_column_metrics(records: DataFrame) -> DataFrame:
    """Compute column and table metrics. A row fingerprint is profiled as an extra column to count distinct rows."""
    profiled = profiling.column_profile(
        records.withColumn(TABLE_SCOPE, base64(fingerprint(*RAW_COLUMNS)))
    )
    table_metrics = _to_map_column(
        total_rows=col("total_rows"),
        total_columns=lit(len(RAW_COLUMNS)),
        duplicate_rows=col("total_rows") - col("distinct_count"),
    )
    column_metrics = _to_map_column(**{name: col(name) for name in _COLUMN_METRICS})
    metrics = when(col("column_name") == TABLE_SCOPE, table_metrics).otherwise(
        column_metrics
    )
    return profiled.select(
        col("column_name").alias("subject"), explode(metrics).alias("metric", "value")
    )


def _to_map_column(**values: Column) -> Column:
    return map_from_arrays(lit(list(values)), array(*values.values()))
