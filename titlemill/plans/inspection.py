"""Read-only profiling and data quality audits of the source data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from titlemill.catalog import audit, profile, quality
from titlemill.operators import profiling
from titlemill.operators.frames import union_labelled
from titlemill.plans import inputs
from titlemill.schema import INGEST_SEQ
from titlemill.sources.tables import read_table

# Non-catalog source tables that ``profile_tables`` profiles by default.
OTHER_TABLES = ("lineitem", "events", "documents")


def profile_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw export's dimensions, column names and data types."""
    return profiling.shape(_records(spark, data_dir))


def profile_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the null and non-null values in each raw column."""
    return profiling.missing_values(_records(spark, data_dir)).drop("unknown_count")


def profile_placeholders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the "Unknown" placeholders in each raw column."""
    return profiling.missing_values(_records(spark, data_dir)).select(
        "column_name", "unknown_count"
    )


def profile_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the exact duplicate rows in the raw export."""
    return profiling.duplicate_count(_records(spark, data_dir))


def profile_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact distinct count of each raw column."""
    return profiling.column_profile(_records(spark, data_dir)).select(
        "column_name", "distinct_count"
    )


def approx_profile_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of each raw column without shuffling its values."""
    return profiling.estimate_cardinality(_records(spark, data_dir))


def profile_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first three rows of the raw export."""
    return profile.preview(inputs.load_export(spark, data_dir))


def profile_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return value counts for type and rating in the raw export, and for duration category in the cleaned titles."""
    raw_df = _records(spark, data_dir)
    sources = {
        "type": raw_df,
        "rating": raw_df,
        "duration_category": inputs.titles(spark, data_dir),
    }
    return union_labelled(
        {name: profiling.value_counts(df, name) for name, df in sources.items()},
        "column_name",
    )


def profile_numeric_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum, maximum and mean release year in the raw export."""
    return profiling.numeric_range(_records(spark, data_dir), "release_year")


def profile_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the movies and TV shows in the raw export, including duplicates."""
    return profile.count_raw_types(inputs.load_export(spark, data_dir))


def profile_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the exact duplicate rows in the raw export, each with the earlier row it duplicates."""
    return profiling.duplicate_rows(
        inputs.load_export(spark, data_dir), INGEST_SEQ, "show_id"
    )


def profile_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure per-column drift between the prior and current exports."""
    return profiling.compute_drift(
        _records(spark, data_dir, inputs.PRIOR_EXPORT), _records(spark, data_dir)
    )


def date_format_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the formats of the added date and the number of unparseable values."""
    return audit.audit_date_formats(inputs.load_export(spark, data_dir))


def repeated_id_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the conflicting data discarded when deduplication keeps the first row per id."""
    return quality.repeated_id_conflicts(inputs.load_export(spark, data_dir))


def relisted_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find titles listed in the catalog under more than one id."""
    return quality.relisted_titles(inputs.numbered_titles(spark, data_dir))


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rare spellings of types, ratings, people, countries and genres, each with its canonical spelling."""
    return quality.find_spelling_variants(inputs.titles(spark, data_dir))


def profile_tables(
    spark: SparkSession, data_dir: str, tables: tuple[str, ...] = OTHER_TABLES
) -> DataFrame:
    """Return row, duplicate, null, placeholder and distinct counts per column for tables of any schema."""
    profiles = {
        name: profiling.table_profile(
            read_table(spark, inputs.table_path(data_dir, name))
        )
        for name in tables
    }
    metrics = [
        "total_rows",
        "duplicate_rows",
        "null_count",
        "null_pct",
        "unknown_count",
        "distinct_count",
    ]
    return union_labelled(profiles, "table_name").select(
        "table_name", "column_name", *metrics
    )


def _records(
    spark: SparkSession, data_dir: str, name: str = inputs.CURRENT_EXPORT
) -> DataFrame:
    return inputs.load_export(spark, data_dir, name).drop(INGEST_SEQ)
