"""Catalog schemas, schema validation and placeholders for missing values."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from titlemill.errors import SchemaError

# The two content types reported separately. Other types occur but count only towards totals.
MOVIE = "Movie"
TV_SHOW = "TV Show"

# The upstream placeholder for a missing value, and the default labels filled in during cleaning.
UNKNOWN = "Unknown"
NOT_AVAILABLE = "Not Available"
NOT_RATED = "Not Rated"
FILL_LABELS = {
    "director": NOT_AVAILABLE,
    "cast": NOT_AVAILABLE,
    "country": NOT_AVAILABLE,
    "rating": NOT_RATED,
}

# A row's position in its export. Deduplication keeps the row with the lowest position per id.
INGEST_SEQ = "ingest_seq"


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


RAW_SCHEMA = build_schema(
    show_id=StringType(),
    type=StringType(),
    title=StringType(),
    director=StringType(),
    cast=StringType(),
    country=StringType(),
    DateAdded=StringType(),
    release_year=IntegerType(),
    rating=StringType(),
    duration=StringType(),
    listed_in=StringType(),
    description=StringType(),
)
DERIVED_SCHEMA = build_schema(
    added_year=IntegerType(),
    added_month=IntegerType(),
    added_month_name=StringType(),
    content_age=IntegerType(),
    duration_category=StringType(),
)
TITLE_SCHEMA = StructType(
    [
        StructField("date_added", DateType()) if field.name == "DateAdded" else field
        for field in RAW_SCHEMA
    ]
    + DERIVED_SCHEMA.fields
)
ENVELOPE_SCHEMA = build_schema(
    message_id=LongType(), changed_at=TimestampNTZType(), received_at=TimestampNTZType()
)

EXPORT_SCHEMA = StructType([StructField(INGEST_SEQ, LongType()), *RAW_SCHEMA])
FEED_SCHEMA = StructType([*ENVELOPE_SCHEMA, *RAW_SCHEMA])
LINES_SCHEMA = build_schema(
    line_seq=LongType(), file_name=StringType(), line_text=StringType()
)

# The 12 source columns, the same 12 with normalized names, and the 17 columns of the cleaned catalog.
RAW_COLUMNS = tuple(RAW_SCHEMA.names)
RECORD_COLUMNS = tuple(TITLE_SCHEMA.names[: len(RAW_COLUMNS)])
TITLE_COLUMNS = tuple(TITLE_SCHEMA.names)

LIST_COLUMNS = ("director", "cast", "country", "listed_in")


def require_columns(
    df: DataFrame, columns: Iterable[str], source: str = "the input"
) -> None:
    """Raise ``SchemaError`` if ``df`` is missing any of ``columns``."""
    actual_columns = set(df.columns)
    missing = [name for name in columns if name not in actual_columns]
    if missing:
        raise SchemaError(f"{source} lacks the column(s) {', '.join(missing)}")


def enforce_schema(
    df: DataFrame, expected_schema: StructType, source: str = "the input"
) -> DataFrame:
    """Validate column names and types, then select the expected columns. Does not trigger a Spark job."""
    require_columns(df, expected_schema.names, source)
    actual_schema = df.schema
    type_mismatches = [
        f"{field.name} is {actual_schema[field.name].dataType.simpleString()}, not {field.dataType.simpleString()}"
        for field in expected_schema
        if actual_schema[field.name].dataType != field.dataType
    ]
    if type_mismatches:
        raise SchemaError(f"in {source}, {'; '.join(type_mismatches)}")
    return (
        df
        if actual_schema.names == expected_schema.names
        else df.select(*expected_schema.names)
    )
