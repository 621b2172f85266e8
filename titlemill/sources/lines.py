"""Parse CSV and JSON lines into raw records, each with a validation status.

The input has ``line_seq``, ``file_name`` and ``line_text``. The output has ``line_seq``, ``file_name``,
``status``, the twelve record columns (null unless the status is ``ok``) and ``rejected_text``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    array_join,
    array_remove,
    coalesce,
    col,
    concat,
    from_json,
    get,
    length,
    lit,
    min_by,
    posexplode,
    regexp_extract_all,
    replace,
    size,
    split,
    substring,
    transform,
    translate,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StringType

from titlemill.functions.text import standard_name_of
from titlemill.operators.joins import lookup
from titlemill.schema import RAW_COLUMNS, RECORD_COLUMNS, UNKNOWN, build_schema
from titlemill.sources.scratch import ScratchTable

OK = "ok"
BAD_HEADER = "bad_header"
MALFORMED = "malformed"
BAD_YEAR = "bad_year"

# Matches one RFC 4180 field and its trailing comma, anchored to the end of the previous match.
_CSV_FIELD_PATTERN = r'\G("(?:[^"]++|"")*+"|[^",]*+),'
_HEADER_STRIP_CHARS = '\N{BYTE ORDER MARK}"'

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_END_SENTINEL = "_end_of_line"


def csv_header_fields(lines_df: DataFrame) -> DataFrame:
    """Return one row per CSV header field, with its standardised name and whether the file's header is valid."""
    fields_df = _csv_headers(lines_df).select(
        "*", posexplode("raw_names").alias("index", "raw_name")
    )
    column_name = col("names")[col("index")]
    return fields_df.select(
        "file_name",
        (col("index") + 1).alias("position"),
        "raw_name",
        column_name.alias("column_name"),
        (size("names") - size(array_remove("names", column_name)) > 1).alias(
            "collides"
        ),
        "usable",
    )


def parse_csv(lines_df: DataFrame) -> DataFrame:
    """Parse records from CSV files whose headers may differ in column order and spelling.

    Spark's CSV reader applies one header to all files and silently repairs broken quoting. Here each
    line is joined to its own file's header, and must consist entirely of well-formed fields.
    """
    index_exprs = [
        f"int(array_position(names, '{name}')) - 1 AS {name}_at"
        for name in RECORD_COLUMNS
    ]
    layouts_df = _csv_headers(lines_df).selectExpr(
        "file_name", "header_seq", "usable", "size(names) AS width", *index_exprs
    )
    joined_df = lookup(
        lines_df, ScratchTable(layouts_df, "csv-layouts"), ["file_name"], "line_seq"
    )
    data_df = joined_df.filter("line_seq != header_seq")

    split_df = data_df.withColumn(
        "fields",
        regexp_extract_all(concat("line_text", lit(",")), lit(_CSV_FIELD_PATTERN)),
    )
    is_well_formed = (size("fields") == col("width")) & (
        array_join("fields", ",") == col("line_text")
    )
    rejection_reason = when(~col("usable"), BAD_HEADER).when(~is_well_formed, MALFORMED)
    parsed_df = split_df.withColumns(
        {"rejection": rejection_reason, "fields": transform("fields", _unquote)}
    )
    return _with_status(
        parsed_df, [f"get(fields, {name}_at)" for name in RECORD_COLUMNS]
    )


def parse_json(lines_df: DataFrame) -> DataFrame:
    """Parse JSON lines, each of which must be exactly one object. Supports streaming DataFrames.

    ``from_json`` ignores anything after the first value. To detect trailing content, each line is wrapped in
    an array with a sentinel holding the line's hash. The line is valid only if the sentinel is the second element.
    """
    line_hash = xxhash64("line_text").cast("string")
    wrapped_json = concat(
        lit("["), "line_text", lit(f',{{"{_END_SENTINEL}":"'), line_hash, lit('"}]')
    )
    object_schema = build_schema(
        **dict.fromkeys((*RAW_COLUMNS, _END_SENTINEL), StringType())
    )
    parsed_df = lines_df.withColumn(
        "objects",
        from_json(wrapped_json, ArrayType(object_schema), _STRICT_JSON_OPTIONS),
    )
    is_single_object = get("objects", 0).isNotNull() & get("objects", 1)[
        _END_SENTINEL
    ].eqNullSafe(line_hash)
    validated_df = parsed_df.withColumn("rejection", when(~is_single_object, MALFORMED))
    return _with_status(
        validated_df, [f"get(objects, 0).`{name}`" for name in RAW_COLUMNS]
    )


def is_valid_record() -> Column:
    """Return a predicate that is true for parsed lines with status ``ok``."""
    return col("status") == OK


def _csv_headers(lines_df: DataFrame) -> DataFrame:
    """Return each file's header position, raw and standardised column names, and ``usable`` flag."""
    first_lines_df = lines_df.groupBy("file_name").agg(
        F.min("line_seq").alias("header_seq"),
        min_by("line_text", "line_seq").alias("header"),
    )
    headers_df = first_lines_df.withColumn(
        "raw_names", split(translate("header", _HEADER_STRIP_CHARS, ""), ",")
    )
    standardized_df = headers_df.withColumn(
        "names", transform("raw_names", standard_name_of)
    )
    has_unique_names = size(array_distinct("names")) == size("names")
    has_required_columns = size(array_except(lit(list(RECORD_COLUMNS)), "names")) == 0
    return standardized_df.withColumn("usable", has_unique_names & has_required_columns)


def _unquote(field: Column) -> Column:
    unquoted = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return (
        when(field.isin("", '""'), None)
        .when(field.startswith('"'), unquoted)
        .otherwise(field)
    )


def _with_status(parsed_df: DataFrame, source_exprs: list[str]) -> DataFrame:
    """Extract the record columns using ``source_exprs``, and derive ``status`` from ``rejection`` and the year."""
    column_exprs = [
        f"{expr} AS `{name}`"
        for expr, name in zip(source_exprs, RECORD_COLUMNS, strict=True)
    ]
    records_df = parsed_df.selectExpr(
        "line_seq", "file_name", "line_text", "rejection", *column_exprs
    )
    year = col("release_year")
    is_numeric = year.rlike(r"^[0-9]{1,9}\z")
    validated_df = records_df.withColumns(
        {
            "status": coalesce(
                "rejection", when(~is_numeric & (year != UNKNOWN), BAD_YEAR), lit(OK)
            ),
            "release_year": when(is_numeric, year).try_cast("int"),
        }
    )
    value_exprs = [
        f"if(status = '{OK}', `{name}`, NULL) AS `{name}`" for name in RECORD_COLUMNS
    ]
    rejected_text_expr = f"if(status = '{OK}', NULL, line_text) AS rejected_text"
    return validated_df.selectExpr(
        "line_seq", "file_name", "status", *value_exprs, rejected_text_expr
    )
