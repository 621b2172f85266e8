"""Schema-agnostic data profiling. All functions treat NaN as null and compare strings exactly."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bround,
    coalesce,
    col,
    count_if,
    element_at,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnan,
    lit,
    spark_partition_id,
    stack,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import DoubleType, FloatType, StringType, StructField

from titlemill.functions.columns import fingerprint, quoted, compact_text_key
from titlemill.functions.ratios import percent
from titlemill.operators.frames import literal_rows, union_all
from titlemill.operators.joins import lookup
from titlemill.operators.ranking import top_groups
from titlemill.schema import UNKNOWN
from titlemill.sources.scratch import ScratchTable

# Each HyperLogLog sketch has 2**15 buckets, for a standard error of 0.6 percent.
SKETCH_BITS = 15
SKETCH_MERGERS = 1024


def describe_columns(rows: DataFrame) -> DataFrame:
    """Return the ``position``, ``column_name`` and ``data_type`` of each column without reading any data."""
    column_metadata = [
        {"position": position, "column_name": name, "data_type": data_type}
        for position, (name, data_type) in enumerate(rows.dtypes, start=1)
    ]
    return literal_rows(
        rows.sparkSession,
        column_metadata,
        "position int, column_name string, data_type string",
    )


def shape(rows: DataFrame) -> DataFrame:
    """Return ``describe_columns`` plus the table's row and column counts."""
    return describe_columns(rows).withColumns(
        {
            "total_rows": rows.agg(F.count("*")).scalar(),
            "total_columns": lit(len(rows.columns)),
        }
    )


def missing_values(rows: DataFrame, placeholder: str = UNKNOWN) -> DataFrame:
    """Count non-null, null and placeholder values per column, in one scan with no large shuffle."""

    def build_count_exprs(field: StructField) -> list[Column]:
        value = _cell(field)
        return [
            F.count(value).alias("non_null_count"),
            count_if(value.isNull()).alias("null_count"),
            count_if(value == placeholder if _is_text(field) else lit(False)).alias(
                "unknown_count"
            ),
        ]

    total = col("non_null_count") + col("null_count")
    return _aggregate_per_column(rows, build_count_exprs).withColumn(
        "null_pct", percent("null_count", total, 1)
    )


def column_profile(rows: DataFrame, placeholder: str = UNKNOWN) -> DataFrame:
    """Return ``missing_values`` plus ``total_rows`` and the exact ``distinct_count``, reading each column once."""
    value, count = col("value"), col("count")
    dfs = [
        describe_columns(rows).selectExpr(
            "position", "0L AS count", "false AS filled", "false AS unknown"
        )
    ]
    for unpivoted_df, is_text in _cells_by_type(rows):
        is_unknown = (
            value == compact_text_key(lit(placeholder)) if is_text else lit(False)
        )
        counts_df = unpivoted_df.groupBy("position", "value").count()
        dfs.append(
            counts_df.select(
                "position",
                count,
                value.isNotNull().alias("filled"),
                is_unknown.alias("unknown"),
            )
        )
    totals_df = (
        union_all(dfs)
        .groupBy("position")
        .agg(
            F.sum(count).alias("total_rows"),
            F.sum(when(col("filled"), count).otherwise(0)).alias("non_null_count"),
            F.sum(when(~col("filled"), count).otherwise(0)).alias("null_count"),
            F.sum(when(col("unknown"), count).otherwise(0)).alias("unknown_count"),
            count_if("filled").alias("distinct_count"),
        )
    )
    return _with_names(totals_df, rows).withColumn(
        "null_pct", percent("null_count", "total_rows", 1)
    )


def estimate_cardinality(rows: DataFrame) -> DataFrame:
    """Return each column's non-null count and a HyperLogLog estimate of its distinct count.

    Fixed-size sketches are shuffled instead of values. They are merged in two stages so that no
    single task receives a sketch from every partition of a large table.
    """

    def build_sketch(field: StructField) -> Column:
        value = _cell(field)
        # Hash first so the sketch accepts any type and does not ignore empty strings.
        sketch = hll_sketch_agg(when(value.isNotNull(), xxhash64(value)), SKETCH_BITS)
        return struct(F.count(value).alias("cells"), sketch.alias("sketch")).alias(
            field.name
        )

    def merge_sketches(field: StructField) -> list[Column]:
        summary = col(quoted(field.name))
        estimate = hll_sketch_estimate(hll_union_agg(summary["sketch"]))
        return [
            zeroifnull(F.sum(summary["cells"])).alias("non_null_count"),
            estimate.alias("distinct_estimate"),
        ]

    merge_groups = rows.groupBy(
        (spark_partition_id() % SKETCH_MERGERS).alias("_merger")
    )
    return _aggregate_per_column(
        merge_groups.agg(*map(build_sketch, rows.schema)).drop("_merger"),
        merge_sketches,
    )


def duplicate_count(rows: DataFrame) -> DataFrame:
    """Return one row with ``total_rows`` and ``duplicate_rows``, the number of exact repeats of another row."""
    str_cols = [quoted(field.name) for field in rows.schema if _is_text(field)]
    keys = [_cell(field) for field in rows.schema if not _is_text(field)] + (
        [fingerprint(*str_cols)] if str_cols else []
    )
    counts_df = rows.groupBy(
        *[key.alias(f"part_{index}") for index, key in enumerate(keys)]
    ).count()
    total = coalesce(F.sum("count"), lit(0))
    return counts_df.agg(
        total.alias("total_rows"), (total - F.count("*")).alias("duplicate_rows")
    )


def duplicate_rows(rows: DataFrame, seq_col: str, *output_cols: str) -> DataFrame:
    """Find rows that duplicate an earlier row in every column except the unique ``seq_col``.

    Returns ``seq_col``, ``output_cols``, the first occurrence (``first_seq``) and the occurrence count (``copies``).
    """
    row_hash = fingerprint(*[quoted(name) for name in rows.columns if name != seq_col])
    hashed_df = ScratchTable(
        rows.select(seq_col, *output_cols, row_hash.alias("_content")), "fingerprints"
    ).rows
    counts_df = hashed_df.groupBy("_content").agg(
        F.min(seq_col).alias("first_seq"), F.count("*").alias("copies")
    )
    duplicate_hashes = ScratchTable(counts_df.filter(col("copies") > 1), "copies")
    matched_df = lookup(hashed_df, duplicate_hashes, ["_content"], seq_col)
    return matched_df.filter(col(seq_col) != col("first_seq")).drop("_content")


def table_profile(rows: DataFrame) -> DataFrame:
    """Return ``column_profile`` with the table-level ``duplicate_rows`` count on every row."""
    return column_profile(rows).withColumn(
        "duplicate_rows", duplicate_count(rows).select("duplicate_rows").scalar()
    )


def value_counts(rows: DataFrame, col_name: str) -> DataFrame:
    """Count the occurrences of each non-null ``value`` in a column, ordered by descending ``count``."""
    values_df = rows.select(_cell(rows.schema[col_name]).alias("value")).dropna()
    return top_groups(values_df.groupBy("value").count(), "count", "value")


def numeric_range(rows: DataFrame, col_name: str) -> DataFrame:
    """Return one row with a column's ``min``, ``max`` and ``mean`` (rounded half-even to a whole number)."""
    value = _cell(rows.schema[col_name])
    return rows.agg(
        F.min(value).alias("min"),
        F.max(value).alias("max"),
        bround(avg(value)).alias("mean"),
    )


def compute_drift(
    prior: DataFrame, current: DataFrame, placeholder: str = UNKNOWN
) -> DataFrame:
    """Measure per-column drift between ``prior`` and ``current``, which must have the same schema.

    Returns each table's share of null or placeholder values, the counts of added and removed distinct values,
    and the total variation ``distance`` between the distributions: 0 if identical and 1 if disjoint.
    """
    value = col("value")
    before = col("before")
    after = col("after")
    default_exprs = [
        "position",
        "0L AS before",
        "0L AS after",
        "false AS filled",
        "false AS missing",
    ]
    dfs = [describe_columns(current).selectExpr(*default_exprs)]
    for (old_df, is_text), (new_df, _) in zip(
        _cells_by_type(prior.to(current.schema)), _cells_by_type(current), strict=True
    ):
        combined_df = old_df.withColumn("is_new", lit(False)).unionByName(
            new_df.withColumn("is_new", lit(True))
        )
        counts_df = combined_df.groupBy("position", "value").agg(
            count_if(~col("is_new")).alias("before"), count_if("is_new").alias("after")
        )
        missing = (
            value.isNull() | (value == compact_text_key(lit(placeholder)))
            if is_text
            else value.isNull()
        )
        flags = [value.isNotNull().alias("filled"), missing.alias("missing")]
        dfs.append(counts_df.select("position", before, after, *flags))

    prior_total = lit(float(prior.count()))
    current_total = lit(float(current.count()))
    scaled_abs_diff = F.sum(F.abs(before * current_total - after * prior_total))
    is_missing = col("missing").cast("long")
    totals_df = (
        union_all(dfs)
        .groupBy("position")
        .agg(
            try_divide(F.sum(before * is_missing), prior_total).alias(
                "prior_missing_share"
            ),
            try_divide(F.sum(after * is_missing), current_total).alias(
                "current_missing_share"
            ),
            count_if(col("filled") & (before == 0)).alias("new_values"),
            count_if(col("filled") & (after == 0)).alias("lost_values"),
            try_divide(scaled_abs_diff, prior_total * current_total * 2).alias(
                "distance"
            ),
        )
    )
    return _with_names(totals_df, current)


def _is_text(field: StructField) -> bool:
    return isinstance(field.dataType, StringType)


def _cell(field: StructField) -> Column:
    value = col(quoted(field.name))
    if isinstance(field.dataType, DoubleType | FloatType):
        return when(value == 0, 0.0).when(~isnan(value), value)
    return value


def _cells_by_type(rows: DataFrame) -> list[tuple[DataFrame, bool]]:
    """Unpivot to (column ``position``, ``value``) rows, returning one ``(df, is_text)`` pair per data type.

    Separating the types avoids casting numbers to strings, and each DataFrame reads only its own columns.
    """
    stack_args_by_type = defaultdict(list)
    for position, field in enumerate(rows.schema, start=1):
        stack_args_by_type[field.dataType.simpleString()] += [
            lit(position),
            _cell(field),
        ]
    unpivoted = []
    for stack_args in stack_args_by_type.values():
        df = rows.select(
            stack(lit(len(stack_args) // 2), *stack_args).alias("position", "value")
        )
        is_text = _is_text(df.schema["value"])
        unpivoted.append(
            (
                (
                    df.withColumn("value", compact_text_key(col("value")))
                    if is_text
                    else df
                ),
                is_text,
            )
        )
    return unpivoted


def _aggregate_per_column(
    rows: DataFrame, agg_fn: Callable[[StructField], list[Column]]
) -> DataFrame:
    """Return one row per column with the aggregates that ``agg_fn`` builds for it."""
    metric_structs = [
        struct(lit(field.name).alias("column_name"), *agg_fn(field))
        for field in rows.schema
    ]
    return rows.agg(array(*metric_structs).alias("measured")).select(inline("measured"))


def _with_names(metrics_df: DataFrame, rows: DataFrame) -> DataFrame:
    col_name = element_at(lit(rows.columns), col("position"))
    return metrics_df.select(col_name.alias("column_name"), "*").drop("position")
