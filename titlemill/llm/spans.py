"""Document spans: zero-based, half-open ``[start, end)`` ranges of bytes, words or lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_distinct,
    array_prepend,
    array_sort,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    flatten,
    lit,
    size,
    sort_array,
    struct,
    transform,
    zip_with,
)

SPANS_TYPE = "array<struct<start:int,end:int>>"


def merge_spans(
    spans: DataFrame, key: str, labels_column: str | None = None
) -> DataFrame:
    """Merge overlapping or adjacent spans, returning one row per ``key`` with a sorted ``spans`` array.

    The arrays in ``labels_column``, if given, are combined into one sorted, deduplicated array. All spans for a key
    are processed by one task, so a key must cover at most one document.
    """
    window = Window.partitionBy(key).orderBy("start", "end")
    previous_max_end = F.max("end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_run_ids = spans.withColumn(
        "opens", col("start") > previous_max_end
    ).withColumn(
        "run", count_if("opens").over(window.rowsBetween(Window.unboundedPreceding, 0))
    )
    label_aggs = (
        [
            array_sort(array_distinct(flatten(collect_set(labels_column)))).alias(
                labels_column
            )
        ]
        if labels_column
        else []
    )
    merged_span = struct(
        F.min("start").cast("int").alias("start"), F.max("end").cast("int").alias("end")
    )
    runs = with_run_ids.groupBy(key, "run").agg(merged_span.alias("span"), *label_aggs)
    return runs.groupBy(key).agg(
        sort_array(collect_list("span")).alias("spans"), *label_aggs
    )


def spans_or_empty(spans: Column) -> Column:
    """Return ``spans``, or an empty array if it is null."""
    return coalesce(spans, F.array().cast(SPANS_TYPE))


def covered(spans: Column) -> Column:
    """Return the total length of merged spans."""
    return aggregate(
        spans,
        lit(0).cast("long"),
        lambda total, span: total + span["end"] - span["start"],
    )


def gaps(spans: Column, length: Column) -> Column:
    """Return the ranges of ``length`` items outside merged spans, as one-based ``position`` and ``size`` to slice."""
    return zip_with(
        array_prepend(spans["end"], 0),
        array_append(spans["start"], length),
        lambda start, end: struct(
            (start + 1).alias("position"), (end - start).alias("size")
        ),
    )


def remove_spans(items: Column, spans: Column) -> Column:
    """Remove the array elements covered by the merged spans."""

    def concat_gaps(array: Column) -> Column:
        slices = transform(
            gaps(spans, size(array)),
            lambda gap: F.slice(array, gap["position"], gap["size"]),
        )
        return flatten(slices)

    # Bind the array to a lambda argument so it is evaluated once instead of once per gap.
    return transform(F.array(items), concat_gaps)[0]
