"""Small helpers for assembling DataFrames."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, from_json, inline, lit
from pyspark.sql.types import StructType

from titlemill.errors import SchemaError
from titlemill.functions.text import to_snake_case


def normalize_columns(rows: DataFrame) -> DataFrame:
    """Rename all columns to snake_case. Raise ``SchemaError`` if the new names collide."""
    names = [to_snake_case(name) for name in rows.columns]
    colliding = [
        old
        for old, new in zip(rows.columns, names, strict=True)
        if names.count(new) > 1
    ]
    if colliding:
        raise SchemaError(
            f"the columns {', '.join(map(repr, colliding))} collide under their standard names"
        )
    return rows.withColumnsRenamed(
        {old: new for old, new in zip(rows.columns, names, strict=True) if old != new}
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name."""
    return reduce(DataFrame.unionByName, dfs)


def union_labelled(dfs: Mapping[str, DataFrame], label_column: str) -> DataFrame:
    """Union the DataFrames, prepending a column with the name of each row's source DataFrame."""
    return union_all(
        df.select(lit(name).alias(label_column), "*") for name, df in dfs.items()
    )


def empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that lets Catalyst optimize away the joins and unions that use it."""
    return (
        spark.range(0)
        .limit(0)
        .select([lit(None).cast(field.dataType).alias(field.name) for field in schema])
    )


def literal_rows(
    spark: SparkSession, rows: Iterable[Mapping[str, object]], schema: str
) -> DataFrame:
    """Embed a few metadata rows as a literal in the query plan; ``createDataFrame`` would start Python workers."""
    parsed = from_json(lit(json.dumps(list(rows))), f"array<struct<{schema}>>")
    return spark.range(0, 1, 1, 1).select(inline(parsed))


def filter_not_null(rows: DataFrame, column: str) -> DataFrame:
    """Keep the rows where an expensive computed column is not null, evaluating it only once.

    Catalyst inlines a column's whole expression into every filter on it. It cannot push such a filter through a
    generator, so passing the value through ``explode`` keeps this filter and later ones cheap.
    """
    return rows.withColumn(column, explode(array(column))).filter(
        col(column).isNotNull()
    )
