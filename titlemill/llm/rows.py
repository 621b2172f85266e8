"""Document keys, and helpers for joining computed findings back to their source rows."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, spark_partition_id, struct, xxhash64

from titlemill.functions.columns import quoted
from titlemill.operators.joins import fits_broadcast, salted_join
from titlemill.sources.scratch import SizedDataFrame


def document_key(id_column: str, text_column: str) -> Column:
    """Build a non-null key that sorts by ``id``. Its ``version`` hash distinguishes texts that share an id."""
    return struct(col(id_column).alias("id"), xxhash64(text_column).alias("version"))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def join_findings(
    df: DataFrame,
    join_key: Column,
    findings: SizedDataFrame,
    struct_column: str,
    how: str = "inner",
) -> DataFrame:
    """Join ``df`` to ``findings``, adding the matching row as a struct in the new column ``struct_column``.

    The first column of ``findings`` is matched with ``join_key``. ``df`` is shuffled only if the findings are too
    large to broadcast. Rows with a hot key may be identical in every column, so the join is then salted by source
    partition id, which is stable across task retries.
    """
    finding_structs = findings.rows.select(struct("*").alias(struct_column))
    finding_key = col(struct_column)[findings.rows.columns[0]]
    if fits_broadcast(df.sparkSession, findings.size_bytes):
        return df.join(broadcast(finding_structs), join_key == finding_key, how)
    positional_columns = [
        col(quoted(column)).alias(f"c{index}")
        for index, column in enumerate(df.columns)
    ]
    keyed_df = df.select(
        *positional_columns, join_key.alias("key"), spark_partition_id().alias("origin")
    )
    lookup_df = finding_structs.select(
        finding_key.alias("key"), col(struct_column).alias("found")
    )
    joined_df = salted_join(keyed_df, lookup_df, ["key"], "origin", how).drop(
        "key", "origin"
    )
    return joined_df.toDF(*[*df.columns, struct_column][: len(joined_df.columns)])


def anti_join_findings(
    df: DataFrame, join_key: Column, findings: SizedDataFrame
) -> DataFrame:
    """Return the rows whose ``join_key`` is not in the first column of ``findings``."""
    return join_findings(
        df, join_key, findings, unique_column_name(df, "found"), "left_anti"
    )


def annotate(
    df: DataFrame,
    join_key: Column,
    findings: SizedDataFrame,
    build_columns: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Left join ``findings`` and add the columns returned by ``build_columns`` to every row.

    ``build_columns`` receives the matching row of ``findings`` as a struct, which is null if there is no match.
    The first column of ``findings`` is matched with ``join_key`` and must be unique.
    """
    struct_column = unique_column_name(df, "found")
    return (
        join_findings(df, join_key, findings, struct_column, "left")
        .withColumns(dict(build_columns(col(struct_column))))
        .drop(struct_column)
    )
