"""Helpers for building small test inputs and comparing results."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Mapping
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from titlemill.catalog.cleaning import clean_titles
from titlemill.plans.cross_check import duckdb_sql
from titlemill.schema import EXPORT_SCHEMA, FEED_SCHEMA, INGEST_SEQ

AS_OF_YEAR = 2025

_DUCKDB_TYPES = {
    "string": "VARCHAR",
    "int": "INTEGER",
    "bigint": "BIGINT",
    "double": "DOUBLE",
    "boolean": "BOOLEAN",
    "date": "DATE",
    "timestamp_ntz": "TIMESTAMP",
}


def make_arrow_table(rows: Iterable[Mapping], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_df(spark: SparkSession, rows: Iterable[tuple], ddl: str) -> DataFrame:
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(make_arrow_table(records, schema), schema)


def make_raw_rows(records: Iterable[Mapping]) -> list[dict]:
    """Build raw rows in input order. A missing ``show_id`` is generated; other missing columns load as null."""
    return [
        {INGEST_SEQ: seq, "show_id": f"s{seq}", **record}
        for seq, record in enumerate(records, start=1)
    ]


def make_export_df(spark: SparkSession, records: Iterable[Mapping]) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(make_raw_rows(records), EXPORT_SCHEMA), EXPORT_SCHEMA
    )


def make_titles_df(spark: SparkSession, records: Iterable[Mapping]) -> DataFrame:
    return clean_titles(make_export_df(spark, records), AS_OF_YEAR, keep=[INGEST_SEQ])


def make_message(
    message_id: int,
    show_id: str | None,
    changed: str | None,
    received: str | None = None,
    **record,
) -> dict:
    """Build a feed message. ``received`` defaults to the ``changed`` timestamp."""
    return {
        "message_id": message_id,
        "show_id": show_id,
        "changed_at": changed and datetime.fromisoformat(changed),
        "received_at": datetime.fromisoformat(received or changed),
        **record,
    }


def make_feed_df(spark: SparkSession, messages: Iterable[Mapping]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(messages, FEED_SCHEMA), FEED_SCHEMA)


def write_table(path: Path, rows: Iterable[Mapping], schema: StructType) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(rows, schema), path)


def collect_tuples(df: DataFrame) -> list[tuple]:
    return [tuple(row) for row in df.collect()]


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that the rows match in any order, including duplicate counts. Floats are compared with a tolerance."""

    def sort_key(row: tuple) -> list[str]:
        return [repr(value) for value in row if not isinstance(value, float)] + [
            repr(row)
        ]

    def values_match(left: object, right: object) -> bool:
        both_floats = isinstance(left, float) and isinstance(right, float)
        return (
            math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
            if both_floats
            else left == right
        )

    actual = sorted(actual, key=sort_key)
    expected = sorted(expected, key=sort_key)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert len(actual_row) == len(expected_row) and all(
            map(values_match, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(expected)


def connect_duckdb(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(path.stem)
    return connection


def assert_matches_sql(df: DataFrame, plan: Callable, data_dir: str | Path) -> None:
    """Assert that ``df`` has the same columns, types and rows as the plan's DuckDB reference query."""
    assert_matches_statement(df, duckdb_sql(plan), data_dir)


def assert_matches_statement(
    df: DataFrame, statement: str, data_dir: str | Path
) -> None:
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(statement)
        expected_columns = list(
            zip(expected.columns, map(str, expected.types), strict=True)
        )
        assert [
            (name, _DUCKDB_TYPES[data_type]) for name, data_type in df.dtypes
        ] == expected_columns
        assert_same_rows(collect_tuples(df), expected.fetchall())


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
