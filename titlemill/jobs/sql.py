"""Run Spark SQL statements and scripts against the warehouse."""

from __future__ import annotations

import logging
import re
from collections.abc import Mapping, Sequence
from importlib import resources

from pyspark.sql import DataFrame

from titlemill.errors import JobError
from titlemill.operators.frames import union_all
from titlemill.sources.datasets import write_dataset
from titlemill.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# The title count column for each statement in the business script. Statement 9 has none.
CONTROL_TOTAL_COLUMNS = {
    1: "total_titles",
    2: "total",
    3: "total_titles",
    4: "total_added",
    5: "total",
    6: "titles_directed",
    7: "total_added",
    8: "count",
    10: "titles_released",
    11: "total_titles",
    12: "total_added",
}

_COMMENT = r"--[^\n]*|/\*.*?\*/"
_QUOTED = r"'(?:\\.|[^'\\])*'" + r'|"(?:\\.|[^"\\])*"' + r"|`[^`]*`"
_STATEMENT = re.compile(rf"(?:{_COMMENT}|{_QUOTED}|[^;])+", re.DOTALL)


def run_sql(
    warehouse: Warehouse,
    statement: str,
    parameters: Mapping[str, object] | Sequence[object] | None = None,
) -> DataFrame:
    """Run a SQL statement against the warehouse tables. Spark exceptions propagate unchanged.

    ``parameters`` are bound to ``:name`` or ``?`` markers as values, never interpolated into the SQL text.
    """
    warehouse.register_views()
    sql_args = (
        dict(parameters) if isinstance(parameters, Mapping) else list(parameters or ())
    )
    return warehouse.spark.sql(statement, args=sql_args)


def load_business_script() -> str:
    """Return the SQL script for the twelve standard business questions."""
    return (
        resources.files(__package__)
        .joinpath("business_questions.sql")
        .read_text(encoding="utf-8")
    )


def split_statements(script: str) -> list[str]:
    """Split a SQL script into statements, ignoring semicolons inside quotes or comments."""
    fragments = _STATEMENT.findall(script)
    return [
        fragment.strip()
        for fragment in fragments
        if re.sub(_COMMENT, "", fragment, flags=re.DOTALL).strip()
    ]


def run_script(
    warehouse: Warehouse, script: str, output_dir: str, file_format: str = "parquet"
) -> list[DataFrame]:
    """Run statements in order, write each full result as ``statement_<number>``, and return the results as read back.

    Stop at the first failing statement and raise a ``JobError`` that identifies it.
    """
    warehouse.register_views()
    results = []
    for statement_no, statement in enumerate(split_statements(script), start=1):
        log.info("running statement %d", statement_no)
        try:
            result = warehouse.spark.sql(statement)
            if result.columns:
                result = write_dataset(
                    result, output_dir, f"statement_{statement_no:02d}", file_format
                )
        except Exception as exc:
            raise JobError(f"statement {statement_no}", exc) from exc
        results.append(result)
    return results


def compute_control_totals(
    results: Sequence[DataFrame],
    count_columns: Mapping[int, str] = CONTROL_TOTAL_COLUMNS,
) -> DataFrame:
    """Return each statement's row count and the sum of its column in ``count_columns``, for reconciliation."""

    def aggregate_result(statement_no: int, df: DataFrame) -> DataFrame:
        sum_expr = (
            f"coalesce(sum({count_columns[statement_no]}), 0)"
            if statement_no in count_columns
            else "bigint(NULL)"
        )
        return df.selectExpr(
            f"{statement_no} AS statement_no",
            "count(*) AS row_count",
            f"{sum_expr} AS titles_counted",
        )

    return union_all(
        aggregate_result(statement_no, df)
        for statement_no, df in enumerate(results, start=1)
    )
