"""Orchestrate the five pipeline steps and record each outcome in a run log."""

from __future__ import annotations

import json
import logging
import time
import uuid
from collections.abc import Collection
from dataclasses import asdict, dataclass
from datetime import date, datetime, timezone
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from titlemill.catalog.analyses import COUNTRY_LIMIT, DIRECTOR_LIMIT
from titlemill.catalog.cleaning import clean_titles
from titlemill.jobs import steps
from titlemill.sources import filesystem
from titlemill.sources.files import input_signature, read_export
from titlemill.sources.scratch import ScratchTable
from titlemill.sources.warehouse import TITLES, Warehouse

log = logging.getLogger(__name__)

STEP_NAMES = (
    "ingest_and_profile",
    "clean_and_export",
    "load_warehouse",
    "analysis_export",
    "dashboard_build",
)
PASS = "PASS"
FAIL = "FAIL"

_LOG_SCHEMA = "run_id string, step_no int, step_name string, status string, title_rows bigint, seconds double, error string"


@dataclass(frozen=True)
class RunSettings:
    """Input and output settings for a run. ``output`` holds one directory per step, plus the run log."""

    source: str
    output: str
    source_format: str = "parquet"
    multi_line: bool = False
    report_format: str = "parquet"
    as_of_year: int | None = None
    country_limit: int | None = COUNTRY_LIMIT
    director_limit: int | None = DIRECTOR_LIMIT


@dataclass(frozen=True)
class StepOutcome:
    """The result of one step. ``title_rows`` is the title count reported by that step's own output."""

    run_id: str
    step_no: int
    step_name: str
    status: str
    title_rows: int | None
    seconds: float
    error: str | None


class CatalogRun:
    """Runs the steps in order and stops at the first failure.

    Every step overwrites its entire output, so a failed or interrupted run can be recovered by rerunning it.
    Ids are deduplicated once per run, and the result feeds both the cleaned CSV and the warehouse.
    """

    def __init__(
        self,
        spark: SparkSession,
        settings: RunSettings,
        warehouse: Warehouse | None = None,
    ):
        self.spark = spark
        self.settings = settings
        self.warehouse = warehouse or Warehouse(spark, self._folder("warehouse"))
        self._cleaned_titles: DataFrame | None = None
        self._will_load = False
        self._figures: dict[str, DataFrame] = {}

    def run(self, step_names: Collection[str] = STEP_NAMES) -> list[StepOutcome]:
        """Run the named steps, appending each outcome to the run log as soon as the step finishes."""
        unknown_steps = set(step_names) - set(STEP_NAMES)
        if unknown_steps:
            raise ValueError(f"no such step: {', '.join(sorted(unknown_steps))}")
        run_id = f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
        self._cleaned_titles, self._will_load = None, "load_warehouse" in step_names
        outcomes = []
        for step_no, step_name in enumerate(STEP_NAMES, start=1):
            if step_name in step_names:
                outcomes.append(self._attempt(run_id, step_no, step_name))
                log_path = f"{self._folder('run_log')}/{run_id}-{step_no}.json"
                filesystem.write_text(
                    self.spark, log_path, json.dumps(asdict(outcomes[-1])) + "\n"
                )
                if outcomes[-1].status == FAIL:
                    break
        return outcomes

    def run_log(self) -> DataFrame:
        """Return the step outcomes of all runs in this output directory. Run ids sort by start time."""
        return self.spark.read.json(self._folder("run_log"), _LOG_SCHEMA)

    def report(self) -> DataFrame:
        """Return the summary, length bands and growth rates stored by a full run, by ``section`` and ``label``."""
        summary = self._figures["summary"]
        growth = self._figures["growth"]
        date_columns = ["first_date", "last_date"]
        sections = [
            (
                "summary",
                summary.drop(*date_columns).unpivot([], None, "label", "value"),
            ),
            ("summary", summary.unpivot([], date_columns, "label", "day")),
            ("length_bands", self._figures["length_bands"].toDF("label", "value")),
            (
                "growth",
                growth.selectExpr(
                    "string(added_year) label",
                    "total_added value",
                    "yoy_pct growth_pct",
                ),
            ),
        ]
        section_dfs = [
            df.select(lit(section).alias("section"), "*") for section, df in sections
        ]
        return reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True), section_dfs
        )

    def ingest_and_profile(self) -> int:
        """Publish a profile of the raw export and return the export's row count."""
        published = steps.publish_profile(
            self._raw(), self._folder("profile"), self.settings.report_format
        )
        return _get_metric(published["metrics"], "total_rows")

    def clean_and_export(self) -> int:
        """Write the cleaned CSV with its audit, summary and length bands. Return the number of titles written."""
        # Cleaning scans the export several times, so materialize text formats first to parse them only once.
        raw_df = (
            self._raw()
            if self.settings.source_format == "parquet"
            else ScratchTable(self._raw(), "export").rows
        )
        exported = steps.export_cleaned(
            raw_df, self._folder("cleaned"), self.settings.as_of_year, self._will_load
        )
        self._cleaned_titles = exported.pop("titles")
        self._figures |= exported
        return _get_metric(exported["audit"], "rows_out")

    def load_warehouse(self) -> int:
        """Overwrite the warehouse tables, or resume a load of the same input. Return the number of titles stored."""
        as_of_year = self.settings.as_of_year or date.today().year
        titles = self._cleaned_titles
        if titles is None:
            titles = clean_titles(self._raw(), as_of_year, ids_first=True)
        origin = f"{input_signature(self.spark, self.settings.source)}, read by {self.settings} as of {as_of_year}"
        row_counts = dict(
            steps.load_warehouse(titles, self.warehouse, origin).collect()
        )
        log.info("rows per table: %s", row_counts)
        return row_counts[TITLES]

    def analysis_export(self) -> int:
        """Export the standard analyses and yearly growth. Return the title count from the KPI summary."""
        settings = self.settings
        output_dir = self._folder("analysis")
        limits = {
            "country_limit": settings.country_limit,
            "director_limit": settings.director_limit,
        }
        exported = steps.export_analyses(
            self.warehouse, output_dir, settings.report_format, **limits
        )
        self._figures["growth"] = steps.export_growth(
            self.warehouse, self._folder("growth"), settings.report_format
        )
        return exported["KPI_Summary"].first().total_titles

    def dashboard_build(self) -> int:
        """Publish the dashboard datasets. Return the title count from the dashboard KPIs."""
        published = steps.publish_dashboard(
            self.warehouse, self._folder("dashboard"), self.settings.report_format
        )
        return published["kpis"].first().total_titles

    def _attempt(self, run_id: str, step_no: int, step_name: str) -> StepOutcome:
        start_time = time.monotonic()
        try:
            status, title_rows, error = PASS, getattr(self, step_name)(), None
        except Exception as exc:
            log.exception("step %s failed", step_name)
            status, title_rows, error = FAIL, None, f"{type(exc).__name__}: {exc}"
        elapsed_seconds = time.monotonic() - start_time
        log.info("step %s: %s after %.1f s", step_name, status, elapsed_seconds)
        return StepOutcome(
            run_id, step_no, step_name, status, title_rows, elapsed_seconds, error
        )

    def _raw(self) -> DataFrame:
        return read_export(
            self.spark,
            self.settings.source,
            self.settings.source_format,
            self.settings.multi_line,
        )

    def _folder(self, name: str) -> str:
        return f"{self.settings.output}/{name}"


def _get_metric(metrics: DataFrame, name: str) -> int:
    return int(metrics.filter(col("metric") == name).first().value)
