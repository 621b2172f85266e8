"""The five pipeline steps from raw export to dashboard data, run individually or end to end."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from titlemill.catalog import analyses, dashboard
from titlemill.jobs import steps
from titlemill.jobs.run import FAIL, CatalogRun, RunSettings, StepOutcome
from titlemill.plans import inputs
from titlemill.sources.warehouse import TITLES, Warehouse


def ingest_and_profile(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the raw export's schema, preview and profile, and return the profile metrics."""
    folder = inputs.output_folder(spark, output)
    return steps.publish_profile(
        inputs.load_export(spark, data_dir), f"{folder}/profile"
    )["metrics"]


def clean_and_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the cleaned catalog as CSV in date order, with an audit, and read the export back."""
    folder = inputs.output_folder(spark, output)
    return steps.export_cleaned(
        inputs.load_export(spark, data_dir),
        f"{folder}/cleaned",
        inputs.as_of_year(spark),
    )["titles"]


def load_warehouse(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Overwrite the eight warehouse tables and return their row counts, read back from storage."""
    return steps.load_warehouse(
        inputs.titles(spark, data_dir), inputs.warehouse(spark, output)
    )


def analysis_export(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    country_limit: int | None = analyses.COUNTRY_LIMIT,
    director_limit: int | None = analyses.DIRECTOR_LIMIT,
) -> DataFrame:
    """Store the catalog, export the nine standard analyses and return an index of the exported rows."""
    folder = inputs.output_folder(spark, output)
    warehouse = _load_for_reports(spark, data_dir, folder)
    limits = {"country_limit": country_limit, "director_limit": director_limit}
    return analyses.build_export_index(
        steps.export_analyses(warehouse, f"{folder}/analysis", **limits)
    )


def dashboard_build(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store the catalog, publish the dashboard data and return the chart points for all panels."""
    folder = inputs.output_folder(spark, output)
    warehouse = _load_for_reports(spark, data_dir, folder)
    return dashboard.to_chart_points(
        steps.publish_dashboard(warehouse, f"{folder}/dashboard")
    )


def full_run(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run all five steps, stopping at the first failure, and return this run's log entries."""
    run = CatalogRun(spark, _settings(spark, data_dir, output))
    run_id = run.run()[0].run_id
    return (
        run.run_log()
        .filter(col("run_id") == run_id)
        .drop("run_id", "error")
        .orderBy("step_no")
    )


def run_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run all five steps and return the stored report: final summary, duration categories and yearly growth rates."""
    run = CatalogRun(spark, _settings(spark, data_dir, output))
    _require_success(run.run())
    return run.report()


def restart_drill(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Test failure recovery: interrupt a full run during the warehouse reload, rerun it and reconcile the tables.

    The failure is injected at the worst point, when the main table holds the current export but
    the summaries still reflect the prior one.
    """
    settings = _settings(spark, data_dir, output)
    prior_settings = replace(
        settings, source=inputs.table_path(data_dir, inputs.PRIOR_EXPORT)
    )
    run = CatalogRun(spark, settings)

    _require_success(CatalogRun(spark, prior_settings).run(["load_warehouse"]))
    outcomes = CatalogRun(
        spark, settings, _InterruptedWarehouse(spark, run.warehouse.folder)
    ).run()
    if (outcomes[-1].step_name, outcomes[-1].status) != ("load_warehouse", FAIL):
        raise RuntimeError(f"the interrupted run did not stop at its load: {outcomes}")
    _require_success(run.run())

    dated_df = run.warehouse.table(TITLES).dropna(subset="added_year")
    yearly_counts_df = dated_df.groupBy("added_year").agg(
        count("*").alias("stored_titles")
    )
    return yearly_counts_df.join(
        run.warehouse.table("summary_by_year"), "added_year", "full"
    )


class _InterruptedWarehouse(Warehouse):
    """A warehouse that simulates a killed job by failing after the main table is written."""

    def replace_tables(
        self, builders: Mapping[str, Callable[[], DataFrame]]
    ) -> dict[str, DataFrame]:
        raise InterruptedError("the drill stops this run before the summaries")


def _require_success(outcomes: list[StepOutcome]) -> None:
    if outcomes[-1].status == FAIL:
        raise RuntimeError(
            f"step {outcomes[-1].step_name} failed: {outcomes[-1].error}"
        )


def _settings(spark: SparkSession, data_dir: str, output: str | None) -> RunSettings:
    source_path = inputs.table_path(data_dir, inputs.CURRENT_EXPORT)
    return RunSettings(
        source_path,
        inputs.output_folder(spark, output),
        as_of_year=inputs.as_of_year(spark),
    )


def _load_for_reports(spark: SparkSession, data_dir: str, folder: str) -> Warehouse:
    """Load a warehouse with the two tables that the analyses and the dashboard read."""
    warehouse = inputs.warehouse(spark, folder)
    warehouse.replace_titles(inputs.titles(spark, data_dir))
    steps.load_summaries(warehouse, [steps.GENRE_SUMMARY])
    return warehouse
