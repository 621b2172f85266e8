"""Plans that ingest exports, CSV and JSON files and the change feed, and update stored tables from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from titlemill.catalog import changes, headlines
from titlemill.jobs import incremental, intake, steps, verification
from titlemill.operators.frames import union_all, union_labelled
from titlemill.plans import inputs
from titlemill.sources.datasets import write_dataset
from titlemill.sources.files import read_export
from titlemill.sources.lines import csv_header_fields
from titlemill.sources.warehouse import TITLES

# Title attributes included in a load's returned DataFrame. All columns are still written.
_DISPLAY_COLUMNS = ("type", "title", "rating", "date_added")


def read_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the current export with the declared raw schema and its ingestion order."""
    return read_export(spark, inputs.table_path(data_dir, inputs.CURRENT_EXPORT))


def normalize_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each input CSV file's normalized column names and whether the file is usable."""
    return csv_header_fields(inputs.load_lines(spark, data_dir, inputs.CSV_LINES))


def read_raw_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store valid CSV records, quarantine the other lines, and return each line's validation status."""
    validated = intake.validate_and_store_csv(
        inputs.load_lines(spark, data_dir, inputs.CSV_LINES),
        inputs.output_folder(spark, output),
    )
    return validated.all_rows.drop("rejected_text")


def read_raw_json(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store valid JSON records, quarantine the other lines, and return each line's validation status."""
    validated = intake.validate_and_store_json(
        inputs.load_lines(spark, data_dir, inputs.JSON_LINES),
        inputs.output_folder(spark, output),
    )
    return validated.all_rows.drop("rejected_text")


def validate_titles(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Split the export into accepted and quarantined rows, and return each row's failed validation rules."""
    output_dir = inputs.output_folder(spark, output)
    validated = intake.validate_and_store_export(
        inputs.load_export(spark, data_dir), output_dir, inputs.as_of_year(spark)
    )
    return validated.all_rows.select("ingest_seq", "failed_rules", "accepted")


def load_mixed_sources(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the export and the CSV and JSON files into one catalog, keeping the earliest record per id."""
    output_dir = inputs.output_folder(spark, output)
    warehouse = inputs.warehouse(spark, output_dir)
    csv = intake.validate_and_store_csv(
        inputs.load_lines(spark, data_dir, inputs.CSV_LINES), output_dir
    )
    json = intake.validate_and_store_json(
        inputs.load_lines(spark, data_dir, inputs.JSON_LINES), output_dir
    )
    intake.load_mixed_sources(
        inputs.load_export(spark, data_dir),
        csv,
        json,
        warehouse,
        inputs.as_of_year(spark),
    )
    return warehouse.table(TITLES).select(
        "show_id", "source", "source_seq", "records", *_DISPLAY_COLUMNS
    )


def append_new_titles(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the prior export, then append only the new titles from the current export."""
    warehouse = inputs.warehouse(spark, output)
    for name in (inputs.PRIOR_EXPORT, inputs.CURRENT_EXPORT):
        incremental.append_new_titles(
            inputs.load_export(spark, data_dir, name),
            name,
            warehouse,
            inputs.as_of_year(spark),
        )
    return warehouse.table(TITLES).select(
        "show_id", "source", "ingest_seq", *_DISPLAY_COLUMNS
    )


def upsert_titles(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the current export into the warehouse, then upsert each title's latest change from the feed."""
    warehouse = inputs.warehouse(spark, output)
    steps.load_warehouse(inputs.titles(spark, data_dir), warehouse)
    incremental.upsert_titles(
        inputs.load_feed(spark, data_dir), warehouse, inputs.as_of_year(spark)
    )
    merged_df = warehouse.table(TITLES).join(
        incremental.title_changes(warehouse), "show_id", "left"
    )
    return merged_df.fillna("kept", "action").select(
        "show_id", "action", "message_id", *_DISPLAY_COLUMNS
    )


def update_warehouse(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the prior export, append the current one, upsert the feed and publish the dashboard.

    Returns a summary of the eight tables' contents after each of the three stages.
    """
    output_dir = inputs.output_folder(spark, output)
    year = inputs.as_of_year(spark)
    warehouse = inputs.warehouse(spark, output_dir)
    stage_summaries = {}
    steps.load_warehouse(inputs.titles(spark, data_dir, inputs.PRIOR_EXPORT), warehouse)
    stage_summaries["load"] = verification.summarize_table_contents(warehouse)
    incremental.append_new_titles(
        inputs.load_export(spark, data_dir), inputs.CURRENT_EXPORT, warehouse, year
    )
    stage_summaries["append"] = verification.summarize_table_contents(warehouse)
    incremental.upsert_titles(inputs.load_feed(spark, data_dir), warehouse, year)
    stage_summaries["upsert"] = verification.summarize_table_contents(warehouse)
    steps.publish_dashboard(warehouse, f"{output_dir}/dashboard")
    return union_labelled(stage_summaries, "stage")


def guarded_reload(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    max_bad_lines: int = 0,
) -> DataFrame:
    """Reload from the prior export, the CSV files and the current export, rejecting any with too many bad lines.

    Returns the outcome of each attempt with the control totals of the eight tables after it.
    """
    output_dir = inputs.output_folder(spark, output)
    year = inputs.as_of_year(spark)
    warehouse = inputs.warehouse(spark, output_dir)

    def build_report(attempt: int, result: intake.ReloadResult) -> DataFrame:
        outcome = lit("published" if result.published else "refused").alias("outcome")
        bad_lines = lit(sum(result.bad_lines.values())).cast("long").alias("bad_lines")
        totals_df = verification.compute_control_totals(warehouse)
        return totals_df.select(
            lit(attempt).alias("attempt"),
            "table_name",
            outcome,
            bad_lines,
            *totals_df.columns[1:],
        )

    prior_report_df = build_report(
        1,
        intake.reload_export(
            inputs.load_export(spark, data_dir, inputs.PRIOR_EXPORT), warehouse, year
        ),
    )
    validated = intake.validate_and_store_csv(
        inputs.load_lines(spark, data_dir, inputs.CSV_LINES), output_dir
    )
    csv_report_df = build_report(
        2, intake.reload_lines(validated, warehouse, max_bad_lines, year)
    )
    current_report_df = build_report(
        3, intake.reload_export(inputs.load_export(spark, data_dir), warehouse, year)
    )
    return union_all([prior_report_df, csv_report_df, current_report_df])


def kpi_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an end-of-day snapshot of the six KPIs for each day the feed changed the catalog."""
    return headlines.kpi_history(
        inputs.titles(spark, data_dir),
        inputs.load_feed(spark, data_dir),
        inputs.as_of_year(spark),
    )


def title_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write every version of each title with its validity period (SCD Type 2)."""
    history_df = changes.title_history(
        inputs.load_export(spark, data_dir), inputs.load_feed(spark, data_dir)
    )
    return write_dataset(
        history_df, inputs.output_folder(spark, output), "title_history"
    )


def refresh_summaries(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store the prior export's summary counts, then refresh them incrementally from the changed titles."""
    prior_df = inputs.load_export(spark, data_dir, inputs.PRIOR_EXPORT)
    counts = incremental.SummaryCounts(
        spark, f"{inputs.output_folder(spark, output)}/summary_counts"
    )
    before_df = counts.initialize(prior_df).withColumnRenamed("count", "count_before")
    after_df = counts.refresh(
        prior_df, inputs.load_export(spark, data_dir), version=1
    ).withColumnRenamed("count", "count_after")
    return before_df.join(after_df, counts.keys, "full").fillna(0)


def export_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the titles added, removed or changed between the prior and current exports."""
    return changes.export_diff(
        inputs.load_export(spark, data_dir, inputs.PRIOR_EXPORT),
        inputs.load_export(spark, data_dir),
    )
