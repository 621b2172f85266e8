"""Streaming plans, each of which runs a job until all available input is processed.

Rerunning a job with the same ``output`` processes only the files that arrived since its last run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from titlemill.jobs.compaction import compact
from titlemill.plans import inputs
from titlemill.streaming import ingest, merges, monitors


def stream_clean_titles(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Clean incoming titles into a deduplicated table, keeping the first message per id."""
    job = merges.CleanTitlesJob(
        spark, _folder(spark, output, "clean_titles"), inputs.as_of_year(spark)
    )
    return job.catch_up(inputs.load_feed_stream(spark, data_dir))


def stream_added_per_year(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain running counts of titles added per year, counting each id once."""
    job = merges.YearlyAdditionsJob(spark, _folder(spark, output, "added_per_year"))
    return job.catch_up(inputs.load_feed_stream(spark, data_dir))


def stream_live_summary(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge incoming updates into the stored catalog and maintain its counts by type and rating."""
    job = merges.LiveSummaryJob(
        spark, _folder(spark, output, "live_summary"), inputs.as_of_year(spark)
    )
    job.initialize(inputs.load_export(spark, data_dir))
    return job.catch_up(inputs.load_feed_stream(spark, data_dir))


def compact_catalog(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update the live catalog, then compact its changes into one snapshot and delete superseded files.

    Return the title count, checksum and file count before and after. Only the file count may differ.
    """
    job = merges.LiveSummaryJob(
        spark, _folder(spark, output, "live_summary"), inputs.as_of_year(spark)
    )
    job.initialize(inputs.load_export(spark, data_dir))
    job.catch_up(inputs.load_feed_stream(spark, data_dir))
    return compact(job.catalog.table)


def stream_new_titles(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Emit titles from the feed that are not in the current export."""
    job = monitors.NewTitlesJob(
        spark, _folder(spark, output, "new_titles"), inputs.load_export(spark, data_dir)
    )
    return job.catch_up(inputs.load_feed_stream(spark, data_dir))


def stream_daily_quality(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Monitor the feed's missing ids, placeholders, unparseable dates and late arrivals per day."""
    job = monitors.DailyQualityJob(spark, _folder(spark, output, "daily_quality"))
    return job.catch_up(inputs.load_feed_stream(spark, data_dir))


def stream_trending_genres(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Track the top five genres by added or updated titles over a four-week sliding window."""
    job = monitors.TrendingGenresJob(spark, _folder(spark, output, "trending_genres"))
    return job.catch_up(inputs.load_feed_stream(spark, data_dir))


def stream_edit_sessions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Sessionize each title's updates so that it is republished only once per session."""
    job = monitors.EditSessionsJob(spark, _folder(spark, output, "edit_sessions"))
    return job.catch_up(inputs.load_feed_stream(spark, data_dir))


def stream_json_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Route incoming JSON lines to a raw table or to quarantine, and reconcile each file."""
    job = ingest.JsonIngest(spark, _folder(spark, output, "json_ingest"))
    return job.catch_up(inputs.load_lines_stream(spark, data_dir, inputs.JSON_LINES))


def _folder(spark: SparkSession, output: str | None, job: str) -> str:
    return f"{inputs.output_folder(spark, output)}/streams/{job}"
