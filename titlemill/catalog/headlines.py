"""Point-in-time catalog KPIs for each day with updates in the change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lead, when, zeroifnull

from titlemill.catalog import cleaning
from titlemill.functions.ratios import ratio
from titlemill.operators.joins import broadcast_if_small
from titlemill.operators.ranking import keep_first
from titlemill.schema import MOVIE, TV_SHOW
from titlemill.sources.scratch import ScratchTable

_KPI_INPUT_COLUMNS = ("type", "country", "director", "content_age")
_DISTINCT_COUNT_ALIASES = {
    "country": "unique_countries",
    "director": "unique_directors",
}


def kpi_history(
    titles: DataFrame, feed: DataFrame, as_of_year: int | None = None
) -> DataFrame:
    """Compute the six catalog KPIs as of the end of each ``day`` that has a change.

    No daily snapshots are built. Each title version contributes +1 on the day it takes effect and -1 on the day it
    is superseded, and the KPIs come from running sums. Each window partition holds at most one row per day.
    """
    grouped = _compute_title_deltas(titles, feed, as_of_year).groupBy(
        "day", *_KPI_INPUT_COLUMNS
    )
    deltas = ScratchTable(grouped.agg(F.sum("move").alias("move")), "moves")
    delta = col("move")
    additive_metrics = {
        "total_titles": delta,
        "total_movies": when(col("type") == MOVIE, delta),
        "total_tv_shows": when(col("type") == TV_SHOW, delta),
        "ages": delta * col("content_age"),
        "aged": when(col("content_age").isNotNull(), delta),
    }
    metric_deltas = deltas.rows.withColumns(additive_metrics).unionByName(
        _compute_distinct_count_deltas(deltas.rows), allowMissingColumns=True
    )
    metric_names = [*additive_metrics, *_DISTINCT_COUNT_ALIASES.values()]
    daily_deltas = metric_deltas.groupBy("day").agg(
        *[zeroifnull(F.sum(name)).alias(name) for name in metric_names]
    )
    running_totals = daily_deltas.withColumns(
        {name: F.sum(name).over(Window.orderBy("day")) for name in metric_names}
    )
    return (
        running_totals.dropna(subset="day")
        .withColumn("avg_content_age", ratio("ages", "aged", 1))
        .drop("ages", "aged")
    )


def _compute_title_deltas(
    titles: DataFrame, feed: DataFrame, as_of_year: int | None
) -> DataFrame:
    """Emit a ``move`` of +1 on the ``day`` each title version takes effect and -1 on the day it is superseded.

    Titles from the initial export take effect on a null day, which sorts before all others.
    """
    with_day = cleaning.standardize(feed).withColumn(
        "day", col("changed_at").cast("date")
    )
    messages = with_day.dropna(subset=["show_id", "day"])
    latest = keep_first(
        messages, ["show_id", "day"], [desc("changed_at"), desc("message_id")]
    )
    versions = ScratchTable(
        cleaning.enrich(latest, as_of_year).select(
            "show_id", "day", *_KPI_INPUT_COLUMNS
        ),
        "versions",
    ).rows
    first_changes = ScratchTable(
        versions.groupBy("show_id").agg(F.min("day").alias("until")), "first-days"
    )
    initial_periods = titles.select("show_id", *_KPI_INPUT_COLUMNS).join(
        broadcast_if_small(first_changes), "show_id", "left"
    )
    feed_periods = versions.withColumn(
        "until", lead("day").over(Window.partitionBy("show_id").orderBy("day"))
    )
    validity_periods = feed_periods.unionByName(
        initial_periods, allowMissingColumns=True
    )
    deltas = validity_periods.selectExpr(
        *_KPI_INPUT_COLUMNS, "stack(2, day, 1L, until, -1L) AS (day, move)"
    )
    return deltas.filter("move > 0 OR day IS NOT NULL")


def _compute_distinct_count_deltas(deltas: DataFrame) -> DataFrame:
    """Emit +1 on the ``day`` a country's or director's title count becomes positive, and -1 when it drops to zero."""
    credits = deltas.unpivot(
        ["day", "move"], list(_DISTINCT_COUNT_ALIASES), "kind", "credit"
    )
    daily_deltas = credits.groupBy("kind", "credit", "day").agg(
        F.sum("move").alias("move")
    )
    running_count = F.sum("move").over(
        Window.partitionBy("kind", "credit").orderBy("day")
    )
    distinct_delta = (running_count > 0).cast("long") - (
        running_count > col("move")
    ).cast("long")
    return daily_deltas.select(
        "day",
        *[
            when(col("kind") == kind, distinct_delta).alias(name)
            for kind, name in _DISTINCT_COUNT_ALIASES.items()
        ],
    )
