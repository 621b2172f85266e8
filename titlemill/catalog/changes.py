"""Diff two exports, and build title history from an export and the change feed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    explode_outer,
    lit,
    struct,
    when,
)

from titlemill.catalog import cleaning
from titlemill.catalog.measures import title_join_key
from titlemill.functions.columns import fingerprint
from titlemill.functions.dates import parse_date
from titlemill.functions.text import concat_matching_names, split_list
from titlemill.operators.joins import lookup
from titlemill.operators.ordering import OrderedGroups
from titlemill.operators.ranking import keep_first
from titlemill.schema import INGEST_SEQ, NOT_AVAILABLE, RECORD_COLUMNS
from titlemill.sources.scratch import ScratchTable

SUMMARY_KEYS = ("summary", "label")

_SUMMARISED_COLUMNS = (
    "show_id",
    "date_added",
    "rating",
    "director",
    "listed_in",
    "country",
)


def export_diff(prior_df: DataFrame, current_df: DataFrame) -> DataFrame:
    """Return the titles added, removed or changed between the raw exports ``prior_df`` and ``current_df``.

    Cleaned values are compared, so a different date format or missing-value representation is not a change.
    """
    before, after = col("before"), col("after")
    is_changed = {
        name: ~before[name].eqNullSafe(after[name])
        for name in RECORD_COLUMNS
        if name != "show_id"
    }
    is_changed["date_added"] &= ~parse_date("before.date_added").eqNullSafe(
        parse_date("after.date_added")
    )
    change_type = (
        when(before.isNull(), "added")
        .when(after.isNull(), "removed")
        .otherwise("changed")
    )
    diff_df = _find_changed_records(prior_df, current_df, RECORD_COLUMNS).select(
        coalesce(before["show_id"], after["show_id"]).alias("show_id"),
        change_type.alias("change"),
        when(change_type == "changed", concat_matching_names(is_changed)).alias(
            "changed_columns"
        ),
    )
    return diff_df.filter(~col("changed_columns").eqNullSafe(""))


def compute_summary_counts(titles: DataFrame) -> DataFrame:
    """Compute the full counts for the five summary tables, as ``summary``, ``label`` and ``count``."""
    return _sum_weights_by_key(titles.withColumn("weight", lit(1)))


def compute_summary_deltas(prior_df: DataFrame, current_df: DataFrame) -> DataFrame:
    """Compute signed deltas to ``compute_summary_counts`` between two raw exports, using only titles that differ."""
    changed_df = _find_changed_records(prior_df, current_df, _SUMMARISED_COLUMNS)
    deltas_df = changed_df.selectExpr(
        "stack(2, -1, before, 1, after) AS (weight, record)"
    ).filter("record IS NOT NULL")
    titles = deltas_df.select("weight", "record.*").transform(cleaning.parse_date_added)
    return _sum_weights_by_key(cleaning.add_calendar_parts(titles))


def title_history(raw_df: DataFrame, feed_df: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each title: the exported record, then one version per content change.

    Only titles with feed messages are sorted. Records are compared by hash to keep long text
    columns out of every shuffle.
    """
    history_columns = [
        "show_id",
        "title",
        "rating",
        fingerprint(*RECORD_COLUMNS).alias("content"),
    ]
    messages_df = cleaning.standardize(feed_df).dropna(subset=["show_id", "changed_at"])
    export_df = (
        cleaning.standardize(raw_df)
        .dropna(subset="show_id")
        .select(INGEST_SEQ, *history_columns)
    )
    edited_ids = ScratchTable(messages_df.select("show_id").distinct(), "edited-ids")
    key_counts_df = export_df.groupBy("show_id").count()

    def join_and_deduplicate(how: str) -> DataFrame:
        joined_df = lookup(
            export_df, edited_ids, ["show_id"], INGEST_SEQ, how, key_counts_df
        )
        return cleaning.deduplicate_by_id(joined_df).drop(INGEST_SEQ)

    edits_df = messages_df.select(
        "changed_at", "message_id", *history_columns
    ).distinct()
    versions_df = _build_scd2_versions(
        join_and_deduplicate("inner").unionByName(edits_df, allowMissingColumns=True)
    )
    unedited_df = join_and_deduplicate("left_anti").select(
        "show_id", lit(1).alias("version"), "title", "rating"
    )
    return versions_df.unionByName(unedited_df, allowMissingColumns=True)


def _build_scd2_versions(records_df: DataFrame) -> DataFrame:
    """Create a version whenever ``content`` differs from the previous record, valid until the next version."""
    groups = OrderedGroups(records_df, "show_id", ["changed_at", "message_id"])
    lagged_df = groups.with_neighbours(groups.rows, "content")
    changes_df = lagged_df.filter(~col("content").eqNullSafe(col("previous"))).select(
        *groups.rows.columns
    )
    return groups.with_neighbours(changes_df, "changed_at").selectExpr(
        "show_id",
        "int(position) AS version",
        "message_id",
        "changed_at AS valid_from",
        "following AS valid_to",
        "title",
        "rating",
    )


def _find_changed_records(
    prior_df: DataFrame, current_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return ``before`` and ``after`` structs of ``columns`` for each title where they differ.

    Values have defaults filled but are not parsed. Deduplication uses the join key, so each export
    is shuffled only once.
    """

    def prepare(raw_df: DataFrame, alias: str) -> DataFrame:
        deduped_df = keep_first(
            cleaning.standardize(raw_df).withColumn("key", title_join_key()),
            ["key"],
            [INGEST_SEQ],
        )
        return cleaning.fill_defaults(deduped_df).select(
            "key", struct(*columns).alias(alias)
        )

    return (
        prepare(prior_df, "before")
        .join(prepare(current_df, "after"), "key", "full")
        .filter("NOT before <=> after")
    )


def _sum_weights_by_key(titles: DataFrame) -> DataFrame:
    label_exprs = {
        "year": array(
            when(col("show_id").isNotNull(), col("added_year").cast("string"))
        ),
        "rating": array("rating"),
        "director": array_remove(array("director"), NOT_AVAILABLE),
        "genre": split_list("listed_in"),
        "country": array_remove(array_remove(split_list("country"), NOT_AVAILABLE), ""),
    }
    long_df = titles.withColumns(label_exprs).unpivot(
        "weight", list(label_exprs), "summary", "labels"
    )
    exploded_df = long_df.select(
        "summary", explode_outer("labels").alias("label"), "weight"
    ).dropna(subset="label")
    return exploded_df.groupBy(*SUMMARY_KEYS).agg(F.sum("weight").alias("count"))
