"""Data quality checks and suggested fixes for issues that cleaning leaves unresolved or masks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collate,
    count,
    explode,
    lit,
    lower,
    min_by,
    struct,
    when,
)

from titlemill.catalog import cleaning
from titlemill.catalog.measures import is_credited, title_join_key
from titlemill.functions.dates import parse_date
from titlemill.functions.text import (
    parse_leading_integer,
    list_entries,
    concat_matching_names,
    normalize_whitespace,
)
from titlemill.operators.frames import filter_not_null
from titlemill.operators.joins import lookup, salted_join
from titlemill.schema import (
    INGEST_SEQ,
    LIST_COLUMNS,
    MOVIE,
    NOT_AVAILABLE,
    RAW_COLUMNS,
    TV_SHOW,
    UNKNOWN,
)
from titlemill.sources.scratch import ScratchTable


def repeated_id_conflicts(raw: DataFrame) -> DataFrame:
    """For each duplicate ID, report the row deduplication keeps, the number dropped and the conflicting columns.

    Duplicate IDs are identified first, so only their rows are compared across all columns.
    """
    value_columns = [name for name in RAW_COLUMNS if name != "show_id"]
    duplicates = cleaning.placeholders_to_null(
        _with_kept_seq(raw, "inner"), columns=RAW_COLUMNS
    )
    versions = duplicates.groupBy("show_id", "kept_seq", *value_columns).count()
    conflict_conditions = {
        name: (F.min(name) != F.max(name)) | count(name).between(1, count("*") - 1)
        for name in value_columns
    }
    return versions.groupBy("show_id", "kept_seq").agg(
        (F.sum("count") - 1).alias("dropped_rows"),
        count("*").alias("versions"),
        concat_matching_names(conflict_conditions).alias("conflicting_columns"),
    )


def validate(raw: DataFrame, as_of_year: int) -> DataFrame:
    """Validate raw rows, adding ``failed_rules`` and an ``accepted`` flag. Input columns are unchanged."""

    def is_present(name: str) -> Column:
        return col(name) != UNKNOWN

    def is_false_or_null(condition: Column) -> Column:
        return ~condition.eqNullSafe(True)

    failure_conditions = {
        "bad_id": is_false_or_null(col("show_id").rlike(r"^s[0-9]+\z")),
        "repeated_id": col("kept_seq") < col(INGEST_SEQ),
        "bad_type": is_false_or_null(col("type").isin(MOVIE, TV_SHOW)),
        "bad_date": is_present("DateAdded") & parse_date("DateAdded").isNull(),
        "future_release": col("release_year") > as_of_year,
        "bad_duration": is_present("duration")
        & parse_leading_integer("duration").isNull(),
    }
    validated = _with_kept_seq(raw, "left").select(
        *raw.columns, concat_matching_names(failure_conditions).alias("failed_rules")
    )
    return validated.withColumn("accepted", col("failed_rules") == "")


def relisted_titles(titles: DataFrame) -> DataFrame:
    """Find titles with the same normalized name, type and release year but different IDs. Requires ``ingest_seq``."""
    match_keys = ["name", "type", "release_year"]
    candidates = titles.dropna(subset=["show_id", "type", "release_year"])
    normalized = candidates.withColumn(
        "name", lower(normalize_whitespace("title"))
    ).select("show_id", INGEST_SEQ, *match_keys)
    listings = ScratchTable(
        filter_not_null(normalized, "name").filter(col("name") != ""), "listings"
    ).rows
    listing_counts = listings.groupBy(*match_keys).agg(
        min_by("show_id", INGEST_SEQ).alias("first_show_id"),
        count("*").alias("listings"),
    )
    relisted = ScratchTable(listing_counts.filter(col("listings") > 1), "relisted")
    return lookup(listings, relisted, match_keys, "show_id").select(
        "show_id", "first_show_id", "listings"
    )


def find_spelling_variants(titles: DataFrame) -> DataFrame:
    """Find values that reports count separately but that differ only in case, whitespace or Unicode form.

    Returns one row per ``field`` and variant ``spelling``, with its ``titles`` count and the most frequent
    spelling as ``usual_spelling``. Matching is accent-sensitive.
    """
    entries = {name: array(name) for name in ("type", "rating")} | {
        name: list_entries(name) for name in LIST_COLUMNS
    }
    long_form = titles.withColumns(entries).unpivot(
        [], list(entries), "field", "spellings"
    )
    counts = (
        long_form.select("field", explode("spellings").alias("spelling"))
        .groupBy("field", "spelling")
        .count()
    )
    match_key = collate(normalize_whitespace("spelling"), "UNICODE_CI")
    spellings = ScratchTable(counts.dropna(), "spellings").rows.withColumn(
        "name", match_key
    )

    most_frequent = F.min(struct((-col("count")).alias("rank"), "spelling"))
    name_stats = spellings.groupBy("field", "name").agg(
        most_frequent.alias("usual"), count("*").alias("spellings")
    )
    names_with_variants = ScratchTable(
        name_stats.filter(col("spellings") > 1), "varied"
    )
    variants = lookup(
        spellings, names_with_variants, ["field", "name"], "spelling"
    ).filter("spelling != usual.spelling")
    return variants.selectExpr(
        "field",
        "spelling",
        "count AS titles",
        "usual.spelling AS usual_spelling",
        "-usual.rank AS usual_titles",
    )


def fill_country_from_director(titles: DataFrame) -> DataFrame:
    """For each title missing a country, impute the most frequent country among its director's other titles."""
    credits = titles.select(
        "show_id",
        "director",
        when(is_credited("country"), col("country")).alias("country"),
    )
    has_country = col("country").isNotNull()
    most_frequent = F.min(
        when(has_country, struct((-col("count")).alias("rank"), "country"))
    )
    director_stats = (
        credits.groupBy("director", "country")
        .count()
        .groupBy("director")
        .agg(
            most_frequent.alias("best"),
            F.sum(when(~has_country, col("count"))).alias("count"),
        )
        .filter(col("count") > 0)
    )
    country_lookup = director_stats.filter(is_credited("director")).select(
        "director", "best"
    )
    missing_country = credits.filter(~has_country).drop("country")
    return salted_join(
        missing_country,
        country_lookup,
        ["director"],
        "show_id",
        "left",
        key_counts=director_stats,
    ).select(
        "show_id",
        coalesce("best.country", lit(NOT_AVAILABLE)).alias("country"),
        coalesce(-col("best.rank"), lit(0)).alias("support"),
    )


def _with_kept_seq(raw: DataFrame, how: str) -> DataFrame:
    """Join the earliest ``ingest_seq`` of each duplicate ID onto its rows as ``kept_seq``."""
    keyed = raw.withColumn("_key", title_join_key())
    id_counts = keyed.groupBy("_key").agg(
        F.min(INGEST_SEQ).alias("kept_seq"), count("*").alias("rows")
    )
    duplicate_ids = ScratchTable(
        id_counts.filter(col("rows") > 1).drop("rows"), "repeated-ids"
    )
    return lookup(keyed, duplicate_ids, ["_key"], INGEST_SEQ, how).drop("_key")
