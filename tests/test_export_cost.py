"""Test that profiling and cleaning an export minimize shuffling of its text columns."""

import random

import pytest

from titlemill.catalog import cleaning
from titlemill.jobs.run import CatalogRun, RunSettings
from titlemill.operators import joins, profiling
from titlemill.schema import EXPORT_SCHEMA
from titlemill.session import temporary_settings

from .costs import total_shuffle_bytes, stages_run
from .helpers import (
    assert_same_rows,
    make_export_df,
    make_df,
    make_raw_rows,
    collect_tuples,
    write_table,
)


def test_run_shuffles_text_columns_only_to_sort_csv(spark, tmp_path):
    # Use random descriptions so that compression does not mask the shuffle size.
    descriptions = [random.Random(seed).randbytes(120).hex() for seed in range(5000)]
    write_table(
        tmp_path / "raw.parquet",
        make_raw_rows({"description": text} for text in descriptions),
        EXPORT_SCHEMA,
    )
    run = CatalogRun(
        spark, RunSettings(str(tmp_path / "raw.parquet"), str(tmp_path / "output"))
    )
    with stages_run(spark) as stages:
        results = run.run(["ingest_and_profile", "clean_and_export", "load_warehouse"])
    assert [result.title_rows for result in results] == [len(descriptions)] * 3
    assert total_shuffle_bytes(stages) < 1.8 * sum(map(len, descriptions))


@pytest.mark.parametrize("broadcast_bytes", [-1, joins.DEFAULT_BROADCAST_BYTES])
def test_earliest_record_dedup_matches_single_shuffle_cleaning(spark, broadcast_bytes):
    ids = ["a", None, "b", "Unknown", "a", "", "c", "a"]
    records = [{"show_id": show_id, "title": str(i)} for i, show_id in enumerate(ids)]
    raw_df = make_export_df(
        spark, [*records, *[{"show_id": "twice", "ingest_seq": 3}] * 2]
    )
    with temporary_settings(spark, {joins.BROADCAST_SETTING: broadcast_bytes}):
        titles_df = cleaning.to_cleaned_titles(cleaning.get_earliest_records(raw_df))
    assert_same_rows(
        collect_tuples(titles_df), collect_tuples(cleaning.clean_titles(raw_df))
    )


def test_profile_counts_placeholder_longer_than_digest(spark):
    placeholder = "nothing is known about this"
    df = make_df(
        spark, [(placeholder,), (placeholder + ".",), ("",), (None,)], "note string"
    )
    profile_df = profiling.column_profile(df, placeholder)
    assert collect_tuples(
        profile_df.select("unknown_count", "distinct_count", "null_count")
    ) == [(1, 3, 1)]
