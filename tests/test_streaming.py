"""Streaming results must match batch results regardless of micro-batch boundaries or restarts."""

import random
import shutil

import pyarrow.parquet as pq
import pytest

from titlemill.jobs.compaction import compact
from titlemill.jobs.incremental import IncrementalCounts
from titlemill.plans import inputs, streams
from titlemill.schema import FEED_SCHEMA
from titlemill.session import temporary_settings
from titlemill.sources.tables import read_table_stream
from titlemill.sources.versioned import VersionedTable
from titlemill.streaming.ingest import JsonIngest
from titlemill.streaming.monitors import DailyQualityJob, EditSessionsJob

from . import awkward
from .helpers import (
    assert_matches_sql,
    make_message,
    get_physical_plan,
    collect_tuples,
    write_table,
)

# Failure injection points: each feed job paired with a commit method after which it can crash.
CRASH_POINTS = [
    (streams.stream_clean_titles, VersionedTable, "commit_changes"),
    (streams.stream_added_per_year, VersionedTable, "commit_changes"),
    (streams.stream_added_per_year, IncrementalCounts, "apply"),
    (streams.stream_live_summary, VersionedTable, "commit_changes"),
    (streams.stream_new_titles, VersionedTable, "commit_changes"),
    (streams.stream_daily_quality, VersionedTable, "commit_changes"),
    (streams.stream_trending_genres, VersionedTable, "commit_changes"),
    (streams.stream_trending_genres, IncrementalCounts, "apply"),
    (streams.stream_edit_sessions, VersionedTable, "commit_changes"),
]


@pytest.fixture(autouse=True)
def few_state_partitions(spark):
    with temporary_settings(spark, {"spark.sql.shuffle.partitions": 2}):
        yield


class MicroBatchSource:
    """A file source that delivers one edge-case input table as three randomly shuffled micro-batches."""

    def __init__(self, root, table_name):
        awkward.write_edge_case_inputs(root / "whole")
        self.data_dir = str(root / "data")
        self._landing = root / "data" / f"{table_name}.parquet"
        self._landing.mkdir(parents=True)
        shutil.copy(root / "whole" / "raw_titles.parquet", root / "data")
        arrow_table = pq.read_table(root / "whole" / f"{table_name}.parquet")
        shuffled_indices = random.Random(3).sample(
            range(len(arrow_table)), len(arrow_table)
        )
        self._parts = [
            arrow_table.take(shuffled_indices[start::3]) for start in range(3)
        ]

    def land_next(self):
        pq.write_table(
            self._parts.pop(), self._landing / f"part-{len(self._parts)}.parquet"
        )


def test_json_ingest_resumes_and_quarantines_malformed_lines(spark, tmp_path):
    source = MicroBatchSource(tmp_path, inputs.JSON_LINES)
    job = JsonIngest(spark, str(tmp_path / "output"))
    assert job.result().isEmpty()
    for _ in range(3):
        source.land_next()
        for _ in range(2):
            job.catch_up(
                inputs.load_lines_stream(spark, source.data_dir, inputs.JSON_LINES)
            )
    assert_matches_sql(job.result(), streams.stream_json_ingest, source.data_dir)
    assert ("malformed", "retrying") in collect_tuples(
        job.records().quarantined.select("status", "rejected_text")
    )
    assert collect_tuples(job.records().accepted.select("status").distinct()) == [
        ("ok",)
    ]


def test_late_message_merges_two_sessions_in_running_stream(spark, tmp_path):
    landing_dir = tmp_path / "feed"
    initial_messages = [
        make_message(1, "s1", "2021-11-01T10:00"),
        make_message(2, "s1", "2021-11-01T11:00"),
    ]
    write_table(landing_dir / "first.parquet", initial_messages, FEED_SCHEMA)
    write_table(
        tmp_path / "late.parquet",
        [make_message(3, "s1", "2021-11-01T10:30", "2021-12-24")],
        FEED_SCHEMA,
    )
    job = EditSessionsJob(spark, str(tmp_path / "output"))
    query = job.start(
        read_table_stream(spark, str(landing_dir), FEED_SCHEMA),
        interval="100 milliseconds",
    )
    try:
        query.processAllAvailable()
        assert job.result().count() == 2
        (landing_dir / "late.parquet").hardlink_to(tmp_path / "late.parquet")
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_tuples(job.result().select("messages", "final_message_id")) == [
        (3, 2)
    ]


def test_empty_stream_returns_empty_result(spark, tmp_path):
    (tmp_path / "feed").mkdir()
    job = DailyQualityJob(spark, str(tmp_path / "output"))
    assert job.catch_up(
        read_table_stream(spark, str(tmp_path / "feed"), FEED_SCHEMA)
    ).isEmpty()


def test_failed_commit_is_not_visible_and_can_be_retried(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), "id long, note string", ["id"])
    table.commit_snapshot(spark.range(2).selectExpr("id", "'old' AS note"), 0)
    with pytest.raises(Exception, match="lost"):
        table.commit_changes(
            spark.range(2).selectExpr(
                "id", "if(id = 0, 'half', raise_error('lost')) AS note"
            ),
            1,
        )
    assert dict(collect_tuples(table.read())) == {0: "old", 1: "old"}
    assert table.commit_changes(spark.range(1, 3).selectExpr("id", "'new' AS note"), 1)
    assert dict(collect_tuples(table.read())) == {0: "old", 1: "new", 2: "new"}


def test_small_upserts_do_not_rewrite_snapshot_until_compaction(spark, tmp_path):
    def open_table():
        return VersionedTable(spark, str(tmp_path), "id long, note long", ["id"])

    snapshot_files = set(
        open_table()
        .commit_snapshot(spark.range(100).selectExpr("id", "0 AS note"), 0)
        .inputFiles()
    )
    table = open_table()
    for version in range(1, 41):
        change_df = spark.range(0, 1, 1, 1).selectExpr(
            f"{version % 30} AS id", f"{version} AS note"
        )
        table.commit_changes(change_df, version)
    expected = dict.fromkeys(range(100), 0) | {
        version % 30: version for version in range(1, 41)
    }
    assert dict(collect_tuples(table.read())) == expected
    files = set(table.read().inputFiles())
    assert snapshot_files < files and len(files - snapshot_files) <= 5

    matched_df = table.lookup(spark.range(5, 200, 50))
    assert dict(collect_tuples(matched_df)) == {5: 35, 55: 0}
    assert "PushedFilters: [In(_key_hash" in get_physical_plan(matched_df)

    before, after = compact(table).collect()
    assert before[1:3] == after[1:3] and after.files < before.files
    assert dict(collect_tuples(open_table().read())) == expected
    remaining_entries = {path.name for path in tmp_path.iterdir()}
    assert remaining_entries == {
        "_committed",
        "snapshot_0_0_0",
        "changes_40_40_0",
        "snapshot_40_40_0",
    }


def test_live_catalog_compaction_preserves_titles_and_stream_resumes(spark, tmp_path):
    source = MicroBatchSource(tmp_path, "title_feed")
    output_dir = str(tmp_path / "output")
    source.land_next()
    before, after = streams.compact_catalog(
        spark, source.data_dir, output_dir
    ).collect()
    assert before[1:3] == after[1:3] and after.files < before.files
    source.land_next()
    summary_df = streams.stream_live_summary(spark, source.data_dir, output_dir)
    assert_matches_sql(summary_df, streams.stream_live_summary, source.data_dir)
