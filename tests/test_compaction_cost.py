"""Test that compaction shuffles a table only once, even when the change set is too large to broadcast."""

from titlemill.jobs.compaction import compact
from titlemill.session import temporary_settings
from titlemill.sources.versioned import VersionedTable

from .costs import total_shuffle_bytes, stages_run
from .helpers import assert_same_rows, collect_tuples


def test_compaction_shuffles_each_row_once(spark, tmp_path):
    def make_version_df(ids_df, version):
        note_expr = " || ".join(
            f"sha2(concat(id, '-{version}-{part}'), 512)" for part in range(4)
        )
        return ids_df.selectExpr("nullif(id, 0) AS id", f"{note_expr} AS note")

    snapshot_df = make_version_df(spark.range(4000), 0)
    changes_df = make_version_df(spark.range(0, 4400, 10), 1)
    table = VersionedTable(spark, str(tmp_path), "id long, note string", ["id"])
    table.commit_snapshot(snapshot_df, 0)
    table.commit_changes(changes_df, 1)
    with temporary_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": -1}
    ), stages_run(spark) as stages:
        compact(table)
    assert_same_rows(
        collect_tuples(table.read()),
        (dict(collect_tuples(snapshot_df)) | dict(collect_tuples(changes_df))).items(),
    )
    assert total_shuffle_bytes(stages) < 1.5 * 4440 * 512
