"""The five steps, the warehouse, SQL and the incremental jobs."""

import csv

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import Observation

from titlemill import cli
from titlemill.catalog import changes, questions
from titlemill.catalog.audit import audit_cleaning
from titlemill.catalog.cleaning import clean_titles
from titlemill.catalog.summaries import SUMMARIES
from titlemill.errors import JobError, TableNotLoadedError
from titlemill.jobs import incremental, intake, sql, steps
from titlemill.jobs.run import STEP_NAMES, CatalogRun, RunSettings
from titlemill.jobs.verification import summarize_table_contents, verify_warehouse
from titlemill.plans import workflow
from titlemill.schema import EXPORT_SCHEMA, RAW_COLUMNS, TITLE_COLUMNS
from titlemill.session import temporary_settings
from titlemill.sources.warehouse import STANDARD_TABLES, Warehouse

from . import awkward
from .helpers import (
    AS_OF_YEAR,
    assert_same_rows,
    make_export_df,
    make_feed_df,
    make_message,
    make_raw_rows,
    collect_tuples,
    write_table,
)
from .worked_example import RECORDS

OLD_RECORDS = [{"type": "TV Show", "DateAdded": "2001-01-01", "listed_in": "Gone"}]


@pytest.fixture(scope="module")
def loaded(spark, tmp_path_factory):
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("warehouse")))
    steps.load_warehouse(
        clean_titles(make_export_df(spark, RECORDS), AS_OF_YEAR), warehouse
    )
    return warehouse


@pytest.fixture
def source(tmp_path):
    path = tmp_path / "raw_titles.parquet"
    write_table(path, make_raw_rows(RECORDS), EXPORT_SCHEMA)
    return path


def out_of_order(*_):
    raise OSError("out of order")


def list_subdirectories(folder):
    return {path.name for path in folder.iterdir() if path.is_dir()}


def test_full_run_delivers_every_output(spark, source, tmp_path):
    output = tmp_path / "new" / "output"
    report = workflow.full_run(spark, str(source.parent), str(output)).collect()
    assert [(row.step_no, row.step_name, row.status) for row in report] == [
        (number, name, "PASS") for number, name in enumerate(STEP_NAMES, start=1)
    ]
    assert [row.title_rows for row in report] == [20, 17, 17, 17, 17]
    assert all(row.seconds >= 0 for row in report)
    assert list_subdirectories(output / "profile") == {"columns", "metrics", "preview"}
    assert list_subdirectories(output / "cleaned") == {
        "titles",
        "audit",
        "summary",
        "length_bands",
    }
    assert Warehouse(spark, str(output / "warehouse")).table_names() == sorted(
        STANDARD_TABLES
    )
    assert list_subdirectories(output / "growth") == {"yearly_growth"}
    assert len(list_subdirectories(output / "analysis")) == 9
    assert list_subdirectories(output / "dashboard") > {
        "kpi_cards",
        "chart_series",
        "top_genres",
        "top_directors",
    }


def test_a_run_cleans_once_and_stores_the_same_titles_as_a_direct_load(
    spark, tmp_path, monkeypatch
):
    awkward.write_edge_case_inputs(tmp_path)
    settings = RunSettings(
        str(tmp_path / "raw_titles.parquet"),
        str(tmp_path / "output"),
        as_of_year=AS_OF_YEAR,
    )
    monkeypatch.setattr("titlemill.jobs.run.clean_titles", out_of_order)
    run = CatalogRun(spark, settings)
    assert [
        outcome.status for outcome in run.run(["clean_and_export", "load_warehouse"])
    ] == ["PASS", "PASS"]
    stored = run.warehouse.table("titles")
    direct = clean_titles(spark.read.parquet(settings.source), AS_OF_YEAR)
    assert stored.dtypes == direct.dtypes
    assert_same_rows(collect_tuples(stored), collect_tuples(direct))


def test_a_missing_input_fails_the_first_step_and_no_other_runs(spark, tmp_path):
    run = CatalogRun(
        spark, RunSettings(str(tmp_path / "absent"), str(tmp_path / "output"))
    )
    [outcome] = run.run()
    assert (outcome.step_name, outcome.status) == ("ingest_and_profile", "FAIL")
    assert "input not found" in outcome.error
    run.run()
    assert [row.status for row in run.run_log().collect()] == ["FAIL", "FAIL"]


@pytest.mark.parametrize("export_changes_meanwhile", [False, True])
def test_an_interrupted_load_serves_the_old_tables_and_resumes(
    spark, source, monkeypatch, export_changes_meanwhile
):
    run = CatalogRun(spark, RunSettings(str(source), str(source.parent / "output")))
    steps.load_warehouse(
        clean_titles(make_export_df(spark, OLD_RECORDS)), run.warehouse
    )
    before = collect_tuples(summarize_table_contents(run.warehouse))
    with monkeypatch.context() as patch:
        patch.setattr(steps, "load_summaries", out_of_order)
        outcomes = run.run(["load_warehouse", "analysis_export"])
    assert [(outcome.step_name, outcome.status) for outcome in outcomes] == [
        ("load_warehouse", "FAIL")
    ]
    assert_same_rows(collect_tuples(summarize_table_contents(run.warehouse)), before)
    assert collect_tuples(
        sql.run_sql(run.warehouse, "SELECT added_year FROM summary_by_year")
    ) == [(2001,)]

    written = {path.as_uri() for path in (source.parent / "output").rglob("*.parquet")}
    if export_changes_meanwhile:
        write_table(source, make_raw_rows(RECORDS[:2]), EXPORT_SCHEMA)
    [outcome] = run.run(["load_warehouse"])
    assert outcome.title_rows == (2 if export_changes_meanwhile else 17)
    reused = {
        file.replace("=", "%3D") for file in run.warehouse.table("titles").inputFiles()
    } <= written
    assert reused != export_changes_meanwhile
    assert run.warehouse.table("summary_by_year").filter("added_year = 2001").isEmpty()


def test_a_restarted_run_delivers_what_an_uninterrupted_one_does(
    spark, source, tmp_path
):
    write_table(
        tmp_path / "prior_titles.parquet", make_raw_rows(OLD_RECORDS), EXPORT_SCHEMA
    )

    def delivered(plan):
        output = tmp_path / plan.__name__
        plan(spark, str(tmp_path), str(output))
        rows = [
            ("warehouse", row)
            for row in collect_tuples(
                summarize_table_contents(Warehouse(spark, str(output / "warehouse")))
            )
        ]
        for path in output.glob("*/*/part-*"):
            content = (
                path.read_text().splitlines()[1:]
                if path.suffix == ".csv"
                else pq.read_table(path).to_pylist()
            )
            rows += [(str(path.parent.relative_to(output)), row) for row in content]
        return rows

    restarted = delivered(workflow.restart_drill)
    assert {"profile/metrics", "cleaned/titles", "dashboard/kpis"} <= {
        name for name, _ in restarted
    }
    assert_same_rows(restarted, delivered(workflow.full_run))


def test_a_reload_from_a_broken_file_leaves_the_tables_readable(spark, tmp_path):
    (tmp_path / "cut.csv").write_text(",".join(RAW_COLUMNS) + "\ns1,Movie,cut off\n")
    run = CatalogRun(
        spark, RunSettings(str(tmp_path / "cut.csv"), str(tmp_path), "csv")
    )
    with pytest.raises(TableNotLoadedError):
        run.warehouse.table("titles")
    before = collect_tuples(
        steps.load_warehouse(
            clean_titles(make_export_df(spark, RECORDS)), run.warehouse
        )
    )
    assert run.run(["load_warehouse"])[0].status == "FAIL"
    assert_same_rows(collect_tuples(run.warehouse.row_counts()), before)


def test_an_upsert_reaches_sql_summaries_and_dashboard_and_can_be_repeated(
    spark, tmp_path
):
    warehouse = Warehouse(spark, str(tmp_path))
    steps.load_warehouse(
        clean_titles(make_export_df(spark, [{"type": "Movie", "rating": "R"}] * 2)),
        warehouse,
    )
    correction = make_message(1, "s1", "2021-11-02", type="TV Show", rating="PG")
    newer = make_feed_df(spark, [correction, make_message(2, "s9", "2021-11-02")])
    older = make_feed_df(spark, [make_message(3, "s1", "2021-11-01", rating="stale")])
    assert [
        incremental.upsert_titles(messages, warehouse)
        for messages in (newer, newer, older)
    ] == [2, 0, 0]
    assert collect_tuples(
        sql.run_sql(warehouse, "SELECT show_id, rating FROM tv_shows")
    ) == [("s1", "PG")]
    ratings = steps.publish_dashboard(warehouse, str(tmp_path / "dashboard"))["ratings"]
    assert dict(collect_tuples(ratings)) == {"R": 1, "PG": 1, "Not Rated": 1}
    assert verify_warehouse(warehouse).filter("faulty_rows > 0").isEmpty()
    assert len(warehouse.unused_folders()) == 2


def test_csv_export_is_in_date_order_across_files(spark, tmp_path):
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}
    ):
        exported = steps.export_cleaned(
            make_export_df(spark, RECORDS), str(tmp_path), AS_OF_YEAR
        )
    parts = [
        list(csv.reader(path.read_text().splitlines()))
        for path in sorted((tmp_path / "titles").glob("part-*"))
    ]
    assert len(parts) > 1 and all(part[0] == list(TITLE_COLUMNS) for part in parts)
    days = [
        row[TITLE_COLUMNS.index("date_added")] for part in parts for row in part[1:]
    ]
    assert len(days) == 17 and days == sorted(days)
    audit = dict(collect_tuples(exported["audit"]))
    assert [
        audit[name] for name in ("rows_in", "rows_out", "rows_removed", "null_dates")
    ] == [20, 17, 3, 3]


def test_audit_is_exact_even_if_the_input_was_observed_twice(
    spark, tmp_path, monkeypatch
):
    class AfterLostExecutor(Observation):
        @property
        def get(self):
            counts = super().get
            return (
                {name: 2 * count for name, count in counts.items()}
                if "rows_in" in counts
                else counts
            )

    raw = make_export_df(spark, RECORDS)
    expected = collect_tuples(audit_cleaning(raw))
    for observation in (Observation, AfterLostExecutor):
        monkeypatch.setattr(steps, "Observation", observation)
        assert_same_rows(
            collect_tuples(steps.export_cleaned(raw, str(tmp_path))["audit"]), expected
        )


def test_a_vanished_type_leaves_no_titles_behind(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    with temporary_settings(
        spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}
    ):
        for records in (OLD_RECORDS, [{"type": "Movie"}, {"type": ""}, {"type": None}]):
            warehouse.replace_titles(clean_titles(make_export_df(spark, records)))
    assert dict(collect_tuples(warehouse.row_counts())) == {
        "titles": 3,
        "movies": 1,
        "tv_shows": 0,
    }
    assert {row.type for row in warehouse.table("titles").collect()} == {
        "Movie",
        "",
        None,
    }


def test_verification_finds_repeated_ids_and_stale_summaries(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    titles = clean_titles(make_export_df(spark, RECORDS))
    warehouse.replace_titles(titles.union(titles.filter("show_id = 's1'")))
    steps.load_summaries(warehouse)
    warehouse.replace_tables(
        {"summary_by_rating": lambda: SUMMARIES["summary_by_rating"](titles)}
    )
    faulty = verify_warehouse(warehouse).filter("faulty_rows > 0")
    assert_same_rows(
        collect_tuples(faulty), [("titles", 18, 1), ("summary_by_rating", 5, 2)]
    )


def test_another_session_reads_registered_tables_and_sees_later_loads(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.replace_titles(clean_titles(make_export_df(spark, OLD_RECORDS)))
    warehouse.register_in_catalog("shared_reports")
    warehouse.replace_titles(clean_titles(make_export_df(spark, RECORDS)))
    movies = spark.newSession().table("shared_reports.movies")
    assert (tuple(movies.columns), movies.count()) == (TITLE_COLUMNS, 9)


def test_analysis_limits_apply_and_a_negative_one_writes_nothing(loaded, tmp_path):
    with pytest.raises(ValueError, match="limit"):
        steps.export_analyses(loaded, str(tmp_path), director_limit=-1)
    assert not list_subdirectories(tmp_path)
    exported = steps.export_analyses(
        loaded, str(tmp_path), "csv", country_limit=1, director_limit=1
    )
    assert collect_tuples(exported["Top_Countries"]) == [("US", 5, 3, 1)]
    assert collect_tuples(exported["Top_Directors"]) == [
        ("Ada", 3, "Movie,TV Show", 2008, 2020)
    ]


def test_a_failing_analysis_is_named(loaded, tmp_path, monkeypatch):
    monkeypatch.setattr(questions, "duration_mix", out_of_order)
    with pytest.raises(JobError, match="Duration_Categories"):
        steps.export_analyses(loaded, str(tmp_path))


def test_sql_parameters_are_values_and_errors_pass_through(loaded):
    statement = "SELECT count(*) FROM movies WHERE director = :name"
    assert collect_tuples(sql.run_sql(loaded, statement, {"name": "Ada"})) == [(2,)]
    assert collect_tuples(sql.run_sql(loaded, statement, {"name": "' OR '' = '"})) == [
        (0,)
    ]
    assert collect_tuples(
        sql.run_sql(
            loaded, "SELECT count(*) FROM tv_shows WHERE release_year > ?", [2015]
        )
    ) == [(3,)]
    with pytest.raises(AnalysisException, match="no_such_column"):
        sql.run_sql(loaded, "SELECT no_such_column FROM titles")


def test_business_script_gives_the_answers_of_the_report_functions(loaded, tmp_path):
    titles = loaded.table("titles")
    expected = [
        questions.total_titles(titles),
        questions.type_share(titles),
        questions.top_countries(titles),
        questions.added_per_year(titles),
        questions.rating_share(titles),
        questions.top_directors(titles).drop("first_title_year", "latest_title_year"),
        questions.added_per_month(titles),
        questions.duration_mix(titles),
        questions.age_by_type(titles),
        questions.top_release_years(titles),
        questions.kpis(titles),
        questions.yearly_growth(loaded.table("summary_by_year")),
    ]
    for result, answer in zip(
        sql.run_script(loaded, sql.load_business_script(), str(tmp_path)),
        expected,
        strict=True,
    ):
        assert result.dtypes == answer.dtypes
        assert_same_rows(collect_tuples(result), collect_tuples(answer))


def test_a_failing_statement_is_named_and_ends_the_script(loaded, tmp_path):
    script = "CREATE OR REPLACE TEMP VIEW one AS SELECT 1 AS n; SELECT * FROM one; SELECT * FROM nowhere; SELECT 2 AS n"
    with pytest.raises(JobError, match="statement 3") as failure:
        sql.run_script(loaded, script, str(tmp_path))
    assert isinstance(failure.value.__cause__, AnalysisException)
    assert list_subdirectories(tmp_path) == {"statement_02"}


def test_semicolons_in_quotes_and_comments_end_no_statement():
    statements = ["-- it's; fine\nSELECT ';', \"a\\\";\"", "/* x; */ SELECT `a;b`"]
    assert sql.split_statements(";\n".join(statements) + ";; -- done;") == statements


def test_validation_keeps_every_row_unchanged_on_one_side(spark, tmp_path):
    raw = make_export_df(spark, RECORDS)
    screened = intake.validate_and_store_export(raw, str(tmp_path), AS_OF_YEAR)
    assert dict(
        collect_tuples(screened.quarantined.select("ingest_seq", "failed_rules"))
    ) == {
        4: "future_release",
        5: "bad_date",
        9: "bad_date",
        14: "bad_duration",
        16: "bad_type",
        17: "repeated_id",
        18: "repeated_id",
        19: "bad_id,bad_duration",
        20: "bad_id,repeated_id",
    }
    assert_same_rows(
        collect_tuples(
            screened.accepted.union(screened.quarantined).select(raw.columns)
        ),
        collect_tuples(raw),
    )


def test_appending_twice_adds_nothing_and_changes_no_stored_title(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    old = make_export_df(
        spark, [{"show_id": key, "title": "old"} for key in ("s1", None, "s2")]
    )
    new = make_export_df(
        spark,
        [{"show_id": key, "title": "new"} for key in ("s1", "Unknown", "s3", "s3")],
    )
    for name, raw in (("old", old), ("new", new), ("again", new)):
        incremental.append_new_titles(raw, name, warehouse)
    stored = collect_tuples(
        warehouse.table("titles").select("show_id", "title", "source")
    )
    assert_same_rows(
        stored,
        [
            ("s1", "old", "old"),
            (None, "old", "old"),
            ("s2", "old", "old"),
            ("s3", "new", "new"),
        ],
    )
    assert collect_tuples(warehouse.table("summary_by_rating")) == [("Not Rated", 4)]


def test_merging_is_repeatable_and_an_older_change_never_wins(spark, tmp_path):
    catalog = incremental.LiveCatalog(spark, str(tmp_path))
    catalog.initialize(
        make_export_df(spark, [{"title": "exported"}, {"title": "exported"}])
    )
    newer = make_feed_df(
        spark,
        [
            make_message(1, "s1", "2021-11-02", title=None),
            make_message(2, "s9", "2021-11-02", title="new"),
        ],
    )
    older = make_feed_df(
        spark,
        [
            make_message(3, "s1", "2021-11-01", title="stale"),
            make_message(4, "s9", None, "2021-12-01"),
        ],
    )
    assert [catalog.merge(messages).count() for messages in (newer, newer, older)] == [
        2,
        0,
        0,
    ]
    stored = collect_tuples(catalog.table.read().select("show_id", "action", "title"))
    assert_same_rows(
        stored,
        [
            ("s1", "updated", None),
            ("s2", "kept", "exported"),
            ("s9", "inserted", "new"),
        ],
    )


def test_refreshed_counts_equal_a_rebuild_and_a_repeat_changes_nothing(spark, tmp_path):
    prior = make_export_df(spark, OLD_RECORDS + RECORDS[5:])
    current = make_export_df(spark, RECORDS)
    counts = incremental.SummaryCounts(spark, str(tmp_path))
    counts.initialize(prior)
    for _ in range(2):
        counts.refresh(prior, current, version=1)
        assert_same_rows(
            collect_tuples(counts.read()),
            collect_tuples(changes.compute_summary_counts(clean_titles(current))),
        )


def test_command_line(spark, source, tmp_path, capsys):
    output = str(tmp_path / "output")
    assert cli.main(["run", str(source), output, "--step", "analysis_export"]) == 1
    assert cli.main(["run", str(source), output, "--step", "load_warehouse"]) == 0
    statement = (
        "SELECT show_id FROM titles WHERE release_year = :year AND rating = :rating"
    )
    assert (
        cli.main(
            [
                "sql",
                f"{output}/warehouse",
                statement,
                "--param",
                "year=1990",
                "--param",
                "rating=R",
            ]
        )
        == 0
    )
    assert (
        cli.main(
            ["plan", "total_titles", str(tmp_path), "--save", output, "--format", "csv"]
        )
        == 0
    )
    assert (
        cli.main(
            [
                "plan",
                "top_countries",
                str(tmp_path),
                "--option",
                "limit=2",
                "--save",
                output,
            ]
        )
        == 0
    )
    assert spark.read.parquet(f"{output}/top_countries_result").count() == 2
    assert (
        cli.main(
            [
                "run",
                str(source),
                output,
                "--step",
                "analysis_export",
                "--director-limit",
                "-1",
            ]
        )
        == 1
    )
    assert cli.main(["verify", f"{output}/warehouse"]) == 0
    assert cli.main(["register", f"{output}/warehouse", "command_line"]) == 0
    assert cli.main(["plan", "load_warehouse", str(tmp_path)]) == 2
    assert cli.main(["plans"]) == 0
    printed = capsys.readouterr().out
    assert all(
        text in printed
        for text in (
            "FAIL  analysis_export",
            "17 rows",
            "s6|",
            "17|",
            "stream_edit_sessions",
        )
    )
