"""Tests for readers and writers. All malformed input lines are synthetic."""

import csv
import json
import random
from datetime import date
from pathlib import Path

import pytest

from titlemill.catalog.cleaning import clean_titles
from titlemill.catalog.discovery import find_similar_titles
from titlemill.errors import JobError, SchemaError
from titlemill.learning.proposals import propose_ratings
from titlemill.schema import EXPORT_SCHEMA, RAW_COLUMNS, RAW_SCHEMA, RECORD_COLUMNS
from titlemill.session import temporary_settings
from titlemill.sources import lines, scratch
from titlemill.sources.datasets import FORMATS, write_dataset, write_datasets
from titlemill.sources.files import read_export, read_lines
from titlemill.sources.tables import read_table, read_table_stream

from .helpers import (
    assert_same_rows,
    make_export_df,
    make_df,
    collect_tuples,
    write_table,
)

HEADER = ",".join(RAW_COLUMNS)


def make_lines_df(spark, texts):
    rows = [(seq, "file", text) for seq, text in enumerate(texts)]
    return make_df(spark, rows, "line_seq long, file_name string, line_text string")


@pytest.mark.parametrize("file_format", FORMATS)
def test_arbitrary_strings_round_trip(spark, tmp_path, file_format):
    rng = random.Random(1)
    texts = [None, "", " ", '""', "\\N", "null", "#note", "\r\n", "x" * 70_000]
    texts += [
        "".join(rng.choices('a,"\\\n\r\t \0#é😀', k=rng.randint(1, 6)))
        for _ in range(3000)
    ]
    rows = [
        (text, i, date(1, 1, 1) if i % 2 else None, text)
        for i, text in enumerate(texts)
    ]
    df = make_df(
        spark,
        [*rows, (None, None, None, None)],
        "head string, number int, day date, tail string",
    )
    assert_same_rows(
        collect_tuples(write_dataset(df, str(tmp_path), "texts", file_format)),
        collect_tuples(df),
    )


def test_dataset_overwrite_preserves_sibling_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    write_dataset(spark.range(5), str(tmp_path), "numbers")
    assert write_dataset(spark.range(2), str(tmp_path), "numbers").count() == 2
    assert (tmp_path / "notes.txt").read_text() == "keep"


@pytest.mark.parametrize("name", ["", "..", "a/b"])
def test_write_dataset_rejects_unsafe_names(spark, tmp_path, name):
    with pytest.raises(ValueError, match="dataset name"):
        write_dataset(spark.range(1), str(tmp_path), name)


def test_write_error_includes_dataset_name(spark, tmp_path):
    df = spark.range(1)
    builders = {
        "fine": lambda: df,
        "broken": lambda: df.selectExpr("string(raise_error('no'))"),
    }
    with pytest.raises(JobError, match="dataset broken failed"):
        write_datasets(spark, builders, str(tmp_path))


def test_missing_path_or_schema_mismatch_raises_descriptive_error(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="absent"):
        read_table(spark, str(tmp_path / "absent"), EXPORT_SCHEMA)
    raw_df = make_export_df(spark, [{}])
    raw_df.drop("cast").write.parquet(str(tmp_path / "narrow"))
    raw_df.withColumn("release_year", raw_df["title"]).write.parquet(
        str(tmp_path / "mistyped")
    )
    with pytest.raises(SchemaError, match="lacks the column.* cast"):
        read_export(spark, str(tmp_path / "narrow"))
    with pytest.raises(SchemaError, match="release_year is string, not int"):
        read_table(spark, str(tmp_path / "mistyped"), EXPORT_SCHEMA)
    with pytest.raises(SchemaError, match="release_year is string, not int"):
        read_export(spark, str(tmp_path / "mistyped"))
    with pytest.raises(SchemaError, match="lacks the column.* cast"):
        read_table_stream(spark, str(tmp_path / "narrow"), EXPORT_SCHEMA)


@pytest.mark.parametrize("file_format", ["csv", "json", "parquet"])
def test_deduplication_keeps_first_row_across_files_and_splits(
    spark, tmp_path, file_format
):
    for part in ("a", "b"):
        records = [
            {"show_id": f"s{i % 700}", "title": f"{part}{i}", "release_year": 2000}
            for i in range(2000)
        ]
        path = tmp_path / f"{part}.{file_format}"
        if file_format == "parquet":
            write_table(path, records, RAW_SCHEMA)
        elif file_format == "json":
            path.write_text(
                "".join(
                    json.dumps(dict.fromkeys(RAW_COLUMNS) | record) + "\n"
                    for record in records
                )
            )
        else:
            with path.open("w") as file:
                writer = csv.DictWriter(file, RAW_COLUMNS)
                writer.writeheader()
                writer.writerows(records)
    with temporary_settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": 9000,
            "spark.sql.files.openCostInBytes": 0,
        },
    ):
        titles = clean_titles(read_export(spark, str(tmp_path), file_format))
        actual = collect_tuples(titles.select("show_id", "title", "release_year"))
    assert_same_rows(actual, [(f"s{i}", f"a{i}", 2000) for i in range(700)])


def test_rejects_json_with_missing_or_colliding_columns(spark, tmp_path):
    (tmp_path / "other.json").write_text('{"foo": 1}\n{"foo": 2}\n')
    with pytest.raises(SchemaError, match="lacks the column.* show_id"):
        read_export(spark, str(tmp_path / "other.json"), "json")
    (tmp_path / "twice.json").write_text(
        json.dumps(dict.fromkeys([*RAW_COLUMNS, "date_added"], "x"))
    )
    with pytest.raises(SchemaError, match="collide"):
        read_export(spark, str(tmp_path / "twice.json"), "json")


@pytest.mark.parametrize("file_format", ["csv", "json", "parquet"])
def test_reads_date_added_and_ingest_seq_column_name_variants(
    spark, tmp_path, file_format
):
    record = dict.fromkeys(RAW_COLUMNS, "x") | {"release_year": 2000}
    raw_df = make_export_df(
        spark,
        [
            record | {"ingest_seq": seq, "DateAdded": f"2019-03-{seq:02d}"}
            for seq in (10, 9)
        ],
    )
    renamed_df = raw_df.withColumnsRenamed(
        {"DateAdded": "Date Added", "ingest_seq": "IngestSeq"}
    )
    write_dataset(renamed_df, str(tmp_path), "export", file_format)
    titles = clean_titles(read_export(spark, str(tmp_path / "export"), file_format))
    assert collect_tuples(titles.selectExpr("string(date_added)")) == [("2019-03-09",)]


def test_rating_prediction_and_similarity_accept_plain_csv_export(spark, tmp_path):
    path = tmp_path / "plain export.csv"
    path.write_text(
        HEADER
        + "".join(f"\ns{i},Movie,,,Ada,,,1999,PG,90 min,Drama," for i in range(6))
    )
    titles = clean_titles(read_export(spark, str(path), "csv"), keep=["ingest_seq"])
    assert [row.predicted_rating for row in propose_ratings(titles).rows.collect()] == [
        "PG"
    ] * 6
    assert find_similar_titles(titles).count() == 6 * 5


def test_parses_csv_files_with_different_headers(spark, tmp_path):
    (tmp_path / "a.csv").write_text(f"{HEADER}\ns1,Movie,,,,,,1999,,,,\n")
    (tmp_path / "b.csv").write_text(
        ",".join(reversed(RECORD_COLUMNS))
        + "\r\n,,,,2001,,,,,,TV Show,s2\r\ncut,off\r\n"
    )
    parsed_df = lines.parse_csv(read_lines(spark, str(tmp_path))).orderBy("line_seq")
    assert collect_tuples(
        parsed_df.select("status", "show_id", "type", "release_year", "rejected_text")
    ) == [
        ("ok", "s1", "Movie", 1999, None),
        ("ok", "s2", "TV Show", 2001, None),
        ("malformed", None, None, None, "cut,off"),
    ]


def test_csv_quoting(spark):
    long_text = 'he said "no", ' * 20_000
    cases = {
        '"a,b"': ("ok", "a,b"),
        '"say ""hi"""': ("ok", 'say "hi"'),
        '""': ("ok", None),
        '""""': ("ok", '"'),
        " back\\slash ": ("ok", " back\\slash "),
        '"' + long_text.replace('"', '""') + '"': ("ok", long_text),
        'mid"dle': ("malformed", None),
        '"shut" ': ("malformed", None),
        '"open': ("malformed", None),
        "one,too many": ("malformed", None),
    }
    parsed_df = lines.parse_csv(
        make_lines_df(spark, [HEADER, *["," * 11 + field for field in cases]])
    ).orderBy("line_seq")
    assert collect_tuples(parsed_df.select("status", "description")) == list(
        cases.values()
    )


def test_json_line_validation_matches_strict_parser(spark):
    def is_json_object(text):
        try:
            return isinstance(json.loads(text, parse_constant=int), dict)
        except ValueError:
            return False

    rng = random.Random(2)
    valid_json = json.dumps(
        {
            "show_id": "s1",
            "title": 'é "x"',
            "more": {"list": [1, 2.5, None, "y"]},
            "DateAdded": 43531,
        }
    )
    texts = [valid_json[:end] for end in range(len(valid_json) + 1)]
    texts += [
        "{'a': 1}",
        '{"a": NaN}',
        '{"a": 01}',
        '{"a": 1,}',
        '{"a": "\t"}',
        '{"a": "\\x"}',
        "{} // note",
        "{}\0",
    ]
    texts += ['{},{"_end_of_line":"0"}]', "\N{BYTE ORDER MARK}{}", "true", '"{}"']
    for _ in range(1500):
        offset = rng.randint(0, len(valid_json))
        texts.append(
            valid_json[:offset]
            + rng.choice('{}[],:"\\ 1x')
            + valid_json[offset + rng.randint(0, 1) :]
        )
    statuses = [
        row.status
        for row in lines.parse_json(make_lines_df(spark, texts))
        .orderBy("line_seq")
        .collect()
    ]
    assert dict(zip(texts, statuses, strict=True)) == {
        text: "ok" if is_json_object(text) else "malformed" for text in texts
    }


def test_scratch_table_uses_checkpoint_dir_and_drops_only_its_own_files(spark):
    checkpoint_dir = Path(spark.conf.get(scratch.CHECKPOINT_SETTING))
    (checkpoint_dir / "other").mkdir()
    paths_before = set(checkpoint_dir.iterdir())
    table = scratch.ScratchTable(
        make_df(spark, [("abc",), (None,)], "text string"), "test"
    )
    assert (table.count, table.size_bytes) == (2, 2 * scratch.BYTES_PER_FIELD + 3)
    assert all(str(checkpoint_dir) in path for path in table.rows.inputFiles())
    table.drop()
    assert set(checkpoint_dir.iterdir()) == paths_before
