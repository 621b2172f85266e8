from datetime import date, datetime, timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import desc, lit

from titlemill.catalog import cleaning
from titlemill.errors import SchemaError
from titlemill.functions.dates import parse_date
from titlemill.functions.ratios import percent
from titlemill.functions.text import (
    WHITE_SPACE,
    list_entries,
    split_list,
    to_snake_case,
    standard_name_of,
)
from titlemill.schema import TITLE_SCHEMA

from .helpers import (
    AS_OF_YEAR,
    assert_same_rows,
    make_export_df,
    make_df,
    collect_tuples,
)
from .worked_example import EXPECTED_CLEANED, RECORDS

few_examples = settings(max_examples=8, deadline=None, database=None)


def apply_to_texts(spark, column_fn, texts):
    df = make_df(spark, [(text,) for text in texts], "text string")
    return [row[0] for row in df.select(column_fn("text")).collect()]


@pytest.fixture(scope="module")
def raw(spark):
    return make_export_df(spark, RECORDS)


def test_clean_titles_matches_worked_example(raw):
    titles_df = cleaning.clean_titles(raw, AS_OF_YEAR)
    by_id = {row.show_id: row for row in titles_df.collect()}
    assert titles_df.schema.simpleString() == TITLE_SCHEMA.simpleString()
    assert titles_df.count() == len(EXPECTED_CLEANED)
    assert {
        key: (row.date_added, row.content_age, row.duration_category)
        for key, row in by_id.items()
    } == EXPECTED_CLEANED
    assert (by_id["s4"].director, by_id["s4"].cast, by_id["s4"].country) == (
        "Not Available",
    ) * 3
    assert (by_id["s5"].rating, by_id["s6"].director, by_id["s12"].director) == (
        "Not Rated",
        "",
        "unknown",
    )
    assert (
        by_id["s1"].added_year,
        by_id["s1"].added_month,
        by_id["s1"].added_month_name,
    ) == (2021, 9, "September")
    assert (
        by_id["s5"].added_year,
        by_id["s5"].added_month,
        by_id["s5"].added_month_name,
    ) == (None, None, None)


def test_result_does_not_depend_on_partitioning_or_row_order(raw):
    shuffled_df = raw.repartition(7).sortWithinPartitions(desc("ingest_seq"))
    assert_same_rows(
        collect_tuples(cleaning.clean_titles(shuffled_df)),
        collect_tuples(cleaning.clean_titles(raw)),
    )


@pytest.mark.parametrize("spelling", ["Date Added", "date_added", " DATE_ADDED "])
def test_date_header_variants_produce_same_titles(raw, spelling):
    renamed_df = raw.withColumnRenamed("DateAdded", spelling)
    assert_same_rows(
        collect_tuples(cleaning.clean_titles(renamed_df)),
        collect_tuples(cleaning.clean_titles(raw)),
    )


def test_schema_error_reports_missing_and_colliding_columns(raw):
    with pytest.raises(SchemaError, match="lacks.*rating"):
        cleaning.clean_titles(raw.drop("rating"))
    with pytest.raises(SchemaError, match="lacks.*ingest_seq"):
        cleaning.clean_titles(raw.drop("ingest_seq"))
    with pytest.raises(SchemaError, match="'DateAdded', 'Date Added' collide"):
        cleaning.clean_titles(raw.withColumn("Date Added", lit("")))


def test_content_age_uses_current_year_by_default(spark):
    result_df = cleaning.add_content_age(make_df(spark, [(2000,)], "release_year int"))
    assert result_df.first().content_age == date.today().year - 2000


def test_duration_category_can_be_null_for_other_types(spark):
    df = make_df(
        spark,
        [("Special", "45 min"), ("Special", "long")],
        "type string, duration string",
    )
    result_df = cleaning.add_duration_category(df, other_label=None)
    assert [row.duration_category for row in result_df.collect()] == [None, "Unknown"]


def test_cleaning_rules_apply_to_other_schemas(spark):
    df = make_df(
        spark, [("Unknown", 1, "Unknown")], "`a.b` string, n int, rating string"
    )
    assert collect_tuples(
        cleaning.fill_defaults(cleaning.placeholders_to_null(df))
    ) == [(None, 1, "Not Rated")]


@pytest.mark.parametrize(
    ("given_as", "value"),
    [
        ("date", date(2021, 9, 25)),
        ("timestamp_ntz", datetime(2021, 9, 25, 23, 59)),
        ("int", 44464),
    ],
)
def test_parses_dates_from_non_string_types(spark, given_as, value):
    parsed_df = cleaning.parse_date_added(
        make_df(spark, [(value,)], f"date_added {given_as}")
    )
    assert collect_tuples(parsed_df) == [(date(2021, 9, 25),)]


def test_invalid_date_strings_parse_to_null(spark):
    texts = [
        *(
            "",
            "2019",
            "2019-3-7",
            "2019-02-29",
            "0000-01-01",
            "2019-03-07T10:00:00",
            "2019-03-07 24:00:00",
        ),
        *(
            "2019-03-07 10:60:00",
            "Sep 7, 2019",
            "September 31, 2019",
            "March 7 2019",
            "31/1/2019",
            "3/7/19",
        ),
        *("4446", "444640", "+4446", "٤٤٤٦٤", "2019-03-07\nx"),
    ]
    assert apply_to_texts(spark, parse_date, texts) == [None] * len(texts)


@few_examples
@given(
    days=st.lists(st.dates(date(1928, 1, 1), date(2173, 1, 1)), min_size=5),
    padding=st.text(WHITE_SPACE, max_size=3),
)
def test_supported_date_formats_round_trip(spark, days, padding):
    def format_date_variants(day):
        serial = (day - date(1899, 12, 30)) // timedelta(days=1)
        long_date = f"{day:%B} {day.day}, {day.year}"
        return [
            f"{day}",
            f"{day} 23:59:59",
            long_date,
            long_date.upper(),
            f"{day.month}/{day.day}/{day.year}",
            f"{serial}",
        ]

    texts = [
        padding + text + padding for day in days for text in format_date_variants(day)
    ]
    assert apply_to_texts(spark, parse_date, texts) == [
        day for day in days for _ in format_date_variants(day)
    ]


@few_examples
@given(texts=st.lists(st.text("ab,,,é😀" + WHITE_SPACE), min_size=20))
def test_list_splitting_matches_python_reference(spark, texts):
    entries = [
        [entry.strip(WHITE_SPACE) for entry in text.split(",")] for text in texts
    ]
    assert apply_to_texts(spark, split_list, texts) == entries
    assert apply_to_texts(spark, list_entries, texts) == [
        list(dict.fromkeys(filter(None, names))) for names in entries
    ]


def test_header_normalization_matches_in_python_and_spark(spark):
    names = {
        "DateAdded": "date_added",
        "\tShow Id ": "show_id",
        "aBcD": "a_bc_d",
        "A  B": "a__b",
        "éÉ": "éé",
        "": "",
    }
    assert (
        [to_snake_case(name) for name in names]
        == apply_to_texts(spark, standard_name_of, names)
        == list(names.values())
    )


def test_percent_rounds_half_up(spark):
    df = make_df(
        spark,
        [(201, 20_000), (1, 3), (0, 5), (0, 0), (10**15, 8 * 10**15)],
        "part long, whole long",
    )
    assert collect_tuples(df.select(percent("part", "whole", 2))) == [
        (1.01,),
        (33.33,),
        (0.0,),
        (None,),
        (12.5,),
    ]
