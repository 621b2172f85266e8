"""Check reports against hand-calculated results for a synthetic catalog of four titles."""

from datetime import date, datetime

import pytest

from titlemill.operators import profiling
from titlemill.plans.listing import all_plans
from titlemill.schema import EXPORT_SCHEMA, FEED_SCHEMA, LINES_SCHEMA, RAW_COLUMNS

from .helpers import (
    assert_same_rows,
    make_df,
    make_message,
    make_raw_rows,
    collect_tuples,
    write_table,
)

_COLUMNS = [name for name in RAW_COLUMNS if name not in ("duration", "description")]
WELL, TIDES, WELL_AGAIN, DUST = (
    dict(zip(_COLUMNS, values, strict=True))
    for values in [
        (
            "s1",
            "Movie",
            "The Well",
            "Ada",
            "Bo, Cy",
            "Peru, Chad",
            "2019-01-10",
            2015,
            "PG",
            "Drama, War",
        ),
        (
            "s2",
            "TV Show",
            "Tides",
            "Ada",
            "Ada, Bo",
            "Peru",
            "2019-01-20",
            2020,
            "R",
            "Drama",
        ),
        (
            "s3",
            "Movie",
            " the  WELL",
            "Cy",
            "Bo",
            "Chad",
            "2020-01-05",
            2015,
            "PG",
            "War",
        ),
        ("s4", "Movie", "Dust", "Ada", None, "Unknown", "2020-01-06", 2000, None, None),
    ]
)

EXPECTED = {
    "genre_trend": [
        ("Drama", 2019, 2, 1.0, None),
        ("War", 2019, 1, 0.5, None),
        ("War", 2020, 1, 0.5, 0.5),
    ],
    "country_growth": [
        ("Peru", 2019, 2, 2, 2, 1),
        ("Chad", 2019, 1, 1, 1, 2),
        ("Chad", 2020, 1, 0, 2, 1),
    ],
    "country_scorecard": [
        ("Peru", 2, 1, 1, 1, 1, 7.5, "PG"),
        ("Chad", 2, 2, 0, 1, 2, 10.0, "PG"),
    ],
    "monthly_growth": [
        (date(2019, 1, 1), 2, 2, None, None),
        *[(date(2019, month, 1), 0, 2, None, None) for month in range(2, 13)],
        (date(2020, 1, 1), 2, 4, 2, 0.0),
    ],
    "catalog_cube": [
        ("", None, None, None, 4, 2, 12.5),
        ("type", "Movie", None, None, 3, 2, 15.0),
        ("type", "TV Show", None, None, 1, 1, 5.0),
        ("rating", None, "PG", None, 2, 2, 10.0),
        ("rating", None, "R", None, 1, 1, 5.0),
        ("rating", None, "Not Rated", None, 1, 1, 25.0),
        ("added_year", None, None, 2019, 2, 1, 7.5),
        ("added_year", None, None, 2020, 2, 2, 17.5),
        ("type,rating", "Movie", "PG", None, 2, 2, 10.0),
        ("type,rating", "TV Show", "R", None, 1, 1, 5.0),
        ("type,rating", "Movie", "Not Rated", None, 1, 1, 25.0),
        ("type,added_year", "Movie", None, 2019, 1, 1, 10.0),
        ("type,added_year", "TV Show", None, 2019, 1, 1, 5.0),
        ("type,added_year", "Movie", None, 2020, 2, 2, 17.5),
        ("rating,added_year", None, "PG", 2019, 1, 1, 10.0),
        ("rating,added_year", None, "R", 2019, 1, 1, 5.0),
        ("rating,added_year", None, "PG", 2020, 1, 1, 10.0),
        ("rating,added_year", None, "Not Rated", 2020, 1, 1, 25.0),
        ("type,rating,added_year", "Movie", "PG", 2019, 1, 1, 10.0),
        ("type,rating,added_year", "TV Show", "R", 2019, 1, 1, 5.0),
        ("type,rating,added_year", "Movie", "PG", 2020, 1, 1, 10.0),
        ("type,rating,added_year", "Movie", "Not Rated", 2020, 1, 1, 25.0),
    ],
    "release_to_catalog_lag": [
        ("Movie", 2019, 1, 0, 4.0, 4, 4),
        ("TV Show", 2019, 1, 1, 0.0, 0, 0),
        ("Movie", 2020, 2, 0, 12.5, 5, 20),
    ],
    "top_genres_per_country": [
        ("Peru", 1, "Drama", 2, 2.0),
        ("Peru", 2, "War", 1, 1.0),
        ("Chad", 1, "War", 2, 2.0),
        ("Chad", 2, "Drama", 1, 1.0),
    ],
    "top_cast_per_country": [
        ("Peru", 1, "Bo", 2, 1, 1),
        ("Peru", 2, "Ada", 1, 0, 1),
        ("Peru", 3, "Cy", 1, 1, 0),
        ("Chad", 1, "Bo", 2, 2, 0),
        ("Chad", 2, "Cy", 1, 1, 0),
    ],
    "people_careers": [
        ("Ada", 3, 3, 1, 2, 2000, 2020),
        ("Bo", 3, 0, 3, 2, 2015, 2020),
        ("Cy", 2, 1, 1, 2, 2015, 2015),
    ],
    "title_history": [
        ("s1", 1, None, None, None, "The Well", "PG"),
        ("s2", 1, None, None, datetime(2021, 11, 2), "Tides", "R"),
        ("s2", 2, 2, datetime(2021, 11, 2), None, "Tides", "G"),
        ("s3", 1, None, None, None, " the  WELL", "PG"),
        ("s4", 1, None, None, None, "Dust", None),
        ("s9", 1, 3, datetime(2021, 11, 3), None, "New", None),
    ],
    "kpi_history": [
        (date(2021, 11, 1), 4, 3, 1, 4, 2, 12.5),
        (date(2021, 11, 2), 4, 3, 1, 3, 2, 12.5),
        (date(2021, 11, 3), 5, 3, 1, 3, 3, 12.5),
    ],
    "export_diff": [
        ("s2", "changed", "title,rating"),
        ("s4", "added", None),
        ("s7", "removed", None),
    ],
    "relisted_titles": [("s1", "s1", 2), ("s3", "s1", 2)],
    "repeated_id_conflicts": [("s1", 1, 1, 2, "rating")],
    "fill_country_from_director": [("s4", "Peru", 1)],
    "load_mixed_sources": [
        ("s1", "export", 1, 3, "Movie", "The Well", "PG", date(2019, 1, 10)),
        ("s2", "export", 2, 1, "TV Show", "Tides", "R", date(2019, 1, 20)),
        ("s3", "export", 3, 1, "Movie", " the  WELL", "PG", date(2020, 1, 5)),
        ("s4", "export", 4, 1, "Movie", "Dust", "Not Rated", date(2020, 1, 6)),
        ("s5", "csv", 2, 2, None, "From CSV", "Not Rated", None),
        ("s6", "json", 1, 1, None, None, "Not Rated", date(2021, 9, 25)),
    ],
}


@pytest.fixture(scope="module")
def deliveries(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("by-hand")
    current = [WELL, TIDES, WELL_AGAIN, DUST, WELL | {"rating": "R"}]
    prior = [
        WELL | {"DateAdded": "January 10, 2019"},
        TIDES | {"title": "Tide", "rating": "G"},
        WELL_AGAIN,
    ]
    feed = [
        make_message(1, changed="2021-11-01", **TIDES),
        make_message(
            2, changed="2021-11-02", **TIDES | {"rating": "G", "country": "Chad"}
        ),
        make_message(3, "s9", "2021-11-03", title="New"),
    ]
    lines_by_format = {
        "csv": [
            ",".join(RAW_COLUMNS),
            "s1,,Ignored,,,,,,,,,",
            "s5,,From CSV,,,,,,,,,",
            "s6,cut off",
        ],
        "json": [
            '{"show_id": "s5", "title": "Ignored"}',
            '{"show_id": "s6", "DateAdded": 44464}',
            '{"show_id": "s8"',
        ],
    }
    write_table(data_dir / "raw_titles.parquet", make_raw_rows(current), EXPORT_SCHEMA)
    write_table(
        data_dir / "prior_titles.parquet",
        make_raw_rows([*prior, {"show_id": "s7"}]),
        EXPORT_SCHEMA,
    )
    write_table(data_dir / "title_feed.parquet", feed, FEED_SCHEMA)
    for file_format, texts in lines_by_format.items():
        lines = [
            {"line_seq": seq, "file_name": file_format, "line_text": text}
            for seq, text in enumerate(texts)
        ]
        write_table(
            data_dir / f"title_{file_format}_lines.parquet", lines, LINES_SCHEMA
        )
    return str(data_dir)


@pytest.mark.parametrize("name", EXPECTED)
def test_report_matches_expected_rows(spark, deliveries, name):
    assert_same_rows(
        collect_tuples(all_plans()[name](spark, deliveries)), EXPECTED[name]
    )


@pytest.mark.parametrize("time_type", ["timestamp", "timestamp_ntz"])
def test_duplicate_detection_uses_microsecond_precision(spark, time_type):
    rows = [
        (seq, datetime(2021, 1, 1, microsecond=micros))
        for seq, micros in enumerate([1, 2, 1])
    ]
    duplicates_df = profiling.duplicate_rows(
        make_df(spark, rows, f"place long, moment {time_type}"), "place"
    )
    assert [row[:2] for row in duplicates_df.collect()] == [(2, 0)]
