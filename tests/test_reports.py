"""Test report values and row order on a worked example, and profiling on tables with other schemas."""

from datetime import date

import pytest

from titlemill.catalog import audit, dashboard, quality, questions, summaries, trends
from titlemill.operators import profiling
from titlemill.plans import insights, inspection
from titlemill.plans.cross_check import with_ctes

from .helpers import (
    assert_same_rows,
    connect_duckdb,
    make_export_df,
    make_df,
    collect_tuples,
    make_titles_df,
)
from .worked_example import RECORDS


@pytest.fixture(scope="module")
def titles(spark):
    return make_titles_df(spark, RECORDS)


def test_yearly_total_excludes_title_with_null_id(titles):
    expected = [
        (2007, 1, 1, 0),
        (2008, 1, 0, 1),
        (2017, 1, 2, 0),
        (2020, 3, 0, 3),
        (2021, 7, 5, 1),
    ]
    assert collect_tuples(summaries.by_year(titles)) == expected


def test_country_lists_are_split_in_summary_but_not_in_ranking(titles):
    assert collect_tuples(summaries.by_country(titles)) == [
        ("US", 8),
        ("India", 3),
        ("France", 2),
        ("Japan", 2),
        ("Peru", 1),
    ]
    assert collect_tuples(questions.top_countries(titles, 3)) == [
        ("US", 5, 3, 1),
        ("India", 2, 1, 1),
        ("Japan", 2, 0, 2),
    ]


def test_genre_summary_keeps_empty_genre(titles):
    expected = [
        ("Drama", 6),
        ("Comedy", 4),
        ("Action", 3),
        ("Anime", 2),
        ("Kids", 2),
        ("", 1),
    ]
    assert collect_tuples(summaries.by_genre(titles)) == expected


def test_shares_are_sorted_descending(titles):
    assert collect_tuples(questions.type_share(titles)) == [
        ("Movie", 9, 52.9),
        ("TV Show", 7, 41.2),
        ("Special", 1, 5.9),
    ]
    ratings = [row.rating for row in questions.rating_share(titles).collect()]
    assert ratings == ["PG", "TV-MA", "R", "TV-14", "Not Rated"]


def test_kpis_count_null_placeholders_as_values(titles):
    assert collect_tuples(questions.kpis(titles)) == [
        (17, 9, 7, 10, 8, 5, 1990, 2030, 9.3)
    ]


def test_yearly_growth_skips_missing_years(titles):
    assert collect_tuples(
        questions.yearly_growth(summaries.by_year(titles), with_percent=True)
    ) == [
        (2007, 1, None, None, None),
        (2008, 1, 1, 0, 0.0),
        (2017, 1, 1, 0, 0.0),
        (2020, 3, 1, 2, 200.0),
        (2021, 7, 3, 4, 400 / 3),
    ]


def test_yearly_and_monthly_reports_are_sorted_ascending(titles):
    assert [
        row.added_year for row in questions.added_per_year(titles, 2008).collect()
    ] == [2008, 2017, 2020, 2021]
    assert [row.added_month for row in questions.added_per_month(titles).collect()] == [
        1,
        2,
        3,
        6,
        8,
        9,
        12,
    ]


def test_duration_buckets_are_sorted_by_type_then_count(titles):
    buckets = collect_tuples(questions.duration_mix(titles))
    assert buckets[:3] == [
        ("Movie", "Unknown", 3),
        ("Movie", "Long Film", 2),
        ("Movie", "Standard", 2),
    ]
    assert buckets == sorted(
        buckets, key=lambda bucket: (bucket[0], -bucket[2], bucket[1])
    )


def test_director_types_distinguish_empty_string_from_null(spark):
    credits = [
        ("Ada", "TV Show"),
        ("Ada", "Movie"),
        ("Ada", "Movie"),
        ("Ada", ""),
        ("Bo", ""),
        ("Cy", None),
    ]
    directors_df = questions.top_directors(
        make_titles_df(
            spark,
            [{"director": name, "type": title_type} for name, title_type in credits],
        )
    )
    assert [row[:3] for row in collect_tuples(directors_df)] == [
        ("Ada", 4, ",Movie,TV Show"),
        ("Bo", 1, ""),
        ("Cy", 1, None),
    ]


@pytest.mark.parametrize("limit", [-1, 2.5, "3", True])
def test_rejects_invalid_limits(titles, limit):
    with pytest.raises(ValueError, match="limit"):
        questions.top_countries(titles, limit)


def test_limit_accepts_zero_or_none(titles):
    assert (
        questions.top_countries(titles, 0).count(),
        questions.top_countries(titles, None).count(),
    ) == (0, 8)


def test_kpi_cards_use_thousands_separator_for_counts_only(spark):
    movies_df = make_titles_df(spark, [{"type": "Movie", "release_year": 202}] * 1200)
    display_values = [
        card.display
        for card in dashboard.kpi_cards(dashboard.kpis(movies_df)).collect()
    ]
    assert display_values == ["1,200", "1,200", "0", "1", "1", "1823 yrs"]


def test_forecast_from_single_year_is_flat(spark):
    single_year_df = make_titles_df(
        spark, [{"country": "Peru", "DateAdded": "2020-01-01"}] * 3
    )
    assert_same_rows(
        collect_tuples(trends.forecast_country_growth(single_year_df)),
        [("Peru", 3, 1.0, 2021, 3.0)],
    )


def test_full_row_duplicates_are_fewer_than_duplicate_ids(spark):
    raw_df = make_export_df(spark, RECORDS)
    assert collect_tuples(
        profiling.duplicate_rows(raw_df, "ingest_seq", "show_id")
    ) == [(17, "s1", 1, 2)]
    assert dict(collect_tuples(audit.audit_cleaning(raw_df)))["rows_removed"] == 3


def test_spelling_variants_normalize_case_whitespace_and_unicode_but_keep_accents(
    spark,
):
    canonical = "Zoé Ito"
    decomposed = "Zoe\N{COMBINING ACUTE ACCENT} Ito"
    titles = make_titles_df(
        spark,
        [
            {"cast": name}
            for name in (canonical, canonical, decomposed, "ZOÉ  ITO", "Zoe Ito")
        ],
    )
    expected = [
        ("cast", spelling, 1, canonical, 2) for spelling in (decomposed, "ZOÉ  ITO")
    ]
    assert_same_rows(collect_tuples(quality.find_spelling_variants(titles)), expected)


def test_profile_supports_arbitrary_schema(spark):
    rows = [
        (float("nan"), "Unknown", "x" * 100, date(2020, 1, 1), [1], None),
        (None, "Unknown", "x" * 100, date(2020, 1, 1), [1], None),
        (0.0, None, "x" * 99 + "y", None, [2], None),
        (-0.0, None, "x" * 99 + "y", None, [2], None),
        (-0.0, "x" * 99 + "y", None, None, [2], None),
    ]
    df = make_df(
        spark,
        rows,
        "`odd. name` double, value string, count string, day date, list array<int>, void int",
    )
    profile_columns = [
        "column_name",
        "duplicate_rows",
        "null_count",
        "null_pct",
        "unknown_count",
        "distinct_count",
    ]
    assert_same_rows(
        collect_tuples(profiling.table_profile(df).select(*profile_columns)),
        [
            ("odd. name", 2, 2, 40.0, 0, 1),
            ("value", 2, 2, 40.0, 2, 2),
            ("count", 2, 1, 20.0, 0, 2),
            ("day", 2, 3, 60.0, 0, 1),
            ("list", 2, 0, 0.0, 0, 2),
            ("void", 2, 5, 100.0, 0, 0),
        ],
    )


@pytest.mark.parametrize(
    ("prior", "expected"),
    [
        (["a", None, "a", None], (0.5, 0.5, 0, 0, 0.0)),
        (["b", "c", "Unknown"], (1 / 3, 0.5, 1, 3, 1.0)),
        ([], (None, 0.5, 1, 0, None)),
    ],
)
def test_drift_of_equal_disjoint_and_empty_tables(spark, prior, expected):
    prior_df, current_df = (
        make_df(spark, [(value,) for value in values], "code string")
        for values in (prior, ["a", None])
    )
    assert collect_tuples(profiling.compute_drift(prior_df, current_df)) == [
        ("code", *expected)
    ]


def assert_close(estimated_rows, exact_rows):
    assert len(estimated_rows) == len(exact_rows)
    for estimated, exact in zip(
        sorted(estimated_rows), sorted(exact_rows), strict=True
    ):
        assert estimated[:2] == exact[:2]
        assert estimated[2:] == pytest.approx(exact[2:], rel=0.05, abs=2)


def test_cardinality_estimates_are_within_five_percent(spark, medium_data):
    exact_sql = with_ctes(
        "SELECT column_name, non_null_count, distinct_count FROM raw_columns"
    )
    estimates_df = inspection.approx_profile_cardinality(spark, medium_data)
    assert_close(
        collect_tuples(estimates_df),
        connect_duckdb(medium_data).sql(exact_sql).fetchall(),
    )


def test_cardinality_estimate_counts_empty_string_but_not_null(spark):
    df = make_df(spark, [("", None), ("", None)], "blank string, void string")
    assert collect_tuples(profiling.estimate_cardinality(df)) == [
        ("blank", 2, 1),
        ("void", 0, 0),
    ]


def test_people_estimates_are_within_five_percent(spark, medium_data):
    exact_sql = with_ctes("""
        SELECT added_year, n,
            (SELECT count(DISTINCT person) FROM credits WHERE credits.added_year = years.added_year),
            (SELECT count(DISTINCT person) FROM credits WHERE credits.added_year <= years.added_year)
        FROM years""")
    estimates_df = insights.approx_people_by_year(spark, medium_data)
    assert_close(
        collect_tuples(estimates_df),
        connect_duckdb(medium_data).sql(exact_sql).fetchall(),
    )
