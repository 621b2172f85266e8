"""Scalability tests for physical plan shape and partition balance under data skew."""

import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lag, lead, row_number, spark_partition_id

from titlemill.catalog.profile import export_profile
from titlemill.operators import joins
from titlemill.operators.ordering import OrderedGroups, number_rows
from titlemill.plans import business, deliveries, inputs, preparation
from titlemill.session import temporary_settings
from titlemill.sources.scratch import SizedDataFrame, ScratchTable
from titlemill.sources.warehouse import Warehouse

from .helpers import assert_same_rows, get_physical_plan, collect_tuples

NUM_ROWS = 6000


@pytest.fixture(autouse=True)
def planned_as_for_large_data(spark):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
    }
    with temporary_settings(spark, settings):
        yield


@pytest.fixture
def skewed(spark):
    """Return a DataFrame in which half the rows share a hot key that sorts between the other keys."""
    key_expr = "if(id % 2 = 0, 'k5-hot', concat('k', id % 101)) AS key"
    return spark.range(NUM_ROWS).selectExpr(
        "id", key_expr, "nullif(id % 7, 0) AS value"
    )


def largest_partition_share(df):
    return (
        df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]
        / NUM_ROWS
    )


def test_cleaning_uses_one_shuffle_and_no_python_udfs(spark, small_data):
    plan = get_physical_plan(preparation.clean_titles(spark, small_data))
    assert plan.count("Exchange") == 1
    assert re.search(r"WindowGroupLimit .* Partial", plan)
    assert "Python" not in plan


def test_report_prunes_unused_columns(spark, small_data):
    report_df = business.rating_share(spark, small_data)
    report_df.collect()
    plan = get_physical_plan(report_df)
    assert set(re.findall(r"ReadSchema: (\S+)", plan)) == {
        "struct<ingest_seq:bigint,show_id:string,rating:string>"
    }
    assert re.search(
        r"ReusedExchange .*hashpartitioning\(rating", plan
    ), "the total must not scan the export again"


def test_added_year_filter_parses_each_date_once(spark, small_data):
    assert (
        get_physical_plan(business.analysis_per_year(spark, small_data)).count(
            "MMMM d, yyyy"
        )
        == 1
    )


def test_profile_scans_description_column_once(spark, small_data):
    scans = re.findall(
        r"ReadSchema: (\S+)",
        get_physical_plan(export_profile(inputs.load_export(spark, small_data))),
    )
    assert sum("description" in read_schema for read_schema in scans) == 1


def test_export_diff_shuffles_each_input_once(spark, small_data):
    assert (
        get_physical_plan(deliveries.export_diff(spark, small_data)).count("Exchange")
        == 2
    )


def test_subset_query_prunes_partitions_and_pushes_down_filters(
    spark, small_data, tmp_path
):
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.replace_titles(inputs.titles(spark, small_data))
    plan = get_physical_plan(warehouse.table("movies").filter("added_year = 2020"))
    assert re.search(r"PartitionFilters: \[.*= movies", plan)
    assert "EqualTo(added_year,2020)" in plan


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(skewed, how):
    lookup_df = skewed.filter("id < 40").selectExpr("key", "id AS other")
    salted_df = joins.salted_join(
        skewed, lookup_df, ["key"], "id", how, rows_per_salt=20
    )
    assert_same_rows(
        collect_tuples(salted_df), collect_tuples(skewed.join(lookup_df, "key", how))
    )


def test_salted_join_distributes_hot_key_across_partitions(skewed):
    lookup_df = skewed.select("key").distinct()
    assert largest_partition_share(skewed.join(lookup_df, "key")) > 0.5
    assert (
        largest_partition_share(
            joins.salted_join(skewed, lookup_df, ["key"], "id", rows_per_salt=20)
        )
        < 0.2
    )


def test_lookup_broadcasts_only_when_size_is_known_and_within_threshold(spark, skewed):
    def is_salted(table):
        return "_salt" in get_physical_plan(joins.lookup(skewed, table, ["key"], "id"))

    table = ScratchTable(skewed.select("key").distinct(), "keys")
    assert not is_salted(table)
    assert is_salted(SizedDataFrame(table.rows, None))
    with temporary_settings(spark, {joins.BROADCAST_SETTING: table.size_bytes - 1}):
        assert is_salted(table)


def test_join_does_not_reshuffle_presalted_side(spark, skewed):
    lookup_df = spark.range(1).selectExpr(
        "concat('k', id + 5, '-hot') AS key", "1 AS mark"
    )
    joined_df = joins.SaltedRows(skewed, ["key"], "id").join(lookup_df)
    assert get_physical_plan(joined_df).count("Exchange hashpartitioning") == 1
    assert joined_df.count() == skewed.filter("key = 'k5-hot'").count()


def test_number_rows_follows_global_order_with_balanced_partitions(skewed):
    order_by = ["value", "key", "id"]
    numbered_df = number_rows(skewed, order_by, "index")
    assert collect_tuples(numbered_df) == [
        (i, *row) for i, row in enumerate(collect_tuples(skewed.orderBy(*order_by)))
    ]
    assert largest_partition_share(numbered_df) < 0.2


@pytest.mark.parametrize("selection", ["true", "id NOT BETWEEN 900 AND 5000"])
def test_lag_and_lead_across_slices_match_window_functions(skewed, selection):
    groups = OrderedGroups(skewed, "key", ["id"])
    assert groups.rows.filter("key = 'k5-hot'").select("_slice").distinct().count() >= 4
    key_window = Window.partitionBy("key")
    ordered_window = key_window.orderBy("id")
    expected = skewed.filter(selection).select(
        "id",
        row_number().over(ordered_window),
        count("*").over(key_window),
        lag("value").over(ordered_window),
        lead("value").over(ordered_window),
    )
    actual = groups.with_neighbours(groups.rows.filter(selection), "value")
    assert_same_rows(
        collect_tuples(
            actual.select("id", "position", "group_size", "previous", "following")
        ),
        collect_tuples(expected),
    )
