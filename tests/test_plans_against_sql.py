"""Compare each plan with its independent DuckDB reference query on sample, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from titlemill.operators.joins import BROADCAST_SETTING
from titlemill.plans.cross_check import duckdb_sql
from titlemill.plans.listing import all_plans

from . import awkward
from .helpers import assert_matches_sql

PLANS_WITH_SQL = {name: plan for name, plan in all_plans().items() if duckdb_sql(plan)}
CASES = [("delivered", name) for name in PLANS_WITH_SQL] + [
    (tables, name)
    for tables in ("awkward", "empty")
    for name in PLANS_WITH_SQL
    if name != "profile_tables"
]

# Run the edge-case tables with adversarial session settings that also force the large-data code paths.
ADVERSARIAL_SPARK_CONF = {
    BROADCAST_SETTING: "-1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "3",
    "spark.sql.session.timeZone": "America/Santiago",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


@pytest.fixture(scope="module")
def comparisons(request, spark, small_data, tmp_path_factory):
    """Yield a future for each selected case.

    Cases spend most of their time waiting, so they run concurrently in separate Spark sessions.
    """
    data_dirs = {
        "delivered": small_data,
        **{name: tmp_path_factory.mktemp(name) for name in ("awkward", "empty")},
    }
    awkward.write_edge_case_inputs(data_dirs["awkward"])
    awkward.write_empty_inputs(data_dirs["empty"])

    def compare(tables: str, name: str) -> None:
        session = spark.newSession()
        for key, value in ADVERSARIAL_SPARK_CONF.items() if tables == "awkward" else ():
            session.conf.set(key, value)
        assert_matches_sql(
            PLANS_WITH_SQL[name](session, str(data_dirs[tables])),
            PLANS_WITH_SQL[name],
            data_dirs[tables],
        )

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    yield {
        (case["tables"], case["name"]): pool.submit(compare, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("tables", "name"), CASES)
def test_plan_matches_reference_sql(comparisons, tables, name):
    comparisons[tables, name].result()
