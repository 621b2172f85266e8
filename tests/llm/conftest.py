import pytest

from titlemill.operators.joins import BROADCAST_SETTING
from titlemill.session import temporary_settings


@pytest.fixture(autouse=True)
def few_partitions(spark):
    with temporary_settings(spark, {"spark.sql.shuffle.partitions": 2}):
        yield


@pytest.fixture
def no_broadcasts(spark):
    """Disable broadcast joins to exercise the plans used when both sides are large."""
    with temporary_settings(
        spark, {BROADCAST_SETTING: -1, "spark.sql.autoBroadcastJoinThreshold": -1}
    ):
        yield
