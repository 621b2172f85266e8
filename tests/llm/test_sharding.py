from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from titlemill.llm.sharding import assign_shards, jump_hash, rows_to_move
from titlemill.session import temporary_settings

from ..helpers import make_df, collect_tuples
from .corpus import assert_extra_columns_preserved, make_documents_df


def reference_jump_hash(key: int, num_shards: int) -> int:
    shard, next_shard = -1, 0
    while next_shard < num_shards:
        key = (key * 2862933555777941757 + 1) % 2**64
        shard = next_shard
        next_shard = int((next_shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


@given(st.lists(st.integers(-(2**63), 2**63 - 1)), st.integers(1, 2**31 - 1))
def test_vectorized_jump_hash_matches_scalar_reference(keys, num_shards):
    actual = jump_hash(np.array(keys, dtype=np.int64), num_shards)
    assert actual.tolist() == [reference_jump_hash(key, num_shards) for key in keys]


def test_jump_hash_is_balanced_and_moves_keys_only_to_new_shard():
    keys = np.arange(170_000)
    before = jump_hash(keys, 16)
    after = jump_hash(keys, 17)
    assert set(after[before != after]) == {16}
    assert np.bincount(after) == pytest.approx(10_000, rel=0.05)


def test_slots_are_contiguous_with_null_and_duplicate_keys(spark):
    rows = (
        [(key, f"text {key}") for key in range(-20, 200)]
        + [(7, "again")] * 100
        + [(None, None), (None, "")]
    )
    sharded_rows = assign_shards(make_documents_df(spark, rows), 4).collect()
    slots_by_shard = defaultdict(list)
    for row in sharded_rows:
        assert row.shard == reference_jump_hash(row.doc_id or 0, 4)
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert Counter(row[:2] for row in sharded_rows) == Counter(rows)
    assert_extra_columns_preserved(sharded_rows)


def test_slots_do_not_depend_on_partitioning(spark, no_broadcasts):
    df = make_df(spark, [(f"key {i}",) for i in range(300)], "name string")
    expected = collect_tuples(assign_shards(df.coalesce(1), 3, "name"))
    spark.conf.set("spark.sql.shuffle.partitions", 5)
    assert sorted(
        collect_tuples(assign_shards(df.repartition(2), 3, "name"))
    ) == sorted(expected)


def test_slot_assignment_distributes_skewed_key_across_tasks(spark):
    df = spark.range(0, 2000, 1, 1).selectExpr("'hot' AS host", "id")
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}
    ):
        sharded_rows = (
            assign_shards(df, 2, "host")
            .selectExpr("slot", "spark_partition_id()")
            .collect()
        )
    assert sorted(slot for slot, _ in sharded_rows) == list(range(2000))
    assert (
        max(Counter(partition_id for _, partition_id in sharded_rows).values()) < 1800
    )


def test_resharding_moves_rows_only_to_new_shards(spark):
    moved_rows = collect_tuples(rows_to_move(spark.range(0, 1000, 1, 1), 8, 10, "id"))
    assert {new_shard for _, _, new_shard in moved_rows} == {8, 9} and 150 < len(
        moved_rows
    ) < 250


def test_handles_empty_input_and_rejects_invalid_shard_count(spark):
    assert not assign_shards(make_documents_df(spark, []), 4).collect()
    with pytest.raises(ValueError, match="shards"):
        assign_shards(make_documents_df(spark, []), 0)
