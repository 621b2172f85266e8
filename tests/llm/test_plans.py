"""Integration tests for the plans and the corpus pipeline on the sample tables."""

import hashlib
import zlib
from collections import defaultdict

import pytest

import corpus_pipeline
from titlemill.llm import plans
from titlemill.llm.cross_check import get_duckdb_sql

from ..helpers import (
    assert_matches_statement,
    assert_same_rows,
    connect_duckdb,
    make_df,
    collect_tuples,
)
from .corpus import assert_extra_columns_preserved, with_conflicting_columns
from .test_substring_dedup import brute_force_substring_dedup


def sample(data_dir: str, statement: str) -> list[tuple]:
    with connect_duckdb(data_dir) as connection:
        return connection.sql(statement).fetchall()


@pytest.mark.parametrize(
    "plan",
    [plans.nearest_vectors, plans.benchmark_overlap, plans.near_duplicate_groups],
)
def test_plan_matches_reference_sql(spark, medium_data, plan):
    assert_matches_statement(
        plan(spark, medium_data), get_duckdb_sql(plan), medium_data
    )


def test_repeated_strings_match_brute_force(spark, small_data):
    docs = sample(small_data, "SELECT doc_id, text FROM documents")
    expected = [
        (
            doc_id,
            size,
            num_removed,
            len(spans),
            hashlib.sha256(remaining_bytes).hexdigest(),
        )
        for doc_id, (
            size,
            num_removed,
            spans,
            remaining_bytes,
        ) in brute_force_substring_dedup(docs, 100).items()
    ]
    assert_same_rows(
        collect_tuples(plans.repeated_strings(spark, small_data)), expected
    )


def test_shard_assignment_reports_document_size_and_checksum(spark, small_data):
    docs = sample(small_data, "SELECT doc_id, encode(text) FROM documents")
    rows = plans.shard_assignment(spark, small_data).collect()
    assert_same_rows(
        [row[:3] for row in rows],
        [(doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in docs],
    )
    assert all(row.grown_shard in (row.shard, plans.SHARDS) for row in rows)


def test_quality_model_beats_majority_baseline_on_held_out_labels(spark, medium_data):
    labels = dict(sample(medium_data, "SELECT doc_id, quality FROM labels"))
    scored_rows = plans.quality_scores(spark, medium_data).collect()
    held_out = [row for row in scored_rows if row.held_out and row.doc_id in labels]
    num_errors = sum(row.predicted != labels[row.doc_id] for row in held_out)
    assert num_errors <= sum(labels[row.doc_id] == 0 for row in held_out) / 2


def test_pipeline_outputs_clean_deduplicated_documents_with_contiguous_slots(
    spark, medium_data
):
    result_df = corpus_pipeline.run(spark, medium_data)
    assert result_df.columns == [
        *plans.table(spark, medium_data, "documents").columns,
        "shard",
        "slot",
    ]
    rows = result_df.collect()
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert len(slots_by_shard) == plans.SHARDS and all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )

    output_ids = {row.doc_id for row in rows}
    groups = {
        row[0]: row[2]
        for row in sample(medium_data, get_duckdb_sql(plans.near_duplicate_groups))
    }
    assert (
        len({groups[doc_id] for doc_id in output_ids})
        == len(output_ids)
        > len(groups) / 2
    )
    assert not output_ids & {
        row[0]
        for row in sample(medium_data, get_duckdb_sql(plans.benchmark_overlap))
        if row[-1]
    }
    labels = [
        label
        for doc_id, label in sample(medium_data, "SELECT doc_id, quality FROM labels")
        if doc_id in output_ids
    ]
    assert sum(labels) > 0.93 * len(labels)


def test_stages_handle_empty_table(spark, small_data):
    docs_df = plans.table(spark, small_data, "documents").limit(0)
    assert not any(
        stage(spark, docs_df, small_data).collect()
        for _, stage in corpus_pipeline.STAGES
    )


def test_stages_handle_nulls_duplicates_long_texts_and_conflicting_columns(
    spark, small_data
):
    high_quality_sql = "SELECT text FROM documents JOIN labels USING (doc_id) WHERE quality = 1 ORDER BY n_chars LIMIT 2"
    (text,), (other_text,) = sample(small_data, high_quality_sql)
    rows = [
        (-1, text, "a"),
        (-1, text, "a"),
        (-2, None, "a"),
        (-3, "", None),
        (None, f"{other_text} " * 20_000, None),
    ]
    docs_df = with_conflicting_columns(
        make_df(spark, rows, "doc_id long, text string, source string").coalesce(1)
    )
    rows_by_stage = {}
    for name, stage in corpus_pipeline.STAGES:
        result_df = stage(spark, docs_df, small_data)
        assert result_df.columns == docs_df.columns + ["shard", "slot"] * (
            name == "sharding"
        )
        rows_by_stage[name] = result_df.collect()
        assert rows_by_stage[name] and {row[:3] for row in rows_by_stage[name]} <= set(
            rows
        )
        assert_extra_columns_preserved(rows_by_stage[name])
    assert [
        len(rows_by_stage[name])
        for name in ("quality_classifier", "near_dedup", "sharding")
    ] == [5, 4, 5]
