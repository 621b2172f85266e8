import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id

from titlemill.llm.rows import annotate, document_key, anti_join_findings
from titlemill.session import temporary_settings
from titlemill.sources.scratch import SizedDataFrame

from ..helpers import assert_same_rows, get_physical_plan, collect_tuples
from .corpus import assert_extra_columns_preserved, make_documents_df


@pytest.fixture
def key(spark):
    return document_key("doc_id", "text")


def note(found):
    return {"note": found["note"]}


@pytest.mark.parametrize("size_bytes", [100, None], ids=["broadcast", "shuffled"])
def test_findings_join_matches_null_and_duplicate_rows_and_preserves_columns(
    spark, key, size_bytes
):
    matched = [(1, "a"), (None, None)]
    unmatched = [(1, "b"), (2, "a"), (None, "")]
    docs_df = make_documents_df(spark, matched * 2 + unmatched).withColumns(
        {"key": lit(7), "c0": lit(8)}
    )
    findings = SizedDataFrame(
        make_documents_df(spark, matched).select(
            key.alias("doc"), lit("seen").alias("note")
        ),
        size_bytes,
    )

    rows = annotate(docs_df, key, findings, note).collect()
    expected = [(*doc, "seen") for doc in matched * 2] + [
        (*doc, None) for doc in unmatched
    ]
    assert_same_rows([(row.doc_id, row.text, row.note) for row in rows], expected)
    assert {(row.key, row.c0) for row in rows} == {(7, 8)}
    assert_extra_columns_preserved(rows)

    unmatched_df = anti_join_findings(docs_df, key, findings)
    assert unmatched_df.columns == docs_df.columns
    assert_same_rows(collect_tuples(unmatched_df.select("doc_id", "text")), unmatched)


def test_skewed_join_key_is_distributed_across_tasks(spark, key, no_broadcasts):
    docs_df = spark.range(0, 600_000, 1, 24).selectExpr(
        "if(id % 3 = 0, 0, id) AS doc_id", "'same' AS text"
    )
    findings = SizedDataFrame(
        docs_df.limit(1).select(key.alias("doc"), lit("hot").alias("note")), None
    )
    settings = {"spark.sql.adaptive.enabled": False, "spark.sql.shuffle.partitions": 16}
    with temporary_settings(spark, settings):
        counts_df = (
            annotate(docs_df, key, findings, note)
            .groupBy(spark_partition_id())
            .agg(F.count("note"))
        )
        matches_per_task = [count for _, count in collect_tuples(counts_df)]
    assert sum(matches_per_task) == 200_000 and max(matches_per_task) < 100_000


def test_shuffle_join_prunes_unused_columns(spark, small_data, no_broadcasts):
    pages_df = spark.read.parquet(f"{small_data}/pages.parquet")
    findings = SizedDataFrame(
        pages_df.select("url", lit("seen").alias("note")).distinct(), None
    )
    assert "html" not in get_physical_plan(
        annotate(pages_df, col("url"), findings, note).select("page_id", "note")
    )
