"""Corpus operators configured with production parameters, each taking a SparkSession and a data directory.

The directory contains ``documents`` (doc_id, text, source), ``labels`` (doc_id, quality), ``benchmark`` (item_id,
text), ``pages`` (page_id, url, html) and ``embeddings`` (vec_id, embedding), each stored as ``<name>.parquet``.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    crc32,
    floor,
    lit,
    octet_length,
    sha2,
    size,
    sort_array,
    transform,
    when,
)

from titlemill.llm.decontamination import Contamination
from titlemill.llm.licenses import scan_licenses
from titlemill.llm.line_dedup import remove_aligned_blocks
from titlemill.llm.mixing import mix_sources
from titlemill.llm.near_dedup import NearDuplicates
from titlemill.llm.quality import KEEP_THRESHOLD, fit_quality_model
from titlemill.llm.sharding import assign_shards, shard_id
from titlemill.llm.shingles import MinHash
from titlemill.llm.substring_dedup import remove_repeated_strings
from titlemill.llm.url_filter import ALLOW, BLOCK, Rule, classify_urls, rule_table
from titlemill.llm.vector_search import VectorApproximationIndex
from titlemill.llm.words import WHITE_SPACE, word_count
from titlemill.sources.tables import read_table

SHARDS = 16
URL_RULES = (
    Rule(BLOCK, "net", "/"),
    Rule(ALLOW, "example.net", "/en/"),
    Rule(BLOCK, "example.com", "/de/"),
    Rule(ALLOW, "org", "/fr/"),
)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return read_table(spark, f"{data_dir}/{name}.parquet")


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training labels, excluding the 20% held out to evaluate the classifier."""
    return table(spark, data_dir, "labels").filter(~_is_held_out())


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string")) % 5 == 0


def shard_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard, slot, size and checksum, and its shard if one more shard were added."""
    text = coalesce("text", lit(""))
    docs = table(spark, data_dir, "documents").select(
        "doc_id",
        (octet_length(text).cast("long") + 1).alias("size"),
        crc32(text).alias("text_crc32"),
        lit("key").alias("law"),
    )
    return assign_shards(docs, SHARDS, shuffle_by=()).withColumn(
        "grown_shard", shard_id(docs, "doc_id", SHARDS + 1)
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked, by a directly matching rule or one inherited from an alias."""
    classified = classify_urls(
        table(spark, data_dir, "pages"), rule_table(spark, URL_RULES)
    )
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "inherited_rule"
    )


def aligned_line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove the blocks of lines that each document shares with an earlier one."""
    cleaned = remove_aligned_blocks(table(spark, data_dir, "documents"))
    n_blocks = size("removed_spans").cast("long")
    n_partners = size("aligned_with").cast("long")
    with_counts = cleaned.withColumns({"n_blocks": n_blocks, "n_partners": n_partners})
    return with_counts.select(
        "doc_id", "text", "n_lines", "n_removed", "n_blocks", "n_partners"
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 inner-product matches for every 20th embedding, with components quantized to steps of 1/64."""
    quantized = transform(
        "embedding", lambda x: when(F.abs(x) < math.inf, floor(64 * x.cast("double")))
    )
    vectors = table(spark, data_dir, "embeddings").select(
        "vec_id", quantized.alias("embedding")
    )
    return VectorApproximationIndex(vectors).search(
        vectors.filter(col("vec_id") % 20 == 0), k=20
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words covered by benchmark n-grams, and a digest of the matching item ids."""
    report = Contamination(
        table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark")
    ).report()
    item_ids = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return report.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids, 256).alias("items_sha256"),
        "contaminated",
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license phrase matches (the base columns), license labels and best template coverage."""
    return scan_licenses(
        table(spark, data_dir, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        "n_words",
        size("phrases").cast("long").alias("n_base"),
        array_min("phrases.start").alias("first_word"),
        array_max("phrases.start").alias("last_word"),
        array_join(sort_array(array_distinct("phrases.label")), ",").alias(
            "base_labels"
        ),
        array_join("labels", ",").alias("labels"),
        "score",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality, its predicted class and its holdout flag."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    scored = fit_quality_model(docs, training_labels(spark, data_dir)).score(docs)
    predicted = (col("score") >= KEEP_THRESHOLD).cast("int")
    return scored.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group at a shingle similarity threshold of 0.85, and whether to keep it."""
    return NearDuplicates(
        table(spark, data_dir, "documents"), MinHash(threshold=0.85)
    ).components()


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the temperature-sampled training schedule: one row per sample with its token count, epoch and position."""
    schedule = mix_sources(table(spark, data_dir, "documents")).schedule
    n_tokens = word_count(col("text"), WHITE_SPACE)
    return schedule.select(
        "doc_id", "source", n_tokens.alias("n_tokens"), "epoch", "position"
    )


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document duplicates earlier 100-byte substrings, with a digest of the remaining bytes."""
    return remove_repeated_strings(table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )
