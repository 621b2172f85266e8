"""Build training shards from raw documents: filter, deduplicate, decontaminate, mix and shard.

Each stage takes a SparkSession, the previous stage's output and the directory containing the other tables. All
stages but the last preserve the input columns. See each stage's operator for how it handles nulls, duplicate rows
and empty tables.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py TABLES_FOLDER OUTPUT_FOLDER
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from titlemill.llm.decontamination import Contamination
from titlemill.llm.mixing import mix_sources
from titlemill.llm.near_dedup import NearDuplicates
from titlemill.llm.plans import SHARDS, table, training_labels
from titlemill.llm.quality import fit_quality_model
from titlemill.llm.sharding import assign_shards
from titlemill.session import create_session
from titlemill.sources.scratch import BlobTable


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the labelled documents and drop the documents it rejects."""
    return fit_quality_model(docs, training_labels(spark, sf_dir)).keep_good(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (Jaccard similarity >= 0.8 on five-word shingles)."""
    return NearDuplicates(docs).deduplicated()


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that share ten consecutive words with a benchmark item."""
    return Contamination(docs, table(spark, sf_dir, "benchmark")).without_documents()


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Rebalance sources at the same total token count: downsample large ones and upsample small ones up to 2x."""
    return mix_sources(docs).rows


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign a ``shard`` and ``slot`` to every row."""
    return assign_shards(docs, SHARDS)


STAGES = [
    ("quality_classifier", filter_quality),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", decontaminate),
    ("source_mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on ``documents``, materializing each result in the shared directory for the next stage."""
    docs = table(spark, sf_dir, "documents")
    previous_table = None
    for name, stage in STAGES:
        stage_table = BlobTable(stage(spark, docs, sf_dir), name)
        if previous_table:
            previous_table.drop()
        docs = stage_table.rows
        previous_table = stage_table
    return docs


def main() -> None:
    """Run the pipeline and write the result as Parquet, partitioned by shard."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training shards."
    )
    parser.add_argument(
        "tables",
        help="folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="new folder for the shards")
    args = parser.parse_args()
    run(create_session(), args.tables).write.partitionBy("shard").parquet(args.output)


if __name__ == "__main__":
    main()
