"""Compaction of versioned tables, run separately from the streams that write to them."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_xor, count, xxhash64, zeroifnull

from titlemill.functions.columns import fingerprint
from titlemill.operators.frames import literal_rows
from titlemill.sources.versioned import VersionedTable

log = logging.getLogger(__name__)


def compact(table: VersionedTable) -> DataFrame:
    """Compact the table into one snapshot, verify its row count and checksum, then delete superseded files.

    Returns ``row_count``, ``checksum`` and ``files`` for each ``stage`` (before and after).
    """
    digest = xxhash64(fingerprint(*table.schema.names)).alias("_digest")
    before, after = (_collect_table_stats(df) for df in table.compact(digest))
    if (before["row_count"], before["checksum"]) != (
        after["row_count"],
        after["checksum"],
    ):
        raise OSError(
            f"compacting {table.folder} turned {before} into {after}; no file was dropped"
        )
    log.info("superseded folders: %s", table.drop_superseded())
    stages = [{"stage": "before", **before}, {"stage": "after", **after}]
    return literal_rows(
        table.spark, stages, "stage string, row_count long, checksum long, files long"
    )


def _collect_table_stats(df: DataFrame) -> dict[str, int]:
    checksum = zeroifnull(bit_xor("_digest"))
    totals = df.agg(count("*").alias("row_count"), checksum.alias("checksum")).first()
    return {**totals.asDict(), "files": len(df.inputFiles())}
