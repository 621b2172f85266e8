"""Exact substring deduplication across a corpus, using merged Burrows-Wheeler transforms.

Suffix indexes are many times larger than their text, so two lossless filters reduce what is indexed. Text that
provably contains no duplicate is skipped (``winnowing``), and only the first of a set of identical documents is
included. The remaining passages are split into shards, and each shard is deduplicated by sorting its suffixes.
Text that may still be duplicated across shards is transformed, and those shards are merged (``interleave``) to find
the repeated intervals and their earliest rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    explode,
    inline,
    least,
    lit,
    make_valid_utf8,
    octet_length,
    sequence,
    sha2,
    struct,
    substr,
    transform,
    unhex,
    when,
    xxhash64,
)

from titlemill.llm import interleave, spans
from titlemill.llm.bwt import WORD_BYTES
from titlemill.llm.rows import annotate, document_key, join_findings, anti_join_findings
from titlemill.llm.winnowing import find_candidate_spans
from titlemill.operators.frames import union_all
from titlemill.operators.ranking import keep_first
from titlemill.sources.scratch import BlobTable, ScratchTable

MIN_BYTES = 100

# Long spans are split into overlapping passages. The stride is this multiple of the window size.
_STARTS_PER_PASSAGE = 20


def remove_repeated_strings(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    shard_bytes: int | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove every UTF-8 byte covered by a substring of ``min_bytes`` bytes that also occurs earlier.

    An earlier occurrence has a smaller id, or a smaller offset in the same text. Occurrences may overlap, never cross
    documents, and are matched against the original input rather than the text left after removal.

    Adds ``n_bytes``, ``n_removed``, the merged ``removed_spans`` and ``kept_bytes``. The text is replaced by the kept
    bytes, with U+FFFD for any partially removed character. A null text stays null and has zero bytes. Rows with the
    same id and text are one document and get the same result; different texts with the same id are ordered by hash.
    Rows with a null id are excluded from deduplication.
    """
    if min_bytes < WORD_BYTES:
        raise ValueError(f"min_bytes must be at least {WORD_BYTES}, not {min_bytes}")
    doc_key = document_key(id_column, text_column)
    text = col(text_column)
    eligible_docs = docs.filter(
        col(id_column).isNotNull() & (octet_length(text) >= min_bytes)
    )
    texts = eligible_docs.select(doc_key.alias("doc"), text.alias("text"))

    hashed_docs = texts.select(
        "doc",
        octet_length("text").alias("end"),
        unhex(sha2("text", 256)).alias("digest"),
    )
    digests = ScratchTable(hashed_docs, "digests", total=F.sum("end"))
    canonical_docs = digests.rows.groupBy("digest").agg(F.min("doc").alias("doc"))
    doc_lengths = digests.rows.groupBy("doc").agg(F.max("end").alias("end"))
    duplicate_doc_spans = doc_lengths.join(canonical_docs, "doc", "left_anti").select(
        "doc", lit(0).alias("start"), "end"
    )
    duplicate_docs = ScratchTable(duplicate_doc_spans, "copies")
    canonical_texts = anti_join_findings(
        texts, col("doc"), duplicate_docs.select("doc")
    )

    keyed_texts = canonical_texts.select(xxhash64("doc").alias("key"), "text")
    candidate_spans = find_candidate_spans(
        keyed_texts, digests.measures["total"] or 0, min_bytes
    )
    passages, total_bytes = _store_passages(
        _passages(texts, xxhash64("doc"), candidate_spans, min_bytes), "passages"
    )
    shard_results, total_bytes = _store_passages(
        interleave.find_duplicates_within_shards(
            passages.rows, total_bytes, min_bytes, shard_bytes
        ),
        "settled",
    )
    passages.drop()
    cross_shard_passages, total_bytes = _store_passages(
        _cross_shard_candidates(
            shard_results.rows.dropna(subset="bytes"), total_bytes, min_bytes
        ),
        "passages",
    )
    within_shard_spans = shard_results.rows.filter(col("bytes").isNull()).drop(
        "key", "bytes"
    )
    cross_shard_spans = interleave.repeated_spans(
        cross_shard_passages.rows, total_bytes, min_bytes, shard_bytes
    )
    duplicate_spans = union_all(
        [within_shard_spans, cross_shard_spans, duplicate_docs.rows]
    )
    removals = ScratchTable(spans.merge_spans(duplicate_spans, "doc"), "removals")
    for table in (digests, duplicate_docs, shard_results, cross_shard_passages):
        table.drop()

    def build_columns(finding: Column) -> dict[str, Column]:
        num_bytes = coalesce(octet_length(text), lit(0))
        removed_spans = spans.spans_or_empty(finding["spans"])
        deduplicated_text = when(finding.isNull(), text).otherwise(
            _remove_byte_spans(text, removed_spans)
        )
        return {
            text_column: make_valid_utf8(deduplicated_text),
            "n_bytes": num_bytes.cast("long"),
            "n_removed": spans.covered(removed_spans),
            "removed_spans": removed_spans,
            "kept_bytes": coalesce(deduplicated_text, lit("")).cast("binary"),
        }

    return annotate(docs, doc_key, removals, build_columns)


def _store_passages(passages: DataFrame, label: str) -> tuple[BlobTable, int]:
    table = BlobTable(passages, label, total=F.sum(octet_length("bytes")))
    return table, table.measures["total"] or 0


def _cross_shard_candidates(
    passages: DataFrame, total_bytes: int, window_bytes: int
) -> DataFrame:
    """Return the passage segments that remain after per-shard deduplication and may also occur in another shard."""
    texts = passages.select(
        struct("doc", "start").alias("doc"), "key", col("bytes").alias("text")
    )
    candidate_spans = find_candidate_spans(
        texts.drop("doc"), total_bytes, window_bytes, interleave.PASSAGE_BITS
    )
    segments = _passages(texts, col("key"), candidate_spans, window_bytes)
    doc_offsets = [
        (col("doc.start") + col(name)).alias(name) for name in ("start", "end")
    ]
    return segments.select("doc.doc", *doc_offsets, "anchor", "bytes")


def _passages(
    texts: DataFrame, join_key: Column, candidate_spans: DataFrame, window_bytes: int
) -> DataFrame:
    """Split ``candidate_spans`` into bounded-length passages that cover each window once, even for duplicate rows."""
    grouped_spans = candidate_spans.groupBy("key")
    spans_by_key = ScratchTable(
        grouped_spans.agg(
            collect_list(struct("start", "end", "anchor")).alias("spans")
        ),
        "spans",
    )
    joined = join_findings(texts, join_key, spans_by_key, "found")
    texts_with_spans = joined.select("doc", "found.spans", col("text").cast("binary"))
    stride = _STARTS_PER_PASSAGE * window_bytes
    start = col("start")
    end = least("end", octet_length("text"))
    exploded_spans = (
        texts_with_spans.select("doc", "text", inline("spans"))
        .withColumn("end", end)
        .filter(end - start >= window_bytes)
    )
    passage_bounds = exploded_spans.withColumn(
        "start", explode(sequence(start, end - window_bytes, lit(stride)))
    )
    passage_bounds = passage_bounds.withColumn(
        "end", least(end, start + (stride + window_bytes - 1))
    )
    passages = passage_bounds.select(
        "doc",
        "start",
        "end",
        "anchor",
        substr("text", start + 1, end - start).alias("bytes"),
    )
    return keep_first(passages, ["doc", "start"], ["end"])


def _remove_byte_spans(text: Column, removed_spans: Column) -> Column:
    """Remove the byte spans from ``text``. The resulting string may not be valid UTF-8."""

    def concat_gaps(data: Column) -> Column:
        gaps = spans.gaps(removed_spans, octet_length(data))
        slices = transform(
            gaps, lambda gap: substr(data, gap["position"], gap["size"]).cast("string")
        )
        return array_join(slices, "")

    # Bind the bytes to a lambda argument so they are copied once instead of once per gap.
    return transform(array(text.cast("binary")), concat_gaps)[0]
