"""Winnowing (Schleimer et al., 2003) as a prefilter that drops text that cannot contain a long duplicate substring.

Each byte window has an anchor (fingerprint): the hash of its lowest-ranked half-length substring, leftmost on ties.
Equal windows have equal anchors, so a window whose anchor is unique in the corpus cannot be a duplicate. The filter
has no false negatives, and shuffles about one anchor per quarter window of text, with many anchors packed per row.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from titlemill.llm import arrays
from titlemill.llm.bwt import WORD_BYTES, doubling_steps
from titlemill.session import shuffle_partitions

# An anchor's hash, the key of its text, and the span of the consecutive windows that selected it.
_ANCHOR = np.dtype([("hash", "<u8"), ("key", "<i8"), ("start", "<i4"), ("end", "<i4")])

# The lowest hash bit flags a known duplicate, which does not need to be co-located with matching anchors.
_REPEATED = np.uint64(1)

# Number of anchors a task holds in memory, on either side of the shuffle.
_PART_ANCHORS = 2**18

# Number of windows hashed per chunk, small enough to fit in the CPU cache.
_SWEEP_WINDOWS = 2**15

# Substrings are ranked by a prefix of this many bytes. Only those selected as anchors are hashed in full.
_RANKED_BYTES = 16
_MULTIPLIER = np.uint32(0x9E3779B1)


def find_candidate_spans(
    texts: DataFrame, total_bytes: int, window: int, local_bits: int | None = None
) -> DataFrame:
    """Return disjoint spans of ``texts`` (``key``, ``text``) that cover every duplicate run of ``window`` bytes.

    Each span has its text's ``key``, its ``start`` and ``end``, and its minimum anchor hash as ``anchor``.
    Texts whose keys differ only in the low ``local_bits`` bits, if set, form a group assumed to have no duplicates.
    """
    num_partitions = max(
        math.ceil(4 * total_bytes / window / _PART_ANCHORS),
        shuffle_partitions(texts.sparkSession),
    )

    def emit_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffered, count = [], 0
        for batch in batches:
            (data, offsets), keys = (
                arrays.flatten_bytes(batch["text"]),
                batch["key"].to_numpy(),
            )
            for chunk_start in range(0, len(data) - window + 1, _SWEEP_WINDOWS):
                buffered.append(
                    _select_anchors(data, offsets, keys, chunk_start, window)
                )
                count += len(buffered[-1])
                if count >= _PART_ANCHORS:
                    yield _partition_by_hash(
                        np.concatenate(buffered), num_partitions, local_bits
                    )
                    buffered, count = [], 0
        if buffered:
            yield _partition_by_hash(
                np.concatenate(buffered), num_partitions, local_bits
            )

    packed_schema = "part long, anchors binary"
    # Sort the input so that a task retried after executor loss assigns anchors to the same partitions.
    anchors_df = texts.sortWithinPartitions("key").mapInArrow(
        emit_anchors, packed_schema
    )
    duplicates_df = anchors_df.groupBy("part").applyInArrow(
        lambda part: _find_repeated_anchors(part, num_partitions, local_bits),
        packed_schema,
    )
    return duplicates_df.groupBy("part").applyInArrow(
        _merge_anchor_spans, "key long, start int, end int, anchor long"
    )


def _select_anchors(
    data: np.ndarray,
    offsets: np.ndarray,
    keys: np.ndarray,
    chunk_start: int,
    window: int,
) -> np.ndarray:
    """Select the anchors in one chunk of concatenated texts, skipping windows that cross a text boundary."""
    chunk = data[chunk_start : chunk_start + _SWEEP_WINDOWS + window - 1]
    substring_len = max(window // 2, WORD_BYTES)
    ranks = _window_hashes(chunk, min(substring_len, _RANKED_BYTES))[
        : len(chunk) - substring_len + 1
    ]

    position_bits = len(ranks).bit_length()
    rolling_min = (
        ranks.astype(np.uint32 if position_bits <= 16 else np.uint64, copy=False)
        << position_bits
    )
    rolling_min |= np.arange(len(ranks), dtype=rolling_min.dtype)
    for step in doubling_steps(1, window - substring_len + 1):
        rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
    starts = np.flatnonzero(arrays.flag_run_starts(rolling_min))
    positions = (rolling_min[starts] & (2**position_bits - 1)).astype(np.int64)

    words = np.ndarray(
        len(chunk) - WORD_BYTES + 1, dtype="<u8", buffer=chunk, strides=1
    )
    hashes = words[positions + (substring_len - WORD_BYTES)]
    for word_offset in range(0, substring_len - WORD_BYTES + 1, WORD_BYTES):
        hashes = arrays.combine_hashes(hashes, words[positions + word_offset])

    text_idx = np.searchsorted(offsets, chunk_start + positions, side="right") - 1
    anchors = np.empty(len(starts), dtype=_ANCHOR)
    anchors["hash"], anchors["key"] = hashes & ~_REPEATED, keys[text_idx]
    anchors["start"] = np.maximum(chunk_start + starts - offsets[text_idx], 0)
    ends = chunk_start + np.append(starts[1:], len(rolling_min)) + window - 1
    anchors["end"] = np.minimum(ends, offsets[text_idx + 1]) - offsets[text_idx]
    return anchors[anchors["end"] - anchors["start"] >= window]


def _window_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Compute a 16-bit hash of the ``length`` bytes at each offset. Narrow integers allow SIMD vectorization."""
    hashes = np.ndarray(len(data) - 3, dtype="<u4", buffer=data, strides=1).copy()
    for step in doubling_steps(4, length):
        mixed = hashes[:-step] * _MULTIPLIER
        mixed ^= mixed >> 15
        mixed += hashes[step:]
        hashes = mixed
    return hashes * _MULTIPLIER >> 16


def _duplicate_anchor_mask(anchors: np.ndarray, local_bits: int | None) -> np.ndarray:
    """Return a mask of the anchors with a duplicate outside their key group. ``anchors`` must be sorted by hash."""
    run_starts = arrays.flag_run_starts(anchors["hash"] | _REPEATED)
    is_duplicate = (
        ~run_starts
        if local_bits is None
        else ~run_starts & arrays.flag_run_starts(anchors["key"] >> local_bits)
    )
    run_ids = np.cumsum(run_starts) - 1
    run_has_duplicate = np.zeros(len(anchors), dtype=bool)
    run_has_duplicate[run_ids[is_duplicate | (anchors["hash"] & _REPEATED != 0)]] = True
    return run_has_duplicate[run_ids]


def _partition_by_hash(
    anchors: np.ndarray, num_partitions: int, local_bits: int | None
) -> pa.RecordBatch:
    """Partition anchors by hash. For known duplicates, all but one copy are spread across partitions to avoid skew."""
    anchors = anchors.take(np.argsort(anchors["hash"]))
    part = (anchors["hash"] >> np.uint64(16)).astype(np.int64)
    is_duplicate = _duplicate_anchor_mask(anchors, local_bits)
    extra_copy_idx = np.flatnonzero(
        is_duplicate & ~arrays.flag_run_starts(anchors["hash"])
    )
    anchors["hash"][is_duplicate] |= _REPEATED
    part[extra_copy_idx] += extra_copy_idx
    return _pack_anchors(anchors, part % num_partitions)


def _pack_anchors(anchors: np.ndarray, part: np.ndarray) -> pa.RecordBatch:
    order = np.argsort(part)
    starts = np.flatnonzero(arrays.flag_run_starts(part[order]))
    blobs = arrays.to_blobs(anchors.take(order), np.append(starts, len(anchors)))
    return pa.record_batch({"part": part[order[starts]], "anchors": blobs})


def _find_repeated_anchors(
    part: pa.Table, num_partitions: int, local_bits: int | None
) -> pa.Table:
    """Return the duplicate anchors in a partition, repartitioned by text key."""
    anchors = arrays.from_blobs(part["anchors"], _ANCHOR)[0]
    anchors = anchors.take(np.argsort(anchors["hash"]))
    duplicates = anchors[_duplicate_anchor_mask(anchors, local_bits)]
    return pa.table(_pack_anchors(duplicates, duplicates["key"] % num_partitions))


def _merge_anchor_spans(part: pa.Table) -> pa.Table:
    anchors = arrays.from_blobs(part["anchors"], _ANCHOR)[0]
    key_prefix = (
        pa.array(anchors["key"]).dictionary_encode().indices.to_numpy().astype(np.int64)
        << 32
    )
    order = np.argsort(key_prefix | anchors["start"])
    anchors = anchors.take(order)
    key_prefix = key_prefix[order]
    max_end = np.maximum.accumulate(key_prefix | anchors["end"])
    first_idx = np.flatnonzero(
        np.append(True, (key_prefix | anchors["start"])[1:] > max_end[:-1])
    )
    return pa.table(
        {
            "key": anchors["key"][first_idx],
            "start": anchors["start"][first_idx],
            "end": np.maximum.reduceat(anchors["end"], first_idx),
            "anchor": np.minimum.reduceat(anchors["hash"] | _REPEATED, first_idx).view(
                np.int64
            ),
        }
    )
