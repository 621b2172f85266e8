"""Merge per-shard Burrows-Wheeler transforms (BWTs) by iteratively refining their interleave.

Implements Holt and McMillan (2014), with longest common prefixes (LCPs) as in Egidi and Manzini (2017). After the
pass for depth h, the rows of all shards are ordered by their first h bytes and grouped into blocks with an LCP of
at least h. A row's position in its block is derived from the block of a later row of the same text, found through
the BWT. Row order within a shard never changes, and no suffix is sorted or compared again. A block whose rows all
come from one shard is resolved, since that shard's LCPs are already known, and is skipped in later passes. The
blocks that remain at full depth are the intervals duplicated across shards.

Three changes adapt the algorithm to a cluster. First, each pass costs a shuffle, so it looks up to h bytes ahead
instead of one. Second, the interleave stays distributed: each shard stores the block ids of its own rows, and tasks
merge ranges of blocks. Third, a single entry represents all of a shard's rows in a block, so a frequent passage
costs only one entry per shard.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    monotonically_increasing_id,
    octet_length,
    struct,
)
from pyspark.sql.pandas.group_ops import PandasCogroupedOps

from titlemill.llm import arrays, bwt
from titlemill.operators.joins import repartition_for_fanout
from titlemill.session import shuffle_partitions
from titlemill.sources.scratch import BlobTable

# Small shards fit in the CPU cache, while large ones send longer runs to each range. As a trade-off, the default
# shard size scales with the square root of the total size, clamped to these bounds.
MIN_SHARD_BYTES, MAX_SHARD_BYTES = 2**16, 2**21

# Shards that are not merged emit no runs, so they stay small regardless of the total size.
_SINGLE_SHARD_BYTES = 2**17

# Key layout for unmerged shards: the low bits hold the passage index, the next bits the shard index within the task.
PASSAGE_BITS, _SHARD_BITS = 16, 24

# Caps the sample of range boundaries collected to the driver. Past this limit, ranges get larger instead.
MAX_RANGES = 2**20
_SAMPLES_PER_RANGE = 4

# An entry holds the block ids of a run of rows and of their lookahead rows, big-endian so bytes sort numerically.
# The last pass appends the id of the run's earliest passage, so a block's earliest entry sorts first.
_NUMBER_DTYPE = np.dtype(">u8")
_KEY_DTYPE = np.dtype(f"S{2 * _NUMBER_DTYPE.itemsize}")

# An entry's merge result: 2 * its new block id within the range, plus 1 if it is the block's first entry.
_MERGE_RESULT_DTYPE = np.dtype("<u4")
_RESOLVED = 0

# Shard columns carried through all passes, and those recomputed for each pass.
_PERSISTENT_COLUMNS = ("shard", "places", "size", "transform", "repeats")
_PASS_COLUMNS = (
    "asking binary, heads binary, entries binary, samples binary, positions binary"
)


def find_duplicates_within_shards(
    passages: DataFrame,
    total_bytes: int,
    min_bytes: int,
    shard_bytes: int | None = None,
) -> DataFrame:
    """Deduplicate substrings within each shard, returning ``doc``, ``start``, ``end``, ``key`` and ``bytes``.

    Rows with null ``bytes`` are spans of substrings that also occur earlier in the same shard. The remaining rows
    are passages containing all other substrings, and therefore the first occurrence of each. The bits of ``key``
    above the lowest ``PASSAGE_BITS`` hold the shard id. See ``repeated_spans`` for the arguments.
    """
    shard_bytes = shard_bytes or _SINGLE_SHARD_BYTES

    def deduplicate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        shards = (
            batch[chunk]
            for batch in batches
            for chunk in arrays.iter_chunk_slices(batch["bytes"], shard_bytes)
        )
        for shard_id, shard in enumerate(
            shards, start=TaskContext.get().partitionId() << _SHARD_BITS
        ):
            yield from _deduplicate_shard(shard.sort_by("number"), shard_id, min_bytes)

    partitioned = passages.repartitionByRange(
        _tasks(passages, total_bytes, shard_bytes), "anchor", "doc", "start"
    )
    numbered = partitioned.sortWithinPartitions("doc", "start").withColumn(
        "number", monotonically_increasing_id()
    )
    schema = numbered.select(
        "doc", "start", "end", col("number").alias("key"), "bytes"
    ).schema.simpleString()
    return numbered.sortWithinPartitions("anchor", "number").mapInArrow(
        deduplicate_partition, schema
    )


def repeated_spans(
    passages: DataFrame,
    total_bytes: int,
    min_bytes: int,
    shard_bytes: int | None = None,
) -> DataFrame:
    """Return the spans (``doc``, ``start``, ``end``) covered by substrings of ``min_bytes`` that also occur earlier.

    ``passages`` has those three columns plus each span's ``bytes``, totalling ``total_bytes``. A substring occurrence
    must not belong to more than one passage. Occurrences are ordered by ``doc``, then by offset. Passages with the
    same ``anchor`` are co-located in one shard where they fit, which resolves most blocks in the first pass.
    """
    shard_bytes = shard_bytes or min(
        max(16 * math.isqrt(total_bytes), MIN_SHARD_BYTES), MAX_SHARD_BYTES
    )
    steps = list(bwt.doubling_steps(bwt.WORD_BYTES, min_bytes)) or [0]

    def build_next_pass(max_entries: int) -> _MergePass:
        range_entries = max(2 * shard_bytes, max_entries // MAX_RANGES)
        return _MergePass(
            steps.pop(0),
            not steps,
            math.ceil(range_entries / _SAMPLES_PER_RANGE),
            min_bytes,
            shard_bytes,
        )

    location = struct(
        monotonically_increasing_id().alias("number"), "doc", "start", "end"
    )
    numbered = BlobTable(
        passages.orderBy("doc", "start").select(
            location.alias("place"), "anchor", "bytes"
        ),
        "numbered",
    )
    num_partitions = _tasks(passages, total_bytes, shard_bytes)
    sort_keys = ["anchor", "place.number"]
    partitioned = numbered.rows.repartitionByRange(
        num_partitions, *sort_keys
    ).sortWithinPartitions(*sort_keys)
    location_type = numbered.rows.schema["place"].dataType.simpleString()
    schema = f"shard long, places array<{location_type}>, size long, transform binary, repeats binary, {_PASS_COLUMNS}"

    merge_pass = build_next_pass(total_bytes)
    shards = _materialize_shards(partitioned.mapInArrow(merge_pass.transform, schema))
    numbered.drop()
    results = _merge_shard_entries(shards.rows, merge_pass)
    while steps:
        merge_pass = build_next_pass(shards.measures["entries"] or 0)
        refined = _materialize_shards(
            _cogroup_by_shard(shards.rows, results.rows).applyInArrow(
                merge_pass.refiner(), schema
            )
        )
        results.drop()
        shards.drop()
        shards = refined
        results = _merge_shard_entries(refined.rows, merge_pass)
    cogrouped = _cogroup_by_shard(shards.rows.drop("transform"), results.rows)
    span_schema = passages.select("doc", "start", "end").schema.simpleString()
    return cogrouped.applyInArrow(
        lambda shard, merged: _find_duplicate_spans(shard, merged, min_bytes),
        span_schema,
    )


def _tasks(passages: DataFrame, total_bytes: int, shard_bytes: int) -> int:
    shard_count = math.ceil(total_bytes / shard_bytes) or 1
    return max(
        min(shard_count, shuffle_partitions(passages.sparkSession)), shard_count // 64
    )


def _deduplicate_shard(
    passages: pa.RecordBatch, shard: int, min_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield a shard's duplicate spans, then the retained parts of its passages. ``passages`` must be sorted."""
    data, offsets = arrays.flatten_bytes(passages["bytes"])
    is_duplicate = bwt.flag_repeated_starts(data, offsets, min_bytes)
    is_valid_start = (
        np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(data)) >= min_bytes
    )
    for mask, is_retained in (
        (is_duplicate, False),
        (is_valid_start & ~is_duplicate, True),
    ):
        starts, run_ends = (
            np.flatnonzero(np.diff(mask, prepend=False, append=False)).reshape(-1, 2).T
        )
        ends = run_ends - 1 + min_bytes
        # Merge overlapping spans so the retained output is never larger than the input.
        overlapping = np.flatnonzero(starts[1:] < ends[:-1])
        starts, ends = np.delete(starts, overlapping + 1), np.delete(ends, overlapping)
        passage_idx = np.searchsorted(offsets, starts, side="right") - 1
        shift = passages["start"].to_numpy()[passage_idx] - offsets[passage_idx]
        spans = {
            "start": (starts + shift).astype(np.int32),
            "end": (ends + shift).astype(np.int32),
        }
        spans["key"] = shard << PASSAGE_BITS | np.arange(len(starts)) % 2**PASSAGE_BITS
        blobs = [
            data[start:end].tobytes() if is_retained else None
            for start, end in zip(starts, ends, strict=True)
        ]
        yield pa.record_batch(
            {
                "doc": passages["doc"].take(passage_idx),
                **spans,
                "bytes": pa.array(blobs, pa.binary()),
            }
        )


def _materialize_shards(shards: DataFrame) -> BlobTable:
    return BlobTable(
        shards,
        "interleave",
        entries=ceil(F.sum(octet_length("entries")) / _KEY_DTYPE.itemsize),
    )


def _merge_shard_entries(shards: DataFrame, merge_pass: _MergePass) -> BlobTable:
    """Range-partition and merge the shards' entries, storing the results as ``answers`` per ``shard`` and ``range``."""
    samples = (
        shards.select("samples").where(octet_length("samples") > 0).toArrow()["samples"]
    )
    boundaries = np.unique(
        np.sort(arrays.from_blobs(samples, _KEY_DTYPE)[0])[
            _SAMPLES_PER_RANGE::_SAMPLES_PER_RANGE
        ]
    )
    runs = shards.select("shard", "entries").mapInArrow(
        lambda batches: merge_pass.cut_into_ranges(batches, boundaries),
        "range long, shard long, run binary",
    )
    ranges = repartition_for_fanout(runs, "range").groupBy("range")
    merged = ranges.applyInArrow(
        lambda rows: merge_pass.merge_range(rows),
        "range long, shard long, answers binary",
    )
    return BlobTable(merged, "answers")


def _cogroup_by_shard(shards: DataFrame, results: DataFrame) -> PandasCogroupedOps:
    left, right = (
        repartition_for_fanout(df, "shard").groupBy("shard")
        for df in (shards.drop("entries", "samples"), results)
    )
    return left.cogroup(right)


@dataclass(frozen=True)
class _MergePass:
    """Executor-side logic for one merge pass, which extends the compared prefix by ``step`` bytes."""

    step: int
    is_last: bool
    sample_stride: int
    min_bytes: int
    shard_bytes: int

    @property
    def entry(self) -> np.dtype:
        return np.dtype(
            f"S{_KEY_DTYPE.itemsize + self.is_last * _NUMBER_DTYPE.itemsize}"
        )

    def transform(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Split passages into shards, then build each shard's BWT and first-pass entries."""
        for batch in batches:
            for chunk in arrays.iter_chunk_slices(batch["bytes"], self.shard_bytes):
                passages = batch[chunk].take(
                    np.argsort(batch["place"].field("number")[chunk])
                )
                places = passages["place"]
                symbols, is_duplicate = bwt.transform(
                    *arrays.flatten_bytes(passages["bytes"]), self.min_bytes
                )
                index = bwt.BwtIndex(symbols)
                yield pa.record_batch(
                    {
                        "shard": places.field("number")[:1],
                        "places": pa.ListArray.from_arrays([0, len(places)], places),
                        "size": [len(symbols)],
                        "transform": [symbols.tobytes()],
                        "repeats": [np.packbits(is_duplicate).tobytes()],
                        **self._entries(places, index, *index.leading_words()),
                    }
                )

    def refiner(self):
        """Return a function that builds a shard's entries for this pass from the previous pass's merge results."""

        def refine(shard: pa.Table, results: pa.Table) -> pa.Table:
            bwt_bytes = arrays.flatten_bytes(shard["transform"])[0]
            size = shard["size"][0].as_py()
            index = bwt.BwtIndex(bwt_bytes.view(f"u{len(bwt_bytes) // size}"))
            active = np.flatnonzero(_unpack_flags(shard["asking"], size))
            blocks = np.zeros(size, dtype=np.uint64)
            blocks[active] = (_order_merge_results(results) // 2)[
                np.cumsum(_unpack_flags(shard["heads"], len(active))) - 1
            ]
            entries = self._entries(
                shard["places"][0].values, index, blocks, blocks != _RESOLVED
            )
            return pa.table(
                {**{name: shard[name] for name in _PERSISTENT_COLUMNS}, **entries}
            )

        return refine

    def _entries(
        self,
        places: pa.Array,
        rows: bwt.BwtIndex,
        blocks: np.ndarray,
        unresolved: np.ndarray,
    ) -> dict[str, list]:
        """Build a shard's sorted entries and their row mapping. A row is resolved if its lookahead row is."""
        active = np.flatnonzero(unresolved)
        lookahead = rows.ahead(active, self.step)
        active, lookahead = (
            active[unresolved[lookahead]],
            lookahead[unresolved[lookahead]],
        )
        is_run_start = arrays.flag_run_starts(blocks[active], blocks[lookahead])
        fields = [blocks[active[is_run_start]], blocks[lookahead[is_run_start]]]
        positions = np.empty(0, dtype=np.int64)
        if self.is_last and len(active):
            passage_idx, remaining = (column[active] for column in rows.places())
            run_starts = np.flatnonzero(is_run_start)
            positions = np.minimum.reduceat(
                _get_passage_offsets(places)[passage_idx + 1] - 1 - remaining,
                run_starts,
            )
            fields.append(
                places.field("number")
                .to_numpy()[np.minimum.reduceat(passage_idx, run_starts)]
                .astype(np.uint64)
            )
        entries = np.column_stack(fields).astype(_NUMBER_DTYPE)
        rng = np.random.default_rng([places.field("number")[0].as_py(), self.step])
        sample_offset = rng.integers(self.sample_stride)
        columns = {
            "asking": np.packbits(np.bincount(active, minlength=len(blocks)) > 0),
            "heads": np.packbits(is_run_start),
            "entries": entries,
            "samples": entries[sample_offset :: self.sample_stride, :2],
            "positions": positions,
        }
        return {name: [values.tobytes()] for name, values in columns.items()}

    def cut_into_ranges(
        self, batches: Iterator[pa.RecordBatch], boundaries: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        """Split each shard's entries at the range boundaries, emitting one row per sorted run."""
        for batch in batches:
            for shard, blob in zip(batch["shard"], batch["entries"], strict=True):
                entries = np.frombuffer(blob.as_buffer(), dtype=self.entry)
                range_ids = np.cumsum(
                    np.bincount(
                        np.searchsorted(entries, boundaries), minlength=len(entries)
                    )
                )
                starts = np.flatnonzero(
                    arrays.flag_run_starts(range_ids[: len(entries)])
                )
                runs = arrays.to_blobs(entries, np.append(starts, len(entries)))
                yield pa.record_batch(
                    {
                        "range": range_ids[starts],
                        "shard": pa.repeat(shard, len(starts)),
                        "run": runs,
                    }
                )

    def merge_range(self, runs: pa.Table) -> pa.Table:
        """Merge the sorted runs of one range and assign each entry to its new block."""
        entries, offsets = arrays.from_blobs(runs["run"], self.entry)
        # NumPy's stable sort detects the presorted per-shard runs and merges them.
        order = np.argsort(entries, kind="stable")
        is_block_start = arrays.flag_run_starts(
            *entries.view(np.uint64).reshape(len(entries), -1).take(order, axis=0).T[:2]
        )
        is_singleton = is_block_start & np.append(is_block_start[1:], True)
        results = np.empty(len(entries), dtype=_MERGE_RESULT_DTYPE)
        results[order] = np.where(
            is_singleton,
            _RESOLVED,
            2 * np.cumsum(is_block_start & ~is_singleton) + is_block_start,
        )
        return runs.drop_columns("run").append_column(
            "answers", arrays.to_blobs(results, offsets)
        )


def _unpack_flags(packed: pa.ChunkedArray, count: int) -> np.ndarray:
    return np.unpackbits(arrays.flatten_bytes(packed)[0], count=count).view(bool)


def _get_passage_offsets(places: pa.Array) -> np.ndarray:
    """Return the start offset of each passage within its shard."""
    return arrays.sizes_to_offsets(
        places.field("end").to_numpy() - places.field("start").to_numpy() + 1
    )


def _order_merge_results(results: pa.Table) -> np.ndarray:
    """Return a shard's merge results in entry order, with the range id in the high bits of unresolved results."""
    results = results.sort_by("range")
    codes, offsets = arrays.from_blobs(results["answers"], _MERGE_RESULT_DTYPE)
    range_ids = np.repeat(
        results["range"].to_numpy().astype(np.uint64), np.diff(offsets)
    )
    return np.where(codes == _RESOLVED, codes, range_ids << np.uint64(32) | codes)


def _find_duplicate_spans(
    shard: pa.Table, results: pa.Table, min_bytes: int
) -> pa.Table:
    """Return the spans of a shard's substrings that have an earlier occurrence in this or any other shard."""
    is_duplicate = _unpack_flags(shard["repeats"], shard["size"][0].as_py())
    codes = _order_merge_results(results)
    is_duplicate[
        arrays.from_blobs(shard["positions"], np.int64)[0][
            (codes != _RESOLVED) & (codes % 2 == 0)
        ]
    ] = True
    run_starts, run_ends = (
        np.flatnonzero(np.diff(is_duplicate, prepend=False, append=False))
        .reshape(-1, 2)
        .T
    )
    places = shard["places"][0].values
    offsets = _get_passage_offsets(places)
    passage_idx = np.searchsorted(offsets, run_starts, side="right") - 1
    starts = (
        run_starts
        - offsets[passage_idx]
        + places.field("start").to_numpy()[passage_idx]
    )
    spans = {
        "start": starts.astype(np.int32),
        "end": (starts + run_ends - run_starts - 1 + min_bytes).astype(np.int32),
    }
    return pa.table({"doc": places.field("doc").take(passage_idx), **spans})
