"""Deduplicate blocks of lines across documents using pairwise patience diff alignment.

Lines are trimmed and compared by a 128-bit hash. A line can only be removed by a document that contains a
block-sized run of lines around it. These candidates (the ``holder`` column) are tried in id order until one
matches or none remain, which avoids an all-pairs comparison within a group of duplicates. Only the lines that a
pair has in common are shuffled for alignment, never the full texts.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Hashable, Iterator, Sequence
from functools import reduce
from itertools import accumulate, groupby, pairwise

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrow_udf,
    btrim,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode_outer,
    greatest,
    inline_outer,
    least,
    lit,
    md5,
    octet_length,
    posexplode_outer,
    struct,
    udf,
    unhex,
    when,
)

from titlemill.llm import spans
from titlemill.llm.arrays import sizes_to_offsets
from titlemill.llm.rows import annotate, document_key
from titlemill.llm.words import WHITE_SPACE
from titlemill.operators.joins import broadcast_if_small, lookup
from titlemill.operators.ordering import OrderedGroups
from titlemill.sources.scratch import SizedDataFrame, ScratchTable

# The number of candidates covered per run grows by this factor with each pass. It does not affect the result.
_PASS_GROWTH_FACTOR = 8

# Rolling hash parameters for runs of lines. A collision only adds an extra pair to align.
_BASE, _MODULUS = 0x1E3779B97F4A7C15, 2**61 - 1


def remove_aligned_blocks(
    docs: DataFrame,
    min_block_bytes: int = 64,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove from each text the blocks of lines that align with a document with a smaller id.

    The result is equivalent to aligning each document with every earlier one. A block is a run of lines that are
    consecutive in both documents, and is removed if it has at least ``min_block_bytes``. Alignment always uses the
    original texts, before any removals.

    Adds ``n_lines`` (before removal), ``n_removed``, ``removed_spans`` (line ranges) and ``aligned_with`` (the id
    of the earliest matching document for each removed line). Null texts stay null, and both null and empty texts
    have zero lines. Rows with the same id are not aligned with each other, and rows with a null id are excluded
    from alignment.
    """
    key = document_key(id_column, text_column)
    text = col(text_column)
    texts = docs.filter(col(id_column).isNotNull()).select(
        key.alias("doc"), text.alias("text")
    )
    shared_lines = _find_shared_lines(texts)
    removals = _find_spans_to_remove(shared_lines.rows, min_block_bytes)
    shared_lines.drop()

    def build_output_columns(match: Column) -> dict[str, Column]:
        lines = F.split(text, "\n")
        removed = spans.spans_or_empty(match["spans"])
        return {
            text_column: when(match.isNull(), text).otherwise(
                array_join(spans.remove_spans(lines, removed), "\n")
            ),
            "n_lines": when(text != "", F.size(lines)).otherwise(0).cast("long"),
            "n_removed": spans.covered(removed),
            "removed_spans": removed,
            "aligned_with": coalesce(match["partners"], array()),
        }

    return annotate(docs, key, removals, build_output_columns)


def _find_shared_lines(texts: DataFrame) -> ScratchTable:
    """Find lines that occur under multiple ids, with their byte ``size`` and line ``numbers`` in each ``doc``.

    ``length`` is the document's total line count.
    """
    line = btrim(col("line"), lit(WHITE_SPACE))
    split = texts.select("doc", F.split("text", "\n").alias("lines")).withColumn(
        "length", F.size("lines")
    )
    numbered = split.select(
        "doc", "length", posexplode_outer("lines").alias("number", "line")
    )
    hashed = numbered.withColumns(
        {"hash": unhex(md5(line)), "size": octet_length(line)}
    ).drop("line")
    lines = ScratchTable(hashed.filter(col("number").isNotNull()), "lines")
    line_stats = lines.rows.groupBy("hash").agg(
        F.min("doc.id").alias("first"),
        F.max("doc.id").alias("last"),
        count("*").alias("count"),
    )
    repeated = ScratchTable(
        line_stats.filter(col("first") < col("last")).select("hash", "count"),
        "repeated",
    )
    matched = lookup(
        lines.rows, repeated.select("hash"), ["hash"], "doc", key_counts=repeated.rows
    )
    occurrences = matched.groupBy("doc", "length", "hash", "size").agg(
        collect_set("number").alias("numbers")
    )
    shared_lines = ScratchTable(occurrences, "shared")
    lines.drop()
    repeated.drop()
    return shared_lines


def _find_spans_to_remove(
    shared_lines: DataFrame, min_block_bytes: int
) -> ScratchTable:
    """Return the line ``spans`` to remove from each affected ``doc``, and the earliest matching ``partners``.

    A candidate may contain a run in a different order, or fewer times, and so fail to align it. A line therefore
    stays pending while any run around it has an untried candidate earlier than the best match so far (``before``).
    """
    runs = _build_candidate_runs(shared_lines, min_block_bytes)
    run_index = _build_run_index(runs.rows)

    def join_candidates(lines: DataFrame, min_rank: int, max_rank: int) -> DataFrame:
        candidates = run_index.rows.filter(
            col("position").between(min_rank, max_rank)
        ).drop("position")
        joined = lookup(
            lines, SizedDataFrame(candidates, run_index.size_bytes), ["run"], "doc"
        )
        return joined.filter(col("holder") < col("before"))

    pending_table = runs
    pending = runs.rows.drop("layout").withColumn("before", col("doc.id"))
    pass_results, min_rank, max_rank = [], 1, 1
    while pending_table.count or not pass_results:
        pairs = _pairs(join_candidates(pending, min_rank, max_rank))
        pass_results.append(_find_aligned_lines(shared_lines, pairs, min_block_bytes))
        checked = pending.join(
            broadcast_if_small(pass_results[-1]), ["doc", "number"], "left"
        )
        min_rank, max_rank = max_rank + 1, max_rank * _PASS_GROWTH_FACTOR
        remaining = join_candidates(
            checked.withColumn("before", least("before", "partner")), min_rank, min_rank
        )
        previous_table = pending_table
        pending_table = ScratchTable(remaining.select(pending.columns), "waiting")
        pending = pending_table.rows
        previous_table.drop()
        pairs.drop()

    removed = reduce(DataFrame.unionByName, [result.rows for result in pass_results])
    earliest = removed.groupBy("doc", col("number").alias("start")).agg(
        array(F.min("partner")).alias("partners")
    )
    merged = spans.merge_spans(
        earliest.withColumn("end", col("start") + 1), "doc", "partners"
    )
    removals = ScratchTable(merged, "removals")
    for table in (pending_table, run_index, *pass_results):
        table.drop()
    return removals


def _build_candidate_runs(
    shared_lines: DataFrame, min_block_bytes: int
) -> ScratchTable:
    """Return one row per ``doc``, line ``number`` and ``run`` hash used to find candidates for that line.

    ``lines`` is the document's count of distinct shared lines. Documents with the same ``layout`` hash differ only
    in lines that no other id has, so they align identically with any third document.
    """

    @udf("struct<layout:binary,runs:array<struct<run:long,number:int>>>", useArrow=True)
    def hash_document(
        occurrences: list, length: int
    ) -> tuple[bytes, list[tuple[int, int]]]:
        lines = sorted(
            (number, bytes(digest), size)
            for digest, size, numbers in occurrences
            for number in numbers
        )
        layout = xxhash.xxh3_128(bytes([lines[0][0] == 0, lines[-1][0] == length - 1]))
        runs = set()
        for _, segment in groupby(enumerate(lines), lambda item: item[1][0] - item[0]):
            numbers, hashes, sizes = zip(*(line for _, line in segment), strict=True)
            layout.update(xxhash.xxh3_128_digest(b"".join(hashes)))
            runs.update(
                (run, numbers[index])
                for run, index in _hash_shortest_runs(hashes, sizes, min_block_bytes)
            )
        return layout.digest(), sorted(runs)

    by_doc = shared_lines.groupBy("doc", "length").agg(
        collect_list(struct("hash", "size", "numbers")).alias("held")
    )
    hashed = by_doc.select(
        "doc",
        F.size("held").alias("lines"),
        hash_document("held", "length").alias("found"),
    )
    runs = hashed.select("doc", "lines", "found.layout", inline_outer("found.runs"))
    return ScratchTable(runs.filter(col("run").isNotNull()), "runs")


def _hash_shortest_runs(
    hashes: Sequence[bytes], sizes: Sequence[int], min_bytes: int
) -> Iterator[tuple[int, int]]:
    """Yield (run hash, covered line index) for the shortest runs of ``min_bytes`` starting or ending at each line.

    Every line of a block is covered by a run inside that block: leading blank lines by the runs starting at them,
    the next lines by the run starting at the first non-blank line, and the rest by the runs ending at them.
    """
    offsets = [0, *accumulate(sizes)]
    values = [int.from_bytes(digest, "big") for digest in hashes]
    prefix_hashes = list(
        accumulate(
            values, lambda acc, value: (acc * _BASE + value) % _MODULUS, initial=0
        )
    )

    def hash_range(start: int, end: int) -> int:
        return (
            prefix_hashes[end]
            - prefix_hashes[start] * pow(_BASE, end - start, _MODULUS)
        ) % _MODULUS

    for index, size in enumerate(sizes):
        end = bisect_left(offsets, offsets[index] + min_bytes, index + 1)
        if end < len(offsets):
            run_hash = hash_range(index, end)
            yield from (
                (run_hash, covered_index)
                for covered_index in range(index, end if size else index + 1)
            )
        start = bisect_right(offsets, offsets[index + 1] - min_bytes, 0, index + 1) - 1
        if start >= 0:
            yield hash_range(start, index + 1), index


def _build_run_index(runs: DataFrame) -> ScratchTable:
    """Map each ``run`` to the earliest document of each layout (``holder``), ranked by a 1-based ``position``."""
    earliest = runs.groupBy("run", "layout").agg(
        F.min("doc.id").alias("holder"), F.min("lines").alias("holder_lines")
    )
    groups = OrderedGroups(earliest, "run", ["holder", "layout"])
    ranked = groups.with_neighbours(groups.rows, "holder")
    return ScratchTable(
        ranked.select("run", "holder", "holder_lines", "position"), "holders"
    )


def _pairs(candidates: DataFrame) -> ScratchTable:
    """Return the distinct id pairs to align: ``short`` has fewer shared lines, and ``long`` is the other document."""
    candidate = struct(col("holder_lines").alias("lines"), col("holder").alias("id"))
    sides = [candidate, struct("lines", col("doc.id").alias("id"))]
    by_length = candidates.select(
        least(*sides)["id"].alias("short"), greatest(*sides)["id"].alias("long")
    )
    # Deduplicate on the unordered pair, as texts of different lengths under one id could produce both orderings.
    by_pair = by_length.groupBy(
        least("short", "long").alias("first"), greatest("short", "long").alias("later")
    )
    long_id = when(col("short") == col("first"), col("later")).otherwise(col("first"))
    return ScratchTable(
        by_pair.agg(F.min("short").alias("short")).select(
            "short", long_id.alias("long")
        ),
        "pairs",
    )


def _find_aligned_lines(
    shared: DataFrame, pairs: ScratchTable, min_block_bytes: int
) -> ScratchTable:
    """Return each line ``number`` in a duplicate block of the later ``doc``, with its earliest matching ``partner``.

    The shorter document's lines are looked up in the longer one, to avoid replicating a long document for each pair.
    """

    def select_lines(side: str) -> ScratchTable:
        line = struct("doc", "length", "size", "numbers").alias(f"in_{side}")
        ids = broadcast_if_small(
            SizedDataFrame(
                pairs.rows.select(side).distinct(), pairs.select(side).size_bytes
            )
        )
        return ScratchTable(
            shared.select(col("doc.id").alias(side), "hash", line).join(
                ids, side, "left_semi"
            ),
            side,
        )

    short_doc_lines = select_lines("short")
    long_doc_lines = select_lines("long")
    probe_lines = lookup(pairs.rows, short_doc_lines, ["short"], "long")
    common_lines = lookup(probe_lines, long_doc_lines, ["long", "hash"], "short")
    original = least("in_short", "in_long")
    copy = greatest("in_short", "in_long")
    line = struct(
        copy["size"].alias("size"),
        original["numbers"].alias("original"),
        copy["numbers"].alias("copy"),
    )
    lengths = original["length"].alias("partner_length"), copy["length"].alias("length")
    by_pair = common_lines.groupBy(
        copy["doc"].alias("doc"), original["doc"].alias("partner"), *lengths
    )
    pair_lines = by_pair.agg(collect_list(line).alias("lines"))

    @arrow_udf("array<int>")
    def align_pairs(
        lines_per_pair: pa.Array, original_lengths: pa.Array, copy_lengths: pa.Array
    ) -> pa.Array:
        def unpack(
            numbers: pa.Array, lengths: pa.Array, side: str
        ) -> Iterator[tuple[list, list]]:
            per_pair = _split_like(
                list(_split_like(numbers.flatten().to_numpy().tolist(), numbers)),
                lines_per_pair,
            )
            return (
                _build_line_sequence(*doc, side)
                for doc in zip(per_pair, lengths.to_numpy().tolist(), strict=True)
            )

        sizes, orig_nums, copy_nums = lines_per_pair.flatten().flatten()
        originals = unpack(orig_nums, original_lengths, "original")
        copies = unpack(copy_nums, copy_lengths, "copy")
        pair_inputs = zip(
            originals,
            copies,
            _split_like(sizes.to_numpy().tolist(), lines_per_pair),
            strict=True,
        )
        aligned_numbers = [
            [
                numbers[index]
                for index in _find_common_block_positions(
                    original, copy, line_sizes, min_block_bytes
                )
            ]
            for (original, _), (copy, numbers), line_sizes in pair_inputs
        ]
        return pa.array(aligned_numbers, pa.list_(pa.int32()))

    lines = pair_lines.withColumn(
        "number", explode_outer(align_pairs("lines", "partner_length", "length"))
    )
    by_line = lines.filter(col("number").isNotNull()).groupBy("doc", "number")
    earliest = ScratchTable(
        by_line.agg(F.min("partner.id").alias("partner")), "aligned"
    )
    short_doc_lines.drop()
    long_doc_lines.drop()
    return earliest


def _split_like(items: list, lists: pa.Array) -> Iterator[list]:
    """Split ``items`` into chunks whose lengths match the elements of ``lists``."""
    return (
        items[start:end]
        for start, end in pairwise(
            sizes_to_offsets(lists.value_lengths().to_numpy()).tolist()
        )
    )


def _find_common_block_positions(
    original: list, copy: list, sizes: list[int], min_bytes: int
) -> Iterator[int]:
    """Yield indices of ``copy`` in blocks of at least ``min_bytes`` that align with consecutive ``original`` lines."""
    matches = patience_matches(original, copy)
    for _, run in groupby(
        enumerate(matches), lambda item: (item[1][0] - item[0], item[1][1] - item[0])
    ):
        block = [index for _, (_, index) in run]
        if sum(sizes[copy[index]] for index in block) >= min_bytes:
            yield from block


def _build_line_sequence(
    lines: list[list[int]], length: int, gap_marker: str
) -> tuple[list[int | str], list[int]]:
    """Encode a document as a sequence of indices into ``lines``, and return it with the matching line numbers.

    Each run of lines not in ``lines`` is collapsed into a single ``gap_marker``.
    """
    items, numbers = [], []
    for number, index in sorted(
        (number, index) for index, line in enumerate(lines) for number in line
    ):
        if number != (numbers[-1] + 1 if numbers else 0):
            items.append(gap_marker)
            numbers.append(number - 1)
        items.append(index)
        numbers.append(number)
    if numbers[-1] < length - 1:
        items.append(gap_marker)
        numbers.append(length - 1)
    return items, numbers


def patience_matches(
    a: Sequence[Hashable], b: Sequence[Hashable]
) -> list[tuple[int, int]]:
    """Return the index pairs matched by patience diff, ascending in both sequences.

    Matches the common prefix and suffix first. In between, the longest common subsequence of items that are unique
    on both sides provides the anchors, and the gaps between anchors are aligned in the same way.
    """
    matches, pending = [], [(0, len(a), 0, len(b))]
    while pending:
        a_start, a_end, b_start, b_end = pending.pop()
        while a_start < a_end and b_start < b_end and a[a_start] == b[b_start]:
            matches.append((a_start, b_start))
            a_start, b_start = a_start + 1, b_start + 1
        while a_start < a_end and b_start < b_end and a[a_end - 1] == b[b_end - 1]:
            a_end, b_end = a_end - 1, b_end - 1
            matches.append((a_end, b_end))
        relative_anchors = _longest_increasing_subsequence(
            _find_anchors(a[a_start:a_end], b[b_start:b_end])
        )
        anchors = [(a_start + i, b_start + j) for i, j in relative_anchors]
        if anchors:
            matches += anchors
            bounds = [(a_start - 1, b_start - 1), *anchors, (a_end, b_end)]
            pending += [
                (i + 1, k, j + 1, m)
                for (i, j), (k, m) in zip(bounds, bounds[1:])
                if i + 1 < k and j + 1 < m
            ]
    return sorted(matches)


def _find_anchors(
    a: Sequence[Hashable], b: Sequence[Hashable]
) -> list[tuple[int, int]]:
    """Return the index pairs of items unique on both sides. If there are none, pair equal items by occurrence order."""
    b_indices: dict[Hashable, list[int]] = {}
    for j, item in enumerate(b):
        b_indices.setdefault(item, []).append(j)
    counts = Counter(a)
    unique = [
        (i, b_indices[item][0])
        for i, item in enumerate(a)
        if counts[item] == len(b_indices.get(item, ())) == 1
    ]
    if unique:
        return unique
    unmatched = {item: indices[::-1] for item, indices in b_indices.items()}
    return [
        (i, unmatched[item].pop()) for i, item in enumerate(a) if unmatched.get(item)
    ]


def _longest_increasing_subsequence(
    pairs: list[tuple[int, int]],
) -> list[tuple[int, int]]:
    """Return the longest subsequence of ``pairs`` with increasing second elements, using patience sorting."""
    pile_tops: list[int] = []
    piles: list[tuple] = []
    for pair in pairs:
        pile = bisect_left(pile_tops, pair[1])
        pile_tops[pile : pile + 1] = [pair[1]]
        piles[pile : pile + 1] = [(pair, piles[pile - 1] if pile else None)]
    subsequence = []
    node = piles[-1] if piles else None
    while node:
        pair, node = node
        subsequence.append(pair)
    return subsequence[::-1]
