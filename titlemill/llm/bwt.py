"""Build and query the Burrows-Wheeler transform (BWT) of one shard of passages.

Rows are suffixes in sorted order. Each passage ends in a unique sentinel that sorts before all bytes, so with m
passages, rows 0 to m - 1 are the sentinels. The BWT stores the symbol preceding each row: the byte value plus 1,
or 0 for a sentinel. A position is an offset from the start of the shard, counting both bytes and sentinels.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from titlemill.llm.arrays import flag_run_starts

# Bytes per 64-bit word. Prefixes of this length can be compared across shards without a merge.
WORD_BYTES = 8


def doubling_steps(length: int, target_length: int) -> Iterator[int]:
    """Yield the increments that grow ``length`` to ``target_length``, at most doubling it each time."""
    while length < target_length:
        yield min(length, target_length - length)
        length *= 2


def transform(
    data: np.ndarray, offsets: np.ndarray, prefix: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the BWT of the passages in ``data``, delimited by ``offsets``, in the smallest dtype that fits.

    Also return a mask of the positions that share their first ``prefix`` bytes with an earlier position.
    """
    num_passages = len(offsets) - 1
    symbols = _insert_sentinels(data, offsets)
    suffix_array, is_repeat = _sort_suffixes(symbols, prefix)
    encoded = np.maximum(symbols - num_passages + 1, 0)
    return (
        encoded.astype(np.min_scalar_type(encoded.max())).take(suffix_array - 1),
        is_repeat,
    )


def flag_repeated_starts(
    data: np.ndarray, offsets: np.ndarray, prefix: int
) -> np.ndarray:
    """Return only the repeat mask of ``transform``, one flag per byte of ``data``. Sorting stops at depth ``prefix``."""
    is_repeat = _sort_suffixes(_insert_sentinels(data, offsets), prefix, in_full=False)[
        1
    ]
    return np.delete(is_repeat, offsets[1:] + np.arange(len(offsets) - 1))


def _insert_sentinels(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    num_passages = len(offsets) - 1
    return np.insert(
        data.astype(np.int64) + num_passages, offsets[1:], np.arange(num_passages)
    )


def _sort_suffixes(
    symbols: np.ndarray, prefix: int, in_full: bool = True
) -> tuple[np.ndarray, np.ndarray]:
    """Build the suffix array by prefix doubling on ties, and flag all but the earliest in each tie at depth ``prefix``."""
    size = len(symbols)
    bits_per_symbol = int(symbols.max()).bit_length()
    depth = min(63 // bits_per_symbol, prefix)
    padded = np.pad(symbols, (0, depth))
    keys = np.zeros(size, dtype=np.int64)
    for offset in range(depth):
        keys <<= bits_per_symbol
        keys |= padded[offset : offset + size]
    suffix_array = np.empty(size, dtype=np.intp)
    ranks = np.empty(size, dtype=np.int32)
    is_repeat = np.zeros(size, dtype=bool)
    rows = suffixes = np.arange(size)
    while len(rows):
        # Deep ties are mostly between duplicates and so already in order, which a stable sort handles in one pass.
        sort_order = np.argsort(keys, kind="stable" if depth > WORD_BYTES else None)
        suffixes = suffixes.take(sort_order)
        is_run_start = flag_run_starts(keys.take(sort_order))
        run_start_rows = np.maximum.accumulate(rows * is_run_start)
        suffix_array[rows], ranks[suffixes] = suffixes, run_start_rows
        if depth == prefix:
            is_repeat[suffixes] = True
            is_repeat[np.minimum.reduceat(suffixes, np.flatnonzero(is_run_start))] = (
                False
            )
            if not in_full:
                break
        tied_indices = np.flatnonzero(
            ~(is_run_start & np.append(is_run_start[1:], True))
        )
        rows = rows.take(tied_indices)
        suffixes = suffixes.take(tied_indices)
        step = min(depth, prefix - depth) if depth < prefix else depth
        keys = run_start_rows.take(tied_indices) << 32 | ranks.take(suffixes + step)
        depth = depth + step
    return suffix_array, is_repeat


class BwtIndex:
    """Index for traversing the text of a BWT without decoding it."""

    def __init__(self, symbols: np.ndarray):
        self._passages = int(np.count_nonzero(symbols == 0))
        # Equal symbols have the same order in the last and first columns, so a stable sort inverts the LF mapping.
        self._next = np.argsort(symbols, kind="stable")
        self._first = symbols.take(self._next)
        self._next[: self._passages] = np.arange(self._passages)

    def ahead(self, rows: np.ndarray, distance: int) -> np.ndarray:
        """Advance each row by ``distance`` bytes in the text, stopping at the end of its passage."""
        jump_table = self._next
        while distance and len(rows):
            if distance % 2:
                rows = jump_table.take(rows)
            distance //= 2
            if distance:
                jump_table = jump_table.take(jump_table)
        return rows

    def leading_words(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's first ``WORD_BYTES`` bytes packed into an integer, and a mask of rows with that many."""
        words = (self._first - 1).astype(np.uint8).astype(np.uint64)
        is_full_word = self._first > 0
        jump_table = self._next
        for step in doubling_steps(1, WORD_BYTES):
            words = words << np.uint64(8 * step) | words.take(jump_table)
            is_full_word = is_full_word.take(jump_table)
            jump_table = jump_table.take(jump_table)
        return words, is_full_word

    def places(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's passage index and its distance in bytes from the end of that passage."""
        jump_table = self._next
        remaining_bytes = (self._first > 0).astype(np.int32)
        while jump_table.max() >= self._passages:
            remaining_bytes += remaining_bytes.take(jump_table)
            jump_table = jump_table.take(jump_table)
        return jump_table, remaining_bytes
