"""Helpers for converting between Arrow batches and NumPy arrays inside tasks, in bounded-size chunks."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Approximate bytes of text processed per chunk, regardless of the Arrow batch size.
CHUNK_BYTES = 2 * 1024**2


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded texts: text ``i`` is ``codes[offsets[i]:offsets[i + 1]]``, as indices into ``vocabulary``."""

    codes: np.ndarray
    offsets: np.ndarray
    vocabulary: pa.Array

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of every word. Hashes are stable across batches."""
        vocab_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, self.vocabulary.to_pylist()),
            np.uint64,
            len(self.vocabulary),
        )
        return vocab_hashes[self.codes]


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integer or boolean values in each segment. Empty segments sum to 0."""
    totals = np.zeros(len(offsets) - 1, dtype=np.int64)
    is_nonempty = np.diff(offsets) > 0
    totals[is_nonempty] = np.add.reduceat(
        values, offsets[:-1][is_nonempty], dtype=np.int64
    )
    return totals


def flag_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and every row that differs from the previous one in any column."""
    is_run_start = np.ones(len(columns[0]), dtype=bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_run_start


def flatten_bytes(values: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of string or binary values, and their offsets. Nulls are treated as empty."""
    values = values.cast(pa.large_binary())
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    if values.null_count:
        values = values.fill_null(b"")
    if not len(values):
        return np.empty(0, dtype=np.uint8), np.zeros(1, dtype=np.int64)
    _, offset_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(
        offset_buffer, dtype=np.int64, count=len(values) + 1, offset=8 * values.offset
    )
    return (
        np.frombuffer(data_buffer or b"", dtype=np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_blobs(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each array segment into one binary value, so Spark shuffles many elements as a single row."""
    byte_offsets = pa.array(offsets * values.itemsize).cast(pa.int32())
    buffers = [
        None,
        byte_offsets.buffers()[1],
        pa.py_buffer(np.ascontiguousarray(values).view(np.uint8)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def from_blobs(
    blobs: pa.Array | pa.ChunkedArray, dtype: np.dtype | str
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack the output of ``to_blobs`` into the original values and offsets."""
    data, offsets = flatten_bytes(blobs)
    return data.view(dtype), offsets // np.dtype(dtype).itemsize


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values of a list array, and their offsets. The lists must be non-null."""
    return pc.list_flatten(lists).to_numpy(), sizes_to_offsets(
        pc.list_value_length(lists).to_numpy()
    )


def iter_chunk_slices(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Iterate over consecutive row slices holding about ``chunk_bytes`` of text each. A text is never split."""
    starts = sizes_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy() + 1)[:-1]
    boundaries = [
        *np.flatnonzero(flag_run_starts(starts // chunk_bytes)).tolist(),
        len(texts),
    ]
    return map(slice, boundaries, boundaries[1:])


def split_words(texts: pa.Array, separators: str) -> TokenizedTexts:
    """Tokenize texts on ASCII ``separators``, which must include all whitespace, and lowercase ASCII letters."""
    translation_table = bytes(
        ord(" ") if chr(code) in separators else code for code in range(256)
    ).lower()
    data, offsets = flatten_bytes(texts)
    buffers = [
        None,
        pa.py_buffer(offsets),
        pa.py_buffer(data.tobytes().translate(translation_table)),
    ]
    word_lists = pc.ascii_split_whitespace(
        pa.Array.from_buffers(pa.large_string(), len(texts), buffers)
    )
    encoded = word_lists.flatten().cast(pa.large_binary()).dictionary_encode()
    codes = encoded.indices.to_numpy()
    is_word = (pc.binary_length(encoded.dictionary).to_numpy() > 0)[codes]
    return TokenizedTexts(
        codes[is_word],
        sizes_to_offsets(segment_sums(is_word, word_lists.offsets.to_numpy())),
        encoded.dictionary,
    )


def combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Combine pairs of unsigned 64-bit values into order-sensitive 64-bit hashes."""
    mixed = left * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(32)
    mixed += right
    mixed *= np.uint64(0xD6E8FEB86659FD93)
    return mixed
