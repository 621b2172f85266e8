"""Document-level statistics that separate prose from low-quality text in any whitespace-delimited language."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from titlemill.llm.arrays import (
    flatten_bytes,
    combine_hashes,
    offsets_to_segment_ids,
    iter_chunk_slices,
    flag_run_starts,
    split_words,
    segment_sums,
)
from titlemill.llm.words import WHITE_SPACE

STATISTICS = (
    "log_words",
    "log_word_length",
    "log_words_per_line",
    "upper_case_share",
    "digit_share",
    "symbol_share",
    "stops_per_word",
    "short_word_share",
    "top_word_share",
    "distinct_word_share",
    "distinct_pair_share",
)

_SENTENCE_TERMINATORS = ".!?"
_SYMBOLS = "".join(char for char in string.punctuation if char not in ".,;:?'\"()-")
_SHORT_WORD_BYTES = 3

# A packed sort key stores a hash in this many low bits, and the text's index within its chunk in the high bits.
_VALUE_BITS = np.uint64(40)


def compute_statistics(texts: pa.Array) -> np.ndarray:
    """Compute one row of ``STATISTICS`` per text. Null and empty texts produce all zeros."""
    return np.vstack(
        [
            np.empty((0, len(STATISTICS))),
            *(
                _chunk_statistics(texts[chunk_slice])
                for chunk_slice in iter_chunk_slices(texts)
            ),
        ]
    )


def _chunk_statistics(texts: pa.Array) -> np.ndarray:
    data, byte_offsets = flatten_bytes(texts)
    raw_bytes = data.tobytes()

    def count_characters(characters: str) -> np.ndarray:
        flags = raw_bytes.translate(
            bytes(chr(code) in characters for code in range(256))
        )
        return segment_sums(np.frombuffer(flags, dtype=np.uint8), byte_offsets)

    words = split_words(texts, WHITE_SPACE)
    text_ids = offsets_to_segment_ids(words.offsets)
    hashes = words.hashes()
    word_lengths = pc.binary_length(words.vocabulary).to_numpy()[words.codes]
    distinct_words, top_word_repeats = _hash_frequency_stats(
        text_ids, hashes, len(texts)
    )
    next_hashes = np.where(
        np.append(flag_run_starts(text_ids)[1:], True)[: len(hashes)],
        np.uint64(0),
        np.roll(hashes, -1),
    )
    distinct_bigrams, _ = _hash_frequency_stats(
        text_ids, combine_hashes(hashes, next_hashes), len(texts)
    )

    word_count = np.diff(words.offsets)
    per_word = 1 / np.maximum(word_count, 1)
    per_byte = 1 / np.maximum(np.diff(byte_offsets), 1)
    return np.column_stack(
        [
            np.log1p(word_count),
            np.log1p(segment_sums(word_lengths, words.offsets) * per_word),
            np.log1p(word_count / (count_characters("\n") + 1)),
            count_characters(string.ascii_uppercase) * per_byte,
            count_characters(string.digits) * per_byte,
            count_characters(_SYMBOLS) * per_byte,
            np.minimum(count_characters(_SENTENCE_TERMINATORS) * per_word, 1),
            segment_sums(word_lengths <= _SHORT_WORD_BYTES, words.offsets) * per_word,
            top_word_repeats * per_word,
            distinct_words * per_word,
            distinct_bigrams * per_word,
        ]
    )


def _hash_frequency_stats(
    text_ids: np.ndarray, hashes: np.ndarray, num_texts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return, per text, the number of distinct hashes and the count of the most frequent hash minus one."""
    run_starts = np.flatnonzero(
        flag_run_starts(
            np.sort(
                text_ids.astype(np.uint64) << _VALUE_BITS | hashes >> (64 - _VALUE_BITS)
            )
        )
    )
    max_repeats = np.zeros(num_texts, dtype=np.int64)
    np.maximum.at(
        max_repeats, text_ids[run_starts], np.diff(run_starts, append=len(hashes)) - 1
    )
    return np.bincount(text_ids[run_starts], minlength=num_texts), max_repeats
