"""Executor-side shingling, MinHash signatures and pairwise comparison within bounded-size tiles."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property, reduce
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash

from titlemill.llm import arrays
from titlemill.llm.words import WHITE_SPACE

SKETCH_TYPES = {
    "n_shingles": "long",
    "digest": "binary",
    "bands": "array<long>",
    "signature": "binary",
    "shingles": "array<long>",
}

# Small enough that a chunk's shingles stay in the CPU cache while every hash function is applied to them.
_CHUNK_BYTES = 2**18

# Maximum probability that the signature prefilter rejects a pair whose similarity is at the threshold.
_SIGNATURE_MISS_PROBABILITY = 1e-12


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH configuration and operations for near-duplicate detection.

    Texts match if the Jaccard similarity of their ``shingle_words``-word shingle sets is at least ``threshold``. A
    signature has ``bands * band_rows`` MinHash values. A pair with similarity s shares no band with probability
    ``(1 - s ** band_rows) ** bands``: with the defaults, 5e-8 at 0.8 and 6e-11 at 0.85.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_rows: int = 4
    seed: int = 0

    def __post_init__(self):
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_words, self.bands, self.band_rows) < 1
        ):
            raise ValueError(
                f"need a threshold above 0 and up to 1, and positive counts: {self}"
            )

    @cached_property
    def ratio(self) -> Fraction:
        """The threshold as a fraction, so that boundary cases are decided with exact integer arithmetic."""
        return Fraction(self.threshold).limit_denominator(10_000)

    @cached_property
    def min_agreement(self) -> int:
        """The minimum number of matching MinHash values for a pair to qualify for an exact comparison."""
        num_hashes = self.bands * self.band_rows
        p_match = self.ratio
        cdf = accumulate(
            math.comb(num_hashes, k) * p_match**k * (1 - p_match) ** (num_hashes - k)
            for k in range(num_hashes + 1)
        )
        return next(
            k
            for k, probability in enumerate(cdf)
            if probability > _SIGNATURE_MISS_PROBABILITY
        )

    def sketch(
        self, batches: Iterator[pa.RecordBatch], columns: Sequence[str]
    ) -> Iterator[pa.RecordBatch]:
        """Replace ``text`` with ``columns`` from ``SKETCH_TYPES``. ``signature`` keeps one byte per MinHash value."""
        rng = np.random.default_rng(self.seed)
        multipliers, increments = rng.integers(
            2**64, size=(2, self.bands * self.band_rows), dtype=np.uint64
        )
        for batch in batches:
            for chunk_slice in arrays.iter_chunk_slices(batch["text"], _CHUNK_BYTES):
                chunk = batch[chunk_slice]
                shingles, offsets = self._shingle_sets(chunk["text"])
                minhashes = _compute_minhashes(
                    shingles, offsets, multipliers, increments
                )
                row_offsets = np.arange(len(chunk) + 1)
                by_band_row = minhashes.reshape(
                    len(chunk), self.bands, self.band_rows
                ).transpose(2, 0, 1)
                band_ids = np.tile(
                    np.arange(self.bands, dtype=np.uint64), (len(chunk), 1)
                )
                band_keys = reduce(arrays.combine_hashes, by_band_row, band_ids)
                sketch_columns = {
                    "n_shingles": np.diff(offsets),
                    "digest": [
                        xxhash.xxh3_128_digest(shingles[start:end])
                        for start, end in zip(offsets, offsets[1:])
                    ],
                    "bands": pa.ListArray.from_arrays(
                        row_offsets * self.bands, band_keys.ravel().view(np.int64)
                    ),
                    "signature": arrays.to_blobs(
                        minhashes.astype(np.uint8).ravel(),
                        row_offsets * minhashes.shape[1],
                    ),
                    "shingles": pa.ListArray.from_arrays(
                        offsets, shingles.view(np.int64)
                    ),
                }
                passthrough_columns = {
                    name: chunk[name] for name in chunk.column_names if name != "text"
                }
                yield pa.record_batch(
                    {
                        **passthrough_columns,
                        **{name: sketch_columns[name] for name in columns},
                    }
                )

    def _shingle_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's sorted, distinct 64-bit shingle hashes as a flat array with offsets.

        A short text is padded to one shingle.
        """
        words = arrays.split_words(texts, WHITE_SPACE)
        padding = self.shingle_words - 1
        padded = np.insert(words.hashes(), np.repeat(words.offsets[1:], padding), 0)
        hashes = reduce(
            arrays.combine_hashes,
            (padded[i : len(padded) - padding + i] for i in range(padding + 1)),
        )
        word_counts = np.diff(words.offsets)
        offsets = arrays.sizes_to_offsets(
            np.maximum(word_counts - padding, word_counts > 0)
        )
        text_ids = arrays.offsets_to_segment_ids(offsets)
        shingles = hashes[
            np.arange(len(text_ids))
            + (words.offsets - offsets)[text_ids]
            + padding * text_ids
        ]
        for start, end in zip(offsets, offsets[1:]):
            shingles[start:end].sort()
        distinct_mask = arrays.flag_run_starts(shingles, text_ids)
        return shingles[distinct_mask], arrays.sizes_to_offsets(
            arrays.segment_sums(distinct_mask, offsets)
        )

    def link_tile(self, tile: pa.Table) -> pa.Table:
        """Return enough edges between labels to connect each ``probe`` row to its non-probe near duplicates.

        A pair is skipped if it is already connected, or shares a band key below the tile's ``bucket`` and is compared
        in that bucket instead. Remaining pairs are prefiltered by signature, then verified on the full shingle sets.
        """
        # Sort so that a task retried after executor loss emits the same edges.
        tile = tile.sort_by([("probe", "ascending"), ("node", "ascending")])
        labels = tile["label"].to_numpy().copy()
        is_probe = tile["probe"].to_numpy()
        signatures = arrays.flatten_bytes(tile["signature"])[0].reshape(len(tile), -1)
        bands = arrays.flatten_lists(tile["bands"])[0].reshape(len(tile), -1)
        shingles, offsets = arrays.flatten_lists(tile["shingles"])
        set_sizes = np.diff(offsets)
        bucket = tile["bucket"][0].as_py()
        shingle_ids = pa.array(shingles).dictionary_encode().indices.to_numpy()
        targets, edges = np.flatnonzero(~is_probe), []
        target_offsets = offsets[: len(targets) + 1]
        for probe in np.flatnonzero(is_probe):
            candidates = targets[labels[targets] != labels[probe]]
            if bucket is not None:
                candidates = candidates[
                    ~(
                        (bands[candidates] == bands[probe]) & (bands[probe] < bucket)
                    ).any(axis=1)
                ]
            candidates = candidates[
                (signatures[candidates] == signatures[probe]).sum(axis=1)
                >= self.min_agreement
            ]
            if not len(candidates):
                continue
            in_probe = np.zeros(len(shingle_ids), dtype=bool)
            in_probe[shingle_ids[offsets[probe] : offsets[probe + 1]]] = True
            intersection = arrays.segment_sums(
                in_probe.take(shingle_ids[: target_offsets[-1]]), target_offsets
            )[candidates]
            union = set_sizes[candidates] + set_sizes[probe] - intersection
            matched_labels = np.unique(
                labels[
                    candidates[
                        intersection * self.ratio.denominator
                        >= union * self.ratio.numerator
                    ]
                ]
            )
            edges += [(labels[probe], label) for label in matched_labels]
            labels[np.isin(labels, matched_labels)] = labels[probe]
        return pa.table(
            list(np.array(edges, dtype=np.int64).reshape(-1, 2).T),
            names=["node", "leader"],
        )


def _compute_minhashes(
    shingles: np.ndarray,
    offsets: np.ndarray,
    multipliers: np.ndarray,
    increments: np.ndarray,
) -> np.ndarray:
    """Compute each set's MinHash values using the strongly universal multiply-add-shift hash family."""
    non_empty = np.diff(offsets) > 0
    starts = offsets[:-1][non_empty]
    keys = shingles >> np.uint64(32)
    hash_buffer = np.empty_like(shingles)
    minhashes = np.zeros((len(non_empty), len(multipliers)), dtype=np.uint64)
    minima_by_hash = np.empty((len(multipliers), len(starts)), dtype=np.uint64)
    for multiplier, increment, minima in zip(
        multipliers, increments, minima_by_hash, strict=True
    ):
        np.multiply(keys, multiplier, out=hash_buffer)
        hash_buffer += increment
        np.minimum.reduceat(hash_buffer, starts, out=minima)
    minhashes[non_empty] = minima_by_hash.T >> np.uint64(32)
    return minhashes
