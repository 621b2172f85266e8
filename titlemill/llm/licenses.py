"""Detect licence notices, even when they are reflowed, commented out or lightly reworded.

All licence patterns are compiled into one word-level suffix automaton. Each text is streamed through it during the
scan, without a shuffle, to find the longest match ending at each word. Matches that appear in the same order in
the text and a template are chained, and a chain is reported if it covers enough of its template.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_sort, array_union, arrow_udf, col
from pyspark.sql.pandas.types import from_arrow_type

from titlemill.llm.arrays import TokenizedTexts, iter_chunk_slices, split_words
from titlemill.llm.license_texts import PHRASES, TEMPLATES
from titlemill.llm.rows import unique_column_name
from titlemill.llm.suffix_automaton import SuffixAutomaton
from titlemill.llm.words import NOT_ALPHANUMERIC

_PHRASE_TYPE = pa.struct({"label": pa.string(), "start": pa.int64()})
_SPAN = pa.struct(
    {
        "label": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "coverage": pa.float64(),
    }
)
_SCAN_RESULT_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "phrases": pa.list_(_PHRASE_TYPE),
        "notices": pa.list_(_SPAN),
        "score": pa.float64(),
    }
)
_UNKNOWN = -1


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    phrases: Sequence[tuple[str, str]] = PHRASES,
    min_match: int = 3,
    max_gap: int = 24,
    min_coverage: float = 0.85,
    text_column: str = "text",
) -> DataFrame:
    """Scan each full text for licences and add the columns below. ``templates`` and ``phrases`` are (label, text) pairs.

    - ``n_words``: the word count, splitting on ASCII punctuation, control characters and whitespace. Matching is
      case-insensitive for A-Z.
    - ``phrases``: the ``label`` and ``start`` word offset of every exact phrase match.
    - ``notices``: the ``label``, ``start``, ``end`` and ``coverage`` of every chain that covers at least
      ``min_coverage`` of a template with matches of at least ``min_match`` words, at most ``max_gap`` words apart.
    - ``labels``: the sorted, distinct labels from ``phrases`` and ``notices``.
    - ``score``: the highest coverage of any template or phrase, from 0 to 1, even if below ``min_coverage``.

    Rows are scanned independently, so ids and duplicates have no effect. Null and empty texts have no words and
    score 0.
    """
    if min_match < 2:
        raise ValueError(f"min_match must be at least 2, not {min_match}")
    scanner = _LicenseScanner(templates, phrases, min_match, max_gap, min_coverage)

    @arrow_udf(from_arrow_type(_SCAN_RESULT_TYPE))
    def scan(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                row
                for chunk in iter_chunk_slices(texts)
                for row in scanner.scan(texts[chunk])
            ],
            _SCAN_RESULT_TYPE,
        )

    temp_column = unique_column_name(docs, "found")
    result = col(temp_column)
    labels = array_sort(
        array_union(result["phrases"]["label"], result["notices"]["label"])
    )
    scanned = docs.withColumn(temp_column, scan.asNondeterministic()(text_column))
    return scanned.withColumns(
        {
            **{field.name: result[field.name] for field in _SCAN_RESULT_TYPE},
            "labels": labels,
        }
    ).drop(temp_column)


class _MatchChain(NamedTuple):
    """A chain of ordered matches: the number of template words covered, the text span and the template end offset."""

    covered: int
    start: int
    end: int
    template_end: int


class _LicenseScanner:
    """Matches licence patterns using a suffix automaton and an index from its states to pattern end offsets."""

    def __init__(
        self,
        templates: Sequence[tuple[str, str]],
        phrases: Sequence[tuple[str, str]],
        min_match: int,
        max_gap: int,
        min_coverage: float,
    ):
        self.min_match = min_match
        self.max_gap = max_gap
        self.min_coverage = min_coverage
        self.labels = [label for label, _ in (*templates, *phrases)]
        words = split_words(
            pa.array([text for _, text in (*templates, *phrases)], pa.string()),
            NOT_ALPHANUMERIC,
        )
        self.vocabulary = words.vocabulary
        self.wordings = [
            words.codes[start:end].tolist()
            for start, end in zip(words.offsets, words.offsets[1:])
        ]
        if any(
            len(pattern) < (min_match if i < len(templates) else 2)
            for i, pattern in enumerate(self.wordings)
        ):
            raise ValueError(f"a template needs {min_match} words and a phrase 2")
        self.known_pairs = np.unique(self._pairs(words.codes[:-1], words.codes[1:]))
        self.automaton = SuffixAutomaton(self.wordings)

        self.template_ends: dict[int, list[tuple[int, int]]] = defaultdict(list)
        for template_idx, states in enumerate(
            self.automaton.prefix_states[: len(templates)]
        ):
            for end, state in enumerate(states[min_match - 1 :], start=min_match):
                self.template_ends[
                    self.automaton.suffix_state(state, min_match)
                ].append((template_idx, end))
        self.phrase_ends = [
            (label, len(states), states[-1])
            for (label, _), states in zip(
                phrases, self.automaton.prefix_states[len(templates) :], strict=True
            )
        ]

    def scan(self, texts: pa.Array) -> Iterator[dict]:
        """Yield one scan result per text."""
        words = split_words(texts, NOT_ALPHANUMERIC)
        positions, tokens = self._stream(words)
        boundaries = np.searchsorted(positions, words.offsets)
        for start, end, lo, hi in zip(
            words.offsets, words.offsets[1:], boundaries, boundaries[1:]
        ):
            findings = self._findings(
                (positions[lo:hi] - start).tolist(), tokens[lo:hi].tolist()
            )
            yield {"n_words": end - start, **findings}

    def _pairs(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        return first.astype(np.int64) * len(self.vocabulary) + second

    def _stream(self, words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
        """Return word positions and token ids, collapsing each run outside known bigrams into one unknown token."""
        tokens = (
            pc.index_in(words.vocabulary, self.vocabulary)
            .fill_null(_UNKNOWN)
            .to_numpy()[words.codes]
        )
        bigram_idx = np.flatnonzero(
            (tokens[:-1] != _UNKNOWN) & (tokens[1:] != _UNKNOWN)
        )
        bigram_idx = bigram_idx[
            np.isin(
                self._pairs(tokens[bigram_idx], tokens[bigram_idx + 1]),
                self.known_pairs,
            )
        ]
        in_bigram = np.zeros(len(tokens), dtype=bool)
        in_bigram[bigram_idx] = in_bigram[bigram_idx + 1] = True
        positions = np.flatnonzero(in_bigram | np.roll(in_bigram, 1))
        return positions, np.where(in_bigram[positions], tokens[positions], _UNKNOWN)

    def _findings(self, positions: list[int], tokens: list[int]) -> dict:
        phrases: list[tuple[str, int]] = []
        matches: dict[int, dict[tuple[int, int], int]] = defaultdict(dict)
        for position, (state, length) in zip(
            positions, self.automaton.matching_statistics(tokens), strict=True
        ):
            if length < 2:
                continue
            end = position + 1
            for label, phrase_length, phrase_state in self.phrase_ends:
                if (
                    length >= phrase_length
                    and self.automaton.suffix_state(state, phrase_length)
                    == phrase_state
                ):
                    phrases.append((label, end - phrase_length))
            if length >= self.min_match:
                suffix_state = self.automaton.suffix_state(state, self.min_match)
                for template_idx, template_end in self.template_ends.get(
                    suffix_state, ()
                ):
                    lengths = matches[template_idx]
                    lengths[end, template_end] = (
                        lengths.pop((end - 1, template_end - 1), self.min_match - 1) + 1
                    )
        chains = [
            (
                self.labels[template_idx],
                chain.start,
                chain.end,
                chain.covered / len(self.wordings[template_idx]),
            )
            for template_idx, lengths in matches.items()
            for chain in self._chains(lengths)
        ]
        return {
            "phrases": sorted(phrases, key=lambda phrase: phrase[::-1]),
            "notices": [
                span
                for span in sorted(chains, key=lambda span: span[1:])
                if span[3] >= self.min_coverage
            ],
            "score": (
                1.0 if phrases else max((chain[3] for chain in chains), default=0.0)
            ),
        }

    def _chains(self, lengths: dict[tuple[int, int], int]) -> list[_MatchChain]:
        """Return the best chain per start offset. ``lengths`` maps (text end, template end) to maximal match length."""
        best_by_start: dict[int, _MatchChain] = {}
        active_chains: list[_MatchChain] = []
        for start, end, template_end in sorted(
            (end - length, end, tmpl_end) for (end, tmpl_end), length in lengths.items()
        ):
            length = end - start
            active_chains = [
                chain for chain in active_chains if start - chain.end <= self.max_gap
            ]
            extended_chains = [
                _MatchChain(chain.covered + gain, chain.start, end, template_end)
                for chain in active_chains
                if (
                    gain := min(
                        length, end - chain.end, template_end - chain.template_end
                    )
                )
                > 0
                and template_end - length - chain.template_end <= self.max_gap
            ]
            chain = max(
                [_MatchChain(length, start, end, template_end), *extended_chains]
            )
            active_chains.append(chain)
            best_by_start[chain.start] = max(
                chain, best_by_start.get(chain.start, chain)
            )
        return list(best_by_start.values())
