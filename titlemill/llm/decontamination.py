"""Detect and remove benchmark contamination in training documents, using DataFrame operations only.

Text is split into words on ASCII punctuation, control characters and whitespace, and A-Z is lowercased. The hashes
of all benchmark word n-grams are broadcast, and every document n-gram is probed against them during the scan. Only
hash matches are converted to strings, verified exactly and shuffled. A benchmark too large to broadcast falls back
to a shuffle join that spreads frequent n-grams across tasks to limit skew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    explode,
    explode_outer,
    least,
    lit,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    when,
    xxhash64,
)

from titlemill.llm import spans
from titlemill.llm.rows import annotate, document_key, anti_join_findings
from titlemill.llm.words import (
    NOT_ALPHANUMERIC,
    regex_char_class,
    ascii_lower,
    padded_words,
    word_count,
)
from titlemill.operators.joins import lookup
from titlemill.sources.scratch import ScratchTable

WINDOW_WORDS = 10

# Documents are split into segments of this many words before windowing, so no exploded row carries a long text.
_SEGMENT_WORDS = 256


class Contamination:
    """Finds occurrences of ``benchmark`` items (``item_id``, ``text``) in ``docs``.

    A window is an n-gram of ``window_words`` words from an item; a shorter item forms a single window. A document
    word is a hit if it falls inside any occurrence of a window. Null and empty texts have no words and never match.
    Each row is evaluated on its own text, whether its id is null, unique or duplicated. Item ids are deduplicated,
    and an item with a null id still produces hits but is omitted from ``item_ids``.
    """

    def __init__(
        self,
        docs: DataFrame,
        benchmark: DataFrame,
        window_words: int = WINDOW_WORDS,
        id_column: str = "doc_id",
        text_column: str = "text",
    ):
        if window_words < 1:
            raise ValueError(f"window_words must be positive, not {window_words}")
        self._docs, self._text_column = docs, text_column
        self._key = document_key(id_column, text_column)
        windows = ScratchTable(
            _build_item_windows(benchmark, window_words),
            "windows",
            widths=collect_set("width"),
        )
        texts = docs.select(self._key.alias("doc"), col(text_column).alias("text"))
        self._hits = ScratchTable(
            spans.merge_spans(
                _find_verified_matches(texts, windows), "doc", "item_ids"
            ),
            "hits",
        )
        windows.drop()

    def report(self) -> DataFrame:
        """Return all rows with ``n_words``, ``n_hit``, word-level ``hit_spans``, ``item_ids`` and ``contaminated``."""

        def build_columns(hits: Column) -> dict[str, Column]:
            return {
                "n_hit": spans.covered(spans.spans_or_empty(hits["spans"])),
                "hit_spans": spans.spans_or_empty(hits["spans"]),
                "item_ids": coalesce(hits["item_ids"], array()),
                "contaminated": hits.isNotNull(),
            }

        with_counts = self._docs.withColumn(
            "n_words", word_count(col(self._text_column), NOT_ALPHANUMERIC)
        )
        return annotate(with_counts, self._key, self._hits, build_columns)

    def without_documents(self) -> DataFrame:
        """Return the uncontaminated rows, unchanged."""
        return anti_join_findings(self._docs, self._key, self._hits.select("doc"))

    def without_spans(self) -> DataFrame:
        """Return all rows, with matched words and their trailing separators removed from the text."""
        text = col(self._text_column)
        separator = regex_char_class(NOT_ALPHANUMERIC)
        leading_separators = regexp_extract(text, f"^[{separator}]*", 0)
        words = regexp_extract_all(text, lit(f"[^{separator}]++[{separator}]*"), 0)

        def build_columns(hits: Column) -> dict[str, Column]:
            cleaned_text = concat(
                leading_separators,
                array_join(spans.remove_spans(words, hits["spans"]), ""),
            )
            return {
                self._text_column: when(hits.isNull(), text).otherwise(cleaned_text)
            }

        return annotate(self._docs, self._key, self._hits, build_columns)


def _with_words(texts: DataFrame) -> DataFrame:
    """Replace ``text`` with its ``padded`` word array and ``n_words``, dropping rows that have no words."""
    # Catalyst inlines a plain expression into downstream filters, but evaluates a generator only once.
    padded = explode(array(padded_words(ascii_lower(col("text")), NOT_ALPHANUMERIC)))
    tokenized = texts.withColumn("padded", padded).withColumn(
        "n_words", size("padded") - 2
    )
    return tokenized.drop("text").filter("n_words > 0")


def _build_item_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return one row per distinct window, with its ``hash``, ``width`` in words, ``wording`` and ``item_ids``."""
    items = _with_words(benchmark.select("item_id", "text"))
    items = items.withColumn("width", least("n_words", lit(window_words)))
    exploded = items.withColumn(
        "start", explode(sequence(lit(0), col("n_words") - col("width")))
    )
    words = F.slice("padded", col("start") + 2, col("width"))
    windows = exploded.groupBy(
        xxhash64(words).alias("hash"), "width", concat_ws(" ", words).alias("wording")
    )
    return windows.agg(collect_set("item_id").alias("item_ids"))


def _find_verified_matches(texts: DataFrame, item_windows: ScratchTable) -> DataFrame:
    """Return ``doc``, ``start``, ``end`` and ``item_ids`` for every exact match of a benchmark window."""
    widths = sorted(item_windows.measures["widths"]) or [1]
    first = col("first")
    offset = col("offset")
    width = col("width")
    segments = (
        _with_words(texts)
        .withColumn(
            "first",
            explode_outer(sequence(lit(0), col("n_words") - 1, lit(_SEGMENT_WORDS))),
        )
        .withColumn(
            "size", least(col("n_words") - first, lit(_SEGMENT_WORDS + widths[-1] - 1))
        )
        .select(
            "doc",
            "first",
            "size",
            explode(array(F.slice("padded", first + 2, col("size")))).alias("words"),
        )
    )
    doc_windows = (
        segments.withColumn("width", explode(lit(widths)))
        .filter(width <= col("size"))
        .withColumn("last", least(col("size") - width, lit(_SEGMENT_WORDS - 1)))
        .withColumn("offset", explode_outer(sequence(lit(0), "last")))
        .select(
            "doc",
            (first + offset).alias("start"),
            "width",
            F.slice("words", offset + 1, width).alias("words"),
        )
        .withColumn("hash", xxhash64("words"))
    )
    hash_matches = lookup(
        doc_windows, item_windows.select("hash"), ["hash"], "doc", "left_semi"
    )
    end = col("start") + width
    window_text = concat_ws(" ", "words")
    candidates = hash_matches.select(
        "doc", "start", end.alias("end"), window_text.alias("wording")
    )
    return lookup(
        candidates.distinct(),
        item_windows.select("wording", "item_ids"),
        ["wording"],
        "doc",
    ).drop("wording")
