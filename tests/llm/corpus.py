"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from ..helpers import make_df

# Names that the operators use for temporary or output columns.
CONFLICTING_COLUMNS = (
    "doc",
    "found",
    "_found",
    "count",
    "hash",
    "place",
    "draw",
    "is_first",
    "_salt",
    "start",
    "Score",
    "a.b",
)

_SYLLABLES = ("ka", "lo", "mi", "Tur", "é", "ñe", "sh", "ZU", "on", "水")


def random_text(seed: object, num_words: int) -> str:
    """Generate seeded random words in mixed scripts and cases."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def alphanumeric_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("mine") for name in CONFLICTING_COLUMNS})


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Build a documents DataFrame from (id, text) pairs, with extra columns to test for name collisions."""
    return with_conflicting_columns(
        make_df(spark, rows, "doc_id long, text string").coalesce(2)
    )


def assert_extra_columns_preserved(
    rows: Iterable, replaced: Iterable[str] = ()
) -> None:
    assert all(
        row[name] == "mine"
        for row in rows
        for name in set(CONFLICTING_COLUMNS) - set(replaced)
    )


def to_consecutive_spans(positions: Iterable[int]) -> list[tuple[int, int]]:
    """Return the maximal runs of consecutive positions as half-open spans."""
    positions = set(positions)
    starts, ends = (
        sorted(p for p in positions if p + offset not in positions)
        for offset in (-1, 1)
    )
    return [(start, end + 1) for start, end in zip(starts, ends, strict=True)]
