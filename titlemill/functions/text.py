"""String helpers for trimming, parsing comma-separated lists and normalizing header names."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    btrim,
    coalesce,
    concat_ws,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    split,
    transform,
    translate,
    when,
)

from titlemill.functions.columns import ColumnOrName
from titlemill.schema import NOT_AVAILABLE

# Every character with the Unicode White_Space property. Spark's built-in trim removes only ASCII spaces.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

_TRIMMED_ENTRY = r"(?U)[^,\s](?:[^,]*[^,\s])?"
_LEADING_INTEGER = r"(?U)^\s*+([+-]?[0-9]++)(?!\S)"
_WORD = r"[\p{L}\p{M}\p{N}]+"
_CAMEL_CASE_BOUNDARY = r"(?<=[a-z])(?=[A-Z])"


def trim(text: ColumnOrName) -> Column:
    """Strip leading and trailing Unicode whitespace."""
    return btrim(text, lit(WHITE_SPACE))


def normalize_whitespace(text: ColumnOrName) -> Column:
    """Trim the text and collapse each run of Unicode whitespace to a single space."""
    return F.trim(regexp_replace(text, r"(?U)\s+", " "))


def extract_words(text: ColumnOrName) -> Column:
    """Tokenize the text into lowercase words. Null input yields an empty array."""
    return regexp_extract_all(lower(coalesce(text, lit(""))), lit(_WORD), 0)


def split_list(text: ColumnOrName) -> Column:
    """Split on commas and trim each entry, keeping empty and duplicate entries. Null input yields null."""
    return transform(split(text, ","), trim)


def list_entries(*texts: ColumnOrName) -> Column:
    """Return the distinct trimmed entries of comma-separated lists, in order of first occurrence.

    Empty entries and the ``NOT_AVAILABLE`` placeholder are dropped. Null input yields an empty array.
    """
    entries = regexp_extract_all(concat_ws(",", *texts), lit(_TRIMMED_ENTRY), 0)
    return array_except(entries, array(lit(NOT_AVAILABLE)))


def parse_leading_integer(text: ColumnOrName) -> Column:
    """Parse the first token as an optionally signed ASCII integer, returning null if it is not one.

    The result is a double so that range checks still work for values that would overflow an integer type.
    """
    return nullif(regexp_extract(text, _LEADING_INTEGER, 1), lit("")).cast("double")


def to_snake_case(name: str) -> str:
    """Convert a header to snake case: ``DateAdded``, ``Date Added`` and ``DATE_ADDED`` become ``date_added``."""
    return (
        re.sub(_CAMEL_CASE_BOUNDARY, "_", name.strip(WHITE_SPACE))
        .lower()
        .replace(" ", "_")
    )


def standard_name_of(name: ColumnOrName) -> Column:
    """Convert header names stored in a column to snake case, matching ``to_snake_case``."""
    return translate(
        lower(regexp_replace(trim(name), _CAMEL_CASE_BOUNDARY, "_")), " ", "_"
    )


def concat_matching_names(conditions: dict[str, Column]) -> Column:
    """Comma-join the names whose condition is true, in the given order. No matches yield an empty string."""
    return concat_ws(
        ",", *[when(condition, name) for name, condition in conditions.items()]
    )
