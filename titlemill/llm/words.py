"""Word separators and column expressions for tokenizing text."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat, lit, size, split, translate

# Word separator sets: ASCII whitespace only, or every non-alphanumeric ASCII character.
WHITE_SPACE = " \t\n\v\f\r"
NOT_ALPHANUMERIC = "".join(chr(code) for code in range(128) if not chr(code).isalnum())


def regex_char_class(characters: str) -> str:
    """Build the body of a regex character class. Java matches an explicit list faster than ranges."""
    return "".join(f"\\x{ord(character):02x}" for character in characters)


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def padded_words(text: Column, separators: str) -> Column:
    """Split text into words, padded with one empty string at each end. Null is treated as empty text."""
    return split(
        concat(lit(" "), coalesce(text, lit("")), lit(" ")),
        f"[{regex_char_class(separators)}]+",
    )


def word_count(text: Column, separators: str) -> Column:
    """Return the number of words in the text, or 0 for null."""
    return (size(padded_words(text, separators)) - 2).cast("long")
