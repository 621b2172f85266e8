"""Helpers for referencing columns and hashing rows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    octet_length,
    sha2,
    struct,
    substring,
    to_json,
    unhex,
    when,
)

ColumnOrName = Column | str

# For strings of at least this many bytes, it is cheaper to shuffle a digest.
_DIGEST_BYTES = 16

# By default, JSON serialization truncates timestamps to milliseconds.
_FULL_PRECISION_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a ``Column``, or return an existing ``Column`` unchanged."""
    return col(column) if isinstance(column, str) else column


def quoted(name: str) -> str:
    """Backtick-quote a column name so that Spark treats dots and spaces literally."""
    return "`" + name.replace("`", "``") + "`"


def compact_text_key(text: Column) -> Column:
    """Build a binary comparison key: raw bytes for short strings, otherwise the SHA-256 truncated to 128 bits.

    Strings exactly as long as a digest are also hashed, so raw and hashed keys cannot collide.
    """
    digest = unhex(substring(sha2(text, 256), 1, 2 * _DIGEST_BYTES))
    return when(octet_length(text) < _DIGEST_BYTES, text.cast("binary")).otherwise(
        digest
    )


def fingerprint(*columns: ColumnOrName) -> Column:
    """Return a 32-byte SHA-256 digest of the columns, to shuffle in place of a wide row.

    Nulls compare equal to each other and are distinct from empty strings.
    """
    return unhex(sha2(to_json(struct(*columns), _FULL_PRECISION_OPTIONS), 256))
