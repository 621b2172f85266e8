"""Date parsing for multiple input formats.

Every plan uses these expressions, so they are built as SQL strings that reach the JVM in a single call.
The functions take column names rather than ``Column`` objects.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import expr

from titlemill.functions.text import WHITE_SPACE

# Spreadsheet serial dates are day offsets from this epoch.
SERIAL_DATE_EPOCH = "1899-12-30"

MONTH_NAMES = "January February March April May June July August September October November December"

_YEAR = "(?!0000)[0-9]{4}"
_ISO_DAY = _YEAR + "-[0-9]{2}-[0-9]{2}"
_TIME_OF_DAY = "(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"


@dataclass(frozen=True)
class DateFormat:
    """A supported date format: a regex (``shape``) and a SQL template (``reader``) that parses trimmed matches."""

    name: str
    shape: str
    reader: str

    def matches(self, column: str) -> str:
        return rf"{column} RLIKE r'(?U)^\s*+{self.shape}\s*+\z'"

    def read(self, column: str) -> str:
        return self.reader.format(text=f"btrim({column}, '{WHITE_SPACE}')")


DATE_FORMATS = (
    DateFormat("iso_date", _ISO_DAY, "try_cast({text} AS date)"),
    DateFormat(
        "month_name",
        "[A-Za-z]+ [0-9]{1,2}, " + _YEAR,
        "try_to_date({text}, 'MMMM d, yyyy')",
    ),
    DateFormat(
        "iso_timestamp", f"{_ISO_DAY} {_TIME_OF_DAY}", "try_cast({text} AS date)"
    ),
    DateFormat(
        "month_first",
        "[0-9]{1,2}/[0-9]{1,2}/" + _YEAR,
        "try_to_date({text}, 'M/d/yyyy')",
    ),
    DateFormat(
        "serial", "[0-9]{5}", f"DATE '{SERIAL_DATE_EPOCH}' + try_cast({{text}} AS int)"
    ),
)


def parse_date(column: str) -> Column:
    """Parse a date in any of ``DATE_FORMATS``, returning null for unsupported formats and invalid dates.

    A regex match selects a single parser, because every failed parse incurs the cost of an exception in Spark.
    """
    branches = [
        f"WHEN {fmt.matches(column)} THEN {fmt.read(column)}" for fmt in DATE_FORMATS
    ]
    return expr(f"CASE {' '.join(branches)} END")


def detect_date_format(column: str) -> Column:
    """Return the name of the matching format, even if the date is invalid, or null if no format matches."""
    branches = [f"WHEN {fmt.matches(column)} THEN '{fmt.name}'" for fmt in DATE_FORMATS]
    return expr(f"CASE {' '.join(branches)} END")


def month_name(column: str) -> Column:
    """Convert a month number to its full English name, preserving nulls."""
    return expr(f"try_element_at(split('{MONTH_NAMES}', ' '), {column})")
