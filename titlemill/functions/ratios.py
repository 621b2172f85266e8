"""Percentages and means of integers with exact half-up rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, count, when

from titlemill.functions.columns import ColumnOrName, as_column


def ratio(numerator: ColumnOrName, denominator: ColumnOrName, decimals: int) -> Column:
    """Divide non-negative integers and round half up to ``decimals`` places. A zero denominator yields null.

    Rounding uses integer division, because floating-point error can put an exact tie just below the midpoint.
    """
    scale = 10**decimals
    numerator = as_column(numerator).cast("decimal(28,0)")
    denominator = as_column(denominator)
    scaled = call_function(
        "div",
        numerator * (2 * scale) + denominator,
        when(denominator != 0, denominator * 2),
    )
    return scaled / float(scale)


def percent(part: ColumnOrName, total: ColumnOrName, decimals: int) -> Column:
    """Return ``part`` as a percentage of ``total``."""
    return ratio(as_column(part) * 100, total, decimals)


def mean(values: ColumnOrName, decimals: int) -> Column:
    """Return an aggregate expression for the mean of non-negative integers, ignoring nulls."""
    return ratio(F.sum(values), count(values), decimals)
