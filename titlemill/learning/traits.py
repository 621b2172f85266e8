"""Encode column values as tokens, prefixed by feature name so equal values of different features stay distinct."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, lit, transform

from titlemill.functions.columns import ColumnOrName

_SEPARATOR = "|"


def feature_token(feature_name: str, *values: ColumnOrName) -> Column:
    """Concatenate the feature name and values into one token. Null values still produce a token."""
    return concat_ws(_SEPARATOR, lit(feature_name), *values)


def feature_tokens(feature_name: str, array_col: ColumnOrName) -> Column:
    """Return one feature token per array element."""
    return transform(array_col, lambda element: feature_token(feature_name, element))
