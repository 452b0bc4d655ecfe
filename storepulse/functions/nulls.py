"""Null checks and default values."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from storepulse.settings import UNKNOWN


def filled(*column_names: str) -> Column:
    """Check that all columns are non-null. Unlike ``dropna``, this is pushed down to the Parquet scan."""
    return reduce(
        lambda a, b: a & b, [F.col(name).isNotNull() for name in column_names]
    )


def null_to_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def null_to_empty(value: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(value, F.lit(""))


def null_to_false(value: Column | str) -> Column:
    """Replace null with false."""
    return F.coalesce(value, F.lit(False))


def null_to_unknown(value: Column | str) -> Column:
    """Replace null with 'unknown'."""
    return F.coalesce(value, F.lit(UNKNOWN))


def empty_to_null(value: Column | str) -> Column:
    """Replace an empty string with null."""
    return F.nullif(value, F.lit(""))
