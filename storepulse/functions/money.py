"""Exact arithmetic and formatting for monetary amounts that are logged as doubles.

Amounts are summed as decimals, so totals do not depend on row order or partitioning, and rounding error cannot push
a mean of exactly 80.00 into a lower price band. Amounts that would overflow the decimal type are summed separately
as doubles, so they are counted in full without failing the job.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

AMOUNT_TYPE = "decimal(34,18)"
_OVERFLOW_THRESHOLD = 1e15
_DECIMAL_PATTERN = r"\A *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *\z"


class Total(NamedTuple):
    """An amount or total, split into a decimal part and a double overflow part that are summed separately."""

    ordinary: Column
    outsized: Column

    @classmethod
    def of(cls, amount: Column) -> Total:
        """Convert a double to its shortest decimal form, or keep it as overflow beyond 1e15. Null counts as 0."""
        fits_decimal = F.abs(amount) <= _OVERFLOW_THRESHOLD
        return cls(
            F.when(fits_decimal, amount).otherwise(0).cast(AMOUNT_TYPE),
            F.when(~fits_decimal, amount).otherwise(0.0),
        )

    def mean(
        self,
        count: Column,
        convert: Callable[[Column], Column] = lambda mean: mean.cast("double"),
    ) -> Column:
        """Apply ``convert`` to the mean, which is null if ``count`` is 0 and exact unless there is an overflow part."""
        mean_with_overflow = F.try_divide(self.outsized + self.ordinary, count)
        return F.when(self.outsized != 0, convert(mean_with_overflow)).otherwise(
            convert(F.try_divide(self.ordinary, count))
        )


def numeric_sort_key(number: Column) -> Column:
    """Convert a double or numeric string to a sortable struct of its ``value`` and, if it fits, ``exact`` decimal."""
    return F.struct(
        number.try_cast("double").alias("value"),
        number.try_cast(AMOUNT_TYPE).alias("exact"),
    )


def parse_amount(text: Column) -> Column:
    """Parse ``text`` into a ``numeric_sort_key`` struct. Invalid numbers such as '$95' or '88,50' become 0."""
    is_number = text.rlike(_DECIMAL_PATTERN) & (
        F.abs(text.try_cast("double")) < float("inf")
    )
    return numeric_sort_key(F.when(is_number, text).otherwise("0"))


def distance(price: Column, spend: Column) -> Column:
    """Return the absolute difference of two ``numeric_sort_key`` structs as a sortable struct with a double ``value``."""
    exact_distance = F.abs(price["exact"] - spend["exact"])
    difference = price["value"] - spend["value"]
    # With a very large spend, different prices round to the same distance. Break the tie in favour of the closer price.
    tiebreaker = F.when(exact_distance.isNull(), F.signum(difference) * price["value"])
    value = F.coalesce(exact_distance.cast("double"), F.abs(difference))
    return F.struct(
        value.alias("value"), exact_distance.alias("exact"), tiebreaker.alias("lean")
    )


def two_decimals(amount: Column) -> Column:
    """Format ``amount`` to two decimal places, rounded half up, without thousands separators. Nulls are preserved."""
    overflow_text = F.when(amount.isNotNull(), F.format_string("%.2f", amount))
    return F.coalesce(amount.try_cast("decimal(38,2)").cast("string"), overflow_text)


def plain_decimal(number: Column) -> Column:
    """Format a double in its shortest fixed-point notation with at least one decimal place: 0.3, 2.0, 0.0001."""
    text = number.cast("string")
    fixed_point_text = F.call_function(
        "format_number", number, F.lit("0.0" + "#" * 339)
    )
    return F.when(text.contains("E"), fixed_point_text).otherwise(text)
