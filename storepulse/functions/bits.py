"""Helpers for bitsets stored in a bigint column."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def bit_mask(position: Column) -> Column:
    """Return a bigint with only the bit at ``position`` set."""
    return F.call_function("shiftleft", F.lit(1).cast("long"), position)


def next_set_bit(bits: Column, position: Column) -> Column:
    """Return the index of the lowest set bit above ``position``. Such a bit must exist below the sign bit."""
    higher_bits = bits.bitwiseAND(-bit_mask(position + 1))
    return F.bit_count(higher_bits.bitwiseAND(-higher_bits) - 1)
