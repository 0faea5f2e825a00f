"""Byte-unit conversions with half-up rounding, returned as doubles.

Division by a power of two is exact in binary floating point, so rounding the
quotient gives the same digits as rounding the exact decimal value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def rounded(value: Column, digits: int) -> Column:
    """``value`` rounded half up to ``digits`` decimals, as a double."""
    return F.round(value.cast("double"), digits)


def kb(total: Column, digits: int = 1) -> Column:
    return rounded(total.cast("double") / 1024.0, digits)


def mb(total: Column, digits: int = 2) -> Column:
    return rounded(total.cast("double") / 1048576.0, digits)


def gb(total: Column, digits: int = 2) -> Column:
    return rounded(total.cast("double") / 1073741824.0, digits)
