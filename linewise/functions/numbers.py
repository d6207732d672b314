"""Validation and arithmetic on text-typed numbers.

An integer is an optional sign and ASCII digits that fit the target type; a
decimal number is an optional sign, ASCII digits and an optional fraction.
Anything else (spaces, exponents, ``N/A``, a lone sign) is not a number.
The anchors are ``\\A`` and ``\\z`` so that a trailing line terminator never
passes.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from linewise.functions._col import ColumnOrName, as_col

INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
DECIMAL_PATTERN = r"\A[+-]?[0-9]+(\.[0-9]+)?\z"


def as_integer(text: ColumnOrName, sql_type: str = "int") -> Column:
    """Text as an integer of ``sql_type``, or NULL when it is not one."""
    c = as_col(text)
    return F.when(c.rlike(INTEGER_PATTERN), c.try_cast(sql_type))


def as_decimal(text: ColumnOrName) -> Column:
    """Text as a DOUBLE when it is a plain decimal number, else NULL."""
    c = as_col(text)
    return F.when(c.rlike(DECIMAL_PATTERN), c.try_cast("double"))


def truncating_divide(num: ColumnOrName, den: ColumnOrName) -> Column:
    """Integer division toward zero as BIGINT; NULL when the divisor is zero or NULL."""
    return F.call_function("div", as_col(num), F.nullif(as_col(den), F.lit(0)))
