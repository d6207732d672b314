"""Cleaning operators on line tables and typed tables.

Line filters come in two forms: a Column predicate (used by the ingestion
jobs to classify lines in one pass) and a DataFrame operator that removes
the matching lines. All are plain built-in expressions.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linewise.functions.numbers import as_decimal, as_integer

GAP_PATTERN = "[A-Za-z0-9],{2,}[A-Za-z0-9]"


def is_header_line(token: str, col: str = "line") -> Column:
    """The line contains ``token`` anywhere, case-sensitive (so data lines holding it match too)."""
    return F.col(col).contains(token)


def has_blank_field(col: str = "line") -> Column:
    """The line holds two adjacent commas; a blank first or last field alone does not count."""
    return F.col(col).contains(",,")


def has_gap(col: str = "line") -> Column:
    """A run of two or more commas lies between two ASCII letters or digits."""
    return F.col(col).rlike(GAP_PATTERN)


def drop_header_lines(lines: DataFrame, token: str) -> DataFrame:
    """Remove every line containing ``token``."""
    return lines.where(~is_header_line(token))


def drop_blank_field_lines(lines: DataFrame) -> DataFrame:
    """Remove every line with two adjacent commas."""
    return lines.where(~has_blank_field())


def drop_gap_lines(lines: DataFrame) -> DataFrame:
    """Remove every line with a blank stretch between two filled fields."""
    return lines.where(~has_gap())


def project_columns(df: DataFrame, *cols: str) -> DataFrame:
    """Keep the named columns; duplicate rows stay."""
    return df.select(*cols)


def filter_equals(df: DataFrame, **values) -> DataFrame:
    """Keep rows equal to every given column value (exact, case-sensitive)."""
    cond = F.lit(True)
    for name, value in values.items():
        cond = cond & (F.col(name) == F.lit(value))
    return df.where(cond)


def filter_positive(df: DataFrame, col: str) -> DataFrame:
    """Keep rows whose measure is strictly above zero (the meaning of "late")."""
    return df.where(F.col(col) > 0)


def filter_array_contains(df: DataFrame, col: str, item: str) -> DataFrame:
    """Keep rows whose array holds an element exactly equal to ``item``."""
    return df.where(F.array_contains(col, item))


def fill_blank_defaults(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Replace empty or NULL text in the named columns by a default value."""
    cols = [
        F.coalesce(F.nullif(F.col(c), F.lit("")), F.lit(defaults[c])).alias(c) if c in defaults else F.col(c)
        for c in df.columns
    ]
    return df.select(*cols)


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> tuple[DataFrame, DataFrame]:
    """Type text columns strictly; returns (valid rows, rejected rows).

    ``types`` maps a column to ``int``, ``bigint`` or ``double``. Integers must
    be a sign and ASCII digits within range, doubles a plain decimal number;
    a row with any value that does not type goes to the rejected side with
    its original text. Both sides come from one projection.
    """
    def typed(c: str) -> Column:
        t = types[c]
        return as_decimal(F.col(c)) if t == "double" else as_integer(F.col(c), t)

    ok = F.lit(True)
    for c in types:
        ok = ok & typed(c).isNotNull()
    marked = df.select("*", ok.alias("_ok"))
    valid = marked.where("_ok").select(*[typed(c).alias(c) if c in types else F.col(c) for c in df.columns])
    rejected = marked.where(~F.col("_ok")).drop("_ok")
    return valid, rejected
