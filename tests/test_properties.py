"""Column functions against plain-Python statements of the same rules, on random odd text."""

from __future__ import annotations

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from linewise.functions import numbers as N
from linewise.functions import text as T

# Made-up text for the tests: commas, pipes, quotes, signs, spaces, tabs,
# control characters and non-ASCII letters in random mixes.
ALPHABET = ',|"$-+. 0123456789aZ\t\r\u0085\u2028€é夜\x00\x1f'
texts = st.lists(st.text(alphabet=ALPHABET, max_size=24), min_size=1, max_size=200).map(
    lambda xs: xs + ["a,,\r", "x|y||\u2028", " ab\r", "5\u0085", ",,,"]
)
SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))


def spark_values(spark, values, col):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i INT, v STRING")
    return [r[1] for r in df.select("i", col.alias("r")).orderBy("i").collect()]


def java_trim(s):
    return re.sub(r"\A[\x00-\x20]+|[\x00-\x20]+\Z", "", s)


def py_split(s):
    return re.sub(r",+\Z", "", s).split(",")


def py_int(s, bits=32):
    if not re.fullmatch(r"[+-]?[0-9]+", s):
        return None
    v = int(s)
    return v if -(2 ** (bits - 1)) <= v < 2 ** (bits - 1) else None


def py_decimal(s):
    return float(s) if re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", s) else None


def py_title_year(s):
    t = java_trim(s)
    if len(t) < 5:
        return None
    return java_trim(t[-5:])[:-1]


def py_first_digits(s):
    m = re.search("[0-9]+", s)
    return int(m.group(0)) if m and int(m.group(0)) < 2**63 else None


def py_strip_amount(s):
    rest = re.sub(r"[ \t\r\n\x0b\x0c]", "", s[1:])
    return py_int(rest, 64)


def py_genres(s):
    t = re.sub(r"\|+\Z", "", s)
    return [] if t == "" else t.split("|")


@SETTINGS
@given(texts)
def test_split_fields(spark, values):
    assert spark_values(spark, values, T.split_fields("v")) == [py_split(v) for v in values]


@SETTINGS
@given(texts)
def test_numbers(spark, values):
    assert spark_values(spark, values, N.as_integer("v")) == [py_int(v) for v in values]
    assert spark_values(spark, values, N.as_decimal("v")) == [py_decimal(v) for v in values]


@SETTINGS
@given(texts)
def test_text_cutters(spark, values):
    assert spark_values(spark, values, T.title_year("v")) == [py_title_year(v) for v in values]
    assert spark_values(spark, values, T.strip_control("v")) == [java_trim(v) for v in values]
    assert spark_values(spark, values, T.split_genres("v")) == [py_genres(v) for v in values]


@SETTINGS
@given(texts)
def test_amounts(spark, values):
    assert spark_values(spark, values, T.first_digit_run("v")) == [py_first_digits(v) for v in values]
    got = spark_values(spark, values, N.as_integer(T.drop_first_char_and_space("v"), "bigint"))
    assert got == [py_strip_amount(v) for v in values]
