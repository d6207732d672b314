"""Column functions on small, partly malformed values."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from linewise.functions import numbers as N
from linewise.functions import text as T


def one(spark, col, value, ddl="v STRING"):
    return spark.createDataFrame([(value,)], ddl).select(col.alias("r")).first()["r"]


@pytest.mark.parametrize(
    "value, expected",
    [("$12.99", 12), ("-5", 5), ("USD 40", 40), ("$1", 1), ("n/a", None), ("", None),
     ("99999999999999999999", None)],
)
def test_first_digit_run(spark, value, expected):
    assert one(spark, T.first_digit_run("v"), value) == expected


@pytest.mark.parametrize(
    "value, expected",
    [("$1 001", 1001), ("€45", 45), ("500", 0), ("$-5", -5), ("$30 ", 30), ("$12.50", None),
     ("$", None), ("$\t7\r", 7), ("$ 1 2", 12)],
)
def test_ledger_b_amount(spark, value, expected):
    assert one(spark, N.as_integer(T.drop_first_char_and_space("v"), "bigint"), value) == expected


@pytest.mark.parametrize(
    "value, expected",
    [("12", 12), ("+12", 12), ("-0", 0), ("007", 7), (" 5", None), ("5 ", None), ("1\r", None),
     ("1.0", None), ("2147483648", None), ("", None), ("-", None)],
)
def test_as_integer(spark, value, expected):
    assert one(spark, N.as_integer("v"), value) == expected


@pytest.mark.parametrize(
    "value, expected",
    [("1.5", 1.5), ("-40.2", -40.2), ("3", 3.0), ("N/A", None), ("1e3", None), (".5", None),
     ("", None), ("1.", None)],
)
def test_as_decimal(spark, value, expected):
    assert one(spark, N.as_decimal("v"), value) == expected


@pytest.mark.parametrize(
    "num, den, expected", [(7, 2, 3), (-7, 2, -3), (7, -2, -3), (1, 0, None), (0, 5, 0)]
)
def test_truncating_divide(spark, num, den, expected):
    df = spark.createDataFrame([(num, den)], "n BIGINT, d BIGINT")
    assert df.select(N.truncating_divide("n", "d")).first()[0] == expected


@pytest.mark.parametrize(
    "title, expected",
    [("Night Ferry (2001) ", "2001"), ("Silent Harbor", "arbo"), ("Untitled Pilot", "Pilo"),
     ("Ink", None), ("\tHidden (1944)\t", "1944"), ('"Signal (1969)"', "969)"),
     ("夜の Garden (1972)", "1972")],
)
def test_title_year(spark, title, expected):
    assert one(spark, T.title_year("v"), title) == expected


@pytest.mark.parametrize(
    "seconds, expected",
    [(946684799, "1999"), (946684800, "2000"), (0, "1970"), (-1, "1969"), (1074937977, "2004")],
)
def test_epoch_seconds_year(spark, seconds, expected):
    assert one(spark, T.epoch_seconds_year("v"), seconds, "v BIGINT") == expected


@pytest.mark.parametrize(
    "line, expected",
    [("a,b,,c,,", ["a", "b", "", "c"]), (",x", ["", "x"]), ("a", ["a"]), ("", [""]),
     ('"q,1",2', ['"q', '1"', "2"])],
)
def test_split_fields(spark, line, expected):
    assert one(spark, T.split_fields("v"), line) == expected


@pytest.mark.parametrize(
    "line, n",
    [('a,"b, c",d', 3), ('"x ""y"", z",1', 2), ("a,,", 3), ('"(1, 2)"', 1), ("", 1)],
)
def test_quoted_field_count(spark, line, n):
    assert one(spark, T.quoted_field_count("v"), line) == n


@pytest.mark.parametrize(
    "text, expected",
    [("Comedy|War", ["Comedy", "War"]), ("Drama|", ["Drama"]), ("A|A|", ["A", "A"]),
     ("(no genres listed)", ["(no genres listed)"]), ("", []), ("|", [])],
)
def test_split_genres(spark, text, expected):
    assert one(spark, T.split_genres("v"), text) == expected


def test_small_helpers(spark):
    df = spark.createDataFrame([('"New Hope"', "EMS: FALL: X", "2400", "01-02-2015")], "a STRING, b STRING, c STRING, d STRING")
    r = df.select(
        T.remove_quotes_and_spaces("a"), T.before_first("b", ":"), T.normalize_midnight("c"),
        T.last_chars("d", 4), T.last_chars(F.lit("24"), 4), T.before_first(F.lit("Traffic"), ":"),
        T.date_from_parts(F.lit("2015"), F.lit("1"), F.lit("2")),
    ).first()
    assert list(r) == ["NewHope", "EMS", "0000", "2015", None, None, "2015-1-2"]


def test_cleaning_operators(spark):
    from conftest import lines_df

    from linewise.operators import cleaning as C

    # Made-up lines for the test.
    lines = lines_df(spark, ["YEAR,A", "a,,b", "a,b,,", "x,,-1", "ok"])
    assert [r.line for r in C.drop_header_lines(lines, "YEAR").collect()] == ["a,,b", "a,b,,", "x,,-1", "ok"]
    assert [r.line for r in C.drop_blank_field_lines(lines).collect()] == ["YEAR,A", "ok"]
    assert [r.line for r in C.drop_gap_lines(lines).collect()] == ["YEAR,A", "a,b,,", "x,,-1", "ok"]
    df = spark.createDataFrame(
        [("1", "2.5", "", ["A", "B"]), ("x", "3", "7", ["A "]), ("2", "4", "", [])],
        "i STRING, d STRING, t STRING, g ARRAY<STRING>",
    )
    valid, rejected = C.cast_columns(df, {"i": "int", "d": "double"})
    assert [(r.i, r.d) for r in valid.orderBy("i").collect()] == [(1, 2.5), (2, 4.0)]
    assert [r.i for r in rejected.collect()] == ["x"]
    filled = C.fill_blank_defaults(df, {"t": "00.000000000"})
    assert [r.t for r in filled.collect()] == ["00.000000000", "7", "00.000000000"]
    assert C.filter_array_contains(df, "g", "A").count() == 1
    assert C.filter_equals(df, i="1", d="2.5").count() == 1
    assert C.filter_positive(valid, "d").count() == 2
    assert C.project_columns(df, "i").columns == ["i"]
