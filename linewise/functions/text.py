"""Column functions for cutting typed values out of raw delimited text.

Every function maps Columns to a Column and is built only from Spark's own
expressions, so it runs inside whole-stage code generation and never leaves
the JVM. Functions that can meet malformed input return NULL instead of
raising, so that ingestion can route the line to quarantine.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from linewise.functions._col import ColumnOrName, as_col

# Characters U+0000 to U+0020: what Java's String.trim removes. The anchors
# are \A and \z: a bare $ would also match before a final line terminator
# such as \r or U+2028, which is data here.
_EDGE_CONTROL = r"\A[\x00-\x20]+|[\x00-\x20]+\z"


def split_fields(line: ColumnOrName, sep: str = ",") -> Column:
    """Split on every separator and drop trailing empty fields.

    The separator is literal; quotes are ordinary characters. An empty line
    gives one empty field.
    """
    esc = "\\" + sep if sep in r".|*+?()[]{}^$\\" else sep
    trimmed = F.regexp_replace(as_col(line), f"(?:{esc})+\\z", "")
    return F.split(trimmed, esc)


def field(fields: ColumnOrName, pos: int) -> Column:
    """Field at a 0-based position, NULL when the line is shorter."""
    return F.get(as_col(fields), pos)


def quoted_field_count(line: ColumnOrName) -> Column:
    """Number of comma-separated fields, ignoring commas inside double quotes.

    Quoted stretches are removed first (a doubled quote splits one stretch in
    two, which removes the same text), then the remaining commas are counted.
    Trailing empty fields are counted.
    """
    bare = F.regexp_replace(as_col(line), r'"[^"]*"', "")
    return F.length(bare) - F.length(F.replace(bare, F.lit(","), F.lit(""))) + 1


def quoted_last_filled(line: ColumnOrName) -> Column:
    """Field count after dropping trailing empty fields, for quote-aware lines."""
    return quoted_field_count(F.regexp_replace(as_col(line), r",+\z", ""))


def strip_control(text: ColumnOrName) -> Column:
    """Remove characters up to U+0020 at both ends (Java ``trim``)."""
    return F.regexp_replace(as_col(text), _EDGE_CONTROL, "")


def first_digit_run(text: ColumnOrName) -> Column:
    """First run of ASCII digits as BIGINT: ``$12.99`` gives 12, ``-5`` gives 5.

    NULL when there is no digit or the run overflows BIGINT.
    """
    run = F.regexp_extract(as_col(text), "[0-9]+", 0)
    return F.when(run != "", run.try_cast("bigint"))


def drop_first_char_and_space(text: ColumnOrName) -> Column:
    """Drop the first code point, whatever it is, then all ASCII whitespace.

    ``$1 001`` gives ``1001``, ``500`` gives ``00``, ``$-5`` gives ``-5``.
    """
    rest = F.substr(as_col(text), F.lit(2))
    return F.regexp_replace(rest, r"[ \t\r\n\x0B\f]", "")


def last_chars(text: ColumnOrName, n: int) -> Column:
    """Last ``n`` characters, NULL when the text is shorter."""
    c = as_col(text)
    return F.when(F.length(c) >= n, F.substring(c, -n, n))


def before_first(text: ColumnOrName, sep: str) -> Column:
    """Text before the first ``sep``, untrimmed; NULL when ``sep`` is absent."""
    c = as_col(text)
    return F.when(F.instr(c, sep) > 0, F.substring_index(c, sep, 1))


def remove_quotes_and_spaces(text: ColumnOrName) -> Column:
    """Remove every double quote and space, then Java-trim: ``"New Hope"`` gives ``NewHope``."""
    return strip_control(F.translate(as_col(text), '" ', ""))


def title_year(title: ColumnOrName) -> Column:
    """Positional release year of a title such as ``Night Ferry (2001) ``.

    With ``t`` the Java-trimmed title: the last five characters of ``t``,
    trimmed again, without their last character. NULL when ``t`` is shorter
    than five characters. ``Silent Harbor`` gives ``arbo``.
    """
    t = strip_control(title)
    tail = strip_control(F.substring(t, -5, 5))
    return F.when(F.length(t) >= 5, F.substr(tail, F.lit(1), F.length(tail) - 1))


def epoch_seconds_year(seconds: ColumnOrName) -> Column:
    """UTC calendar year of a count of seconds since 1970-01-01, with at least four digits.

    Computed from the day number, so the session time zone plays no part. The calendar
    repeats every 400 years (146,097 days), which carries years beyond Spark's date range.
    """
    days = F.floor(as_col(seconds) / F.lit(86400))
    cycle = F.floor(days / F.lit(146097))
    year = F.year(F.date_from_unix_date((days - cycle * 146097).cast("int"))) + cycle * 400
    text = year.cast("string")
    return F.when(F.length(text) < 4, F.lpad(text, 4, "0")).otherwise(text)


def date_from_parts(year: ColumnOrName, month: ColumnOrName, day: ColumnOrName) -> Column:
    """Join year, month and day with hyphens, unpadded and unchecked: ``2015-1-2``."""
    return F.concat_ws("-", as_col(year), as_col(month), as_col(day))


def calendar_date(text: ColumnOrName) -> Column:
    """The DATE that ``d-m-yyyy`` or ``yyyy-m-d`` text names; NULL for other text and days that do not exist."""
    year_first = F.regexp_replace(as_col(text), r"\A([0-9]{1,2})-([0-9]{1,2})-([0-9]{4})\z", "$3-$2-$1")
    return F.when(year_first.rlike(r"\A[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"), year_first.try_cast("date"))


def normalize_midnight(hhmm: ColumnOrName) -> Column:
    """Rewrite the clock time ``2400`` to ``0000``; the date does not move."""
    c = as_col(hhmm)
    return F.when(c == "2400", F.lit("0000")).otherwise(c)


def split_genres(text: ColumnOrName) -> Column:
    """Split on a literal ``|`` and drop trailing empty items, keeping order and repeats."""
    trimmed = F.regexp_replace(as_col(text), r"\|+\z", "")
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"\|"))


def local_timestamp(local_time: ColumnOrName) -> Column:
    """The TIMESTAMP_NTZ that ``yyyy-MM-dd HH:mm:ss`` text names.

    NULL when the text is not a real time in exactly that form. No time zone is involved.
    """
    c = as_col(local_time)
    ok = c.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z")
    parts = F.split(F.regexp_replace(c, "[-: ]", "|"), r"\|")
    return F.when(ok, F.try_make_timestamp_ntz(*(parts[i].cast("int") for i in range(6))))


def hour_start(local_time: ColumnOrName) -> Column:
    """Start of the clock hour of a ``yyyy-MM-dd HH:mm:ss`` local time, as TIMESTAMP_NTZ.

    NULL when the text is not a valid time in exactly that form. No time
    zone is involved.
    """
    c = as_col(local_time)
    ok = c.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z")
    parts = F.split(F.regexp_replace(c, "[-: ]", "|"), r"\|")
    y, mo, d, h, mi, s = (parts[i].cast("int") for i in range(6))
    valid = ok & F.try_make_timestamp_ntz(y, mo, d, h, mi, s).isNotNull()
    return F.when(valid, F.try_make_timestamp_ntz(y, mo, d, h, F.lit(0), F.lit(0)))
