"""Ingestion jobs: typed tables out of raw line tables.

Each job classifies every line once, in a single narrow pass with no
shuffle:

* ``dropped`` - removed before splitting by the file's header-token (and,
  where the format asks for it, blank-field or gap) filter;
* ``valid`` - typed into one output row;
* ``rejected`` - kept, but a required field is missing or does not type.

The result is an :class:`Ingested`, whose ``outcomes`` DataFrame carries all
three kinds side by side so that a job can write typed rows and quarantine in
one scan of the input (see :func:`linewise.sources.storage.write_ingested`).
Nothing is trimmed, recased or de-duplicated unless the format says so.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linewise.functions import numbers as N
from linewise.functions import text as T
from linewise.operators.cleaning import has_blank_field, has_gap, is_header_line

VALID = "valid"
REJECTED = "rejected"
DROPPED = "dropped"

LEDGER_A_COLUMNS = ("line_no", "account_id", "name", "year", "txn_type", "amount")
LEDGER_B_COLUMNS = ("line_no", "account_id", "name", "txn_mode", "year", "txn_type", "amount")
CALL_COLUMNS = (
    "line_no", "latitude", "longitude", "description", "zip", "category", "called_at",
    "township", "address", "e",
)
ZIPCODE_COLUMNS = ("line_no", "zip", "city", "state", "latitude", "longitude", "timezone", "dst")
RATING_COLUMNS = ("line_no", "user_id", "movie_id", "rating", "year")


@dataclass(frozen=True)
class Ingested:
    """Outcome of one ingestion job.

    ``outcomes`` has ``line_no``, ``line``, ``outcome`` and the typed columns
    (meaningful only where ``outcome`` is ``valid``); ``columns`` names the
    typed table's columns in order, starting with ``line_no``.
    """

    outcomes: DataFrame
    columns: tuple[str, ...]

    @property
    def valid(self) -> DataFrame:
        """Typed rows, one per valid line."""
        return self.outcomes.where(F.col("outcome") == VALID).select(*self.columns)

    @property
    def rejected(self) -> DataFrame:
        """Quarantined lines: ``line_no`` and the raw ``line``."""
        return self.outcomes.where(F.col("outcome") == REJECTED).select("line_no", "line")

    @property
    def dropped(self) -> DataFrame:
        """Lines removed before splitting (headers, blank-field or gapped lines)."""
        return self.outcomes.where(F.col("outcome") == DROPPED).select("line_no", "line")


@dataclass(frozen=True)
class _Spec:
    """The expressions of one ingestion job, independent of any input."""

    parse: Column
    outcome: Column
    typed: tuple[Column, ...]
    columns: tuple[str, ...]


# Expressions are plain unresolved Columns, so each job builds them once per
# process and applies them to any number of inputs.
_SPECS: dict[tuple, _Spec] = {}


def _cached(key: tuple, build) -> _Spec:
    spec = _SPECS.get(key)
    if spec is None:
        spec = _SPECS[key] = build()
    return spec


def _apply(lines: DataFrame, spec: _Spec) -> Ingested:
    parsed = lines.select("line_no", "line", spec.parse)
    out = parsed.select("line_no", "line", spec.outcome.alias("outcome"), *spec.typed)
    return Ingested(out, spec.columns)


def _classify(
    parse: Column, dropped: Column, valid: Column, typed: list[Column], columns: tuple[str, ...]
) -> _Spec:
    outcome = (
        F.when(dropped, F.lit(DROPPED)).when(valid, F.lit(VALID)).otherwise(F.lit(REJECTED))
    )
    return _Spec(parse, outcome, tuple(typed), tuple(columns))


def _once(**parsed: Column) -> Column:
    """A generator attaching parsed values to each line, evaluated exactly once per line.

    The values come out of a one-row generator (``inline`` of a one-element
    array). A plain projection would be inlined by the optimizer into every
    filter pushed below it, so the validity test would split the line again
    for each field it checks; a generator's output cannot be pushed through,
    while filters on the raw line (header and gap tests) still run first.
    """
    row = F.struct(*[c.alias(k) for k, c in parsed.items()])
    return F.inline(F.array(row))


def _split(text: Column | None = None) -> Column:
    """Parse that attaches the comma-split fields as ``_f``."""
    src = F.col("line") if text is None else text
    return _once(_f=T.split_fields(src))


def _f(i: int) -> Column:
    return T.field(F.col("_f"), i)


def ingest_ledger_a(lines: DataFrame, header_token: str = "Account_id") -> Ingested:
    """Ledger system 1: ``account_id, name, date, type, amount``.

    Lines containing ``header_token`` anywhere are dropped. Fields split on
    every comma (quotes are ordinary); the year is the last four characters of
    the date, unchecked; the amount is the first run of ASCII digits, so sign
    and cents are lost (``$12.99`` gives 12, ``$1,200`` gives 1). A line needs
    five fields, a date of at least four characters and a digit in the amount.
    """

    def build() -> _Spec:
        p = _split()
        amount = T.first_digit_run(_f(4))
        valid = (F.size(F.col("_f")) >= 5) & (F.length(_f(2)) >= 4) & amount.isNotNull()
        typed = [
            _f(0).alias("account_id"),
            _f(1).alias("name"),
            T.last_chars(_f(2), 4).alias("year"),
            _f(3).alias("txn_type"),
            amount.alias("amount"),
        ]
        return _classify(p, is_header_line(header_token), valid, typed, LEDGER_A_COLUMNS)

    return _apply(lines, _cached(("ingest_ledger_a", header_token), build))


def ingest_ledger_b(lines: DataFrame, header_token: str = "Account_id") -> Ingested:
    """Ledger system 2: ``account_id, name, mode, date, type, amount``.

    The amount drops its first character, whatever it is (a currency sign as
    a rule), then all ASCII whitespace, and must then be a signed BIGINT:
    ``$1 001`` gives 1001, ``500`` gives 0, ``$-5`` gives -5, ``$12.50`` is
    rejected.
    """

    def build() -> _Spec:
        p = _split()
        amount = N.as_integer(T.drop_first_char_and_space(_f(5)), "bigint")
        valid = (F.size(F.col("_f")) >= 6) & (F.length(_f(3)) >= 4) & amount.isNotNull()
        typed = [
            _f(0).alias("account_id"),
            _f(1).alias("name"),
            _f(2).alias("txn_mode"),
            T.last_chars(_f(3), 4).alias("year"),
            _f(4).alias("txn_type"),
            amount.alias("amount"),
        ]
        return _classify(p, is_header_line(header_token), valid, typed, LEDGER_B_COLUMNS)

    return _apply(lines, _cached(("ingest_ledger_b", header_token), build))


INCIDENT_FIELDS = (
    "case_id", "case_no", "occurred_at", "block", "iucr", "primary_type", "description",
    "place_type", "arrest", "domestic", "beat", "district", "ward", "community", "fbi_code",
    "x_coord", "y_coord", "year", "updated_at", "latitude", "longitude", "location",
)
_INCIDENT_INTS = {"case_id", "beat", "district", "ward", "community", "year"}
_INCIDENT_ZERO_INTS = {"x_coord", "y_coord"}
_INCIDENT_BLANK_COORD = {"latitude", "longitude"}
BLANK_COORDINATE = "00.000000000"

#: A comma and the field after it; quoted parts, closed or not, may hold commas.
QUOTED_FIELD = r',((?:[^",]++|"[^"]*+(?:"|\z))*+)'


def _quoted_fields(count: Column) -> Column:
    """Quote-aware split of the line.

    Commas inside double quotes do not split, wherever the quotes stand.
    Quotes that enclose a field are removed, and doubled quotes inside them become one.
    """
    fields = F.regexp_extract_all(F.concat(F.lit(","), F.col("line")), F.lit(QUOTED_FIELD), F.lit(1))

    def plain(field: Column) -> Column:
        inner = F.substr(field, F.lit(2), F.length(field) - 2)
        enclosed = (F.length(field) > 1) & field.startswith('"') & field.endswith('"')
        return F.when(enclosed, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)

    return _once(_r=F.transform(fields, plain), _n=count)


def _r(i: int) -> Column:
    return F.coalesce(F.get("_r", F.lit(i)), F.lit(""))


def ingest_incidents(lines: DataFrame) -> Ingested:
    """Police incidents: 22 headerless, quote-aware fields; every line is data.

    Integer fields must be integers (``007`` becomes 7); blank x and y become
    0; blank latitude and longitude become the text ``00.000000000``; other
    fields are kept verbatim, the blank location as ''. Fewer than 22 fields
    rejects the line; later fields are ignored.
    """

    def build() -> _Spec:
        p = _quoted_fields(T.quoted_field_count("line"))
        typed, checks = [], [F.col("_n") >= 22]
        for i, name in enumerate(INCIDENT_FIELDS):
            raw = _r(i)
            if name in _INCIDENT_INTS:
                value = N.as_integer(raw)
                checks.append(value.isNotNull())
            elif name in _INCIDENT_ZERO_INTS:
                value = F.when(raw == "", F.lit(0)).otherwise(N.as_integer(raw))
                checks.append(value.isNotNull())
            elif name in _INCIDENT_BLANK_COORD:
                value = F.when(raw == "", F.lit(BLANK_COORDINATE)).otherwise(raw)
            else:
                value = raw
            typed.append(value.alias(name))
        valid = checks[0]
        for c in checks[1:]:
            valid = valid & c
        return _classify(p, F.lit(False), valid, typed, ("line_no",) + INCIDENT_FIELDS)

    return _apply(lines, _cached(("ingest_incidents",), build))


def ingest_calls(lines: DataFrame, header_token: str = "lat") -> Ingested:
    """Emergency calls: ``lat, lng, desc, zip, title, timeStamp, twp, addr, e``.

    Drops every line containing ``header_token`` (so a description holding
    ``flat`` is lost too) and every line holding ``,,``. The title is reduced
    to its text before the first colon, untrimmed; a title with no colon
    rejects the line.
    """

    def build() -> _Spec:
        p = _split()
        lat, lon = N.as_decimal(_f(0)), N.as_decimal(_f(1))
        zip_code, e = N.as_integer(_f(3)), N.as_integer(_f(8))
        category = T.before_first(_f(4), ":")
        valid = (
            (F.size(F.col("_f")) >= 9) & lat.isNotNull() & lon.isNotNull() & zip_code.isNotNull()
            & e.isNotNull() & category.isNotNull()
        )
        typed = [
            lat.alias("latitude"),
            lon.alias("longitude"),
            _f(2).alias("description"),
            zip_code.alias("zip"),
            category.alias("category"),
            _f(5).alias("called_at"),
            _f(6).alias("township"),
            _f(7).alias("address"),
            e.alias("e"),
        ]
        dropped = is_header_line(header_token) | has_blank_field()
        return _classify(p, dropped, valid, typed, CALL_COLUMNS)

    return _apply(lines, _cached(("ingest_calls", header_token), build))


def ingest_zipcodes(lines: DataFrame, header_token: str = "zip") -> Ingested:
    """Zip-code geography: every field double-quoted.

    All double quotes and spaces are removed first (``"New Hope"`` becomes
    ``NewHope``), then the line is split on commas. Zips lose leading zeros;
    a zip listed twice gives two rows.
    """

    def build() -> _Spec:
        p = _split(T.remove_quotes_and_spaces("line"))
        zip_code, tz, dst = N.as_integer(_f(0)), N.as_integer(_f(5)), N.as_integer(_f(6))
        lat, lon = N.as_decimal(_f(3)), N.as_decimal(_f(4))
        valid = (
            (F.size(F.col("_f")) >= 7) & zip_code.isNotNull() & tz.isNotNull() & dst.isNotNull()
            & lat.isNotNull() & lon.isNotNull()
        )
        typed = [
            zip_code.alias("zip"),
            _f(1).alias("city"),
            _f(2).alias("state"),
            lat.alias("latitude"),
            lon.alias("longitude"),
            tz.alias("timezone"),
            dst.alias("dst"),
        ]
        return _classify(p, is_header_line(header_token), valid, typed, ZIPCODE_COLUMNS)

    return _apply(lines, _cached(("ingest_zipcodes", header_token), build))


FLIGHT_COLUMNS = (
    "line_no", "flight_date", "airline", "flight_no", "origin", "dest", "dep_time",
    "dep_delay", "arr_time", "arr_delay", "air_time", "distance",
)


def flight_drop_condition(header_token: str = "YEAR") -> Column:
    """Header lines, and lines with a comma run between two letters or digits."""
    return is_header_line(header_token) | has_gap()


def ingest_flights(lines: DataFrame, header_token: str = "YEAR") -> Ingested:
    """Flights: eleven columns from a 27-field line.

    Drops header lines and lines with a blank stretch between two filled
    fields (a run at the end of the line, or before ``-``, passes). A line
    needs 23 fields with decimal departure delay, air time, distance and
    arrival delay. Times of ``2400`` become ``0000`` without moving the date.
    """

    def build() -> _Spec:
        p = _split()
        dep_delay, air_time = N.as_decimal(_f(11)), N.as_decimal(_f(16))
        distance, arr_delay = N.as_decimal(_f(17)), N.as_decimal(_f(22))
        valid = (
            (F.size(F.col("_f")) >= 23) & dep_delay.isNotNull() & air_time.isNotNull()
            & distance.isNotNull() & arr_delay.isNotNull()
        )
        typed = [
            T.date_from_parts(_f(0), _f(1), _f(2)).alias("flight_date"),
            _f(4).alias("airline"),
            _f(5).alias("flight_no"),
            _f(7).alias("origin"),
            _f(8).alias("dest"),
            T.normalize_midnight(_f(10)).alias("dep_time"),
            dep_delay.alias("dep_delay"),
            T.normalize_midnight(_f(21)).alias("arr_time"),
            arr_delay.alias("arr_delay"),
            air_time.alias("air_time"),
            distance.alias("distance"),
        ]
        return _classify(p, flight_drop_condition(header_token), valid, typed, FLIGHT_COLUMNS)

    return _apply(lines, _cached(("ingest_flights", header_token), build))


MOVIE_COLUMNS = ("line_no", "movie_id", "title", "genres", "year")


def ingest_movies(lines: DataFrame, header_token: str = "movieId") -> Ingested:
    """Movie catalogue: ``movieId, title, genres`` with quote-aware titles.

    Genres split on ``|`` keeping order and repeats; the year is cut from the
    end of the title by position (``Silent Harbor`` gives ``arbo``). A line
    needs three non-trailing-empty fields, an integer id and a trimmed title
    of at least five characters.
    """

    def build() -> _Spec:
        p = _quoted_fields(T.quoted_last_filled("line"))
        movie_id = N.as_integer(_r(0))
        title = _r(1)
        valid = (
            (F.col("_n") >= 3) & movie_id.isNotNull() & (F.length(T.strip_control(title)) >= 5)
        )
        typed = [
            movie_id.alias("movie_id"),
            title.alias("title"),
            T.split_genres(_r(2)).alias("genres"),
            T.title_year(title).alias("year"),
        ]
        return _classify(p, is_header_line(header_token), valid, typed, MOVIE_COLUMNS)

    return _apply(lines, _cached(("ingest_movies", header_token), build))


def ingest_ratings(lines: DataFrame, header_token: str = "movieId") -> Ingested:
    """Ratings: ``userId, movieId, rating, timestamp``.

    The year is the UTC calendar year of the epoch-seconds timestamp, as
    four-digit text. Movie ids are not checked against the catalogue.
    """

    def build() -> _Spec:
        p = _split()
        user_id, movie_id = N.as_integer(_f(0)), N.as_integer(_f(1))
        rating, seconds = N.as_decimal(_f(2)), N.as_integer(_f(3), "bigint")
        year = T.epoch_seconds_year(seconds)
        valid = (
            (F.size(F.col("_f")) >= 4) & user_id.isNotNull() & movie_id.isNotNull()
            & rating.isNotNull()
            & year.isNotNull()
        )
        typed = [
            user_id.alias("user_id"),
            movie_id.alias("movie_id"),
            rating.alias("rating"),
            year.alias("year"),
        ]
        return _classify(p, is_header_line(header_token), valid, typed, RATING_COLUMNS)

    return _apply(lines, _cached(("ingest_ratings", header_token), build))
