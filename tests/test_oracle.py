"""Every query that has a DuckDB statement returns the same rows as it at sf0.01."""

from __future__ import annotations

import math

import duckdb
import pytest
from queries import query

from linewise.plans import sql
from linewise.sources import lines as L

ORACLES = sql.oracle_queries()


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


@pytest.fixture(scope="module")
def duck(sf001):
    con = duckdb.connect()
    for t in L.ALL_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{L.line_table_path(sf001, t)}')")
    return con


@pytest.mark.parametrize("name", sorted(ORACLES))
def test_matches_duckdb(spark, sf001, duck, name):
    expected = _rows(duck.execute(ORACLES[name]).fetchall())
    got = _rows(query(name)(spark, sf001).collect())
    assert got == expected


ODD_REPORTS = ["ingest_ledger_a", "ingest_ledger_b", "ingest_incidents", "ingest_calls",
               "ingest_zipcodes", "ingest_flights", "ingest_movies", "ingest_ratings",
               "account_balances", "incident_types_by_location", "calls_by_city_category",
               "airline_delay_report", "genre_avg_rating", "duplicate_zip_codes"]


def test_oracles_cover_the_batch_reports():
    assert len(ORACLES) >= 55


@pytest.mark.parametrize("name", ["ingest_ledger_a", "ingest_ledger_b", "ingest_incidents", "ingest_calls",
                                  "ingest_zipcodes", "ingest_flights", "ingest_movies", "ingest_ratings",
                                  "airline_report_text"])
def test_results_do_not_depend_on_ansi_mode(spark, sf0001, name):
    before = spark.conf.get("spark.sql.ansi.enabled")
    try:
        spark.conf.set("spark.sql.ansi.enabled", "true")
        strict = _rows(query(name)(spark, sf0001).collect())
        spark.conf.set("spark.sql.ansi.enabled", "false")
        lenient = _rows(query(name)(spark, sf0001).collect())
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
    assert strict == lenient
