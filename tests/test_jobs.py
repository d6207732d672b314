"""Whole jobs agree with the single reports; incremental upserts survive reruns."""

from __future__ import annotations

import pytest
from conftest import lines_df
from pyspark.sql import functions as F
from queries import query

from linewise.operators import upsert
from linewise.plans import bank, crime, emergency, flights, inputs, jobs, movies, upserts
from linewise.sources import ingest as I
from linewise.sources import lines as L
from linewise.sources import storage


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_bank_job_equals_reports(spark, sf0001, scratch):
    out = jobs.bank_ledger_job(
        spark, L.line_table_path(sf0001, L.LEDGER_A), L.line_table_path(sf0001, L.LEDGER_B), scratch
    )
    a, b = inputs.ledgers(spark, sf0001)
    got = {(r.metric, r.ledger, r.key): r.value for r in out.collect()}
    for r in bank.ledger_summary(a, b).collect():
        for k in ("n_txns", "total_amount", "avg_amount"):
            assert got.get(("summary", r.ledger, k)) == (None if r[k] is None else float(r[k]))
    pair = bank.ledger_pair_average(a, b).first()
    assert got[("pair", "ab", "n_pairs")] == pair.n_pairs
    assert got[("pair", "ab", "avg_amount")] == pytest.approx(pair.avg_amount)
    for r in bank.ledger_yearly_average(a, b).collect():
        assert got[("yearly", r.ledger, r.year)] == r.avg_amount
    for r in bank.blended_yearly_average(a, b).collect():
        assert got[("blended", "ab", r.year)] == r.avg_amount
    balances = {r.account_id: r.balance for r in bank.account_balances(a, b).collect()}
    assert {k[2]: v for k, v in got.items() if k[0] == "balance"} == balances
    top = bank.max_by_label_account(a, b).first()
    assert got[("top", "ab", top.account_id)] == top.balance
    rejected = storage.read_rejected(
        spark, f"{scratch}/{L.LEDGER_A}", I.ingest_ledger_a(L.read_line_table(spark, sf0001, L.LEDGER_A)))
    assert rejected.count() == (
        L.read_line_table(spark, sf0001, L.LEDGER_A).count() - a.count()
        - L.read_line_table(spark, sf0001, L.LEDGER_A).where(F.col("line").contains("Account_id")).count()
    )


def test_crime_job_equals_reports(spark, sf0001, scratch):
    out = jobs.crime_report_job(spark, L.line_table_path(sf0001, L.INCIDENTS), scratch)
    inc = inputs.incidents(spark, sf0001)
    got = {(r.report, r.key): r.n for r in out.collect()}
    for r in crime.incidents_by_fbi_code(inc).collect():
        assert got[("fbi_code", r.fbi_code)] == r.n_incidents
    for r in crime.theft_arrests_by_district(inc).collect():
        assert got[("theft_arrests", str(r.district))] == r.n_arrests
    assert got[("narcotics", "")] == crime.narcotics_case_count(inc).first()[0]
    for r in crime.incidents_by_district(inc).collect():
        assert got[("district", str(r.district))] == r.n_incidents
    top = crime.max_by_label_district(inc).first()
    assert got[("top_district_label", str(top.district))] == top.n_incidents


def test_emergency_job_equals_reports(spark, sf0001, scratch):
    out = jobs.emergency_calls_job(
        spark, L.line_table_path(sf0001, L.CALLS), L.line_table_path(sf0001, L.ZIPCODES), scratch
    )
    calls, zips = inputs.calls(spark, sf0001), inputs.zipcodes(spark, sf0001)
    state = out.where("level = 'state'").select(F.col("place").alias("state"), "category", "n_calls")
    city = out.where("level = 'city'").select(F.col("place").alias("city"), "category", "n_calls")
    assert same(state, emergency.calls_by_state_category(calls, zips))
    assert same(city, emergency.calls_by_city_category(calls, zips))


def test_flight_job_equals_reports(spark, sf0001, scratch):
    out = jobs.flight_delay_job(spark, L.line_table_path(sf0001, L.FLIGHTS), scratch)
    fl = inputs.flights(spark, sf0001)
    exp = {r.airline: r for r in flights.airline_delay_report(fl).collect()}
    for r in out.collect():
        e = exp.pop(r.airline)
        assert (r.airline_name, r.n_flights, r.n_delayed) == (e.airline_name, e.n_flights, e.n_delayed)
        assert r.pct_delayed == pytest.approx(e.pct_delayed)
        assert (r.avg_delay is None) == (e.avg_delay is None)
        if r.avg_delay is not None:
            assert r.avg_delay == pytest.approx(e.avg_delay)
    assert not exp
    summary = spark.read.parquet(f"{scratch}/flight_summary").first()
    assert summary.n_flights == flights.flight_totals(fl).first().n_flights
    assert summary.pct_dep_delayed == flights.flight_delay_rates(fl).first().pct_dep_delayed


def test_movie_job_equals_reports(spark, sf0001, scratch):
    out = jobs.movie_stats_job(
        spark, L.line_table_path(sf0001, L.MOVIES), L.line_table_path(sf0001, L.RATINGS), scratch
    )
    mv, rt = inputs.movies(spark, sf0001), inputs.ratings(spark, sf0001)
    part = out.where("report = 'movies_per_genre'").select(F.col("key").alias("genre"), F.col("n").alias("n_movies"))
    assert same(part, movies.movies_per_genre(mv))
    part = out.where("report = 'avg_rating_per_user'").select(F.col("key").cast("int").alias("user_id"), "avg_rating")
    assert same(part, movies.avg_rating_per_user(rt))
    part = out.where("report = 'movie_1_by_year'").select(F.col("key").alias("year"), "avg_rating")
    assert same(part, movies.movie_rating_by_year(rt, 1))


def test_balance_upsert_in_batches(spark, sf0001, scratch):
    a = L.read_line_table(spark, sf0001, L.LEDGER_A)
    b = L.read_line_table(spark, sf0001, L.LEDGER_B)
    table = f"{scratch}/balances"
    cuts = [150, 300, None]
    for cut in cuts:
        part = (lambda df: df) if cut is None else (lambda df, c=cut: df.where(F.col("line_no") < c))
        upserts.account_balance_upsert(spark, table, part(a), part(b))
    assert upserts.account_balance_upsert(spark, table, a, b) is None
    va, vb = inputs.ledgers(spark, sf0001)
    expected = bank.signed_ledger(va, vb).groupBy("account_id").agg(
        F.sum("amount").alias("balance"), F.count("*").alias("n_txns")
    )
    assert same(upsert.read_current(spark, table), expected)


def newest(stacked):
    return stacked.groupBy("k").agg(F.max("v").alias("v"))


def test_crashed_write_leaves_the_old_version(spark, scratch):
    table = f"{scratch}/t"
    df = spark.createDataFrame([("x", 1)], "k STRING, v BIGINT")
    upsert.merge_by_key(spark, table, df, ["k"], newest, {"m": 1})
    # A run that died before its commit record: data without a record.
    df.withColumn("v", F.lit(99)).write.parquet(f"{table}/data/2-orphan/bucket=0")
    assert upsert.read_current(spark, table).first().v == 1
    upsert.merge_by_key(spark, table, df.withColumn("v", F.lit(2).cast("bigint")), ["k"], newest, {"m": 2})
    assert upsert.read_current(spark, table).first().v == 2
    assert upsert.latest_commit(spark, table) == (2, {"m": 2})


def test_small_batches_leave_other_buckets_alone(spark, scratch):
    table = f"{scratch}/t"
    rows = spark.range(1000).selectExpr("CAST(id AS STRING) AS k", "id AS v")
    upsert.merge_by_key(spark, table, rows, ["k"], newest, {}, buckets=16)
    before = {f.rsplit("/", 1)[0] for f in upsert.read_current(spark, table).inputFiles()}
    batch = spark.createDataFrame([("7", 5000), ("new", 1)], "k STRING, v BIGINT")
    upsert.merge_by_key(spark, table, batch, ["k"], newest, {})
    current = upsert.read_current(spark, table)
    after = {f.rsplit("/", 1)[0] for f in current.inputFiles()}
    assert len(before) == len(after) == 16 and 1 <= len(after - before) <= 2
    want = {str(i): i for i in range(1000)} | {"7": 5000, "new": 1}
    assert dict(map(tuple, current.collect())) == want and current.count() == 1001
    upsert.merge_by_key(spark, table, batch.limit(0), ["k"], newest, {"m": 3})
    assert upsert.read_current(spark, table).count() == 1001


def test_catalog_upsert_later_listing_wins(spark, scratch):
    # Made-up catalogue lines for the test, arriving in two runs.
    first = ["movieId,title,genres", "1,Alpha (1990),Drama", "2,Beta (1991),War"]
    later = first + ["1,Alpha (1990),Comedy|Drama", "3,Gamma (1992),"]
    table = f"{scratch}/catalog"
    upserts.movie_catalog_upsert(spark, table, lines_df(spark, first))
    upserts.movie_catalog_upsert(spark, table, lines_df(spark, later))
    assert upserts.movie_catalog_upsert(spark, table, lines_df(spark, later)) is None
    got = {r.movie_id: (r.line_no, list(r.genres)) for r in upsert.read_current(spark, table).collect()}
    assert got == {1: (3, ["Comedy", "Drama"]), 2: (2, ["War"])}


def test_jobs_read_raw_text_files(spark, sf0001, scratch):
    src = L.read_line_table(spark, sf0001, L.INCIDENTS)
    L.lines_to_text(src, f"{scratch}/incidents_text")
    from_text = jobs.crime_report_job(spark, f"{scratch}/incidents_text", f"{scratch}/a", text=True)
    from_table = jobs.crime_report_job(spark, L.line_table_path(sf0001, L.INCIDENTS), f"{scratch}/b")
    assert same(from_text, from_table)
    back = L.read_text_lines(spark, f"{scratch}/incidents_text")
    assert same(back.select("line"), src.select("line"))
    assert back.select("line_no").distinct().count() == back.count()


def test_job_refuses_to_write_over_existing_output(spark, sf0001, scratch):
    path = L.line_table_path(sf0001, L.FLIGHTS)
    jobs.flight_delay_job(spark, path, f"{scratch}/out")
    with pytest.raises(Exception):
        jobs.flight_delay_job(spark, path, f"{scratch}/out")


EMPTY_INPUT_QUERIES = [
    "ingest_ledger_a", "ingest_ledger_b", "ingest_incidents", "ingest_calls", "ingest_zipcodes", "ingest_flights",
    "ingest_movies", "ingest_ratings", "bank_ledger_job", "crime_report_job", "emergency_calls_job", "flight_delay_job",
    "movie_stats_job",
    "flight_stream_ingest", "incident_counts_stream", "calls_hourly_stream",
    "rating_stream_movie_stats", "ledger_balance_stream", "account_balance_upsert", "movie_catalog_upsert",
]


@pytest.fixture(scope="module")
def no_lines(spark, tmp_path_factory):
    """A dataset folder whose line tables are all empty."""
    folder = str(tmp_path_factory.mktemp("empty"))
    for name in L.ALL_TABLES:
        spark.createDataFrame([], L.LINE_SCHEMA).write.parquet(L.line_table_path(folder, name))
    return folder


@pytest.mark.parametrize("name", EMPTY_INPUT_QUERIES)
def test_empty_tables_keep_their_types(spark, sf0001, no_lines, name):
    empty = query(name)(spark, no_lines)
    assert empty.dtypes == query(name)(spark, sf0001).dtypes
    assert all(row.asDict().get("n", 0) in (0, None) for row in empty.collect())
