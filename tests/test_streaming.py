"""Streaming jobs: drained results equal the batch reports, across a restart."""

from __future__ import annotations

from pyspark.sql import functions as F

from linewise.functions.text import hour_start
from linewise.plans import bank, crime, inputs
from linewise.sources import ingest as I
from linewise.sources import lines as L
from linewise.sources import storage
from linewise.streaming import jobs as S


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def land(spark, sf, table, folder, lo, hi):
    """Copy a slice of a line table into the landing folder as one new file."""
    part = L.read_line_table(spark, sf, table).where((F.col("line_no") >= lo) & (F.col("line_no") < hi))
    part.coalesce(1).write.mode("overwrite").parquet(f"{folder}/{table}_{lo}")


def test_flight_ingest_survives_restart(spark, sf0001, scratch):
    landing = f"{scratch}/landing"
    land(spark, sf0001, L.FLIGHTS, landing, 0, 200)
    land(spark, sf0001, L.FLIGHTS, landing, 200, 350)

    def run():
        lines = S.stream_lines(spark, f"{landing}/*", max_files_per_trigger=1)
        q = S.flight_stream_ingest(spark, lines, f"{scratch}/t", f"{scratch}/ck")
        q.awaitTermination()

    run()
    land(spark, sf0001, L.FLIGHTS, landing, 350, 10**9)
    run()
    flights = I.ingest_flights(L.read_line_table(spark, sf0001, L.FLIGHTS))
    got = storage.read_valid(spark, f"{scratch}/t", flights)
    assert same(got, inputs.flights(spark, sf0001))
    rejected = storage.read_rejected(spark, f"{scratch}/t", flights)
    assert same(rejected, flights.rejected)


def test_keyed_streams_equal_batch(spark, sf0001, scratch):
    landing = f"{scratch}/landing"
    for table in (L.INCIDENTS, L.RATINGS, L.LEDGER_A, L.LEDGER_B):
        land(spark, sf0001, table, landing, 0, 300)

    def run(name, start):
        q = start(f"{scratch}/{name}/t", f"{scratch}/{name}/ck")
        q.awaitTermination()

    def stream(table):
        return S.stream_lines(spark, f"{landing}/{table}_*", max_files_per_trigger=1)

    starts = {
        "inc": lambda t, c: S.incident_counts_stream(spark, stream(L.INCIDENTS), t, c),
        "rat": lambda t, c: S.rating_stream_movie_stats(spark, stream(L.RATINGS), t, c),
        "bal": lambda t, c: S.ledger_balance_stream(spark, stream(L.LEDGER_A), stream(L.LEDGER_B), t, c),
    }
    for name, start in starts.items():
        run(name, start)
    for table in (L.INCIDENTS, L.RATINGS, L.LEDGER_A, L.LEDGER_B):
        land(spark, sf0001, table, landing, 300, 10**9)
    for name, start in starts.items():
        run(name, start)

    inc = inputs.incidents(spark, sf0001)
    assert same(S.read_keyed(spark, f"{scratch}/inc/t"), crime.incidents_by_fbi_code(inc))
    rt = inputs.ratings(spark, sf0001)
    exp = rt.groupBy("movie_id").agg(F.count("*").alias("n_ratings"), F.avg("rating").alias("avg_rating"))
    got = S.read_keyed(spark, f"{scratch}/rat/t")
    joined = got.join(exp, "movie_id", "full")
    assert joined.count() == exp.count() == got.count()
    a, b = inputs.ledgers(spark, sf0001)
    bal = bank.signed_ledger(a, b).groupBy("account_id").agg(
        F.sum("amount").alias("balance"), F.count("*").alias("n_txns")
    )
    assert same(S.read_keyed(spark, f"{scratch}/bal/t"), bal)


def test_hourly_calls_count_late_lines(spark, sf0001, scratch):
    landing = f"{scratch}/landing"
    land(spark, sf0001, L.CALLS, landing, 0, 10**9)
    q = S.calls_hourly_stream(spark, S.stream_lines(spark, f"{landing}/*"), f"{scratch}/t", f"{scratch}/ck")
    q.awaitTermination()
    calls = inputs.calls(spark, sf0001).select(hour_start(F.col("called_at")).alias("hour_start"), "category")
    exp = calls.where("hour_start is not null").groupBy("hour_start", "category").agg(F.count("*").alias("n_calls"))
    got = S.read_keyed(spark, f"{scratch}/t")
    assert dict(got.dtypes)["hour_start"] == "timestamp_ntz"
    assert same(got, exp)


def test_call_hour_parsing(spark):
    df = spark.createDataFrame(
        [("2015-12-10 20:57:44",), ("2015-02-30 01:00:00",), ("2015-3-1 1:2:3",), ("x",)], "s STRING"
    )
    got = [r[0] for r in df.select(hour_start(F.col("s")).cast("string")).collect()]
    assert got == ["2015-12-10 20:00:00", None, None, None]
