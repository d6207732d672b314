"""Laws the reports must obey, and approximate answers checked against exact ones."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from linewise.plans import bank, crime, emergency, flights, inputs, movies
from linewise.sources import storage


@pytest.fixture(scope="module")
def ledgers(spark, sf001):
    return inputs.ledgers(spark, sf001)


def test_balances_sum_to_signed_total(ledgers):
    a, b = ledgers
    total = bank.signed_ledger(a, b).agg(F.sum("amount")).first()[0]
    assert bank.account_balances(a, b).agg(F.sum("balance")).first()[0] == total


def test_pair_average_equals_mean_of_pairs(ledgers):
    a, b = ledgers
    pairs = bank.ledger_pair_join(a, b).agg(F.count("*"), F.sum("pair_amount")).first()
    avg = bank.ledger_pair_average(a, b).first()
    assert avg["n_pairs"] == pairs[0] and avg["total_amount"] == pairs[1]
    assert math.isclose(avg["avg_amount"], pairs[1] / pairs[0])


def test_yearly_net_rolls_up_to_balances(ledgers):
    a, b = ledgers
    net = bank.account_yearly_net(a, b).groupBy("account_id").agg(F.sum("net_amount").alias("balance"))
    bal = bank.account_balances(a, b)
    assert net.exceptAll(bal).count() == 0 and bal.exceptAll(net).count() == 0


def test_empty_ledgers_give_defined_figures(spark, ledgers):
    a, b = ledgers
    ea, eb = a.limit(0), b.limit(0)
    rows = {r["ledger"]: r for r in bank.ledger_summary(ea, eb).collect()}
    assert rows["a"]["n_txns"] == 0 and rows["a"]["total_amount"] == 0 and rows["a"]["avg_amount"] is None
    pair = bank.ledger_pair_average(ea, eb).first()
    assert (pair["n_pairs"], pair["total_amount"], pair["avg_amount"]) == (0, 0, None)
    assert bank.top_account(ea, eb).count() == 0


def test_approx_distinct_accounts_within_ten_percent(ledgers):
    a, b = ledgers
    exact = {
        r["year"]: r["n"]
        for r in bank.signed_ledger(a, b, with_year=True).groupBy("year")
        .agg(F.countDistinct("account_id").alias("n")).collect()
    }
    for r in bank.approx_distinct_accounts_per_year(a, b).collect():
        assert abs(r["n_accounts_approx"] - exact[r["year"]]) <= 0.1 * exact[r["year"]]


@pytest.fixture(scope="module")
def incidents(spark, sf001):
    return inputs.incidents(spark, sf001)


def test_district_counts_sum_to_rows(incidents):
    assert crime.incidents_by_district(incidents).agg(F.sum("n_incidents")).first()[0] == incidents.count()
    cube = crime.incidents_by_district_year_type(incidents).groupBy("district").agg(
        F.sum("n_incidents").alias("n_incidents")
    )
    assert cube.exceptAll(crime.incidents_by_district(incidents)).count() == 0


def test_types_by_location_brute_force(incidents):
    got = {r["location"]: (list(r["types"]), r["n_incidents"]) for r in crime.incident_types_by_location(incidents).collect()}
    brute = {}
    for r in incidents.select("location", "primary_type").collect():
        brute.setdefault(r[0], []).append(r[1])
    assert got == {k: (sorted(v), len(v)) for k, v in brute.items()}


def test_top_locations_within_bounds(incidents):
    exact = {
        r[0]: r[1]
        for r in incidents.where(F.col("location") != "").groupBy("location").count().collect()
    }
    n = sum(exact.values())
    c20 = sorted(exact.values(), reverse=True)[19]
    got = {r["location"]: r["n_approx"] for r in crime.approx_top_locations(incidents).collect()}
    assert len(got) == 20
    for loc, est in got.items():
        assert exact[loc] >= c20 - 0.001 * n and abs(est - exact[loc]) <= 0.001 * n
    for loc, c in exact.items():
        if c > c20 + 0.001 * n:
            assert loc in got


def test_label_maximum_is_textual(spark):
    # Labels " 7", "25" and "100": the space sorts first, so "25" is greatest
    # although district 7 has the most rows and 100 the highest number.
    rows = [(7,)] * 100 + [(25,)] * 5 + [(100,)]
    got = crime.max_by_label_district(spark.createDataFrame(rows, "district INT")).first()
    assert (got["district"], got["n_incidents"]) == (25, 5)


@pytest.fixture(scope="module")
def fl(spark, sf001):
    return inputs.flights(spark, sf001)


def test_flagship_agrees_with_parts(fl):
    report = flights.airline_delay_report(fl)
    rates = flights.airline_delay_rates(fl)
    means = flights.airline_mean_delay(fl).select("airline", "avg_delay")
    assert report.select("airline", "n_flights", "n_delayed", "pct_delayed").exceptAll(rates).count() == 0
    assert report.select("airline", "avg_delay").exceptAll(means).count() == 0
    assert report.agg(F.sum("n_flights")).first()[0] == fl.count()


def test_quantiles_within_rank_error(fl):
    delays = {}
    for r in fl.select("airline", "dep_delay").collect():
        delays.setdefault(r[0], []).append(r[1])
    for r in flights.approx_delay_quantiles_by_airline(fl).collect():
        values = sorted(delays[r["airline"]])
        n = len(values)
        assert r["n_flights"] == n
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n


def test_report_text_round_trip(spark, fl, scratch):
    lines = flights.airline_report_lines(flights.airline_delay_report(fl))
    storage.write_report(lines, "report", f"{scratch}/report")
    back = sorted(r[0] for r in spark.read.text(f"{scratch}/report/text").collect())
    assert back == sorted(r["line"] for r in lines.collect())


def test_report_text_format(spark):
    from decimal import ROUND_HALF_UP, Decimal

    rows = [("AA", "American airlines_Inc", 12, 3, 25.005, 12.25), ("ZZ", "ZZ", 123456, 0, 0.0, None),
            ("B6", "JetBlue Airways", 8, 1, 12.5, 0.05)]
    df = spark.createDataFrame(rows, "airline STRING, airline_name STRING, n_flights BIGINT, n_delayed BIGINT, pct_delayed DOUBLE, avg_delay DOUBLE")
    got = {r["airline"]: r["line"] for r in flights.airline_report_lines(df).collect()}

    def fixed(x, places):
        return str(Decimal(x).quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP))

    for a, name, n, d, pct, avg in rows:
        avg_text = "NaN" if avg is None else fixed(avg, 1)
        expected = (f"(Airline_Company-{name:>25},  Total_Flights-{n:>5}, Delayed_Flights-{d:>5}, "
                    f"Percentage_Delayed--{fixed(pct, 2)}%, Average_Delayed--{avg_text})")
        assert got[a] == expected


def test_capped_report_uses_first_kept_lines(spark, sf001):
    from linewise.sources import lines as L

    lines = L.read_line_table(spark, sf001, L.FLIGHTS)
    full = flights.airline_delay_report(inputs.flights(spark, sf001))
    same = flights.airline_delay_report_capped(lines, cap=10**9)
    assert full.exceptAll(same).count() == 0
    small = flights.airline_delay_report_capped(lines, cap=100)
    assert small.agg(F.sum("n_flights")).first()[0] <= 100


@pytest.fixture(scope="module")
def geo(spark, sf001):
    return inputs.calls(spark, sf001), inputs.zipcodes(spark, sf001)


def test_matched_plus_unmatched_calls(geo):
    calls, zips = geo
    unmatched = emergency.unmatched_call_zips(calls, zips).agg(F.sum("n_calls")).first()[0] or 0
    matched = calls.join(zips.select("zip").distinct(), "zip", "left_semi").count()
    assert matched + unmatched == calls.count()


def test_township_counts_sum_to_calls(geo):
    calls, _ = geo
    assert emergency.calls_per_township_category(calls).agg(F.sum("n_calls")).first()[0] == calls.count()


@pytest.fixture(scope="module")
def rt(spark, sf001):
    return inputs.ratings(spark, sf001)


def test_histogram_shares_sum_to_one(rt):
    assert math.isclose(movies.rating_value_histogram(rt).agg(F.sum("share")).first()[0], 1.0)


def test_approx_raters_within_ten_percent(rt):
    exact = {r[0]: r[1] for r in rt.groupBy("movie_id").agg(F.countDistinct("user_id")).collect()}
    for r in movies.approx_distinct_raters_per_movie(rt).collect():
        assert abs(r["n_users_approx"] - exact[r["movie_id"]]) <= 0.1 * exact[r["movie_id"]]


def test_catalog_keeps_latest_listing(spark):
    # Made-up listings for the test: movie 7 is corrected by a later line.
    df = spark.createDataFrame(
        [(1, 7, "A (1990)", ["Drama"], "1990"), (5, 7, "A (1990)", ["Comedy"], "1990"),
         (3, 8, "B (1991)", ["War"], "1991")],
        "line_no BIGINT, movie_id INT, title STRING, genres ARRAY<STRING>, year STRING",
    )
    got = {r["movie_id"]: (r["line_no"], list(r["genres"])) for r in movies.current_catalog(df).collect()}
    assert got == {7: (5, ["Comedy"]), 8: (3, ["War"])}


def test_hot_account_pairs_are_dealt_without_loss(spark):
    a = spark.createDataFrame([(i, "99", i) for i in range(300)] + [(900, "7", 5), (901, None, 1)],
                              "line_no BIGINT, account_id STRING, amount BIGINT")
    b = spark.createDataFrame([(i, "99", 1000 * i) for i in range(40)] + [(50, "7", 2), (51, "8", 3)],
                              "line_no BIGINT, account_id STRING, amount BIGINT")
    got = sorted(map(tuple, bank.ledger_pair_join(a, b, pairs_per_part=500).collect()))
    assert got == sorted([("99", i + 1000 * k) for i in range(300) for k in range(40)] + [("7", 7)])
