"""Nearest places, shared audiences, gap-free calendars and the pair grid, against brute force.

Places, calls, ratings and accounts are made up for these tests.
"""

from __future__ import annotations

import datetime
import math
import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from linewise.operators.nearest import nearest_places
from linewise.plans import bank, emergency, movies

PLACE = "zip INT, line_no BIGINT, state STRING, city STRING, latitude DOUBLE, longitude DOUBLE"
CALL = "line_no BIGINT, zip INT, category STRING, latitude DOUBLE, longitude DOUBLE, township STRING, called_at STRING"


def distance(a, b, c, d):
    h = (math.sin(math.radians(c - a) / 2) ** 2
         + math.cos(math.radians(a)) * math.cos(math.radians(c)) * math.sin(math.radians(d - b) / 2) ** 2)
    return 2 * 6371 * math.asin(math.sqrt(min(1, h)))


def test_nearest_place_equals_brute_force(spark):
    rng = random.Random(4)
    places = [(i, i, "S", f"c{i}", rng.uniform(-90, 90), rng.uniform(-180, 180)) for i in range(60)]
    places += [(100 + i, 100 + i, "S", f"d{i}", 40 + rng.random(), -75 + rng.random()) for i in range(60)]
    places += [(200, 5, "S", "pole", 90.0, 12.0), (201, 6, "S", "line", 10.0, 179.99), (202, 7, "S", "off", 91.0, 0.0),
               (203, 8, "S", "none", None, 0.0), (150, 9, "S", "twin", 10.0, 179.99), (150, 4, "S", "twin", 10.0, 179.99)]
    points = [(40 + rng.random(), -75 + rng.random()) for _ in range(60)]
    points += [(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(60)]
    points += [(89.9, -168.0), (-90.0, 0.0), (10.0, -179.99), (10.0, 180.0), (-10.0, -180.0), (95.0, 0.0), (None, 1.0), (0.0, 181.0)]
    table = spark.createDataFrame([(i, *p) for i, p in enumerate(points)], "id BIGINT, latitude DOUBLE, longitude DOUBLE")
    near = nearest_places(table, spark.createDataFrame(places, PLACE), ["zip", "line_no"])
    got = {r.id: (r.place.zip, r.place.line_no, r.distance_km) for r in near.collect()}
    listed = [p for p in places if p[4] is not None and abs(p[4]) <= 90]
    for i, (lat, lon) in enumerate(points):
        if lat is None or abs(lat) > 90 or abs(lon) > 180:
            assert i not in got
            continue
        km, zip_, line = min((round(distance(lat, lon, p[4], p[5]), 9), p[0], p[1]) for p in listed)
        assert got[i][:2] == (zip_, line) and got[i][2] == pytest.approx(km, abs=1e-6)


def test_calls_without_any_place_keep_their_rows(spark):
    calls = spark.createDataFrame([(1, 5, "EMS", 40.0, -75.0, "T", ""), (2, 7, "EMS", 99.0, 0.0, "T", ""),
                                   (3, 8, "Fire", 40.0, -75.0, "T", "")], CALL)
    places = spark.createDataFrame([(8, 1, "PA", "X", 99.0, 0.0)], PLACE)
    got = sorted(map(tuple, emergency.calls_located_by_position(calls, places).collect()))
    assert got == [(1, 5, "EMS", None, None, None, None), (2, 7, "EMS", None, None, None, None)]


def test_shared_audiences_of_a_user_who_rated_everything(spark):
    rng = random.Random(1)
    rated = {0: set(range(70))} | {u: set(rng.sample(range(75), rng.randint(1, 12))) for u in range(1, 40)}
    rows = [(u, m, 3.0) for u, ms in rated.items() for m in ms for _ in range(1 + (u == 3))]
    ratings = spark.createDataFrame(rows, "user_id INT, movie_id INT, rating DOUBLE")
    want = Counter(pair for ms in rated.values() for pair in combinations(sorted(ms), 2))
    want += Counter((m, m) for ms in rated.values() for m in ms)
    for slice_size in (7, 256):
        got = movies.shared_audiences(ratings, slice_size).collect()
        assert {(r.movie_a, r.movie_b): r.n for r in got} == want
    catalog = spark.createDataFrame([(m, f"m{m}") for m in range(60)], "movie_id INT, title STRING")
    got = {(r.movie_id, r["rank"]): (r.similar_movie_id, r.similar_title, r.n_both)
           for r in movies.similar_movies(ratings, catalog).collect()}
    expected = {}
    for m in range(75):
        near = [(-n / (want[m, m] + want[o, o] - n), o, n) for o in range(75) if o != m
                and (n := want[min(m, o), max(m, o)])]
        for rank, (_, o, n) in enumerate(sorted(near)[:10], 1):
            expected[m, rank] = (o, f"m{o}" if o < 60 else None, n)
    assert got == expected


def test_only_the_nearest_pairs_leave_the_counting(spark):
    rng = random.Random(2)
    rated = {u: set(rng.sample(range(600), 150)) for u in range(60)}
    ratings = spark.createDataFrame([(u, m, 3.0) for u, ms in rated.items() for m in ms], "user_id INT, movie_id INT, rating DOUBLE")
    raters = {m: {u for u, ms in rated.items() if m in ms} for m in range(600)}
    got = {}
    for r in movies.shared_audiences(ratings, 5_000, nearest=3).collect():
        assert (r.n, r.n_either) == (len(raters[r.movie_a] & raters[r.movie_b]), len(raters[r.movie_a] | raters[r.movie_b]))
        got.setdefault(r.movie_a, []).append((-r.n / r.n_either, r.movie_b))
    assert max(map(len, got.values())) <= 3 * 2
    for m, pairs in got.items():
        want = sorted((-len(raters[m] & raters[o]) / len(raters[m] | raters[o]), o) for o in raters if o != m)
        assert sorted(pairs)[:3] == want[:3]
    assert len(got) == 600


def test_calendar_has_days_without_calls(spark):
    days = [("A", "2024-02-27 01:02:03"), ("A", "2024-03-08 23:59:59"), ("A", "2024-03-08 23:59:59"), ("B", "2024-03-01 00:00:00"),
            ("B", "2024-02-30 00:00:00"), ("C", "soon"), ("", "2024-03-02 10:00:00")]
    calls = spark.createDataFrame([(i, 1, "EMS", 0.0, 0.0, t, at) for i, (t, at) in enumerate(days)], CALL)
    got = {(r.township, r.day): (r.n_calls, r.prev_mean) for r in emergency.township_daily_calls(calls).collect()}
    first = datetime.date(2024, 2, 27)
    assert len(got) == 3 * 11 and {t for t, _ in got} == {"A", "B", ""}
    assert sum(n for n, _ in got.values()) == 5
    assert all((mean is None) == ((day - first).days < 7) for (_, day), (_, mean) in got.items())
    assert got["A", datetime.date(2024, 3, 8)] == (2, 0.0)
    assert got["A", datetime.date(2024, 3, 5)] == (0, pytest.approx(1 / 7))
    assert got["B", datetime.date(2024, 3, 6)] == (0, pytest.approx(1 / 7))
    assert emergency.township_daily_calls(calls.limit(0)).collect() == []


@pytest.mark.parametrize("n_a, n_b", [(1, 4000), (4000, 1), (60, 70), (3, 2000)])
def test_hot_account_pairs_are_spread_over_tasks(spark, n_a, n_b):
    a, b = (spark.range(n).selectExpr("id AS line_no", "'99' AS account_id", "id AS amount") for n in (n_a, n_b))
    before = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        pairs = bank.ledger_pair_join(a, b, pairs_per_part=50)
        per_task = [r.n for r in pairs.groupBy(F.spark_partition_id().alias("task")).agg(F.count("*").alias("n")).collect()]
        got = Counter(r.pair_amount for r in pairs.collect())
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", before)
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert got == Counter(x + y for x in range(n_a) for y in range(n_b))
    assert len(per_task) == 4 and max(per_task) < 0.5 * n_a * n_b


def test_overdraft_periods_equal_a_day_by_day_balance(spark):
    rng = random.Random(9)
    first = datetime.date(2024, 1, 1)
    rows = [(f"{rng.randint(0, 12)}", first + datetime.timedelta(rng.randint(0, 60)), rng.randint(-50, 50)) for _ in range(150)]
    rows += [("99", first, -5), ("99", first, 5), ("98", first, -1), ("97", None, -1)]
    want = []
    for account in {a for a, day, _ in rows if day}:
        run = None
        for k in range(62):
            day = first + datetime.timedelta(k)
            balance = sum(x for a, d, x in rows if a == account and d and d <= day)
            if balance < 0:
                run = (run[0], min(run[1], balance)) if run else (day, balance)
            elif run:
                want.append((account, run[0], day - datetime.timedelta(1), run[1]))
                run = None
        if run:
            want.append((account, run[0], None, run[1]))
    table = spark.createDataFrame(rows, "account_id STRING, txn_date DATE, amount BIGINT")
    assert sorted(map(tuple, bank.overdraft_periods(table).collect()), key=str) == sorted(want, key=str)


def test_open_overdrafts_are_the_negative_final_balances(spark, sf0001):
    monthly = bank.ledger_monthly_balance_at(spark, sf0001)
    last = monthly.groupBy("account_id").agg(F.max_by("balance", "month").alias("balance")).where("balance < 0")
    open_ = bank.overdraft_periods_at(spark, sf0001).where("end_day IS NULL")
    assert sorted(r[0] for r in last.select("account_id").collect()) == sorted(r.account_id for r in open_.collect())
