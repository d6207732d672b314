"""Ingestion jobs on small made-up files, odd lines included, and on the sample data."""

from __future__ import annotations

import re

import pytest
from conftest import lines_df
from pyspark.sql import functions as F

from linewise.plans.quality import INGEST_JOBS
from linewise.sources import ingest as I
from linewise.sources import lines as L


def rows(df):
    return [tuple(r) for r in df.orderBy("line_no").collect()]


def test_ledger_a(spark):
    # Made-up ledger lines for the test, with the usual dirt.
    lines = lines_df(spark, [
        "Account_id,Name,Txn_Date,Type,Amount",
        "101,Ada,05-01-2015,C,$500",
        "101,  Ada ,09-03-2015,D,$201",
        "102,Bo,11-07-2016,d,$12.99",
        "99,Cy,2017-02-02,CR,USD 40",
        "103,Di,24,D,$5",
        "104,Ed,01-01-2015,C,n/a",
        "105,Fay,01-01-2015,C,$1,200",
        '"Gil, Jr",106,01-01-2015,C,$7',
        "107,Hal,01-01-2015,,-40,memo text",
        "",
        "Account_id,Name,Txn_Date,Type,Amount",
    ])
    ing = I.ingest_ledger_a(lines)
    assert rows(ing.valid) == [
        (1, "101", "Ada", "2015", "C", 500),
        (2, "101", "  Ada ", "2015", "D", 201),
        (3, "102", "Bo", "2016", "d", 12),
        (4, "99", "Cy", "2-02", "CR", 40),
        (7, "105", "Fay", "2015", "C", 1),
        (9, "107", "Hal", "2015", "", 40),
    ]
    assert [r.line_no for r in ing.rejected.orderBy("line_no").collect()] == [5, 6, 8, 10]
    assert ing.dropped.count() == 2


def test_ledger_b(spark):
    # Made-up ledger lines for the test.
    lines = lines_df(spark, [
        "Account_id,Name,Mode,Txn_Date,Type,Amount",
        "101,Ada,ATM,06-01-2015,D,$ 100",
        "101,Ada,WEB,08-08-2016,C,$1 001",
        "103,Di,,01-12-2016,D,€45",
        "104,Ed,POS,01-12-2016,C,500",
        "105,Fay,POS,01-12-2016,C,$-5",
        "106,Gil,POS,01-12-2016,C,$12.50",
        "107,Hal,POS,01-12-2016,C,",
        "108,Ivy,POS,1-1,C,$5",
    ])
    ing = I.ingest_ledger_b(lines)
    assert rows(ing.valid) == [
        (1, "101", "Ada", "ATM", "2015", "D", 100),
        (2, "101", "Ada", "WEB", "2016", "C", 1001),
        (3, "103", "Di", "", "2016", "D", 45),
        (4, "104", "Ed", "POS", "2016", "C", 0),
        (5, "105", "Fay", "POS", "2016", "C", -5),
    ]
    assert ing.rejected.count() == 3


def test_incidents(spark):
    # Made-up incident lines for the test: quoted commas, padded district,
    # blank coordinates, a blank ward and a short line.
    good = ('1,HX1,01/05/2015,1XX W ELM ST,0820,THEFT,"RETAIL, OVER $500",STORE,true,false,'
            '711,007,15,67,06,1165000,1860000,2015,02/01/2015,41.7,-87.6,"(41.7, -87.6)"')
    blank_xy = ("3,HX3,01/07/2015,2XX N OAK ST,1811,NARCOTICS ,POSSESSION,ALLEY,TRUE,false,"
                "712,7,15,67,18,,,2015,02/01/2015,,,")
    no_ward = ("4,HX4,01/08/2015,3XX S ASH ST,0810,THEFT,WALLET,PARK,true,false,"
               "2511,25,,19,06,1,2,2015,02/01/2015,41.9,-87.7,x")
    short = "5,HX5,01/09/2015"
    ing = I.ingest_incidents(lines_df(spark, [good, blank_xy, no_ward, short]))
    v = ing.valid.orderBy("line_no").collect()
    assert len(v) == 2
    assert v[0]["description"] == "RETAIL, OVER $500" and v[0]["district"] == 7
    assert v[0]["location"] == "(41.7, -87.6)" and v[0]["iucr"] == "0820"
    assert v[1]["x_coord"] == 0 and v[1]["y_coord"] == 0
    assert v[1]["latitude"] == "00.000000000" and v[1]["location"] == ""
    assert v[1]["primary_type"] == "NARCOTICS " and v[1]["arrest"] == "TRUE"
    assert ing.rejected.count() == 2 and ing.dropped.count() == 0


def test_calls(spark):
    # Made-up call lines for the test.
    lines = lines_df(spark, [
        "lat,lng,desc,zip,title,timeStamp,twp,addr,e",
        "40.1,-75.3,MAIN ST,19401,EMS: FALL,2015-12-10 17:40:00,NORTH,MAIN ST,1",
        "40.3,-75.1,PINE RD,0501,Fire: ALARM: ZONE 2,2015-12-10 17:42:00,EAST,PINE RD,1",
        "40.4,-75.0,ASH LN,19401,Traffic: CRASH,2015-12-10 17:43:00,,ASH LN,1",
        "40.5,-75.4,flat tire,19401,Traffic: BREAKDOWN,2015-12-10 17:44:00,WEST,FIR CT,1",
        "40.6,-75.5,ELM ST,19401,Traffic,2015-12-10 17:45:00,WEST,ELM ST,1",
        "40.6,-75.5,ELM ST,19401,ems: x,2015-12-10 17:45:00,WEST,ELM ST,x",
        "40.6,-75.5,A, B ST,19401,EMS: X,2015-12-10 17:45:00,WEST,ELM ST,1",
    ])
    ing = I.ingest_calls(lines)
    v = rows(ing.valid.select("line_no", "zip", "category", "township", "e"))
    assert v == [(1, 19401, "EMS", "NORTH", 1), (2, 501, "Fire", "EAST", 1)]
    assert ing.dropped.count() == 3
    assert ing.rejected.count() == 3


def test_zipcodes(spark):
    # Made-up zip lines for the test.
    lines = lines_df(spark, [
        '"zip","city","state","latitude","longitude","timezone","dst"',
        '"01057","New Hope","PA","41.311104","-108.733865","-8","1"',
        '"01057","NEW HOPE","PA","41.3","-108.7","-8","1"',
        '"02433","Rock Springs","PA","x","-74.7","-5","1"',
        "",
    ])
    ing = I.ingest_zipcodes(lines)
    assert rows(ing.valid) == [
        (1, 1057, "NewHope", "PA", 41.311104, -108.733865, -8, 1),
        (2, 1057, "NEWHOPE", "PA", 41.3, -108.7, -8, 1),
    ]
    assert ing.rejected.count() == 2


def test_flights(spark):
    # Made-up flight lines for the test.
    base = "2015,1,2,5,AA,10,N1,JFK,LAX,0900,{dep},{delay},10,0910,300,290,270,2475,1200,5,1230,{arr},{adelay},0,0,,"
    lines = lines_df(spark, [
        "YEAR,MONTH,DAY,WEEKDAY,CARRIER",
        base.format(dep="2400", delay="5", arr="2400", adelay="-3"),
        base.format(dep="0901", delay="N/A", arr="1220", adelay="-10"),
        "2015,1,2,5,AA,10,N1,JFK,LAX,0900,,,,,300,,,2475,,,1230,,,0,1,B,",
        "2015,1,2,5,AA,10,N1,JFK,LAX,0900,0905,5,10,0910,300,290,270,2475,1200,5,1230",
        base.format(dep="0855", delay="-5", arr="1220", adelay="-10") + "long note",
    ])
    ing = I.ingest_flights(lines)
    v = ing.valid.orderBy("line_no").collect()
    assert [r.line_no for r in v] == [1]
    assert v[0]["flight_date"] == "2015-1-2" and v[0]["dep_time"] == "0000"
    assert v[0]["arr_time"] == "0000" and v[0]["dep_delay"] == 5.0 and v[0]["distance"] == 2475.0
    # The long note follows blank fields, so its line is gapped and dropped.
    assert ing.dropped.count() == 3 and ing.rejected.count() == 2


def test_movies(spark):
    # Made-up catalogue lines for the test.
    lines = lines_df(spark, [
        "movieId,title,genres",
        '9,"Hollow, The (1944)",Sci-Fi|Drama|Musical|Musical',
        "10,Night Ferry (2001) ,Comedy|",
        '11,"""Signal (1969)""",Drama',
        "12,Ink,Thriller",
        "13,Silent Harbor,(no genres listed)",
        "x,Bad Id (1990),Drama",
        "14,No Genres (1990),",
    ])
    ing = I.ingest_movies(lines)
    assert rows(ing.valid) == [
        (1, 9, "Hollow, The (1944)", ["Sci-Fi", "Drama", "Musical", "Musical"], "1944"),
        (2, 10, "Night Ferry (2001) ", ["Comedy"], "2001"),
        (3, 11, '"Signal (1969)"', ["Drama"], "969)"),
        (5, 13, "Silent Harbor", ["(no genres listed)"], "arbo"),
    ]
    assert ing.rejected.count() == 3


def test_ratings(spark):
    # Made-up rating lines for the test.
    lines = lines_df(spark, [
        "userId,movieId,rating,timestamp",
        "1,892,5.0,946684799",
        "1,82,3.5,946684800",
        "2,82,good,946684800",
        "2,82,,946684800",
        "3,99999999999,4.0,1",
    ])
    ing = I.ingest_ratings(lines)
    assert rows(ing.valid) == [(1, 1, 892, 5.0, "1999"), (2, 1, 82, 3.5, "2000")]
    assert ing.rejected.count() == 3


@pytest.mark.parametrize("table", L.ALL_TABLES)
def test_every_line_accounted(spark, sf001, table):
    lines = L.read_line_table(spark, sf001, table)
    ing = INGEST_JOBS[table](lines)
    counts = {r["outcome"]: r["count"] for r in ing.outcomes.groupBy("outcome").count().collect()}
    assert sum(counts.values()) == lines.count()
    assert counts.get(I.VALID, 0) == ing.valid.count() > 0
    if table == L.INCIDENTS:
        assert counts.get(I.DROPPED, 0) == 0


def test_outcomes_do_not_depend_on_partitioning(spark, sf001):
    lines = L.read_line_table(spark, sf001, L.FLIGHTS)
    a = I.ingest_flights(lines).valid
    b = I.ingest_flights(lines.repartition(7, F.rand(3))).valid
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_written_outcomes_round_trip(spark, sf0001, tmp_path):
    from linewise.sources import storage

    ing = I.ingest_movies(L.read_line_table(spark, sf0001, L.MOVIES))
    path = str(tmp_path / "movies")
    storage.write_ingested(ing, path)
    valid = storage.read_valid(spark, path, ing)
    assert valid.exceptAll(ing.valid).count() == 0 and ing.valid.exceptAll(valid).count() == 0
    rejected = storage.read_rejected(spark, path, ing)
    assert rejected.exceptAll(ing.rejected).count() == 0 and ing.rejected.exceptAll(rejected).count() == 0


def test_row_cap_counts_kept_lines_that_are_rejected(spark):
    from linewise.plans import flights

    # Made-up flight lines for the test: headers, gapped and untypable lines mixed in.
    good = "2015,1,2,5,{c},10,N1,JFK,LAX,0900,0905,{d},10,0910,300,290,270,2475,1200,5,1230,1235,5,0,0"
    texts = []
    for i in range(60):
        if i % 7 == 0:
            texts.append("YEAR,MONTH,DAY")
        elif i % 5 == 0:
            texts.append("2015,1,2,5,AA,10,N1,JFK,,,0905")
        elif i % 3 == 0:
            texts.append(good.format(c="UA", d="N/A"))
        else:
            texts.append(good.format(c="AA" if i % 2 else "DL", d=str(i - 30)))
    lines = lines_df(spark, texts)
    for cap in (1, 10, 25, 1000):
        kept = [(n, t) for n, t in enumerate(texts)
                if "YEAR" not in t and not re.search("[A-Za-z0-9],{2,}[A-Za-z0-9]", t)][:cap]
        cut = {n for n, _ in kept}
        expected = I.ingest_flights(lines.where(F.col("line_no").isin(list(cut)))).valid
        got = flights.capped_flights(lines, cap)
        assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_text_lines_are_numbered_in_file_order(spark, tmp_path):
    sizes = {"a b.txt": 30, "a+.txt": 4000, "b.txt": 1, "c%20.txt": 0, "d.txt": 700, "é.txt": 3}
    ends = ["\n", "\r\n", "\r"]
    want = []
    for k, (name, size) in enumerate(sizes.items()):
        lines = ["" if i % 9 == 4 else f"{name} {i % 50}" for i in range(size)]
        (tmp_path / name).write_bytes(b"".join((line + ends[k % 3]).encode() for line in lines))
        want += lines

    def read():
        return [tuple(r) for r in L.read_text_lines(spark, str(tmp_path)).orderBy("line_no").collect()]

    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        for size in ("128m", "10000", "777"):
            spark.conf.set("spark.sql.files.maxPartitionBytes", size)
            assert read() == list(enumerate(want, 1))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_later_files_change_no_earlier_number(spark, tmp_path):
    # Files above 16 MB, so that Spark divides them by itself and differently once there are more.
    text = "".join(f"{i:07d}{'x' * 93}\n" for i in range(200_000))
    (tmp_path / "a.txt").write_text(text)
    before = L.read_text_lines(spark, str(tmp_path))
    assert before.where(F.col("line_no") != F.substring("line", 1, 7).cast("bigint") + 1).count() == 0
    (tmp_path / "b.txt").write_text(text * 3)
    after = L.read_text_lines(spark, str(tmp_path))
    assert after.agg(F.count("*"), F.countDistinct("line_no"), F.max("line_no")).first()[:] == (800_000,) * 3
    number = (F.col("line_no") - 1) % 200_000
    assert after.where(number != F.substring("line", 1, 7).cast("bigint")).count() == 0


def test_lines_of_text_are_counted_in_one_scan(spark, tmp_path, monkeypatch):
    scans, staged = {}, L.staged

    def watched(df, purpose):
        scans[purpose] = df._jdf.queryExecution().sparkPlan().toString().count("FileScan")
        return staged(df, purpose)

    monkeypatch.setattr(L, "staged", watched)
    for name in ("b.txt", "a.txt"):
        (tmp_path / name).write_text(f"first of {name}\n\nlast of {name}\n")
    got = L.read_text_lines(spark, str(tmp_path)).orderBy("line_no").collect()
    assert [tuple(r) for r in got] == [
        (1, "first of a.txt"), (2, ""), (3, "last of a.txt"), (4, "first of b.txt"), (5, ""), (6, "last of b.txt")]
    assert scans == {"text_lines": 1, "text_blocks": 1}


def test_an_empty_folder_gives_an_empty_line_table(spark, tmp_path):
    (tmp_path / "a.txt").write_text("")
    assert L.read_text_lines(spark, str(tmp_path)).collect() == []
