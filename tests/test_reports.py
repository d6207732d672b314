"""Labelled text of every job, monthly balances and the arrest trend, on small worked cases."""

from __future__ import annotations

import datetime
from random import Random

from conftest import lines_df

from linewise.plans import bank, crime
from linewise.sources import storage
from linewise.sources.ingest import ingest_incidents


def lines(df):
    return sorted(r.line for r in df.collect())


def test_text_files_hold_the_lines(spark, scratch):
    table = storage.write_report(spark.createDataFrame([("a", "x 1"), ("b", "y 2")], "key STRING, line STRING"), "r", scratch + "/r")
    assert sorted(r.value for r in spark.read.text(f"{scratch}/r/text").collect()) == lines(table) == ["x 1", "y 2"]


def test_monthly_balance(spark):
    a = lines_df(spark, ["Account_id,Name,Txn_Date,Type,Amount", "1,N,09-03-2015,C,$50", "1,N,2015-03-31,D,$20",
                         "1,N,9-5-2015,D,$40", "1,N,30-02-2015,C,$9", "1,N, 1-3-2015,C,$9"])
    b = lines_df(spark, ["1,N,ATM,1-1-2015,C,$5", "2,N,ATM,1-1-15xx,C,$5"])
    dated = bank.dated_ledger(a, b)
    assert sorted((r.ledger, r.line_no) for r in dated.where("txn_date IS NULL").collect()) == [("a", 4), ("a", 5), ("b", 1)]
    assert sorted(map(tuple, bank.ledger_monthly_balance(dated).collect())) == [
        ("1", datetime.date(2015, 1, 1), 1, 5, 5), ("1", datetime.date(2015, 3, 1), 2, 30, 35),
        ("1", datetime.date(2015, 5, 1), 1, -40, -5)]


def test_arrest_trend(spark):
    def line(case, kind, arrest, year):
        return f"{case},N,when,block,0110,{kind},d,place,{arrest},false,1,7,3,4,06,1,2,{year},then,1.0,2.0,"

    incidents = ingest_incidents(lines_df(spark, [
        line(1, "THEFT", "true", 2015), line(2, "THEFT", "TRUE", 2015), line(3, "Theft", "Y", 2015),
        line(4, "THEFT", "true", 2016)])).valid
    assert sorted(map(tuple, crime.incident_arrest_trend(incidents).collect())) == [
        (2015, "THEFT", 2, 1, 0.5), (2015, "Theft", 1, 0, 0.0), (2016, "THEFT", 1, 1, 1.0)]
