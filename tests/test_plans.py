"""Physical plans: built-in expressions only, no pair products, pruned scans."""

from __future__ import annotations

import pytest
from queries import query

from linewise.plans import emergency, flights, inputs
from linewise.plans import sql
from linewise.sources import lines as L

BANNED = ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
          "BroadcastNestedLoopJoin")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(sql.oracle_queries()))
def test_no_python_or_pair_products(spark, sf0001, name):
    text = plan_text(query(name)(spark, sf0001))
    for word in BANNED:
        assert word not in text, word


def test_flagship_scans_once_and_aggregates_in_two_phases(spark, sf0001):
    df = flights.airline_delay_report_at(spark, sf0001)
    df.collect()
    final = plan_text(df).split("== Initial Plan ==")[0]
    assert final.count("FileScan parquet") == 1
    assert "line:string" in final.split("ReadSchema:")[1]
    assert "partial_count" in final and "Exchange hashpartitioning(airline" in final


def test_capped_report_prunes_by_line_number(spark, sf0001):
    lines = L.read_line_table(spark, sf0001, L.FLIGHTS)
    df = flights.airline_delay_report_capped(lines, cap=100)
    text = plan_text(df)
    assert "LessThanOrEqual(line_no" in text


def test_calls_are_counted_before_the_zip_join(spark, sf0001):
    df = emergency.calls_by_state_category(inputs.calls(spark, sf0001), inputs.zipcodes(spark, sf0001))
    text = df._jdf.queryExecution().optimizedPlan().toString()
    join_at = text.index("Join Inner")
    assert "Aggregate [zip" in text[join_at:]


def _joins_aggregated_inputs(df, key: str) -> bool:
    text = df._jdf.queryExecution().optimizedPlan().toString()
    join_at = text.index("Join Inner")
    return f"Aggregate [{key}" in text[join_at:]


def test_pair_average_never_builds_pairs(spark, sf0001):
    from linewise.plans import bank

    a, b = inputs.ledgers(spark, sf0001)
    df = bank.ledger_pair_average(a, b)
    assert _joins_aggregated_inputs(df, "account_id")
    text = df._jdf.queryExecution().optimizedPlan().toString()
    assert text.count("Aggregate [account_id") == 2


def test_genre_ratings_reduce_ratings_before_the_catalogue_join(spark, sf0001):
    from linewise.plans import movies

    rt, mv = inputs.ratings(spark, sf0001), inputs.movies(spark, sf0001)
    df = movies.genre_avg_rating(rt, movies.current_catalog(mv))
    assert _joins_aggregated_inputs(df, "movie_id")
