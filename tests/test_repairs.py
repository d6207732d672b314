"""Crash-safe commits, complete rankings, and splitting at commas outside quotes."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest import lines_df
from linewise.functions.text import epoch_seconds_year
from linewise.operators import upsert
from linewise.operators.graph import pagerank
from linewise.plans import learning
from linewise.sources.ingest import ingest_incidents, ingest_movies


def add_up(rows):
    return rows.groupBy("k").agg(F.sum("n").alias("n"))


def test_half_written_record_does_not_block_or_count(spark, scratch):
    table = f"{scratch}/table"
    one = spark.createDataFrame([("a", 1)], "k STRING, n BIGINT")
    upsert.merge_by_key(spark, table, one, ["k"], add_up, {"batch": 0})
    # What a writer leaves that dies while it writes its record.
    spark.createDataFrame([("{",)], "record STRING").write.text(f"{table}/_commits/_attempt-2-dead")
    upsert.merge_by_key(spark, table, one, ["k"], add_up, {"batch": 1})
    assert upsert.latest_commit(spark, table) == (2, {"batch": 1})
    assert [tuple(r) for r in upsert.read_current(spark, table).collect()] == [("a", 2)]


def test_taken_version_is_refused(spark, scratch):
    for name in ("a", "b"):
        spark.range(1).write.json(f"{scratch}/{name}")
    with pytest.raises(Exception, match="exist"):
        upsert._move(spark, f"{scratch}/a", f"{scratch}/b")


def test_rank_keeps_nodes_without_in_links(spark):
    edges = spark.createDataFrame([("A", "B", 1), ("B", "C", 1), ("C", "B", 1)], "src STRING, dst STRING, weight BIGINT")
    ranks = {r.node: r["rank"] for r in pagerank(edges).collect()}
    assert ranks == pytest.approx({"A": 0.05, "B": 0.4865, "C": 0.4635}, abs=1e-3)
    with pytest.raises(RuntimeError):
        pagerank(edges, max_iter=5)


def test_commas_inside_quotes_never_split(spark):
    movies = lines_df(spark, ['5,The "A, B" Show (1990),Drama', '6,"Harbor, ""The"" (1998)",Comedy|Drama'])
    rows = ingest_movies(movies).valid.orderBy("movie_id").collect()
    assert [(r.title, r.genres) for r in rows] == [
        ('The "A, B" Show (1990)', ["Drama"]), ('Harbor, "The" (1998)', ["Comedy", "Drama"])]
    fields = ["1", "N1", "t", "b", "0486", "THEFT", 'LARGE "A, B" X', "SHOP", "true", "false", "1", "2", "3", "4", "06",
              "", "", "2015", "u", "", "", '"(1.0, 2.0)"']
    row = ingest_incidents(lines_df(spark, [",".join(fields)])).valid.first()
    assert row.description == 'LARGE "A, B" X' and row.location == "(1.0, 2.0)"


@pytest.mark.parametrize(("seconds", "year"), [
    (0, "1970"), (946684799, "1999"), (946684800, "2000"), (253402300800, "10000"), (-62135596801, "0000"),
    (1112484819000, "37223")])
def test_rating_year_is_never_cut(spark, seconds, year):
    assert spark.createDataFrame([(seconds,)], "s BIGINT").select(epoch_seconds_year("s")).first()[0] == year


def test_delay_classifier_learns_the_scheduled_hour(spark):
    # Made-up flights: those planned for the evening leave late.
    flights = spark.range(3000).select(
        F.col("id").alias("line_no"), F.lit("AA").alias("airline"), F.lit("X").alias("origin"), F.lit("Y").alias("dest"),
        F.lit("2015-1-2").alias("flight_date"), F.format_string("%d%02d", F.col("id") % 24, F.col("id") % 60).alias("scheduled"),
        F.when(F.col("id") % 24 >= 14, 20).otherwise(-3).alias("dep_delay"))
    result = learning.flight_delay_classifier(flights).first()
    assert result.accuracy > result.majority_accuracy + 0.25 and result.auc > 0.95
