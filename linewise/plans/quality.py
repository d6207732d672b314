"""Data-quality figures over all eight line tables.

These account for every input line (dropped, typed or rejected) and
measure exact repeats, which the reports deliberately keep.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linewise.sources import ingest as I
from linewise.sources import lines as L

INGEST_JOBS = {
    L.LEDGER_A: I.ingest_ledger_a,
    L.LEDGER_B: I.ingest_ledger_b,
    L.INCIDENTS: I.ingest_incidents,
    L.CALLS: I.ingest_calls,
    L.ZIPCODES: I.ingest_zipcodes,
    L.FLIGHTS: I.ingest_flights,
    L.MOVIES: I.ingest_movies,
    L.RATINGS: I.ingest_ratings,
}


def line_accounting(source: str, ingested: I.Ingested) -> DataFrame:
    """One row: lines, dropped, valid and rejected counts of one ingestion."""
    outcome = F.col("outcome")
    return ingested.outcomes.select("outcome").agg(
        F.lit(source).alias("source"),
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(outcome == I.DROPPED).alias("n_dropped"),
        F.count_if(outcome == I.VALID).alias("n_valid"),
        F.count_if(outcome == I.REJECTED).alias("n_rejected"),
    )


def duplicate_lines(source: str, lines: DataFrame) -> DataFrame:
    """One row: lines, distinct texts, repeats and the largest copy count.

    Lines are counted per SHA-256 digest, which stands for the exact text, so no text is
    shuffled. Counts are combined in each task first, so a text repeated a billion times
    costs one counter per task.
    """
    per_text = lines.groupBy(F.unhex(F.sha2("line", 256)).alias("digest")).agg(F.count(F.lit(1)).alias("n"))
    return per_text.agg(
        F.lit(source).alias("source"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("n_lines"),
        F.count(F.lit(1)).alias("n_distinct"),
        F.coalesce(F.max("n"), F.lit(0)).cast("bigint").alias("max_copies"),
    ).select(
        "source",
        "n_lines",
        "n_distinct",
        (F.col("n_lines") - F.col("n_distinct")).alias("n_repeated"),
        "max_copies",
    )


def ingest_line_accounting_at(spark: SparkSession, folder: str) -> DataFrame:
    parts = [
        line_accounting(name, job(L.read_line_table(spark, folder, name)))
        for name, job in INGEST_JOBS.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def duplicate_line_counts_at(spark: SparkSession, folder: str) -> DataFrame:
    parts = [duplicate_lines(name, L.read_line_table(spark, folder, name)) for name in L.ALL_TABLES]
    return reduce(DataFrame.unionByName, parts)
