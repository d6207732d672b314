"""Typed inputs of the reports, read from a dataset folder of line tables.

Each helper reads the raw line tables it needs and runs the matching
ingestion job; reports then work on the valid rows only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linewise.sources import ingest as I
from linewise.sources import lines as L


def ledgers(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Valid rows of ledger system 1 and ledger system 2."""
    a = I.ingest_ledger_a(L.read_line_table(spark, folder, L.LEDGER_A)).valid
    b = I.ingest_ledger_b(L.read_line_table(spark, folder, L.LEDGER_B)).valid
    return a, b


def incidents(spark: SparkSession, folder: str) -> DataFrame:
    """Valid incident rows."""
    return I.ingest_incidents(L.read_line_table(spark, folder, L.INCIDENTS)).valid


def calls(spark: SparkSession, folder: str) -> DataFrame:
    """Valid emergency call rows."""
    return I.ingest_calls(L.read_line_table(spark, folder, L.CALLS)).valid


def zipcodes(spark: SparkSession, folder: str) -> DataFrame:
    """Valid zip-code geography rows."""
    return I.ingest_zipcodes(L.read_line_table(spark, folder, L.ZIPCODES)).valid


def flights(spark: SparkSession, folder: str) -> DataFrame:
    """Valid flight rows, uncapped."""
    return I.ingest_flights(L.read_line_table(spark, folder, L.FLIGHTS)).valid


def movies(spark: SparkSession, folder: str) -> DataFrame:
    """Valid movie listings, corrections included."""
    return I.ingest_movies(L.read_line_table(spark, folder, L.MOVIES)).valid


def ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Valid rating rows."""
    return I.ingest_ratings(L.read_line_table(spark, folder, L.RATINGS)).valid
