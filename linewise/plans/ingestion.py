"""Ingestion as runnable jobs: typed table and quarantine written in one pass.

``run_ingest`` reads one raw line table, classifies every line once and
writes ``<output>/<table>`` partitioned by outcome (typed rows under
``outcome=valid``, quarantined lines under ``outcome=rejected``, removed
headers and blank-field lines under ``outcome=dropped``). The ``*_at``
functions do so in a fresh folder and return the typed table read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linewise.plans.quality import INGEST_JOBS
from linewise.sources import lines as L
from linewise.sources import storage


def run_ingest(
    spark: SparkSession, table: str, lines: DataFrame, output: str, columns: tuple[str, ...] | None = None
) -> DataFrame:
    """Ingest ``lines`` as ``table``, write typed rows plus quarantine under ``output`` and read the typed rows back.

    They lie in ``<output>/<table>``; :func:`storage.read_rejected` reads the quarantined lines.
    """
    path = f"{output.rstrip('/')}/{table}"
    ingested = INGEST_JOBS[table](lines)
    storage.write_ingested(ingested, path)
    return storage.read_valid(spark, path, ingested, columns)


def text_folder_to_line_table(spark: SparkSession, text_path: str, output: str) -> DataFrame:
    """Number the lines of a folder of text files and write them as the line table ``output``."""
    L.read_text_lines(spark, text_path).write.parquet(output)
    return spark.read.schema(L.LINE_SCHEMA).parquet(output)


def _valid(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return run_ingest(spark, table, L.read_line_table(spark, folder, table), storage.fresh_folder(spark, "ingest"))


def ingest_ledger_a_at(spark: SparkSession, folder: str) -> DataFrame:
    return _valid(spark, folder, L.LEDGER_A)


def ingest_ledger_b_at(spark: SparkSession, folder: str) -> DataFrame:
    return _valid(spark, folder, L.LEDGER_B)


def ingest_incidents_at(spark: SparkSession, folder: str) -> DataFrame:
    return _valid(spark, folder, L.INCIDENTS)


def ingest_calls_at(spark: SparkSession, folder: str) -> DataFrame:
    return _valid(spark, folder, L.CALLS)


def ingest_zipcodes_at(spark: SparkSession, folder: str) -> DataFrame:
    return _valid(spark, folder, L.ZIPCODES)


def ingest_flights_at(spark: SparkSession, folder: str) -> DataFrame:
    return _valid(spark, folder, L.FLIGHTS)


def ingest_movies_at(spark: SparkSession, folder: str) -> DataFrame:
    return _valid(spark, folder, L.MOVIES)


def ingest_ratings_at(spark: SparkSession, folder: str) -> DataFrame:
    return _valid(spark, folder, L.RATINGS)
