"""Incremental jobs that keep a keyed table current as new lines arrive.

Each run takes the lines whose ``line_no`` is above the progress mark of the
table's last commit (and at most the highest line number seen when the run
starts), reduces them to one row per key, merges them in and commits the
new version together with the new marks. A run that fails before its commit
leaves no trace; rerunning it applies the batch exactly once. A run with no
new lines commits nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linewise.operators import upsert
from linewise.plans import bank, movies
from linewise.sources import ingest as I
from linewise.sources import lines as L
from linewise.sources import storage


def _pending(lines: DataFrame, after: int) -> tuple[DataFrame, int | None]:
    """Lines after the mark, bounded by the highest line number now present."""
    fresh = lines.where(F.col("line_no") > F.lit(after))
    top = fresh.agg(F.max("line_no")).first()[0]
    if top is None:
        return fresh.limit(0), None
    return fresh.where(F.col("line_no") <= F.lit(top)), int(top)


def _balances(ledger_a_lines: DataFrame, ledger_b_lines: DataFrame) -> DataFrame:
    """Balance and number of transactions per account in these lines."""
    signed = bank.signed_ledger(I.ingest_ledger_a(ledger_a_lines).valid, I.ingest_ledger_b(ledger_b_lines).valid)
    return signed.groupBy("account_id").agg(
        F.sum("amount").cast("bigint").alias("balance"),
        F.count(F.lit(1)).alias("n_txns"),
    )


def account_balance_upsert(
    spark: SparkSession, table: str, ledger_a_lines: DataFrame, ledger_b_lines: DataFrame
) -> int | None:
    """Merge unprocessed ledger lines into the balances table at ``table``.

    The table holds ``account_id, balance, n_txns``; balances add up the
    signed amounts (debits exactly ``D`` negative) of valid rows of both
    ledgers. Returns the committed version, or None when nothing was new.
    """
    head = upsert.latest_commit(spark, table)
    marks = head[1] if head else {"a": -1, "b": -1}
    a_lines, a_top = _pending(ledger_a_lines, marks["a"])
    b_lines, b_top = _pending(ledger_b_lines, marks["b"])
    if a_top is None and b_top is None:
        return None
    batch = _balances(a_lines, b_lines)

    def add(stacked: DataFrame) -> DataFrame:
        return stacked.groupBy("account_id").agg(
            F.sum("balance").cast("bigint").alias("balance"),
            F.sum("n_txns").cast("bigint").alias("n_txns"),
        )

    new_marks = {"a": a_top if a_top is not None else marks["a"],
                 "b": b_top if b_top is not None else marks["b"]}
    return upsert.merge_by_key(spark, table, batch, ["account_id"], add, new_marks)


def movie_catalog_upsert(spark: SparkSession, table: str, movie_lines: DataFrame) -> int | None:
    """Merge unprocessed catalogue lines into the current-catalogue table at ``table``.

    One row per movie id: its valid listing with the greatest line number,
    so a later listing or correction replaces the earlier one. Returns the
    committed version, or None when nothing was new.
    """
    head = upsert.latest_commit(spark, table)
    mark = head[1]["movies"] if head else -1
    fresh, top = _pending(movie_lines, mark)
    if top is None:
        return None
    batch = movies.current_catalog(I.ingest_movies(fresh).valid)
    return upsert.merge_by_key(
        spark, table, batch, ["movie_id"], movies.current_catalog, {"movies": top}
    )


def account_balance_upsert_at(spark: SparkSession, folder: str) -> DataFrame:
    table = storage.fresh_folder(spark, "account_balances")
    a = L.read_line_table(spark, folder, L.LEDGER_A)
    b = L.read_line_table(spark, folder, L.LEDGER_B)
    account_balance_upsert(spark, table, a, b)
    account_balance_upsert(spark, table, a, b)
    return upsert.read_current(spark, table) or _balances(a, b)


def movie_catalog_upsert_at(spark: SparkSession, folder: str) -> DataFrame:
    table = storage.fresh_folder(spark, "movie_catalog")
    lines = L.read_line_table(spark, folder, L.MOVIES)
    movie_catalog_upsert(spark, table, lines)
    movie_catalog_upsert(spark, table, lines)
    catalog = upsert.read_current(spark, table) or movies.current_catalog(I.ingest_movies(lines).valid)
    return catalog.select(*movies.CATALOG_COLUMNS)
