"""Structured Streaming versions of the ingest and count jobs.

Sources are folders into which line tables (``line_no, line`` parquet
files) arrive; each new file is picked up once, in arrival order, and its
lines are parsed exactly as the batch ingestion jobs parse them.

Exactly-once results rest on two things:

* the query checkpoint (offsets and aggregation state) lives in a durable
  folder, so a restarted query resumes from the last committed micro-batch;
* every sink write is idempotent for a given batch id - appends go through Spark's
  file sink, and keyed tables commit versions that record the last batch applied, so a
  replayed batch is skipped.

Stateful counts use Spark's own state store in ``update`` mode: each
micro-batch emits the absolute figures of the keys it touched, which are
merged into a versioned table (:mod:`linewise.operators.upsert`). No
watermark is set by default, so late lines always count; the state holds
one small row per key.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from linewise.operators import upsert
from linewise.plans import bank
from linewise.functions.text import hour_start
from linewise.sources import ingest as I
from linewise.sources import storage
from linewise.sources.lines import (
    CALLS, FLIGHTS, INCIDENTS, LEDGER_A, LEDGER_B, LINE_SCHEMA, RATINGS,
)


def stream_lines(
    spark: SparkSession,
    path: str,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A streaming line table over the parquet files arriving at ``path``.

    ``path`` is a folder or a glob pattern; ``file_glob`` further selects
    file names (for instance ``flight_lines*.parquet``) when several tables
    share a folder. ``max_files_per_trigger`` bounds each micro-batch.
    """
    reader = spark.readStream.schema(LINE_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path).select("line_no", "line")


def _start(
    df: DataFrame,
    checkpoint: str,
    handler: Callable[[DataFrame, int], None],
    output_mode: str,
    available_now: bool,
    name: str,
) -> StreamingQuery:
    writer = (
        df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(handler)
        .queryName(f"{name}_{uuid.uuid4().hex[:8]}")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def _keyed_upsert_handler(
    spark: SparkSession, table: str, key: list[str], finish: Callable[[DataFrame], DataFrame]
) -> Callable[[DataFrame, int], None]:
    """Merge each micro-batch's updated rows into ``table``, newest batch winning."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        head = upsert.latest_commit(spark, table)
        if head is not None and head[1].get("batch", -1) >= batch_id:
            return
        batch.persist()
        try:
            if batch.isEmpty():
                return
            rows = finish(batch).withColumn("_batch", F.lit(batch_id).cast("bigint"))
            cols = [c for c in rows.columns if c not in key]

            def newest(stacked: DataFrame) -> DataFrame:
                latest = F.max_by(F.struct(*cols), "_batch").alias("_r")
                return stacked.groupBy(*key).agg(latest).select(*key, *[f"_r.{c}" for c in cols])

            upsert.merge_by_key(spark, table, rows, key, newest, {"batch": batch_id})
        finally:
            batch.unpersist()

    return handle


def read_keyed(spark: SparkSession, table: str) -> DataFrame | None:
    """Current rows of a table kept by one of the keyed streams (bookkeeping dropped)."""
    current = upsert.read_current(spark, table)
    return None if current is None else current.drop("_batch")


def flight_stream_ingest(
    spark: SparkSession, lines: DataFrame, table: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Continuously type arriving flight lines; append rows and quarantined lines to ``table``.

    The table is partitioned by ``outcome``, as :func:`linewise.sources.storage.write_ingested`
    lays it out. Spark's file sink logs each batch's files, so restarts neither lose nor
    double rows.
    """
    writer = (
        storage.outcome_rows(I.ingest_flights(lines)).writeStream.format("parquet")
        .partitionBy("outcome").option("checkpointLocation", checkpoint)
        .queryName(f"flight_stream_ingest_{uuid.uuid4().hex[:8]}")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start(table)


def incident_counts_stream(
    spark: SparkSession, lines: DataFrame, table: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Running incident counts per FBI code, kept in ``table``."""
    counts = I.ingest_incidents(lines).valid.groupBy("fbi_code").agg(
        F.count(F.lit(1)).alias("n_incidents")
    )
    handler = _keyed_upsert_handler(spark, table, ["fbi_code"], lambda b: b)
    return _start(counts, checkpoint, handler, "update", available_now, "incident_counts_stream")


def calls_hourly_stream(
    spark: SparkSession,
    lines: DataFrame,
    table: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Calls per (clock hour, category) from a call stream.

    The hourly state never closes, so every late call still counts.
    """
    calls = I.ingest_calls(lines).valid.select(
        hour_start(F.col("called_at")).alias("hour_start"), "category"
    ).where(F.col("hour_start").isNotNull())
    counts = calls.groupBy("hour_start", "category").agg(F.count(F.lit(1)).alias("n_calls"))
    handler = _keyed_upsert_handler(spark, table, ["hour_start", "category"], lambda b: b)
    return _start(counts, checkpoint, handler, "update", available_now, "calls_hourly_stream")


def rating_stream_movie_stats(
    spark: SparkSession, lines: DataFrame, table: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Per-movie rating count and mean, kept current as rating lines arrive."""
    stats = I.ingest_ratings(lines).valid.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("n_ratings"), F.sum("rating").alias("sum_rating")
    )

    def finish(batch: DataFrame) -> DataFrame:
        return batch.select(
            "movie_id", "n_ratings", (F.col("sum_rating") / F.col("n_ratings")).alias("avg_rating")
        )

    handler = _keyed_upsert_handler(spark, table, ["movie_id"], finish)
    return _start(stats, checkpoint, handler, "update", available_now, "rating_stream_movie_stats")


def ledger_balance_stream(
    spark: SparkSession,
    ledger_a_lines: DataFrame,
    ledger_b_lines: DataFrame,
    table: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Account balances and row counts kept current as lines of both ledgers arrive."""
    signed = bank.signed_ledger(
        I.ingest_ledger_a(ledger_a_lines).valid, I.ingest_ledger_b(ledger_b_lines).valid
    )
    balances = signed.groupBy("account_id").agg(
        F.sum("amount").cast("bigint").alias("balance"), F.count(F.lit(1)).alias("n_txns")
    )
    handler = _keyed_upsert_handler(spark, table, ["account_id"], lambda b: b)
    return _start(balances, checkpoint, handler, "update", available_now, "ledger_balance_stream")


# Entry points over a dataset folder: each line table is read as a stream
# (its existing file forms the first micro-batch), drained with an
# available-now trigger, and the sink table is returned.


def _table_glob(folder: str, table: str) -> str:
    return f"{folder.rstrip('/')}/{table}.parquet*"


def _drain(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def flight_stream_ingest_at(spark: SparkSession, folder: str) -> DataFrame:
    base = storage.fresh_folder(spark, "flight_stream_ingest")
    lines = stream_lines(spark, _table_glob(folder, FLIGHTS))
    _drain(flight_stream_ingest(spark, lines, f"{base}/table", f"{base}/checkpoint"))
    return storage.read_valid(spark, f"{base}/table", I.ingest_flights(lines))


def _keyed_at(
    spark: SparkSession, name: str, schema: str, start: Callable[[str, str], StreamingQuery]
) -> DataFrame:
    """Drain a keyed stream into a fresh table and read it; no valid lines give an empty table."""
    base = storage.fresh_folder(spark, name)
    _drain(start(f"{base}/table", f"{base}/checkpoint"))
    rows = read_keyed(spark, f"{base}/table")
    return spark.createDataFrame([], schema) if rows is None else rows


def incident_counts_stream_at(spark: SparkSession, folder: str) -> DataFrame:
    lines = stream_lines(spark, _table_glob(folder, INCIDENTS))
    return _keyed_at(
        spark, "incident_counts_stream", "fbi_code STRING, n_incidents BIGINT",
        lambda t, c: incident_counts_stream(spark, lines, t, c)
    ).select("fbi_code", "n_incidents")


def calls_hourly_stream_at(spark: SparkSession, folder: str) -> DataFrame:
    lines = stream_lines(spark, _table_glob(folder, CALLS))
    return _keyed_at(
        spark, "calls_hourly_stream", "hour_start TIMESTAMP_NTZ, category STRING, n_calls BIGINT",
        lambda t, c: calls_hourly_stream(spark, lines, t, c)
    ).select("hour_start", "category", "n_calls")


def rating_stream_movie_stats_at(spark: SparkSession, folder: str) -> DataFrame:
    lines = stream_lines(spark, _table_glob(folder, RATINGS))
    return _keyed_at(
        spark, "rating_stream_movie_stats", "movie_id INT, n_ratings BIGINT, avg_rating DOUBLE",
        lambda t, c: rating_stream_movie_stats(spark, lines, t, c)
    ).select("movie_id", "n_ratings", "avg_rating")


def ledger_balance_stream_at(spark: SparkSession, folder: str) -> DataFrame:
    a = stream_lines(spark, _table_glob(folder, LEDGER_A))
    b = stream_lines(spark, _table_glob(folder, LEDGER_B))
    return _keyed_at(
        spark, "ledger_balance_stream", "account_id STRING, balance BIGINT, n_txns BIGINT",
        lambda t, c: ledger_balance_stream(spark, a, b, t, c)
    ).select("account_id", "balance", "n_txns")
