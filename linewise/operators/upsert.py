"""Keyed merges into a versioned parquet table, safe to rerun after a failure.

Rows lie in hash buckets of their key, and a merge rewrites only the buckets that its batch
touches. Nothing is ever overwritten or deleted. A table folder holds

* ``data/<version>-<attempt>/bucket=<b>/`` - the buckets that one write attempt rewrote;
* ``updates/<version>-<attempt>/`` - the batch of that attempt;
* ``_commits/v=<version>/`` - the commit record of a version, written only after its data
  and never rewritten; it names the folder that holds each bucket's current rows and carries
  caller-defined progress marks (for instance the last line number processed per input).

A run that dies before its commit record leaves orphan folders that no reader looks at; the
next run writes new ones. Old versions stay readable until an operator removes them.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException

COMMITS = "_commits"


def _commit_path(table: str) -> str:
    return f"{table.rstrip('/')}/{COMMITS}"


def _read_records(spark: SparkSession, path: str, part: str = "v") -> DataFrame | None:
    """Small JSON records under ``path`` (``part`` is the partition column), or None if absent."""
    try:
        return spark.read.schema(f"record STRING, {part} BIGINT").json(path)
    except AnalysisException:
        return None


def latest_commit(spark: SparkSession, table: str) -> tuple[int, dict] | None:
    """The newest committed version number and its progress marks, or None."""
    head = _head(spark, table)
    return None if head is None else (head[0], head[1]["marks"])


def _head(spark: SparkSession, table: str) -> tuple[int, dict] | None:
    records = _read_records(spark, _commit_path(table))
    if records is None:
        return None
    row = records.orderBy(F.desc("v")).first()
    if row is None:
        return None
    return int(row["v"]), json.loads(row["record"])


def read_current(spark: SparkSession, table: str) -> DataFrame | None:
    """The newest committed version of the table, or None before the first commit."""
    head = _head(spark, table)
    return None if head is None else _read_buckets(spark, table, head[1], head[1]["buckets"])


def _read_buckets(spark: SparkSession, table: str, record: dict, buckets: Iterable[str]) -> DataFrame:
    schema = StructType.fromJson(record["schema"])
    paths = [f"{table.rstrip('/')}/data/{record['buckets'][b]}/bucket={b}" for b in buckets]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def _commit(spark: SparkSession, table: str, version: int, attempt: str, record: dict) -> None:
    """Write the commit record of a version.

    It is written under a temporary name and renamed into place, so a crash leaves either a
    whole record or none. Of two writers racing for one version number the second finds the
    name taken and fails.
    """
    written = f"{_commit_path(table)}/_attempt-{attempt}"
    text = json.dumps(record, sort_keys=True)
    spark.createDataFrame([(text,)], "record STRING").coalesce(1).write.json(written)
    _move(spark, written, f"{_commit_path(table)}/v={version}")


def _move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a folder; fails if the target exists."""
    jvm = spark.sparkContext._jvm
    hadoop = jvm.org.apache.hadoop.fs
    old, new = hadoop.Path(source), hadoop.Path(target)
    files = hadoop.FileContext.getFileContext(old.toUri(), spark.sparkContext._jsc.hadoopConfiguration())
    options = spark.sparkContext._gateway.new_array(getattr(jvm, "org.apache.hadoop.fs.Options$Rename"), 0)
    files.rename(files.makeQualified(old), files.makeQualified(new), options)


def merge_by_key(
    spark: SparkSession,
    table: str,
    updates: DataFrame,
    key: list[str],
    combine: Callable[[DataFrame], DataFrame],
    marks: dict,
    buckets: int = 64,
) -> int:
    """Merge ``updates`` into the table's current version by ``key`` and commit; returns the new version.

    ``combine`` receives the current rows of the touched buckets stacked on the updates (same
    columns) and must return one row per key; it decides whether a new row adds to, or
    replaces, the old one. The first merge fixes the number of ``buckets``; one task writes
    each, so take more for a table of billions of keys.
    """
    version, record = _head(spark, table) or (0, {"buckets": {}, "n_buckets": buckets})
    version += 1
    attempt = f"{version}-{uuid.uuid4().hex}"
    bucket = F.pmod(F.xxhash64(*key), F.lit(record["n_buckets"])).alias("bucket")
    batch = f"{table.rstrip('/')}/updates/{attempt}"
    updates.write.parquet(batch)
    stacked = spark.read.schema(updates.schema).parquet(batch)
    touched = [str(row[0]) for row in stacked.select(bucket).distinct().collect()]
    if held := [b for b in touched if b in record["buckets"]]:
        stacked = _read_buckets(spark, table, record, held).select(*updates.columns).unionByName(stacked)
    merged = combine(stacked)
    merged.select("*", bucket).repartition("bucket").write.partitionBy("bucket").parquet(
        f"{table.rstrip('/')}/data/{attempt}")
    _commit(spark, table, version, attempt, record | {
        "marks": marks, "schema": merged.schema.jsonValue(), "buckets": record["buckets"] | dict.fromkeys(touched, attempt)})
    return version
