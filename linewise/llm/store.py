"""Intermediate tables on the cluster's shared storage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linewise.sources.storage import fresh_folder


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once to a fresh shared folder and read it back.

    Later steps then start from files that survive lost executors instead of from the
    lineage, and see the same rows every time.
    """
    path = fresh_folder(df.sparkSession, purpose)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered(df: DataFrame) -> DataFrame:
    """Store ``df`` with a distinct number ``row`` for each row, the same in every later read."""
    return stored(df.withColumn("row", F.monotonically_increasing_id()), "numbered")
