"""Durable storage: the shared work folder, ingest outputs and versioned tables.

Jobs that must survive lost executors or restarts write to the cluster's
shared checkpoint folder (``spark.checkpoint.dir``), never to a machine-local
temporary folder. Each run takes a fresh sub-folder, so nothing a job writes
overwrites another run's files.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linewise.sources.ingest import REJECTED, VALID, Ingested


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as configured on the session."""
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return root.rstrip("/")


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the shared checkpoint folder for one run."""
    return f"{shared_root(spark)}/linewise/{purpose}/{uuid.uuid4().hex}"


def staged(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once to a fresh shared folder and read it back, which cuts its lineage."""
    path = fresh_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_ingested(ingested: Ingested, path: str) -> None:
    """Write typed rows, quarantined and dropped lines in one scan of the input.

    The output is partitioned by ``outcome``: ``outcome=valid`` holds the typed
    table (raw line left out), ``outcome=rejected`` and ``outcome=dropped`` hold
    ``line_no`` and the raw line (typed columns left out). Readers select one
    outcome and Spark prunes the other folders.
    """
    outcome_rows(ingested).write.partitionBy("outcome").parquet(path)


def outcome_rows(ingested: Ingested) -> DataFrame:
    """All lines with their outcome: valid ones typed, the others as raw lines."""
    typed = [c for c in ingested.columns if c != "line_no"]
    is_valid = F.col("outcome") == VALID
    schema = dict(ingested.outcomes.dtypes)
    cols = [
        F.col("line_no"),
        F.when(~is_valid, F.col("line")).alias("line"),
        *[F.when(is_valid, F.col(c)).cast(schema[c]).alias(c) for c in typed],
        F.col("outcome"),
    ]
    return ingested.outcomes.select(*cols)


def read_valid(
    spark: SparkSession, path: str, ingested: Ingested, columns: tuple[str, ...] | None = None
) -> DataFrame:
    """Typed rows that :func:`write_ingested` wrote for ``ingested``, or some columns of them.

    The schema comes from the ingestion, so an input without valid lines reads as an empty table.
    """
    return _written(spark, path, ingested, VALID).select(*(columns or ingested.columns))


def read_rejected(spark: SparkSession, path: str, ingested: Ingested) -> DataFrame:
    """Quarantined lines that :func:`write_ingested` wrote for ``ingested``."""
    return _written(spark, path, ingested, REJECTED).select("line_no", "line")


def _written(spark: SparkSession, path: str, ingested: Ingested, outcome: str) -> DataFrame:
    return spark.read.schema(outcome_rows(ingested).schema).parquet(path).where(F.col("outcome") == outcome)


def write_report(rendered: DataFrame, purpose: str, output: str | None = None) -> DataFrame:
    """Write a rendered report and return it as a table.

    The rows are written once as a table under ``output/rows``; their ``line`` column goes
    from there to text files under ``output/text``, in any order. ``output`` defaults to a
    fresh shared folder named for ``purpose``.
    """
    spark = rendered.sparkSession
    output = output or fresh_folder(spark, purpose)
    rendered.write.parquet(f"{output}/rows")
    table = spark.read.schema(rendered.schema).parquet(f"{output}/rows")
    table.select("line").write.text(f"{output}/text")
    return table
