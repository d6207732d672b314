"""Reading raw delimited text as a table of numbered lines.

A *line table* has two columns: ``line_no`` (BIGINT, unique, increasing in
file order) and ``line`` (STRING, without terminator). A *dataset folder*
holds one line table per input file, stored as ``<folder>/<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linewise.sources.storage import staged

LINE_SCHEMA = "line_no BIGINT, line STRING"

LEDGER_A = "ledger_a_lines"
LEDGER_B = "ledger_b_lines"
INCIDENTS = "incident_lines"
CALLS = "call_lines"
ZIPCODES = "zipcode_lines"
FLIGHTS = "flight_lines"
MOVIES = "movie_lines"
RATINGS = "rating_lines"

ALL_TABLES = (LEDGER_A, LEDGER_B, INCIDENTS, CALLS, ZIPCODES, FLIGHTS, MOVIES, RATINGS)


def line_table_path(folder: str, name: str) -> str:
    """Where the line table ``name`` lives inside a dataset folder."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_line_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one line table of a dataset folder, with only its two columns."""
    return spark.read.schema(LINE_SCHEMA).parquet(line_table_path(folder, name)).select("line_no", "line")


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a folder of raw text files as a line table, numbered 1, 2, 3 ... without gaps.

    Files count in the order of their paths, each from top to bottom; LF, CRLF and CR end a
    line. The text is read once into the shared work folder, each line with its place in
    the block of its file that one task reads. The blocks' line counts then add up to the
    number before each block. So numbers depend neither on how Spark divides the files nor
    on files with later names.
    """
    block = ["file", "start"]
    text = staged(spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"),
        F.monotonically_increasing_id().alias("place"), F.col("value").alias("line")), "text_lines")
    blocks = text.groupBy(*block).agg(F.count(F.lit(1)).alias("n"), F.min("place").alias("first"))
    # Paths are stored as URIs; files are ordered by their names as written.
    name = F.url_decode(F.replace("file", F.lit("+"), F.lit("%2B")))
    before = Window.orderBy(name, "start").rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.select(*block, (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first") + 1).alias("shift"))
    # One row per block of text; once written, its size tells Spark whether to broadcast it.
    return text.join(staged(offsets, "text_blocks"), block).select((F.col("place") + F.col("shift")).alias("line_no"), "line")


def lines_to_text(lines: DataFrame, path: str) -> None:
    """Write a line table as plain text files, one line per record, into a new folder."""
    lines.select("line").write.text(path)
