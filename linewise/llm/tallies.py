"""Sums of fixed-size number tables over all rows of a DataFrame.

Each task adds into one table and emits it in parts; the parts are summed across the
cluster, and only the final table, whose size does not depend on the data, reaches the
caller.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

PART = 1 << 14
PARTS = "part INT, counts BINARY"


def parts(table: np.ndarray) -> pa.RecordBatch:
    """The non-zero parts of an integer table, as rows of ``PARTS``."""
    found = [i for i in range(-(-len(table) // PART)) if table[i * PART:(i + 1) * PART].any()]
    packed = [table[i * PART:(i + 1) * PART].astype(np.int64).tobytes() for i in found]
    return pa.RecordBatch.from_arrays([pa.array(found, pa.int32()), pa.array(packed, pa.binary())], ["part", "counts"])


def _add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        for part, counts in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            totals[part] = totals.get(part, 0) + np.frombuffer(counts.as_buffer(), np.int64)
    yield pa.RecordBatch.from_arrays(
        [pa.array(list(totals), pa.int32()), pa.array([t.tobytes() for t in totals.values()], pa.binary())],
        ["part", "counts"])


def added(rows: DataFrame, length: int) -> np.ndarray:
    """The sum of the tables whose parts ``rows`` holds."""
    table = np.zeros(length, np.int64)
    for part, packed in rows.repartition("part").mapInArrow(_add, PARTS).collect():
        table[part * PART:part * PART + len(packed) // 8] = np.frombuffer(packed, np.int64)
    return table


def tally(rows: DataFrame, add: Callable[[np.ndarray, pa.RecordBatch], None], length: int) -> np.ndarray:
    """Let ``add(table, batch)`` count every batch of ``rows`` into a table of ``length`` integers."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(length, np.int64)
        for batch in batches:
            add(table, batch)
        yield parts(table)

    return added(rows.mapInArrow(run, PARTS), length)
