"""Connected components of a large link table.

Each round deals the links out by node, contracts every partition's links to a forest
locally, and passes the forest on. Both ends of a link are dealt, so a node's links meet
in one place and the smallest id spreads in a logarithmic number of rounds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linewise.llm.store import stored

LINKS = "node BIGINT, root BIGINT"


def smallest_reachable(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nodes of the links ``a``-``b`` and, for each, the smallest node it can reach."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    left, right = ends[:len(a)], ends[len(a):]
    parent = np.arange(len(nodes))
    while len(left):
        x, y = parent[left], parent[right]
        open_ = x != y
        left, right, x, y = left[open_], right[open_], x[open_], y[open_]
        np.minimum.at(parent, np.maximum(x, y), np.minimum(x, y))
        while not np.array_equal(parent, up := parent[parent]):
            parent = up
    return nodes, nodes[parent]


def _contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    node = root = np.zeros(0, np.int64)
    limit = 4_000_000
    for batch in batches:
        node = np.concatenate([node, batch.column(0).to_numpy()])
        root = np.concatenate([root, batch.column(1).to_numpy()])
        if len(node) > limit:
            node, root = smallest_reachable(node, root)
            limit = max(limit, 2 * len(node))
    node, root = smallest_reachable(node, root)
    moved = node != root
    yield pa.RecordBatch.from_arrays([pa.array(node[moved]), pa.array(root[moved])], ["node", "root"])


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every linked node except the smallest of its component.

    ``links`` has two BIGINT columns without nulls; repeated links and self-links are
    fine. ``root`` is the smallest node reachable. No links give an empty table.
    """
    a, b = links.columns
    forest = stored(
        links.select(F.col(a).alias("node"), F.col(b).alias("root")).mapInArrow(_contract, LINKS), "links"
    )
    while True:
        both = forest.unionByName(forest.select(F.col("root").alias("node"), F.col("node").alias("root")))
        forest = stored(both.repartition("node").mapInArrow(_contract, LINKS).distinct(), "links")
        # Done when each node has one root and no root has a smaller one.
        seen = forest.select("node", F.lit(1).alias("up"), F.lit(0).alias("down")).unionByName(
            forest.select(F.col("root").alias("node"), F.lit(0).alias("up"), F.lit(1).alias("down"))
        )
        open_ = seen.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
        if open_.where("up > 1 OR (up = 1 AND down = 1)").isEmpty():
            return forest
