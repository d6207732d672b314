"""An index over item vectors that finds each user's items with the largest inner product.

One more coordinate brings all item vectors to the same length, so that the largest inner
product is the smallest distance. Items are then clustered, and a user's vector is compared
only with the clusters whose centres it fits best.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linewise.sources.storage import staged

USERS_PER_BLOCK = 50_000
VISITS = "cluster INT, block INT, user_id INT, features ARRAY<FLOAT>, seen ARRAY<INT>"
FOUND = "user_id INT, item_id INT, score FLOAT"


def _clustered(items: DataFrame, seed: int) -> tuple[DataFrame, np.ndarray]:
    """Items with their cluster, about as many clusters as items in each; and the centres."""
    square = F.aggregate("features", F.lit(0.0), lambda total, x: total + x * x)
    longest, n = items.agg(F.max(square), F.count(F.lit(1))).first()
    rest = F.sqrt(F.greatest(F.lit(longest) - square, F.lit(0.0)))
    points = items.withColumn("point", array_to_vector(F.concat(F.col("features").cast("array<double>"), F.array(rest))))
    model = KMeans(k=min(1024, max(2, round(n ** 0.5))), seed=seed, featuresCol="point", predictionCol="cluster").fit(points)
    return model.transform(points).select("id", "features", "cluster"), np.array(model.clusterCenters())[:, :-1]


def _visits(centres: np.ndarray, sizes: np.ndarray, n: int, margin: int):
    """Send each user to its best clusters, until they hold ``margin`` times ``n`` items it has not seen."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            users = np.array(batch.column("features").to_pylist()).reshape(len(batch), -1)
            order = np.argsort(-(users @ centres.T), axis=1, kind="stable")
            held = np.cumsum(sizes[order], axis=1)
            seen = np.array([len(items) for items in batch.column("seen").to_pylist()])
            most = 1 + (held < (seen + margin * n)[:, None]).sum(axis=1).clip(max=len(centres) - 1)
            user = np.repeat(np.arange(len(batch)), most)
            cluster = np.concatenate([row[:k] for row, k in zip(order, most, strict=True)])
            rows = batch.take(pa.array(user))
            yield pa.RecordBatch.from_arrays(
                [pa.array(cluster.astype(np.int32)), *map(rows.column, ("block", "user_id", "features", "seen"))],
                ["cluster", "block", "user_id", "features", "seen"])

    return run


def _best_in_cluster(n: int):
    def run(users: pa.Table, items: pa.Table) -> pa.Table:
        found: list[tuple] = []
        if len(users) and len(items):
            ids = items.column("id").to_numpy()
            matrix = np.array(items.column("features").to_pylist(), np.float32)
            for at in range(0, len(users), 1024):
                part = users.slice(at, 1024)
                scores = np.array(part.column("features").to_pylist(), np.float32) @ matrix.T
                for user, seen, row in zip(part.column("user_id").to_pylist(), part.column("seen").to_pylist(), scores, strict=True):
                    row[np.isin(ids, seen)] = -np.inf
                    top = np.lexsort((ids, -row))[:n]
                    found += [(user, ids[k], row[k]) for k in top if row[k] > -np.inf]
        columns = list(zip(*found, strict=True)) or [(), (), ()]
        kinds = (pa.int32(), pa.int32(), pa.float32())
        return pa.table([pa.array(c, kind) for c, kind in zip(columns, kinds, strict=True)], ["user_id", "item_id", "score"])

    return run


def best_unseen_items(users: DataFrame, items: DataFrame, seen: DataFrame, n: int, margin: int = 20, seed: int = 7) -> DataFrame:
    """``user_id, item_id, score, rank``: the ``n`` unseen items with the largest inner product per user.

    ``users`` and ``items`` have ``id`` and ``features``; ``seen(user_id, item_id)`` may repeat
    rows. A user visits the best clusters until they hold ``margin * n`` items beyond those it
    has seen, so everyone gets ``n`` items if there are that many. A larger ``margin`` finds
    more of the true best; one beyond the number of items finds all.
    """
    if items.isEmpty():
        return users.sparkSession.createDataFrame([], f"{FOUND}, rank INT")
    clustered, centres = _clustered(items, seed)
    clustered = staged(clustered, "item_clusters")
    sizes = np.zeros(len(centres), np.int64)
    for cluster, size in clustered.groupBy("cluster").count().collect():
        sizes[cluster] = size
    lists = seen.groupBy("user_id").agg(F.collect_set("item_id").alias("seen"))
    blocks = users.count() // USERS_PER_BLOCK + 1
    known = users.withColumnRenamed("id", "user_id").join(lists, "user_id", "left").select(
        F.pmod(F.xxhash64("user_id"), F.lit(blocks)).cast("int").alias("block"), "user_id", "features",
        F.coalesce("seen", F.array().cast("array<int>")).alias("seen"))
    visits = known.mapInArrow(_visits(centres, sizes, n, margin), VISITS)
    copies = clustered.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    found = visits.groupBy("cluster", "block").cogroup(copies.groupBy("cluster", "block")).applyInArrow(_best_in_cluster(n), FOUND)
    order = Window.partitionBy("user_id").orderBy(F.desc("score"), "item_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)
