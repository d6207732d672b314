"""Weighted PageRank over an edge DataFrame, iterated as Spark joins.

Each step is one join of the current ranks with the normalised edges and
one aggregation per destination, so the work per step is proportional to
the number of distinct edges, not to the raw rows behind them.

The rank held by nodes without out-edges (the dangling mass) is moved by a
virtual sink node: every dangling node links to the sink, and the sink links
to every node with weight 1/N. The sink passes its mass on undamped, so the
fixed point is exactly PageRank's, and no step needs a global sum on the
driver. Steps are chained lazily; every ``checkpoint_every`` steps the ranks
are checkpointed reliably (in the session's shared checkpoint folder, so a
lost executor never replays the history) and convergence is tested.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SINK = -1


def pagerank(
    edges: DataFrame,
    damping: float = 0.85,
    rel_tol: float = 1e-8,
    max_iter: int = 1000,
    checkpoint_every: int = 5,
) -> DataFrame:
    """PageRank of every node of a weighted directed graph.

    ``edges`` has ``src, dst, weight`` (one row per distinct edge, weight >
    0). With N nodes, rank is the vector summing to 1 with
    ``rank(v) = (1-d)/N + d * (sum_u rank(u) * w(u,v) / W(u) + D/N)``, where
    ``W(u)`` is u's total out-weight and ``D`` the rank held by nodes without
    out-edges. Stops when the change over ``checkpoint_every`` steps, scaled to
    a bound on the remaining distance to the fixed point, is below
    ``rel_tol`` times the smallest possible rank, and raises if ``max_iter`` steps do not
    get there. Returns ``node, rank,
    out_weight, in_weight``.
    """
    spark = edges.sparkSession
    edges = edges.checkpoint()
    out_w = edges.groupBy("src").agg(F.sum("weight").alias("out_weight"))
    in_w = edges.groupBy("dst").agg(F.sum("weight").alias("in_weight"))
    names = (
        edges.select(F.col("src").alias("node"))
        .unionByName(edges.select(F.col("dst").alias("node")))
        .distinct()
        .withColumn("id", F.monotonically_increasing_id())
    )
    nodes = (
        names.join(out_w.withColumnRenamed("src", "node"), "node", "left")
        .join(in_w.withColumnRenamed("dst", "node"), "node", "left")
        .select(
            "node",
            "id",
            F.coalesce("out_weight", F.lit(0)).cast("bigint").alias("out_weight"),
            F.coalesce("in_weight", F.lit(0)).cast("bigint").alias("in_weight"),
        )
        .checkpoint()
    )
    n = nodes.count()
    if n == 0:
        return nodes.select("node", F.lit(None).cast("double").alias("rank"), "out_weight", "in_weight")

    src_ids = nodes.select(F.col("node").alias("src"), F.col("id").alias("s"), F.col("out_weight").alias("w_out"))
    dst_ids = nodes.select(F.col("node").alias("dst"), F.col("id").alias("t"))
    real = (
        edges.join(src_ids, "src").join(dst_ids, "dst")
        .select("s", "t", (F.col("weight") / F.col("w_out")).alias("p"))
    )
    to_sink = nodes.where(F.col("out_weight") == 0).select(
        F.col("id").alias("s"), F.lit(SINK).cast("bigint").alias("t"), F.lit(1.0).alias("p")
    )
    from_sink = nodes.select(
        F.lit(SINK).cast("bigint").alias("s"), F.col("id").alias("t"), F.lit(1.0 / n).alias("p")
    )
    # Weightless links keep nodes without other in-links, and the sink, in every step.
    kept = nodes.select("id").unionByName(spark.createDataFrame([(SINK,)], "id BIGINT")).select(
        F.col("id").alias("s"), F.col("id").alias("t"), F.lit(0.0).alias("p")
    )
    links = real.unionByName(to_sink).unionByName(from_sink).unionByName(kept).checkpoint()

    base = (1.0 - damping) / n
    sink = spark.createDataFrame([(SINK, 0.0)], "id BIGINT, rank DOUBLE")
    ranks = nodes.select("id", F.lit(1.0 / n).alias("rank")).unionByName(sink).checkpoint()
    # Mass leaving a dangling node is damped only every second step, so each
    # run of k steps shrinks the distance to the fixed point by d ** (k / 2).
    rate = damping ** (checkpoint_every / 2.0)
    bound = rate / (1.0 - rate)
    done = 0
    while done < max_iter:
        current = ranks
        for _ in range(checkpoint_every):
            contrib = (
                current.join(links, current["id"] == links["s"])
                .groupBy("t")
                .agg(F.sum(F.col("rank") * F.col("p")).alias("c"))
            )
            current = contrib.select(
                F.col("t").alias("id"),
                F.when(F.col("t") == SINK, F.col("c"))
                .otherwise(F.lit(base) + F.lit(damping) * F.col("c"))
                .alias("rank"),
            )
        current = current.checkpoint()
        done += checkpoint_every
        delta = (
            current.join(ranks.select("id", F.col("rank").alias("old")), "id", "full")
            .agg(F.sum(F.abs(F.coalesce("rank", F.lit(0.0)) - F.coalesce("old", F.lit(0.0)))))
            .first()[0]
        )
        ranks = current
        if delta * bound < rel_tol * base:
            break
    else:
        raise RuntimeError(f"ranks have not settled after {max_iter} steps")
    return (
        ranks.where(F.col("id") != SINK)
        .join(nodes, "id")
        .select("node", "rank", "out_weight", "in_weight")
    )
