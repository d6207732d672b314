"""Near-duplicate embeddings with navigable small-world graphs.

Vectors of one label are dealt into shards of bounded size, and each shard builds a
hierarchical small-world graph. Of every two shards one is searched with the vectors of the
other, and each shard with its own, so a link counts for both of its ends or for neither.
The beam is widened until an audit against exhaustive search passes. A query whose beam
holds nothing but links may have more, so it scans its shard. Found links are verified by
cosine in double precision and joined into components. Equal vectors are searched once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linewise.llm.components import connected_components, smallest_reachable
from linewise.llm.kernels import mix
from linewise.llm.store import stored

NEIGHBOURS = 12
QUERIES = 512
FOUND = "node BIGINT, root BIGINT, links BIGINT"


class SmallWorld:
    """A layered proximity graph over unit vectors; upper layers hold a random sixteenth each."""

    def __init__(self, vectors: np.ndarray, beam: int = 32):
        self.vectors, self.beam = vectors, beam
        drawn = mix(np.arange(1, len(vectors) + 1, dtype=np.uint64))
        self.layers: list[tuple[np.ndarray, np.ndarray]] = []
        members = np.arange(len(vectors))
        sizes = [members]
        while len(members) > 64:
            drawn_here = drawn[members] >> np.uint64(4 * len(sizes) - 4)
            above = members[(drawn_here & np.uint64(15)) == 0]
            members = above if len(above) else members[:1]
            sizes.append(members)
        for members in reversed(sizes):
            self._build(members)

    def _build(self, members: np.ndarray) -> None:
        """Add a layer, inserting as many vectors at a time as it already holds."""
        links = np.full((len(self.vectors), 2 * NEIGHBOURS), -1, np.int64)
        self.layers.append((members, links))
        done = 0
        while done < len(members):
            batch = members[done:done + min(max(done, 64), 2048)]
            own = self.vectors[batch]
            like = own @ own.T
            np.fill_diagonal(like, -2)
            near = np.argsort(-like, axis=1)[:, :2 * NEIGHBOURS]
            ids, sims = batch[near], np.take_along_axis(like, near, axis=1)
            if done:
                found, found_sims = self.search(own, self.beam)
                ids, sims = np.hstack([ids, found]), np.hstack([sims, found_sims])
            self._link(links, batch, *self._diverse(ids, sims))
            done += len(batch)

    def _diverse(self, ids: np.ndarray, sims: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Keep candidates that are nearer to the vector than to any kept before them."""
        order = np.argsort(-sims, axis=1)[:, :3 * NEIGHBOURS]
        ids, sims = np.take_along_axis(ids, order, axis=1), np.take_along_axis(sims, order, axis=1)
        points = self.vectors[ids]
        among = points @ points.transpose(0, 2, 1)
        kept = np.zeros(ids.shape, bool)
        for k in range(ids.shape[1]):
            blocked = (kept & (among[:, k] >= sims[:, k, None])).any(axis=1)
            kept[:, k] = ~blocked & (ids[:, k] >= 0) & (sims[:, k] > -2) & (kept.sum(axis=1) < NEIGHBOURS)
        return np.where(kept, ids, -1), sims

    def _link(self, links: np.ndarray, batch: np.ndarray, ids: np.ndarray, sims: np.ndarray) -> None:
        """Link both ways; a vector with too many links keeps the nearest."""
        row, column = np.nonzero(ids >= 0)
        a, b, like = batch[row], ids[row, column], sims[row, column]
        touched = np.unique(np.concatenate([a, b]))
        old_row, old_column = np.nonzero(links[touched] >= 0)
        old_a = touched[old_row]
        old_b = links[old_a, old_column]
        old_like = np.einsum("ij,ij->i", self.vectors[old_a], self.vectors[old_b])
        a, b, like = np.concatenate([a, b, old_a]), np.concatenate([b, a, old_b]), np.concatenate([like, like, old_like])
        _, first = np.unique(a * len(self.vectors) + b, return_index=True)
        order = first[np.lexsort((-like[first], a[first]))]
        a, b = a[order], b[order]
        rank = np.arange(len(a)) - np.searchsorted(a, a)
        keep = rank < links.shape[1]
        links[touched] = -1
        links[a[keep], rank[keep]] = b[keep]

    def search(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """The nearest vectors found for each query, best first, and their cosines; -1 fills up."""
        start = self.layers[0][0][:1].repeat(len(queries))[:, None]
        for level, (_, links) in enumerate(self.layers):
            last = level == len(self.layers) - 1
            ids, sims = self._descend(links, queries, start, beam if last else 8)
            start = ids[:, :8]
        return ids, sims

    def _descend(self, links: np.ndarray, queries: np.ndarray, start: np.ndarray, beam: int):
        rows = np.arange(len(queries))[:, None]
        seen = np.zeros((len(queries), len(self.vectors) + 1), bool)
        ids = np.full((len(queries), beam), -1)
        ids[:, :start.shape[1]] = start[:, :beam]
        sims = np.where(ids >= 0, np.einsum("ijk,ik->ij", self.vectors[ids], queries), -2.0)
        seen[rows, ids] = True
        open_ = ids >= 0
        while open_.any():
            pick = np.argsort(np.where(open_, -sims, 3), axis=1)[:, :4]
            picked = np.where(np.take_along_axis(open_, pick, axis=1), np.take_along_axis(ids, pick, axis=1), -1)
            np.put_along_axis(open_, pick, False, axis=1)
            near = np.where(picked[:, :, None] >= 0, links[picked], -1).reshape(len(queries), -1)
            near = np.sort(near, axis=1)
            near[:, 1:][near[:, 1:] == near[:, :-1]] = -1
            near[seen[rows, near]] = -1
            seen[rows, near] = True
            near_sims = np.where(near >= 0, np.einsum("ijk,ik->ij", self.vectors[near], queries), -2.0)
            ids, sims = np.hstack([ids, near]), np.hstack([sims, near_sims])
            open_ = np.hstack([open_, near >= 0])
            best = np.argsort(-sims, axis=1)[:, :beam]
            ids, sims, open_ = (np.take_along_axis(x, best, axis=1) for x in (ids, sims, open_))
        return ids, sims


def turned(vectors: np.ndarray, cosine: float) -> np.ndarray:
    """Each unit vector turned in a random direction until its cosine to itself is ``cosine``."""
    aside = np.random.default_rng(0).normal(size=vectors.shape)
    aside -= np.einsum("ij,ij->i", aside, vectors)[:, None] * vectors
    aside /= np.maximum(np.linalg.norm(aside, axis=1, keepdims=True), 1e-12)
    return cosine * vectors + np.sqrt(1 - cosine * cosine) * aside


class Shard:
    """A searchable shard whose beam has passed the recall audit.

    The audit asks for members turned just within the limit. Each such query has a link to
    find that is as far away as a link can be, however few links the members have.
    """

    def __init__(self, nodes: np.ndarray, copies: np.ndarray, vectors: np.ndarray, least: float,
                 recall: float = 0.99, audited: int = 512):
        self.nodes, self.copies, self.vectors, self.least = nodes, copies, vectors, least
        self.n_links = np.zeros(len(nodes), np.int64)
        self.graph = SmallWorld(vectors)
        self.beam = 32
        drawn = vectors[np.argsort(mix(np.arange(len(vectors), dtype=np.uint64)))[:audited]]
        sample = turned(drawn, min(1.0, least + 1e-9))
        true = int(((sample @ vectors.T) >= least).sum())
        while self.beam < len(vectors) and len(self.links(sample)[0]) < recall * true:
            # Beyond a sixteenth of the shard a beam costs more than comparing with every member.
            self.beam = self.beam * 2 if self.beam * 32 <= len(vectors) else len(vectors)

    def links(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a query's number and a member's number with a cosine from ``least`` on."""
        if self.beam >= len(self.vectors):
            return np.nonzero(queries @ self.vectors.T >= self.least)
        ids, sims = self.graph.search(queries, self.beam)
        full = np.flatnonzero(sims[:, -1] >= self.least)
        sims[full] = -2
        row, column = np.nonzero(sims >= self.least)
        more_row, more = np.nonzero(queries[full] @ self.vectors.T >= self.least)
        return np.concatenate([row, full[more_row]]), np.concatenate([ids[row, column], more])

    def answer(self, nodes: np.ndarray, copies: np.ndarray, vectors: np.ndarray) -> Iterator[pa.RecordBatch]:
        """Links of vectors from another shard, counted for both ends."""
        for at in range(0, len(nodes), QUERIES):
            asked, weight = nodes[at:at + QUERIES], copies[at:at + QUERIES]
            row, hit = self.links(vectors[at:at + QUERIES])
            self.n_links += np.bincount(hit, weight[row], len(self.nodes)).astype(np.int64)
            yield _counted(asked, np.bincount(row, self.copies[hit], len(asked)).astype(np.int64))
            yield _joined(asked[row], self.nodes[hit])

    def finish(self) -> Iterator[pa.RecordBatch]:
        """Links among the members, found from either end, and each member's number of links."""
        near = np.zeros((len(self.nodes), len(self.nodes)), bool)
        for at in range(0, len(near), QUERIES):
            row, hit = self.links(self.vectors[at:at + QUERIES])
            near[at + row, hit] = True
        near |= near.T
        np.fill_diagonal(near, False)
        for at in range(0, len(near), QUERIES):
            row, hit = np.nonzero(near[at:at + QUERIES])
            self.n_links[at:at + QUERIES] += near[at:at + QUERIES] @ self.copies
            yield _joined(self.nodes[at + row], self.nodes[hit])
        yield _counted(self.nodes, self.n_links)


def _counted(nodes: np.ndarray, links: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(nodes), pa.nulls(len(nodes), pa.int64()), pa.array(links)], ["node", "root", "links"])


def _joined(a: np.ndarray, b: np.ndarray) -> pa.RecordBatch:
    node, root = smallest_reachable(a, b)
    return pa.RecordBatch.from_arrays(
        [pa.array(node), pa.array(root), pa.nulls(len(node), pa.int64())], ["node", "root", "links"])


def _unpacked(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Nodes, copies and unit vectors."""
    vectors = batch.column(5).flatten().to_numpy().astype(float).reshape(len(batch), -1)
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return batch.column(3).to_numpy(), batch.column(4).to_numpy(), vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _search_shards(least: float):
    def built(members: list[pa.RecordBatch]) -> Shard:
        return Shard(*map(np.concatenate, zip(*map(_unpacked, members), strict=True)), least)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, members, shard = None, [], None
        for batch in batches:
            keys = np.stack([batch.column(k).to_numpy() for k in range(3)])
            cuts = np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1
            for at, to in zip([0, *cuts.tolist()], [*cuts.tolist(), len(batch)], strict=True):
                part = batch.slice(at, to - at)
                if (own := tuple(keys[:2, at].tolist())) != key:
                    if members:
                        yield from (shard or built(members)).finish()
                    key, members, shard = own, [], None
                if not keys[2, at]:
                    members.append(part)
                    continue
                shard = shard or built(members)
                yield from shard.answer(*_unpacked(part))
        if members:
            yield from (shard or built(members)).finish()

    return run


def linked_vectors(embeddings: DataFrame, least: float = 0.93, shard_size: int = 4096) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` for every row of ``embeddings(vec_id, embedding, label)``.

    Vectors link when their labels and lengths are equal and their cosine is at least
    ``least``. Vectors that are null, empty, zero, or hold a null or non-finite number, and
    those without a label, link with nothing. ``component_id`` is the smallest ``vec_id``
    reachable over links; only that row is ``kept``. Repeated rows count as copies.
    """
    number = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.coalesce(F.col("label").isNotNull() & number & F.exists("embedding", lambda x: x != 0), F.lit(False))
    # Equal vectors of a label share two independent hashes.
    rows = stored(embeddings.select(
        F.col("vec_id").cast("bigint"), usable.alias("usable"), "embedding",
        F.xxhash64("label", F.size("embedding")).alias("group"), F.xxhash64("label", "embedding").alias("key"),
        F.hash("embedding", "label").alias("key2")), "vectors")
    nodes = stored(rows.where("usable").groupBy("group", "key", "key2").agg(
        F.min("vec_id").alias("node"), F.count("*").alias("copies"), F.first("embedding").alias("vector")), "nodes")
    shards = nodes.groupBy("group").agg(F.ceil(F.count("*") / shard_size).cast("bigint").alias("shards"))
    placed = nodes.join(shards, "group").withColumn("home", F.pmod(F.xxhash64("node"), "shards"))
    columns = ["node", "copies", "vector"]
    members = placed.select("group", F.col("home").alias("shard"), F.lit(0).alias("asks"), *columns)
    # Of two shards one asks the other; by this rule each asks about half of the rest.
    asked = F.filter(F.expr("sequence(0L, shards - 1)"), lambda shard: (shard != F.col("home")) & (
        (shard < F.col("home")) == ((shard + F.col("home")) % 2 == 0)))
    queries = placed.select("group", F.explode(asked).alias("shard"), F.lit(1).alias("asks"), *columns)
    dealt = members.unionByName(queries).repartition("group", "shard").sortWithinPartitions("group", "shard", "asks", "node")
    found = stored(dealt.mapInArrow(_search_shards(least), FOUND), "found")

    roots = connected_components(found.where("root IS NOT NULL").select("node", "root"))
    links = found.where("root IS NULL").groupBy("node").agg(F.sum("links").alias("links"))
    named = nodes.join(links, "node").join(roots, "node", "left").select(
        "key", "key2", (F.col("links") + F.col("copies") - 1).alias("n_links"),
        F.coalesce("root", "node").alias("component_id"))
    return rows.join(named.withColumn("usable", F.lit(True)), ["key", "key2", "usable"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id")).withColumn(
        "kept", F.col("vec_id") == F.col("component_id"))
