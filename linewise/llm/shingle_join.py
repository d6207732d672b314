"""Near-duplicate documents by an exact Jaccard join on word shingles.

A document's set holds its distinct runs of five lower-cased words. Two sets link when
their Jaccard similarity reaches the threshold. The join is a prefix filter: all sets are
ordered rarest shingle first, and two similar sets must share a shingle among the first
quarter or so of each. Documents with equal sets are one node, so copies cost one row.

1. One scan profiles every document and counts shingles in a fixed table of bins, which
   fixes the rare-first order.
2. A second scan emits the prefix shingles. In two passes, each node meets a few others under
   its shingles and is compared with the most similar: first with its neighbours in size,
   then with nodes of other components in random order. This joins large groups of near
   copies without all their pairs.
3. Nodes that share a prefix shingle but are still in different components are all
   compared, so no link between components is lost.

Length, positional and suffix filters discard pairs before their texts are fetched; each
remaining pair is verified once on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linewise.llm.components import connected_components
from linewise.llm.kernels import chunks, mix, shingle_sets
from linewise.llm.store import stored
from linewise.llm.tallies import added, parts

BIN_BITS = 20
#: Bits of the smallest sketch; larger sets have at least one bit a member.
SKETCH_BITS = 1024
#: Nodes that a node meets under each shingle, and sketches it is compared with, in one pass.
NEIGHBOURS = 4

PROFILE = "doc_id BIGINT, n_shingles BIGINT, node BIGINT, sketch ARRAY<BIGINT>, part INT, counts BINARY"


def set_key(shingles: np.ndarray) -> np.ndarray:
    """Identity of a set, as one signed 64-bit number."""
    return mix(np.array([shingles.sum(dtype=np.uint64) + np.uint64(len(shingles))])).view(np.int64)[0]


def parity_sketch(shingles: np.ndarray) -> np.ndarray:
    """Parity bits, a power of two; two sketches differ in at most as many bits as the sets do in members.

    A fixed number of bits would be too few to tell large sets apart.
    """
    bits = max(SKETCH_BITS, 1 << (len(shingles) - 1).bit_length())
    odd = np.bincount((shingles >> np.uint64(20)).astype(np.int64) % bits, minlength=bits) & 1
    return np.packbits(odd.astype(bool)).view(np.int64)


def _profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(1 << BIN_BITS, np.int64)
    names = [field.split()[0] for field in PROFILE.split(", ")]
    for batch in batches:
        for chunk in chunks(batch.column(1)):
            sets = shingle_sets(chunk)
            counts += np.bincount((np.concatenate(sets) >> np.uint64(64 - BIN_BITS)).astype(np.int64),
                                  minlength=1 << BIN_BITS)
            sketches = [parity_sketch(s) for s in sets]
            ends = np.cumsum([0, *map(len, sketches)], dtype=np.int32)
            yield pa.RecordBatch.from_arrays([
                batch.column(0).slice(chunk.first, len(sets)),
                pa.array([len(s) for s in sets], pa.int64()),
                pa.array([set_key(s) for s in sets], pa.int64()),
                pa.ListArray.from_arrays(ends, np.concatenate(sketches)),
                pa.nulls(len(sets), pa.int32()),
                pa.nulls(len(sets), pa.binary()),
            ], names)
    packed = parts(counts)
    blank = [pa.nulls(len(packed), kind) for kind in (pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int64()))]
    yield pa.RecordBatch.from_arrays([*blank, *packed.columns], names)


def rarity_ranks(profile: DataFrame) -> np.ndarray:
    """Rank of each shingle bin, rarest first; the table has a fixed 2^20 entries."""
    counts = added(profile.where("part IS NOT NULL").select("part", "counts"), 1 << BIN_BITS)
    ranks = np.empty(len(counts), np.uint64)
    ranks[np.argsort(counts, kind="stable")] = np.arange(len(counts), dtype=np.uint64)
    return ranks


def _prefixes(ranks: np.ndarray, percent: int):
    low = np.uint64(64 - BIN_BITS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen: set[int] = set()
            for chunk in chunks(batch.column(0)):
                found = []
                for shingles in shingle_sets(chunk):
                    node = int(set_key(shingles))
                    if not len(shingles) or node in seen:
                        continue
                    seen.add(node)
                    # The bin's rank replaces the bin in the hash, so order and identity are one number.
                    ranked = (ranks[shingles >> low] << low) | (shingles & np.uint64((1 << int(low)) - 1))
                    size = len(ranked)
                    keep = size - -(-percent * size // 100) + 1
                    head = np.sort(np.partition(ranked, keep - 1)[:keep]) if keep < size else np.sort(ranked)
                    found.append((head.view(np.int64), node, size))
                if found:
                    lengths = [len(head) for head, _, _ in found]
                    yield pa.RecordBatch.from_arrays([
                        pa.array(np.concatenate([head for head, _, _ in found])),
                        pa.array(np.repeat(np.array([node for _, node, _ in found], np.int64), lengths)),
                        pa.array(np.repeat(np.array([size for _, _, size in found], np.int32), lengths)),
                        pa.array(np.concatenate([np.arange(n, dtype=np.int32) for n in lengths])),
                    ], ["shingle", "node", "size", "position"])

    return run


def _least_overlap(size_a: Column, size_b: Column, percent: int) -> Column:
    """Fewest common members of two sets whose Jaccard similarity reaches ``percent``."""
    return F.ceil(percent * (size_a + size_b) / F.lit(100.0 + percent) - F.lit(1e-9))


def _opens(percent: int) -> Column:
    """Whether an entry stands early enough to be its set's first match with a set as large or larger."""
    return F.col("position") <= F.col("size") - _least_overlap(F.col("size"), F.col("size"), percent)


def _may_link(a: str, b: str, percent: int) -> Column:
    """Length and positional filters for two set entries with the same shingle.

    The first shingle that two sets share leaves at most the rest of either set to
    overlap. A pair that can link passes at that shingle, so none is lost.
    """
    size_a, size_b = F.col(f"size{a}"), F.col(f"size{b}")
    most = F.least(size_a - F.col(f"position{a}"), size_b - F.col(f"position{b}"))
    return (100 * F.least(size_a, size_b) >= percent * F.greatest(size_a, size_b)) & (
        most >= _least_overlap(size_a, size_b, percent))


def _distinct_pairs(rows: DataFrame, a: str, b: str) -> DataFrame:
    return rows.select(F.least(a, b).alias("a"), F.greatest(a, b).alias("b")).distinct()


def _differing_bits(a: str, b: str) -> Column:
    """Bits in which two parity sketches differ; the longer is first folded to the length of the other."""
    both, words = F.concat(a, b), F.least(F.size(a), F.size(b))
    folded = F.aggregate(
        F.sequence(F.lit(1), F.size(both), words), F.array_repeat(F.lit(0).cast("bigint"), words),
        lambda bits, at: F.zip_with(bits, F.slice(both, at, words), lambda x, y: x.bitwiseXOR(y)))
    return F.aggregate(folded, F.lit(0), lambda n, word: n + F.bit_count(word))


def _suffix_filter(pairs: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """Drop pairs whose parity sketches differ in more bits than similar sets can; ``slack`` is what is left."""
    left = nodes.select(F.col("node").alias("a"), F.col("size").alias("size_a"), F.col("sketch").alias("sketch_a"))
    right = nodes.select(F.col("node").alias("b"), F.col("size").alias("size_b"), F.col("sketch").alias("sketch_b"))
    total = F.col("size_a") + F.col("size_b")
    most = total - 2 * _least_overlap(F.col("size_a"), F.col("size_b"), percent)
    slack = most - _differing_bits("sketch_a", "sketch_b")
    compared = pairs.join(left, "a").join(right, "b").select("a", "b", slack.alias("slack"))
    return compared.where("slack >= 0")


def _likeliest_pairs(entries: DataFrame, nodes: DataFrame, order: Column, percent: int) -> DataFrame:
    """At most one pair ``(a, b)`` for each node ``a``, with the most similar of the nodes it meets.

    Under each shingle a node meets the ones just before it in ``order``, if they are of
    other components. Links to earlier nodes never close a circle, so one a node suffices.
    """
    in_order = Window.partitionBy("shingle").orderBy(order)
    entry = ["node", "size", "position", "root"]
    earlier = F.array(*[F.lag(F.struct(*entry), k).over(in_order) for k in range(1, NEIGHBOURS + 1)])
    met = entries.where(_opens(percent)).withColumn("earlier", earlier).select(*entry, F.explode("earlier").alias("before"))
    met = met.select(*entry, *[F.col(f"before.{c}").alias(f"{c}_before") for c in entry]).where("root != root_before")
    common = met.where(_may_link("", "_before", percent)).groupBy(
        F.col("node").alias("a"), F.col("node_before").alias("b")).agg(F.count("*").alias("common"))
    by_node = Window.partitionBy("a")
    often = common.withColumn("nth", F.row_number().over(by_node.orderBy(F.desc("common"), "b"))).where(
        F.col("nth") <= NEIGHBOURS)
    similar = _suffix_filter(often.select("a", "b"), nodes, percent)
    return similar.groupBy("a").agg(F.max_by("b", F.struct("slack", "b")).alias("b"))


def _fetch(wanted: np.ndarray):
    slots = np.uint64(len(wanted) * 64 - 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen: set[int] = set()
            kept: dict[int, int] = {}
            for chunk in chunks(batch.column(0)):
                for at, shingles in enumerate(shingle_sets(chunk), chunk.first):
                    node = int(set_key(shingles))
                    slot = (node & 0xFFFFFFFFFFFFFFFF) & int(slots)
                    if node not in seen and wanted[slot >> 6] >> np.uint64(slot & 63) & np.uint64(1):
                        seen.add(node)
                        kept[at] = node
            if kept:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(list(kept.values()), pa.int64()), batch.column(0).take(pa.array(list(kept)))],
                    ["node", "text"])

    return run


def node_filter(nodes: DataFrame) -> np.ndarray:
    """A bitmap of the wanted nodes, 8 KB to 32 MB; it may pass others, never drops one.

    It spares shuffling the texts that no pair needs. The joins after it decide.
    """
    slots = 1 << min(28, max(16, (16 * nodes.count()).bit_length()))
    slot = F.col("node").bitwiseAND(slots - 1)
    words = nodes.groupBy(F.shiftright(slot, 6).alias("word")).agg(
        F.bit_or(F.expr(f"shiftleft(1L, CAST((node & {slots - 1}) & 63 AS INT))")).alias("bits"))
    bitmap = np.zeros(slots >> 6, np.uint64)
    got = words.toArrow()
    bitmap[got.column("word").to_numpy()] = got.column("bits").to_numpy().view(np.uint64)
    return bitmap


def _verify(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            sets = (shingles for chunk in chunks(batch.column(2).flatten()) for shingles in shingle_sets(chunk))
            for x, y in zip(sets, sets):
                both = np.sort(np.concatenate([x, y]))
                common = int(np.count_nonzero(both[1:] == both[:-1]))
                linked.append(100 * common >= percent * (len(both) - common))
            yield pa.RecordBatch.from_arrays(batch.columns[:2], ["a", "b"]).filter(pa.array(linked, pa.bool_()))

    return run


def _links(pairs: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """Those of the distinct ``pairs(a, b)`` that reach the threshold on their full sets."""
    pairs = stored(pairs, "pairs")
    ends = pairs.select(F.col("a").alias("node"), "a", "b").union(pairs.select("b", "a", "b"))
    found = texts.mapInArrow(_fetch(node_filter(ends.select("node").distinct())), "node BIGINT, text STRING")
    # One text of each node travels to its pairs, as it compresses better than its set of hashes.
    both = found.dropDuplicates(["node"]).join(ends, "node").groupBy("a", "b").agg(F.collect_list("text").alias("texts"))
    return stored(both.mapInArrow(_verify(percent), "a BIGINT, b BIGINT"), "links")


def near_duplicates(documents: DataFrame, percent: int = 75) -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` for every row of ``documents(doc_id, text)``.

    ``component_id`` is the smallest ``doc_id`` reachable over links. Null, empty and
    blank texts have no shingles and link with nothing. Repeated ids keep their rows.
    Other columns are ignored. An empty table gives an empty table.
    """
    texts = documents.select("text")
    profile = stored(documents.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(_profile, PROFILE), "profile")
    ranks = rarity_ranks(profile)
    docs = profile.where("part IS NULL")
    nodes = stored(
        docs.where("n_shingles > 0").groupBy("node").agg(
            F.min("doc_id").alias("doc_id"), F.max("n_shingles").alias("size"), F.max("sketch").alias("sketch")),
        "nodes")

    by_shingle = Window.partitionBy("shingle")
    entries = texts.mapInArrow(_prefixes(ranks, percent), "shingle BIGINT, node BIGINT, size INT, position INT")
    shared = stored(
        entries.select(
            "*", F.lag("node").over(by_shingle.orderBy("size", "node")).alias("same"),
            F.min("node").over(by_shingle).alias("least"), F.max("node").over(by_shingle).alias("most"))
        .where("least < most AND (same IS NULL OR same != node)").select("shingle", "node", "size", "position"),
        "shared")

    placed, known = shared.withColumn("root", F.col("node")), []
    for order in (F.struct("size", "node"), F.xxhash64("node")):
        links = _links(_likeliest_pairs(placed, nodes, order, percent), texts, percent)
        roots = connected_components(reduce(DataFrame.union, known, links))
        known = [roots]
        placed = stored(
            placed.drop("root").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
            .withColumn("least", F.min("root").over(by_shingle)).withColumn("most", F.max("root").over(by_shingle))
            .where("least < most").drop("least", "most"), "placed")

    other = placed.select("shingle", *[F.col(c).alias(f"{c}_b") for c in ("node", "size", "position", "root")])
    across = placed.where(_opens(percent)).join(other, "shingle").where(
        "root != root_b AND (size < size_b OR size = size_b AND node < node_b)").where(_may_link("", "_b", percent))
    rest = _suffix_filter(_distinct_pairs(across, "node", "node_b"), nodes, percent)
    more = _links(rest.select("a", "b"), texts, percent)

    roots = connected_components(more.union(roots))
    rooted = nodes.select("node", "doc_id").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    smallest = rooted.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    named = rooted.join(smallest, "root").select("node", "component_id")
    return docs.join(named, "node", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
