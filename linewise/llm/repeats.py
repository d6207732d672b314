"""Remove long passages that occur more than once in a text collection, byte for byte.

A suffix is a position and the ``width`` bytes after it; a position repeats when another
suffix has the same bytes. Comparing every suffix would shuffle ``width`` times the input,
so suffixes are compared in ranges of neighbours, and only ranges that match in part are
cut into smaller ones:

1. Stretches: neighbours whose windows share their least 96-byte gram. Equal suffixes
   always stand at the same distance from the same gram. Stretches with equal bytes repeat
   as a whole; where one gram has different stretches, at the edges of a repeated passage,
   one copy of each goes on.
2. Blocks of those: suffixes at 13 neighbouring distances from the gram. Most lie wholly
   inside or outside the passage, which settles them.
3. Single suffixes of the blocks left, those that hold the edge itself.

Bytes are compared by 64-bit hash. Memory and shuffles grow with the input, never with a
passage's number of copies squared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linewise.llm.kernels import BASE, SYMBOL, Chunk, chunks, mix, prefix_sums, run_hashes, span_hash
from linewise.llm.shingle_join import node_filter
from linewise.llm.store import stored

GRAM = 96
BLOCK = 13
PIECES = 4096
RANGES = "core BIGINT, name BIGINT, n BIGINT, place BIGINT"


def _sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each run of ``width`` values, from block-wise running results."""
    blocks = -(-len(values) // width)
    padded = np.concatenate([values, np.repeat(values[-1:], blocks * width - len(values))]).reshape(blocks, width)
    ahead = np.minimum.accumulate(padded, axis=1).ravel()
    behind = np.minimum.accumulate(padded[:, ::-1], axis=1)[:, ::-1].ravel()
    count = len(values) - width + 1
    return np.minimum(behind[:count], ahead[width - 1:width - 1 + count])


def stretches(chunk: Chunk, width: int) -> tuple[np.ndarray, ...]:
    """Text, first and last suffix, gram and hash of each stretch; each has one place of its gram."""
    none = np.zeros(0, np.int64)
    if len(chunk.data) < width:
        return none, none, none, none.astype(np.uint64), none.astype(np.uint64)
    sums = prefix_sums(SYMBOL[chunk.data])
    grams = run_hashes(sums, GRAM)
    least = _sliding_least(grams, width - GRAM + 1)
    change = np.ones(len(least), bool)
    np.not_equal(least[1:], least[:-1], out=change[1:])
    change[1:] |= grams[:len(least) - 1] == least[:-1]
    # Suffixes that would run over the end of their text form stretches of their own.
    bounds = np.concatenate([chunk.starts, chunk.starts[1:] - width + 1])
    change[bounds[(bounds >= 0) & (bounds < len(least))]] = True
    first = np.flatnonzero(change)
    last = np.append(first[1:], len(least)) - 1
    text = np.searchsorted(chunk.starts, first, side="right") - 1
    inside = first + width <= chunk.starts[text + 1]
    text, first, last = text[inside], first[inside], last[inside]
    return text, first, last, least[first], span_hash(sums, first, last + width)


def blocks(chunk: Chunk, width: int) -> tuple[np.ndarray, ...]:
    """Piece, first and last suffix, core and hash of each block of a chunk of stretches, and the prefix sums.

    A block's core are the bytes that all suffixes at its distances share.
    """
    sums = prefix_sums(SYMBOL[chunk.data])
    start, final = chunk.starts[:-1], chunk.starts[1:] - width
    reach = final[:, None] + np.arange(width - GRAM + 1)
    anchor = final + span_hash(sums, reach, reach + GRAM).argmin(axis=1)
    low = (anchor - final) // BLOCK
    count = (anchor - start) // BLOCK - low + 1
    piece, nth = _expand(count)
    near = anchor[piece] - (low[piece] + nth) * BLOCK
    far = near - BLOCK + 1
    first, last = np.maximum(start[piece], far), np.minimum(final[piece], near)
    return piece, first, last, span_hash(sums, near, far + width), span_hash(sums, first, last + width), sums


def _expand(count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Owner and number within its owner of each of ``count`` items per owner."""
    owner = np.repeat(np.arange(len(count)), count)
    return owner, np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)


def _places(rows: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """A number for each offset in a row; the few that share one only cost extra comparisons."""
    return mix(rows.view(np.uint64) + offsets.astype(np.uint64) * np.uint64(BASE))


def _in(bitmap: np.ndarray, keys: np.ndarray) -> np.ndarray:
    slot = keys & np.uint64(len(bitmap) * 64 - 1)
    return (bitmap[slot >> np.uint64(6)] >> (slot & np.uint64(63)) & np.uint64(1)).astype(bool)


def _counted(core: np.ndarray, name: np.ndarray, place: np.ndarray) -> pa.RecordBatch:
    _, at, n = np.unique(name, return_index=True, return_counts=True)
    return pa.RecordBatch.from_arrays(
        [pa.array(core[at].view(np.int64)), pa.array(name[at].view(np.int64)), pa.array(n),
         pa.array(place[at].view(np.int64))], ["core", "name", "n", "place"])


def _spans(name: np.ndarray, row: np.ndarray, first: np.ndarray, last: np.ndarray) -> list[pa.Array]:
    return [pa.array(name.view(np.int64)), pa.array(row), pa.array(first), pa.array(last)]


def _count_stretches(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.column(0).to_numpy()
            for chunk in chunks(batch.column(1)):
                text, first, _, gram, name = stretches(chunk, width)
                yield _counted(gram, name, _places(rows[chunk.first + text], first - chunk.starts[text]))

    return run


def _candidates(width: int, whole: np.ndarray, edges: np.ndarray):
    """Places of the stretches that repeat as a whole, and the bytes of those to compare in parts."""
    names = ["name", "row", "first", "last", "piece"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.column(0).to_numpy()
            for chunk in chunks(batch.column(1)):
                text, first, last, _, name = stretches(chunk, width)
                row, start = rows[chunk.first + text], chunk.starts[text]
                wide = np.flatnonzero(_in(whole, name))
                spans = _spans(name[wide], row[wide], (first - start)[wide], (last - start)[wide])
                yield pa.RecordBatch.from_arrays([*spans, pa.nulls(len(wide), pa.binary())], names)
                part = np.flatnonzero(_in(edges, _places(row, first - start)))
                for at in range(0, len(part), PIECES):
                    some = part[at:at + PIECES]
                    pieces = [chunk.data[a:b].tobytes() for a, b in zip(first[some], last[some] + width, strict=True)]
                    spans = _spans(name[some], row[some], (first - start)[some], (last - start)[some])
                    yield pa.RecordBatch.from_arrays([*spans, pa.array(pieces, pa.binary())], names)

    return run


def _count_blocks(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, offsets = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            for chunk in chunks(batch.column(2)):
                piece, first, _, core, name, _ = blocks(chunk, width)
                place = _places(rows[chunk.first + piece], offsets[chunk.first + piece] + first - chunk.starts[piece])
                yield _counted(core, name, place)

    return run


def _parts(width: int, whole: np.ndarray, edges: np.ndarray):
    """Blocks that repeat as a whole, and the single suffixes of those that may repeat in part."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, offsets = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            for chunk in chunks(batch.column(2)):
                piece, first, last, _, name, sums = blocks(chunk, width)
                row, shift = rows[chunk.first + piece], offsets[chunk.first + piece] - chunk.starts[piece]
                wide = _in(whole, name)
                part = np.flatnonzero(_in(edges, _places(row, first + shift)))
                owner, nth = _expand((last - first + 1)[part])
                owner = part[owner]
                at = first[owner] + nth
                single = span_hash(sums, at, at + width)
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.repeat([False, True], [wide.sum(), len(at)])),
                    *_spans(np.concatenate([name[wide], single]), np.concatenate([row[wide], row[owner]]),
                            np.concatenate([(first + shift)[wide], at + shift[owner]]),
                            np.concatenate([(last + shift)[wide], at + shift[owner]]))],
                    ["single", "name", "row", "first", "last"])

    return run


def _remove(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, kept = [], []
            spans = batch.column(2)
            for text, found in zip(batch.column(1).cast(pa.binary()).to_pylist(), spans, strict=True):
                data = np.frombuffer(text or b"", np.uint8)
                depth = np.zeros(len(data) + 1, np.int32)
                if found.is_valid:
                    first, last = (found.values.field(k).to_numpy() for k in (0, 1))
                    np.add.at(depth, first, 1)
                    np.add.at(depth, last + width, -1)
                gone = np.cumsum(depth[:-1]) > 0
                opens = int(gone[:1].sum()) + int((gone[1:] & ~gone[:-1]).sum())
                counts.append((len(data), int(gone.sum()), opens))
                kept.append(data[~gone].tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *[pa.array(c, pa.int64()) for c in zip(*counts, strict=True)], pa.array(kept, pa.binary())],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return run


def _repeated(ranges: DataFrame, purpose: str) -> tuple[DataFrame, np.ndarray, np.ndarray]:
    """Names of the ranges that occur twice, a filter of them, and one of the places to compare in parts."""
    by_core = Window.partitionBy("core")
    found = stored(
        ranges.repartition("core").groupBy("core", "name").agg(F.sum("n").alias("n"), F.min("place").alias("place"))
        .select("name", "n", "place", (F.count("*").over(by_core) > 1).alias("edge")).where("n > 1 OR edge")
        .select(F.when(F.col("n") > 1, F.col("name")).alias("name"), F.when(F.col("edge"), F.col("place")).alias("place")),
        purpose)
    names = found.where("name IS NOT NULL").select("name")
    places = found.where("place IS NOT NULL").select("place")
    return names, node_filter(names.toDF("node")), node_filter(places.toDF("node"))


def remove_repeats(documents: DataFrame, width: int = 200) -> DataFrame:
    """``(doc_id, n_bytes, n_removed, n_spans, kept)`` for every row of ``documents(doc_id, text)``.

    Every byte covered by a string of ``width`` bytes that also starts anywhere else, in
    any row or the same one, is removed; ``kept`` holds the other bytes. Texts count as
    UTF-8, null as empty; matches never cross rows. ``n_spans`` counts maximal removed runs.
    """
    texts = documents.select(F.xxhash64("doc_id", "text").alias("row"), "text")
    names, whole, edges = _repeated(texts.mapInArrow(_count_stretches(width), RANGES), "stretches")
    found = stored(texts.mapInArrow(
        _candidates(width, whole, edges), "name BIGINT, row BIGINT, first BIGINT, last BIGINT, piece BINARY"), "candidates")

    pieces = found.where("piece IS NOT NULL").select("row", "first", "piece")
    block_names, whole, edges = _repeated(pieces.mapInArrow(_count_blocks(width), RANGES), "blocks")
    parts = pieces.mapInArrow(
        _parts(width, whole, edges), "single BOOLEAN, name BIGINT, row BIGINT, first BIGINT, last BIGINT")
    single_names = parts.where("single").groupBy("name").count().where("count > 1").select("name")

    spans = found.where("piece IS NULL").drop("piece").unionByName(parts.drop("single")).join(
        names.union(block_names).union(single_names), "name", "left_semi")
    by_row = spans.groupBy("row").agg(F.collect_set(F.struct("first", "last")).alias("spans"))
    marked = documents.select(F.col("doc_id").cast("bigint"), "text", F.xxhash64("doc_id", "text").alias("row")).join(
        by_row, "row", "left")
    return marked.select("doc_id", "text", "spans").mapInArrow(
        _remove(width), "doc_id BIGINT, n_bytes BIGINT, n_removed BIGINT, n_spans BIGINT, kept BINARY")
