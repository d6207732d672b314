"""The best-matching documents of each query item, by exact integer relevance scores.

Items are taken in tiles of bounded size. One pass over the texts keeps only how often the
tile's vocabulary occurs in each document. Scores are then dense matrix products of item
blocks and document blocks over the words that both hold. Products run in floating point
over so few words at a time that every partial sum is an exact integer.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linewise.llm.store import stored

#: Terms are runs of ASCII letters and digits and of all other non-ASCII bytes, with A-Z lower-cased.
FOLDED = bytes(b + 32 if 65 <= b <= 90 else b if chr(b).isalnum() or b > 127 else 32 for b in range(256))
EXACT = 1 << 53
ITEM_BLOCK, DOCUMENT_BLOCK, WORD_BLOCK = 1024, 512, 4096

HITS = "doc_id BIGINT, n BIGINT, words BINARY, counts BINARY"
FOUND = "item INT, doc_id BIGINT, score BIGINT"


class ItemTile(NamedTuple):
    """Some items, and the column of each of their distinct terms."""

    ids: list[int]
    terms: list[np.ndarray]
    columns: dict[bytes, int]


def terms_of(text: bytes) -> list[bytes]:
    return text.translate(FOLDED).split()


def item_tiles(items: DataFrame, tile_bytes: int) -> Iterator[ItemTile]:
    """Cut ``items(item_id, text)`` into tiles of about ``tile_bytes`` of text; a longer item has its own."""
    tile, size = ItemTile([], [], {}), 0
    for item, text in items.select("item_id", F.coalesce("text", F.lit(""))).toLocalIterator():
        data = text.encode()
        if tile.ids and size + len(data) > tile_bytes:
            yield tile
            tile, size = ItemTile([], [], {}), 0
        tile.ids.append(item)
        tile.terms.append(np.array([tile.columns.setdefault(term, len(tile.columns))
                                    for term in dict.fromkeys(terms_of(data))], np.int64))
        size += len(data)
    if tile.ids:
        yield tile


def _count_hits(columns: dict[bytes, int]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, words, counts = [], [], []
            for text in batch.column(1).cast(pa.binary()):
                terms = terms_of(text.as_py() or b"")
                hits = Counter(filter(columns.__contains__, terms))
                sizes.append(len(terms))
                words.append(np.fromiter(map(columns.__getitem__, hits), np.uint32, len(hits)).tobytes())
                counts.append(np.fromiter(hits.values(), np.uint32, len(hits)).tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(words, pa.binary()), pa.array(counts, pa.binary())],
                ["doc_id", "n", "words", "counts"])

    return run


def _documents_per_word(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(width, np.int64)
        for batch in batches:
            words = np.frombuffer(b"".join(batch.column(0).to_pylist()), np.uint32)
            total += np.bincount(words, minlength=width)
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found.astype(np.int32)), pa.array(total[found])], ["word", "n"])

    return run


def best(scores: np.ndarray, ids: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The highest scores of each row and their ids, equal scores by ascending id."""
    order = np.lexsort((ids, -scores), axis=1)[:, :most]
    return np.take_along_axis(scores, order, 1), np.take_along_axis(ids, order, 1)


def block_scores(items: list[np.ndarray], row: np.ndarray, word: np.ndarray, impact: np.ndarray,
                 documents: int) -> np.ndarray:
    """Exact sums of the impacts of each item's words in each document.

    ``impact[k]`` is what ``word[k]`` adds to document ``row[k]``.
    """
    item = np.repeat(np.arange(len(items)), [len(terms) for terms in items])
    wanted = np.concatenate(items) if items else np.zeros(0, np.int64)
    shared = np.intersect1d(wanted, word)
    scores = np.zeros((len(items), documents), np.int64)
    width = int(min(WORD_BLOCK, max(1, (EXACT - 1) // max(1, int(impact.max(initial=1))))))
    place_wanted, place = np.searchsorted(shared, wanted), np.searchsorted(shared, word)
    held = np.isin(wanted, shared, kind="table") if len(shared) else np.zeros(len(wanted), bool)
    used = np.isin(word, shared, kind="table") if len(shared) else np.zeros(len(word), bool)
    for at in range(0, len(shared), width):
        size = min(width, len(shared) - at)
        mine = held & (place_wanted >= at) & (place_wanted < at + size)
        theirs = used & (place >= at) & (place < at + size)
        left, right = np.zeros((len(items), size)), np.zeros((size, documents))
        left[item[mine], place_wanted[mine] - at] = 1
        right[place[theirs] - at, row[theirs]] = impact[theirs]
        scores += (left @ right).astype(np.int64)
    return scores


def _rank(items: list[np.ndarray], weights: np.ndarray, documents: int, terms: int, most: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top = np.zeros((len(items), 0), np.int64), np.zeros((len(items), 0), np.int64)
        for batch in batches:
            for at in range(0, len(batch), DOCUMENT_BLOCK):
                part = batch.slice(at, DOCUMENT_BLOCK)
                packed = part.column(2).to_pylist()
                word = np.frombuffer(b"".join(packed), np.uint32).astype(np.int64)
                count = np.frombuffer(b"".join(part.column(3).to_pylist()), np.uint32).astype(np.int64)
                row = np.repeat(np.arange(len(part)), [len(words) // 4 for words in packed])
                length = np.array([10 + 90 * n * documents // terms for n in part.column(1).to_pylist()], np.int64)
                impact = weights[word] * (1_000_000_000 * count // (1000 * count + 8 * length[row]))
                ids = np.broadcast_to(part.column(0).to_numpy(), (len(items), len(part)))
                scores = np.concatenate([
                    block_scores(items[first:first + ITEM_BLOCK], row, word, impact, len(part))
                    for first in range(0, len(items), ITEM_BLOCK)])
                top = best(np.hstack([top[0], scores]), np.hstack([top[1], ids]), most)
        item, place = np.nonzero(top[0] > 0)
        yield pa.RecordBatch.from_arrays(
            [pa.array(item.astype(np.int32)), pa.array(top[1][item, place]), pa.array(top[0][item, place])],
            ["item", "doc_id", "score"])

    return run


def _search_tile(documents: DataFrame, tile: ItemTile, most: int) -> DataFrame:
    spark = documents.sparkSession
    texts = documents.select(F.col("doc_id").cast("bigint"), "text")
    hits = stored(texts.mapInArrow(_count_hits(tile.columns), HITS), "search_hits")
    n, terms = hits.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    per_word = hits.select("words").mapInArrow(_documents_per_word(len(tile.columns)), "word INT, n BIGINT")
    held = dict(per_word.groupBy("word").agg(F.sum("n")).collect())
    weights = np.array([math.floor(1000 * math.log((2 * n + 2) / (2 * held.get(word, 0) + 1)))
                        for word in range(len(tile.columns))], np.int64)
    rows = hits.where("doc_id IS NOT NULL AND length(words) > 0")
    found = rows.mapInArrow(_rank(tile.terms, weights, n, terms, most), FOUND)
    order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
    names = spark.createDataFrame(list(enumerate(tile.ids)), "item INT, item_id BIGINT")
    return ranked.join(names, "item").select("item_id", "rank", "doc_id", "score")


def search(documents: DataFrame, items: DataFrame, most: int = 10, tile_bytes: int = 1 << 24) -> DataFrame:
    """The ``most`` highest-scoring ``documents(doc_id, text)`` of each of ``items(item_id, text)``.

    A document scores the weights of the item's distinct terms that it holds, damped by its
    length; rarer terms weigh more. Equal scores rank by ascending id, and only scores above
    0 count. Null and empty texts match nothing. Documents without an id count towards the
    terms' weights but are not returned; repeated rows each take a rank. Other columns are
    ignored. The documents are read once for every ``tile_bytes`` of item text.
    """
    found = documents.sparkSession.createDataFrame([], "item_id BIGINT, rank INT, doc_id BIGINT, score BIGINT")
    for tile in item_tiles(items, tile_bytes):
        if tile.columns:
            found = found.unionByName(_search_tile(documents, tile, most))
    return found
