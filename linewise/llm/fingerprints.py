"""Document fingerprints by locally consistent parsing.

A text is parsed into phrases, phrases into longer phrases, and so on. Where a phrase
ends depends only on a few symbols around it: deterministic coin tossing gives each symbol
a small label that differs from its neighbour's, and phrases start at the labels' local
maxima. Equal passages therefore contain the same phrases, wherever they stand and
whatever surrounds them. A fingerprint samples the phrase names of several levels.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linewise.llm.kernels import SYMBOL, Chunk, chunks, mix, prefix_sums, span_hash

#: Slots of the fingerprint for the phrase names of each level from the second on.
SLOTS = (32, 64, 32)


def _toss(names: np.ndarray, before: np.ndarray) -> np.ndarray:
    """Twice the lowest bit where a name differs from the one before, plus that bit."""
    differ = names ^ before
    low = np.bitwise_count((differ & -differ) - np.ones(1, differ.dtype)).astype(differ.dtype)
    return 2 * low + (names >> low & np.ones(1, differ.dtype))


def phrase_starts(names: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """First symbol of each phrase; texts begin at ``starts`` and no neighbours in one are equal."""
    labels = names
    for _ in range(4):
        before = np.concatenate([labels[:1] ^ np.ones(1, labels.dtype), labels[:-1]])
        # A text's first symbol has no neighbour to differ from.
        before[starts] = labels[starts] ^ np.ones(1, labels.dtype)
        same = before == labels
        labels = np.where(same, 0, _toss(labels, np.where(same, ~labels, before)))
        if labels.dtype == np.uint64:
            labels = labels.astype(np.uint8)
    top = np.ones(len(labels), bool)
    top[1:] = labels[1:] > labels[:-1]
    top[:-1] &= labels[:-1] >= labels[1:]
    top[starts] = True
    return np.flatnonzero(top)


def _joined_runs(names: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Make one symbol of each run of equal symbols."""
    first = np.ones(len(names), bool)
    first[1:] = names[1:] != names[:-1]
    first[starts] = True
    at = np.flatnonzero(first)
    length = np.diff(np.append(at, len(names))).astype(np.uint64)
    return mix(names[at] + length), np.searchsorted(at, starts)


def phrase_levels(chunk: Chunk) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Phrase names of each level from the second on, and the text each stands in."""
    filled = np.flatnonzero(np.diff(chunk.starts))
    names, starts = SYMBOL[chunk.data], chunk.starts[filled]
    for level in range(1 + len(SLOTS)):
        names, starts = _joined_runs(names, starts)
        cuts = phrase_starts(names, starts)
        names = span_hash(prefix_sums(names), cuts, np.append(cuts[1:], len(names)))
        starts = np.searchsorted(cuts, starts)
        if level:
            yield names, filled[np.searchsorted(starts, np.arange(len(names)), side="right") - 1]


def fingerprints(chunk: Chunk) -> np.ndarray:
    """One row of 16-bit slots a text: the least phrase name that falls into each slot, 0 for none."""
    parts = []
    for slots, (names, text) in zip(SLOTS, phrase_levels(chunk) if len(chunk.data) else (), strict=False):
        least = np.full((len(chunk.starts) - 1) * slots, np.iinfo(np.uint64).max)
        np.minimum.at(least, text * slots + (names % np.uint64(slots)).astype(np.int64), mix(names))
        short = (mix(least) % np.uint64(65535) + np.uint64(1)).astype(np.uint16)
        short[least == np.iinfo(np.uint64).max] = 0
        parts.append(short.reshape(-1, slots))
    return np.hstack(parts) if parts else np.zeros((len(chunk.starts) - 1, sum(SLOTS)), np.uint16)


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Share of the used slots in which two fingerprints agree; 1 if neither uses any."""
    used = ((a > 0) | (b > 0)).sum(axis=1)
    return np.where(used > 0, ((a == b) & (a > 0)).sum(axis=1) / np.maximum(used, 1), 1.0)


def written(prints: np.ndarray) -> list[str]:
    """Fingerprints as hexadecimal text."""
    width = 4 * prints.shape[1]
    text = prints.astype(">u2").tobytes().hex()
    return [text[at:at + width] for at in range(0, len(text), width)]


def in_descending_order(documents: DataFrame) -> DataFrame:
    """``documents(doc_id, text)`` dealt into id ranges, each with the first row of the next.

    Adds ``stretch`` and ``guest``: rows come sorted by ``stretch``, then descending
    ``doc_id``, and end with a guest, the row that follows the stretch. After the last
    stretch comes the first row of all. Only range bounds reach the caller.
    """
    ranges = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    documents = documents.select(F.col("doc_id").cast("bigint"), "text")
    cuts = documents.agg(F.percentile_approx("doc_id", [k / ranges for k in range(1, ranges)] or [0.5], 10_000)).first()[0]
    bounds = F.array(*[F.lit(c) for c in sorted(set(cuts or []))]).cast("array<bigint>")
    stretch = -F.size(F.filter(bounds, lambda c: c < F.col("doc_id")))
    placed = documents.withColumn("stretch", F.when(F.col("doc_id").isNull(), 1).otherwise(stretch))
    heads = sorted(placed.groupBy("stretch").agg(F.max("doc_id")).collect())
    follow = {head: heads[k - 1][0] for k, (_, head) in enumerate(heads) if head is not None}
    hosts = F.create_map(*[F.lit(x) for pair in follow.items() for x in pair]) if follow else F.lit(None)
    host = F.element_at(hosts, F.col("doc_id")) if follow else F.lit(None).cast("int")
    both = F.array_compact(F.array(F.struct("stretch", F.lit(False).alias("guest")),
                                   F.when(host.isNotNull(), F.struct(host.alias("stretch"), F.lit(True).alias("guest")))))
    dealt = placed.select("doc_id", "text", F.explode(both).alias("place")).select("doc_id", "text", "place.*")
    return dealt.repartitionByRange(ranges, "stretch").sortWithinPartitions(
        "stretch", "guest", F.desc("doc_id"), F.xxhash64("text"))


EDITED = ("doc_id BIGINT, n_chars BIGINT, edited_text STRING, fingerprint STRING, edited_fingerprint STRING, "
          "near_edited DOUBLE, near_next DOUBLE")


def _compare(rows: list[tuple[int | None, str]], follower: str) -> pa.RecordBatch:
    """Fingerprint consecutive texts, their edited texts and ``follower``, the text after the last."""
    texts = [text for _, text in rows]
    after = [*texts[1:], follower]
    edited = []
    for text, other in zip(texts, after, strict=True):
        third = len(text) // 3
        edited.append(text[:len(text) - third] + other[:third])
    own, changed = (np.vstack([fingerprints(c) for c in chunks(pa.array(column, pa.large_string()))])
                    for column in ([*texts, follower], edited))
    columns = [pa.array([doc for doc, _ in rows], pa.int64()), pa.array([len(t) for t in texts], pa.int64()),
               pa.array(edited, pa.string()), pa.array(written(own[:-1])), pa.array(written(changed)),
               pa.array(likeness(own[:-1], changed)), pa.array(likeness(own[:-1], own[1:]))]
    return pa.RecordBatch.from_arrays(columns, [field.split()[0] for field in EDITED.split(", ")])


def _compare_stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows: list[tuple[int | None, str]] = []
    stretch, size, closed = None, 0, False
    for batch in batches:
        for at in range(0, len(batch), 256):
            for doc, text, own, guest in zip(*[c.to_pylist() for c in batch.slice(at, 256).columns], strict=True):
                text = text or ""
                if own != stretch:
                    if rows:
                        yield _compare(rows, "")
                    rows, stretch, size, closed = [], own, 0, False
                if rows and not closed and (guest or size > 1 << 20):
                    yield _compare(rows, text)
                    rows, size = [], 0
                closed = closed or guest
                if not guest:
                    rows.append((doc, text))
                    size += len(text)
    if rows:
        yield _compare(rows, "")


def fingerprint_edits(documents: DataFrame) -> DataFrame:
    """Fingerprints of every row of ``documents(doc_id, text)`` and of its edited text.

    The edited text has its last third replaced by as many first characters of the next
    document, by descending ``doc_id``; after the last comes the first. ``near_edited`` and
    ``near_next`` are the likeness of a text's fingerprint to that of its edited text and of
    the next document. Null texts count as empty; the fingerprint of an empty text is all
    zeros. Rows of one id are ordered by a hash of their text; null ids come last.
    """
    return in_descending_order(documents).mapInArrow(_compare_stretches, EDITED)
