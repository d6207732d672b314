"""Vectorised text primitives shared by the operators, for use inside Spark tasks.

Texts stay in Arrow's byte buffers: a chunk is one run of UTF-8 bytes with the offset
of each text. Hashes are 64-bit polynomials over prefix sums, so the hash of any span
costs one subtraction and one multiplication.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BASE = 0x9E3779B97F4A7C15
#: Hashing a chunk takes about 50 times its bytes, in every worker at once.
CHUNK_BYTES = 1 << 19

#: Word separators: the ASCII space characters. Every other byte belongs to a word.
SEPARATOR = np.zeros(256, bool)
SEPARATOR[[9, 10, 11, 12, 13, 32]] = True
#: Bytes with A-Z replaced by a-z.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_powers: dict[str, np.ndarray] = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


class Chunk(NamedTuple):
    """Some consecutive texts of a batch: their bytes, and ``starts[i]:starts[i + 1]`` per text."""

    first: int
    data: np.ndarray
    starts: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit integers."""
    x = x ^ (x >> np.uint64(33))
    x *= np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


#: A random odd number for each byte value.
SYMBOL = mix(np.arange(1, 257, dtype=np.uint64)) | np.uint64(1)


def chunks(column: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[Chunk]:
    """Split a string or binary column into chunks of about ``limit`` bytes; a longer text has its own.

    A null counts as an empty text.
    """
    if not len(column):
        return
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    offsets = np.frombuffer(column.buffers()[1], np.int64, len(column) + 1, column.offset * 8)
    body = column.buffers()[2]
    data = np.frombuffer(body, np.uint8) if body else np.zeros(0, np.uint8)
    at = 0
    while at < len(column):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + limit, side="right")) - 1)
        to = min(to, len(column))
        yield Chunk(at, data[offsets[at]:offsets[to]], offsets[at:to + 1] - offsets[at])
        at = to


def _power(kind: str, n: int) -> np.ndarray:
    if len(_powers[kind]) < n:
        base = BASE if kind == "up" else pow(BASE, -1, 1 << 64)
        grown = np.full(max(n, CHUNK_BYTES + 1), base, np.uint64)
        grown[0] = 1
        _powers[kind] = np.multiply.accumulate(grown)
    return _powers[kind][:n]


def prefix_sums(symbols: np.ndarray) -> np.ndarray:
    """Prefix sums from which :func:`span_hash` reads the hash of any span of ``symbols``."""
    sums = np.zeros(len(symbols) + 1, np.uint64)
    np.cumsum(symbols * _power("up", len(symbols)), out=sums[1:])
    return sums


def span_hash(sums: np.ndarray, first: np.ndarray, stop: np.ndarray) -> np.ndarray:
    """Hash of each span ``first:stop``; equal spans have equal hashes wherever they stand."""
    return mix((sums[stop] - sums[first]) * _power("down", len(sums))[first])


def run_hashes(sums: np.ndarray, width: int) -> np.ndarray:
    """:func:`span_hash` of every run of ``width`` symbols, in order."""
    found = sums[width:] - sums[:-width]
    found *= _power("down", len(sums))[:len(found)]
    return mix(found)


def word_spans(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First byte, end and text index of each word; words end at separators and text ends."""
    if not len(data):
        none = np.zeros(0, np.int64)
        return none, none, none
    gap = SEPARATOR[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[starts] = True
    opens = edge[:-1].copy()
    opens[1:] |= gap[:-1]
    closes = edge[1:].copy()
    closes[:-1] |= gap[1:]
    first = np.flatnonzero(opens & ~gap)
    stop = np.flatnonzero(closes & ~gap) + 1
    return first, stop, np.searchsorted(starts, first, side="right") - 1


def word_hashes(data: np.ndarray, first: np.ndarray, stop: np.ndarray) -> np.ndarray:
    """64-bit hash of each word, with A-Z lower-cased."""
    return span_hash(prefix_sums(SYMBOL[LOWER[data]]), first, stop)


def shingle_sets(chunk: Chunk, width: int = 5) -> list[np.ndarray]:
    """Sorted distinct hashes of each text's runs of ``width`` lower-cased words.

    A text of fewer words gives its whole word sequence as one entry, a text without
    words an empty set.
    """
    first, stop, _ = word_spans(chunk.data, chunk.starts)
    words = word_hashes(chunk.data, first, stop)
    bounds = np.searchsorted(first, chunk.starts)
    total = np.zeros(max(0, len(words) - width + 1), np.uint64)
    scale = 1
    for k in range(width):
        total += words[k:k + len(total)] * np.uint64(scale)
        scale = scale * BASE % (1 << 64)
    runs = mix(total)
    sets = []
    for at, to in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
        if to - at >= width:
            found = np.sort(runs[at:to - width + 1])
            keep = np.ones(len(found), bool)
            np.not_equal(found[1:], found[:-1], out=keep[1:])
            sets.append(found[keep])
        elif to > at:
            short = prefix_sums(words[at:to])
            sets.append(mix(short[-1:] + np.uint64(to - at)))
        else:
            sets.append(words[:0])
    return sets
