"""Documents as a sparse matrix of terms, in shards that share a global dictionary.

A shard is a bounded run of documents with a dictionary of its own, so that a term's text
leaves a shard only once. Each distinct term of the whole table is then given a value
exactly once, and the values return to the shards by a join on shard and code.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import LongType, StructField, StructType

from linewise.llm.store import stored

#: Columns that a document's row gains, then those of a dictionary's row; the others are null.
ROW = "shard BIGINT, entries BINARY"
TERM = "term BINARY, code INT"
VALUES = "shard BIGINT, code INT, value BIGINT"

Split = Callable[[bytes], list[bytes] | list[str]]
Notes = dict[str, Callable[[bytes], int]]


class Shard(NamedTuple):
    """Documents of a shard in compressed sparse rows: row ``i`` holds ``starts[i]:starts[i + 1]``."""

    starts: np.ndarray
    values: np.ndarray
    counts: np.ndarray


def _pack(codes: np.ndarray, counts: np.ndarray) -> bytes:
    """Steps between ascending codes, then the counts; equal bytes of all numbers lie together."""
    numbers = np.concatenate([np.diff(codes, prepend=np.uint32(0)), counts])
    return numbers.view(np.uint8).reshape(-1, 4).T.tobytes()


def _unpack(packed: bytes) -> tuple[np.ndarray, np.ndarray]:
    numbers = np.ascontiguousarray(np.frombuffer(packed, np.uint8).reshape(4, -1).T).view(np.uint32).ravel()
    steps, counts = np.split(numbers.astype(np.int64), 2)
    return np.cumsum(steps), counts


def _split_into_shards(make_split: Callable[[], Split], notes: Notes, shard_bytes: int, schema: pa.Schema):
    def filled(columns: dict[str, pa.Array]) -> pa.RecordBatch:
        rows = len(next(iter(columns.values())))
        return pa.RecordBatch.from_arrays(
            [columns[field.name].cast(field.type) if field.name in columns else pa.nulls(rows, field.type)
             for field in schema], schema=schema)

    def dictionary(shard: int, codes: dict) -> pa.RecordBatch:
        return filled({"shard": pa.array([shard] * len(codes), pa.int64()), "term": pa.array(list(codes), pa.binary()),
                       "code": pa.array(range(len(codes)), pa.int32())})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split = make_split()
        compress = zstandard.ZstdCompressor(level=1).compress
        shard, size = TaskContext.get().partitionId() << 32, 0
        codes: dict = defaultdict(count().__next__)
        for batch in batches:
            rows: dict[str, list] = {name: [] for name in ("shard", "entries", *notes)}
            for text in batch.column("text").cast(pa.binary()):
                text = text.as_py() or b""
                if size and size + len(text) > shard_bytes:
                    yield dictionary(shard, codes)
                    shard, size, codes = shard + 1, 0, defaultdict(count().__next__)
                found = Counter(split(text))
                row = np.fromiter(map(codes.__getitem__, found), np.uint32, len(found))
                order = np.argsort(row)
                rows["shard"].append(shard)
                counts = np.fromiter(found.values(), np.uint32, len(found))
                rows["entries"].append(compress(_pack(row[order], counts[order])))
                for name, note in notes.items():
                    rows[name].append(note(text))
                size += len(text)
            kept = {name: batch.column(name) for name in batch.schema.names if name != "text"}
            yield filled(kept | {name: pa.array(column) for name, column in rows.items()})
        yield dictionary(shard, codes)

    return run


def term_matrix(documents: DataFrame, make_split: Callable[[], Split], notes: Notes | None = None,
                shard_bytes: int = 1 << 26) -> DataFrame:
    """Store the terms of ``documents(text, ...)`` by shard; the columns beside ``text`` stay with their rows.

    ``make_split`` is called once a task and returns the function that cuts a text's UTF-8
    bytes into terms. ``notes`` adds BIGINT columns, each a function of those bytes. A null text counts as empty. A shard ends before the text that would
    take it beyond ``shard_bytes``; a longer text is a shard of its own.
    """
    notes = notes or {}
    noted = [StructField(name, LongType()) for name in notes]
    fields = [*documents.drop("text").schema, *noted, *StructType.fromDDL(f"{ROW}, {TERM}")]
    schema = StructType([StructField(field.name, field.dataType) for field in fields])
    cut = _split_into_shards(make_split, notes, shard_bytes, to_arrow_schema(schema))
    return stored(documents.mapInArrow(cut, schema), "term_matrix")


def term_values(matrix: DataFrame, make_value: Callable[[], Callable[[list[bytes]], np.ndarray]]) -> DataFrame:
    """``(shard, code, value)`` of every shard's terms; each distinct term is valued once.

    ``make_value`` is called once a task and returns the function that gives distinct terms
    their integers. A term lies at most once in a shard, so no term makes a hot group.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        value_of = make_value()
        last, last_value = None, 0
        for batch in batches:
            coded = batch.column("term").dictionary_encode()
            terms = coded.dictionary.to_pylist()
            if terms and terms[0] == last:
                values = np.concatenate([[last_value], value_of(terms[1:])]).astype(np.int64)
            else:
                values = np.asarray(value_of(terms), np.int64)
            if terms:
                last, last_value = terms[-1], values[-1]
            yield pa.RecordBatch.from_arrays(
                [batch.column("shard"), batch.column("code"), pa.array(values[coded.indices.to_numpy()])],
                ["shard", "code", "value"])

    terms = matrix.where("term IS NOT NULL").select("term", "shard", "code")
    return terms.repartition("term").sortWithinPartitions("term").mapInArrow(run, VALUES)


def by_shard(matrix: DataFrame, values: DataFrame, measure: Callable[[Shard], dict[str, np.ndarray]],
             measures: str) -> DataFrame:
    """Bring the terms' values back to the documents and let ``measure`` sum up each shard's rows.

    ``measures`` declares the columns that ``measure`` returns, one entry a row; the result
    has them after the columns that :func:`term_matrix` kept.
    """
    added = {field.name for field in StructType.fromDDL(f"{ROW}, {TERM}")}
    kept = [field for field in matrix.schema if field.name not in added]
    names = [field.name for field in kept]

    def run(rows: pa.Table, terms: pa.Table) -> pa.Table:
        value_of = np.zeros(len(terms), np.int64)
        value_of[terms.column("code").to_numpy()] = terms.column("value").to_numpy()
        decompress = zstandard.ZstdDecompressor().decompress
        none = np.zeros(0, np.int64)
        entries = [_unpack(decompress(packed)) for packed in rows.column("entries").to_pylist()]
        starts = np.concatenate([[0], np.cumsum([len(codes) for codes, _ in entries])]).astype(np.int64)
        codes, counts = (np.concatenate([none, *part]) for part in ([e[0] for e in entries], [e[1] for e in entries]))
        found = measure(Shard(starts, value_of[codes], counts))
        return pa.table([*[rows.column(name) for name in names], *map(pa.array, found.values())], [*names, *found])

    documents = matrix.where("term IS NULL").drop("term", "code")
    return documents.groupBy("shard").cogroup(values.groupBy("shard")).applyInArrow(
        run, StructType([*kept, *StructType.fromDDL(measures)]))


def row_sums(starts: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Sum of the entries of each row; 0 for a row without any."""
    total = np.concatenate([[0], np.cumsum(entries)])
    return total[starts[1:]] - total[starts[:-1]]
