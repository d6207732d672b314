"""Pack tokenized documents into training sequences with almost no padding.

Documents are dealt into random groups that are packed on their own. Whole sequences are
cut off long documents; the remainders are placed first-fit decreasing, with a tournament
tree over the free space of the open sequences. The emptiest sequences then fill the gaps
of the others, and what is left of a group is cut into powers of two.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linewise.llm.kernels import chunks

PIECES = "doc_id BIGINT, start BIGINT, length BIGINT, ids BINARY, doc_tokens BIGINT, sequence_id BIGINT, offset BIGINT"
CACHED_WORDS = 600_000
#: Text whose distinct words are looked up at once.
CHUNK_BYTES = 8 << 20
#: Lines of Western European letters only, whose small letters depend on nothing around them.
PLAIN_WORDS = re.compile("^[A-Za-zªµºÀ-ÖØ-öø-ÿ]+$", re.MULTILINE).findall

Piece = tuple[int, int, int]  # document in its group, first token, tokens


def _join(starts: pa.Array | list[int], values: pa.Array, between: bytes | str) -> pa.Array:
    """The ``values`` of each list, put together."""
    return pc.binary_join(pa.ListArray.from_arrays(starts, values), pa.scalar(between, values.type))


class WordTokenizer:
    """Token ids of texts, for tokenizers that never join two words; words seen before are looked up."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.encoder = Tokenizer.from_file(path)
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        described = json.loads(self.encoder.to_str())
        suffix = described["model"].get("end_of_word_suffix")
        # Plain words need no normalizing or splitting rules, so that many can be encoded in one text.
        byte_level = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False}
        described |= {"normalizer": None, "added_tokens": [], "pre_tokenizer": {
            "type": "Sequence", "pretokenizers": [{"type": "WhitespaceSplit"}, byte_level]}}
        self.plain = Tokenizer.from_str(json.dumps(described)) if suffix else None
        # A sign after a letter starts a token group of its own, unless it may belong to an added token.
        marks = "'" + "".join(token.content for token in self.encoder.get_added_tokens_decoder().values())
        self.borders = f"([A-Za-z])([{re.escape(''.join(sorted(set(punctuation) - set(marks))))}])"
        self.closes = np.zeros(self.encoder.get_vocab_size(), bool)
        for token, i in self.encoder.get_vocab().items():
            self.closes[i] = bool(suffix) and token.endswith(suffix)

    def _learn_plain(self, words: list[str]) -> None:
        """Encode runs of small letters, 50 to a text; the token that closes each shows where it ends."""
        joined = [" ".join(words[at:at + 50]) for at in range(0, len(words), 50)]
        coded = self.plain.encode_batch_fast(joined, add_special_tokens=False)
        ids = np.concatenate([np.array(text.ids, "<u4") for text in coded])
        stops = (4 * (np.flatnonzero(self.closes[ids]) + 1)).tolist()
        data = ids.tobytes()
        for word, start, stop in zip(words, [0, *stops[:-1]], stops, strict=True):
            self.known[word] = data[start:stop]

    def _learn(self, words: list[str]) -> None:
        known = self.known
        plain = PLAIN_WORDS("\n".join(words)) if self.plain else []
        small = "\n".join(plain).lower().split("\n") if plain else []
        if new := set(small).difference(known):
            self._learn_plain(list(new))
        known.update({word: known[letters] for word, letters in zip(plain, small, strict=True) if word != letters})
        other = [word for word in words if word not in known]
        coded = self.encoder.encode_batch_fast(other, add_special_tokens=False)
        for word, code in zip(other, coded, strict=True):
            known[word] = np.array(code.ids, "<u4").tobytes()

    def _look_up(self, words: list[str]) -> list[bytes]:
        """Ids of each word; words not used for long are forgotten."""
        if len(self.known) > CACHED_WORDS:
            self.known, self.older = {}, self.known
        known, older = self.known, self.older
        if missing := [word for word in words if word not in known]:
            known.update({word: older[word] for word in missing if word in older})
            self._learn([word for word in missing if word not in known])
        return list(map(known.__getitem__, words))

    def _encode(self, texts: pa.Array) -> list[bytes]:
        if self.plain:
            texts = pc.replace_substring_regex(texts, self.borders, r"\1 \2")
        split = pc.ascii_split_whitespace(texts)
        found = split.flatten().dictionary_encode()
        distinct = found.dictionary.cast(pa.large_string())
        words = _join([0, len(distinct)], distinct, "\n")[0].as_py().split("\n")
        codes = pa.array(self._look_up(words), pa.large_binary())
        return _join(split.offsets, codes.take(found.indices), b"").to_pylist()

    def encode(self, texts: pa.Array) -> Iterator[bytes]:
        """Each text's ids as little-endian 32-bit integers; a null counts as an empty text."""
        for chunk in chunks(texts, CHUNK_BYTES):
            yield from self._encode(pc.fill_null(texts.slice(chunk.first, len(chunk.starts) - 1), ""))


@lru_cache(maxsize=1)
def word_tokenizer(path: str) -> WordTokenizer:
    """One tokenizer for all tasks of a worker process, so that later tasks know the earlier ones' words."""
    return WordTokenizer(path)


def first_fit_decreasing(sizes: list[int], capacity: int) -> list[list[int]]:
    """Place each item, largest first, into the first bin with room; the bins' items.

    The tree holds the most free space below each node, so a bin is found in
    logarithmic time.
    """
    leaves = 1 << max(0, len(sizes) - 1).bit_length()
    room = [capacity] * (2 * leaves)
    bins: list[list[int]] = []
    for item in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        at = 1
        while at < leaves:
            at = 2 * at if room[2 * at] >= sizes[item] else 2 * at + 1
        if at - leaves == len(bins):
            bins.append([])
        bins[at - leaves].append(item)
        room[at] -= sizes[item]
        while at > 1:
            at //= 2
            room[at] = max(room[2 * at], room[2 * at + 1])
    return bins


def _fill(pieces: list[Piece], most: int, into: list[Piece]) -> int:
    """Move up to ``most`` tokens from the end of ``pieces`` to ``into``, cutting the last; tokens moved."""
    moved = 0
    while pieces and moved < most:
        document, start, length = pieces.pop()
        take = min(length, most - moved)
        if take < length:
            pieces.append((document, start, length - take))
        into.append((document, start + length - take, take))
        moved += take
    return moved


def pack_lengths(lengths: list[int], capacity: int) -> list[list[Piece]]:
    """Sequences of pieces that hold every token once; each is full or a power of two long."""
    done = [[(i, at, capacity)] for i, n in enumerate(lengths) for at in range(0, n - capacity + 1, capacity)]
    rests = [(i, n - n % capacity, n % capacity) for i, n in enumerate(lengths) if n % capacity]
    bins = [[rests[k] for k in items] for items in first_fit_decreasing([r[2] for r in rests], capacity)]
    used = [sum(piece[2] for piece in pieces) for pieces in bins]
    order = sorted(range(len(bins)), key=lambda b: (-used[b], b))
    low, high = 0, len(order) - 1
    while low < high:
        full, giver = order[low], order[high]
        moved = _fill(bins[giver], capacity - used[full], bins[full])
        used[full] += moved
        used[giver] -= moved
        low += used[full] == capacity
        high -= used[giver] == 0
    for b in order:
        while used[b]:
            size = capacity if used[b] >= capacity else 1 << (used[b].bit_length() - 1)
            sequence: list[Piece] = []
            used[b] -= _fill(bins[b], size, sequence)
            done.append(sequence)
    return done


def _pack(tokenizer: str, capacity: int, end_id: int, group_tokens: int):
    end = np.array([end_id], "<u4").tobytes()

    def emit(documents: list[int | None], coded: list[bytes], first: int) -> tuple[int, pa.RecordBatch]:
        sequences = pack_lengths([len(ids) // 4 for ids in coded], capacity)
        rows = []
        for number, sequence in enumerate(sequences, first):
            offset = 0
            for i, start, length in sequence:
                rows.append((documents[i], start, length, coded[i][4 * start:4 * (start + length)],
                             len(coded[i]) // 4, number, offset))
                offset += length
        names = [field.split()[0] for field in PIECES.split(", ")]
        kinds = [pa.binary() if name == "ids" else pa.int64() for name in names]
        return first + len(sequences), pa.RecordBatch.from_arrays(
            [pa.array(column, kind) for column, kind in zip(zip(*rows, strict=True), kinds, strict=True)], names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_tokenizer(tokenizer)
        number = TaskContext.get().partitionId() << 40
        documents: list[int | None] = []
        coded: list[bytes] = []
        tokens = 0
        for batch in batches:
            rows = zip(batch.column(0).to_pylist(), words.encode(batch.column(1)), strict=True)
            for _ in range(0, len(batch), 256):
                for document, ids in islice(rows, 256):
                    documents.append(document)
                    coded.append(ids + end)
                    tokens += len(ids) // 4 + 1
                if tokens >= group_tokens:
                    number, packed = emit(documents, coded, number)
                    yield packed
                    documents, coded, tokens = [], [], 0
        if documents:
            yield emit(documents, coded, number)[1]

    return run


def pack_documents(documents: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 1,
                   group_tokens: int = 1 << 21) -> DataFrame:
    """Pieces of ``documents(doc_id, text)`` and their places in the sequences.

    ``ids`` are a piece's little-endian 32-bit token ids, ``start`` its document's ids
    before it, ``doc_tokens`` the document's ids with ``end_id``, which closes each.
    ``sequence_id`` and ``offset`` place the piece. Null and empty texts are one
    ``end_id``. Rows with the same id are packed as documents of their own. ``tokenizer``
    is a file that every executor can read.
    """
    spread = documents.select(F.col("doc_id").cast("bigint"), "text", F.xxhash64("doc_id").alias("deal"))
    dealt = spread.repartition("deal").sortWithinPartitions("deal", "doc_id", F.xxhash64("text"))
    return dealt.select("doc_id", "text").mapInArrow(_pack(tokenizer, capacity, end_id, group_tokens), PIECES)
