"""Language identification with character language models.

Each language has an interpolated Kneser-Ney model of four letters, counted over its
training texts but for a twentieth. Letters are lower-cased and folded into 63 classes, so that a model has at
most 2^24 entries. The four-letter probabilities of all languages stand beside each other
in one array sorted by key. A text gets the language with the lowest cross-entropy per
letter, and counts as unfamiliar when that is above what the left-out texts show.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linewise.llm.kernels import Chunk, chunks, mix

DISCOUNT = 0.75
BITS = 6
CLASSES = 1 << BITS
#: Unicode has no letters beyond this code point.
LAST_LETTER = 0x323B0


@cache
def letter_classes() -> np.ndarray:
    """Class of each code point: 1-26 for a-z in either case, 27-63 for other letters, 0 otherwise."""
    table = np.zeros(LAST_LETTER + 1, np.uint8)
    letters = np.array([(at, ord(chr(at).lower()[0])) for at in range(LAST_LETTER) if chr(at).isalpha()], np.uint64)
    low = letters[:, 1]
    other = np.uint64(27) + mix(low) % np.uint64(CLASSES - 27)
    table[letters[:, 0]] = np.where((low >= 97) & (low < 123), low - np.uint64(96), other)
    return table


def letter_grams(chunk: Chunk) -> tuple[np.ndarray, np.ndarray]:
    """Key of each letter or word end with the three before it, and the text it stands in.

    Texts start as if after word ends.
    """
    points = np.frombuffer(chunk.data.tobytes().decode().encode("utf-32-le"), np.uint32)
    heads = np.concatenate([[0], np.cumsum((chunk.data & 0xC0) != 0x80)])
    starts = heads[chunk.starts]
    classes = letter_classes()[np.minimum(points, LAST_LETTER)]
    keep = classes > 0
    keep[1:] |= classes[:-1] > 0
    first = starts[:-1][starts[:-1] < starts[1:]]
    keep[first] = classes[first] > 0
    at = np.flatnonzero(keep)
    classes = classes[at].astype(np.uint32)
    text = np.searchsorted(starts, at, side="right") - 1
    begins = np.searchsorted(at, first)
    keys = classes.copy()
    for back in (1, 2, 3):
        before = np.zeros_like(classes)
        before[back:] = classes[:-back]
        for k in range(back):
            before[np.minimum(begins + k, len(before) - 1)[begins + k < len(before)]] = 0
        keys |= before << np.uint32(BITS * back)
    return keys, text


def gram_counts(labelled: DataFrame) -> DataFrame:
    """``(lang, gram, n)`` over all rows of ``labelled(lang, text)``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = batch.column(0).dictionary_encode()
            codes = names.indices.to_numpy().astype(np.uint64)
            found = []
            for chunk in chunks(batch.column(1)):
                keys, text = letter_grams(chunk)
                found.append(np.unique((codes[chunk.first + text] << np.uint64(4 * BITS)) | keys, return_counts=True))
            both, at = np.unique(np.concatenate([f[0] for f in found]), return_inverse=True)
            counts = np.bincount(at, np.concatenate([f[1] for f in found]), len(both)).astype(np.int64)
            langs = names.dictionary.take(pa.array((both >> np.uint64(4 * BITS)).astype(np.int64)))
            grams = (both & np.uint64((1 << 4 * BITS) - 1)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([langs, pa.array(grams), pa.array(counts)], ["lang", "gram", "n"])

    counted = labelled.select("lang", "text").mapInArrow(run, "lang STRING, gram BIGINT, n BIGINT")
    return counted.groupBy("lang", "gram").agg(F.sum("n").alias("n"))


def _interpolated(counts: np.ndarray, lower: np.ndarray) -> np.ndarray:
    """Discounted probabilities of a dense table whose last axis is the next letter."""
    total = counts.sum(axis=-1, keepdims=True)
    kinds = (counts > 0).sum(axis=-1, keepdims=True)
    mixed = (np.maximum(counts - DISCOUNT, 0) + DISCOUNT * kinds * lower) / np.maximum(total, 1)
    return np.where(total > 0, mixed, lower)


class LetterModels:
    """Kneser-Ney models of several languages from their four-letter counts."""

    def __init__(self, langs: np.ndarray, grams: np.ndarray, n: np.ndarray):
        self.langs = sorted(set(langs.tolist()))
        self.keys = np.unique(grams).astype(np.uint32)
        shape = (CLASSES,) * 3
        self.seen = np.zeros((len(self.keys), len(self.langs)), np.float32)
        self.lower = np.zeros((CLASSES ** 3, len(self.langs)), np.float32)
        self.backoff = np.zeros((CLASSES ** 3, len(self.langs)), np.float32)
        tail = (1 << 3 * BITS) - 1
        for k, lang in enumerate(self.langs):
            own = langs == lang
            keys, counts = grams[own], n[own]
            three = np.bincount(keys & tail, minlength=CLASSES ** 3).reshape(shape)
            two = (three > 0).sum(axis=0)
            one = (two > 0).sum(axis=0)
            p1 = _interpolated(one, np.full(CLASSES, 1 / CLASSES))
            p3 = _interpolated(three, _interpolated(two, p1)).ravel()
            total = np.bincount(keys >> BITS, counts, CLASSES ** 3)
            kinds = np.bincount(keys >> BITS, minlength=CLASSES ** 3)
            back = np.where(total > 0, DISCOUNT * kinds / np.maximum(total, 1), 1.0)
            four = np.zeros(len(self.keys))
            four[np.searchsorted(self.keys, keys)] = np.maximum(counts - DISCOUNT, 0) / total[keys >> BITS]
            self.seen[:, k] = np.log(four + back[self.keys >> BITS] * p3[self.keys & tail])
            self.lower[:, k], self.backoff[:, k] = np.log(p3), np.log(back)

    def log_probabilities(self, grams: np.ndarray) -> np.ndarray:
        """Log-probability of each gram's last letter, one column a language."""
        at = np.minimum(np.searchsorted(self.keys, grams), len(self.keys) - 1)
        scores = self.seen[at]
        new = np.flatnonzero(self.keys[at] != grams)
        scores[new] = self.backoff[grams[new] >> BITS] + self.lower[grams[new] & ((1 << 3 * BITS) - 1)]
        return scores


def identify_languages(documents: DataFrame, labelled: DataFrame, sure_letters: int = 40,
                       least_left_out: int = 20) -> DataFrame:
    """``(doc_id, lang_pred, score, entropy, unfamiliar)`` for every row of ``documents(doc_id, text)``.

    The models learn from the rows of ``labelled(lang, text)`` with a language. ``score``
    is the posterior of the best language, with evidence counted for at most
    ``sure_letters`` letters. Texts without a letter, and null, are ``und`` with score 0,
    as is every text when nothing is labelled.

    About one in 20 labelled texts, picked by hash, is left out of a language's counts if it
    has ``least_left_out`` such texts. ``unfamiliar`` marks a cross-entropy above that of
    99.9 % of them. Languages with fewer learn from all their texts and take the highest
    limit of the others; without any limit only ``und`` is unfamiliar.
    """
    spare = F.pmod(F.xxhash64("text"), F.lit(20)) == 0
    named = labelled.where("lang IS NOT NULL").select("lang", "text", spare.alias("spare"))
    enough = [r.lang for r in named.where("spare AND text IS NOT NULL").groupBy("lang").count().where(
        F.col("count") >= least_left_out).collect()]
    left_out = F.col("spare") & F.col("lang").isin(enough)
    table = gram_counts(named.where(~left_out)).toArrow()
    models = None
    if len(table):
        models = LetterModels(*[table.column(c).to_numpy() for c in ("lang", "gram", "n")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch.column(1)):
                rows = len(chunk.starts) - 1
                names, scores, entropies = ["und"] * rows, np.zeros(rows), np.full(rows, np.nan)
                grams, text = letter_grams(chunk) if models and len(chunk.data) else (np.zeros(0, np.uint32),) * 2
                if len(grams):
                    begins = np.flatnonzero(np.concatenate([[True], text[1:] != text[:-1]]))
                    letters = np.diff(np.append(begins, len(text)))
                    mean = np.add.reduceat(models.log_probabilities(grams), begins, axis=0, dtype=float)
                    mean /= letters[:, None]
                    best = mean.argmax(axis=1)
                    lead = (mean - mean.max(axis=1, keepdims=True)) * np.minimum(letters, sure_letters)[:, None]
                    owners = text[begins]
                    scores[owners] = 1 / np.exp(lead).sum(axis=1)
                    entropies[owners] = -mean.max(axis=1)
                    for owner, k in zip(owners.tolist(), best.tolist(), strict=True):
                        names[owner] = models.langs[k]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(chunk.first, rows), pa.array(names, pa.string()), pa.array(scores),
                     pa.array(entropies, from_pandas=True)], [batch.schema.names[0], "lang_pred", "score", "entropy"])

    found = "lang_pred STRING, score DOUBLE, entropy DOUBLE"
    judged = named.where(left_out).select("lang", "text").mapInArrow(run, f"lang STRING, {found}")
    limits = {r.lang: r.most for r in judged.where("lang = lang_pred").groupBy("lang").agg(
        F.percentile_approx("entropy", 0.999, 10_000).alias("most")).collect()}
    most = F.lit(max(limits.values(), default=float("inf")))
    for lang, limit in limits.items():
        most = F.when(F.col("lang_pred") == lang, limit).otherwise(most)
    scored = documents.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(run, f"doc_id BIGINT, {found}")
    return scored.withColumn("unfamiliar", F.coalesce(F.col("entropy") > most, F.lit(True)))
