"""Learned toxicity scores by weak supervision.

Words and word beginnings that are far more frequent in toxic than in clean labelled texts
form a lexicon. Features that occur in the same texts make one voter, and two pattern
voters look at shouting. A generative label model, fitted on the votes of all documents,
estimates how often each voter fires on toxic and on clean texts and discounts correlated
voters. A linear classifier is trained on the posterior labels.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linewise.llm.kernels import LOWER, SYMBOL, Chunk, chunks, prefix_sums, span_hash
from linewise.llm.quality import KIND
from linewise.llm.store import stored
from linewise.llm.tallies import tally

#: Lengths in bytes of the word beginnings that are features, beside whole words.
STEMS = (4, 5, 6, 8)
LEXICON_VOTERS = 60


def word_features(chunk: Chunk) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each word and its beginnings, one column a kind, and the text of each word."""
    if not len(chunk.data):
        return np.zeros((0, 1 + len(STEMS)), np.uint64), np.zeros(0, np.int64)
    edge = np.zeros(len(chunk.data) + 1, bool)
    edge[chunk.starts] = True
    kind = KIND[chunk.data]
    edge[1:-1] |= kind[1:] != kind[:-1]
    cuts = np.flatnonzero(edge)
    words = kind[cuts[:-1]] == 0
    first, stop = cuts[:-1][words], cuts[1:][words]
    sums = prefix_sums(SYMBOL[LOWER[chunk.data]])
    kinds = [span_hash(sums, first, stop)]
    kinds += [span_hash(sums, first, np.minimum(first + n, stop)) ^ np.uint64(n) for n in STEMS]
    return np.stack(kinds, axis=1), np.searchsorted(chunk.starts, first, side="right") - 1


def _text_features(chunk: Chunk) -> Iterator[np.ndarray]:
    """The distinct features of each text."""
    found, text = word_features(chunk)
    bounds = np.searchsorted(text, np.arange(len(chunk.starts)))
    for at, to in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
        yield np.unique(found[at:to])


def _emit_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in chunks(batch.column(0)):
            found = np.concatenate(list(_text_features(chunk)))
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64))], ["feature"])


def learn_lexicon(sample: DataFrame, least_share: float = 0.01, least_ratio: float = 20.0) -> dict[int, int]:
    """Voter number of each lexicon feature, from ``sample(text, label)``.

    A feature needs ``least_share`` of the toxic texts, three at least, and must be
    ``least_ratio`` times as frequent in them as in clean ones.
    """
    toxic = sample.where("label = 1").select("text")
    n_toxic, n_clean = toxic.count(), sample.where("label = 0").count()
    often = toxic.mapInArrow(_emit_features, "feature BIGINT").groupBy("feature").count().where(
        F.col("count") >= max(3, least_share * n_toxic)).toArrow()
    features = often.column("feature").to_numpy().view(np.uint64)
    order = np.argsort(features)
    features, hits = features[order], often.column("count").to_numpy()[order]
    if not len(features):
        return {}

    def count(table: np.ndarray, batch: pa.RecordBatch) -> None:
        for chunk in chunks(batch.column(0)):
            found = np.concatenate(list(_text_features(chunk)))
            at = np.minimum(np.searchsorted(features, found), len(features) - 1)
            table += np.bincount(at[features[at] == found], minlength=len(table))

    clean = sample.where("label = 0").select("text")
    ratio = hits / n_toxic / ((tally(clean, count, len(features)) + 0.5) / max(n_clean, 1))
    picked = np.flatnonzero(ratio >= least_ratio)
    picked = picked[np.argsort(-hits[picked], kind="stable")]

    # Which toxic sample texts hold each picked feature, to put features of the same texts together.
    holds: dict[int, set[int]] = {int(features[i]): set() for i in picked}
    wanted = np.sort(features[picked])
    number = 0
    for batch in toxic.toArrow().to_batches():
        for chunk in chunks(batch.column(0)):
            for found in _text_features(chunk):
                for feature in found[np.isin(found, wanted)].tolist():
                    holds[feature].add(number)
                number += 1
    voters: list[set[int]] = []
    lexicon = {}
    for feature, texts in holds.items():
        voter = next((k for k, v in enumerate(voters) if len(texts & v) >= 0.8 * len(texts)), len(voters))
        if voter == len(voters):
            voters.append(texts)
        lexicon[feature] = min(voter, LEXICON_VOTERS - 1)
    return lexicon


def cast_votes(documents: DataFrame, lexicon: dict[int, int]) -> DataFrame:
    """``(doc_id, votes)``: one bit for each voter that fires on a row."""
    features = np.array(sorted(lexicon), np.uint64)
    bits = np.array([1 << lexicon[int(f)] for f in features], np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch.column(1)):
                votes = np.zeros(len(chunk.starts) - 1, np.int64)
                if len(features):
                    found, text = word_features(chunk)
                    at = np.minimum(np.searchsorted(features, found), len(features) - 1)
                    word, kind = np.nonzero(features[at] == found)
                    np.bitwise_or.at(votes, text[word], bits[at[word, kind]])
                sums = np.zeros((3, len(chunk.data) + 1), np.int64)
                for row, hit in zip(sums, ((chunk.data >= 65) & (chunk.data < 91), KIND[chunk.data] == 0,
                                           chunk.data == 33), strict=True):
                    np.cumsum(hit, out=row[1:])
                upper, letters, marks = np.diff(sums[:, chunk.starts], axis=1)
                votes |= (2 * upper > letters).astype(np.int64) << LEXICON_VOTERS
                votes |= (20 * marks > letters).astype(np.int64) << (LEXICON_VOTERS + 1)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(chunk.first, len(votes)), pa.array(votes)], ["doc_id", "votes"])

    return documents.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(run, "doc_id BIGINT, votes BIGINT")


def vote_matrix(votes: np.ndarray) -> np.ndarray:
    """One row of 0 and 1 for each bit mask; the last column is 1 where no lexicon voter fires."""
    silent = (votes & ((1 << LEXICON_VOTERS) - 1)) == 0
    return np.column_stack([(votes[:, None] >> np.arange(LEXICON_VOTERS + 2)) & 1, silent])


class LabelModel:
    """How often each voter fires on clean and toxic texts, and how many voters it repeats."""

    def __init__(self, votes: np.ndarray, labels: np.ndarray):
        fired = vote_matrix(votes)
        self.rates = np.stack([(fired[labels == k].sum(axis=0) + 0.02) / ((labels == k).sum() + 1) for k in (0, 1)])
        self.prior = float(np.clip(labels.mean(), 0.001, 0.999))
        centred = fired[labels == 1] - self.rates[1]
        spread = np.sqrt((centred ** 2).sum(axis=0)) + 1e-9
        correlation = (centred / spread).T @ (centred / spread)
        self.weight = 1 / np.maximum(1, np.where(correlation > 0.3, correlation, 0).sum(axis=0))

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Probability that the texts with these votes are toxic."""
        fired = vote_matrix(votes)
        clean, toxic = np.clip(self.rates, 1e-6, 1 - 1e-6)
        # A voter that does not fire abstains: most know only the words of one language.
        odds = fired @ (np.log(toxic / clean) * self.weight)
        return 1 / (1 + np.exp(-np.clip(odds + np.log(self.prior / (1 - self.prior)), -50, 50)))

    def refit(self, patterns: DataFrame) -> None:
        """One expectation-maximisation step over ``patterns(votes, n)``, all documents' votes."""
        scale = 1 << 20
        voters = LEXICON_VOTERS + 3

        def count(table: np.ndarray, batch: pa.RecordBatch) -> None:
            votes, n = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            toxic = self.posterior(votes) * n
            fired = vote_matrix(votes)
            for k, part in enumerate((n - toxic, toxic)):
                sums = np.append(part @ fired, part.sum())
                table[k * (voters + 1):(k + 1) * (voters + 1)] += np.round(sums * scale).astype(np.int64)

        sums = tally(patterns, count, 2 * (voters + 1)).reshape(2, -1) / scale
        self.rates = (sums[:, :-1] + 0.02) / (sums[:, -1:] + 1)
        self.prior = float(np.clip(sums[1, -1] / max(sums[:, -1].sum(), 1), 0.001, 0.999))


def fit_linear(fired: np.ndarray, target: np.ndarray, steps: int = 30) -> np.ndarray:
    """Weights and, last, the bias of a logistic regression on soft labels, by Newton steps."""
    x = np.column_stack([fired, np.ones(len(fired))])
    w = np.zeros(x.shape[1])
    ridge = np.append(np.full(fired.shape[1], 0.01), 1e-6)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        curve = x.T @ (x * np.maximum(p * (1 - p), 1e-6)[:, None]) + np.diag(ridge)
        step = np.linalg.solve(curve, x.T @ (target - p) - ridge * w)
        w += step * min(1.0, 4 / max(np.abs(step).max(), 1e-9))
    return w


def score_toxicity(documents: DataFrame, labelled: DataFrame, threshold: float = 0.5,
                   most_labelled: int = 20_000, rounds: int = 3) -> DataFrame:
    """``(doc_id, score, predicted)`` for every row of ``documents(doc_id, text)``.

    ``labelled(doc_id, label)`` marks toxic texts 1 and clean ones 0; at most
    ``most_labelled`` of them, picked by hash, teach the lexicon and the classifier.
    ``predicted`` is 1 from ``threshold`` on. Null and empty texts get no votes and score
    low. Without labels of both kinds every score is their mean, or 0 if there are none.
    """
    picked = labelled.where("label IS NOT NULL").orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_labelled)
    # The sample has a fixed largest size, so it can go to every task.
    sample = stored(documents.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select(
        "doc_id", "text", "label"), "sample")
    counts = dict(sample.groupBy("label").count().collect())
    if not (counts.get(0) and counts.get(1)):
        return documents.select("doc_id").withColumn("score", F.lit(float(bool(counts.get(1))))).withColumn(
            "predicted", (F.col("score") >= threshold).cast("int"))

    lexicon = learn_lexicon(sample.select("text", "label"))
    votes = stored(cast_votes(documents, lexicon), "votes")
    known = votes.join(F.broadcast(picked), "doc_id").select("votes", "label").toArrow()
    seen, labels = known.column("votes").to_numpy(), known.column("label").to_numpy()
    model = LabelModel(seen, labels)
    patterns = stored(votes.groupBy("votes").agg(F.count("*").alias("n")), "patterns")
    for _ in range(rounds):
        model.refit(patterns)
    weights = fit_linear(vote_matrix(seen), model.posterior(seen))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fired = vote_matrix(batch.column(1).to_numpy())
            score = 1 / (1 + np.exp(-np.clip(fired @ weights[:-1] + weights[-1], -30, 30)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(score), pa.array((score >= threshold).astype(np.int32))],
                ["doc_id", "score", "predicted"])

    return votes.mapInArrow(run, "doc_id BIGINT, score DOUBLE, predicted INT")
