"""How quality filters overlap, and what each removes in every order of applying them.

Words are encoded by one global dictionary, and the documents become shards of a sparse
matrix over it: row sums are their words, nonzero entries their distinct words. With the
other filters' flags every document fails some set of filters; the documents of each set
are counted once, and all orders are read off those few counts.
"""

from __future__ import annotations

import string
from itertools import count, permutations

import numpy as np
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linewise.llm.store import stored
from linewise.llm.term_matrix import Shard, by_shard, row_sums, term_matrix, term_values

FILTERS = "ABCDE"
BIT = {name: 1 << i for i, name in enumerate(FILTERS)}


def _split_words():
    return bytes.split  # at ASCII white space, as the filters define words


def _word_ids():
    """Global ids: the task's number, then a running number."""
    ids = count(TaskContext.get().partitionId() << 40)
    return lambda words: np.fromiter(ids, np.int64, len(words))


def _word_measures(shard: Shard) -> dict[str, np.ndarray]:
    """Row sums are a document's words; a column has one entry a row, so entries are its distinct words."""
    return {"n_words": row_sums(shard.starts, shard.counts), "n_distinct": np.diff(shard.starts)}


def _held(signs: bytes):
    return lambda text: len(text) - len(text.translate(None, signs))


def failed_filters(documents: DataFrame) -> DataFrame:
    """``doc_id, part, failed`` of each document; ``failed`` has bit 0 for filter A up to bit 4 for E.

    A: under 200 words. B: fewer than half of the words are distinct. C: over 2 % of the
    characters are A-Z. D: holds one of ``#$%&*|``. E: a smaller id has the same text.
    """
    text = F.coalesce("text", F.lit(""))
    texts = documents.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), F.char_length(text).alias("n_chars"),
                             F.unhex(F.sha2(text, 256)).alias("text_key"), "text")
    notes = {"n_capitals": _held(string.ascii_uppercase.encode()), "n_symbols": _held(b"#$%&*|")}
    matrix = term_matrix(texts, _split_words, notes)
    measured = stored(by_shard(matrix, term_values(matrix, _word_ids), _word_measures,
                               "n_words BIGINT, n_distinct BIGINT"), "filter_audit")
    # One row holds each text's smallest id, so no text makes a hot group in the join.
    first = measured.groupBy("text_key").agg(F.min("doc_id").alias("doc_id")).withColumn("is_first", F.lit(True))
    failed = F.when(F.col("n_words") < 200, BIT["A"]).otherwise(0) \
        + F.when(F.col("n_distinct") * 100 < F.col("n_words") * 50, BIT["B"]).otherwise(0) \
        + F.when(F.col("n_capitals") * 100 > F.col("n_chars") * 2, BIT["C"]).otherwise(0) \
        + F.when(F.col("n_symbols") > 0, BIT["D"]).otherwise(0) \
        + F.when(F.col("doc_id").isNotNull() & F.col("is_first").isNull(), BIT["E"]).otherwise(0)
    return measured.join(first, ["doc_id", "text_key"], "left").select("doc_id", "part", failed.alias("failed"))


def _orders() -> Column:
    """Every order of the filters, step by step: the step's filter, and the filters before it."""
    steps = []
    for order in permutations(FILTERS):
        before = 0
        for step, name in enumerate(order, 1):
            steps.append(F.struct(F.lit("".join(order)).alias("filter_order"), F.lit(step).alias("step"),
                                  F.lit(BIT[name]).alias("own"), F.lit(before).alias("before")))
            before |= BIT[name]
    return F.array(*steps)


def audit_filters(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """What each filter removes from ``documents(doc_id, text, source)``, per source, order and step.

    ``kept`` documents pass this step and all before it; ``removed`` ones fall here;
    ``redundant`` ones fail this filter too, but fell earlier; ``unique_fails`` fail no other
    filter. ``good_lost`` and ``toxic_lost`` are the removed ones that ``labels(doc_id,
    quality, toxic)`` marks so (any of its rows, if an id is repeated). ``shapley`` is the
    filter's removals over all orders. Null texts count as empty, null sources as an empty
    string. Repeated rows count each; a row without an id is no copy of another. No
    documents give no rows.
    """
    marks = labels.groupBy("doc_id").agg((F.max("quality") == 1).alias("good"), (F.max("toxic") == 1).alias("toxic"))
    sets = failed_filters(documents).join(marks, "doc_id", "left").groupBy("part", "failed").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("good").alias("n_good"), F.count_if("toxic").alias("n_toxic"))
    steps = sets.withColumn("at", F.explode(_orders())).select("*", "at.*")
    fails = F.col("failed").bitwiseAND(F.col("own")) != 0
    reached = F.col("failed").bitwiseAND(F.col("before")) == 0

    def total(condition: Column, of: Column | str = "n") -> Column:
        return F.sum(F.when(condition, F.col(of) if isinstance(of, str) else of).otherwise(0)).cast("bigint")

    # Of the filters that a document fails, each comes first equally often.
    share = F.col("n") * F.expr("120 DIV bit_count(failed)")
    return steps.groupBy("part", "filter_order", "step").agg(
        total(reached & ~fails).alias("kept"),
        total(reached & fails).alias("removed"),
        total(~reached & fails).alias("redundant"),
        total(F.col("failed") == F.col("own")).alias("unique_fails"),
        total(reached & fails, "n_good").alias("good_lost"),
        total(reached & fails, "n_toxic").alias("toxic_lost"),
        total(fails, share).alias("shapley"),
    )
