"""Token counts, the filter audit and ranked search against plain restatements.

The texts are made up for these tests, odd characters included.
"""

from __future__ import annotations

import math
import os
import re
from collections import Counter
from itertools import permutations

import numpy as np
import pytest

from linewise.llm import ranked_search
from linewise.llm.filter_audit import audit_filters
from linewise.llm.ranked_search import search
from linewise.llm.term_matrix import by_shard, row_sums, term_matrix, term_values
from linewise.llm.token_counts import count_tokens

SCHEMA = "doc_id BIGINT, text STRING, source STRING, shard STRING, term INT, score DOUBLE"
WORDS = ["river", "stone", "Lamp", "It's", "don't", "ça", "größer", "x1", "2024", "a,b", "§", "日本語", "end."]


def prose(seed: int, words: int, vocabulary: int = len(WORDS)) -> str:
    return " ".join(np.random.default_rng(seed).choice(WORDS[:vocabulary], words))


TEXTS = [
    None, "", " ", "\n\n  \t", "one", prose(1, 250), prose(1, 250), prose(2, 199), prose(3, 200), "A" * 50 + " b" * 300,
    "end<|endoftext|> next <|endoftext|><|endoftext|>", "it's we'll 'sure' 'S 12ab34", "tab\there  two   three   x",
    "new Ᲊ࢏ lettersꟜ and \U00011bc0 signs", "é \U0001f600\U0001f600 \x00\x1c\x85", "price $5",
    " ".join(f"word{i}" for i in range(30_000)), prose(4, 20_000), "stone river", "river stone", "STONE, river; stone",
    " ".join(f"w{i}" for i in range(260)),
]
ROWS = [(i, text, None if i % 5 == 0 else f"s{i % 2}", "x", 1, 0.5) for i, text in enumerate(TEXTS)]
ROWS += [(6, TEXTS[6], "s0", "x", 1, 0.5), (None, TEXTS[6], "s1", "x", 1, 0.5), (90, TEXTS[5], "s1", "x", 1, 0.5)]


@pytest.fixture(scope="module")
def documents(spark):
    return spark.createDataFrame(ROWS, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_token_counts_equal_the_library(documents, nothing):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    want = Counter()
    for i, text, *_ in ROWS:
        n = len(library.encode(text or "", add_special_tokens=False))
        want[i, len((text or "").encode()), n, n > 1024] += 1
    assert Counter(map(tuple, count_tokens(documents, path).collect())) == want
    assert count_tokens(nothing, path).count() == 0


def test_other_tokenizers_are_refused(documents):
    from linewise.llm.token_counts import PreTokenizer

    with pytest.raises(ValueError, match="byte-level"):
        PreTokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_small_shards_share_one_dictionary(documents):
    matrix = term_matrix(documents.select("doc_id", "text"), lambda: bytes.split, shard_bytes=1000)
    assert matrix.select("shard").distinct().count() > 6
    calls = term_values(matrix, lambda: lambda terms: np.array([len(t) for t in terms], np.int64))
    got = by_shard(matrix, calls, lambda s: {"letters": row_sums(s.starts, s.values * s.counts)}, "letters BIGINT")
    want = Counter((i, sum(map(len, (t or "").encode().split()))) for i, t, *_ in ROWS)
    assert Counter(map(tuple, got.collect())) == want


def test_filter_audit_equals_removal_one_by_one(spark, documents, nothing):
    labels = [(5, 1, 0), (6, 1, 1), (8, 1, None), (9, 0, 1), (15, None, 1), (21, 1, 0), (21, 0, 0), (999, 1, 1), (None, 1, 1)]
    good = {i for i, quality, _ in labels if quality == 1 and i is not None}
    toxic = {i for i, _, mark in labels if mark == 1 and i is not None}
    failing = []
    for i, text, source, *_ in ROWS:
        text = text or ""
        words = text.encode().split()
        fails = {
            "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text), "D": bool(re.search(r"[#$%&*|]", text)),
            "E": i is not None and any(j is not None and j < i and (t or "") == text for j, t, *_ in ROWS),
        }
        failing.append((source or "", i, {name for name, failed in fails.items() if failed}))
    want = {}
    shapley = Counter()
    for order in map("".join, permutations("ABCDE")):
        for part in {part for part, *_ in failing}:
            left = [(i, fails) for p, i, fails in failing if p == part]
            everyone = left
            for step, name in enumerate(order, 1):
                removed = [i for i, fails in left if name in fails]
                left = [(i, fails) for i, fails in left if name not in fails]
                alone = sum(fails == {name} for _, fails in everyone)
                redundant = sum(name in fails for _, fails in everyone) - len(removed)
                want[part, order, step] = [len(left), len(removed), redundant, alone,
                                           sum(i in good for i in removed), sum(i in toxic for i in removed)]
                shapley[part, name] += len(removed)
    table = audit_filters(documents, spark.createDataFrame(labels, "doc_id BIGINT, quality INT, toxic INT"))
    got = {tuple(row[:3]): list(row[3:]) for row in table.collect()}
    for (part, order, step), figures in want.items():
        assert got.pop((part, order, step)) == [*figures, shapley[part, order[step - 1]]]
    assert not got
    assert audit_filters(nothing, spark.createDataFrame([], "doc_id BIGINT, quality INT, toxic INT")).count() == 0


def ranking(rows: list, items: list) -> dict:
    """The stated score, document by document."""
    def terms(text):
        found = re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")
        return ["".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in term) for term in found]

    counted = [(i, Counter(terms(text))) for i, text, *_ in rows]
    n_all = sum(1 for _, c in counted if c)
    length = sum(c.total() for _, c in counted)
    result = {}
    for item, text in items:
        scored = []
        for i, c in counted:
            m = 10 + 90 * c.total() * n_all // length
            score = 0
            for term in set(terms(text)) & set(c):
                df = sum(term in other for _, other in counted)
                weight = math.floor(1000 * math.log((2 * n_all + 2) / (2 * df + 1)))
                score += weight * (1_000_000_000 * c[term] // (1000 * c[term] + 8 * m))
            if score > 0 and i is not None:
                scored.append((-score, i))
        for rank, (score, i) in enumerate(sorted(scored)[:10], 1):
            result[item, rank] = (i, -score)
    return result


def test_search_equals_scoring_every_document(spark, documents, nothing):
    items = [(0, "Stone river"), (1, "größer? 日本語 word7 WORD7"), (2, None), (3, "..."), (4, "absent"), (5, "x1"),
             (6, " ".join(f"word{i}" for i in range(9000))), (7, "Stone river")]
    table = spark.createDataFrame([(i, text, "x") for i, text in items], "item_id BIGINT, text STRING, doc_id STRING")
    want = ranking(ROWS, items)
    got = {(r.item_id, r["rank"]): (r.doc_id, r.score) for r in search(documents, table).collect()}
    assert got == want
    # Many small tiles of items give the same rows.
    small = search(documents, table, tile_bytes=30)
    assert {(r.item_id, r["rank"]): (r.doc_id, r.score) for r in small.collect()} == want
    assert search(nothing, table).count() == 0
    assert search(documents, table.limit(0)).count() == 0


def test_block_scores_are_exact_integers():
    rng = np.random.default_rng(3)
    items = [rng.choice(300, rng.integers(0, 80), replace=False) for _ in range(9)]
    pairs = np.unique(rng.integers(0, 20 * 300, 2500))
    row, word = pairs // 300, pairs % 300
    impact = rng.integers(1, 1 << 50, len(pairs))
    want = [[sum(int(v) for r, w, v in zip(row, word, impact, strict=True) if r == d and w in set(item.tolist()))
             for d in range(20)] for item in items]
    assert ranked_search.block_scores(items, row, word, impact, 20).tolist() == want
    scores, ids = ranked_search.best(np.array([[5, 7, 5, 5, 0]]), np.array([[9, 4, 3, 8, 1]]), 3)
    assert scores.tolist() == [[7, 5, 5]] and ids.tolist() == [[4, 3, 8]]
