"""Corpus operators against brute force, on small made-up rows with odd cases.

All names, numbers and addresses in the texts are invented for these tests.
"""

from __future__ import annotations

import collections
import hashlib
import os
import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from linewise.llm import packing
from linewise.llm.components import connected_components, smallest_reachable
from linewise.llm.fingerprints import fingerprint_edits, fingerprints
from linewise.llm.kernels import chunks, shingle_sets
from linewise.llm.languages import identify_languages
from linewise.llm.mixing import mix_sources, source_schedule, words_taken
from linewise.llm.packing import WordTokenizer, first_fit_decreasing, pack_documents, pack_lengths
from linewise.llm.personal_data import mask_personal_data, span_digest
from linewise.llm.quality import score_quality
from linewise.llm.repeats import remove_repeats
from linewise.llm.shingle_join import _suffix_filter, near_duplicates, parity_sketch
from linewise.llm.toxicity import score_toxicity
from linewise.llm.vector_links import linked_vectors, turned

SCHEMA = "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT, score DOUBLE, node STRING"
rng = np.random.default_rng(5)
VOCABULARY = ["".join(rng.choice(list("abcdefghiklmnoprstu"), 5)) for _ in range(400)]


def prose(seed: int, words: int) -> str:
    return " ".join(np.random.default_rng(seed).choice(VOCABULARY, words))


BODY = prose(1, 120)
ROWS = [
    (1, BODY), (2, BODY), (3, BODY.replace(VOCABULARY[0], "other") + " more words here"), (4, BODY.upper()),
    (5, None), (6, ""), (7, " \t\n "), (8, "one two"), (9, "One  two"), (10, "é" * 50 + " ß x"),
    (11, prose(2, 3000)), (12, prose(3, 60) + " " + BODY), (12, prose(4, 80)), (13, BODY[:300] + prose(6, 90)),
    (14, "the " * 400), (15, prose(7, 90)),
]


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i, t, None if i % 5 == 0 else "en", None if i % 4 == 0 else f"s{i % 3}", None, None, "x") for i, t in ROWS]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(300)] + [(1000, 1000 + i) for i in range(50)] + [(7, 7), (2000, 1500)]
    got = dict(connected_components(spark.createDataFrame(links, "a BIGINT, b BIGINT").repartition(5)).collect())
    assert got == {i: 0 for i in range(1, 301)} | {1000 + i: 1000 for i in range(1, 50)} | {2000: 1500}


def test_components_of_random_links(spark):
    draw = np.random.default_rng(4)
    names = draw.permutation(6000).tolist()
    # A shuffled chain, a hub in the middle of the ids, and random pairs.
    links = [(names[i], names[i + 1]) for i in range(1500)] + [(names[1600], names[i]) for i in range(1601, 4000)]
    links += [(names[a], names[b]) for a, b in draw.integers(4000, 6000, (900, 2))]
    nodes, roots = smallest_reachable(*np.array(links).T)
    want = {n: r for n, r in zip(nodes.tolist(), roots.tolist(), strict=True) if n != r}
    got = connected_components(spark.createDataFrame(links, "a BIGINT, b BIGINT").repartition(7)).collect()
    assert dict(got) == want and len(got) == len(want)


def test_near_duplicates_match_all_pairs(documents):
    rows = [(i, re.sub("[A-Z]", lambda m: m[0].lower(), t or "").encode().split()) for i, t in ROWS]
    sets = [(i, {tuple(w[k:k + 5]) for k in range(len(w) - 4)} or ({tuple(w)} if w else set())) for i, w in rows]
    root = list(range(len(sets)))
    for _ in sets:
        for x, (_, a) in enumerate(sets):
            for y, (_, b) in enumerate(sets):
                if a and b and 100 * len(a & b) >= 75 * len(a | b):
                    root[x] = min(root[x], root[y], key=lambda k: sets[k][0])
    want = collections.Counter((i, len(s), sets[root[k]][0]) for k, (i, s) in enumerate(sets))
    assert collections.Counter(map(tuple, near_duplicates(documents).collect())) == want


def test_sketches_tell_large_sets_apart_and_keep_similar_ones(spark):
    members = np.random.default_rng(8).integers(0, 1 << 63, 20_000).astype(np.uint64)
    # Unrelated sets of equal size; similar ones around a size where sketches double; a small set and a part of it.
    sets = [members[:6000], members[6000:12_000], members[12_000:13_000], members[12_000:13_100], members[13_200:13_230],
            members[13_200:13_225]]
    nodes = spark.createDataFrame([(k, len(s), parity_sketch(s).tolist()) for k, s in enumerate(sets)],
                                  "node BIGINT, size BIGINT, sketch ARRAY<BIGINT>")
    pairs = spark.createDataFrame([(0, 1), (2, 3), (3, 2), (4, 5)], "a BIGINT, b BIGINT")
    assert {(r.a, r.b) for r in _suffix_filter(pairs, nodes, 75).collect()} == {(2, 3), (3, 2), (4, 5)}
    # Under lower thresholds one sketch may be several times as long as the other.
    part = nodes.where("node = 0").union(spark.createDataFrame([(6, 1500, parity_sketch(members[:1500]).tolist())]))
    kept = _suffix_filter(spark.createDataFrame([(0, 6)], "a BIGINT, b BIGINT"), part, 25).collect()
    assert [(r.a, r.b) for r in kept] == [(0, 6)]


def test_repeats_match_every_window(documents):
    width = 200
    texts = [(i, (t or "").encode()) for i, t in ROWS]
    seen = collections.Counter(t[k:k + width] for _, t in texts for k in range(len(t) - width + 1))
    want = collections.Counter()
    for i, t in texts:
        gone = np.zeros(len(t) + 1, bool)
        for k in range(len(t) - width + 1):
            gone[k:k + width] |= seen[t[k:k + width]] > 1
        kept = bytes(b for b, g in zip(t, gone, strict=False) if not g)
        want[i, len(t), int(gone.sum()), int((np.diff(gone.astype(int), prepend=0) == 1).sum()), kept] += 1
    got = [(r[0], r[1], r[2], r[3], bytes(r[4])) for r in remove_repeats(documents).collect()]
    assert collections.Counter(got) == want


def test_fingerprint_edits_follow_descending_ids(documents):
    rows = {r.doc_id: r for r in fingerprint_edits(documents.where("doc_id != 12")).collect()}
    order = sorted(((i, t or "") for i, t in ROWS if i != 12), reverse=True)
    for k, (i, text) in enumerate(order):
        other, third = order[(k + 1) % len(order)][1], len(text) // 3
        assert rows[i].edited_text == text[:len(text) - third] + other[:third]
        assert 0 <= rows[i].near_next <= 1 and 0 <= rows[i].near_edited <= 1
    assert rows[1].fingerprint == rows[2].fingerprint != rows[15].fingerprint
    assert rows[11].near_edited > 0.3 > rows[11].near_next
    assert set(rows[6].fingerprint) == {"0"}


def test_shared_passage_keeps_its_phrases_at_any_offset():
    texts = pa.array([prose(2, 900), "xyz" + prose(2, 900)])
    own, moved = np.vstack([fingerprints(c) for c in chunks(texts)])
    assert (own == moved).mean() > 0.95


def test_mix_reaches_targets_and_repeats_itself(documents):
    got = words_taken(documents, block_words=64).collect()
    again = words_taken(documents.repartition(2), block_words=64).collect()
    assert sorted(map(tuple, got)) == sorted(map(tuple, again)) and len(got) == len(ROWS)
    sizes = collections.Counter(len((t or "").encode().split()) for _, t in ROWS)
    assert collections.Counter(r["size"] for r in got) == sizes
    taken = collections.Counter()
    for r in got:
        assert r.taken <= 2 * r["size"] and r.target <= 2 * r.source_size
        taken[r.source_size, r.target] += r.taken
    assert all(abs(t - target) <= 1 for (_, target), t in taken.items())
    assert abs(sum(target for _, target in taken) - 1.5 * sum(r["size"] for r in got)) < 1e-6


def test_schedule_holds_proportions_in_every_stretch(spark):
    shares = spark.createDataFrame([(1, 600), (2, 300), (3, 100)], "source_id INT, blocks BIGINT")
    slots = [r.source_id for r in source_schedule(shares).orderBy("slot").collect()]
    for at in range(0, 900, 100):
        part = collections.Counter(slots[at:at + 100])
        assert abs(part[1] - 60) <= 3 and abs(part[2] - 30) <= 3 and abs(part[3] - 10) <= 3


def test_mix_takes_its_blocks_in_scheduled_proportions(spark):
    texts = [(i, "w " * 50, None if i % 3 == 0 else "ab"[i % 3 - 1]) for i in range(900)]
    mix, known = mix_sources(spark.createDataFrame(texts, "doc_id BIGINT, text STRING, source STRING"), block_words=100)
    sources = {i: s for i, _, s in texts}
    rows = mix.join(known, "row").orderBy("slot").select("slot", "doc_id", "words").collect()
    assert sum(r.words for r in rows) == 67500
    # Weights 3, 1 and 2; the first source stops at twice its 15,000 words.
    targets = {"a": 30000, "b": 12500, None: 25000}
    taken = collections.Counter()
    for n, r in enumerate(rows, 1):
        taken[sources[r.doc_id]] += r.words
        if n % 200 == 0:
            done = sum(taken.values()) / 67500
            assert all(abs(taken[s] - done * t) <= 1000 for s, t in targets.items())


def test_packing_places_every_token_once(documents):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    from tokenizers import Tokenizer

    coder = Tokenizer.from_file(path)
    want = sorted((i, coder.encode(t or "", add_special_tokens=False).ids + [1]) for i, t in ROWS)
    pieces = pack_documents(documents.where("doc_id != 12"), path, capacity=256).orderBy("doc_id", "start").collect()
    got, places = collections.defaultdict(list), collections.defaultdict(list)
    for p in pieces:
        assert p.start == len(got[p.doc_id])
        got[p.doc_id] += np.frombuffer(p.ids, "<u4").tolist()
        places[p.sequence_id].append((p.offset, p.length))
    assert sorted(got.items()) == [w for w in want if w[0] != 12]
    for found in places.values():
        found.sort()
        assert [at for at, _ in found] == np.cumsum([0] + [n for _, n in found])[:-1].tolist()
        total = sum(n for _, n in found)
        assert total <= 256 and total & (total - 1) == 0


def test_word_ids_equal_those_of_whole_texts():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    words = WordTokenizer(path)
    # Made-up texts: letters, signs, marks and spaces that normalizing and splitting rules treat differently.
    parts = ["a", "The", "don't", "'S", "É", "ß", "µ", "İ", "Σ", "\u212a", "e\u0301", "H\u0331",
             "=\u0338", "×", "中", "٣", "7", "<|endoftext|>", "<|ENDOFTEXT|>", "|", "<", ">", "!", ",", "...", "-",
             "_", "'", "&", "\\1", "\0", "\x1c", "\x85", "\xa0", "\u2028", "\x0b", "\n", "\t", " ", " ", " "]
    pick = random.Random(1)
    texts = [None, "", " "] + ["".join(pick.choices(parts, k=12)) for _ in range(5000)]
    want = [words.encoder.encode(text or "", add_special_tokens=False).ids for text in texts]
    for kind in (pa.string(), pa.large_string()):
        assert [np.frombuffer(ids, "<u4").tolist() for ids in words.encode(pa.array(texts, kind))] == want


def test_frequent_words_are_encoded_once(monkeypatch):
    monkeypatch.setattr(packing, "CACHED_WORDS", 100)
    words = WordTokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    learn, learnt = words._learn, []
    monkeypatch.setattr(words, "_learn", lambda new: (learnt.extend(new), learn(new)))
    for i in range(50):
        list(words.encode(pa.array([" ".join(["often", *(f"rare{i}x{k}" for k in range(20))])])))
        assert len(words.known) + len(words.older) < 300
    assert learnt.count("often") == 1 and len(learnt) == 1001


def test_first_fit_decreasing_takes_the_first_bin_with_room():
    assert first_fit_decreasing([5, 7, 3, 5], 10) == [[1, 2], [0, 3]]
    assert pack_lengths([], 8) == [] and first_fit_decreasing([], 8) == []


PRIVATE = ("Write to ann.b+c@mail.example.org, or a@b.c_d@e.f; host 10.0.0.255 not 10.0.0.256; card 4111 1111 1111 1111 "
           "not 4111 1111 1111 1112; call +1 (555) 010-9999. IBAN GB82 WEST 1234 5698 7654 32 é +12")


def test_personal_data_spans_and_masks(spark):
    docs = spark.createDataFrame([(1, PRIVATE), (2, None), (3, "1 " * 20000), (4, "a" * 50000), (5, "clean")],
                                 "doc_id BIGINT, text STRING")
    rows = {r.doc_id: r for r in span_digest(docs).collect()}
    assert tuple(rows[1])[1:5] == (3, 1, 1, 1)
    found = {k: PRIVATE[int(a):int(b)] for k, a, b in (s.split(":") for s in rows[1].spans.split(","))}
    assert found["iban"] == "GB82 WEST 1234 5698 7654 32" and found["ip"] == "10.0.0.255"
    assert found["card"] == "4111 1111 1111 1111" and found["phone"] == "+1 (555) 010-9999"
    assert rows[2].base_sha256 == rows[5].base_sha256 == hashlib.sha256(b"").hexdigest()
    masked = {r.doc_id: r.text for r in mask_personal_data(docs).collect()}
    assert masked[5] == "clean" and masked[2] is None
    assert "<card>" in masked[1] and "4111 1111 1111 1111" not in masked[1] and "10.0.0.256" in masked[1]


def test_account_numbers_end_before_what_follows(spark):
    numbers = ["DE89 3704 0044 0532 0130 00", "DE89370400440532013000", "NO93 8601 1117 947", "GB82WEST12345698765432"]
    tails = [" BIC COBADEFFXXX", " 2024", " 18 EUR", ", then", ""]
    texts = [(i, "pay " + n + t) for i, (n, t) in enumerate((n, t) for n in numbers for t in tails)]
    masked = mask_personal_data(spark.createDataFrame(texts, "doc_id BIGINT, text STRING")).orderBy("doc_id").collect()
    assert [r.text for r in masked] == ["pay <iban>" + t for _ in numbers for t in tails]


def test_vector_links_match_every_pair(spark):
    draw = np.random.default_rng(3)
    base = draw.normal(size=(300, 16))
    vectors = np.vstack([base, base[:60] + 0.1 * draw.normal(size=(60, 16)), base[:20], base[:1].repeat(40, axis=0)])
    rows = [(i, v.astype(np.float32).tolist(), i % 2) for i, v in enumerate(vectors)]
    odd = [(900, None, 0), (901, [0.0] * 16, 0), (902, [float("nan")] * 16, 0), (903, [None] * 16, 0), (904, rows[0][1], None)]
    got = {r.vec_id: r for r in linked_vectors(
        spark.createDataFrame(rows + odd, "vec_id BIGINT, embedding ARRAY<FLOAT>, label INT"), shard_size=80).collect()}
    unit = np.array([r[1] for r in rows], float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.93) & (np.arange(len(rows))[:, None] % 2 == np.arange(len(rows)) % 2)
    links = sum(r.n_links for r in got.values())
    assert 0.99 * (near.sum() - len(rows)) <= links <= near.sum() - len(rows)
    assert all(got[i].n_links == 0 and got[i].component_id == i and got[i].kept for i, _, _ in odd)


def test_rare_links_count_for_both_ends(spark):
    draw = np.random.default_rng(8)
    base = draw.normal(size=(3000, 48))
    base /= np.linalg.norm(base, axis=1, keepdims=True)
    vectors = np.vstack([base, turned(base[:40], 0.935)])
    got = {r.vec_id: r for r in linked_vectors(spark.createDataFrame(
        [(i, v.tolist(), 1) for i, v in enumerate(vectors)], "vec_id BIGINT, embedding ARRAY<DOUBLE>, label INT"),
        shard_size=1000).collect()}
    pairs = [(got[i], got[3000 + i]) for i in range(40)]
    assert all(a.n_links == b.n_links == int(a.component_id == b.component_id) for a, b in pairs)
    assert sum(a.n_links for a, _ in pairs) >= 38 and sum(r.n_links for r in got.values()) <= 80


def test_held_out_texts_are_scored_well(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    held = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    scored = score_quality(docs, labels.where(~held).select("doc_id", F.col("quality").alias("label")))
    checked = scored.join(labels, "doc_id").where(held)
    assert checked.where("predicted = quality").count() >= 0.95 * checked.count()
    found = identify_languages(docs, docs.where(~held)).join(docs, "doc_id").where(held)
    assert found.where("lang_pred = lang").count() >= 0.98 * found.count()


def test_texts_in_an_unlearned_language_are_unfamiliar(spark):
    # Made-up languages: each draws its words from its own letters.
    def speak(letters: str, seed: int) -> str:
        draw = np.random.default_rng(seed)
        return " ".join("".join(draw.choice(list(letters), 5)) for _ in range(60))

    known = [("aa", speak("abcdefgh", i)) for i in range(1000)] + [("bb", speak("ijklmnop", i)) for i in range(1000)]
    asked = [(i, speak("abcdefgh", 5000 + i)) for i in range(100)] + [(i, speak("qrstuvwxyz", i)) for i in range(100, 200)]
    found = identify_languages(spark.createDataFrame(asked, "doc_id BIGINT, text STRING"),
                               spark.createDataFrame(known, "lang STRING, text STRING")).collect()
    assert sum(r.unfamiliar for r in found if r.doc_id < 100) <= 10
    assert all(r.unfamiliar for r in found if r.doc_id >= 100)


def test_held_out_toxic_texts_are_found(spark, data_root):
    # Each language has its own toxic words, so this needs the larger label table.
    docs = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet")
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet")
    held = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    scored = score_toxicity(docs, labels.where(~held).select("doc_id", F.col("toxic").alias("label")))
    checked = dict(scored.join(labels, "doc_id").where(held).groupBy(F.concat("toxic", "predicted")).count().collect())
    assert checked["11"] >= 0.8 * (checked["11"] + checked.get("10", 0))
    assert checked["00"] >= 0.98 * (checked["00"] + checked.get("01", 0))


def test_scores_of_odd_texts_and_missing_labels(documents, nothing):
    no_labels = nothing.selectExpr("doc_id", "1 AS label")
    assert {r.score for r in score_quality(documents, no_labels).collect()} == {1.0}
    assert {r.score for r in score_toxicity(documents, no_labels).collect()} == {0.0}
    found = {r.doc_id: r for r in identify_languages(documents, documents).collect()}
    assert {found[i].lang_pred for i in (5, 6, 7)} == {"und"} and found[1].lang_pred == "en"


@pytest.mark.parametrize("operator", [
    near_duplicates, remove_repeats, fingerprint_edits, words_taken, span_digest, mask_personal_data,
    lambda d: score_quality(d, d.selectExpr("doc_id", "1 AS label")),
    lambda d: score_toxicity(d, d.selectExpr("doc_id", "1 AS label")), lambda d: identify_languages(d, d),
    lambda d: pack_documents(d, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")),
    lambda d: linked_vectors(d.selectExpr("doc_id AS vec_id", "array(1f) AS embedding", "1 AS label")),
])
def test_empty_tables_give_empty_results(nothing, operator):
    assert operator(nothing).count() == 0


def test_hashing_a_large_batch_takes_little_memory():
    texts = pa.array([" ".join(f"w{i * k % 9973}" for i in range(700)) for k in range(1, 1500)])
    tracemalloc.start()
    try:
        sets = sum(len(found) for chunk in chunks(texts) for found in shingle_sets(chunk))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert sets > 1_000_000 and peak < 50_000_000
