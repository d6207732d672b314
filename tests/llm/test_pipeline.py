"""Pipeline stages on made-up documents whose ids are missing or repeated."""

from __future__ import annotations

import os

import numpy as np
import pytest

import corpus_pipeline as pipeline

SCHEMA = "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
WORDS = [f"{a}{b}{c}" for a in ("ba", "ke", "lo", "mi") for b in ("nu", "ra", "se", "ti") for c in ("d", "l", "n", "s")]


def prose(seed: int, words: int = 60) -> str:
    return " ".join(np.random.default_rng(seed).choice(WORDS, words))


def noise(seed: int) -> str:
    return " ".join(map(str, np.random.default_rng(seed).integers(0, 30, 60)))


def documents(spark, rows):
    return spark.createDataFrame([(i, t, "en", "web", len(t or "")) for i, t in rows], SCHEMA).repartition(3)


def kept(docs) -> list:
    return sorted(((r.doc_id, r.text) for r in docs.collect()), key=str)


def test_only_the_rejected_row_of_an_id_goes(spark, scratch):
    known = [(i, prose(i) if i % 2 else noise(i)) for i in range(100)]
    spark.createDataFrame([(i, i % 2) for i in range(100)], "doc_id BIGINT, quality INT").write.parquet(
        f"{scratch}/labels.parquet")
    good = [(500, prose(500)), (None, prose(501))]
    bad = [(500, noise(500)), (None, noise(501))]
    got = pipeline.keep_good_texts(spark, documents(spark, known + good + bad), scratch)
    assert kept(got) == sorted([*known[1::2], *good], key=str)


def test_every_group_of_copies_keeps_one_row(spark, scratch):
    rows = [(1, prose(1)), (2, prose(1)), (2, prose(2)), (None, prose(3)), (None, prose(3)), (None, prose(4)),
            (None, prose(5)), (7, prose(5)), (8, None), (9, "")]
    got = pipeline.drop_near_duplicates(spark, documents(spark, rows), scratch)
    assert kept(got) == sorted([(1, prose(1)), (2, prose(2)), (None, prose(3)), (None, prose(4)), (7, prose(5)),
                                (8, None), (9, "")], key=str)


def test_masking_keeps_every_row(spark, scratch):
    rows = [(None, "to a@example.org"), (None, None), (1, "clean"), (1, "also clean")]
    got = pipeline.mask_private_spans(spark, documents(spark, rows), scratch)
    assert kept(got) == sorted([(None, "to <email>"), *rows[1:]], key=str)


def test_mixing_keeps_documents_without_an_id(spark, scratch):
    rows = [(None, prose(1)), (None, prose(2)), (3, prose(3)), (3, prose(4)), (None, None)]
    got = kept(pipeline.mix_to_weights(spark, documents(spark, rows), scratch))
    assert set(got) == set(rows) and len(got) > len(rows)


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the tokenizer file")
def test_packing_keeps_every_row(spark, scratch):
    rows = [(None, prose(1)), (None, prose(2)), (3, prose(3)), (3, prose(4))]
    got = pipeline.pack_sequences(spark, documents(spark, rows), scratch).where("start = 0").collect()
    assert sorted(str(r.doc_id) for r in got) == ["3", "3", "None", "None"]
