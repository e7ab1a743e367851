"""Toxicity scores on made-up texts with invented insults."""

from __future__ import annotations

import random

import pytest

from satflow.llm import toxicity

INSULTS = ["grumblehead", "snotwurst", "vilebrack"]


@pytest.fixture(scope="module")
def scored(spark):
    r = random.Random(5)
    syllables = ["ta", "re", "mon", "li", "vor", "ske", "und", "pa", "ti", "gor"]
    vocabulary = ["".join(r.choices(syllables, k=r.randint(1, 4))) for _ in range(800)]
    docs, labels = [], []
    for i in range(600):
        words = r.choices(vocabulary, k=r.randint(20, 300))
        toxic = i % 5 == 0
        for _ in range(2 * toxic):
            words.insert(r.randrange(len(words)), r.choice(INSULTS))
        docs.append((i, " ".join(words), "x"))
        labels.append((i, int(toxic)))
    docs += [(1000, None, "x"), (1001, "", "x"), (1002, "word " * 200_000, "x"), (1003, "y" * 500_000, "x"),
             (None, "ta snotwurst re li vilebrack und pa grumblehead", "x"), (0, docs[0][1], "x")]
    labels += [(3, 1), (1000, 1), (1001, 0), (5, None), (None, 1)]
    docs = spark.createDataFrame(docs, "doc_id long, text string, toxicity string")
    labels = spark.createDataFrame(labels, "doc_id long, toxic int")
    return toxicity.score(docs, toxicity.train(docs, labels)).collect()


def test_held_out_documents_are_told_apart(scored):
    import zlib
    held_out = [r for r in scored if r.doc_id is not None and r.doc_id < 600 and zlib.crc32(str(r.doc_id).encode()) % 4 == 2]
    assert len(held_out) > 100
    right = sum((r.toxicity >= toxicity.THRESHOLD) == (r.doc_id % 5 == 0) for r in held_out)
    assert right / len(held_out) > 0.97


def test_odd_texts_have_scores(scored):
    assert len(scored) == 606
    by_id = {r.doc_id: r.toxicity for r in scored}
    lowest = min(by_id.values())
    assert by_id[1000] == by_id[1001] == by_id[1002] == by_id[1003] == lowest < toxicity.THRESHOLD
    assert by_id[None] >= toxicity.THRESHOLD


@pytest.mark.parametrize("labels, expected", [([], 0.5), ([(1, 0)], 0.0), ([(1, 1)], 1.0)])
def test_one_sided_labels_give_their_share(spark, labels, expected):
    docs = spark.createDataFrame([(1, "some text"), (2, None)], "doc_id long, text string")
    model = toxicity.train(docs, spark.createDataFrame(labels, "doc_id long, toxic int"))
    assert {r.toxicity for r in toxicity.score(docs, model).collect()} == {expected}
