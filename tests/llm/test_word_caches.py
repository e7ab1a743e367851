"""Faster paths of passage dedup and token output against plain versions."""

from __future__ import annotations

import random

import numpy as np
from tokenizers import Tokenizer

from satflow.llm import bpe, simple8b, substring_dedup


def test_words_encoded_once_equal_whole_texts():
    # Texts made up for the test: rare spaces, control characters, a spelled-out special token.
    texts = ["", "it's  we'll 'sun x", "a\x1cb \x1f\x1f c\x85d e　f", "one <|endoftext|> two", " \n\n a\tb  ",
             "١٢ ½² 漢字かな é \U0001f642‍", "\x00\x01 'Re ﻿z \r\n\r\n", "word " * 500]
    content = bpe.vocabulary_text(name=simple8b.VOCABULARY)
    library = Tokenizer.from_str(content)
    found = simple8b.TextEncoder(content).encode(texts)
    for text, ids in zip(texts, found):
        assert ids.tolist() == library.encode(text, add_special_tokens=False).ids + [simple8b.END_ID]


def test_runs_of_texts_cover_all_texts(monkeypatch):
    monkeypatch.setattr(simple8b, "RUN_CHARACTERS", 10)
    texts = ["", "x" * 25, "abc", "", "defg", "h" * 5, ""]
    bounds = list(simple8b.runs_of_texts(texts))
    assert [k for a, b in bounds for k in range(a, b)] == list(range(len(texts)))
    assert list(simple8b.runs_of_texts([])) == []


def test_windows_of_smaller_documents():
    r = random.Random(1)
    rows = [(r.randrange(4), r.randrange(3), r.randrange(6)) for _ in range(300)]
    expected = [any(a == x and b == y and c < d for a, b, c in rows) for x, y, d in rows]
    k1, k2, doc = (np.array(c) for c in zip(*rows))
    assert substring_dedup.starts_earlier(k1, k2, doc).tolist() == expected
    assert len(substring_dedup.starts_earlier(k1[:0], k2[:0], doc[:0])) == 0


def test_passages_found_within_and_across_tasks(spark):
    """Seven copies of one text over several partitions, some of them with a word in front."""
    text = " ".join(f"w{k}" for k in range(40))
    rows = [(k, text if k % 2 else "front " + text) for k in range(7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    found = {r["doc_id"]: r["kept_text"] for r in substring_dedup.without_repeated_passages(docs, 1 << 16).collect()}
    assert found[0] == "front " + text
    assert all(found[k] == "" for k in range(1, 7))
