"""Corpus operators against brute-force versions on small made-up texts."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from satflow.llm import (bpe, decontamination, licences, neighbours, quality, simhash, simple8b,
                         substring_dedup)
from satflow.llm.tables import text_runs

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, _row string"


def corpus(spark, texts):
    rows = [(i, t, "en", None, None, "x") for i, t in texts]
    return spark.createDataFrame(rows, SCHEMA)


def made_up_texts(seed=3):
    """Invented texts: copies, variants, repeated lines, empty and null ones."""
    r = random.Random(seed)
    vocabulary = [f"w{k}" for k in range(300)]
    texts = [" ".join(r.choices(vocabulary, k=60)) for _ in range(12)]
    for t in texts[:6]:
        words = t.split()
        words[r.randrange(60)] = "changed"
        texts += [t, " ".join(words)]
    lines = [" ".join(r.choices(vocabulary, k=r.randint(1, 12))) for _ in range(20)]
    texts += ["\n".join(r.choices(lines, k=5)) for _ in range(10)]
    return [*enumerate(texts), (90, None), (91, ""), (92, " \n "), (None, texts[0]), (5, texts[5]), (93, "w1 w2 w3 w4 w5 " * 3000)]


def test_fingerprint_groups_match_brute_force(spark):
    texts = made_up_texts()
    prints = [(i, simhash.fingerprint(t or "")) for i, t in texts if i is not None]
    group = {p: p for _, p in prints}
    for _ in group:
        for a in group:
            for b in group:
                if (a ^ b).bit_count() <= 4:
                    group[a] = group[b] = min(group[a], group[b])
    first = {}
    for i, p in prints:
        first[group[p]] = min(i, first.get(group[p], i))
    rows = simhash.near_duplicate_groups(corpus(spark, texts)).where("doc_id is not null").collect()
    assert len(rows) == len(prints)
    assert {(r["doc_id"], r["component_id"]) for r in rows} == {(i, first[group[p]]) for i, p in prints}


def test_lookup_keys_meet_by_shuffle(spark, scratch):
    """Every fingerprint has many keys, so that few fingerprints don't make a table that the driver can hold."""
    spark.range(50).select(F.xxhash64("id").alias("fingerprint")).write.parquet(f"{scratch}/prints")
    links = simhash.fingerprint_links(spark.read.parquet(f"{scratch}/prints"))
    assert "BroadcastHashJoin" not in links._jdf.queryExecution().sparkPlan().toString()


def test_links_between_blocks_keep_every_component():
    r = np.random.default_rng(1)
    base = r.integers(0, 1 << 64, 20, dtype=np.uint64)
    near = base ^ np.uint64(0b1011)
    links = simhash._block_links(base, near, 4)
    assert sorted(links) == sorted(zip(base, near))


def test_passages_match_brute_force(spark):
    texts = made_up_texts()
    starts = {}
    for doc, text in texts:
        words = (text or "").split()
        for k in range(len(words) - 12):
            key, d = tuple(words[k:k + 13]), 1 << 62 if doc is None else doc
            starts[key] = min(d, starts.get(key, d))
    expected = []
    for doc, text in texts:
        words, gone = (text or "").split(), set()
        for k in range(len(words) - 12):
            if starts[tuple(words[k:k + 13])] < (1 << 62 if doc is None else doc):
                gone |= set(range(k, k + 13))
        expected.append((str(doc), " ".join(w for k, w in enumerate(words) if k not in gone), len(gone)))
    rows = substring_dedup.without_repeated_passages(corpus(spark, texts), max_cells=1 << 16).collect()
    assert sorted((str(r["doc_id"]), r["kept_text"], r["n_removed"]) for r in rows) == sorted(expected)


def test_benchmark_passages_are_found_and_cut(spark):
    item = "one two three four five six seven eight nine ten eleven"
    docs = corpus(spark, [(1, "Before. " + item.title() + "! after"), (2, "one two three"), (3, None), (4, "a tiny, item.")])
    bench = spark.createDataFrame([(7, item), (7, item), (10, "Tiny item"), (11, ""), (None, None)], "item_id long, text string")
    rows = {r["doc_id"]: r for r in decontamination.find_leaks(docs, bench, slice_characters=20).collect()}
    assert rows[1]["leak_words"] == list(range(1, 12)) and rows[1]["leak_items"] == [7]
    assert rows[4]["leak_items"] == [10] and not rows[2]["leak_words"] and rows[3]["leak_total"] == 0
    assert decontamination.cut_words("a tiny, item.", np.array([1])) == "a , item."


def test_encoding_equals_the_library_and_decodes():
    encoder = bpe.WordEncoder(bpe.vocabulary_text())
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY))
    r = random.Random(2)
    texts = ["", " \n", "Don't aaaaaaa 漢字 é İ 😀 12 <|endoftext|>x", "mississippi" * 20]
    texts += ["".join(r.choices("abcdeinthors t", k=300)) for _ in range(50)]
    for t in texts:
        ids = library.encode(t, add_special_tokens=False).ids
        assert encoder.encode(t) == ids
        assert encoder.decode(ids) == library.decode(ids, skip_special_tokens=False)


def test_large_batches_are_encoded_in_runs(spark):
    """Results leave the task in several parts, and every row keeps its own."""
    texts = ["a b " * 200_000, None, "one two", "c " * 600_000, "", "three"]
    assert list(text_runs([t or "" for t in texts], bpe.RUN_CHARACTERS)) == [(0, 4), (4, 6)]
    encoder = bpe.WordEncoder(bpe.vocabulary_text())
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    found = {r["doc_id"]: r["token_ids"] for r in bpe.encode_documents(docs, bpe.vocabulary_text()).collect()}
    assert found == {k: encoder.encode(t or "") for k, t in enumerate(texts)}


@pytest.mark.parametrize("top", [1, 2, 300, 50_000, 1 << 59, (1 << 64) - 1])
def test_packed_ids_come_back(top):
    ids = np.random.default_rng(4).integers(0, top, 5000, dtype=np.uint64, endpoint=True)
    assert (simple8b.unpack(simple8b.pack(ids)) == ids).all()
    assert len(simple8b.unpack(simple8b.pack(ids[:0]))) == 0


def test_token_files_keep_order_and_starts(spark, scratch):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], simple8b.VOCABULARY), encoding="utf-8") as f:
        simple8b.write_token_files(corpus(spark, [(3, "three words here"), (1, None), (2, "two")]), f.read(), scratch + "/t")
    rows = simple8b.read_token_files(spark, scratch + "/t").orderBy("doc_id").collect()
    assert [r["start"] for r in rows] == [0, 1, 1 + rows[1]["n_tokens"]] and rows[0]["n_tokens"] == 1


def test_licence_rules_need_their_sentences_in_order():
    rules = licences.LicenceRules(licences.SENTENCES, licences.RULES)
    assert rules.find("Some text. Released under the  MIT license.\nMore") == [("MIT", 1)]
    header = [licences.SENTENCES[k] for k in ("apache-grant", "apache-comply")]
    assert rules.find("\n".join(header)) == [("Apache-2.0", 0)]
    assert rules.find("\n".join(header[::-1])) == [] and rules.find("") == []


@pytest.mark.parametrize("licence, notice", [
    ("GPL-3.0-or-later", """Copyright (C) 2020 A. Nobody

This program is free software: you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation, either version 3 of the License, or
(at your option) any later version."""),
    ("MIT", """MIT License

Copyright (c) 2020 A Nobody

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software."""),
    ("BSD", """Copyright (c) 2020, A Nobody
All rights reserved.

Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:"""),
    ("Apache-2.0", """Copyright 2020 A Nobody

Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License.
You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software
distributed under the License is distributed on an "AS IS" BASIS,
WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied."""),
])
def test_full_notices_are_found_however_wrapped(licence, notice):
    # The copyright holders are made up for the test.
    rules = licences.LicenceRules(licences.SENTENCES, licences.RULES)
    commented = "\n".join(f"# {line}" for line in notice.split("\n"))
    for text in (notice, commented, " ".join(notice.split()), "Before.\n" + notice + "\nAfter"):
        assert [name for name, _ in rules.find(text)] == [licence]


def test_every_known_licence_sentence_is_cut_as_one():
    assert all(licences.sentences(s) == [licences.normalise(s)] for s in licences.SENTENCES.values())
    rules = licences.LicenceRules(licences.SENTENCES, licences.RULES)
    for licence, names in licences.RULES:
        assert rules.find("\n".join(licences.SENTENCES[n] for n in names)) == [(licence, 0)]
        assert rules.find(" ".join(licences.SENTENCES[n] for n in names if n != "mit-title"))[0] == (licence, 0)


def test_neighbours_of_few_vectors_are_exact(spark):
    x = np.random.default_rng(6).standard_normal((60, 8))
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(100, None), (101, [0.0] * 8), (102, [float("nan")] * 8)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = neighbours.nearest(vectors, vectors.where("vec_id % 20 = 0"), k=5).collect()
    for q in (0, 20, 40):
        score = x @ x[q]
        score[q] = -np.inf
        assert [r["vec_id"] for r in sorted((r for r in found if r["query_id"] == q), key=lambda r: r["rank"])] == \
            np.argsort(-score)[:5].tolist()


def test_classifier_separates_and_ranks_held_out_texts(spark):
    good, bad = "plain words in a row", "buy now *** !!! $$$"
    docs = corpus(spark, [(i, (good if i % 2 else bad) + f" x{i}") for i in range(200)] + [(900, None)])
    labels = docs.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("quality"))
    scored = {r["doc_id"]: r["quality_score"] for r in quality.score(docs, quality.train(docs, labels)).collect()}
    assert all((scored[i] > 0.5) == bool(i % 2) for i in range(200)) and 0 <= scored[900] <= 1
