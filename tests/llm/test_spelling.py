"""Spelling variants against a comparison of all pairs of made-up words."""

from __future__ import annotations

import itertools
import random

import pytest

from satflow.llm import spelling


def one_edit(u: str, v: str) -> bool:
    if len(u) > len(v):
        u, v = v, u
    if len(u) == len(v):
        return sum(a != b for a, b in zip(u, v)) == 1
    return len(v) == len(u) + 1 and any(v[:i] + v[i + 1:] == u for i in range(len(v)))


def expected(counts: dict[str, int]) -> set[tuple]:
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    best = {w: min(vs, key=lambda v: (-counts[v], v)) for w, vs in near.items() if vs}
    form = {w: b for w, b in best.items() if counts[b] >= 2 * counts[w]}

    def root(w):
        return root(form[w]) if w in form else w

    return {(w, form.get(w), root(w), n, len(near[w]), counts[form[w]] if w in form else None)
            for w, n in counts.items()}


@pytest.mark.parametrize("seed", range(3))
def test_variants_match_all_pairs(spark, seed):
    r = random.Random(seed)
    # Few letters give many near words, runs of equal letters and ties.
    words = {"".join(r.choices("abé", k=r.randint(5, 9))) for _ in range(400)}
    words |= {w + "".join(r.choices("ab", k=9)) for w in itertools.islice(sorted(words), 40)}
    words |= {"a" * 3000, "a" * 2999, "a" * 1500 + "b" + "a" * 1499}
    counts = {w: r.choice([3, 5, 6, 12, 24, 100]) for w in sorted(words)}
    rows = spark.createDataFrame(list(counts.items()), "word string, n long")
    assert {tuple(x) for x in spelling.variants(rows).collect()} == expected(counts)


def test_words_are_counted_over_all_texts(spark):
    texts = ["House house HOUSE, mouse", "École école-house", None, "", "tiny tiny tiny", "École x" * 2]
    rows = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, word string")
    # Only A to Z change case.
    assert {tuple(r) for r in spelling.word_counts(rows).collect()} == {("house", 4)}
    assert {tuple(r) for r in spelling.word_counts(rows, min_count=1).collect()} == {
        ("house", 4), ("mouse", 1), ("École", 2), ("école", 1), ("xÉcole", 1)}


def test_no_words(spark):
    assert spelling.variants(spark.createDataFrame([], "word string, n long")).collect() == []
