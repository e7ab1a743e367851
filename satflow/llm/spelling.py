"""Spelling variants: words of a corpus that are one edit apart, and the most
frequent form that each rare word varies.

The pairs come from a composition of finite-state machines: the minimised
acceptor of the vocabulary, a transducer that makes exactly one edit, and the
acceptor again. Before and after the edit both words follow the same path, so
the composition falls apart by what surrounds the edit: each word is cut into
pieces of at most PIECE letters, and all words that agree outside one piece
form one initial state. Spark spreads these states over the tasks. A task
keeps one acceptor for many states and composes each suffix state once.

The words of one initial state differ only in PIECE + 1 letters at most, so
their number is bounded by the alphabet, not by the corpus.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from satflow.llm.tables import texts_of
from satflow.session import materialize

MIN_LENGTH = 5
MIN_COUNT = 3
PIECE = 6
FLUSH = 500_000
# States and strings that a task's machine holds before it starts afresh.
MACHINE = 200_000
WORD = r"[A-Za-zÀ-ÿ]"


def word_counts(docs: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT) -> DataFrame:
    """(word, n): the letter runs of all texts with at least ``min_length``
    letters and ``min_count`` occurrences, A to Z in lower case. Null texts
    have none."""
    run = re.compile(f"{WORD}{{{min_length},}}")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: Counter[str] = Counter()
        for b in batches:
            for text in texts_of(b["text"]):
                found.update(run.findall(text.encode("utf-8", "replace").lower().decode()))
                if len(found) > FLUSH:
                    yield pd.DataFrame(found.items(), columns=["word", "n"])
                    found.clear()
        yield pd.DataFrame(found.items(), columns=["word", "n"])

    return (docs.select("text").mapInPandas(count, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count))


def surroundings(word: str) -> Iterator[tuple[str, int, str]]:
    """(what surrounds a piece, base length, the piece) for every place where
    the word may differ from one of its length or one letter longer (base: its
    own length) or from a shorter one (base: one less)."""
    for base in (len(word), len(word) - 1):
        pieces = max(-(-base // PIECE), 2)
        for k in range(pieces):
            start, after = base * k // pieces, base - base * (k + 1) // pieces
            end = len(word) - after
            yield f"{word[:start]}*{word[end:]}", base, word[start:end]


class Composition:
    """A minimised acceptor of short strings and its composition with one edit."""

    def __init__(self) -> None:
        self.states: dict[tuple, int] = {}
        self.arcs: list[dict[str, int]] = []
        self.final: list[bool] = []
        self.same: dict[tuple[int, int], list[str]] = {}
        self.edited: dict[int, list[tuple[str, str]]] = {}
        self.size = 0

    def state(self, strings: list[str]) -> int:
        """The state accepting exactly ``strings``; equal sets share it."""
        following: dict[str, list[str]] = {}
        for s in strings:
            if s:
                following.setdefault(s[0], []).append(s[1:])
        arcs = {letter: self.state(rest) for letter, rest in sorted(following.items())}
        key = ("" in strings, *arcs.items())
        if key not in self.states:
            self.states[key] = len(self.arcs)
            self.arcs.append(arcs)
            self.final.append(key[0])
            self.size += 1
        return self.states[key]

    def common(self, a: int, b: int) -> list[str]:
        """The strings that both states accept: no edit is left."""
        pair = (a, b) if a < b else (b, a)
        if pair not in self.same:
            other = self.arcs[b]
            found = [""] if self.final[a] and self.final[b] else []
            for letter, target in self.arcs[a].items():
                if letter in other:
                    found += [letter + s for s in self.common(target, other[letter])]
            self.same[pair] = found
            self.size += 1 + len(found)
        return self.same[pair]

    def pairs(self, q: int) -> list[tuple[str, str]]:
        """Every two accepted strings exactly one edit apart, once; the shorter
        one first."""
        if q not in self.edited:
            found, arcs = [], list(self.arcs[q].items())
            for k, (letter, target) in enumerate(arcs):
                found += [(letter + u, letter + v) for u, v in self.pairs(target)]
                # An insertion into a run of equal letters counts at its end.
                found += [(s, letter + s) for s in self.common(target, q) if not s.startswith(letter)]
                for other, end in arcs[k + 1:]:
                    found += [(letter + s, other + s) for s in self.common(target, end)]
            self.edited[q] = found
            self.size += 1 + len(found)
        return self.edited[q]


def near_words(words: DataFrame) -> DataFrame:
    """(word, other, other_n) for every two words of (word, n) that differ by
    exactly one inserted, deleted or replaced letter, in both directions."""
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            yield pd.DataFrame([(*s, n) for word, n in zip(b["word"], b["n"]) for s in surroundings(word)],
                               columns=["around", "base", "piece", "n"])

    def compose(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        machine, rows = Composition(), []
        for b in batches:
            for around, base, pieces, counts in zip(b["around"], b["base"], b["pieces"], b["counts"]):
                n = dict(zip(pieces, counts))
                before, after = around.split("*")
                shorter = base - len(before) - len(after)
                for u, v in machine.pairs(machine.state(list(n))):
                    # Two longer words meet under their own base, and an insertion
                    # behind this piece belongs to the next one.
                    if len(u) == shorter and not (after and len(v) > len(u) and v.startswith(u)):
                        first, second = before + u + after, before + v + after
                        rows += [(first, second, n[v]), (second, first, n[u])]
                if machine.size > MACHINE:
                    machine = Composition()
                if len(rows) > MACHINE:
                    yield pd.DataFrame(rows, columns=["word", "other", "other_n"])
                    rows = []
        yield pd.DataFrame(rows, columns=["word", "other", "other_n"])

    starts = (words.mapInPandas(cut, "around string, base int, piece string, n long").groupBy("around", "base")
              .agg(F.collect_list(F.struct("piece", "n")).alias("words")).where(F.size("words") > 1)
              .select("around", "base", F.col("words.piece").alias("pieces"), F.col("words.n").alias("counts")))
    return starts.mapInPandas(compose, "word string, other string, other_n long")


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root): where following (word, form) ends. Counts at least double
    with every step, so a few rounds that each double the stride suffice."""
    roots = materialize(forms.select("word", F.col("form").alias("root")))
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = materialize(roots.join(onward, "root", "left"))
        roots = moved.select("word", F.coalesce("next", "root").alias("root"))
        if moved.where("next is not null").isEmpty():
            return roots


def variants(words: DataFrame) -> DataFrame:
    """For every row of (word, n), words distinct: its ``form``, the near word
    of largest n (ties: smallest) if that is at least twice its own, ``root``,
    the end of the chain of forms, ``n_near``, the number of near words, and
    ``form_n``. A word without near words has a null form, itself as root and
    0 near words; no words give an empty result."""
    words = materialize(words.select("word", "n"))
    best = F.min(F.struct((-F.col("other_n")).alias("less"), F.col("other")))
    near = near_words(words).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    frequent = -F.col("best.less") >= 2 * F.col("n")
    known = materialize(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(frequent, F.col("best.other")).alias("form"), F.when(frequent, -F.col("best.less")).alias("form_n")))
    roots = _roots(known.where("form is not null"))
    return known.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
