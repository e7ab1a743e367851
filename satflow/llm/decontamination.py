"""Removal of benchmark passages from training text.

Windows of ten consecutive normalised words of every benchmark item form a
hash set that is broadcast; each document is scanned once. Benchmarks larger
than one broadcast are handled in slices of bounded size, one scan each.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from satflow.llm.tables import table, texts_of
from satflow.session import materialize

WINDOW = 10
SLICE_CHARACTERS = 50_000_000
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_TABLE = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32
               for c in range(256))
_WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")


def words(text: str) -> list[bytes]:
    """Words of letters, digits and non-ASCII characters, A-Z lower-cased."""
    return text.encode("utf-8", "replace").translate(_TABLE).split()


def _window_hashes(ids: np.ndarray, size: int) -> np.ndarray:
    out = np.zeros(max(len(ids) - size + 1, 0), np.uint64)
    for k in range(size):
        out = out * MULTIPLIER + ids[k:k + len(out)]
    return out


class WindowIndex:
    """Windows of benchmark items, looked up by hash and then verified."""

    def __init__(self, items: list[tuple[int | None, str]], window: int = WINDOW):
        self.vocabulary: dict[bytes, int] = {}
        self.owners: dict[int, dict[tuple, set]] = defaultdict(lambda: defaultdict(set))
        for item, text in items:
            ids = [self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in words(text)]
            size = min(window, len(ids))
            for k in range(len(ids) - size + 1 if ids else 0):
                self.owners[size][tuple(ids[k:k + size])].add(item)
        self.owners = {s: dict(d) for s, d in self.owners.items()}
        self.hashes = {s: np.unique(_window_hashes(np.array(list(d), np.uint64).T, s)[0]
                                    if len(d) else np.zeros(0, np.uint64))
                       for s, d in self.owners.items()}

    def scan(self, tokens: list[bytes]) -> tuple[np.ndarray, set]:
        """Which words lie in an occurring window, and the items found."""
        get = self.vocabulary.get
        ids = np.fromiter((get(w, 0) for w in tokens), np.uint64, len(tokens))
        hit, items = np.zeros(len(ids), bool), set()
        unknown = np.concatenate([[0], np.cumsum(ids == 0)])
        for size, known in self.hashes.items():
            if len(ids) < size:
                continue
            starts = np.flatnonzero(unknown[size:] == unknown[:-size])
            if not len(starts):
                continue
            found = _window_hashes(ids, size)[starts]
            at = np.minimum(np.searchsorted(known, found), len(known) - 1)
            for s in starts[known[at] == found]:
                owners = self.owners[size].get(tuple(ids[s:s + size].tolist()))
                if owners:
                    hit[s:s + size] = True
                    items |= owners
        return hit, items


def _slices(benchmark: DataFrame, limit: int) -> Iterator[list[tuple[int | None, str]]]:
    """Benchmark items in lists of at most ``limit`` characters (or one item)."""
    rows, size = [], 0
    for r in benchmark.where("text is not null").select("item_id", "text").toLocalIterator():
        if rows and size + len(r["text"]) > limit:
            yield rows
            rows, size = [], 0
        rows.append((r["item_id"], r["text"]))
        size += len(r["text"])
    yield rows


def _scanner(shared: Broadcast):
    @F.pandas_udf("leak_words array<int>, leak_items array<long>, leak_total int")
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        index = WindowIndex(shared.value)
        for b in batches:
            rows = []
            for text in texts_of(b):
                tokens = words(text)
                hit, items = index.scan(tokens)
                rows.append((np.flatnonzero(hit).astype(np.int32),
                             sorted(i for i in items if i is not None), len(tokens)))
            yield pd.DataFrame(rows, columns=["leak_words", "leak_items", "leak_total"])

    # Else a filter on the result would scan every text a second time.
    return scan.asNondeterministic()


def find_leaks(docs: DataFrame, benchmark: DataFrame, slice_characters: int = SLICE_CHARACTERS) -> DataFrame:
    """``docs`` with ``leak_words`` (positions of words inside benchmark
    windows), ``leak_items`` (their item ids, a null id left out) and
    ``leak_total`` (the text's words). Null texts have no words; an item of
    fewer than ten words is a single window. Equal items count once."""
    sc = docs.sparkSession.sparkContext
    out = (docs.drop("leak_words", "leak_items", "leak_total")
           .withColumn("leak_words", F.array().cast("array<int>"))
           .withColumn("leak_items", F.array().cast("array<long>")).withColumn("leak_total", F.lit(0)))
    for k, items in enumerate(_slices(benchmark, slice_characters)):
        scan = _scanner(sc.broadcast(items))
        if k:
            out = materialize(out)
        out = (out.withColumn("_found", scan("text"))
               .withColumn("leak_words", F.array_union("leak_words", "_found.leak_words"))
               .withColumn("leak_items", F.array_union("leak_items", "_found.leak_items"))
               .withColumn("leak_total", F.col("_found.leak_total")).drop("_found"))
    return out


def contamination_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its words, the words inside benchmark passages and the
    items those passages come from."""
    found = find_leaks(table(spark, folder, "documents").select("doc_id", "text"),
                       table(spark, folder, "benchmark"))
    ids = F.array_join(F.array_sort(F.col("leak_items").cast("array<string>")), ",")
    return found.select(
        "doc_id", F.col("leak_total").cast("long").alias("n_words"),
        F.size("leak_words").cast("long").alias("n_hit"), F.size("leak_items").cast("long").alias("n_items"),
        F.sha2(ids.cast("binary"), 256).alias("items_sha256"), (F.size("leak_words") > 0).alias("contaminated"))


def cut_words(text: str, positions: np.ndarray) -> str:
    """``text`` without the words at ``positions``."""
    raw, gone, out, end = text.encode("utf-8", "replace"), set(positions.tolist()), [], 0
    for k, m in enumerate(_WORD.finditer(raw)):
        if k in gone:
            out.append(raw[end:m.start()])
            end = m.end()
    return b"".join([*out, raw[end:]]).decode("utf-8")


def remove_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """``docs`` with benchmark passages cut out of their texts; a document
    that has no other word goes. Clean documents stay as they are."""
    @F.pandas_udf("string")
    def cut(text: pd.Series, positions: pd.Series) -> pd.Series:
        return pd.Series([cut_words(t, p) if len(p) else t for t, p in zip(text, positions)], dtype=object)

    columns = docs.columns
    found = (find_leaks(docs.select(F.struct(*columns).alias("_row"), "text"), table(spark, folder, "benchmark"))
             .where((F.size("leak_words") == 0) | (F.size("leak_words") < F.col("leak_total"))))
    text = F.when(F.size("leak_words") > 0, cut("text", "leak_words")).otherwise(F.col("text"))
    return (found.withColumn("text", text)
            .select(*[F.col("text") if c == "text" else F.col("_row")[c].alias(c) for c in columns]))
