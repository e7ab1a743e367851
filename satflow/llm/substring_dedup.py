"""Removal of passages that already occur in an earlier document.

A passage is a window of 13 consecutive words. Each partition counts its
windows in a count-min sketch; the merged sketch never underestimates, so the
second pass groups exactly only the windows it estimates to be repeated and
loses none. Counts stop at two, which two bits per cell hold, and the merged
sketch has a fixed largest size: with more data it lets more windows through
to the exact pass, and results stay the same.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from satflow.llm.tables import table, texts_of

WINDOW = 13
DEPTH = 2
MAX_CELLS = 1 << 28
SLICES = 32
TASK_WINDOWS = 2_000_000
FACTORS = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F))


def window_keys(text: str, window: int = WINDOW) -> tuple[np.ndarray, np.ndarray]:
    """Two independent 64-bit hashes of each window of words."""
    words = text.encode("utf-8", "replace").split()
    n = max(len(words) - window + 1, 0)
    if not n:
        return np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    h = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    keys = []
    for factor in FACTORS:
        mixed = (h ^ (h >> np.uint64(29))) * factor
        out = np.zeros(n, np.uint64)
        for k in range(window):
            out = out * factor + mixed[k:k + n]
        keys.append(out ^ (out >> np.uint64(32)))
    return keys[0], keys[1]


def repeated_cells(docs: DataFrame, cells: int) -> np.ndarray:
    """Bits of the merged sketch's cells that count two windows or more."""
    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # A byte per cell: bits 0 and 1 say "once" and "twice" for the first row, bits 2 and 3 for the second.
        counts = np.zeros(cells, np.uint8)
        for b in batches:
            for text in texts_of(b["text"]):
                for row, key in enumerate(window_keys(text)):
                    once = np.uint8(1 << 2 * row)
                    cell = np.sort((key & np.uint64(cells - 1)).astype(np.int64))
                    counts[cell[1:][cell[1:] == cell[:-1]]] |= once
                    now = counts[cell]
                    counts[cell] = now | once | (now & once) << 1
        for row in range(DEPTH):
            for k, part in enumerate(np.split(counts, SLICES)):
                once, twice = (zlib.compress(np.packbits(part & np.uint8(1 << 2 * row + i)).tobytes(), 1) for i in (0, 1))
                yield pd.DataFrame({"slice": [row * SLICES + k], "once": [once], "twice": [twice]})

    def merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        name, once, twice = None, None, None
        for b in batches:
            for k, o, t in zip(b["slice"], b["once"], b["twice"]):
                o, t = (np.frombuffer(zlib.decompress(x), np.uint8) for x in (o, t))
                if k == name:
                    once, twice = once | o, twice | t | (once & o)
                else:
                    if name is not None:
                        yield pd.DataFrame({"slice": [name], "twice": [twice.tobytes()]})
                    name, once, twice = k, o, t
        if name is not None:
            yield pd.DataFrame({"slice": [name], "twice": [twice.tobytes()]})

    merged = (docs.select("text").mapInPandas(sketch, "slice int, once binary, twice binary")
              .repartition("slice").sortWithinPartitions("slice")
              .mapInPandas(merge, "slice int, twice binary").collect())
    bits = b"".join(bytes(r["twice"]) for r in sorted(merged, key=lambda r: r["slice"]))
    return np.frombuffer(bits or bytes(DEPTH * cells // 8), np.uint8).reshape(DEPTH, -1)


def starts_earlier(k1: np.ndarray, k2: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """Whether each window also starts in a smaller document among these."""
    order = np.lexsort((doc, k2, k1))
    a, b, d = k1[order], k2[order], doc[order]
    new = np.ones(len(a), bool)
    new[1:] = (a[1:] != a[:-1]) | (b[1:] != b[:-1])
    later = np.empty(len(a), bool)
    later[order] = d > d[np.flatnonzero(new)][np.cumsum(new) - 1] if len(a) else new
    return later


def repeated_windows(docs: DataFrame, max_cells: int = MAX_CELLS) -> DataFrame:
    """(doc, mark, runs): runs (start, n) of windows of a document that also
    start in a document with a smaller id.

    A task compares its own windows first and sends on only those of the
    smallest document that holds them, so that a passage found in very many
    documents reaches the shuffle a few times per task. What it finds to be
    repeated travels as runs under the document's own key. Windows are equal if
    96 bits of their hashes are.
    """
    size = docs.agg(F.sum(F.length("text"))).first()[0] or 0
    cells = min(max(1 << int(size).bit_length(), 1 << 16), max_cells)
    shared = docs.sparkSession.sparkContext.broadcast(repeated_cells(docs, cells))
    columns = ["known", "n", "doc", "mark", "start", "k1", "k2"]

    def rows(found: list[tuple]) -> Iterator[pd.DataFrame]:
        k1, k2, start = (np.concatenate([f[i] for f in found]) for i in range(3))
        lengths = [len(f[0]) for f in found]
        doc, mark = (np.repeat(np.array([f[i] for f in found], np.int64), lengths) for i in (3, 4))
        text = np.repeat(np.arange(len(found)), lengths)
        later = starts_earlier(k1, k2, doc)
        one = ~later
        yield pd.DataFrame(dict(zip(columns, (False, 1, doc[one], mark[one], start[one], k1[one].view(np.int64),
                                              (k2[one] >> np.uint64(32)).astype(np.uint32).view(np.int32)))))
        doc, mark, start, text = doc[later], mark[later], start[later], text[later]
        begin = np.ones(len(doc), bool)
        begin[1:] = (text[1:] != text[:-1]) | (start[1:] != start[:-1] + 1)
        n = np.diff(np.append(np.flatnonzero(begin), len(doc)))
        yield pd.DataFrame(dict(zip(columns, (True, n, doc[begin], mark[begin], start[begin], doc[begin], mark[begin]))))

    def suspects(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bits, found, waiting = shared.value, [], 0
        for b in batches:
            for doc, mark, text in zip(b["doc"], b["mark"], texts_of(b["text"])):
                keys = window_keys(text)
                seen = np.ones(len(keys[0]), bool)
                for row, key in enumerate(keys):
                    cell = (key & np.uint64(cells - 1)).astype(np.int64)
                    seen &= (bits[row, cell >> 3] >> (7 - (cell & 7)).astype(np.uint8)) & 1 == 1
                start = np.flatnonzero(seen)
                if len(start):
                    found.append((keys[0][start], keys[1][start], start.astype(np.int32), doc, mark))
                    waiting += len(start)
                if waiting >= TASK_WINDOWS:
                    yield from rows(found)
                    found, waiting = [], 0
        if found:
            yield from rows(found)

    found = docs.mapInPandas(suspects, "known boolean, n int, doc long, mark int, start int, k1 long, k2 int")
    same = Window.partitionBy("known", "k1", "k2").orderBy("doc").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (found.withColumn("first", F.first("doc").over(same)).where("known or doc > first")
            .groupBy("doc", "mark").agg(F.collect_list(F.struct("start", "n")).alias("runs")))


def without_repeated_passages(docs: DataFrame, max_cells: int = MAX_CELLS) -> DataFrame:
    """(doc_id, kept_text, n_words, n_removed) per row of ``docs``: the words
    outside repeated windows, joined by spaces. Null texts have no words; a
    null doc_id counts as the largest."""
    keyed = docs.select("doc_id", F.coalesce("doc_id", F.lit((1 << 63) - 1)).alias("doc"),
                        F.hash("text").alias("mark"), "text")
    runs = repeated_windows(keyed.drop("doc_id"), max_cells)

    @F.pandas_udf("kept_text string, n_words long, n_removed long")
    def cut(text: pd.Series, runs: pd.Series) -> pd.DataFrame:
        rows = []
        for t, found in zip(texts_of(text), runs):
            words = t.encode("utf-8", "replace").split()
            gone = np.zeros(len(words) + 1, np.int64)
            if found is not None:
                start, n = np.array([(r["start"], r["n"]) for r in found]).T
                np.add.at(gone, start, 1)
                np.add.at(gone, start + n - 1 + WINDOW, -1)
            keep = np.cumsum(gone)[:-1] == 0
            kept = [w for w, k in zip(words, keep) if k]
            rows.append((b" ".join(kept).decode("utf-8"), len(words), len(words) - len(kept)))
        return pd.DataFrame(rows, columns=["kept_text", "n_words", "n_removed"])

    return (keyed.join(runs, ["doc", "mark"], "left").withColumn("_cut", cut("text", "runs"))
            .select("doc_id", "_cut.*"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words and removed words per document, with a digest of what is left."""
    cut = without_repeated_passages(table(spark, folder, "documents").select("doc_id", "text"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))
