"""Token ids in a compact binary form: Simple-8b words of 64 bits.

The top four bits of a word select how many ids share its other 60 bits. An
id of 60 bits or more follows its selector as a whole word of its own. The
ids of a run of documents are packed in blocks; ``block_offsets`` gives each
block's first word, so that blocks decode on their own with vectorised shifts.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate, chain
from zlib import crc32

import numpy as np
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from satflow.llm.bpe import byte_symbols
from satflow.llm.tables import table, text_runs
from satflow.session import new_run_dir

VOCABULARY = "byte_bpe_50k.json"
END_ID = 2
BLOCK = 65_536
COUNTS = [60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1]
ESCAPE = 15
CACHE_WORDS = 300_000
RUN_CHARACTERS = 2_000_000
# The words that byte-level vocabularies of this kind encode on their own.
WORDS = regex.compile(r"'(?:s|t|re|ve|m|ll|d)| ?+(?:\p{L}++|\p{N}++|[^\s\p{L}\p{N}]++)|\s+(?!\S)|\s+")
FILE_COLUMNS = ("part int, ahead long, doc_ids array<long>, n_tokens array<long>, total long, "
                "block_offsets array<long>, words binary")
FILE_ROW = pa.schema([("part", pa.int32()), ("ahead", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
                      ("n_tokens", pa.list_(pa.int64())), ("total", pa.int64()),
                      ("block_offsets", pa.list_(pa.int64())), ("words", pa.binary())])


def pack(values: np.ndarray) -> np.ndarray:
    """Ids (unsigned 64-bit) as Simple-8b words; each word takes as many of
    the next ids as fit."""
    n = len(values)
    selector = np.full(n, ESCAPE, np.uint8)
    at = np.arange(n)
    for s in range(len(COUNTS) - 1, -1, -1):
        count = COUNTS[s]
        wide = np.where(values >> np.uint64(60 // count) != 0, at, n)
        next_wide = np.minimum.accumulate(wide[::-1])[::-1]
        selector[next_wide - at >= count] = s
    steps = np.array([*COUNTS, 1, 1])[selector].tolist()
    starts, k = [], 0
    while k < n:
        starts.append(k)
        k += steps[k]
    starts = np.array(starts, np.int64)
    chosen = selector[starts]
    place = np.arange(len(starts)) + np.concatenate([[0], np.cumsum(chosen == ESCAPE)[:-1]]) if n else starts
    out = np.zeros(len(starts) + int((chosen == ESCAPE).sum()), np.uint64)
    out[place] = chosen.astype(np.uint64) << np.uint64(60)
    for s, count in enumerate(COUNTS):
        mine = chosen == s
        for j in range(count if mine.any() else 0):
            out[place[mine]] |= values[starts[mine] + j] << np.uint64(j * (60 // count))
    out[place[chosen == ESCAPE] + 1] = values[starts[chosen == ESCAPE]]
    return out


def unpack(words: np.ndarray) -> np.ndarray:
    """The ids of Simple-8b words."""
    selector = (words >> np.uint64(60)).astype(np.int64)
    if (selector >= len(COUNTS)).any():
        raw, k = np.zeros(len(words), bool), 0
        for k in np.flatnonzero(selector == ESCAPE):
            if not raw[k]:
                raw[k + 1] = True
        heads = np.flatnonzero(~raw)
    else:
        heads = np.arange(len(words))
    chosen = selector[heads]
    counts = np.array([*COUNTS, 1, 1])[chosen]
    begin = np.concatenate([[0], np.cumsum(counts)])
    out = np.zeros(begin[-1], np.uint64)
    for s, count in enumerate(COUNTS):
        mine = chosen == s
        width = 60 // count
        for j in range(count if mine.any() else 0):
            out[begin[:-1][mine] + j] = (words[heads[mine]] >> np.uint64(j * width)) & np.uint64((1 << width) - 1)
    escaped = chosen == ESCAPE
    out[begin[:-1][escaped]] = words[heads[escaped] + 1]
    return out


def pack_blocks(values: np.ndarray) -> tuple[bytes, list[int]]:
    """Little-endian words of all blocks, and each block's first word."""
    blocks = [pack(values[k:k + BLOCK]) for k in range(0, len(values), BLOCK)]
    offsets = np.cumsum([0, *map(len, blocks)])[:-1].tolist()
    return b"".join(b.astype("<u8").tobytes() for b in blocks), offsets


def unpack_blocks(data: bytes, offsets: list[int]) -> np.ndarray:
    words = np.frombuffer(data, "<u8")
    ends = [*offsets[1:], len(words)]
    return np.concatenate([np.zeros(0, np.uint64), *[unpack(words[a:b]) for a, b in zip(offsets, ends)]])


class TextEncoder:
    """Token ids of texts. The vocabulary's library encodes each distinct word
    once; a text that spells out a special token goes to it whole."""

    def __init__(self, vocabulary: str):
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.model = self.tokenizer.model
        self.special = [t["content"] for t in json.loads(vocabulary)["added_tokens"]]
        self.symbols = dict(enumerate(byte_symbols()))
        self.known: dict[str, tuple[int, ...]] = {}

    def _word(self, word: str) -> tuple[int, ...]:
        symbols = word.encode("utf-8").decode("latin-1").translate(self.symbols)
        return tuple([t.id for t in self.model.tokenize(symbols)])

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text, closed by the end id."""
        words = [() if any(s in t for s in self.special) else WORDS.findall(t) for t in texts]
        if len(self.known) > CACHE_WORDS:
            self.known.clear()
        self.known.update({w: self._word(w) for w in set(chain.from_iterable(words)) - self.known.keys()})
        out = []
        for text, found in zip(texts, words):
            if text and not found:
                ids = self.tokenizer.encode(text, add_special_tokens=False).ids
            else:
                ids = chain.from_iterable(map(self.known.__getitem__, found))
            out.append(np.array([*ids, END_ID], np.uint64))
        return out


@lru_cache(maxsize=1)
def text_encoder(vocabulary: str) -> TextEncoder:
    """The encoder of a vocabulary, built once per Python worker."""
    return TextEncoder(vocabulary)


def runs_of_texts(texts: list[str]) -> Iterator[tuple[int, int]]:
    """Bounds of runs of texts with about ``RUN_CHARACTERS`` each."""
    return text_runs(texts, RUN_CHARACTERS)


def write_token_files(docs: DataFrame, vocabulary: str, path: str) -> None:
    """Encode ``docs`` and write them under ``path`` in ascending doc_id order
    (a null id first, equal ids by a hash of their texts).

    A row of ``path/tokens`` holds a run of documents: ``doc_ids``,
    ``n_tokens`` of each, the packed ``words`` of all, ``block_offsets``, and
    ``ahead``, the ids before it in its ``part``. ``path/parts`` gives the ids
    before each part.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(vocabulary)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, ahead = text_encoder(shared.value), TaskContext.get().partitionId(), 0
        for batch in batches:
            texts = [t or "" for t in batch["text"].to_pylist()]
            for begin, end in runs_of_texts(texts):
                ids = encoder.encode(texts[begin:end])
                words, offsets = pack_blocks(np.concatenate(ids))
                sizes = [len(i) for i in ids]
                yield pa.RecordBatch.from_pydict({
                    "part": [part], "ahead": [ahead], "doc_ids": [batch["doc_id"][begin:end].to_pylist()],
                    "n_tokens": [sizes], "total": [sum(sizes)], "block_offsets": [offsets], "words": [words]}, FILE_ROW)
                ahead += sum(sizes)

    ordered = (docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("mark"))
               .repartitionByRange("doc_id", "mark").sortWithinPartitions("doc_id", "mark"))
    ordered.select("doc_id", "text").mapInArrow(encode, FILE_COLUMNS).write.parquet(f"{path}/tokens")
    sizes = spark.read.parquet(f"{path}/tokens").groupBy("part").agg(F.sum("total").alias("n")).orderBy("part").collect()
    before = [0, *accumulate(r["n"] for r in sizes)]
    (spark.createDataFrame([(r["part"], n) for r, n in zip(sizes, before)], "part int, before long")
     .coalesce(1).write.parquet(f"{path}/parts"))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) decoded from files written here;
    ``start`` counts the ids of all documents before."""
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = unpack_blocks(row["words"], row["block_offsets"]).astype("<u4")
                ends = np.cumsum(row["n_tokens"])
                starts = ends - row["n_tokens"]
                yield pa.RecordBatch.from_pydict({
                    "doc_id": pa.array(row["doc_ids"], pa.int64()), "start": starts + row["first"],
                    "n_tokens": pa.array(row["n_tokens"], pa.int64()),
                    "ids_crc32": pa.array([crc32(ids[a:b]) for a, b in zip(starts, ends)], pa.int64())})

    parts = F.broadcast(spark.read.parquet(f"{path}/parts"))
    return (spark.read.parquet(f"{path}/tokens").join(parts, "part")
            .select("doc_ids", "n_tokens", "block_offsets", "words", (F.col("before") + F.col("ahead")).alias("first"))
            .mapInArrow(decode, "doc_id long, start long, n_tokens long, ids_crc32 long"))


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files and report what they hold."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), encoding="utf-8") as f:
        vocabulary = f.read()
    path = new_run_dir(spark, "tokens")
    write_token_files(table(spark, folder, "documents"), vocabulary, path)
    return read_token_files(spark, path)
