"""Toxic texts, found by compression distance.

Two zstandard dictionaries are trained: one on windows of ordinary documents,
one on the strings that toxic documents hold far more often than ordinary
ones. A window of a text is compressed with the ordinary dictionary alone and
with both; the bytes that the toxic one saves measure how toxic it is. The
toxic strings stand before the ordinary ones, so that ordinary windows
compress alike either way. A text counts by its largest saving, which the
labelled documents turn into a probability.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from satflow.llm.tables import table, texts_of
from satflow.session import materialize

MAX_TRAINING_DOCUMENTS = 10_000
THRESHOLD = 0.3
WINDOW = 48
GRAM = 6
DICTIONARY = 4096
# A string counts as toxic above this log-likelihood ratio, if it is also at
# least a tenth of the strongest string's and nine in ten of its documents are toxic.
EVIDENCE = 10.0
RELATIVE_EVIDENCE = 0.1
PRECISION = 0.9
MAX_GRAMS = 5_000
MAX_PIECES = 50_000
WINDOWS_PER_DOCUMENT = 5
FLUSH = 2_000_000


@dataclass
class Model:
    """Both dictionaries, and the probability for each largest saving."""

    toxic: bytes
    ordinary: bytes
    chance: np.ndarray


def plain(text: str) -> bytes:
    """The text's words in lower case with single spaces around them."""
    return b" " + b" ".join(text.encode("utf-8", "replace").lower().split()) + b" "


def grams(data: bytes) -> np.ndarray:
    """Every GRAM consecutive bytes as one number."""
    a = np.frombuffer(data, np.uint8).astype(np.int64)
    n = max(len(a) - GRAM + 1, 0)
    return sum((a[i:i + n] << (8 * (GRAM - 1 - i)) for i in range(GRAM)), np.zeros(n, np.int64))


def windows(data: bytes) -> Iterator[bytes]:
    """About WINDOW bytes each, cut at spaces, at twice that length where
    there is none."""
    at = 0
    while at < len(data) - 1:
        end = data.find(b" ", at + WINDOW, at + 2 * WINDOW)
        end = end if end > 0 else min(at + 2 * WINDOW, len(data))
        yield data[at:end + 1]
        at = end


def packer(dictionary: bytes) -> Callable[[bytes], bytes]:
    """A compressor that only finds matches of GRAM bytes and more."""
    parameters = zstandard.ZstdCompressionParameters(
        window_log=14, hash_log=12, chain_log=12, search_log=3, min_match=GRAM, target_length=16,
        strategy=zstandard.STRATEGY_GREEDY, write_content_size=False, write_checksum=False, write_dict_id=False,
        format=zstandard.FORMAT_ZSTD1_MAGICLESS)
    content = zstandard.ZstdCompressionDict(dictionary.rjust(16, b"\n"), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    content.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(dict_data=content, compression_params=parameters).compress


def savings(model: Model) -> Callable[[str], int]:
    """The function giving a text's largest saving in bytes, at least 0."""
    without, with_toxic = packer(model.ordinary), packer(model.toxic + model.ordinary)
    return lambda text: max((len(without(w)) - len(with_toxic(w)) for w in windows(plain(text))), default=0)


def _toxic_grams(training: DataFrame, toxic: int, ordinary: int) -> np.ndarray:
    """The byte strings that mark toxic documents."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        kept, size = [], 0

        def counted():
            keys, n = np.unique(np.concatenate(kept), return_counts=True)
            return pd.DataFrame({"gram": keys >> 1, "t": n * (keys & 1), "o": n * (1 - (keys & 1))})

        for b in batches:
            for text, label in zip(texts_of(b["text"]), b["toxic"]):
                kept.append(np.unique(grams(plain(text))) * 2 + label)
                size += len(kept[-1])
                if size > FLUSH:
                    yield counted()
                    kept, size = [], 0
        if size:
            yield counted()

    share = toxic / (toxic + ordinary)
    t, o, n = F.col("t"), F.col("o"), F.col("t") + F.col("o")
    evidence = t * F.log(t / n / share) + F.when(o > 0, o * F.log(o / n / (1 - share))).otherwise(0)
    found = (training.mapInPandas(count, "gram long, t long, o long").groupBy("gram")
             .agg(F.sum("t").alias("t"), F.sum("o").alias("o")).where((t > 0) & (t / n > max(PRECISION, share)))
             .select("gram", evidence.alias("evidence")).where(F.col("evidence") >= EVIDENCE)
             .orderBy(F.desc("evidence"), "gram").limit(MAX_GRAMS).toPandas())
    return np.sort(found["gram"][found["evidence"] >= RELATIVE_EVIDENCE * found["evidence"].max()].to_numpy(np.int64))


def _toxic_dictionary(training: DataFrame, marks: np.ndarray) -> bytes:
    """The most frequent runs of marking strings in toxic documents, until
    every string is covered; runs are kept apart by line ends, which no window
    holds."""
    def runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = Counter()
        for b in batches:
            for data in map(plain, texts_of(b["text"])):
                hit = np.isin(grams(data), marks).astype(np.int8)
                edges = np.flatnonzero(np.diff(hit, prepend=0, append=0))
                found.update(data[i:j + GRAM - 1] for i, j in zip(edges[::2], edges[1::2]))
        yield pd.DataFrame({"run": list(found.keys()), "n": list(found.values())})

    rows = (training.where("toxic = 1").mapInPandas(runs, "run binary, n long").groupBy("run")
            .agg(F.sum("n").alias("n")).orderBy(F.desc(F.col("n") * F.length("run")), "run").limit(MAX_PIECES).collect())
    missing, chosen = set(marks.tolist()), []
    for run in (bytes(r["run"]) for r in rows):
        covered = missing.intersection(grams(run).tolist())
        if covered:
            chosen.append(run)
            missing -= covered
    return b"\n".join(chosen[::-1]) + b"\n"


def _ordinary_dictionary(training: DataFrame) -> bytes:
    """Trained by zstandard on a few windows of every ordinary document."""
    def sample(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            yield pd.DataFrame({"part": [w for text in texts_of(b["text"]) for w in sorted(
                set(windows(plain(text))), key=crc32)[:WINDOWS_PER_DOCUMENT]]})

    parts = sorted(bytes(r["part"]) for r in training.where("toxic = 0").mapInPandas(sample, "part binary").collect())
    try:
        return zstandard.train_dictionary(DICTIONARY, parts, k=32, d=6).as_bytes()
    except zstandard.ZstdError:  # too few samples to choose from
        return b"".join(parts)[:DICTIONARY]


def training_fold(doc_id: Column) -> Column:
    """True for documents that may be learned from: three quarters by id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 != 2


def train(docs: DataFrame, labels: DataFrame, max_documents: int = MAX_TRAINING_DOCUMENTS) -> Model:
    """Learn from at most ``max_documents`` labelled documents, chosen by a
    hash of their id; equal texts count
    once, as toxic if any of them is.

    Labels of 0 and 1 count; a document with both is skipped. Without toxic
    or without ordinary documents no window saves anything, and every text gets
    the share of toxic labels (one half without labels)."""
    chosen = (labels.where(F.col("toxic").isin(0, 1) & training_fold(F.col("doc_id")))
              .groupBy("doc_id").agg(F.min("toxic").alias("toxic"), F.max("toxic").alias("other"))
              .where("toxic = other").select("doc_id", "toxic")
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_documents))
    training = materialize(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
                           .groupBy("text").agg(F.max("toxic").alias("toxic")))
    counts = {r["toxic"]: r["count"] for r in training.groupBy("toxic").count().collect()}
    toxic, ordinary = counts.get(1, 0), counts.get(0, 0)
    share = toxic / (toxic + ordinary) if counts else 0.5
    model = Model(b"", b"", np.array([share]))
    if not toxic or not ordinary:
        return model
    marks = _toxic_grams(training, toxic, ordinary)
    if not len(marks):
        return model
    model.toxic, model.ordinary = _toxic_dictionary(training, marks), _ordinary_dictionary(training)

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        saving = savings(model)
        for b in batches:
            yield pd.DataFrame({"saving": [saving(t) for t in texts_of(b["text"])], "toxic": b["toxic"]})

    seen = (training.mapInPandas(measure, "saving int, toxic int").groupBy("saving")
            .agg(F.sum("toxic").alias("t"), F.count(F.lit(1)).alias("n")).orderBy("saving").collect())
    chance = np.full(max(r["saving"] for r in seen) + 1, share)
    for r in seen:
        chance[r["saving"]] = (r["t"] + share) / (r["n"] + 1)
    model.chance = np.maximum.accumulate(chance)
    return model


def score(docs: DataFrame, model: Model) -> DataFrame:
    """``docs`` with a column ``toxicity`` from 0 to 1 (replacing one of that
    name). Null and empty texts save nothing and get the lowest score."""
    docs = docs.drop("toxicity")
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        saving, chance = savings(shared.value), shared.value.chance
        for b in batches:
            yield pd.Series([chance[min(saving(t), len(chance) - 1)] for t in texts_of(b)], dtype=np.float64)

    return docs.withColumn("toxicity", scored("text"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score and class of every document; one row per input row."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    scored = score(docs, train(docs, table(spark, folder, "labels")))
    return scored.select(
        "doc_id", F.coalesce(~training_fold(F.col("doc_id")), F.lit(True)).alias("held_out"),
        F.col("toxicity").alias("score"), (F.col("toxicity") >= THRESHOLD).cast("int").alias("predicted"))
