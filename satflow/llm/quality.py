"""Document quality: logistic regression on hashed word n-grams.

The model is fitted with follow-the-regularised-leader updates on a bounded
sample of labelled documents; every document is then scored as a sparse dot
product inside Spark tasks.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from satflow.llm.tables import table, texts_of

BUCKETS = 1 << 18
MAX_TRAINING_DOCUMENTS = 10_000
THRESHOLD = 0.3
TOKEN = re.compile(rb"[a-z0-9\x80-\xff]+|[^\sa-z0-9\x80-\xff]+")


def features(text: str) -> np.ndarray:
    """Hashed buckets of the text's words, punctuation runs and their
    bigrams, repeats included; none for an empty text."""
    tokens = TOKEN.findall(text.encode("utf-8", "replace").lower())
    h = np.fromiter(map(crc32, tokens), np.uint64, len(tokens))
    pairs = (h[:-1] * np.uint64(0x9E3779B97F4A7C15) + h[1:] * np.uint64(0xC2B2AE3D27D4EB4F)) >> np.uint64(40)
    return np.concatenate([h, pairs]).astype(np.int64) % BUCKETS


def fit_ftrl(rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, epochs: int = 4,
             alpha: float = 0.3, beta: float = 1.0, l1: float = 0.02, l2: float = 0.1) -> np.ndarray:
    """Weights (bias last) after FTRL-proximal passes over sparse rows of
    (bucket, value)."""
    z, n = np.zeros(BUCKETS + 1), np.zeros(BUCKETS + 1)

    def weights(i):
        zi = z[i]
        w = -(zi - np.sign(zi) * l1) / ((beta + np.sqrt(n[i])) / alpha + l2)
        return np.where(np.abs(zi) <= l1, 0.0, w)

    order = np.random.default_rng(7)
    for _ in range(epochs):
        for k in order.permutation(len(rows)):
            i, x = rows[k]
            w = weights(i)
            p = 1 / (1 + np.exp(-np.clip(w @ x, -35, 35)))
            g = (p - labels[k]) * x
            sigma = (np.sqrt(n[i] + g * g) - np.sqrt(n[i])) / alpha
            z[i] += g - sigma * w
            n[i] += g * g
    return weights(np.arange(BUCKETS + 1))


def training_fold(doc_id: Column) -> Column:
    """True for documents that may be learned from: four fifths by id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 != 0


def train(docs: DataFrame, labels: DataFrame, max_documents: int = MAX_TRAINING_DOCUMENTS) -> np.ndarray:
    """Fit on at most ``max_documents`` labelled documents, chosen by a hash
    of their id. Labels of 0 and 1 count; a document with both is skipped.
    Without any usable label all weights are zero (every score is 0.5)."""
    chosen = (labels.where(F.col("quality").isin(0, 1) & training_fold(F.col("doc_id")))
              .groupBy("doc_id").agg(F.min("quality").alias("quality"), F.max("quality").alias("other"))
              .where("quality = other").select("doc_id", "quality")
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_documents))

    def sparse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            found = [np.unique(features(t), return_counts=True) for t in texts_of(b["text"])]
            yield pd.DataFrame({"doc_id": b["doc_id"], "quality": b["quality"],
                                "i": [np.append(f[0], BUCKETS).astype("<i4").tobytes() for f in found],
                                "x": [np.append(f[1] / max(np.sqrt(f[1].sum()), 1), 1).astype("<f4").tobytes()
                                      for f in found]})

    rows = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
            .mapInPandas(sparse, "doc_id long, quality int, i binary, x binary")
            .dropDuplicates(["doc_id"]).toPandas().sort_values("doc_id"))
    if rows.empty:
        return np.zeros(BUCKETS + 1)
    data = [(np.frombuffer(i, "<i4"), np.frombuffer(x, "<f4")) for i, x in zip(rows["i"], rows["x"])]
    return fit_ftrl(data, rows["quality"].to_numpy(dtype=np.float64))


def score(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """``docs`` with a column ``quality_score`` from 0 to 1 (replacing one of
    that name). Null and empty texts get the model's bias alone."""
    docs = docs.drop("quality_score")
    shared = docs.sparkSession.sparkContext.broadcast(weights.astype(np.float32))

    @F.pandas_udf("double")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        w = shared.value
        for b in batches:
            found = [features(t) for t in texts_of(b)]
            total = np.array([w[f].sum(dtype=np.float64) / np.sqrt(max(len(f), 1)) for f in found])
            yield pd.Series(1 / (1 + np.exp(-np.clip(total + w[-1], -35, 35))))

    return docs.withColumn("quality_score", scored("text"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score and class of every document; one row per input row."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    scored = score(docs, train(docs, table(spark, folder, "labels")))
    return scored.select(
        "doc_id", F.coalesce(~training_fold(F.col("doc_id")), F.lit(True)).alias("held_out"),
        F.col("quality_score").alias("score"),
        (F.col("quality_score") >= THRESHOLD).cast("int").alias("predicted"))


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that the classifier accepts, columns unchanged."""
    weights = train(docs, table(spark, folder, "labels"))
    marked = score(docs.withColumn("_row", F.struct(*docs.columns)), weights)
    return marked.where(F.col("quality_score") >= THRESHOLD).select("_row.*")
