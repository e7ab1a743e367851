"""Hard negatives: for an anchor and each of its nearest rows of the same
label, the best-scoring rows of other labels inside a window below it.

Every row stores its angles to a few reference directions. By the triangle
inequality for angles they bound the cosine, and with the lengths the score,
between an anchor and a whole block of rows. Only blocks whose bounds overlap
what an anchor still looks for get exact integer scores. The bounds hold for
any data; they save most where vectors lie in clusters.

Anchors are taken ANCHORS at a time, and each lot passes over all rows twice:
once for the positives, once for the negatives. A task keeps the few best
rows per anchor, so only those are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from satflow.session import materialize

ANCHORS = 8192
BLOCK = 1024
REFERENCES = 16
SAMPLE = 1024
LONGEST = 1 << 25
NONE = np.iinfo(np.int64).min
SLACK = 1e-6


def references(sample: np.ndarray, count: int = REFERENCES) -> np.ndarray:
    """Unit directions spread over the sample, each farthest from those
    before it."""
    length = np.linalg.norm(sample, axis=1)
    unit = sample[length > 0] / length[length > 0, None]
    if not len(unit):
        return np.eye(1, sample.shape[1])
    chosen, nearest = [0], unit @ unit[0]
    while len(chosen) < min(count, len(unit)):
        chosen.append(int(nearest.argmin()))
        nearest = np.maximum(nearest, unit @ unit[chosen[-1]])
    return unit[chosen]


def angles(x: np.ndarray, directions: np.ndarray) -> np.ndarray:
    """Angle of every row to every direction; a right angle for a zero row."""
    length = np.linalg.norm(x, axis=1, keepdims=True)
    return np.arccos(np.clip(x @ directions.T / np.where(length > 0, length, 1), -1, 1))


def score_bounds(theta: np.ndarray, length: np.ndarray, block_theta: np.ndarray,
                 block_length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lowest and highest possible inner product of each anchor with any row
    of a block, widened so that rounding cannot lose a row."""
    least, most = block_theta.min(axis=0), block_theta.max(axis=0)
    apart = np.maximum(np.maximum(least - theta, theta - most).max(axis=1), 0)
    across = np.minimum(np.minimum(theta + most, 2 * np.pi - theta - least).min(axis=1), np.pi)
    high, low = np.cos(np.maximum(apart - SLACK, 0)), np.cos(np.minimum(across + SLACK, np.pi))
    short, long = length * block_length.min(), length * block_length.max()
    slack = 1 + long * SLACK
    return np.minimum(low * short, low * long) - slack, np.maximum(high * short, high * long) + slack


def _best(score: np.ndarray, wanted: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Per anchor the k highest wanted scores, ties to earlier columns, and
    their ids; NONE where there are fewer."""
    n = score.shape[1]
    order = np.where(wanted, score * n + np.arange(n)[::-1], NONE)
    at = np.argpartition(order, n - k, axis=1)[:, n - k:] if n > k else np.tile(np.arange(n), (len(score), 1))
    found = np.take_along_axis(wanted, at, axis=1)
    return np.where(found, np.take_along_axis(score, at, axis=1), NONE), ids[at]


def _keep(best: tuple[np.ndarray, np.ndarray], rows: np.ndarray, new: tuple[np.ndarray, np.ndarray]) -> None:
    """Merge new (scores, ids) of some anchors into the best so far."""
    k = best[0].shape[1]
    score, ids = (np.concatenate([b[rows], n], axis=1) for b, n in zip(best, new))
    order = np.lexsort((ids, -np.maximum(score, NONE + 1)), axis=1)[:, :k]
    best[0][rows], best[1][rows] = (np.take_along_axis(a, order, axis=1) for a in (score, ids))


class Anchors:
    """One lot of anchors with their vectors, lengths and angles."""

    def __init__(self, rows: list, directions: np.ndarray):
        self.ids = np.array([r["vec_id"] for r in rows], np.int64)
        self.labels = np.array([r["label"] for r in rows], np.int64)
        self.x = np.stack([np.frombuffer(r["x"], np.float64) for r in rows])
        self.length = np.linalg.norm(self.x, axis=1)
        self.theta = angles(self.x, directions)


def _blocks(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[np.ndarray, ...]]:
    """(ids, labels, vectors, angles, lengths) of up to BLOCK rows, by id."""
    for b in batches:
        for at in range(0, len(b), BLOCK):
            part = b.iloc[at:at + BLOCK].sort_values("vec_id")
            x = np.stack([np.frombuffer(v, np.float64) for v in part["x"]])
            theta = np.stack([np.frombuffer(v, np.float64) for v in part["theta"]])
            yield (part["vec_id"].to_numpy(), part["label"].to_numpy(np.int64), x, theta, np.linalg.norm(x, axis=1))


def _positives(rows: DataFrame, lot: Anchors, k: int) -> pd.DataFrame:
    """The k best other rows of each anchor's label: anchor (its position in
    the lot), vec_id, score."""
    shared = rows.sparkSession.sparkContext.broadcast(lot)

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        a = shared.value
        best = np.full((len(a.ids), k), NONE), np.zeros((len(a.ids), k), np.int64)
        for ids, labels, x, theta, length in _blocks(batches):
            high = score_bounds(a.theta, a.length, theta, length)[1]
            at = np.flatnonzero(high >= best[0].min(axis=1))
            score = (a.x[at] @ x.T).astype(np.int64)
            wanted = (a.labels[at, None] == labels) & (a.ids[at, None] != ids)
            _keep(best, at, _best(score, wanted, ids, k))
        anchor, place = np.nonzero(best[0] != NONE)
        yield pd.DataFrame({"anchor": anchor, "vec_id": best[1][anchor, place], "score": best[0][anchor, place]})

    first = Window.partitionBy("anchor").orderBy(F.desc("score"), "vec_id")
    return (rows.mapInPandas(search, "anchor long, vec_id long, score long")
            .withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= k).toPandas())


def _negatives(rows: DataFrame, lot: Anchors, positives: pd.DataFrame, k: int, low: tuple[int, int],
               high: tuple[int, int]) -> DataFrame:
    """Per anchor and positive the k best rows of other labels in the window."""
    count = int(positives["rank"].max())
    floor, ceiling = np.full((2, len(lot.ids), count), 1)
    ceiling -= 2
    score = positives["score"].to_numpy()
    slot = positives["anchor"].to_numpy(), positives["rank"].to_numpy() - 1
    floor[slot], ceiling[slot] = -(-low[0] * score // low[1]), high[0] * score // high[1]
    positive = np.zeros((2, len(lot.ids), count), np.int64)
    positive[0][slot], positive[1][slot] = positives["vec_id"], score
    shared = rows.sparkSession.sparkContext.broadcast((lot, floor, ceiling, positive))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        a, floor, ceiling, positive = shared.value
        best = [(np.full((len(a.ids), k), NONE), np.zeros((len(a.ids), k), np.int64)) for _ in range(count)]
        for ids, labels, x, theta, length in _blocks(batches):
            least, most = score_bounds(a.theta, a.length, theta, length)
            sought = np.stack([(floor[:, w] <= ceiling[:, w]) & (least <= ceiling[:, w]) & (most >= floor[:, w])
                               & (most >= best[w][0].min(axis=1)) for w in range(count)])
            at = np.flatnonzero(sought.any(axis=0))
            score = (a.x[at] @ x.T).astype(np.int64)
            other = a.labels[at, None] != labels
            for w in range(count):
                use = np.flatnonzero(sought[w, at])
                s, i = score[use], at[use]
                wanted = other[use] & (s >= floor[i, w, None]) & (s <= ceiling[i, w, None])
                some = np.flatnonzero(wanted.any(axis=1))
                _keep(best[w], i[some], _best(s[some], wanted[some], ids, k))
        for w, (score, ids) in enumerate(best):
            anchor, place = np.nonzero(score != NONE)
            yield pd.DataFrame({
                "anchor_id": a.ids[anchor], "positive_id": positive[0][anchor, w], "negative_id": ids[anchor, place],
                "positive_score": positive[1][anchor, w], "negative_score": score[anchor, place]})

    first = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    return (rows.mapInPandas(search, "anchor_id long, positive_id long, negative_id long, positive_score long, "
                                     "negative_score long")
            .withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= k)
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3,
                   low: tuple[int, int] = (1, 2), high: tuple[int, int] = (19, 20), scale: int = 256) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score) from ``vectors`` (vec_id, label, embedding).

    Components are scaled and floored; scores are integer inner products,
    ties go to the smaller id. ``low`` and ``high`` are the window's edges as
    fractions of the positive's score. Rows with a null id, label or vector
    or a component that is null or not finite take no part; a shorter vector
    counts as padded with zeros. Rows with an anchor's own id are never its
    partners. No usable row gives an empty result. Vectors whose scaled length
    reaches 2^25 end the job with an error, as their scores are not exact.
    """
    spark = vectors.sparkSession
    bad = F.exists("embedding", lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    usable = (vectors.select("vec_id", "label", "embedding", F.coalesce(is_anchor, F.lit(False)).alias("anchor"))
              .dropna(subset=["vec_id", "label", "embedding"]).where(~bad))
    schema = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    sample = usable.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).select("embedding").collect()
    size = usable.agg(F.max(F.size("embedding"))).first()[0]
    if not size:
        return spark.createDataFrame([], schema)

    def packed(embeddings) -> np.ndarray:
        x = np.zeros((len(embeddings), size))
        for row, e in zip(x, embeddings):
            row[:len(e)] = np.floor(np.asarray(e, np.float64) * scale)
        return x

    directions = references(packed([r["embedding"] for r in sample]))

    def measured(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            x = packed(b["embedding"])
            if len(x) and np.linalg.norm(x, axis=1).max() >= LONGEST:
                raise ValueError("vectors are too long for exact integer scores")
            theta = angles(x, directions)
            yield pd.DataFrame({
                "vec_id": b["vec_id"], "label": b["label"], "anchor": b["anchor"], "near": theta.argmin(axis=1),
                "x": [v.tobytes() for v in x], "theta": [v.tobytes() for v in theta]})

    rows = materialize(usable.mapInPandas(
        measured, "vec_id long, label long, anchor boolean, near int, x binary, theta binary")
        .sortWithinPartitions("near"))
    anchors = rows.where("anchor").select("vec_id", "label", "x").toLocalIterator()
    parts = [spark.createDataFrame([], schema)]
    while lot := list(islice(anchors, ANCHORS)):
        lot = Anchors(lot, directions)
        found = _positives(rows, lot, positives)
        if len(found):
            parts.append(materialize(_negatives(rows, lot, found, negatives, low, high)))
    return reduce(DataFrame.unionByName, parts)
