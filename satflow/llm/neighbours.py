"""Approximate nearest neighbours with a forest of random-projection trees.

The trees are fitted on a bounded sample; every vector is then put in one leaf
of each tree. A query walks all trees through one shared priority queue,
nearest splits first, and the leaves it reaches give its candidates, which are
ranked by their exact inner product. A crowded leaf is searched in blocks.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from satflow.llm.tables import sorted_groups, table

SAMPLE = 20_000
TREES = 6
LEAF = 128
PROBES = 240
BLOCK = 4096
QUERY_STEP = 20


class Forest:
    """Trees whose inner nodes split a random projection at its median."""

    def __init__(self, sample: np.ndarray, trees: int = TREES, leaf: int = LEAF):
        self.random = np.random.default_rng(5)
        self.leaf, self.leaves = leaf, 0
        self.nodes: list[tuple] = []
        self.roots = [self._grow(sample) for _ in range(trees)]

    def _grow(self, x: np.ndarray) -> int:
        me = len(self.nodes)
        self.nodes.append(())
        if len(x) > self.leaf:
            a, b = x[self.random.choice(len(x), 2, replace=False)]
            way = a - b
            length = np.linalg.norm(way)
            way = way / length if length else self.random.standard_normal(x.shape[1])
            side = x @ way
            middle = float(np.median(side))
            right = side > middle
            if right.any():
                self.nodes[me] = (way, middle, self._grow(x[~right]), self._grow(x[right]))
                return me
        self.nodes[me] = (self.leaves,)
        self.leaves += 1
        return me

    def place(self, x: np.ndarray) -> np.ndarray:
        """One leaf per tree for each row of x."""
        out = np.zeros((len(x), len(self.roots)), np.int32)
        for t, root in enumerate(self.roots):
            todo = [(root, np.arange(len(x)))]
            while todo:
                at, rows = todo.pop()
                node = self.nodes[at]
                if len(node) == 1:
                    out[rows, t] = node[0]
                elif len(rows):
                    right = x[rows] @ node[0] > node[1]
                    todo += [(node[2], rows[~right]), (node[3], rows[right])]
        return out

    def search(self, q: np.ndarray, probes: int = PROBES) -> list[int]:
        """The ``probes`` leaves nearest to q over all trees."""
        queue = [(0.0, root) for root in self.roots]
        found = []
        while queue and len(found) < probes:
            far, at = heapq.heappop(queue)
            node = self.nodes[at]
            while len(node) > 1:
                margin = float(q @ node[0]) - node[1]
                near, other = (node[3], node[2]) if margin > 0 else (node[2], node[3])
                heapq.heappush(queue, (far + margin * margin, other))
                node = self.nodes[near]
            found.append(node[0])
        return found


def _usable(vectors: DataFrame) -> DataFrame:
    """Rows with an id and a finite, non-zero vector."""
    bad = F.exists("embedding", lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    return (vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
            .where("vec_id is not null and embedding is not null").where(~bad)
            .where(F.exists("embedding", lambda v: v != 0)))


def _best(vectors: np.ndarray, ids: np.ndarray, query: np.ndarray, own: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k largest inner products, ties to smaller ids."""
    rough = vectors @ query
    rough[ids == own] = -np.inf
    if len(rough) > k:
        edge = np.partition(rough, len(rough) - k)[len(rough) - k]
        near = np.flatnonzero(rough >= edge - 1e-9 * (1 + abs(edge)))
    else:
        near = np.arange(len(rough))
    near = near[ids[near] != own]
    score = (vectors[near] * query).sum(axis=1)
    order = np.lexsort((ids[near], -score))[:k]
    return ids[near][order], score[order]


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, probes: int = PROBES) -> DataFrame:
    """(query_id, rank, vec_id, score): the k nearest found for each query,
    itself left out. Vectors that are null, zero or not finite take no part."""
    items, asked = _usable(vectors), _usable(queries)
    sample = items.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).toPandas()
    spark = vectors.sparkSession
    if sample.empty:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    shared = spark.sparkContext.broadcast(Forest(np.stack(sample["embedding"].to_list())))

    @F.pandas_udf("array<int>")
    def placed(x: pd.Series) -> pd.Series:
        return pd.Series(list(shared.value.place(np.stack(x.to_list()))) if len(x) else [], dtype=object)

    @F.pandas_udf("array<int>")
    def searched(x: pd.Series) -> pd.Series:
        return pd.Series([shared.value.search(q, probes) for q in x], dtype=object)

    single = F.col("embedding").cast(vectors.schema["embedding"].dataType).alias("embedding")
    members = items.select("vec_id", single, F.explode(placed("embedding")).alias("leaf"))
    blocks = members.groupBy("leaf").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))
    members = (members.join(F.broadcast(blocks), "leaf")
               .select("leaf", F.pmod(F.xxhash64("vec_id"), "blocks").cast("int").alias("block"),
                       F.lit(False).alias("query"), "vec_id", "embedding"))
    probed = (asked.select("vec_id", single, F.explode(searched("embedding")).alias("leaf"))
              .join(F.broadcast(blocks), "leaf")
              .select("leaf", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"),
                      F.lit(True).alias("query"), "vec_id", "embedding"))

    def rank(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for g in sorted_groups(batches, ["leaf", "block"]):
            is_query = g["query"].to_numpy()
            if is_query.all() or not is_query.any():
                continue
            ids, x = g["vec_id"].to_numpy(), np.stack(g["embedding"].to_list()).astype(np.float64)
            own, mine = ids[~is_query], x[~is_query]
            for q, v in zip(ids[is_query], x[is_query]):
                near, score = _best(mine, own, v, q, k)
                yield pd.DataFrame({"query_id": q, "vec_id": near, "score": score})

    found = (members.unionByName(probed).repartition("leaf", "block").sortWithinPartitions("leaf", "block")
             .mapInPandas(rank, "query_id long, vec_id long, score double").dropDuplicates(["query_id", "vec_id"]))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector, among all."""
    vectors = table(spark, folder, "embeddings")
    return nearest(vectors, vectors.where(F.col("vec_id") % QUERY_STEP == 0))
