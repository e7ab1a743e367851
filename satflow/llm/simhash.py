"""Near-duplicate documents by SimHash fingerprints.

Fingerprints that differ in few bits are linked and the links' connected
components are the groups of near-duplicates. Two fingerprints within the
allowed distance agree on several of a few bit segments, which makes the
lookup keys. Inside a key, a table of distances to reference fingerprints
(pivots) discards pairs whose coordinates differ by more than the allowed
distance (triangle inequality); the survivors are verified bit by bit.
Crowded keys are cut into blocks, and every pair of blocks is its own task
that returns a spanning forest of its links, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from satflow.llm.tables import sorted_groups, table, texts_of
from satflow.operators.graph import component_labels
from satflow.operators.skew import split_join
from satflow.session import materialize

SHINGLE = 4
MAX_DISTANCE = 4
EXTRA_SEGMENTS = 3
BLOCK = 1024
PIVOTS = np.random.default_rng(11).integers(0, 1 << 64, 16, dtype=np.uint64)
CHUNK = 1 << 16


def fingerprint(text: str, size: int = SHINGLE) -> int:
    """64 bits, each set if it is set in over half the hashes of the text's
    word shingles; zero without words."""
    words = text.encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    n = max(len(words) - size + 1, 1)
    ones = np.zeros(64, np.int64)
    for start in range(0, n, CHUNK):
        stop = min(start + CHUNK, n)
        hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(words[k:k + size]), 42)
                              for k in range(start, stop)), np.uint64, stop - start)
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > n, bitorder="little").view(np.uint64)[0])


def with_fingerprints(docs: DataFrame, size: int = SHINGLE) -> DataFrame:
    """``docs`` with ``fingerprint``, the 64 bits as a signed long."""
    @F.pandas_udf("long")
    def hashed(text: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, size) for t in texts_of(text)], np.uint64).view(np.int64))

    return docs.withColumn("fingerprint", hashed("text"))


def lookup_keys(prints: DataFrame, distance: int) -> DataFrame:
    """(part, bits, fingerprint): with distance + 3 segments, fingerprints
    within the distance agree on at least three of them."""
    segments = distance + EXTRA_SEGMENTS
    edges = np.linspace(0, 64, segments + 1).astype(int)
    masks = [sum(((1 << int(edges[s + 1])) - (1 << int(edges[s]))) for s in chosen)
             for chosen in combinations(range(segments), EXTRA_SEGMENTS)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    parts = F.array(*[F.struct(F.lit(k).alias("part"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("bits"))
                      for k, m in enumerate(signed)])
    return prints.select("fingerprint", F.explode(parts).alias("p")).select("p.part", "p.bits", "fingerprint")


def _block_links(x: np.ndarray, y: np.ndarray, distance: int) -> list[tuple[int, int]]:
    """Links that connect whatever lies within ``distance`` among x and y
    (x with itself where y is empty): a spanning forest of those pairs."""
    nodes = np.concatenate([x, y])
    coordinates = np.bitwise_count(nodes[:, None] ^ PIVOTS).astype(np.int8)
    root = np.arange(len(nodes))
    links = []
    for i in range(len(x)):
        others = np.arange(len(x), len(nodes)) if len(y) else np.arange(i + 1, len(nodes))
        others = others[root[others] != root[i]]
        for p in range(len(PIVOTS)):
            if not len(others):
                break
            others = others[np.abs(coordinates[others, p] - coordinates[i, p]) <= distance]
        near = others[np.bitwise_count(nodes[others] ^ nodes[i]) <= distance]
        for j in near:
            if root[j] != root[i]:
                links.append((nodes[i], nodes[j]))
                root[root == root[j]] = root[i]
    return links


def fingerprint_links(prints: DataFrame, distance: int = MAX_DISTANCE) -> DataFrame:
    """(src, dst) links between distinct fingerprints that connect exactly
    what lies within ``distance`` bits, transitively."""
    keys = lookup_keys(prints, distance)
    crowded = (keys.groupBy("part", "bits").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
               .withColumn("blocks", F.ceil(F.col("n") / BLOCK).cast("int")).drop("n"))
    # Spark takes the keys to be as few as the fingerprints that they are made from, and would broadcast them.
    member = (keys.join(crowded.hint("merge"), ["part", "bits"])
              .withColumn("own", F.pmod(F.xxhash64("fingerprint"), F.col("blocks")).cast("int"))
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .select("part", "bits", F.least("own", "other").alias("a"), F.greatest("own", "other").alias("b"),
                      "own", "fingerprint"))

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = []
        for g in sorted_groups(batches, ["part", "bits", "a", "b"]):
            prints, own = g["fingerprint"].to_numpy().view(np.uint64), g["own"].to_numpy()
            a, b = g["a"].iloc[0], g["b"].iloc[0]
            left, right = prints[own == a], prints[own == b] if a != b else prints[:0]
            if a == b or (len(left) and len(right)):
                found += _block_links(left, right, distance)
            if len(found) > 50_000:
                yield pd.DataFrame(np.array(found, np.uint64).view(np.int64), columns=["src", "dst"])
                found = []
        if found:
            yield pd.DataFrame(np.array(found, np.uint64).view(np.int64), columns=["src", "dst"])

    order = ["part", "bits", "a", "b"]
    return (member.repartition(*order).sortWithinPartitions(*order)
            .mapInPandas(link, "src long, dst long").distinct())


def near_duplicate_groups(docs: DataFrame, size: int = SHINGLE, distance: int = MAX_DISTANCE) -> DataFrame:
    """(doc_id, fingerprint, component_id) per row of ``docs``, the component
    named by its smallest doc_id. Null texts count as empty; a null doc_id
    names a component only if it has no other."""
    hashed = materialize(with_fingerprints(docs.select("doc_id", "text"), size).select("doc_id", "fingerprint"))
    prints = hashed.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    labels = component_labels(fingerprint_links(prints.select("fingerprint"), distance))
    groups = (prints.join(labels, prints["fingerprint"] == labels["node"], "left")
              .select("fingerprint", "first", F.coalesce("component", "fingerprint").alias("component")))
    smallest = groups.groupBy("component").agg(F.min("first").alias("component_id"))
    named = materialize(split_join(groups, smallest, "component").select("fingerprint", "component_id"))
    return split_join(hashed, named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = near_duplicate_groups(table(spark, folder, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def keep_first_of_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """``docs`` without the near-duplicates of a document with a smaller id;
    of rows that share a doc_id one stays, and rows without an id all stay."""
    kept = (near_duplicate_groups(docs).where("doc_id = component_id").select("doc_id").distinct())
    known = docs.where("doc_id is not null").dropDuplicates(["doc_id"]).join(kept, "doc_id", "left_semi")
    return known.select(docs.columns).unionByName(docs.where("doc_id is null"))
