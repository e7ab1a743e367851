"""Hard negatives against a ranking of all pairs of made-up vectors."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from satflow.llm import negatives

SCHEMA = "vec_id long, label int, embedding array<float>, rank int"


def ranked(rows):
    """Every anchor's negatives by comparing it with all rows."""
    ids, labels = np.array([r[0] for r in rows]), np.array([r[1] for r in rows])
    x = np.floor(np.array([r[2] for r in rows], np.float32).astype(float) * 256).astype(int)
    found = set()
    for a in np.flatnonzero(ids % 10 == 0):
        score = x @ x[a]
        order = [o for o in np.lexsort((ids, -score)) if ids[o] != ids[a]]
        for p in [o for o in order if labels[o] == labels[a]][:5]:
            fits = [o for o in order if labels[o] != labels[a] and 50 * score[p] <= 100 * score[o] <= 95 * score[p]]
            found |= {(ids[a], ids[p], k, ids[o], score[p], score[o]) for k, o in enumerate(fits[:3], 1)}
    return found


@pytest.fixture()
def rows():
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(6, 8))
    x = centres[rng.integers(0, 6, 500)] + rng.normal(scale=0.3, size=(500, 8))
    x[100:120] = x[50]  # equal vectors tie
    x[130] = 0
    labels = rng.integers(0, 4, 500)
    labels[200] = 99  # alone with its label
    return [(i, int(c), v.tolist(), 7) for i, (c, v) in enumerate(zip(labels, x))]


def test_negatives_match_all_pairs(spark, rows, monkeypatch):
    monkeypatch.setattr(negatives, "ANCHORS", 17)
    monkeypatch.setattr(negatives, "BLOCK", 32)
    odd = [(1000, 1, None, 7), (1010, None, [1.0] * 8, 7), (1020, 1, [float("nan")] * 8, 7),
           (1030, 1, [None] * 8, 7), (1040, 1, [float("inf")] * 8, 7), (None, 1, [1.0] * 8, 7)]
    found = negatives.hard_negatives(spark.createDataFrame(rows + odd, SCHEMA), F.col("vec_id") % 10 == 0).collect()
    expected = ranked(rows)
    assert len(expected) > 300
    assert len(found) == len(expected) and {tuple(r) for r in found} == expected


def test_bounds_hold_and_rule_out_far_clusters(rows):
    x = np.array([r[2] for r in rows])
    directions = negatives.references(x)
    theta, length = negatives.angles(x, directions), np.linalg.norm(x, axis=1)
    ruled_out = 0
    for own in np.split(np.argsort(theta.argmin(axis=1)), 10):
        low, high = negatives.score_bounds(theta, length, theta[own], length[own])
        score = x @ x[own].T
        assert (score >= low[:, None]).all() and (score <= high[:, None]).all()
        ruled_out += (high < np.median(score)).sum()
    assert ruled_out > 0


def test_no_usable_rows(spark):
    assert negatives.hard_negatives(spark.createDataFrame([], SCHEMA), F.lit(True)).collect() == []
    alone = spark.createDataFrame([(0, 1, [1.0], 7)], SCHEMA)
    assert negatives.hard_negatives(alone, F.lit(True)).collect() == []
