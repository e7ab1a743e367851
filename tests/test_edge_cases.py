"""Cases that ordinary ledgers seldom reach (all rows are made up)."""

from __future__ import annotations

import datetime as dt

import pytest

from satflow import schemas
from satflow.operators import graph, kmeans, reports
from satflow.sources import sinks


def test_class_migration_between_neighbouring_years(spark):
    ranks = {2015: [1, 1, 3], 2016: [2, 4], 2018: [5]}
    rows = [(year, 7, rank * 10) for year, found in ranks.items() for rank in found]
    rows += [(2015, None, 10), (2016, None, 10), (2016, 8, 10), (2015, 9, 20), (2016, 9, 20)]
    labelled = spark.createDataFrame(rows, "year int, in_addr long, cluster_id int")
    names = spark.createDataFrame([(y, r * 10, float(r), r, f"class {r}") for y in ranks for r in range(1, 6)],
                                  "year int, cluster_id int, centroid double, class_rank int, class_name string")
    assert {tuple(r) for r in reports.class_migration(labelled, names).collect()} == {
        (7, 2015, 2016, 1, "class 1", 4, "class 4"), (9, 2015, 2016, 2, "class 2", 2, "class 2")}


def test_eight_centroids(spark):
    txs = spark.createDataFrame([(i, 2012, float(v)) for i, v in enumerate([1, 11, 21, 31, 41, 51, 1000, 1001, 5000])],
                                "tx_id long, year int, sum_usd double")
    start = spark.createDataFrame([(2012, i, float(c)) for i, c in enumerate([0, 10, 20, 30, 40, 50, 1000, 5000])],
                                  "year int, cluster_id int, centroid double")
    expected = [0, 1, 2, 3, 4, 5, 6, 6, 7]
    assert [r.cluster_id for r in kmeans.assign_nearest(txs, start, ["year"]).orderBy("tx_id").collect()] == expected
    final = kmeans.final_centroids(kmeans.fit(txs, start, ["year"]), ["year"])
    assert [r.centroid for r in final.orderBy("cluster_id").collect()] == [1, 11, 21, 31, 41, 51, 1000.5, 5000]


def test_a_year_without_rows_is_replaced_too(spark, scratch):
    old = spark.createDataFrame([(1, 2011), (2, 2012), (3, 2013)], "tx_id long, year int")
    sinks.write_by_year(old, f"{scratch}/t")

    def stored():
        return sorted(r.tx_id for r in spark.read.parquet(f"{scratch}/t").collect())

    sinks.replace_year(old.where("year = 2011"), f"{scratch}/t", 2012)
    assert stored() == [1, 3]
    sinks.write_by_year(old.where("year = 2012"), f"{scratch}/t", "overwrite")
    assert stored() == [2]


def test_ledger_prefix_sizes(spark):
    overview = spark.createDataFrame([(i, 1, 1, 1) for i in (3, 5, 8, 8)], schemas.TX_OVERVIEW)
    kept = {n: graph.ledger_prefix(overview, graph.prefix_cutoff(overview, n)).distinct().count() for n in (0, 2, 9)}
    assert kept == {0: 0, 2: 2, 9: 3}
