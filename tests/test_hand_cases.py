"""Hand-traced cases on small tables built here (all rows are made up)."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from satflow import schemas
from satflow.operators import graph, kmeans, pricing, settlement

DAY = 1312934400  # 2011-08-10 00:00:00 UTC


def ledger(spark, cases):
    """Tables for transactions given as (inputs, outputs) lists of
    (address, satoshis); transaction i sits in block 1."""
    ov, ins, outs = [], [], []
    for tx, (i_rows, o_rows) in enumerate(cases, start=1):
        ov.append((tx, 1, len(i_rows), len(o_rows)))
        ins += [(tx, s, 0, 0, a, v) for s, (a, v) in enumerate(i_rows)]
        outs += [(tx, s, a, v) for s, (a, v) in enumerate(o_rows)]
    blocks = spark.createDataFrame([(1, "0" * 64, DAY + 3600, len(cases))], schemas.BLOCKS)
    return (spark.createDataFrame(ov, schemas.TX_OVERVIEW), blocks,
            spark.createDataFrame(ins, schemas.TX_INPUTS), spark.createDataFrame(outs, schemas.TX_OUTPUTS))


SETTLE_CASES = [
    # inputs, outputs, in_addr, out_addr_csv, net compat, net default
    ([(1, 500)], [(2, 490)], 1, "2", 500, 500),
    ([(1, 500)], [(2, 300), (1, 190)], 1, "2", 310, 310),
    ([(1, 300), (1, 200)], [(2, 350), (1, 140)], 1, "2", 220, 360),
    ([(1, 500)], [(1, 100), (1, 50), (2, 340)], 1, "2", 850, 350),
    ([(1, 500)], [(1, 490)], 1, "", 10, 10),
    ([(2, 200), (1, 200)], [(3, 150), (3, 240)], 2, "3,3", 400, 400),
    ([(1, 200), (1, 200), (2, 300)], [(3, 690)], 2, "3", 700, 700),
    ([(1, 10), (1, 10), (2, 500)], [(1, 400), (3, 110)], 2, "3", -280, 120),
]


@pytest.mark.parametrize("compat", [False, True])
def test_settlement_cases(spark, compat):
    ov, blocks, ins, outs = ledger(spark, [(c[0], c[1]) for c in SETTLE_CASES])
    prices = spark.createDataFrame([(dt.date(2011, 8, 10), 10.0)], "tx_date date, price double")
    got = {r.tx_id: r for r in settlement.settle(ov, blocks, ins, outs, prices, compat).collect()}
    for tx, case in enumerate(SETTLE_CASES, start=1):
        r = got[tx]
        assert r.in_addr == case[2]
        assert r.out_addr_csv == case[3]
        assert r.net_sat == (case[4] if compat else case[5])
        assert r.tx_date == dt.date(2011, 8, 10)


def test_repeated_rows_count_once_and_sides_required(spark):
    ov, blocks, ins, outs = ledger(spark, [([(1, 500)], [(2, 490)]), ([(4, 7)], [])])
    ins = ins.unionByName(ins)
    outs = outs.unionByName(outs)
    prices = spark.createDataFrame([(dt.date(2011, 8, 10), 10.0)], "tx_date date, price double")
    rows = settlement.settle(ov, blocks, ins, outs, prices).collect()
    assert [(r.tx_id, r.net_sat) for r in rows] == [(1, 500)]


def test_price_rules(spark):
    book = spark.createDataFrame(
        [(dt.date(2010, 7, 17), 0.05), (dt.date(2011, 1, 1), 0.30), (dt.date(2011, 3, 5), 0.91),
         (dt.date(2011, 8, 10), 10.00), (dt.date(2012, 12, 31), 13.50)],
        "price_date date, adj_close double")
    days = [dt.date(2009, 10, 1), dt.date(2011, 3, 5), dt.date(2011, 8, 10), dt.date(2011, 8, 11),
            dt.date(2013, 9, 1)]
    epoch = dt.date(1970, 1, 1)
    blocks = spark.createDataFrame([(i, "0" * 64, (days[0] - epoch).days * 86400, 1) for i in [0]]
                                   + [(1, "0" * 64, (days[-1] - epoch).days * 86400, 1)], schemas.BLOCKS)
    compat = {r.tx_date: (r.price, r.rule) for r in pricing.daily_price_compat(book, blocks).collect()}
    default = {r.tx_date: r.price for r in pricing.daily_price(book, blocks).collect()}
    assert [compat[d] for d in days] == [(0.049510, 1), (0.049510, 1), (10.0, 2), (0.30, 3), (13.50, 4)]
    assert [default[d] for d in days] == [0.049510, 0.91, 10.0, 10.0, 13.50]


@pytest.mark.parametrize("values,seeds,passes,final,sizes", [
    ([1, 2, 3, 100, 102], [1, 2], 3, [2, 101], [3, 2]),
    ([0, 4, 5, 10], [0, 10], 2, [3, 10], [3, 1]),
    ([0, 3, 11, 20, 32], [0, 20], 1, [1.5, 21], [3, 2]),
    ([1, 2, 3], [2, 100], 1, [2, 100], [3, 0]),
])
def test_kmeans_cases(spark, values, seeds, passes, final, sizes):
    txs = spark.createDataFrame([(i, 2011, float(v)) for i, v in enumerate(values)],
                                "tx_id long, year int, sum_usd double")
    start = spark.createDataFrame([(2011, i, float(s)) for i, s in enumerate(seeds)],
                                  "year int, cluster_id int, centroid double")
    history = kmeans.fit(txs, start, ["year"])
    last = history.agg(F.max("iteration")).first()[0]
    assert last == passes
    cents = [r.centroid for r in history.where(F.col("iteration") == last).orderBy("cluster_id").collect()]
    assert cents == pytest.approx(final)
    labelled = kmeans.assign_nearest(txs, kmeans.final_centroids(history, ["year"]), ["year"])
    counts = {r.cluster_id: r["count"] for r in labelled.groupBy("cluster_id").count().collect()}
    assert [counts.get(i, 0) for i in range(len(seeds))] == sizes


def test_spread_and_random_seeds(spark):
    vals = [0.0, 0.0] + [float(v) for v in range(1, 23)]
    txs = spark.createDataFrame([(i, 2012, v) for i, v in enumerate(vals)], "tx_id long, year int, sum_usd double")
    spread = [r.centroid for r in kmeans.spread_seeds(txs, ["year"]).orderBy("cluster_id").collect()]
    m, k = 22, 5
    assert spread == [float(1 + (2 * i + 1) * m // (2 * k)) for i in range(k)]
    a = kmeans.random_seeds(txs, ["year"], seed=7).orderBy("cluster_id").collect()
    b = kmeans.random_seeds(txs.repartition(5), ["year"], seed=7).orderBy("cluster_id").collect()
    assert [r.centroid for r in a] == [r.centroid for r in b]
    assert len({r.centroid for r in a}) == 5 and all(r.centroid != 0 for r in a)
    assert [r.centroid for r in a] == sorted(r.centroid for r in a)


def test_users_and_edges(spark):
    cases = [([(1, 1), (2, 1)], [(5, 1)]), ([(2, 1), (3, 1)], [(5, 1), (6, 1)]),
             ([(5, 1), (6, 1)], [(1, 1), (5, 1)]), ([(7, 1)], [(8, 1)])]
    ov, _, ins, outs = ledger(spark, cases)
    i, o = graph.address_sides(ins, outs, ov)
    users = graph.cluster_addresses(i, o)
    got = {r.addr_id: r.user_id for r in users.collect()}
    assert got == {1: 1, 2: 1, 3: 1, 5: 5, 6: 5, 7: 7, 8: 8}
    sender, receivers = graph.transaction_users(i, o, users)
    edges = {(r.src, r.dst): r.weight for r in graph.user_graph(sender, receivers).collect()}
    assert edges == {(1, 5): 3, (7, 8): 1}
    comps = {r.user_id: (r.component, r.n_users) for r in
             graph.components(users.select("user_id"), graph.user_graph(sender, receivers)).collect()}
    assert comps == {1: (1, 2), 5: (1, 2), 7: (7, 2), 8: (7, 2)}


def test_long_chain_components(spark):
    # A path 0-1-2-...-199 needs many rounds of naive label propagation.
    edges = spark.createDataFrame([(i, i + 1) for i in range(199)], "src long, dst long")
    labels = graph.component_labels(edges).collect()
    assert len(labels) == 200 and {r.component for r in labels} == {0}


def test_member_interactions_and_stats(spark):
    pairs = [(1, 2), (1, 3), (2, 3), (1, 7), (3, 4), (4, 5), (4, 6), (5, 6)]
    edges = spark.createDataFrame(pairs, "src long, dst long")
    comm = spark.createDataFrame([(u, 1, 0 if u in (1, 2, 3, 7) else 1) for u in range(1, 8)],
                                 "user_id long, component long, community_id int")
    inter = graph.member_interactions(edges, comm)
    got = {r.user_id: r.interactions for r in inter.collect()}
    assert got == {1: 3, 2: 2, 3: 2, 7: 1, 4: 2, 5: 2, 6: 2}
    stats = {r.community_id: r for r in graph.community_stats(inter).collect()}
    assert (stats[0].n_users, stats[0].mean_interactions, stats[0].max_interactions, stats[0].top_user) == (4, 2.0, 3, 1)
    assert stats[0].std_interactions == pytest.approx(0.7071, abs=1e-4)
    assert stats[1].std_interactions == 0.0
