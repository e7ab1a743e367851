"""Users, their influence and categories, and monthly shifts on small made-up rows."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest

from satflow import schemas
from satflow.operators import behaviour, categories, graph, influence, shifts, skew


def brute_components(edges):
    root = {n: n for e in edges for n in e}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in edges:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {n: find(n) for n in root}


def test_components_of_hubs_and_chains(spark, monkeypatch):
    monkeypatch.setattr(skew, "ONE_TASK_ROWS", 0)
    random.seed(3)
    hub = [(500, n) for n in range(501, 900)]  # far above a fair share of the edges
    chain = [(n, n + 1) for n in range(1000, 1060)]
    loose = [(random.randrange(2000, 2200), random.randrange(2000, 2200)) for _ in range(120)]
    edges = hub + chain + [(700, 1030), (3, 899)] + [e for e in loose if e[0] != e[1]]
    found = graph.component_labels(spark.createDataFrame(edges + hub[:5], "src long, dst long"))
    assert {r.node: r.component for r in found.collect()} == brute_components(edges)


@pytest.mark.parametrize("ids", [[7], [1, 2, 3, 5_000_000_000, 5_000_000_001, 9_000_000_000_000], list(range(10, 4000, 3))])
def test_the_nth_transaction_is_found_by_counting_ranges(spark, ids):
    overview = spark.createDataFrame([(i, 1, 1, 1) for i in ids + ids[:2]], schemas.TX_OVERVIEW)
    assert graph.prefix_cutoff(overview, 0) == graph.NO_TRANSACTION
    for n in (1, 5, len(ids) + 1):
        assert graph.prefix_cutoff(overview, n) == ids[min(n, len(ids)) - 1]


def exact_influence(n, paid):
    share = np.zeros((n, n))
    for u, v, sat in paid:
        share[v, u] += sat
    total = share.sum(axis=0)
    share = np.where(total > 0, share / np.where(total > 0, total, 1), 1 / n)
    return np.linalg.solve(np.eye(n) - 0.85 * share, np.full(n, 0.15 / n))


@pytest.mark.parametrize("case", ["two users", "hub and ring"])
def test_influence_equals_the_solved_equations(spark, case):
    if case == "two users":
        n, paid = 2, [(0, 1, 5)]
    else:
        random.seed(5)
        n = 40
        paid = [(u, (u + 1) % 20, 10) for u in range(20)] + [(0, v, random.randrange(1, 99)) for v in range(1, 30)]
        paid += [(random.randrange(30), 7, 3) for _ in range(15)] + [(35, 36, 0)]
        paid = [p for p in paid if p[0] != p[1]]
    users = spark.createDataFrame([(u,) for u in range(n)], "user_id long")
    found = {r.user_id: r for r in influence.user_influence(users, spark.createDataFrame(paid, "sender long, receiver long, sat long")).collect()}
    expected = exact_influence(n, paid)
    assert [found[u].influence for u in range(n)] == pytest.approx(list(expected), rel=1e-3)
    for u in range(n):
        received = [p for p in paid if p[1] == u and p[2] > 0]
        assert (found[u].n_payers, found[u].sat_received) == (len({p[0] for p in received}), sum(p[2] for p in received))


def test_influence_settles_in_few_rounds(spark, monkeypatch):
    monkeypatch.setattr(influence, "MAX_ROUNDS", 25)
    monkeypatch.setattr(influence, "ONE_TASK_ROWS", 0, raising=False)  # user 0 is a hub
    random.seed(8)
    n = 60
    paid = [(u, random.randrange(n), random.randrange(1, 99)) for u in range(n) for _ in range(3)] + [(0, v, 5) for v in range(1, n)]
    paid = [p for p in paid if p[0] != p[1]] + [(u, u ^ 1, 400) for u in range(2, 30)]
    users = spark.createDataFrame([(u,) for u in range(n)], "user_id long")
    found = influence.user_influence(users, spark.createDataFrame(paid, "sender long, receiver long, sat long"))
    values = {r.user_id: r.influence for r in found.collect()}
    assert [values[u] for u in range(n)] == pytest.approx(list(exact_influence(n, paid)), rel=1e-3)


def test_influence_without_payments(spark):
    none = spark.createDataFrame([], "sender long, receiver long, sat long")
    found = influence.user_influence(spark.createDataFrame([(1,), (2,)], "user_id long"), none).collect()
    assert [tuple(r)[1:] for r in found] == [(0.5, 0, 0)] * 2
    assert influence.user_influence(spark.createDataFrame([], "user_id long"), none).collect() == []


def test_shifts_between_months(spark):
    months = {dt.date(2011, 1, 5): [2, 3], dt.date(2011, 2, 1): [1, 2], dt.date(2011, 6, 30): [2, 1, 1, 2]}
    txs = spark.createDataFrame([(d, float(v), v) for d, values in months.items() for v in values],
                                "tx_date date, sum_usd double, net_sat long")
    found = sorted(tuple(r) for r in shifts.spending_shifts(txs).collect())
    assert found == [(dt.date(2011, 2, 1), dt.date(2011, 1, 1), 2, 0.5, 0.5, 1),
                     (dt.date(2011, 6, 1), dt.date(2011, 2, 1), 4, 0.0, 0.0, 1)]


def made_up_traits(spark, n=300):
    random.seed(1)
    rows = [(u, *[float(random.random() + (4 if u % 3 == 0 else 0)) for _ in behaviour.TRAITS]) for u in range(n)]
    return spark.createDataFrame(rows, "user_id long, " + ", ".join(f"{t} double" for t in behaviour.TRAITS))


def test_categories_are_predicted_from_behaviour_alone(spark):
    traits = made_up_traits(spark)
    tags = [(u, "pool" if u % 3 == 0 else "shop") for u in range(200)]
    swapped = [(u, "scam" if u % 5 == 0 else tag) for u, tag in tags]
    schema = "user_id long, category string"
    first = behaviour.predict_categories(traits, spark.createDataFrame(tags, schema))
    second = behaviour.predict_categories(traits, spark.createDataFrame(swapped, schema))
    rows = {r.user_id: r for r in first.collect()}
    assert len(rows) == 300 and {u for u, r in rows.items() if r.held_out} == set(range(0, 200, 5))
    assert all(0 <= r.confidence <= 1 for r in rows.values())
    assert behaviour.held_out_accuracy(first).first().right_share > 0.95
    assert {r.user_id: r.predicted for r in second.collect()} == {u: r.predicted for u, r in rows.items()}


def test_too_few_categories_to_learn_from(spark):
    traits = made_up_traits(spark, 6)
    schema = "user_id long, category string"
    only = behaviour.predict_categories(traits, spark.createDataFrame([(1, "pool"), (5, "shop")], schema)).collect()
    assert {(r.predicted, r.confidence) for r in only} == {("pool", 1.0)}
    none = behaviour.predict_categories(traits, spark.createDataFrame([(5, "shop")], schema)).collect()
    assert {(r.predicted, r.confidence) for r in none} == {(None, None)}


def test_the_main_category_of_a_user(spark):
    tagged = spark.createDataFrame([(1, "b", 2), (1, "a", 2), (1, "c", 1), (2, "z", 1)], "user_id long, tag string, n_addresses long")
    assert {tuple(r) for r in categories.main_categories(tagged).collect()} == {(1, "a"), (2, "z")}
