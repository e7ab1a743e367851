"""Coins and holders of small made-up ledgers, worked out by hand."""

from __future__ import annotations

import pytest

from satflow import schemas
from satflow.operators import coins, wealth

INPUTS, OUTPUTS = schemas.TX_INPUTS, schemas.TX_OUTPUTS


def spend(tx, coin, seq=0, addr=1, value=1):
    return tx, seq, coin[0], coin[1], addr, value


def test_fewest_steps_over_two_routes(spark):
    # 1 pays the tagged address 10; 2 and 3 pass that coin on to 5; 5 also spends a coin of 4, one step closer.
    outputs = [(1, 0, 10, 50), (1, 1, 10, 30), (2, 0, 20, 50), (3, 0, 30, 40), (3, 1, None, 10), (4, 0, 40, 30),
               (5, 0, 50, 60), (5, 1, 10, 5), (6, 0, 60, 10), (7, 0, 70, 1)]
    inputs = [spend(2, (1, 0)), spend(3, (2, 0)), spend(4, (1, 1)), spend(5, (3, 0)), spend(5, (4, 0), seq=1),
              spend(6, (3, 1)), spend(6, (99, 0), seq=1)]
    tags = spark.createDataFrame([(10, "scam"), (30, "pool"), (77, "pool")], "addr_id long, tag string")
    found = coins.trace_tagged(spark.createDataFrame(inputs * 2, INPUTS), spark.createDataFrame(outputs * 2, OUTPUTS), tags)
    assert {tuple(r) for r in found.collect()} == {
        ("scam", 10, 0, 3, 85, 5), ("scam", 20, 1, 1, 50, 0), ("scam", 30, 2, 1, 40, 0), ("scam", 40, 1, 1, 30, 0),
        ("scam", 50, 2, 1, 60, 60), ("scam", 60, 3, 1, 10, 10),
        ("pool", 30, 0, 1, 40, 0), ("pool", 50, 1, 1, 60, 60), ("pool", 10, 1, 1, 5, 5)}


def test_a_long_chain_is_followed_to_its_end(spark):
    n = 40
    outputs = spark.createDataFrame([(i, 0, i, 100 - i) for i in range(n)], OUTPUTS)
    inputs = spark.createDataFrame([spend(i + 1, (i, 0)) for i in range(n - 1)], INPUTS)
    tags = spark.createDataFrame([(0, "mixer")], "addr_id long, tag string")
    found = coins.trace_tagged(inputs, outputs, tags).collect()
    assert {(r.addr_id, r.steps) for r in found} == {(i, i) for i in range(n)}
    assert [r.addr_id for r in found if r.unspent_sat] == [n - 1]


def test_nothing_tagged(spark):
    found = coins.trace_tagged(spark.createDataFrame([], INPUTS), spark.createDataFrame([(1, 0, 1, 1)], OUTPUTS),
                               spark.createDataFrame([], "addr_id long, tag string"))
    assert found.collect() == []


def test_holders_keep_their_balance_in_years_without_activity(spark):
    seconds = {2010: 1262304000, 2012: 1325376000, 2015: 1420070400}
    blocks = spark.createDataFrame([(y, "x", t, 1) for y, t in seconds.items()], schemas.BLOCKS)
    overview = spark.createDataFrame([(y, y, 0, 1) for y in seconds], schemas.TX_OVERVIEW)
    outputs = spark.createDataFrame([(2010, 0, 1, 60), (2010, 1, 2, 40), (2012, 0, 3, 100), (999, 0, 4, 7)], OUTPUTS)
    inputs = spark.createDataFrame([(2012, 0, 2010, 0, 1, 60), (2015, 0, 2012, 0, 3, 100), (2015, 1, 2010, 1, 2, 40)], INPUTS)
    users = spark.createDataFrame([(1, 1), (2, 2), (3, 1), (4, 4)], "addr_id long, user_id long")
    balances = wealth.yearly_balances(inputs, outputs, overview, blocks, users)
    assert {tuple(r) for r in balances.collect()} == {
        (2010, 1, 60), (2010, 2, 40), (2012, 1, 100), (2012, 2, 40), (2015, 1, 0), (2015, 2, 0)}
    found = {r.year: tuple(r)[1:] for r in wealth.concentration(balances).collect()}
    assert found[2010] == (2, 100, 60.0, pytest.approx(0.1), 1, 60)
    assert found[2012] == (2, 140, pytest.approx(100 / 1.4), pytest.approx(2 * 240 / 280 - 1.5), 1, 100)
    assert found[2015] == (0, 0, None, None, None, None)


def test_equal_and_unequal_holdings(spark):
    rows = [(2010, u, 5) for u in range(250)] + [(2011, u, 1 + 1000 * (u == 7)) for u in range(101)]
    found = {r.year: r for r in wealth.concentration(
        spark.createDataFrame(rows, "year int, user_id long, balance_sat long")).collect()}
    assert found[2010].gini == pytest.approx(0) and found[2010].top_share_pct == pytest.approx(100 * 3 / 250)
    assert found[2010].richest_user == 0
    values = sorted(b for y, _, b in rows if y == 2011)
    expected = 2 * sum(i * b for i, b in enumerate(values, 1)) / (101 * sum(values)) - 102 / 101
    assert found[2011].gini == pytest.approx(expected) and found[2011].richest_user == 7
    assert found[2011].top_share_pct == pytest.approx(100 * 1002 / 1101)
