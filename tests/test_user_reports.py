"""Reports on users of a small made-up ledger, worked out by hand.

User 1 owns addresses 1 and 2. Transaction 1 is sent by user 1, 2 by user 3
and 3 by user 1.
"""

from __future__ import annotations

import pytest

from satflow.operators import graph
from satflow.operators.skew import split_join

OUTS = [(1, 3, 10), (1, 4, 20), (1, 1, 5), (2, 4, 7), (2, 2, 8), (3, 3, 1)]


@pytest.fixture(scope="module")
def ledger(spark):
    sides = "tx_id long, addr_id long"
    ins = spark.createDataFrame([(1, 1), (1, 2), (2, 3), (3, 1)], sides)
    valued = spark.createDataFrame(OUTS, sides + ", value_sat long")
    users = spark.createDataFrame([(1, 1), (2, 1), (3, 3), (4, 4)], "addr_id long, user_id long")
    tags = spark.createDataFrame([(3, "exchange"), (4, "pool"), (1, "pool")], "addr_id long, tag string")
    outs = valued.select("tx_id", "addr_id")
    return ins, outs, valued, users, tags, *graph.transaction_users(ins, outs, users)


def rows(df):
    return {tuple(r) for r in df.collect()}


def test_edges_and_their_values(ledger):
    ins, outs, valued, users, tags, sender, receivers = ledger
    assert rows(graph.user_graph(sender, receivers)) == {(1, 3, 3), (1, 4, 1), (3, 4, 1)}
    assert rows(graph.value_weighted_user_graph(sender, valued, users)) == {(1, 3, 3, 11, 8), (1, 4, 1, 20, 0), (3, 4, 1, 7, 0)}


def test_addresses_and_tags_of_users(ledger):
    ins, outs, valued, users, tags, sender, receivers = ledger
    assert rows(graph.address_usage(ins, outs, users)) == {
        (1, 1, 2, 2, True), (2, 1, 2, 2, False), (3, 3, 1, 3, True), (4, 4, 1, 2, True)}
    assert rows(graph.tag_users(users, tags)) == {(1, "pool", 1, 2), (3, "exchange", 1, 1), (4, "pool", 1, 1)}


def test_who_paid_and_was_paid_by_tagged_addresses(ledger):
    ins, outs, valued, users, tags, sender, receivers = ledger
    found = graph.tagged_counterparties(ins, outs, sender, split_join(outs, users, "addr_id"), tags)
    assert rows(found) == {("exchange", 1, 2, 1, 3), ("pool", 1, 1, 0, 1), ("pool", 3, 1, 2, 3), ("pool", 4, 0, 1, 1),
                           ("exchange", 4, 0, 1, 1)}


def test_members_of_communities(spark, ledger):
    ins, outs, valued, users, tags, sender, receivers = ledger
    groups = spark.createDataFrame([(1, 1, 0), (3, 1, 0), (4, 1, 1), (9, 1, 1)], "user_id long, component long, community_id int")
    inside = graph.member_interactions(graph.user_graph(sender, receivers), groups)
    assert rows(inside) == {(1, 1, 0, 1), (3, 1, 0, 1), (4, 1, 1, 0), (9, 1, 1, 0)}
    assert rows(graph.community_stats(inside)) == {(1, 0, 2, 1.0, 0.0, 1, 1), (1, 1, 2, 0.0, 0.0, 0, 4)}
    top = graph.prolific_users(inside, graph.address_usage(ins, outs, users), 1)
    assert rows(top) == {(1, 0, 1, 1, 1, 2, 1), (1, 1, 1, 4, 0, 1, 4)}


def test_components_with_their_sizes(spark, ledger):
    edges = spark.createDataFrame([(1, 3), (3, 4)], "src long, dst long")
    ids = spark.createDataFrame([(1,), (3,), (4,), (9,)], "user_id long")
    assert rows(graph.components(ids, edges)) == {(1, 1, 3), (3, 1, 3), (4, 1, 3), (9, 9, 1)}
