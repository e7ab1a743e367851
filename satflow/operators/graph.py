"""Users and their payment graph.

Addresses spent together in one transaction belong to one user, transitively.
Instead of linking every pair of a transaction's inputs, each input address
is linked to the transaction's smallest input address (a star), and the
users are the connected components of those links. Components are found by
alternating large-star and small-star rounds (Kiveris et al., 2014), which
need O(log^2 n) rounds rather than the graph's diameter; each round's edges
are checkpointed so that a lost executor costs one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from satflow.operators.ledger import distinct_inputs, distinct_outputs
from satflow.operators.skew import join_group_value, split_join
from satflow.session import materialize

MAX_ROUNDS = 200
ID_RANGES = 1024
# Below every transaction id: the cut-off of an empty prefix.
NO_TRANSACTION = -(1 << 63)


def _normalized(edges: DataFrame) -> DataFrame:
    """Undirected edges as (a, b) with a > b, self-loops removed, distinct."""
    return (edges.select(F.greatest("src", "dst").alias("a"), F.least("src", "dst").alias("b"))
            .where(F.col("a") != F.col("b")).distinct())


def _large_star(e: DataFrame, n_edges: int) -> DataFrame:
    both = e.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
        e.select(F.col("b").alias("u"), F.col("a").alias("v")))
    m = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"), F.count(F.lit(1)).alias("size"))
    larger = both.where(F.col("v") > F.col("u"))
    return join_group_value(larger, m, "u", "m", n_edges).select(F.col("v").alias("a"), F.col("m").alias("b")).distinct()


def _small_star(e: DataFrame, n_edges: int) -> DataFrame:
    m = e.groupBy("a").agg(F.min("b").alias("m"), F.count(F.lit(1)).alias("size"))
    moved = (join_group_value(e, m, "a", "m", n_edges).where(F.col("b") != F.col("m"))
             .select(F.col("b").alias("a"), F.col("m").alias("b")))
    return moved.unionByName(m.select("a", F.col("m").alias("b"))).distinct()


def _summary(e: DataFrame) -> tuple:
    """Number of edges and the sum of their hashes: equal for equal edges."""
    return tuple(e.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def component_labels(edges: DataFrame, max_rounds: int = MAX_ROUNDS) -> DataFrame:
    """(node, component) for every node of ``edges`` (src, dst), the
    component named by its smallest node.

    The star of a node with very many neighbours is spread over the tasks.
    Raises if the rounds do not converge within ``max_rounds`` rather than
    returning an unconverged labelling.
    """
    e = materialize(_normalized(edges))
    before = _summary(e)
    for _ in range(max_rounds):
        nxt = materialize(_small_star(_large_star(e, before[0]), before[0]))
        after = _summary(nxt)
        # Equal summaries of different edges are all but impossible; make sure.
        if after == before and nxt.exceptAll(e).isEmpty():
            break
        e, before = nxt, after
    else:
        raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")
    # A converged graph is a set of stars: every node points to its root.
    leaves = e.groupBy("a").agg(F.min("b").alias("component")).withColumnRenamed("a", "node")
    roots = e.select(F.col("b").alias("node")).distinct().withColumn("component", F.col("node"))
    return leaves.unionByName(roots.join(leaves.select("node"), "node", "left_anti"))


def prefix_cutoff(overview: DataFrame, n: int) -> int:
    """Largest tx_id among the ``n`` smallest known transactions;
    NO_TRANSACTION when there is none.

    Ids are counted by range, then within the range that holds the n-th, down
    to a single id. Nothing is sorted, and at most ID_RANGES counts at a time
    reach the driver."""
    ids = materialize(overview.select("tx_id").where("tx_id is not null").distinct())
    low, high, total = ids.agg(F.min("tx_id"), F.max("tx_id"), F.count("tx_id")).first()
    if n <= 0 or total == 0:
        return NO_TRANSACTION
    left = min(n, total)
    while low < high:
        width = (high - low) // ID_RANGES + 1
        inside = ids.where(F.col("tx_id").between(low, high))
        counts = inside.groupBy(F.expr(f"(tx_id - {low}) div {width}").alias("slot")).count()
        for slot, size in sorted(counts.collect()):
            if size >= left:
                break
            left -= size
        low, high = low + slot * width, min(high, low + (slot + 1) * width - 1)
    return low


def ledger_prefix(df: DataFrame, cutoff: int | None) -> DataFrame:
    """Rows of transactions up to ``cutoff`` (all rows when None)."""
    return df if cutoff is None else df.where(F.col("tx_id") <= cutoff)


def address_sides(inputs: DataFrame, outputs: DataFrame, overview: DataFrame,
                  n: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Distinct (tx_id, addr_id) of inputs and of outputs, of known
    transactions, non-null addresses, optionally the first ``n``
    transactions only."""
    cutoff = prefix_cutoff(overview, n) if n is not None else None
    ov = ledger_prefix(overview, cutoff)
    ins = (distinct_inputs(ledger_prefix(inputs, cutoff), ov)
           .where(F.col("addr_id").isNotNull()).select("tx_id", "addr_id").distinct())
    outs = (distinct_outputs(ledger_prefix(outputs, cutoff), ov)
            .where(F.col("addr_id").isNotNull()).select("tx_id", "addr_id").distinct())
    return ins, outs


def cluster_addresses(ins: DataFrame, outs: DataFrame) -> DataFrame:
    """(addr_id, user_id) for every address: addresses spent together are
    one user, transitively; user_id is the user's smallest address."""
    star = ins.groupBy("tx_id").agg(F.min("addr_id").alias("hub"))
    links = ins.join(star, "tx_id").where(F.col("addr_id") != F.col("hub")).select(
        F.col("addr_id").alias("src"), F.col("hub").alias("dst"))
    labels = component_labels(links).withColumnRenamed("node", "addr_id")
    addrs = ins.select("addr_id").unionByName(outs.select("addr_id")).distinct()
    return (addrs.join(labels, "addr_id", "left")
            .select("addr_id", F.coalesce("component", "addr_id").alias("user_id")))


def transaction_users(ins: DataFrame, outs: DataFrame, users: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(tx_id, sender) and distinct (tx_id, receiver) in users. The address
    lookups are split joins, so a heavily used address does not land on one
    task."""
    sender = (split_join(ins, users, "addr_id").groupBy("tx_id")
              .agg(F.min("user_id").alias("sender")))
    receivers = split_join(outs, users, "addr_id").select("tx_id", F.col("user_id").alias("receiver")).distinct()
    return sender, receivers


def user_graph(sender: DataFrame, receivers: DataFrame) -> DataFrame:
    """Undirected user edges (src < dst) weighted by the number of
    transactions between the two users; change to oneself adds nothing."""
    pairs = sender.join(receivers, "tx_id").where(F.col("sender") != F.col("receiver"))
    return (pairs.select("tx_id", F.least("sender", "receiver").alias("src"),
                         F.greatest("sender", "receiver").alias("dst"))
            .distinct().groupBy("src", "dst").agg(F.count(F.lit(1)).alias("weight")))


def payments(sender: DataFrame, outs_valued: DataFrame, users: DataFrame) -> DataFrame:
    """(tx_id, sender, receiver, sat): what each transaction's user paid to
    each other user. ``outs_valued`` has (tx_id, addr_id, value_sat) rows."""
    return (split_join(outs_valued, users, "addr_id").join(sender, "tx_id")
            .where(F.col("sender") != F.col("user_id"))
            .groupBy("tx_id", "sender", F.col("user_id").alias("receiver"))
            .agg(F.sum("value_sat").alias("sat")))


def value_weighted_user_graph(sender: DataFrame, outs_valued: DataFrame, users: DataFrame) -> DataFrame:
    """User edges with the number of transactions and the satoshis paid in
    each direction. ``outs_valued`` has (tx_id, addr_id, value_sat) rows."""
    paid = payments(sender, outs_valued, users).withColumnRenamed("sat", "v")
    src = F.least("sender", "receiver")
    dst = F.greatest("sender", "receiver")
    per_tx = paid.groupBy("tx_id", src.alias("src"), dst.alias("dst")).agg(
        F.sum(F.when(F.col("sender") == src, F.col("v")).otherwise(0)).alias("s2d"),
        F.sum(F.when(F.col("sender") == dst, F.col("v")).otherwise(0)).alias("d2s"))
    return per_tx.groupBy("src", "dst").agg(
        F.count(F.lit(1)).alias("n_tx"),
        F.sum("s2d").alias("sat_src_to_dst"), F.sum("d2s").alias("sat_dst_to_src"))


def components(user_ids: DataFrame, edges: DataFrame) -> DataFrame:
    """(user_id, component, n_users) for every user; isolated users are
    their own component."""
    labels = component_labels(edges.select("src", "dst")).withColumnRenamed("node", "user_id")
    comp = materialize(user_ids.select("user_id").distinct().join(labels, "user_id", "left")
                       .select("user_id", F.coalesce("component", "user_id").alias("component")))
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("n_users")).withColumn("size", F.col("n_users"))
    return join_group_value(comp, sizes, "component", "n_users", comp.count()).select("user_id", "component", "n_users")


def member_interactions(edges: DataFrame, communities: DataFrame) -> DataFrame:
    """Per user (user_id, component, community_id): the number of distinct
    neighbours in its own community; 0 for users without such neighbours."""
    c = communities.select("user_id", "component", "community_id")
    both = materialize(edges.select(F.col("src").alias("u"), F.col("dst").alias("v")).unionByName(
        edges.select(F.col("dst").alias("u"), F.col("src").alias("v"))).distinct())
    cu = c.select(F.col("user_id").alias("u"), F.col("component").alias("cu"), F.col("community_id").alias("ku"))
    cv = c.select(F.col("user_id").alias("v"), F.col("component").alias("cv"), F.col("community_id").alias("kv"))
    inside = (split_join(materialize(split_join(both, cu, "u")), cv, "v")
              .where((F.col("cu") == F.col("cv")) & (F.col("ku") == F.col("kv")))
              .groupBy("u").agg(F.count(F.lit(1)).alias("interactions")))
    return (c.join(inside.withColumnRenamed("u", "user_id"), "user_id", "left")
            .select("user_id", "component", "community_id",
                    F.coalesce("interactions", F.lit(0)).alias("interactions")))


def community_stats(interactions: DataFrame) -> DataFrame:
    """Per community: users, mean, population deviation and maximum of member
    interactions, and the top member (smallest user_id on ties)."""
    return interactions.groupBy("component", "community_id").agg(
        F.count(F.lit(1)).alias("n_users"),
        F.avg("interactions").alias("mean_interactions"),
        F.stddev_pop("interactions").alias("std_interactions"),
        F.max("interactions").alias("max_interactions"),
        F.min(F.struct((-F.col("interactions")).alias("neg"), F.col("user_id")))["user_id"]
        .alias("top_user"))


def address_usage(ins: DataFrame, outs: DataFrame, users: DataFrame) -> DataFrame:
    """Per address: user_id, the user's number of addresses, the address's
    distinct transactions, and whether it is the user's most-used address
    (the largest n_tx, smallest addr_id on ties)."""
    n_tx = ins.unionByName(outs).distinct().groupBy("addr_id").agg(F.count(F.lit(1)).alias("n_tx"))
    a = materialize(users.join(n_tx, "addr_id", "left").select(
        "addr_id", "user_id", F.coalesce("n_tx", F.lit(0)).alias("n_tx")))
    per_user = a.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_addresses"),
        F.max(F.struct(F.col("n_tx"), (-F.col("addr_id")).alias("neg")))["neg"].alias("neg_best"))
    return split_join(a, per_user, "user_id").select(
        "addr_id", "user_id", "n_addresses", "n_tx",
        (F.col("addr_id") == -F.col("neg_best")).alias("most_used"))


def prolific_users(interactions: DataFrame, usage: DataFrame, n: int = 10) -> DataFrame:
    """Top ``n`` members of each community by interactions, with their
    address count and most-used address."""
    w = Window.partitionBy("component", "community_id").orderBy(F.desc("interactions"), "user_id")
    top = interactions.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= n)
    best = usage.where("most_used").select("user_id", "n_addresses", F.col("addr_id").alias("most_used_addr"))
    return top.join(best, "user_id", "left").select(
        "component", "community_id", "rank", "user_id", "interactions", "n_addresses", "most_used_addr")


def tag_users(users: DataFrame, tag_set: DataFrame) -> DataFrame:
    """Per (user_id, tag): the user's addresses carrying the tag and the
    user's total number of addresses."""
    sizes = users.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_user_addresses"))
    tagged = users.join(tag_set, "addr_id").groupBy("user_id", "tag").agg(
        F.count(F.lit(1)).alias("n_addresses"))
    return tagged.join(sizes, "user_id").select("user_id", "tag", "n_addresses", "n_user_addresses")


def tagged_counterparties(ins: DataFrame, outs: DataFrame, sender: DataFrame,
                          receivers_by_addr: DataFrame, tag_set: DataFrame) -> DataFrame:
    """Per (tag, user): transactions in which the user paid an address of
    another user carrying the tag, in which the user (not the sender)
    received from a transaction with a tagged input, and either."""
    receivers_by_addr, tag_set = materialize(receivers_by_addr), materialize(tag_set)
    out_tags = (split_join(receivers_by_addr, tag_set, "addr_id").join(sender, "tx_id")
                .where(F.col("user_id") != F.col("sender"))
                .select("tag", F.col("sender").alias("user_id"), "tx_id", F.lit(True).alias("paid")))
    in_tags = split_join(ins, tag_set, "addr_id").select("tx_id", "tag").distinct()
    recv = (receivers_by_addr.join(sender, "tx_id").where(F.col("user_id") != F.col("sender"))
            .select("tx_id", "user_id").distinct())
    received = (recv.join(in_tags, "tx_id")
                .select("tag", "user_id", "tx_id", F.lit(False).alias("paid")))
    kinds = out_tags.unionByName(received).groupBy("tag", "user_id", "tx_id").agg(
        F.max(F.col("paid").cast("int")).alias("p"), F.min(F.col("paid").cast("int")).alias("q"))
    return kinds.groupBy("tag", "user_id").agg(
        F.count(F.when(F.col("p") == 1, 1)).alias("n_tx_paid"),
        F.count(F.when(F.col("q") == 0, 1)).alias("n_tx_received"),
        F.count(F.lit(1)).alias("n_tx"))
