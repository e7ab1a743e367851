"""User-graph jobs: users, edges, components, interactions and tags."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from satflow.operators import graph
from satflow.operators.ledger import distinct_outputs
from satflow.plans.settlement import Ledger
from satflow.session import materialize, new_run_dir
from satflow.sources import ingest


@dataclass
class UserGraph:
    """The address sides, users and weighted edges of one ledger."""

    led: Ledger
    ins: DataFrame
    outs: DataFrame
    users: DataFrame
    sender: DataFrame
    receivers: DataFrame
    edges: DataFrame | None

    @classmethod
    def build(cls, spark: SparkSession, ledger_dir: str, n: int | None = None,
              out_dir: str | None = None, with_edges: bool = True) -> "UserGraph":
        """Users and, unless left out, edges of the dumps (optionally the
        first ``n`` transactions), stored under ``out_dir`` as ``users`` and
        ``edges``."""
        led = Ledger.read(spark, ledger_dir)
        ins, outs = graph.address_sides(led.inputs, led.outputs, led.overview, n)
        ins, outs = materialize(ins), materialize(outs)
        out = out_dir or new_run_dir(spark, "user_graph")
        graph.cluster_addresses(ins, outs).write.mode("overwrite").parquet(f"{out}/users")
        users = spark.read.parquet(f"{out}/users")
        sender, receivers = graph.transaction_users(ins, outs, users)
        if not with_edges:
            return cls(led, ins, outs, users, sender, receivers, None)
        graph.user_graph(sender, receivers).write.mode("overwrite").parquet(f"{out}/edges")
        edges = spark.read.parquet(f"{out}/edges")
        return cls(led, ins, outs, users, sender, receivers, edges)


def cluster_addresses(spark: SparkSession, ledger_dir: str, n: int | None = None) -> DataFrame:
    """Every address with its user: addresses spent together are one user."""
    return UserGraph.build(spark, ledger_dir, n, with_edges=False).users.select("addr_id", "user_id")


def user_graph(spark: SparkSession, ledger_dir: str, n: int | None = None) -> DataFrame:
    """Undirected user edges weighted by transactions between the users."""
    return UserGraph.build(spark, ledger_dir, n).edges.select("src", "dst", "weight")


def value_weighted_user_graph(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """User edges with the satoshis paid in each direction."""
    g = UserGraph.build(spark, ledger_dir)
    outs_valued = (distinct_outputs(g.led.outputs, g.led.overview)
                   .where(F.col("addr_id").isNotNull()).select("tx_id", "addr_id", "value_sat"))
    return graph.value_weighted_user_graph(g.sender, outs_valued, g.users)


def user_components(g: UserGraph) -> DataFrame:
    return graph.components(g.users.select("user_id"), g.edges)


def connected_components(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Every user with its component (smallest user id) and its size."""
    return user_components(UserGraph.build(spark, ledger_dir))


def modulo_communities(comps: DataFrame, k: int = 10) -> DataFrame:
    """Fixed communities, user_id mod k within each component: a stand-in
    that makes the community reports exactly reproducible."""
    return comps.select("user_id", "component", (F.col("user_id") % k).cast("int").alias("community_id"))


def _interactions(spark, ledger_dir):
    g = UserGraph.build(spark, ledger_dir)
    comps = materialize(user_components(g))
    return g, graph.member_interactions(g.edges, modulo_communities(comps))


def member_interactions(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Per user: distinct neighbours in its own community."""
    return _interactions(spark, ledger_dir)[1]


def community_stats(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Per community: users and the spread of member interactions."""
    return graph.community_stats(_interactions(spark, ledger_dir)[1])


def prolific_users(spark: SparkSession, ledger_dir: str, n: int = 10) -> DataFrame:
    """The most connected members of each community."""
    g, inter = _interactions(spark, ledger_dir)
    return graph.prolific_users(inter, graph.address_usage(g.ins, g.outs, g.users), n)


def user_addresses(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Every address with its user, the user's address count, the address's
    transactions and whether it is the user's most-used address."""
    g = UserGraph.build(spark, ledger_dir, with_edges=False)
    return graph.address_usage(g.ins, g.outs, g.users)


def tag_users(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Known categories attached to users through their addresses' tags."""
    g = UserGraph.build(spark, ledger_dir, with_edges=False)
    return graph.tag_users(g.users, ingest.address_tag_set(g.led.tags))


def tagged_counterparties(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Users who paid, or were paid by, addresses of each known category."""
    g = UserGraph.build(spark, ledger_dir)
    from satflow.operators.skew import split_join
    receivers_by_addr = split_join(g.outs, g.users, "addr_id")
    return graph.tagged_counterparties(g.ins, g.outs, g.sender, receivers_by_addr,
                                       ingest.address_tag_set(g.led.tags))
