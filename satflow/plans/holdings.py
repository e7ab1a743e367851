"""Jobs on coins and who holds them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from satflow.operators import coins, wealth
from satflow.plans.graphs import UserGraph
from satflow.plans.settlement import Ledger
from satflow.session import new_run_dir
from satflow.sources import ingest, sinks


def trace_tagged_coins(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """The addresses that coins paid to each known category reached through
    all later spending, and how much still lies there."""
    led = Ledger.read(spark, ledger_dir)
    return coins.trace_tagged(led.inputs, led.outputs, ingest.address_tag_set(led.tags))


def coin_vintages_by_year(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Coins still unspent at each year's end, by the year that created them."""
    led = Ledger.read(spark, ledger_dir)
    return coins.coin_vintages(led.inputs, led.outputs, led.overview, led.blocks)


def wealth_concentration_by_year(spark: SparkSession, ledger_dir: str, out_dir: str | None = None) -> DataFrame:
    """How many users hold coins at each year's end, and how unequally. Every
    user's balance at every year's end is stored under ``out_dir``."""
    graph = UserGraph.build(spark, ledger_dir, with_edges=False)
    led, out = graph.led, out_dir or new_run_dir(spark, "balances")
    sinks.write_by_year(wealth.yearly_balances(led.inputs, led.outputs, led.overview, led.blocks, graph.users), out, "overwrite")
    return wealth.concentration(spark.read.schema("user_id long, balance_sat long, year int").parquet(out))
