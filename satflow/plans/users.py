"""Jobs on who the users are and whom they pay."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from satflow.operators import behaviour, categories, graph, influence
from satflow.operators.ledger import distinct_inputs, distinct_outputs
from satflow.plans.graphs import UserGraph
from satflow.plans.settlement import build_transactions
from satflow.session import materialize, new_run_dir
from satflow.sources import ingest


def _valued(rows: DataFrame) -> DataFrame:
    return materialize(rows.where("addr_id is not null").select("tx_id", "addr_id", "value_sat"))


def _categories(g: UserGraph) -> DataFrame:
    return materialize(categories.main_categories(graph.tag_users(g.users, ingest.address_tag_set(g.led.tags))))


def user_influence(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Every user's influence: high for those who receive much of what other
    influential users pay."""
    g = UserGraph.build(spark, ledger_dir, with_edges=False)
    paid = graph.payments(g.sender, _valued(distinct_outputs(g.led.outputs, g.led.overview)), g.users)
    return influence.user_influence(g.users, paid)


def category_payments_by_year(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Per year, what users of each known category paid to users of every other."""
    g = UserGraph.build(spark, ledger_dir, with_edges=False)
    txs = build_transactions(g.led).select("tx_id", "year", "price")
    return categories.category_payments(g.ins, _valued(distinct_outputs(g.led.outputs, g.led.overview)), g.users, _categories(g), txs)


def predict_user_categories(spark: SparkSession, ledger_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every user's category as predicted from its behaviour. Predictions are
    stored under ``out_dir`` as ``predictions``, and the share of right ones
    among held-out tagged users as ``accuracy``."""
    g = UserGraph.build(spark, ledger_dir, with_edges=False)
    out = out_dir or new_run_dir(spark, "user_categories")
    traits = behaviour.user_traits(_valued(distinct_inputs(g.led.inputs, g.led.overview)),
                                   _valued(distinct_outputs(g.led.outputs, g.led.overview)), g.users)
    behaviour.predict_categories(traits, _categories(g)).write.mode("overwrite").parquet(f"{out}/predictions")
    predictions = spark.read.parquet(f"{out}/predictions")
    behaviour.held_out_accuracy(predictions).write.mode("overwrite").parquet(f"{out}/accuracy")
    return predictions
