"""How many rows of a large ledger one task gets."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from satflow.operators import ledger, reports, settlement


@pytest.fixture()
def dumps(spark):
    """600 transactions with two inputs and two outputs each, one of them change."""
    txs = spark.range(600).withColumnRenamed("id", "tx_id")
    seq = txs.select("tx_id", F.explode(F.array(F.lit(0), F.lit(1))).alias("seq"))
    inputs = seq.select("tx_id", F.col("seq").alias("input_seq"), F.lit(None).cast("long").alias("prev_tx_id"),
                        F.lit(None).cast("int").alias("prev_output_seq"), (F.col("tx_id") + F.col("seq")).alias("addr_id"),
                        F.lit(100).cast("long").alias("value_sat"))
    outputs = seq.select("tx_id", F.col("seq").alias("output_seq"), (F.col("tx_id") + 5 * F.col("seq")).alias("addr_id"),
                         (F.lit(30) + F.col("seq")).cast("long").alias("value_sat"))
    overview = txs.select("tx_id", F.lit(1).cast("long").alias("block_id"), F.lit(2).alias("n_inputs"), F.lit(2).alias("n_outputs"))
    return inputs, outputs, overview


def test_a_task_gets_no_more_rows_of_a_larger_ledger(dumps, monkeypatch):
    monkeypatch.setattr(ledger, "TASK_ROWS", 100, raising=False)
    inputs, outputs, overview = dumps
    for rows, n in ((ledger.ledger_rows(*dumps), 2400), (ledger.distinct_inputs(inputs, overview), 1200),
                    (ledger.distinct_outputs(outputs, overview), 1200)):
        per_task = [r["count"] for r in rows.groupBy(F.spark_partition_id()).count().collect()]
        assert sum(per_task) == n
        assert max(per_task) <= 250


def test_net_amounts_do_not_depend_on_task_sizes(dumps, monkeypatch):
    monkeypatch.setattr(ledger, "TASK_ROWS", 100, raising=False)
    rows = settlement.net_amount(*dumps).collect()
    assert sorted(tuple(r) for r in rows) == [(t, 200, 30, 170) for t in range(600)]


def test_rows_stay_in_their_tasks_when_they_get_their_year(spark, dumps, monkeypatch):
    monkeypatch.setattr(ledger, "TASK_ROWS", 100, raising=False)
    inputs, _, overview = dumps
    blocks = spark.createDataFrame([(1, 1_400_000_000)], "block_id long, block_timestamp long")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        dated = reports._dated_rows(ledger.distinct_inputs(inputs), overview, blocks, inputs.count())
        per_task = dated.groupBy(F.spark_partition_id(), "year").count().collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert {r["year"] for r in per_task} == {2014} and sum(r["count"] for r in per_task) == 1200
    assert max(r["count"] for r in per_task) <= 250
