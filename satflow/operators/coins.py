"""Coins and where they go.

A coin is an output row, named by (tx_id, output_seq); an input row spends
the coin that its prev_tx_id and prev_output_seq name. All joins are keyed by
coin or by transaction, so a heavily used address never gathers in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from satflow.operators.ledger import block_calendar, distinct_inputs, distinct_outputs, known_transactions
from satflow.operators.skew import split_join
from satflow.session import materialize, new_run_dir

COIN = ["tx_id", "output_seq"]
REACHED = "tag string, tx_id long, step long"


def spending(inputs: DataFrame) -> DataFrame:
    """(tx_id, output_seq, spender): each coin with a transaction spending it."""
    return inputs.select(F.col("prev_tx_id").alias("tx_id"), F.col("prev_output_seq").alias("output_seq"),
                         F.col("tx_id").alias("spender")).distinct()


def _follow(spark: SparkSession, links: DataFrame, first: DataFrame) -> DataFrame:
    """(tag, tx_id, step) of every transaction that traced coins reach, with
    its fewest steps, starting from the (tag, tx_id) rows of ``first``.

    A breadth-first search: each round starts from the transactions that are
    new in the last one and reads only links in their range of sources. Every
    round's rows are stored, so a lost executor costs one round.
    """
    path, step, front = new_run_dir(spark, "traced"), 1, first
    while True:
        front.select("tag", "tx_id").distinct().write.parquet(f"{path}/step={step}")
        front = spark.read.schema("tag string, tx_id long").parquet(f"{path}/step={step}")
        reached = spark.read.schema(REACHED).parquet(path)
        low, high = front.agg(F.min("tx_id"), F.max("tx_id")).first()
        if low is None:
            return reached
        onward = links.where(F.col("source").between(low, high)).select("source", F.col("spender").alias("tx_id"))
        front = (onward.join(front.withColumnRenamed("tx_id", "source"), "source").select("tag", "tx_id").distinct()
                 .join(reached.select("tag", "tx_id"), ["tag", "tx_id"], "left_anti"))
        step += 1


def trace_tagged(inputs: DataFrame, outputs: DataFrame, tag_set: DataFrame) -> DataFrame:
    """Where the coins paid to tagged addresses went.

    ``tag_set`` has distinct (addr_id, tag). A coin paid to an address with
    the tag has 0 steps; the outputs of a transaction that spends a traced
    coin have one step more than that coin, and a coin keeps its fewest steps.
    Returns per tag and address that received a traced coin: steps (the
    fewest), n_coins, value_sat and unspent_sat. Coins without an address are
    followed but not listed.
    """
    spark = outputs.sparkSession
    spends = materialize(spending(inputs))
    spent = spends.select(*COIN).distinct().withColumn("spent", F.lit(True))
    coins = materialize(distinct_outputs(outputs).select(*COIN, "addr_id", "value_sat").join(spent, COIN, "left"))
    links = materialize(coins.where("spent").join(spends, COIN).select(F.col("tx_id").alias("source"), "addr_id", "spender")
                        .distinct().repartitionByRange("source").sortWithinPartitions("source"))
    tag_set = materialize(tag_set)
    payers = links.where("addr_id is not null").select("addr_id", F.col("spender").alias("tx_id"))
    reached = _follow(spark, links, split_join(payers, tag_set, "addr_id"))

    totals = [F.count(F.lit(1)).alias("n_coins"), F.sum("value_sat").alias("value_sat"),
              F.sum(F.when(F.col("spent").isNull(), F.col("value_sat")).otherwise(0)).alias("unspent_sat")]
    listed = coins.where("addr_id is not null")
    own = (listed.groupBy("addr_id").agg(*totals).join(tag_set, "addr_id").withColumn("steps", F.lit(0).cast("long")))
    # Every coin of a tagged address has 0 steps already, also where it is reached again.
    later = (listed.join(reached, "tx_id").groupBy("tag", "addr_id").agg(F.min("step").alias("steps"), *totals)
             .join(tag_set, ["tag", "addr_id"], "left_anti"))
    columns = ["tag", "addr_id", "steps", "n_coins", "value_sat", "unspent_sat"]
    return own.select(columns).unionByName(later.select(columns))


def transaction_years(overview: DataFrame, blocks: DataFrame) -> DataFrame:
    """(tx_id, year) of the transactions whose block is known."""
    return known_transactions(overview).join(block_calendar(blocks), "block_id").select("tx_id", "year")


def coin_vintages(inputs: DataFrame, outputs: DataFrame, overview: DataFrame, blocks: DataFrame) -> DataFrame:
    """Coins unspent at each year's end by the year that created them:
    year, created_year, n_coins, unspent_sat and unspent_pct, the share of the
    year's unspent total. Coins are first summed by created and spent year, so
    only a few rows are spread over the years.
    """
    years = materialize(transaction_years(overview, blocks))
    spent = (distinct_inputs(inputs).join(years, "tx_id")
             .groupBy(F.col("prev_tx_id").alias("tx_id"), F.col("prev_output_seq").alias("output_seq"))
             .agg(F.min("year").alias("spent_year")))
    coins = (distinct_outputs(outputs).where("value_sat > 0").select(*COIN, "value_sat").join(years, "tx_id")
             .join(spent, COIN, "left"))
    held = coins.groupBy(F.col("year").alias("created_year"), "spent_year").agg(
        F.count(F.lit(1)).alias("n"), F.sum("value_sat").alias("sat"))
    last = block_calendar(blocks).agg(F.max("year").alias("last"))
    end = F.coalesce(F.col("spent_year") - 1, F.col("last"))
    rows = (held.join(F.broadcast(last)).where(end >= F.col("created_year"))
            .select("created_year", "n", "sat", F.explode(F.sequence("created_year", end)).alias("year"))
            .groupBy("year", "created_year").agg(F.sum("n").alias("n_coins"), F.sum("sat").alias("unspent_sat")))
    total = rows.groupBy("year").agg(F.sum("unspent_sat").alias("total"))
    return rows.join(F.broadcast(total), "year").select(
        "year", "created_year", "n_coins", "unspent_sat", (100 * F.col("unspent_sat") / F.col("total")).alias("unspent_pct"))
