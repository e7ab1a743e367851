"""How unequally users hold coins at each year's end."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from satflow.operators.coins import transaction_years
from satflow.operators.ledger import distinct_inputs, distinct_outputs
from satflow.session import materialize

EXACT = "decimal(38,0)"


def yearly_balances(inputs: DataFrame, outputs: DataFrame, overview: DataFrame, blocks: DataFrame,
                    users: DataFrame) -> DataFrame:
    """(year, user_id, balance_sat) for every user from the year of its first
    row on, years without rows of its own included.

    Satoshis received less those spent are summed by address and year before
    addresses become users, so that a heavily used address is one row a year.
    Years are those with a row of any user.
    """
    years = materialize(transaction_years(overview, blocks))
    moved = distinct_outputs(outputs).select("tx_id", "addr_id", F.col("value_sat").alias("sat")).unionByName(
        distinct_inputs(inputs).select("tx_id", "addr_id", (-F.col("value_sat")).alias("sat")))
    by_address = (moved.where("addr_id is not null").join(years, "tx_id")
                  .groupBy("addr_id", "year").agg(F.sum("sat").alias("sat")))
    changes = materialize(by_address.join(users, "addr_id").groupBy("user_id", "year").agg(F.sum("sat").alias("sat")))
    # One row per year in all, and a few per user: the windows stay small.
    calendar = changes.select(F.col("year").alias("at")).distinct()
    own = Window.partitionBy("user_id").orderBy("year")
    spans = changes.select("user_id", "year", F.sum("sat").over(own).alias("balance_sat"),
                           F.lead("year").over(own).alias("next"))
    return (spans.join(F.broadcast(calendar), (F.col("at") >= F.col("year")) & (F.col("next").isNull() | (F.col("at") < F.col("next"))))
            .select(F.col("at").alias("year"), "user_id", "balance_sat"))


def _ranked(holders: DataFrame) -> DataFrame:
    """(year, balance_sat, n, below): each different balance of a year, how
    many users have it and how many have less.

    Balances are spread over the tasks by range; a small table of counts per
    year and range turns ranks within a range into ranks within the year.
    """
    parts = int(holders.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counts = materialize(holders.groupBy("year", "balance_sat").agg(F.count(F.lit(1)).alias("n"))
                         .repartitionByRange(parts, "year", "balance_sat").withColumn("part", F.spark_partition_id()))
    before = Window.partitionBy("year").orderBy("part")
    offsets = (counts.groupBy("year", "part").agg(F.sum("n").alias("size"))
               .select("year", "part", (F.sum("size").over(before) - F.col("size")).alias("offset")))
    inside = Window.partitionBy("year", "part").orderBy("balance_sat")
    return (counts.withColumn("upto", F.sum("n").over(inside)).join(F.broadcast(offsets), ["year", "part"])
            .select("year", "balance_sat", "n", (F.col("offset") + F.col("upto") - F.col("n")).alias("below")))


def concentration(balances: DataFrame) -> DataFrame:
    """Per year of (year, user_id, balance_sat): n_holders (users above 0),
    total_sat, top_share_pct (held by the richest hundredth, rounded up),
    gini, and richest_user with richest_sat. A year without holders has 0
    holders, a total of 0 and nulls."""
    holders = balances.where("balance_sat > 0")
    totals = materialize(holders.groupBy("year").agg(
        F.count(F.lit(1)).alias("n_holders"), F.sum("balance_sat").alias("total_sat"),
        F.min(F.struct((-F.col("balance_sat")).alias("less"), "user_id")).alias("richest")))
    n, below, holding = F.col("n"), F.col("below"), F.col("n_holders")
    exact = F.col("balance_sat").cast(EXACT)
    # Ranks below + 1 to below + n share one balance.
    weighted = exact * (n * below + (n * (n + 1) / 2).cast("long")).cast(EXACT)
    top = F.greatest(F.lit(0), F.least(n, below + n - holding + F.ceil(holding / 100)))
    spread = (_ranked(holders).join(F.broadcast(totals.select("year", "n_holders")), "year").groupBy("year")
              .agg(F.sum(weighted.cast(EXACT)).alias("weighted"), F.sum((exact * top.cast(EXACT)).cast(EXACT)).alias("top")))
    total = F.col("total_sat").cast("double")
    return (balances.select("year").distinct().join(totals, "year", "left").join(spread, "year", "left").select(
        "year", F.coalesce("n_holders", F.lit(0)).alias("n_holders"), F.coalesce("total_sat", F.lit(0)).alias("total_sat"),
        (100 * F.col("top").cast("double") / total).alias("top_share_pct"),
        (2 * F.col("weighted").cast("double") / (holding * total) - (holding + 1) / holding).alias("gini"),
        F.col("richest.user_id").alias("richest_user"), (-F.col("richest.less")).alias("richest_sat")))
