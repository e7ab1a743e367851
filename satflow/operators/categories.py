"""Known categories of users, and what flows between them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from satflow.functions.money import usd_value
from satflow.operators.skew import split_join
from satflow.session import materialize


def main_categories(tagged_users: DataFrame) -> DataFrame:
    """(user_id, category): the tag that most of a user's addresses carry, the
    first in code-point order on ties."""
    first = F.min(F.struct((-F.col("n_addresses")).alias("less"), "tag"))
    return tagged_users.groupBy("user_id").agg(first["tag"].alias("category"))


def category_payments(ins: DataFrame, outs_valued: DataFrame, users: DataFrame, categories: DataFrame,
                      txs: DataFrame) -> DataFrame:
    """Per year, paying and receiving category ('' for users without one):
    transactions, satoshis and dollars paid to other users, and the share of
    the year's dollars. ``txs`` has (tx_id, year, price)."""
    known = materialize(split_join(users.select("addr_id", "user_id"), categories, "user_id", "left")
                        .select("addr_id", F.struct("user_id", F.coalesce("category", F.lit("")).alias("category")).alias("who")))
    sender = split_join(ins, known, "addr_id").groupBy("tx_id").agg(F.min("who").alias("sender"))
    paid = (split_join(outs_valued, known, "addr_id").join(sender, "tx_id")
            .where(F.col("who.user_id") != F.col("sender.user_id"))
            .groupBy("tx_id", F.col("sender.category").alias("from_category"), F.col("who.category").alias("to_category"))
            .agg(F.sum("value_sat").alias("sat")).join(txs, "tx_id"))
    totals = paid.groupBy("year", "from_category", "to_category").agg(
        F.count(F.lit(1)).alias("n_tx"), F.sum("sat").alias("total_sat"), F.sum(usd_value(F.col("sat"), F.col("price"))).alias("total_usd"))
    of_year = F.sum("total_usd").over(Window.partitionBy("year"))
    return totals.withColumn("usd_pct", 100 * F.col("total_usd") / F.nullif(of_year, F.lit(0.0)))
