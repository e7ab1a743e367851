"""How the distribution of transaction values moves from month to month."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from satflow.session import materialize

COUNT = "decimal(19,0)"


def month_pairs(values: DataFrame) -> DataFrame:
    """(month, previous_month, n_tx, n_previous): every month of ``values``
    but the first, with the latest earlier month. One row per month."""
    months = values.groupBy("month").agg(F.count(F.lit(1)).alias("n_tx"))
    order = Window.orderBy("month")
    return months.select("month", F.lag("month").over(order).alias("previous_month"), "n_tx",
                         F.lag("n_tx").over(order).alias("n_previous")).where("previous_month is not null")


def largest_gaps(values: DataFrame, pairs: DataFrame, column: str) -> DataFrame:
    """(month, shift, at): the largest difference between two months' shares of
    rows whose ``column`` is at most some value, and the smallest such value.

    Equal values are counted together first. The counts are spread over the
    tasks by range; a small table of totals per month and range turns running
    counts within a range into running counts within the month. Differences are
    compared as whole numbers, over the product of both months' row counts.
    """
    counts = materialize(values.groupBy("month", F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("n")))
    pairs = F.broadcast(pairs)
    own = counts.join(pairs, "month").select("month", "value", F.col("n").alias("own"), F.lit(0).cast("long").alias("earlier"))
    earlier = counts.withColumnRenamed("month", "previous_month").join(pairs, "previous_month").select(
        "month", "value", F.lit(0).cast("long").alias("own"), F.col("n").alias("earlier"))
    both = own.unionByName(earlier).groupBy("month", "value").agg(F.sum("own").alias("own"), F.sum("earlier").alias("earlier"))
    parts = int(values.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread = materialize(both.repartitionByRange(parts, "month", "value").withColumn("part", F.spark_partition_id()))
    before = Window.partitionBy("month").orderBy("part")
    offsets = spread.groupBy("month", "part").agg(F.sum("own").alias("o"), F.sum("earlier").alias("e")).select(
        "month", "part", (F.sum("o").over(before) - F.col("o")).alias("o"), (F.sum("e").over(before) - F.col("e")).alias("e"))
    inside = Window.partitionBy("month", "part").orderBy("value")
    running = (spread.withColumn("own", F.sum("own").over(inside)).withColumn("earlier", F.sum("earlier").over(inside))
               .join(F.broadcast(offsets), ["month", "part"]).join(pairs, "month"))
    gap = F.abs((F.col("own") + F.col("o")).cast(COUNT) * F.col("n_previous").cast(COUNT)
                - (F.col("earlier") + F.col("e")).cast(COUNT) * F.col("n_tx").cast(COUNT))
    best = running.groupBy("month", "n_tx", "n_previous").agg(F.min(F.struct((-gap).alias("less"), "value")).alias("b"))
    return best.select("month", (-F.col("b.less").cast("double") / F.col("n_tx") / F.col("n_previous")).alias("shift"),
                       F.col("b.value").alias("at"))


def spending_shifts(txs: DataFrame) -> DataFrame:
    """Per month of settled transactions but the first: how far the dollar and
    satoshi values are from those of the latest earlier month, and where the
    satoshi values differ most."""
    values = materialize(txs.select(F.trunc("tx_date", "month").alias("month"), "sum_usd", "net_sat"))
    pairs = materialize(month_pairs(values))
    usd = largest_gaps(values, pairs, "sum_usd").select("month", F.col("shift").alias("usd_shift"))
    sat = largest_gaps(values, pairs, "net_sat").select("month", F.col("shift").alias("sat_shift"), F.col("at").alias("sat_at"))
    return pairs.join(usd, "month").join(sat, "month").select(
        "month", "previous_month", "n_tx", "usd_shift", "sat_shift", "sat_at")
