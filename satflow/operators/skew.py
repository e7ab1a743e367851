"""Joins that stay balanced when one key holds a large share of the rows.

A shuffle join sends all rows of a key to one task. In the ledger one
gambling-service address can appear in a tenth or more of all rows, so every
lookup keyed by address is split: keys with more rows than a fair share of a
task are found by a counting pass, and the lookup rows of those keys, whose
number is bounded by (rows / threshold), are broadcast; all other keys join
by the usual shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# So few rows fit in one task whatever their keys are.
ONE_TASK_ROWS = 1_000_000


def fair_share(spark: SparkSession) -> float:
    """The share of all rows above which a key is hot: one shuffle
    partition's, and at most 1%."""
    return min(0.01, 1 / int(spark.conf.get("spark.sql.shuffle.partitions")))


def join_group_value(rows: DataFrame, groups: DataFrame, key: str, value: str, n_rows: int) -> DataFrame:
    """``rows`` with the non-null ``value`` of their group. ``groups`` has one
    row per ``key`` with the group's number of rows as ``size``; ``n_rows`` is
    the number of all rows. Values of groups above a fair share are broadcast:
    there are at most 1 / share of those. The rest are shuffled, and so are
    all if there are no more than ONE_TASK_ROWS rows."""
    if n_rows <= ONE_TASK_ROWS:
        return rows.join(groups.select(key, value), key)
    hot = F.col("size") > n_rows * fair_share(rows.sparkSession)
    known = rows.join(F.broadcast(groups.where(hot).select(key, value)), key, "left")
    cold = known.where(F.col(value).isNull()).drop(value).join(groups.where(~hot).select(key, value), key)
    return known.where(F.col(value).isNotNull()).unionByName(cold)


def split_join(left: DataFrame, right: DataFrame, key: str, how: str = "inner",
               min_share: float | None = None) -> DataFrame:
    """``left.join(right, key, how)`` with the hot keys of ``left`` joined
    by broadcast and the rest by shuffle. ``right`` is a lookup table with
    one row, or a few, per key; ``how`` is inner or left. A key is hot above
    ``min_share`` of the rows, by default one shuffle partition's fair share
    and at most 1%, which bounds the number of hot keys."""
    if min_share is None:
        min_share = fair_share(left.sparkSession)
    counts = left.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).withColumn("_k", F.lit(1))
    total = left.select(F.count(F.lit(1)).alias("_total")).withColumn("_k", F.lit(1))
    hot = (counts.join(F.broadcast(total), "_k")
           .where(F.col("_n") > F.col("_total") * min_share).select(key))
    hot = F.broadcast(hot)
    hot_right = right.join(hot, key, "left_semi")
    hot_part = left.join(hot, key, "left_semi").join(F.broadcast(hot_right), key, how)
    cold_part = left.join(hot, key, "left_anti").join(right.join(hot, key, "left_anti"), key, how)
    return hot_part.unionByName(cold_part)
