"""Users who receive much of what other influential users pay."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from satflow.operators.skew import ONE_TASK_ROWS, fair_share, join_group_value
from satflow.session import materialize, materialize_by

FOLLOW = 0.85
TOLERANCE = 1e-3
MAX_ROUNDS = 1000
# Rounds that may start from a mix of earlier ones. Plain rounds always settle.
MIXED_ROUNDS = 200
TASK_FLOWS = 1_000_000


def user_influence(user_ids: DataFrame, paid: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """(user_id, influence, n_payers, sat_received) for every user.

    ``paid`` has rows (sender, receiver, sat), one or more per pair. A user
    passes FOLLOW of its influence on to those it paid, by their share of the
    satoshis; the rest, and all that users without payments hold, goes to all
    users alike. Influence sums to 1.

    That common part only scales the result, so the rounds leave it out and the
    result is scaled to 1 at the end. A round starts from the mix of the last
    three results that changes least, relative to the values, which takes far
    fewer rounds than starting from the last one. What is still missing after a
    round that changed no value by more than a share s is less than s times the
    number of further rounds that can matter, which grows with the logarithm of
    the number of users; s is set so that every user's influence is within
    ``tolerance`` (relative).

    Payments and users stay in their partitions from round to round; only what
    each user gains is shuffled.
    """
    flows = materialize(paid.groupBy("sender", "receiver").agg(F.sum("sat").alias("sat")).where("sat > 0"))
    payers = flows.groupBy("sender").agg(F.sum("sat").alias("all_sat"), F.count(F.lit(1)).alias("size"))
    receivers = flows.groupBy("receiver").agg(F.count(F.lit(1)).alias("n_payers"), F.sum("sat").alias("sat_received"))
    users = materialize(user_ids.select("user_id").distinct()
                        .join(payers.withColumnRenamed("sender", "user_id"), "user_id", "left")
                        .join(receivers.withColumnRenamed("receiver", "user_id"), "user_id", "left"))
    n_users, n_flows = users.count(), flows.count()
    base = (1 - FOLLOW) / max(n_users, 1)
    shares = materialize(join_group_value(flows, payers, "sender", "all_sat", n_flows)
                         .select("sender", "receiver", (FOLLOW * F.col("sat") / F.col("all_sat")).alias("share")))
    # Only users that were paid ever rise above the common part.
    sizes = users.where("n_payers > 0").select("user_id", F.coalesce("size", F.lit(0)).alias("size"))
    constant = shares.join(users.where("n_payers is null").select(F.col("user_id").alias("sender")), "sender", "left_semi")
    fixed = constant.groupBy("receiver").agg((base * F.sum("share")).alias("fixed"))
    moving = materialize(shares.join(sizes.select(F.col("user_id").alias("sender")), "sender", "left_semi"))
    n_moving = moving.count()
    parts = max(moving.sparkSession.sparkContext.defaultParallelism, -(-n_moving // TASK_FLOWS))
    now = materialize_by(sizes.join(fixed.withColumnRenamed("receiver", "user_id"), "user_id", "left")
                         .select("user_id", (base + F.coalesce("fixed", F.lit(0.0))).alias("least"))
                         .select("user_id", "least", F.col("least").alias("value"),
                                 *[F.lit(None).cast("double").alias(c) for c in ("change", "value_1", "change_1", "value_2", "change_2")]),
                         "user_id", parts)
    # Payments of users with very many are spread over the tasks.
    hub_size = n_moving * fair_share(moving.sparkSession) if n_moving > ONE_TASK_ROWS else n_moving
    hubs = materialize(sizes.where(F.col("size") > hub_size).select(F.col("user_id").alias("sender")))
    of_hubs = None if hubs.isEmpty() else materialize(moving.join(F.broadcast(hubs), "sender", "left_semi"))
    of_others = materialize_by(moving.join(F.broadcast(hubs), "sender", "left_anti"), "sender", parts)
    enough = tolerance / (math.log(max(n_users, 1) / (1 - FOLLOW)) / -math.log(FOLLOW) + 1 / (1 - FOLLOW))
    mix = (0.0, 0.0)
    for r in range(MAX_ROUNDS):
        start = F.greatest("least", F.col("value") - sum(
            F.lit(m) * F.coalesce(F.col("value") - F.col(f"value_{k}"), F.lit(0.0)) for k, m in enumerate(mix, 1)))
        starts = now.select(F.col("user_id").alias("sender"), start.alias("start"))
        passed = of_others.join(starts.hint("shuffle_hash"), "sender")
        if of_hubs is not None:
            passed = passed.unionByName(of_hubs.join(F.broadcast(starts.join(F.broadcast(hubs), "sender", "left_semi")), "sender"))
        gained = (passed.groupBy(F.col("receiver").alias("user_id")).agg(F.sum(F.col("share") * F.col("start")).alias("gained"))
                  .repartition(parts, "user_id"))
        value = F.col("least") + F.coalesce("gained", F.lit(0.0))
        now = materialize_by(now.join(gained.hint("shuffle_hash"), "user_id", "left").select(
            "user_id", "least", value.alias("value"), (value - start).alias("change"), F.col("value").alias("value_1"),
            F.col("change").alias("change_1"), F.col("value_1").alias("value_2"), F.col("change_1").alias("change_2")), "user_id", parts)
        most, mix = _largest_change_and_mix(now)
        if most is None or most <= enough:
            break
        if r >= MIXED_ROUNDS:
            mix = (0.0, 0.0)
    else:
        raise RuntimeError(f"influence did not settle in {MAX_ROUNDS} rounds")
    found = users.join(now.select("user_id", "value"), "user_id", "left").withColumn("value", F.coalesce("value", F.lit(base)))
    total = found.agg(F.sum("value")).first()[0]
    return found.select("user_id", (F.col("value") / F.lit(total)).alias("influence"),
                        F.coalesce("n_payers", F.lit(0)).alias("n_payers"), F.coalesce("sat_received", F.lit(0)).alias("sat_received"))


def _largest_change_and_mix(now: DataFrame) -> tuple[float | None, tuple[float, float]]:
    """The largest relative change of the last round, and how much of the
    differences to the two results before it to take off the last one, so that
    the changes of the mix have the smallest sum of squares."""
    change = F.col("change") / F.col("value")
    first, second = [(F.col("change") - F.col(f"change_{k}")) / F.col("value") for k in (1, 2)]
    products = [first * first, first * second, second * second, first * change, second * change]
    most, *sums = now.agg(F.max(F.abs(change)), *[F.coalesce(F.sum(p), F.lit(0.0)) for p in products]).first()
    a, b, c, d, e = sums
    return most, tuple(np.linalg.lstsq(np.array([[a, b], [b, c]]), np.array([d, e]), rcond=None)[0].tolist())
