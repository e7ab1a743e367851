"""Predicting users' categories from what they did in their transactions."""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from satflow.operators.skew import split_join
from satflow.session import materialize

HELD_OUT_EVERY = 5
TREES, DEPTH, SEED = 60, 8, 7
TRAITS = ["n_addresses", "n_sent", "sat_sent", "mean_sent", "payees", "spent_coins", "n_received", "sat_received",
          "mean_received", "shared_with", "payer_coins", "mined"]


def user_traits(ins_valued: DataFrame, outs_valued: DataFrame, users: DataFrame) -> DataFrame:
    """One row per user with TRAITS: how often and how much it sent and
    received, to how many addresses a time, and how often it was paid newly
    mined coins. Both sides have (tx_id, addr_id, value_sat) rows."""
    sizes = materialize(outs_valued.groupBy("tx_id").agg(F.count(F.lit(1)).alias("n_out")).join(
        ins_valued.groupBy("tx_id").agg(F.count(F.lit(1)).alias("n_in")), "tx_id", "full_outer").na.fill(0))

    def side(rows):
        per_tx = split_join(rows, users, "addr_id").groupBy("user_id", "tx_id").agg(F.sum("value_sat").cast("double").alias("sat"))
        return per_tx.join(sizes, "tx_id").groupBy("user_id")

    sent = side(ins_valued).agg(F.count(F.lit(1)).alias("n_sent"), F.sum("sat").alias("sat_sent"), F.avg("sat").alias("mean_sent"),
                                F.avg("n_out").alias("payees"), F.avg("n_in").alias("spent_coins"))
    received = side(outs_valued).agg(
        F.count(F.lit(1)).alias("n_received"), F.sum("sat").alias("sat_received"), F.avg("sat").alias("mean_received"),
        F.avg("n_out").alias("shared_with"), F.avg("n_in").alias("payer_coins"), F.avg((F.col("n_in") == 0).cast("int")).alias("mined"))
    sized = users.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_addresses"))
    joined = sized.join(sent, "user_id", "left").join(received, "user_id", "left")
    return joined.select("user_id", *[F.coalesce(F.col(t).cast("double"), F.lit(0.0)).alias(t) for t in TRAITS])


def predict_categories(traits: DataFrame, categories: DataFrame) -> DataFrame:
    """(user_id, category, held_out, predicted, confidence) for every user.

    A random forest learns from the tagged users, except those whose id is
    divisible by HELD_OUT_EVERY. Confidence is its share of votes. If all
    users learned from have one category, that is everyone's; if there are
    none, predictions are null."""
    held_out = F.col("category").isNotNull() & (F.col("user_id") % HELD_OUT_EVERY == 0)
    rows = materialize(traits.join(categories, "user_id", "left").withColumn("held_out", held_out))
    learned = rows.where("category is not null and not held_out")
    result = ["user_id", "category", "held_out", "predicted", "confidence"]
    kinds = sorted(r.category for r in learned.select("category").distinct().limit(2).collect())
    if len(kinds) < 2:
        only = F.lit(kinds[0] if kinds else None).cast("string")
        return rows.withColumn("predicted", only).withColumn("confidence", F.when(only.isNotNull(), 1.0)).select(result)
    vectors = VectorAssembler(inputCols=TRAITS, outputCol="traits")
    names = StringIndexer(inputCol="category", outputCol="kind", stringOrderType="frequencyDesc").fit(learned)
    forest = RandomForestClassifier(featuresCol="traits", labelCol="kind", numTrees=TREES, maxDepth=DEPTH, seed=SEED)
    model = forest.fit(names.transform(vectors.transform(learned)))
    scored = model.transform(vectors.transform(rows))
    labels = F.array(*[F.lit(n) for n in names.labels])
    return scored.withColumn("predicted", F.element_at(labels, F.col("prediction").cast("int") + 1)).withColumn(
        "confidence", F.array_max(vector_to_array("probability"))).select(result)


def held_out_accuracy(predictions: DataFrame) -> DataFrame:
    """One row: the held-out users and the share of them predicted right."""
    right = (F.col("predicted") == F.col("category")).cast("int")
    return predictions.where("held_out").agg(F.count(F.lit(1)).alias("n_users"), F.avg(right).alias("right_share"))
