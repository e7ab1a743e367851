"""Spending-class jobs: yearly (or quarterly) k-means of dollar values,
labels, class names and summaries.

A study settles the dumps once into a stored, year-partitioned table; the
fit reads only (tx_id, year, sum_usd) from it, and the labels join the small
final centroid table back onto the full rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from satflow import schemas
from satflow.operators import kmeans
from satflow.plans.settlement import Ledger, build_transactions, read_stored
from satflow.session import new_run_dir
from satflow.sources import ledger as src
from satflow.sources import sinks

YEAR = ["year"]
QUARTER = ["year", "quarter"]


def stored_transactions(spark: SparkSession, ledger_dir: str, table: str | None = None) -> DataFrame:
    """Settled transactions as a stored table: the given ``table``, or the
    dumps of ``ledger_dir`` settled and written to the work folder once."""
    if table is None:
        table = new_run_dir(spark, "transactions")
        sinks.write_by_year(build_transactions(Ledger.read(spark, ledger_dir)), table, "overwrite")
    return read_stored(spark, table)


def clustering_values(txs: DataFrame, keys=YEAR) -> DataFrame:
    """The narrow input of a fit: tx_id, group keys and sum_usd."""
    if "quarter" in keys:
        txs = txs.withColumn("quarter", F.quarter("tx_date"))
    return txs.select("tx_id", *keys, "sum_usd")


def starting_centroids(values: DataFrame, keys=YEAR, seed: int | None = None,
                       k: int = kmeans.MAX_K) -> DataFrame:
    """Evenly spread start when ``seed`` is None, else a random start."""
    if seed is None:
        return kmeans.spread_seeds(values, keys, k)
    return kmeans.random_seeds(values, keys, k, seed)


def fit_history(spark: SparkSession, ledger_dir: str, keys=YEAR, seed: int | None = None,
                history_path: str | None = None, stop_after: int | None = None,
                table: str | None = None, save_every_update: bool = False):
    """(settled transactions, centroid history) of one study. With
    ``save_every_update`` the history is appended to ``history_path`` after
    every update, so an interrupted fit can resume."""
    full = stored_transactions(spark, ledger_dir, table)
    values = clustering_values(full, keys)
    seeds = starting_centroids(values, keys, seed)
    history = kmeans.fit(values, seeds, keys, history_path=history_path, stop_after=stop_after,
                         save_every_update=save_every_update)
    return full, history


def label_with(txs: DataFrame, history: DataFrame, keys=YEAR) -> DataFrame:
    """Transactions labelled with the nearest final centroid of their group."""
    return kmeans.assign_nearest(txs, kmeans.final_centroids(history, keys), keys)


def read_labelled(spark: SparkSession, path: str, years=None) -> DataFrame:
    """A stored labelled-transactions table, columns in stored order."""
    return src.read_transactions(spark, path, years, schema=schemas.LABELLED)


def distinct_nonzero_amounts(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Each year's distinct non-zero dollar values: the pool of seeds."""
    txs = build_transactions(Ledger.read(spark, ledger_dir))
    return kmeans.distinct_nonzero(txs, YEAR)


def seed_centroids(spark: SparkSession, ledger_dir: str, k: int = kmeans.MAX_K,
                   seed: int = 0) -> DataFrame:
    """Up to ``k`` random starting centroids per year, repeatable by seed."""
    values = clustering_values(stored_transactions(spark, ledger_dir))
    return kmeans.random_seeds(values, YEAR, k, seed)


def assign_nearest_centroid(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Every settled transaction with the nearest of its year's evenly
    spread starting centroids."""
    values = clustering_values(stored_transactions(spark, ledger_dir))
    return kmeans.assign_nearest(values, starting_centroids(values), YEAR)


def cluster_step(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """One k-means update per year from the evenly spread start."""
    values = clustering_values(stored_transactions(spark, ledger_dir))
    return kmeans.cluster_step(values, starting_centroids(values), YEAR)


def fit_spending_clusters(spark: SparkSession, ledger_dir: str,
                          history_path: str | None = None) -> DataFrame:
    """Yearly k-means (k = 5) of dollar values; returns the stored centroid
    history (iteration 0 is the start)."""
    path = history_path or new_run_dir(spark, "centroid_history")
    fit_history(spark, ledger_dir, YEAR, history_path=path)
    return spark.read.parquet(path).select(*YEAR, "iteration", "cluster_id", "centroid")


def resume_cluster_fit(spark: SparkSession, ledger_dir: str, stop_after: int = 3,
                       history_path: str | None = None) -> DataFrame:
    """A fit interrupted after iteration ``stop_after`` and resumed from its
    saved history; the result equals an uninterrupted fit."""
    path = history_path or new_run_dir(spark, "centroid_history")
    table = new_run_dir(spark, "transactions")
    sinks.write_by_year(build_transactions(Ledger.read(spark, ledger_dir)), table, "overwrite")
    fit_history(spark, ledger_dir, YEAR, history_path=path, stop_after=stop_after, table=table,
                save_every_update=True)
    fit_history(spark, ledger_dir, YEAR, history_path=path, table=table, save_every_update=True)
    return spark.read.parquet(path).select(*YEAR, "iteration", "cluster_id", "centroid")


def centroid_convergence(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Largest squared centroid shift per year and iteration, and whether
    the fit converged there."""
    _, history = fit_history(spark, ledger_dir)
    return kmeans.convergence(history, YEAR)


def centroid_drift(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Signed percentage change of every centroid at every iteration."""
    _, history = fit_history(spark, ledger_dir)
    return kmeans.drift(history, YEAR)


def milestone_drift(spark: SparkSession, ledger_dir: str, every: int = 5) -> DataFrame:
    """Mean centroid drift of each year at every ``every``-th iteration."""
    _, history = fit_history(spark, ledger_dir)
    d = kmeans.drift(history, YEAR)
    return (d.where((F.col("iteration") % every == 0) & (F.col("iteration") > 0))
            .groupBy("year", "iteration")
            .agg(F.avg("drift_pct").alias("mean_drift_pct"),
                 F.count("drift_pct").cast("int").alias("n_clusters")))


def label_transactions(spark: SparkSession, ledger_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every settled transaction with its final yearly spending cluster and
    centroid; stored partitioned by year."""
    full, history = fit_history(spark, ledger_dir)
    out = out_dir or new_run_dir(spark, "labelled_transactions")
    sinks.write_by_year(label_with(full, history), out, "overwrite")
    return read_labelled(spark, out)


def cluster_spending_by_year(spark: SparkSession, ledger_dir: str, seed: int = 0,
                             table: str | None = None, out_dir: str | None = None) -> DataFrame:
    """The clustering job: yearly k-means from random seeds, the centroid
    history stored, every transaction labelled and stored by year."""
    run = out_dir or new_run_dir(spark, "spending_clusters")
    full, history = fit_history(spark, ledger_dir, YEAR, seed=seed,
                                history_path=f"{run}/centroid_history", table=table)
    sinks.write_by_year(label_with(full, history), f"{run}/labelled", "overwrite")
    return read_labelled(spark, f"{run}/labelled")


def name_spending_classes(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Final yearly centroids named by rank: Minnoes to Big Fish."""
    _, history = fit_history(spark, ledger_dir)
    return kmeans.class_names(kmeans.final_centroids(history, YEAR), YEAR)


def year_cluster_summary(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Per year: labelled transactions, total value, and the size and value
    of every cluster."""
    full, history = fit_history(spark, ledger_dir)
    labelled = label_with(full.select("year", "sum_usd"), history)
    per = labelled.groupBy("year", "cluster_id", "centroid").agg(
        F.count(F.lit(1)).alias("n_tx"), F.sum("sum_usd").alias("total_usd"))
    return per.groupBy("year").agg(
        F.sum("n_tx").alias("n_tx"), F.sum("total_usd").alias("total_usd"),
        F.sort_array(F.collect_list(F.struct("cluster_id", "centroid", "n_tx", "total_usd")))
        .alias("clusters"))


def quarterly_spending_clusters(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """K-means per calendar quarter instead of per year; the history."""
    _, history = fit_history(spark, ledger_dir, QUARTER)
    return history.select("year", "quarter", "iteration", "cluster_id", "centroid")
