"""Report jobs over settled and labelled transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from satflow.operators import kmeans, reports, settlement, shifts
from satflow.plans.clustering import YEAR, fit_history, label_with, read_labelled
from satflow.plans.settlement import Ledger, build_transactions
from satflow.session import new_run_dir
from satflow.sources import ingest, sinks


def _profile(full: DataFrame, history: DataFrame) -> DataFrame:
    names = kmeans.class_names(kmeans.final_centroids(history, YEAR), YEAR)
    labelled = label_with(full.select("tx_id", "year", "sum_usd"), history)
    return reports.market_profile(labelled, names)


PROFILE_COLUMNS = ["year", "cluster_id", "class_name", "centroid", "n_tx", "tx_pct",
                   "spend_usd", "spend_pct"]


def market_profile(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Each year's market by spending class: centroid, count and share of
    transactions, dollar spend and share of spend."""
    full, history = fit_history(spark, ledger_dir)
    return _profile(full, history).select(*PROFILE_COLUMNS)


def class_change(spark: SparkSession, ledger_dir: str, from_year: int = 2011,
                 to_year: int = 2017) -> DataFrame:
    """Each spending class compared between two years."""
    full, history = fit_history(spark, ledger_dir)
    return reports.class_change(_profile(full, history), from_year, to_year)


def market_change(spark: SparkSession, ledger_dir: str, from_year: int = 2011,
                  to_year: int = 2017) -> DataFrame:
    """The whole market compared between two years."""
    txs = build_transactions(Ledger.read(spark, ledger_dir))
    return reports.market_change(txs, from_year, to_year)


def class_addresses(spark: SparkSession, ledger_dir: str, class_name: str = "Big Fish",
                    n: int = 100) -> DataFrame:
    """Per year, the main senders of one spending class ranked by dollars."""
    full, history = fit_history(spark, ledger_dir)
    names = kmeans.class_names(kmeans.final_centroids(history, YEAR), YEAR)
    labelled = label_with(full.select("tx_id", "year", "in_addr", "sum_usd"), history)
    return reports.class_addresses(labelled, names, class_name, n)


def year_over_year_class_migration(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """How each main sender's spending class changes from year to year."""
    full, history = fit_history(spark, ledger_dir)
    names = kmeans.class_names(kmeans.final_centroids(history, YEAR), YEAR)
    return reports.class_migration(label_with(full.select("year", "in_addr", "sum_usd"), history), names)


def daily_volume(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Daily count, satoshis and dollars of settled transactions."""
    return reports.daily_volume(build_transactions(Ledger.read(spark, ledger_dir)))


def spending_shifts_by_month(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """How differently each month's transaction values are distributed from
    the month before, in dollars and in satoshis."""
    return shifts.spending_shifts(build_transactions(Ledger.read(spark, ledger_dir)))


def top_senders_by_year(spark: SparkSession, ledger_dir: str, n: int = 100) -> DataFrame:
    """Per year, the n main senders that moved the most dollars."""
    return reports.top_senders_by_year(build_transactions(Ledger.read(spark, ledger_dir)), n)


def address_activity_by_year(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Per address and year: transactions and satoshis spent and received."""
    led = Ledger.read(spark, ledger_dir)
    return reports.address_activity_by_year(led.inputs, led.outputs, led.overview, led.blocks)


def change_rate_by_year(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Per year: how often settled transactions return change, or only change."""
    led = Ledger.read(spark, ledger_dir)
    return reports.change_rate_by_year(
        settlement.settled_flows(led.overview, led.blocks, led.inputs, led.outputs))


def tagged_inflows_by_year(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Per year and tag: what flowed into addresses of known categories."""
    led = Ledger.read(spark, ledger_dir)
    return reports.tagged_inflows_by_year(led.outputs, led.overview, led.blocks,
                                          ingest.address_tag_set(led.tags))


def approx_distinct_addresses_by_year(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Per year, estimated distinct spending, receiving and active addresses."""
    led = Ledger.read(spark, ledger_dir)
    return reports.approx_distinct_addresses_by_year(led.inputs, led.outputs, led.overview, led.blocks)


def approx_usd_quantiles_by_year(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Per year, estimated percentiles of transaction dollar values."""
    return reports.approx_usd_quantiles_by_year(build_transactions(Ledger.read(spark, ledger_dir)))


def ledger_to_market_profile(spark: SparkSession, ledger_dir: str, out_dir: str | None = None) -> DataFrame:
    """The whole study: settle and store by year, fit and store the centroid
    history, label and store by year, and store the market profile."""
    run = out_dir or new_run_dir(spark, "market_study")
    sinks.write_by_year(build_transactions(Ledger.read(spark, ledger_dir)), f"{run}/transactions", "overwrite")
    full, history = fit_history(spark, ledger_dir, YEAR, history_path=f"{run}/centroid_history",
                                table=f"{run}/transactions")
    sinks.write_by_year(label_with(full, history), f"{run}/labelled", "overwrite")
    labelled = read_labelled(spark, f"{run}/labelled")
    names = kmeans.class_names(kmeans.final_centroids(history, YEAR), YEAR)
    profile = reports.market_profile(labelled, names).select(*PROFILE_COLUMNS)
    profile.write.mode("overwrite").parquet(f"{run}/market_profile")
    return spark.read.parquet(f"{run}/market_profile").select(*PROFILE_COLUMNS)
