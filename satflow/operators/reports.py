"""Market reports: class profiles and their change between years, daily and
yearly activity, top senders, tagged inflows and approximate summaries.

All are aggregations with partial (map-side) combining; rankings use windows
over already-aggregated rows, partitioned by year.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from satflow.operators.ledger import (block_calendar, by_transaction, distinct_inputs, distinct_outputs,
                                      known_transactions)
from satflow.operators.skew import split_join
from satflow.session import materialize


def _pct(num, den):
    return F.when(den.isNotNull() & (den != 0), num / den * 100)


def market_profile(labelled: DataFrame, names: DataFrame) -> DataFrame:
    """Per (year, cluster_id) of ``names``: class_name, centroid, n_tx and its
    share of the year's transactions, spend_usd and its share of the year's
    spend (null when that total is 0)."""
    per = labelled.groupBy("year", "cluster_id").agg(
        F.count(F.lit(1)).alias("n_tx"), F.sum("sum_usd").alias("spend_usd"))
    j = names.join(per, ["year", "cluster_id"], "left")
    n_tx = F.coalesce(F.col("n_tx"), F.lit(0))
    spend = F.coalesce(F.col("spend_usd"), F.lit(0.0))
    year = Window.partitionBy("year")
    out = j.select("year", "cluster_id", "class_name", "centroid", "class_rank",
                   n_tx.alias("n_tx"), spend.alias("spend_usd"))
    return out.select(
        "year", "cluster_id", "class_name", "centroid", "n_tx",
        _pct(F.col("n_tx"), F.sum("n_tx").over(year)).alias("tx_pct"),
        "spend_usd",
        _pct(F.col("spend_usd"), F.sum("spend_usd").over(year)).alias("spend_pct"),
        "class_rank")


def class_change(profile: DataFrame, from_year: int, to_year: int) -> DataFrame:
    """Each class rank present in both years: centroid percentage change,
    count and spend ratios in percent, share differences in points."""
    a = profile.where(F.col("year") == from_year).alias("a")
    b = profile.where(F.col("year") == to_year).alias("b")
    j = a.join(b, "class_rank")

    def diff(c):
        return F.col(f"b.{c}") - F.col(f"a.{c}")
    return j.select(
        "class_rank", F.col("b.class_name").alias("class_name"),
        _pct(diff("centroid"), F.col("a.centroid")).alias("centroid_pct_change"),
        _pct(F.col("b.n_tx"), F.col("a.n_tx")).alias("count_ratio_pct"),
        _pct(F.col("b.spend_usd"), F.col("a.spend_usd")).alias("spend_ratio_pct"),
        diff("tx_pct").alias("tx_pp_diff"),
        diff("spend_pct").alias("spend_pp_diff"))


def market_change(txs: DataFrame, from_year: int, to_year: int) -> DataFrame:
    """One row comparing two years: transaction counts, total dollar value
    and year-end price (the price on the year's last transaction date)."""
    per = (txs.where(F.col("year").isin(from_year, to_year)).groupBy("year")
           .agg(F.count(F.lit(1)).alias("n"), F.sum("sum_usd").alias("usd"),
                F.max_by("price", "tx_date").alias("price")))
    sides = [F.lit(from_year).alias("year")]
    base = per.sparkSession.range(1).select(*sides)
    a = base.join(per, "year", "left").select(
        F.col("year").alias("from_year"), F.coalesce("n", F.lit(0)).alias("n_tx_from"),
        F.col("usd").alias("usd_from"), F.col("price").alias("price_from"))
    b = (per.sparkSession.range(1).select(F.lit(to_year).alias("year"))
         .join(per, "year", "left").select(
             F.col("year").alias("to_year"), F.coalesce("n", F.lit(0)).alias("n_tx_to"),
             F.col("usd").alias("usd_to"), F.col("price").alias("price_to")))
    j = a.withColumn("k", F.lit(1)).join(b.withColumn("k", F.lit(1)), "k")
    return j.select(
        F.col("from_year").cast("int"), F.col("to_year").cast("int"), "n_tx_from", "n_tx_to",
        _pct(F.col("n_tx_to"), F.col("n_tx_from")).alias("count_ratio_pct"),
        "usd_from", "usd_to", _pct(F.col("usd_to"), F.col("usd_from")).alias("usd_ratio_pct"),
        "price_from", "price_to", _pct(F.col("price_to"), F.col("price_from")).alias("price_ratio_pct"))


def class_migration(labelled: DataFrame, names: DataFrame) -> DataFrame:
    """Each main sender's spending class in one year and the next.

    A sender's class is the one with most of its transactions of the year, the
    highest rank on ties. Counting by class comes first, so that a sender with
    very many transactions is a few rows. Years that are not neighbours are
    not compared."""
    counts = (labelled.where("in_addr is not null").groupBy("in_addr", "year", "cluster_id")
              .agg(F.count(F.lit(1)).alias("n")).join(F.broadcast(names), ["year", "cluster_id"]))
    yearly = counts.groupBy("in_addr", "year").agg(F.max(F.struct("n", "class_rank", "class_name")).alias("c"))
    own = Window.partitionBy("in_addr").orderBy("year")
    pairs = yearly.select("in_addr", F.col("year").alias("from_year"), "c", F.lead("year").over(own).alias("to_year"),
                          F.lead("c").over(own).alias("next"))
    return pairs.where("to_year = from_year + 1").select(
        "in_addr", "from_year", "to_year", F.col("c.class_rank").alias("from_class_rank"),
        F.col("c.class_name").alias("from_class"), F.col("next.class_rank").alias("to_class_rank"),
        F.col("next.class_name").alias("to_class"))


def class_senders(labelled: DataFrame, names: DataFrame, class_name: str = "Big Fish") -> DataFrame:
    """(addr_id, n_tx, total_usd, first_year, last_year) of every main sender
    with a transaction of the class, over all years."""
    cls = names.where(F.col("class_name") == class_name).select("year", "cluster_id")
    return (labelled.where("in_addr is not null").join(F.broadcast(cls), ["year", "cluster_id"])
            .groupBy(F.col("in_addr").alias("addr_id"))
            .agg(F.count(F.lit(1)).alias("n_tx"), F.sum("sum_usd").alias("total_usd"),
                 F.min("year").alias("first_year"), F.max("year").alias("last_year")))


def top_by_year(per_sender: DataFrame, n: int) -> DataFrame:
    """Rank aggregated (year, in_addr) rows by total_usd descending, then
    in_addr, and keep ranks <= n. Ranking happens after aggregation, so each
    year's window holds one row per sender, not per transaction."""
    w = Window.partitionBy("year").orderBy(F.desc("total_usd"), "in_addr")
    return (per_sender.withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= n))


def top_senders_by_year(txs: DataFrame, n: int = 100) -> DataFrame:
    """Per year, the n main senders that moved the most dollars."""
    per = (txs.where(F.col("in_addr").isNotNull()).groupBy("year", "in_addr")
           .agg(F.count(F.lit(1)).alias("n_tx"), F.sum("sum_usd").alias("total_usd"),
                F.sum("net_sat").alias("total_net_sat")))
    return top_by_year(per, n).select("year", "rank", "in_addr", "n_tx", "total_usd", "total_net_sat")


def class_addresses(labelled: DataFrame, names: DataFrame, class_name: str = "Big Fish",
                    n: int = 100) -> DataFrame:
    """Per year, the n main senders of one spending class by dollars sent."""
    cls = names.where(F.col("class_name") == class_name).select("year", "cluster_id")
    rows = labelled.join(F.broadcast(cls), ["year", "cluster_id"]).where(F.col("in_addr").isNotNull())
    per = rows.groupBy("year", "in_addr").agg(
        F.count(F.lit(1)).alias("n_tx"), F.sum("sum_usd").alias("total_usd"))
    return top_by_year(per, n).select("year", "rank", "in_addr", "n_tx", "total_usd")


def daily_volume(txs: DataFrame) -> DataFrame:
    """Per day with settled transactions: count, satoshis, dollars, price."""
    return txs.groupBy("tx_date").agg(
        F.count(F.lit(1)).alias("n_tx"), F.sum("net_sat").alias("total_net_sat"),
        F.sum("sum_usd").alias("total_usd"), F.max("price").alias("price"))


def _dated_rows(rows: DataFrame, overview: DataFrame, blocks: DataFrame, n_rows: int | None = None) -> DataFrame:
    """``rows`` with the year of their transaction. Rows that ``by_transaction``
    partitioned for ``n_rows`` rows stay where they are."""
    txs = (known_transactions(overview).select("tx_id", "block_id").join(block_calendar(blocks), "block_id")
           .select("tx_id", "year"))
    return rows.join(txs if n_rows is None else by_transaction(txs, n_rows), "tx_id")


def address_activity_by_year(inputs: DataFrame, outputs: DataFrame, overview: DataFrame,
                             blocks: DataFrame) -> DataFrame:
    """Per (addr_id, year): transactions spent from and received in, and
    satoshis spent and received.

    Rows are first reduced to (addr_id, year, tx_id) with their value, keyed
    by all three, so an address used in a third of all transactions is still
    spread over many tasks; the per-address counts then combine map-side."""
    def side(rows, n_rows, prefix):
        r = _dated_rows(rows.where(F.col("addr_id").isNotNull()), overview, blocks, n_rows)
        per_tx = r.groupBy("addr_id", "year", "tx_id").agg(F.sum("value_sat").alias("v"))
        return per_tx.groupBy("addr_id", "year").agg(
            F.count(F.lit(1)).alias(f"n_{prefix}_tx"), F.sum("v").alias(f"sat_{prefix}"))
    spent = side(distinct_inputs(inputs), inputs.count(), "spend").withColumnRenamed("sat_spend", "sat_spent")
    recv = side(distinct_outputs(outputs), outputs.count(), "receive").withColumnRenamed("sat_receive", "sat_received")
    j = spent.join(recv, ["addr_id", "year"], "full_outer")
    return j.select("addr_id", "year",
                    F.coalesce("n_spend_tx", F.lit(0)).alias("n_spend_tx"),
                    F.coalesce("n_receive_tx", F.lit(0)).alias("n_receive_tx"),
                    F.coalesce("sat_spent", F.lit(0)).alias("sat_spent"),
                    F.coalesce("sat_received", F.lit(0)).alias("sat_received"))


def change_rate_by_year(flows: DataFrame) -> DataFrame:
    """Per year: settled transactions, those returning change, those
    returning only change, the change share and the change satoshis."""
    return flows.groupBy("year").agg(
        F.count(F.lit(1)).alias("n_tx"),
        F.count(F.when(F.col("n_change") > 0, 1)).alias("n_with_change"),
        F.count(F.when((F.col("n_change") > 0) & (F.size("recipients") == 0), 1)).alias("n_change_only"),
        F.sum("change_sat").alias("change_sat"),
    ).select("year", "n_tx", "n_with_change", "n_change_only",
             (F.col("n_with_change") / F.col("n_tx") * 100).alias("change_pct"), "change_sat")


def tagged_inflows_by_year(outputs: DataFrame, overview: DataFrame, blocks: DataFrame,
                           tag_set: DataFrame) -> DataFrame:
    """Per (year, tag): outputs to addresses carrying the tag, their distinct
    transactions and addresses, and the satoshis received."""
    rows = materialize(_dated_rows(distinct_outputs(outputs).where(F.col("addr_id").isNotNull()), overview, blocks, outputs.count())
                       .select("year", "tx_id", "addr_id", "value_sat"))
    tagged = split_join(rows, materialize(tag_set.select("addr_id", "tag")), "addr_id")
    per_tx = tagged.groupBy("year", "tag", "tx_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("value_sat").alias("v"))
    per_addr = tagged.select("year", "tag", "addr_id").distinct().groupBy("year", "tag").agg(
        F.count(F.lit(1)).alias("n_addresses"))
    tot = per_tx.groupBy("year", "tag").agg(
        F.sum("n").alias("n_outputs"), F.count(F.lit(1)).alias("n_tx"), F.sum("v").alias("sat_received"))
    return tot.join(per_addr, ["year", "tag"]).select(
        "year", "tag", "n_outputs", "n_tx", "n_addresses", "sat_received")


def approx_distinct_addresses_by_year(inputs: DataFrame, outputs: DataFrame, overview: DataFrame,
                                      blocks: DataFrame, rsd: float = 0.005) -> DataFrame:
    """Per year, HyperLogLog estimates of distinct spending, receiving and
    active addresses; one mergeable sketch per year and side, no shuffle of
    the addresses themselves."""
    ins = inputs.select("tx_id", "addr_id", F.lit(True).alias("is_in"))
    outs = outputs.select("tx_id", "addr_id", F.lit(False).alias("is_in"))
    rows = _dated_rows(ins.unionByName(outs).where(F.col("addr_id").isNotNull()), overview, blocks)
    return rows.groupBy("year").agg(
        F.approx_count_distinct(F.when(F.col("is_in"), F.col("addr_id")), rsd).cast("double").alias("spenders_est"),
        F.approx_count_distinct(F.when(~F.col("is_in"), F.col("addr_id")), rsd).cast("double").alias("receivers_est"),
        F.approx_count_distinct("addr_id", rsd).cast("double").alias("active_est"))


QUANTILES = [0.5, 0.9, 0.99, 0.999]


def approx_usd_quantiles_by_year(txs: DataFrame, probabilities=QUANTILES,
                                 accuracy: int = 10000) -> DataFrame:
    """Per year and probability, a dollar value of the year whose rank is
    within 1/accuracy of the probability (a mergeable quantile sketch)."""
    probs = list(probabilities)
    per = txs.groupBy("year").agg(
        F.percentile_approx("sum_usd", probs, accuracy).alias("q"))
    return per.select("year", F.posexplode("q").alias("i", "value_usd")).select(
        "year", F.element_at(F.array(*[F.lit(float(p)) for p in probs]), F.col("i") + 1).alias("p"),
        "value_usd")
