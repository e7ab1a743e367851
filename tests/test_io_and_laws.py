"""Round trips through the readers and sinks, loader rules, and laws of the
iterative jobs on the small scale."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from satflow import schemas
from satflow.operators import graph
from satflow.plans import clustering, graphs, loading, settlement, storage
from satflow.session import materialize
from satflow.sources import ledger as src


def test_tsv_round_trip(spark, sf0001, scratch):
    raw = src.read_tx_inputs(spark, sf0001)
    raw.write.option("sep", "\t").option("nullValue", "").csv(os.path.join(scratch, "inputs"))
    back = src.read_tsv(spark, os.path.join(scratch, "inputs"), "tx_inputs")
    assert back.schema == schemas.TX_INPUTS
    assert back.exceptAll(raw).isEmpty() and raw.exceptAll(back).isEmpty()


def test_price_csv_reads_declared_fields(spark, scratch):
    path = os.path.join(scratch, "book.csv")
    with open(path, "w") as f:
        f.write("Date,Open,High,Low,Close,Adj Close,Volume\n")
        f.write("2011-08-10,9.9,10.5,9.6,10.0,10.1,1200\n2011-08-11,null,null,null,null,null,null\n")
    rows = src.read_price_day_close(spark, path).orderBy("price_date").collect()
    assert [(str(r.price_date), r.price) for r in rows] == [("2011-08-10", 10.1), ("2011-08-11", None)]


def test_export_csv_round_trip(spark, sf0001, scratch):
    path = os.path.join(scratch, "csv")
    back = storage.export_transactions_csv(spark, sf0001, path)
    txs = settlement.settled(spark, sf0001).select(*storage.EXPORT_COLUMNS)
    assert back.exceptAll(txs).isEmpty() and txs.exceptAll(back).isEmpty()
    text = "".join(open(os.path.join(path, f)).read() for f in os.listdir(path) if f.endswith(".csv"))
    assert text.startswith("tx_id,block_id,tx_date,year")


def test_year_rerun_compact_and_preview(spark, sf0001, scratch):
    table = os.path.join(scratch, "txs")
    full = spark.createDataFrame(settlement.settle_transactions(spark, sf0001, table).collect(),
                                 schemas.TRANSACTIONS)
    years = sorted(r.year for r in full.select("year").distinct().collect())
    before = {y: sorted(os.listdir(os.path.join(table, f"year={y}"))) for y in years}
    again = storage.rerun_year(spark, sf0001, table, years[-1])
    assert again.exceptAll(full.where(F.col("year") == years[-1])).isEmpty()
    assert again.count() == full.where(F.col("year") == years[-1]).count()
    for y in years[:-1]:
        assert sorted(os.listdir(os.path.join(table, f"year={y}"))) == before[y]
    dest = os.path.join(scratch, "compact")
    out = storage.compact_year(spark, sf0001, years[-1], n_files=2, table=table, dest=dest)
    files = [f for f in os.listdir(os.path.join(dest, f"year={years[-1]}")) if f.endswith(".parquet")]
    assert len(files) == 2 and out.count() == again.count()
    first = storage.first_transactions(spark, table, 20).collect()
    assert [r.tx_id for r in first] == sorted(r.tx_id for r in full.orderBy("tx_id").limit(20).collect())


def test_validate_ledger_has_fifteen_checks(spark, sf0001):
    rows = loading.validate_ledger(spark, sf0001).collect()
    assert len(rows) == 15 and len({(r.table_name, r.check_name) for r in rows}) == 15


def test_fit_laws(spark, sf0001):
    conv = clustering.centroid_convergence(spark, sf0001).collect()
    by_year = {}
    for r in conv:
        by_year.setdefault(r.year, []).append(r)
    for rows in by_year.values():
        rows.sort(key=lambda r: r.iteration)
        assert not any(r.converged for r in rows[:-1])
        assert rows[-1].converged or rows[-1].iteration == 34


def test_resume_equals_uninterrupted_fit(spark, sf0001):
    a = clustering.fit_spending_clusters(spark, sf0001)
    b = clustering.resume_cluster_fit(spark, sf0001, stop_after=2)
    assert a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_users_law(spark, sf0001):
    g = graphs.UserGraph.build(spark, sf0001)
    per_tx = g.ins.join(g.users, "addr_id").groupBy("tx_id").agg(F.countDistinct("user_id").alias("n"))
    assert per_tx.where(F.col("n") > 1).isEmpty()
    assert g.users.join(g.users.select(F.col("addr_id").alias("user_id")), "user_id", "left_anti").isEmpty()
    assert graph is not None


def test_stored_tables_leave_no_shuffle_files(spark):
    def shuffled():
        files = spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager().getAllFiles().mkString(" ").split(" ")
        return {f for f in files if "/shuffle_" in f}

    counts = spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count()
    before = shuffled()
    stored = materialize(counts)
    assert not shuffled() - before
    assert stored.count() == 7
