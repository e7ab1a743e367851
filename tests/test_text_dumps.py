"""Settling small made-up text dumps, and one year of a ledger alone."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from satflow.plans import clustering, loading, reporting, settlement, storage
from satflow.plans.settlement import Ledger, build_transactions

FILES = {
    # 2017-01-01 03:00 UTC, 2017-07-01 03:59 and 04:00 UTC
    "blocks.tsv": "1\taa\t1483239600\t2\n2\tbb\t1498881540\t1\n3\tcc\t1498881600\t1\n",
    "tx_overview.tsv": "10\t1\t1\t1\n20\t2\t1\t1\n20\t2\t1\t1\n30\t3\t1\t1\n",
    "tx_inputs.tsv": "10\t0\t1\t0\t5\t100000000\n20\t0\t1\t0\t\t100000000\n30\t0\t1\t0\t5\t100000000\n",
    "tx_outputs.tsv": "10\t0\t6\t1\n20\t0\t6\t1\n30\t0\t\t1\n",
    "price_book.csv": "Date,Open,High,Low,Close,Adj Close,Volume\n2016-12-31,1,1,1,1,900.5,null\n"
                      "2017-01-01,null,null,null,null,null,null\n2017-06-30,1,1,1,1,2000,3\n2017-07-01,1,1,1,1,3000,3\n",
}


@pytest.mark.parametrize("session_zone", ["UTC", "Asia/Tokyo"])
def test_dates_follow_the_chosen_zone(spark, scratch, session_zone):
    for name, text in FILES.items():
        with open(os.path.join(scratch, name), "w") as f:
            f.write(text)
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", session_zone)
    try:
        found = {zone: {r.tx_id: (r.tx_date, r.year, r.price, r.in_addr)
                        for r in settlement.settle_text_dumps(spark, scratch, zone).collect()}
                 for zone in ("America/New_York", "UTC")}
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert found["America/New_York"] == {
        10: (dt.date(2016, 12, 31), 2016, 900.5, 5), 20: (dt.date(2017, 6, 30), 2017, 2000.0, None),
        30: (dt.date(2017, 7, 1), 2017, 3000.0, 5)}
    assert found["UTC"] == {
        10: (dt.date(2017, 1, 1), 2017, 900.5, 5), 20: (dt.date(2017, 7, 1), 2017, 3000.0, None),
        30: (dt.date(2017, 7, 1), 2017, 3000.0, 5)}


def test_one_year_equals_its_part_of_the_whole(spark, sf0001):
    led = Ledger.read(spark, sf0001)
    whole = build_transactions(led).where("year = 2014")
    alone = build_transactions(led.of_year(2014))
    assert alone.count() == whole.count() > 0 and alone.exceptAll(whole).isEmpty()
    assert build_transactions(led.of_year(1999)).isEmpty()


def test_jobs_on_a_ledger_without_rows(spark, scratch, sf0001):
    for name in ("blocks", "tx_overview", "tx_inputs", "tx_outputs", "price_book", "address_tags"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").limit(0).write.parquet(f"{scratch}/{name}.parquet")
    for job in (settlement.settle_transactions, loading.denormalize_inputs_by_year, reporting.market_profile,
                clustering.fit_spending_clusters, clustering.label_transactions, storage.compact_year):
        assert job(spark, scratch).collect() == []
