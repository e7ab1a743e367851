"""Days published from a made-up live feed, in different lots and restarts."""

from __future__ import annotations

import datetime as dt

import pytest

from satflow import schemas
from satflow.streaming import volume

UTC = dt.timezone.utc


def at(day, hour=0, minute=0):
    return dt.datetime(2018, 3, day, hour, minute, tzinfo=UTC)


# (tx_id, seq, addr_id, value_sat, block_time, arrived_at), in order of arrival. With a delay of two days the first
# of March closes on the fourth at midnight.
INPUTS = [
    (1, 0, 10, 300, at(1, 5), at(1, 5)), (1, 0, 10, 300, at(1, 5), at(1, 5)), (1, 1, None, 50, at(1, 5), at(1, 6)),
    (2, 0, 20, 100, at(1, 23, 59), at(3, 23, 59)), (3, 0, 30, 100, at(1, 9), at(4)), (4, 0, 40, 70, at(2), at(4, 1)),
    (9, 0, 90, 10, at(3), at(4, 2)),
]
LATER = [(10, 0, 90, 10, at(5), at(5))]
OUTPUTS = [
    (1, 0, 10, 100, at(1, 5), at(1, 5)), (1, 1, 11, 240, at(1, 5), at(1, 5)), (2, 0, 21, 90, at(1, 23, 59), at(2)),
    (3, 0, 31, 90, at(1, 9), at(1, 9)), (5, 0, 50, 5, at(1, 9), at(1, 9)), (4, 0, 41, 60, at(2), at(3, 23)),
]
PRICES = [(dt.date(2018, 2, 20), 2e8), (dt.date(2018, 2, 28), None), (dt.date(2018, 3, 2), 1e8)]


@pytest.mark.parametrize("cuts", [[], [(4, 6)]])
def test_a_day_is_published_once_both_feeds_passed_its_closing(spark, scratch, cuts):
    prices = spark.createDataFrame(PRICES, "price_date date, adj_close double")
    folders = [f"{scratch}/{d}" for d in ("inputs", "outputs", "days", "checkpoint")]
    edges = [(0, 0), *cuts, (len(INPUTS), len(OUTPUTS))]
    lots = [((INPUTS[a:c], OUTPUTS[b:d]), []) for (a, b), (c, d) in zip(edges, edges[1:])]
    # An output row, itself refused, passes the closing of the first. Transaction 3 lacks its refused input row.
    first, second = (dt.date(2018, 3, 1), 2, 350, 2 * 350.0), (dt.date(2018, 3, 2), 1, 70, 70.0)
    lots += [((LATER, [(6, 0, 60, 5, at(1), at(4))]), [first]), ((LATER, [(7, 0, 60, 5, at(4), at(5))]), [first, second])]
    for k, (lot, expected) in enumerate(lots):
        for folder, rows, schema in zip(folders, lot, (schemas.FEED_INPUTS, schemas.FEED_OUTPUTS)):
            spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/lot{k}")
        volume.start_daily_volume_stream(spark, *folders[:2], prices, *folders[2:]).awaitTermination()
        assert sorted(tuple(r) for r in volume.closed_days(spark, folders[2]).collect()) == expected
