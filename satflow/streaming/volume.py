"""Daily volume of a live feed, published once per day.

The inputs and outputs of new transactions arrive as two streams, in order of
``arrived_at``. A day (UTC, by ``block_time``) closes ``delay`` after its end;
rows that arrive later are refused. One streaming aggregation keeps the
distinct rows of every transaction of the open days. Its event-time column is
the closing time of a row's day. Each arrival also adds a clock row, whose
time lets the watermark reach exactly the last closing that has passed. The
watermark is the lower one of the two feeds', so a day closes once both have
passed its closing. Spark then emits the day's transactions and forgets them.

All transactions of a day close in the same micro-batch, so that the batch
can total the day and write its row. Batches write to folders named by their
number and overwrite them; a batch repeated after a stop changes nothing.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from satflow import schemas
from satflow.functions.calendar import utc_date
from satflow.functions.money import usd_value
from satflow.operators import pricing, reports, settlement
from satflow.operators.ledger import INPUT_SIDE, OUTPUT_SIDE

DELAY = datetime.timedelta(days=2)
DAY = 86400
ROW = "struct<side:int,seq:int,addr_id:bigint,value_sat:bigint>"


def _day_start(seconds: Column) -> Column:
    return F.floor(seconds / DAY) * DAY


def clocked(feed: DataFrame, side: int, seq: str, delay: datetime.timedelta) -> DataFrame:
    """(closes_at, tx_id, entry): every accepted row of a feed under the
    closing time of its day, and a clock row without transaction for every
    arrival, accepted or not. A row must not arrive before its block's time."""
    wait = int(delay.total_seconds())
    closing = _day_start(F.unix_seconds("block_time")) + DAY + wait
    last_closing = _day_start(F.unix_seconds("arrived_at") - wait) + wait
    entry = F.struct(F.lit(side), F.col(seq), "addr_id", "value_sat").cast(ROW)
    clock = F.struct((last_closing + DAY + wait).alias("closing"), F.lit(None).cast("long").alias("tx_id"),
                     F.lit(None).cast(ROW).alias("entry"))
    row = F.when(F.col("arrived_at") < F.timestamp_seconds(closing), F.struct(closing.alias("closing"), "tx_id", entry.alias("entry")))
    rows = feed.select(F.explode(F.array_compact(F.array(clock, row))).alias("r"))
    return (rows.select(F.timestamp_seconds("r.closing").alias("closes_at"), "r.tx_id", "r.entry")
            .withWatermark("closes_at", f"{DAY + wait} seconds"))


def start_daily_volume_stream(spark: SparkSession, inputs_dir: str, outputs_dir: str, prices: DataFrame, out_dir: str,
                              checkpoint_dir: str, delay: datetime.timedelta = DELAY, available_now: bool = True,
                              max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start publishing closed days of the feeds in ``inputs_dir`` and
    ``outputs_dir`` (Parquet files that appear in order of arrival) to
    ``out_dir``; ``prices`` is the price book.

    With ``available_now`` the query handles what has arrived and stops.
    Started again with the same ``checkpoint_dir`` and ``out_dir``, it goes on
    without losing or repeating rows; the next day closes once both feeds have
    delivered again.
    """
    def read(folder: str, schema) -> DataFrame:
        reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        return reader.parquet(folder)

    rows = clocked(read(inputs_dir, schemas.FEED_INPUTS), INPUT_SIDE, "input_seq", delay).unionByName(
        clocked(read(outputs_dir, schemas.FEED_OUTPUTS), OUTPUT_SIDE, "output_seq", delay))
    closed = rows.groupBy("closes_at", "tx_id").agg(F.collect_set("entry").alias("entries"))

    def publish(batch: DataFrame, number: int) -> None:
        closed_day = utc_date(F.unix_seconds("closes_at") - DAY - int(delay.total_seconds()))
        rows = (batch.where("tx_id is not null").select(closed_day.alias("tx_date"), "tx_id", F.explode("entries").alias("e"))
                .select("tx_date", "tx_id", "e.*").persist())
        try:
            volume(rows, prices).write.mode("overwrite").parquet(f"{out_dir.rstrip('/')}/batch={number}")
        finally:
            rows.unpersist()

    writer = closed.writeStream.outputMode("append").foreachBatch(publish).option("checkpointLocation", checkpoint_dir)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")).start()


def volume(rows: DataFrame, prices: DataFrame) -> DataFrame:
    """Daily volume of the distinct ledger rows (tx_date, tx_id, side, seq,
    addr_id, value_sat). Rows of one tx_id on two days are two transactions."""
    key = F.struct("tx_date", "tx_id")
    flows = (settlement.transaction_flows(rows.withColumn("tx_id", key)).where("n_in > 0 and n_out > 0")
             .select("tx_id.tx_date", "net_sat"))
    daily = pricing.price_on_days(prices, rows.select("tx_date").distinct())
    valued = flows.join(F.broadcast(daily), "tx_date").withColumn("sum_usd", usd_value(F.col("net_sat"), F.col("price")))
    return reports.daily_volume(valued).select(schemas.DAILY_VOLUME.names)


def closed_days(spark: SparkSession, out_dir: str) -> DataFrame:
    """The days published so far."""
    return spark.read.schema(schemas.DAILY_VOLUME).option("recursiveFileLookup", "true").parquet(out_dir)
