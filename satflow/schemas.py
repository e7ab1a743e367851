"""Declared schemas of the raw ledger dumps and of the stored results."""

from __future__ import annotations

from pyspark.sql import types as T

BLOCKS = T.StructType([
    T.StructField("block_id", T.LongType()),
    T.StructField("block_hash", T.StringType()),
    T.StructField("block_timestamp", T.LongType()),
    T.StructField("n_txs", T.IntegerType()),
])

TX_OVERVIEW = T.StructType([
    T.StructField("tx_id", T.LongType()),
    T.StructField("block_id", T.LongType()),
    T.StructField("n_inputs", T.IntegerType()),
    T.StructField("n_outputs", T.IntegerType()),
])

TX_INPUTS = T.StructType([
    T.StructField("tx_id", T.LongType()),
    T.StructField("input_seq", T.IntegerType()),
    T.StructField("prev_tx_id", T.LongType()),
    T.StructField("prev_output_seq", T.IntegerType()),
    T.StructField("addr_id", T.LongType()),
    T.StructField("value_sat", T.LongType()),
])

TX_OUTPUTS = T.StructType([
    T.StructField("tx_id", T.LongType()),
    T.StructField("output_seq", T.IntegerType()),
    T.StructField("addr_id", T.LongType()),
    T.StructField("value_sat", T.LongType()),
])

PRICE_BOOK = T.StructType([
    T.StructField("price_date", T.DateType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("adj_close", T.DoubleType()),
    T.StructField("volume", T.DoubleType()),
])

ADDRESS_TAGS = T.StructType([
    T.StructField("addr_id", T.LongType()),
    T.StructField("tag", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("noted_at", T.TimestampType()),
    T.StructField("note", T.StringType()),
])

FEED_INPUTS = T.StructType([
    T.StructField("tx_id", T.LongType()),
    T.StructField("input_seq", T.IntegerType()),
    T.StructField("addr_id", T.LongType()),
    T.StructField("value_sat", T.LongType()),
    T.StructField("block_time", T.TimestampType()),
    T.StructField("arrived_at", T.TimestampType()),
])

FEED_OUTPUTS = T.StructType([
    T.StructField("output_seq", f.dataType) if f.name == "input_seq" else f for f in FEED_INPUTS.fields])

DAILY_VOLUME = T.StructType([
    T.StructField("tx_date", T.DateType()),
    T.StructField("n_tx", T.LongType()),
    T.StructField("total_net_sat", T.LongType()),
    T.StructField("total_usd", T.DoubleType()),
])

RAW = {
    "blocks": BLOCKS,
    "tx_overview": TX_OVERVIEW,
    "tx_inputs": TX_INPUTS,
    "tx_outputs": TX_OUTPUTS,
    "price_book": PRICE_BOOK,
    "address_tags": ADDRESS_TAGS,
    "feed_inputs": FEED_INPUTS,
    "feed_outputs": FEED_OUTPUTS,
}

# Columns of the settled transactions table, in stored order.
TRANSACTION_COLUMNS = [
    "tx_id", "block_id", "tx_date", "year", "month", "day", "in_addr",
    "out_addrs", "out_addr_csv", "net_sat", "sum_usd", "price",
]

TRANSACTIONS = T.StructType([
    T.StructField("tx_id", T.LongType()),
    T.StructField("block_id", T.LongType()),
    T.StructField("tx_date", T.DateType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("day", T.IntegerType()),
    T.StructField("in_addr", T.LongType()),
    T.StructField("out_addrs", T.ArrayType(T.LongType())),
    T.StructField("out_addr_csv", T.StringType()),
    T.StructField("net_sat", T.LongType()),
    T.StructField("sum_usd", T.DoubleType()),
    T.StructField("price", T.DoubleType()),
])

LABELLED = T.StructType(TRANSACTIONS.fields + [
    T.StructField("cluster_id", T.IntegerType()),
    T.StructField("centroid", T.DoubleType()),
])
