"""Data-quality report over the raw dumps."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _row(df: DataFrame, table: str, check: str, value_col: str) -> DataFrame:
    return df.select(F.lit(table).alias("table_name"), F.lit(check).alias("check_name"),
                     F.coalesce(F.col(value_col), F.lit(0)).cast("bigint").alias("bad_rows"))


def _repeats(df: DataFrame, table: str) -> DataFrame:
    """Rows beyond the first copy of each identical row, from one
    aggregation: group by every column, sum (copies - 1)."""
    groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("n"))
    return _row(groups.agg(F.sum(F.col("n") - 1).alias("v")), table, "repeated_row", "v")


def validate_ledger(blocks: DataFrame, overview: DataFrame, inputs: DataFrame,
                    outputs: DataFrame, book: DataFrame, tags: DataFrame) -> DataFrame:
    """Fifteen (table_name, check_name, bad_rows) counts.

    repeated_row for every table; missing_transaction and null_address for
    inputs and outputs (raw rows); missing_block for the overview (raw rows);
    input_count_mismatch and output_count_mismatch for the overview (distinct
    transactions whose declared count differs from their distinct rows);
    null_price for the price book (days without any price); tx_count_mismatch
    for blocks (blocks whose n_txs differs from their distinct transactions).
    """
    parts = [_repeats(df, name) for name, df in [
        ("blocks", blocks), ("tx_overview", overview), ("tx_inputs", inputs),
        ("tx_outputs", outputs), ("price_book", book), ("address_tags", tags)]]

    tx_known = overview.select("tx_id").distinct().withColumn("k", F.lit(True))
    for name, df in [("tx_inputs", inputs), ("tx_outputs", outputs)]:
        stats = df.join(tx_known, "tx_id", "left").agg(
            F.count(F.when(F.col("k").isNull(), 1)).alias("missing"),
            F.count(F.when(F.col("addr_id").isNull(), 1)).alias("nulls"))
        parts += [_row(stats, name, "missing_transaction", "missing"),
                  _row(stats, name, "null_address", "nulls")]

    block_known = blocks.select("block_id").distinct().withColumn("k", F.lit(True))
    missing_block = overview.join(block_known, "block_id", "left").agg(
        F.count(F.when(F.col("k").isNull(), 1)).alias("v"))
    parts.append(_row(missing_block, "tx_overview", "missing_block", "v"))

    declared = overview.dropDuplicates()
    n_in = inputs.dropDuplicates().groupBy("tx_id").agg(F.count(F.lit(1)).alias("rows_in"))
    n_out = outputs.dropDuplicates().groupBy("tx_id").agg(F.count(F.lit(1)).alias("rows_out"))
    counted = (declared.join(n_in, "tx_id", "left").join(n_out, "tx_id", "left")
               .groupBy("tx_id").agg(
                   F.max(F.col("n_inputs") != F.coalesce("rows_in", F.lit(0))).alias("bad_in"),
                   F.max(F.col("n_outputs") != F.coalesce("rows_out", F.lit(0))).alias("bad_out"))
               .agg(F.count(F.when(F.col("bad_in"), 1)).alias("i"), F.count(F.when(F.col("bad_out"), 1)).alias("o")))
    parts += [_row(counted, "tx_overview", "input_count_mismatch", "i"),
              _row(counted, "tx_overview", "output_count_mismatch", "o")]

    null_price = (book.groupBy("price_date").agg(F.count("adj_close").alias("n"))
                  .agg(F.count(F.when(F.col("n") == 0, 1)).alias("v")))
    parts.append(_row(null_price, "price_book", "null_price", "v"))

    per_block = overview.select("tx_id", "block_id").distinct().groupBy("block_id").agg(
        F.count(F.lit(1)).alias("n_tx"))
    tx_mismatch = (blocks.dropDuplicates().join(per_block, "block_id", "left")
                   .groupBy("block_id").agg(
                       F.max(F.col("n_txs") != F.coalesce("n_tx", F.lit(0))).alias("bad"))
                   .agg(F.count(F.when(F.col("bad"), 1)).alias("v")))
    parts.append(_row(tx_mismatch, "blocks", "tx_count_mismatch", "v"))
    return reduce(DataFrame.unionByName, parts)
