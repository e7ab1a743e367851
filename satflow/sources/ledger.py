"""Readers of the raw ledger dumps, always with a declared schema.

The dumps come as one Parquet dataset per table (the default), as the
tab-separated text the ledger exporters write, or, for the price book, as a
comma-separated file with a header. No reader infers a schema: a column that
does not match its declared type fails the read instead of silently turning
into a string.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from satflow import schemas


def table_path(ledger_dir: str, name: str) -> str:
    """Path of one dump inside a ledger folder."""
    return f"{ledger_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, ledger_dir: str, name: str) -> DataFrame:
    """Read one Parquet dump of ``ledger_dir`` with its declared schema."""
    return spark.read.schema(schemas.RAW[name]).parquet(table_path(ledger_dir, name))


def read_blocks(spark: SparkSession, ledger_dir: str) -> DataFrame:
    return read_table(spark, ledger_dir, "blocks")


def read_tx_overview(spark: SparkSession, ledger_dir: str) -> DataFrame:
    return read_table(spark, ledger_dir, "tx_overview")


def read_tx_inputs(spark: SparkSession, ledger_dir: str) -> DataFrame:
    return read_table(spark, ledger_dir, "tx_inputs")


def read_tx_outputs(spark: SparkSession, ledger_dir: str) -> DataFrame:
    return read_table(spark, ledger_dir, "tx_outputs")


def read_price_book(spark: SparkSession, ledger_dir: str) -> DataFrame:
    return read_table(spark, ledger_dir, "price_book")


def read_address_tags(spark: SparkSession, ledger_dir: str) -> DataFrame:
    return read_table(spark, ledger_dir, "address_tags")


def read_tsv(spark: SparkSession, path: str, name: str, mode: str = "FAILFAST") -> DataFrame:
    """Read a tab-separated ledger dump (no header) with the schema of ``name``.

    ``name`` is one of blocks, tx_overview, tx_inputs or tx_outputs. Empty
    fields read as null. ``mode`` is the CSV reader's mode for malformed
    lines; the default fails the job on the first one.
    """
    return (spark.read.schema(schemas.RAW[name])
            .option("sep", "\t").option("header", "false")
            .option("nullValue", "").option("mode", mode)
            .csv(path))


def read_price_csv(spark: SparkSession, path: str, header: bool = True,
                   mode: str = "FAILFAST") -> DataFrame:
    """Read a daily price CSV (date, open, high, low, close, adjusted close,
    volume) with its declared schema; ``null`` and empty fields are nulls."""
    return (spark.read.schema(schemas.PRICE_BOOK)
            .option("header", str(header).lower()).option("nullValue", "null")
            .option("dateFormat", "yyyy-MM-dd").option("mode", mode)
            .csv(path))


def read_price_day_close(spark: SparkSession, path: str, header: bool = True) -> DataFrame:
    """Only the two fields the valuation needs from a price CSV: the day and
    its adjusted close, renamed to ``price``."""
    return (read_price_csv(spark, path, header)
            .select("price_date", F.col("adj_close").alias("price")))


def read_transactions(spark: SparkSession, path: str, years=None, columns=None,
                      schema: T.StructType = schemas.TRANSACTIONS) -> DataFrame:
    """Read a stored, year-partitioned table with its declared ``schema``,
    pruned to ``years`` and ``columns``. A table stored without rows has no
    files and reads as empty.

    The year filter is a partition filter, so only those folders are listed
    and scanned; the column list reaches the Parquet reader.
    """
    df = spark.read.schema(schema).parquet(path).select(*schema.names)
    if years is not None:
        years = [years] if isinstance(years, int) else list(years)
        df = df.where(F.col("year").isin(years))
    if columns is not None:
        df = df.select(*columns)
    return df
