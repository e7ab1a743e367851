"""Settlement jobs: raw dumps to one dollar-valued row per transaction."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from satflow import schemas
from satflow.functions.calendar import in_year, local_seconds
from satflow.operators import pricing, settlement
from satflow.operators.ledger import known_transactions
from satflow.session import new_run_dir
from satflow.sources import ledger as src
from satflow.sources import sinks


@dataclass
class Ledger:
    """The raw dumps of one ledger folder, read with declared schemas."""

    blocks: DataFrame
    overview: DataFrame
    inputs: DataFrame
    outputs: DataFrame
    prices: DataFrame
    tags: DataFrame

    @classmethod
    def read_text(cls, spark: SparkSession, text_dir: str, time_zone: str) -> "Ledger":
        """The same dumps as text files: ``<table>.tsv`` and ``price_book.csv``.
        Block times become wall-clock times of ``time_zone``."""
        folder = text_dir.rstrip("/")
        blocks = src.read_tsv(spark, f"{folder}/blocks.tsv", "blocks")
        return cls(
            blocks=blocks.withColumn("block_timestamp", local_seconds("block_timestamp", time_zone)),
            overview=src.read_tsv(spark, f"{folder}/tx_overview.tsv", "tx_overview"),
            inputs=src.read_tsv(spark, f"{folder}/tx_inputs.tsv", "tx_inputs"),
            outputs=src.read_tsv(spark, f"{folder}/tx_outputs.tsv", "tx_outputs"),
            prices=src.read_price_csv(spark, f"{folder}/price_book.csv"),
            tags=spark.createDataFrame([], schemas.ADDRESS_TAGS),
        )

    def of_year(self, year: int) -> "Ledger":
        """Only what settling the transactions of one UTC year needs. Ids grow
        with the ledger, so their range in that year prunes the scans of
        inputs and outputs before any of their rows is shuffled."""
        blocks = self.blocks.where(in_year("block_timestamp", year))
        overview = known_transactions(self.overview).join(blocks.select("block_id"), "block_id", "left_semi")
        low, high = overview.agg(F.coalesce(F.min("tx_id"), F.lit(0)), F.coalesce(F.max("tx_id"), F.lit(-1))).first()
        own = F.col("tx_id").between(low, high)
        return replace(self, blocks=blocks, overview=overview, inputs=self.inputs.where(own), outputs=self.outputs.where(own))

    @classmethod
    def read(cls, spark: SparkSession, ledger_dir: str) -> "Ledger":
        return cls(
            blocks=src.read_blocks(spark, ledger_dir),
            overview=src.read_tx_overview(spark, ledger_dir),
            inputs=src.read_tx_inputs(spark, ledger_dir),
            outputs=src.read_tx_outputs(spark, ledger_dir),
            prices=src.read_price_book(spark, ledger_dir),
            tags=src.read_address_tags(spark, ledger_dir),
        )


def build_transactions(led: Ledger, compat: bool = False) -> DataFrame:
    """Settled transactions of a ledger, as one lazy plan (not stored)."""
    if compat:
        prices = pricing.daily_price_compat(led.prices, led.blocks)
    else:
        prices = pricing.daily_price(led.prices, led.blocks)
    return settlement.settle(led.overview, led.blocks, led.inputs, led.outputs, prices, compat)


def settled(spark: SparkSession, ledger_dir: str, compat: bool = False) -> DataFrame:
    """Settled transactions of the dumps in ``ledger_dir``, not stored."""
    return build_transactions(Ledger.read(spark, ledger_dir), compat)


def read_stored(spark: SparkSession, path: str, years=None) -> DataFrame:
    """A stored transactions table, columns in their stored order."""
    return src.read_transactions(spark, path, years)


def settle_transactions(spark: SparkSession, ledger_dir: str, out_dir: str | None = None,
                        compat: bool = False) -> DataFrame:
    """Settle every transaction of the dumps and store them by year.

    One row per transaction that the overview knows, whose block is known and
    that has at least one input and one output row: main sender (the largest
    input row), recipients (outputs not paid back to an input address), net
    amount in satoshis (inputs less change; the fee stays in), the day's
    price and the dollar value. Returns the stored table.
    """
    out = out_dir or new_run_dir(spark, "transactions")
    sinks.write_by_year(build_transactions(Ledger.read(spark, ledger_dir), compat), out, "overwrite")
    return read_stored(spark, out)


def settle_text_dumps(spark: SparkSession, text_dir: str, time_zone: str = "America/New_York",
                      out_dir: str | None = None) -> DataFrame:
    """Settle the text files of ``text_dir`` by the calendar of ``time_zone``:
    date, year and price of a transaction follow its block's date there.

    The ledger tables are tab-separated without a header, nulls empty; the
    price book is comma-separated with one, nulls as ``null``."""
    out = out_dir or new_run_dir(spark, "transactions")
    sinks.write_by_year(build_transactions(Ledger.read_text(spark, text_dir, time_zone)), out, "overwrite")
    return read_stored(spark, out)


def settle_transactions_compat(spark: SparkSession, ledger_dir: str,
                               out_dir: str | None = None) -> DataFrame:
    """Settle with the original study's netting, price rules and whole-coin
    truncation, to reproduce its published figures."""
    return settle_transactions(spark, ledger_dir, out_dir, compat=True)


def dominant_input(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Main sender of every transaction: its largest single input row."""
    led = Ledger.read(spark, ledger_dir)
    return settlement.dominant_input(led.inputs, led.overview)


def change_outputs(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Outputs paid back to an address that funded the same transaction."""
    led = Ledger.read(spark, ledger_dir)
    return settlement.change_outputs(led.inputs, led.outputs, led.overview)


def recipient_addresses(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Recipients of every transaction, as an array and as comma-joined text."""
    led = Ledger.read(spark, ledger_dir)
    return settlement.recipient_addresses(led.inputs, led.outputs, led.overview)


def net_amount(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Net satoshis of every transaction: inputs less change."""
    led = Ledger.read(spark, ledger_dir)
    return settlement.net_amount(led.inputs, led.outputs, led.overview)


def net_amount_compat(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Net satoshis with change netted once per input and change pair."""
    led = Ledger.read(spark, ledger_dir)
    return settlement.net_amount(led.inputs, led.outputs, led.overview, compat=True)


def daily_price(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Price of every ledger day: the latest book price on or before it."""
    led = Ledger.read(spark, ledger_dir)
    return pricing.daily_price(led.prices, led.blocks)


def daily_price_compat(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Price of every ledger day by the original four fallback rules."""
    led = Ledger.read(spark, ledger_dir)
    return pricing.daily_price_compat(led.prices, led.blocks)


def transaction_sides(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Input and output rows of each transaction as two ordered arrays."""
    led = Ledger.read(spark, ledger_dir)
    return settlement.transaction_sides(led.inputs, led.outputs, led.overview)


def unsettled_transactions(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Transactions that settlement drops, with the reason."""
    led = Ledger.read(spark, ledger_dir)
    return settlement.unsettled_transactions(led.overview, led.blocks, led.inputs, led.outputs)
