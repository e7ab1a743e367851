"""Loading jobs: validated tables, quality report, year-partitioned joins."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from satflow.functions.calendar import in_year
from satflow.operators import quality
from satflow.operators.ledger import block_calendar, known_transactions
from satflow.plans.settlement import Ledger
from satflow.session import new_run_dir
from satflow.sources import ingest
from satflow.sources import ledger as src
from satflow.sources import sinks


def _store(spark: SparkSession, name: str, valid: DataFrame, quarantine: DataFrame | None,
           out_dir: str | None) -> DataFrame:
    """Write the valid rows and the quarantine under ``out_dir`` and return
    the valid rows read back."""
    out = out_dir or new_run_dir(spark, name)
    valid.write.mode("overwrite").parquet(f"{out}/{name}")
    if quarantine is not None:
        quarantine.write.mode("overwrite").parquet(f"{out}/{name}_quarantine")
    return spark.read.parquet(f"{out}/{name}").select(*valid.columns)


def ingest_blocks(spark: SparkSession, ledger_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validated blocks with UTC time and calendar date; bad rows quarantined."""
    led = Ledger.read(spark, ledger_dir)
    return _store(spark, "blocks", *ingest.ingest_blocks(led.blocks), out_dir)


def ingest_tx_overview(spark: SparkSession, ledger_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validated transaction overview; bad or conflicting rows quarantined."""
    led = Ledger.read(spark, ledger_dir)
    return _store(spark, "tx_overview", *ingest.ingest_tx_overview(led.overview, led.blocks), out_dir)


def ingest_tx_inputs(spark: SparkSession, ledger_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validated inputs; inputs of unknown transactions or with bad values
    quarantined."""
    led = Ledger.read(spark, ledger_dir)
    return _store(spark, "tx_inputs", *ingest.ingest_tx_inputs(led.inputs, led.overview), out_dir)


def ingest_tx_outputs(spark: SparkSession, ledger_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validated outputs; outputs of unknown transactions or with bad values
    quarantined."""
    led = Ledger.read(spark, ledger_dir)
    return _store(spark, "tx_outputs", *ingest.ingest_tx_outputs(led.outputs, led.overview), out_dir)


def ingest_price_book(spark: SparkSession, ledger_dir: str, out_dir: str | None = None) -> DataFrame:
    """Days with a usable price (the adjusted close); rows without one
    quarantined."""
    led = Ledger.read(spark, ledger_dir)
    return _store(spark, "price_book", *ingest.ingest_price_book(led.prices), out_dir)


def ingest_price_ohlcv(spark: SparkSession, ledger_dir: str, out_dir: str | None = None) -> DataFrame:
    """All seven price fields per day, nulls kept; impossible rows quarantined."""
    led = Ledger.read(spark, ledger_dir)
    return _store(spark, "price_ohlcv", *ingest.ingest_price_ohlcv(led.prices), out_dir)


def ingest_address_tags(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Address tags normalised to one row per address and tag."""
    return ingest.ingest_address_tags(Ledger.read(spark, ledger_dir).tags)


def validate_ledger(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Counts of raw rows failing each data-quality check."""
    led = Ledger.read(spark, ledger_dir)
    return quality.validate_ledger(led.blocks, led.overview, led.inputs, led.outputs,
                                   led.prices, led.tags)


def _year_blocks(blocks: DataFrame, year: int | None) -> DataFrame:
    """Block calendar, limited to one UTC year when ``year`` is given; the
    year becomes a timestamp range so the filter reaches the Parquet scan."""
    if year is not None:
        blocks = blocks.where(in_year("block_timestamp", year))
    return block_calendar(blocks)


def denormalized_side(led: Ledger, side: str, year: int | None = None) -> DataFrame:
    """Every input (side ``inputs``) or output (``outputs``) joined to its
    transaction and its block's UTC date; rows of unknown transactions or
    blocks are dropped."""
    cal = _year_blocks(led.blocks, year)
    txs = known_transactions(led.overview).join(cal, "block_id")
    if side == "inputs":
        rows = led.inputs.repartition("tx_id").dropDuplicates()
        cols = ["tx_id", "input_seq", "prev_tx_id", "prev_output_seq", "block_id", "year",
                "month", "day", "n_inputs", "n_outputs", "addr_id", "value_sat"]
    else:
        rows = led.outputs.repartition("tx_id").dropDuplicates()
        cols = ["tx_id", "output_seq", "block_id", "year", "month", "day", "n_inputs",
                "n_outputs", "addr_id", "value_sat"]
    return rows.join(txs, "tx_id").select(*cols)


def _denormalize(spark, ledger_dir, side, year, out_dir):
    led = Ledger.read(spark, ledger_dir)
    rows = denormalized_side(led, side, year)
    out = out_dir or new_run_dir(spark, f"{side}_by_year")
    if year is None:
        sinks.write_by_year(rows, out, mode="overwrite")
    else:
        sinks.replace_year(rows, out, year)
    return src.read_transactions(spark, out, year, schema=rows.schema)


def denormalize_inputs_by_year(spark: SparkSession, ledger_dir: str, year: int | None = None,
                               out_dir: str | None = None) -> DataFrame:
    """Store every input with its transaction and block date, by year.

    With ``year`` only that year is produced and only its partition of the
    stored table is replaced."""
    return _denormalize(spark, ledger_dir, "inputs", year, out_dir)


def denormalize_outputs_by_year(spark: SparkSession, ledger_dir: str, year: int | None = None,
                                out_dir: str | None = None) -> DataFrame:
    """Store every output with its transaction and block date, by year.

    With ``year`` only that year is produced and only its partition of the
    stored table is replaced."""
    return _denormalize(spark, ledger_dir, "outputs", year, out_dir)
