"""Jobs on the stored transactions table: rerun a year, compact, export,
preview and merge late rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from satflow import schemas
from satflow.operators import pricing, settlement
from satflow.plans.settlement import Ledger, build_transactions, read_stored
from satflow.session import new_run_dir
from satflow.sources import ledger as src
from satflow.sources import sinks


def busiest_year(txs: DataFrame) -> int | None:
    """The year with the most rows (the earliest on ties), None without rows;
    one small aggregate row per year reaches the driver."""
    row = (txs.groupBy("year").count()
           .orderBy(F.desc("count"), "year").limit(1).collect())
    return int(row[0]["year"]) if row else None


def rerun_year(spark: SparkSession, ledger_dir: str, table: str, year: int) -> DataFrame:
    """Settle ``year`` again and replace only that partition of ``table``.

    Only that year's transactions are read and settled, and other partitions
    keep their files. The partition is overwritten whole, so a missing, partial or stale partition
    left by an interrupted run ends up holding exactly the year's settled
    transactions, and running again gives the same rows.
    """
    txs = build_transactions(Ledger.read(spark, ledger_dir).of_year(year))
    sinks.replace_year(txs, table, year)
    return read_stored(spark, table, years=[year])


def compact_year(spark: SparkSession, ledger_dir: str, year: int | None = None,
                 n_files: int = 1, table: str | None = None, dest: str | None = None) -> DataFrame:
    """Rewrite one year of the stored transactions into ``n_files`` files at
    a separate destination; the stored table stays unchanged.

    Without ``table`` the dumps are settled and stored first. Without
    ``year`` the busiest year is compacted; a table without rows stays as
    it is.
    """
    if table is None:
        table = new_run_dir(spark, "transactions")
        sinks.write_by_year(build_transactions(Ledger.read(spark, ledger_dir)), table, "overwrite")
    if year is None:
        year = busiest_year(read_stored(spark, table).select("year"))
        if year is None:
            return read_stored(spark, table)
    dest = dest or new_run_dir(spark, f"transactions_{year}_compact")
    sinks.compact_year(spark, table, dest, year, n_files)
    return read_stored(spark, dest, years=[year])


EXPORT_COLUMNS = ["tx_id", "block_id", "tx_date", "year", "month", "day", "in_addr",
                  "out_addr_csv", "net_sat", "sum_usd", "price"]


def export_transactions_csv(spark: SparkSession, ledger_dir: str, path: str | None = None) -> DataFrame:
    """Export the settled transactions as CSV with a header; returns the
    files read back with that header and the declared column types."""
    path = path or new_run_dir(spark, "transactions_csv")
    txs = build_transactions(Ledger.read(spark, ledger_dir)).select(*EXPORT_COLUMNS)
    sinks.export_csv(txs, path)
    schema = ", ".join(f"{c} {schemas.TRANSACTIONS[c].dataType.simpleString()}" for c in EXPORT_COLUMNS)
    # An empty unquoted field is null; a quoted empty field is an empty string.
    return (spark.read.schema(schema).option("header", "true").option("quote", '"')
            .option("escape", '"').option("nullValue", "\u0001").option("emptyValue", "")
            .option("mode", "FAILFAST").csv(path))


def first_transactions(spark: SparkSession, table: str, n: int = 20) -> DataFrame:
    """The ``n`` stored transactions with the smallest tx_id.

    Reads only the years that can hold them: per-year minimum, maximum and
    count of tx_id (one small row per year) choose the fewest years that hold
    ``n`` rows, and any other year whose smallest tx_id is not above their
    largest is added. The top-n itself is a distributed take-ordered.
    """
    ids = read_stored(spark, table).select("year", "tx_id")
    stats = (ids.groupBy("year").agg(F.min("tx_id").alias("lo"), F.max("tx_id").alias("hi"),
                                     F.count(F.lit(1)).alias("n")).collect())
    stats.sort(key=lambda r: r["lo"])
    chosen, total = [], 0
    for r in stats:
        if total >= n:
            break
        chosen.append(r)
        total += r["n"]
    if chosen:
        bound = max(r["hi"] for r in chosen)
        years = sorted({r["year"] for r in stats if r["lo"] <= bound})
    else:
        years = []
    return read_stored(spark, table, years=years).orderBy("tx_id").limit(n)


def preview_transactions(spark: SparkSession, ledger_dir: str, n: int = 20,
                         table: str | None = None) -> DataFrame:
    """First ``n`` rows of the stored transactions in ledger order; settles
    and stores the dumps first when no ``table`` is given."""
    if table is None:
        table = new_run_dir(spark, "transactions")
        sinks.write_by_year(build_transactions(Ledger.read(spark, ledger_dir)), table, "overwrite")
    return first_transactions(spark, table, n)


def touched_transactions(late: Ledger, full: Ledger) -> DataFrame:
    """tx_ids with a row in the late delivery, including transactions of
    blocks that arrived late."""
    ids = (late.overview.select("tx_id")
           .unionByName(late.inputs.select("tx_id"))
           .unionByName(late.outputs.select("tx_id"))
           .unionByName(full.overview.join(late.blocks.select("block_id").distinct(), "block_id",
                                           "left_semi").select("tx_id")))
    return ids.distinct()


def merge_transactions(spark: SparkSession, table: str, full: Ledger, late: Ledger,
                       compat: bool = False) -> DataFrame:
    """Upsert into ``table`` every transaction touched by the late delivery.

    Touched transactions are settled again from all rows of both deliveries
    (``full``); their stored rows are replaced and new ones inserted, one row
    per tx_id. Only the year partitions holding a touched transaction are
    rewritten: their new content is staged in the work folder first, because
    a table cannot be overwritten while it is being read.
    """
    touched = touched_transactions(late, full)

    def only_touched(df):
        return df.join(touched, "tx_id", "left_semi")

    part = Ledger(blocks=full.blocks, overview=only_touched(full.overview),
                  inputs=only_touched(full.inputs), outputs=only_touched(full.outputs),
                  prices=full.prices, tags=full.tags)
    prices = (pricing.daily_price_compat(full.prices, full.blocks) if compat
              else pricing.daily_price(full.prices, full.blocks))
    fresh = settlement.settle(part.overview, part.blocks, part.inputs, part.outputs, prices, compat)
    stored = read_stored(spark, table)
    years_new = fresh.select("year")
    years_old = stored.join(touched, "tx_id", "left_semi").select("year")
    years = [r["year"] for r in years_new.unionByName(years_old).distinct().collect()]
    if not years:
        return read_stored(spark, table)
    kept = stored.where(F.col("year").isin(years)).join(touched, "tx_id", "left_anti")
    staged = new_run_dir(spark, "merge_staging")
    sinks.write_by_year(kept.unionByName(fresh.select(*schemas.TRANSACTION_COLUMNS)), staged)
    for year in years:
        sinks.replace_year(read_stored(spark, staged), table, year)
    return read_stored(spark, table)
