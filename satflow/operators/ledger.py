"""Clean views of the raw dumps: exact repeats removed, keys made unique.

The dumps repeat some rows verbatim and carry rows of transactions that the
overview does not know. Every operator starts from these views, so that a
repeated row is counted once everywhere.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from satflow.functions.calendar import calendar_parts, utc_date

INPUT_SIDE = 0
OUTPUT_SIDE = 1

# A task that removes repeats and sums up by address and by transaction holds
# its rows several times over.
TASK_ROWS = 500_000


def by_transaction(rows: DataFrame, n_rows: int) -> DataFrame:
    """``rows`` partitioned by tx_id for a ledger of ``n_rows`` rows. Equal
    numbers give equal partitions, which join without another shuffle.

    Large ledgers get one partition per TASK_ROWS rows, whatever the session's
    settings, so that a task's memory does not grow with the ledger."""
    if n_rows <= 2 * TASK_ROWS:
        return rows.repartition("tx_id")
    return rows.repartition(max(-(-n_rows // TASK_ROWS), rows.sparkSession.sparkContext.defaultParallelism), "tx_id")


def known_transactions(overview: DataFrame) -> DataFrame:
    """One row per tx_id of the overview: tx_id, block_id, n_inputs, n_outputs.

    Exact repeats collapse. The aggregation is keyed by tx_id alone, so its
    result is hash-partitioned by tx_id and joins the per-transaction
    aggregates below without another shuffle.
    """
    best = F.min(F.struct("block_id", "n_inputs", "n_outputs")).alias("r")
    return (overview.groupBy("tx_id").agg(best)
            .select("tx_id", "r.block_id", "r.n_inputs", "r.n_outputs"))


def block_calendar(blocks: DataFrame) -> DataFrame:
    """One row per block_id: its UTC date as tx_date plus year, month, day."""
    b = blocks.groupBy("block_id").agg(F.min("block_timestamp").alias("block_timestamp"))
    return (b.select("block_id", utc_date("block_timestamp").alias("tx_date"))
            .select("block_id", "tx_date", *calendar_parts("tx_date")))


def ledger_rows(inputs: DataFrame, outputs: DataFrame, overview: DataFrame | None = None,
                n_rows: int | None = None) -> DataFrame:
    """Input and output rows of all transactions in one table.

    Columns: tx_id, side (0 input, 1 output), seq, addr_id, value_sat. The
    union is shuffled once by tx_id; the exact-repeat removal, the filter to
    transactions of ``overview`` and every per-transaction aggregate after it
    reuse that partitioning. Partitioning by transaction, not by address,
    keeps a heavily used address from piling its rows onto one task. ``n_rows``
    is the number of inputs and outputs, counted here unless given.
    """
    ins = inputs.select(
        "tx_id", F.lit(INPUT_SIDE).alias("side"), F.col("input_seq").alias("seq"),
        "addr_id", "value_sat", "prev_tx_id", "prev_output_seq")
    outs = outputs.select(
        "tx_id", F.lit(OUTPUT_SIDE).alias("side"), F.col("output_seq").alias("seq"),
        "addr_id", "value_sat",
        F.lit(None).cast("bigint").alias("prev_tx_id"),
        F.lit(None).cast("int").alias("prev_output_seq"))
    if n_rows is None:
        n_rows = inputs.count() + outputs.count()
    return _distinct_known(ins.unionByName(outs), overview, n_rows).select("tx_id", "side", "seq", "addr_id", "value_sat")


def _distinct_known(rows: DataFrame, overview: DataFrame | None, n_rows: int) -> DataFrame:
    rows = by_transaction(rows, n_rows).dropDuplicates()
    if overview is not None:
        known = known_transactions(by_transaction(overview, n_rows))
        rows = rows.join(known.select("tx_id"), "tx_id", "left_semi")
    return rows


def distinct_inputs(inputs: DataFrame, overview: DataFrame | None = None) -> DataFrame:
    """Input rows without exact repeats, optionally only of known transactions."""
    return _distinct_known(inputs, overview, inputs.count())


def distinct_outputs(outputs: DataFrame, overview: DataFrame | None = None) -> DataFrame:
    """Output rows without exact repeats, optionally only of known transactions."""
    return _distinct_known(outputs, overview, outputs.count())
