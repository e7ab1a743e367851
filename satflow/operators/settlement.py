"""Settlement: one row per transaction with its main sender, recipients and
net amount.

A transaction's change is any output paid back to one of its own input
addresses. The net amount is what the inputs spent less that change, so the
fee stays in. Everything is computed by two aggregations over the ledger rows
of ``ledger_rows`` (by (tx_id, addr_id), then by tx_id) that share one
shuffle by tx_id; no input is ever paired with every output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from satflow.functions.money import usd_value
from satflow.operators.ledger import (INPUT_SIDE, OUTPUT_SIDE, block_calendar,
                                      by_transaction, distinct_inputs, known_transactions,
                                      ledger_rows)

def _is_in():
    return F.col("side") == INPUT_SIDE


def _is_out():
    return F.col("side") == OUTPUT_SIDE


def _has_addr():
    return F.col("addr_id").isNotNull()


def address_flows(rows: DataFrame) -> DataFrame:
    """Per (tx_id, addr_id): input and output counts and totals, the largest
    input row, and the address's outputs.

    ``addr_id`` null is a group of its own; it never counts as change.
    """
    return rows.groupBy("tx_id", "addr_id").agg(
        F.count(F.when(_is_in(), 1)).alias("ni"),
        F.sum(F.when(_is_in(), F.col("value_sat"))).alias("in_sat"),
        F.count(F.when(_is_out(), 1)).alias("no"),
        F.sum(F.when(_is_out(), F.col("value_sat"))).alias("out_sat"),
        F.max(F.when(_is_in(), F.struct(
            F.col("value_sat"), (-F.col("seq")).alias("neg_seq"), F.col("addr_id")))).alias("best_in"),
        F.collect_list(F.when(_is_out() & _has_addr(), F.struct(
            F.col("seq").alias("output_seq"), F.col("addr_id"), F.col("value_sat")))).alias("outs"),
    )


def transaction_flows(rows: DataFrame) -> DataFrame:
    """One row per tx_id of ``rows`` with everything settlement needs.

    Columns: tx_id; n_in and n_out, its input and output rows; input_sat;
    change_sat and n_change, total and number of change outputs; net_sat
    (input_sat - change_sat); net_sat_compat (change netted once per matching
    input and change pair); best_in, the largest input row as
    (value_sat, -input_seq, addr_id); recipients, the non-change outputs with
    an address as (output_seq, addr_id, value_sat), in output order.
    """
    is_change = _has_addr() & (F.col("ni") > 0)
    compat = (F.when(~_has_addr(), F.coalesce(F.col("in_sat"), F.lit(0)))
              .when(F.col("ni") == 0, F.lit(0))
              .when(F.col("no") == 0, F.col("in_sat"))
              .otherwise(F.col("no") * F.col("in_sat") - F.col("ni") * F.col("out_sat")))
    flows = address_flows(rows).groupBy("tx_id").agg(
        F.sum("ni").alias("n_in"),
        F.sum("no").alias("n_out"),
        F.coalesce(F.sum("in_sat"), F.lit(0)).alias("input_sat"),
        F.coalesce(F.sum(F.when(is_change, F.col("out_sat"))), F.lit(0)).alias("change_sat"),
        F.coalesce(F.sum(F.when(is_change, F.col("no"))), F.lit(0)).alias("n_change"),
        F.sum(compat).alias("net_sat_compat"),
        F.max("best_in").alias("best_in"),
        F.array_sort(F.flatten(F.collect_list(
            F.when(~is_change & _has_addr(), F.col("outs"))))).alias("recipients"),
    )
    return flows.withColumn("net_sat", F.col("input_sat") - F.col("change_sat"))


def recipients_columns() -> list:
    """out_addrs and out_addr_csv from the recipients array."""
    out_addrs = F.col("recipients.addr_id")
    return [
        out_addrs.alias("out_addrs"),
        F.array_join(out_addrs.cast("array<string>"), ",").alias("out_addr_csv"),
    ]


def settled_flows(overview: DataFrame, blocks: DataFrame, inputs: DataFrame,
                  outputs: DataFrame) -> DataFrame:
    """``transaction_flows`` of the settled transactions (known, with a known
    block and both sides) with block_id, tx_date, year, month and day."""
    n_rows = inputs.count() + outputs.count()
    flows = transaction_flows(ledger_rows(inputs, outputs, overview, n_rows))
    flows = flows.where((F.col("n_in") > 0) & (F.col("n_out") > 0))
    known = known_transactions(by_transaction(overview, n_rows))
    return (flows.join(known.select("tx_id", "block_id"), "tx_id")
            .join(block_calendar(blocks), "block_id"))


def settle(overview: DataFrame, blocks: DataFrame, inputs: DataFrame,
           outputs: DataFrame, daily_prices: DataFrame, compat: bool = False) -> DataFrame:
    """Settled transactions: one row per tx_id that is in the overview, whose
    block is known and that has at least one input and one output row.

    ``daily_prices`` has one row per calendar day (tx_date, price) and covers
    every block date; it is a bounded calendar table (one row per day of the
    ledger), so it is broadcast. With ``compat`` the net amount nets change
    once per matching input and change pair and the dollar value truncates to
    whole coins.
    """
    txs = (settled_flows(overview, blocks, inputs, outputs)
           .join(F.broadcast(daily_prices.select("tx_date", "price")), "tx_date", "left"))
    net = F.col("net_sat_compat") if compat else F.col("net_sat")
    return txs.select(
        "tx_id", "block_id", "tx_date", "year", "month", "day",
        F.col("best_in.addr_id").alias("in_addr"),
        *recipients_columns(),
        net.alias("net_sat"),
        usd_value(net, F.col("price"), compat).alias("sum_usd"),
        "price",
    )


def dominant_input(inputs: DataFrame, overview: DataFrame) -> DataFrame:
    """Main sender of each transaction: the single largest input row, the
    lowest input_seq winning ties (not the address with the largest total)."""
    rows = distinct_inputs(inputs, overview)
    best = rows.groupBy("tx_id").agg(F.max(F.struct(
        F.col("value_sat"), (-F.col("input_seq")).alias("neg_seq"), F.col("addr_id"))).alias("b"))
    return best.select(
        "tx_id", F.col("b.addr_id").alias("in_addr"),
        (-F.col("b.neg_seq")).cast("int").alias("in_seq"),
        F.col("b.value_sat").alias("in_value_sat"))


def change_outputs(inputs: DataFrame, outputs: DataFrame, overview: DataFrame) -> DataFrame:
    """Outputs paying back to an address that funded the same transaction."""
    rows = ledger_rows(inputs, outputs, overview).where(_has_addr())
    ins = rows.where(_is_in()).select("tx_id", "addr_id").distinct()
    outs = rows.where(_is_out())
    return (outs.join(ins, ["tx_id", "addr_id"], "left_semi")
            .select("tx_id", F.col("seq").alias("output_seq"), "addr_id", "value_sat"))


def recipient_addresses(inputs: DataFrame, outputs: DataFrame, overview: DataFrame) -> DataFrame:
    """Recipients (non-change outputs with an address) of each transaction
    with both sides, in output order, repeats kept."""
    flows = transaction_flows(ledger_rows(inputs, outputs, overview))
    flows = flows.where((F.col("n_in") > 0) & (F.col("n_out") > 0))
    return flows.select(
        "tx_id", *recipients_columns(),
        F.size("recipients").cast("int").alias("n_recipients"),
        F.coalesce(F.aggregate("recipients", F.lit(0).cast("bigint"),
                               lambda acc, r: acc + r["value_sat"]), F.lit(0)).alias("recipient_sat"),
    )


def net_amount(inputs: DataFrame, outputs: DataFrame, overview: DataFrame,
               compat: bool = False) -> DataFrame:
    """Net amount of each transaction with both sides: inputs less change.

    By default each change output is subtracted once. With ``compat`` change
    is netted once per matching input and change pair, which can go negative.
    """
    flows = transaction_flows(ledger_rows(inputs, outputs, overview))
    flows = flows.where((F.col("n_in") > 0) & (F.col("n_out") > 0))
    if compat:
        return flows.select("tx_id", F.col("net_sat_compat").alias("net_sat"))
    return flows.select("tx_id", "input_sat", "change_sat", "net_sat")


def transaction_sides(inputs: DataFrame, outputs: DataFrame, overview: DataFrame) -> DataFrame:
    """Each transaction with both sides, its input and output rows as two
    arrays ordered by sequence number."""
    n_rows = inputs.count() + outputs.count()
    rows = ledger_rows(inputs, outputs, overview, n_rows)
    elem = F.struct(F.col("seq"), F.col("addr_id"), F.col("value_sat"))
    sides = rows.groupBy("tx_id").agg(
        F.array_sort(F.collect_list(F.when(_is_in(), elem))).alias("i"),
        F.array_sort(F.collect_list(F.when(_is_out(), elem))).alias("o"),
    ).where((F.size("i") > 0) & (F.size("o") > 0))
    in_t = "array<struct<input_seq:int,addr_id:bigint,value_sat:bigint>>"
    out_t = "array<struct<output_seq:int,addr_id:bigint,value_sat:bigint>>"
    known = known_transactions(by_transaction(overview, n_rows))
    return (sides.join(known.select("tx_id", "block_id"), "tx_id")
            .select("tx_id", "block_id", F.col("i").cast(in_t).alias("inputs"),
                    F.col("o").cast(out_t).alias("outputs")))


def unsettled_transactions(overview: DataFrame, blocks: DataFrame, inputs: DataFrame,
                           outputs: DataFrame) -> DataFrame:
    """Transactions that settlement drops, with the first reason that holds:
    no_overview, no_block, no_inputs (coinbases among them), no_outputs."""
    n_rows = inputs.count() + outputs.count()
    rows = ledger_rows(inputs, outputs, n_rows=n_rows)
    counts = rows.groupBy("tx_id").agg(
        F.count(F.when(_is_in(), 1)).alias("n_input_rows"),
        F.count(F.when(_is_out(), 1)).alias("n_output_rows"))
    known = known_transactions(by_transaction(overview, n_rows)).select("tx_id", "block_id", F.lit(True).alias("in_ov"))
    blocks_known = blocks.select("block_id").distinct().withColumn("has_block", F.lit(True))
    allt = (known.join(counts, "tx_id", "full_outer")
            .join(blocks_known, "block_id", "left"))
    n_in = F.coalesce(F.col("n_input_rows"), F.lit(0))
    n_out = F.coalesce(F.col("n_output_rows"), F.lit(0))
    reason = (F.when(F.col("in_ov").isNull(), "no_overview")
              .when(F.col("has_block").isNull(), "no_block")
              .when(n_in == 0, "no_inputs")
              .when(n_out == 0, "no_outputs"))
    return (allt.select("tx_id", "block_id", reason.alias("reason"),
                        n_in.alias("n_input_rows"), n_out.alias("n_output_rows"))
            .where(F.col("reason").isNotNull()))
