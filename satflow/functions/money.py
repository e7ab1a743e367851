"""Satoshis to dollars."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SAT_PER_COIN = 100000000

# Dollar price per coin used for days before the price book starts.
DEFAULT_PRICE = 0.049510


def whole_coins(net_sat: Column) -> Column:
    """Satoshis truncated toward zero to whole coins (a ``div``, not a floor:
    -1.5 coins is -1)."""
    return ((net_sat - net_sat % F.lit(SAT_PER_COIN)) / F.lit(SAT_PER_COIN)).cast("bigint")


def usd_value(net_sat: Column, price: Column, compat: bool = False) -> Column:
    """Dollar value of a satoshi amount at a price per coin.

    By default the fraction of a coin is kept: ``net_sat / 1e8 * price``.
    With ``compat`` the amount is first truncated toward zero to whole coins,
    so less than one coin is worth 0 and negative amounts stay negative.
    """
    if compat:
        return whole_coins(net_sat).cast("double") * price
    return net_sat / F.lit(SAT_PER_COIN) * price
