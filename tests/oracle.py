"""Compare a Spark result with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import pandas as pd

LEDGER_TABLES = ["blocks", "tx_overview", "tx_inputs", "tx_outputs", "price_book", "address_tags", "feed_inputs",
                 "feed_outputs"]


def duck(ledger_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in LEDGER_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(ledger_dir, t)}.parquet')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v.asDict().values())
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, datetime.date):
        return datetime.datetime(v.year, v.month, v.day)
    return v


def _close(a, b, rel=1e-9):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    if isinstance(a, float) or isinstance(b, float):
        try:
            return abs(float(a) - float(b)) <= rel * max(1.0, abs(float(a)), abs(float(b)))
        except (TypeError, ValueError):
            return False
    return a == b


def assert_same(spark_df, expected: pd.DataFrame, key: list[str], rel: float = 1e-9) -> None:
    """Rows of ``spark_df`` equal ``expected`` by ``key``, floats within ``rel``."""
    cols = list(spark_df.columns)
    got = [tuple(_norm(r[c]) for c in cols) for r in spark_df.collect()]
    exp = [tuple(_norm(v) for v in row) for row in expected[cols].itertuples(index=False)]
    ki = [cols.index(k) for k in key]
    g = {tuple(r[i] for i in ki): r for r in got}
    e = {tuple(r[i] for i in ki): r for r in exp}
    assert len(g) == len(got), "repeated keys in the result"
    assert set(g) == set(e), f"keys differ: {len(set(g) - set(e))} extra, {len(set(e) - set(g))} missing"
    bad = [(k, g[k], e[k]) for k in e if not _close(g[k], e[k], rel)]
    assert not bad, f"{len(bad)} rows differ, e.g. {bad[:3]} (columns {cols})"
