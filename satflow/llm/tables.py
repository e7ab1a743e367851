"""Reading corpus tables and walking sorted groups inside tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet dataset ``name`` of ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def texts_of(batch: pd.Series) -> list[str]:
    """The column's texts, a null as the empty text."""
    return [t if isinstance(t, str) else "" for t in batch]


def text_runs(texts: list[str], characters: int) -> Iterator[tuple[int, int]]:
    """Bounds of runs of texts with about ``characters`` each."""
    begin, size = 0, 0
    for k, text in enumerate(texts, 1):
        size += len(text)
        if size >= characters or k == len(texts):
            yield begin, k
            begin, size = k, 0


def sorted_groups(batches: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[pd.DataFrame]:
    """Whole groups of rows with equal ``keys`` from a partition sorted by
    them, also where a group spans several batches."""
    rest: pd.DataFrame | None = None
    for batch in batches:
        if rest is not None:
            batch = pd.concat([rest, batch], ignore_index=True)
        if batch.empty:
            continue
        values = batch[keys].to_numpy()
        cuts = np.flatnonzero((values[1:] != values[:-1]).any(axis=1)) + 1
        start = 0
        for cut in cuts:
            yield batch.iloc[start:cut]
            start = cut
        rest = batch.iloc[start:]
    if rest is not None and len(rest):
        yield rest
