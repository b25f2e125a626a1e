"""Fixed-size tables of counts, added up over all partitions of a DataFrame.

A table has the same number of cells whatever the input, so it can be sent to
every task. Tasks count into an array of their own; Spark adds the arrays up in
pieces, so that neither a task nor the driver holds more than one table.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import Any, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

PIECES = 16
FILTER_CELLS = 1 << 20


def bucket_counts(df: DataFrame, cells_of: Callable[[pa.RecordBatch], Iterator[np.ndarray]], size: int) -> np.ndarray:
    """Count how often each cell number from 0 to ``size`` - 1 occurs.

    ``cells_of`` gives arrays of cell numbers for a batch of ``df``. An empty
    input gives zeros.
    """

    def count(batches):
        table = np.zeros(size, np.int64)
        for batch in batches:
            for cells in cells_of(batch):
                table += np.bincount(cells, minlength=size)
        if table.any():
            parts = np.array_split(table, PIECES)
            sizes = [p.nbytes for p in parts]
            yield pa.RecordBatch.from_pydict(
                {
                    "piece": pa.array(range(PIECES), pa.int32()),
                    "size": pa.array(sizes, pa.int64()),
                    "counts": pa.array([pa.compress(p.tobytes(), "lz4", asbytes=True) for p in parts], pa.binary()),
                }
            )

    def add(key: tuple[Any, ...], parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = 0
        for part in parts:
            for counts, size in zip(part["counts"], part["size"]):
                total = total + np.frombuffer(pa.decompress(counts, size, "lz4"), np.int64)
        yield pd.DataFrame({"piece": [key[0]], "counts": [total.tobytes()]})

    packed = df.mapInArrow(count, "piece int, size long, counts binary")
    rows = packed.groupBy("piece").applyInPandas(add, "piece int, counts binary").collect()
    found = {r.piece: np.frombuffer(r.counts, np.int64) for r in rows}
    return np.concatenate([found[i] for i in range(PIECES)]) if found else np.zeros(size, np.int64)


class KeyFilter:
    """Which 64-bit keys may occur in a table: none that do are missed.

    Its size is fixed, so it lets more other keys through the more keys there
    are; an exact join has to follow.
    """

    def __init__(self, keys: DataFrame):
        def cells(batch):
            yield self.cell(batch.column(0).to_numpy())

        self.bits = np.packbits(bucket_counts(keys, cells, FILTER_CELLS) > 0)

    @staticmethod
    def cell(keys: np.ndarray) -> np.ndarray:
        return keys.astype(np.int64) & (FILTER_CELLS - 1)

    def rows(self, df: DataFrame, key: str) -> DataFrame:
        """The rows of ``df`` whose long column ``key`` may be in the table."""
        return self.split(df, key)[0]

    def split(self, df: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
        """The rows whose ``key`` may be in the table, and those whose cannot."""

        @F.pandas_udf(BooleanType())
        def maybe(keys: pd.Series) -> pd.Series:
            return keys.notna() & self(keys.fillna(0).to_numpy())

        return df.where(maybe(F.col(key))), df.where(~maybe(F.col(key)))

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        cell = self.cell(keys)
        return (self.bits[cell >> 3] & (128 >> (cell & 7)).astype(np.uint8)) > 0
