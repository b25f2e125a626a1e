"""Decision cutoff stored as a one-row table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def load_cutoff(cutoff: DataFrame, index: int = 0) -> DataFrame:
    """One row ``corte`` taken from the row whose ``_c0`` is ``index``.

    The result stays a one-row DataFrame so that it can be cross-joined (as a
    broadcast) onto scores without collecting. ``require_cutoff`` fails
    clearly when the row is missing.
    """
    return cutoff.filter(F.col("_c0") == index).select(F.col("corte").cast("double").alias("corte"))


def require_cutoff(cutoff: DataFrame, index: int = 0) -> float:
    """The cutoff as a number; raises when the indexed row is absent."""
    rows = load_cutoff(cutoff, index).limit(2).collect()
    if len(rows) != 1:
        raise ValueError(f"score cutoff table has {len(rows)} rows with _c0 = {index}; expected exactly one")
    return float(rows[0]["corte"])
