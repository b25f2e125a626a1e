"""Numbering rows within groups, newest first, whatever a group's size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rank_within_groups(df: DataFrame, group: str, newest: str, order: Sequence[Column], out: str) -> DataFrame:
    """Add ``out``: each row's place in its ``group`` by ``newest`` descending,
    then by ``order``; together they must order the rows of a group fully.

    Rows are numbered within one value of ``newest`` (a day of a patient), and the
    group's rows of newer values are added from a table of counts. A group that
    holds a large share of all rows is thus spread over as many tasks as it has
    days, and only its counts per day come together.
    """
    counts = df.groupBy(F.col(group).alias("_group"), F.col(newest).alias("_day")).agg(F.count(F.lit(1)).alias("_rows"))
    newer = Window.partitionBy("_group").orderBy(F.desc("_day")).rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select("_group", "_day", F.coalesce(F.sum("_rows").over(newer), F.lit(0)).alias("_newer"))
    within = Window.partitionBy(group, newest).orderBy(*(order or [F.lit(0)]))
    same = F.col(group).eqNullSafe(F.col("_group")) & F.col(newest).eqNullSafe(F.col("_day"))
    numbered = df.withColumn("_place", F.row_number().over(within)).join(counts, same)
    return numbered.withColumn(out, (F.col("_place") + F.col("_newer")).cast("int")).drop("_place", "_newer", "_group", "_day")
