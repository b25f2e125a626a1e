"""Running totals within groups of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SLICE_BITS = 12


def running_total(df: DataFrame, group: str, order: Column, value: Column, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the rows before this one in its group.

    Rows of a group come in the order of ``order``, a non-negative long spread
    over 0 to 2**63 - 1, such as a hash. Each group is cut into slices of that
    range, so a group that holds most rows is still totalled by many tasks:
    slices are summed first, and only those sums are accumulated per group.
    Nulls form a group of their own. Rows that tie must be interchangeable.
    """
    df = df.withColumn("_order", order).withColumn("_value", value)
    df = df.withColumn("_slice", F.shiftright("_order", 63 - SLICE_BITS))
    sums = df.groupBy(F.col(group).alias("_g"), F.col("_slice").alias("_s")).agg(F.sum("_value").alias("_sum"))
    before = Window.partitionBy("_g").orderBy("_s").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select("_g", "_s", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_base"))
    within = Window.partitionBy(group, "_slice").orderBy("_order").rowsBetween(Window.unboundedPreceding, -1)
    return (
        df.withColumn("_part", F.coalesce(F.sum("_value").over(within), F.lit(0)))
        .join(sums, F.col(group).eqNullSafe(F.col("_g")) & (F.col("_slice") == F.col("_s")))
        .withColumn(name, F.col("_part") + F.col("_base"))
        .drop("_order", "_value", "_slice", "_part", "_g", "_s", "_sum", "_base")
    )


def spread(*columns) -> Column:
    """A non-negative hash of the columns, to order rows at random but repeatably."""
    return F.xxhash64(*columns).bitwiseAND(F.lit((1 << 63) - 1))
