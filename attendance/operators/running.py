"""Running totals over one long order, spread over tasks.

A window over all rows would put them into a single task. Rows are dealt into
ranges of the order instead: each range is summed, the few ranges are accumulated,
and a window runs within each range only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RANGES = 256


def running_totals(rows: DataFrame, group: Column, order: Column, sums, ranges: int = RANGES) -> DataFrame:
    """``rows`` with each column of ``sums`` replaced by its total over the rows of the
    same ``group`` up to and including that row in ascending ``order``.

    ``order`` is a number, not null, that differs between the rows of a group."""
    rows = rows.withColumns({"_group": group, "_order": order.cast("double")})
    cuts = F.percentile_approx("_order", [i / ranges for i in range(1, ranges)], 10 * ranges)
    bounds = rows.groupBy("_group").agg(cuts.alias("_cuts"))
    place = F.size(F.filter("_cuts", lambda c: c < F.col("_order")))
    dealt = rows.join(F.broadcast(bounds), "_group").withColumn("_range", place).drop("_cuts")
    earlier = Window.partitionBy("_group").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    before = (
        dealt.groupBy("_group", "_range")
        .agg(*[F.sum(c).alias(f"_{c}") for c in sums])
        .select("_group", "_range", *[F.coalesce(F.sum(f"_{c}").over(earlier), F.lit(0)).alias(f"_{c}") for c in sums])
    )
    within = Window.partitionBy("_group", "_range").orderBy("_order").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        dealt.join(F.broadcast(before), ["_group", "_range"])
        .withColumns({c: F.sum(c).over(within) + F.col(f"_{c}") for c in sums})
        .drop("_group", "_range", "_order", *[f"_{c}" for c in sums])
    )
