"""How far two sets of rows differ, column by column."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from attendance.operators.running import running_totals
from attendance.sources.storage import written


def _counts(train: DataFrame, now: DataFrame, columns: Sequence[str], as_type: str) -> DataFrame:
    """(feature, value, train, now): rows of either side per value, null included."""
    sides = []
    for rows, on_train in ((train, 1), (now, 0)):
        long = rows.select(*[F.col(c).cast(as_type).alias(c) for c in columns]).unpivot([], list(columns), "feature", "value")
        sides.append(long.select("feature", "value", F.lit(on_train).alias("train"), F.lit(1 - on_train).alias("now")))
    return sides[0].unionByName(sides[1]).groupBy("feature", "value").agg(
        F.sum("train").alias("train"), F.sum("now").alias("now")
    )


def _sizes(counts: DataFrame) -> DataFrame:
    """Per feature: rows with and without a value, on either side."""
    has = F.col("value").isNotNull()
    return counts.groupBy("feature").agg(
        *[F.sum(F.when(has, F.col(c)).otherwise(0)).alias(f"n_{c}") for c in ("train", "now")],
        *[F.sum(F.when(has, 0).otherwise(F.col(c))).alias(f"nulls_{c}") for c in ("train", "now")],
    )


def _gap():
    return F.abs(F.col("train") / F.col("n_train") - F.col("now") / F.col("n_now"))


def feature_drift(train: DataFrame, now: DataFrame, categories: Sequence[str], numbers: Sequence[str]) -> DataFrame:
    """One row per column: values and share of nulls on either side, and a distance
    from 0 (alike) to 1.

    For ``categories`` the distance is half the summed difference of the values'
    shares, for ``numbers`` the largest gap between the two distribution functions.
    Without a value on one side it is null. All of it follows from the counts per value,
    which are kept in the shared folder, so that the rows are read for them alone."""
    as_values = written(_counts(train, now, categories, "string"), "value_counts")
    as_numbers = written(_counts(train, now, numbers, "double"), "number_counts")
    sizes = _sizes(as_values).unionByName(_sizes(as_numbers))
    known = as_values.filter(F.col("value").isNotNull()).join(F.broadcast(sizes), "feature")
    half = known.filter("n_train > 0 and n_now > 0").groupBy("feature").agg((F.sum(_gap()) / 2).alias("distance"))
    steps = running_totals(as_numbers.filter(F.col("value").isNotNull()), F.col("feature"), F.col("value"), ("train", "now"))
    widest = (
        steps.join(F.broadcast(sizes), "feature")
        .filter("n_train > 0 and n_now > 0")
        .groupBy("feature")
        .agg(F.max(_gap()).alias("distance"))
    )
    names = train.sparkSession.createDataFrame([(c,) for c in (*categories, *numbers)], "feature string")
    rows = names.join(sizes, "feature", "left").join(half.unionByName(widest), "feature", "left")
    filled = {c: F.coalesce(c, F.lit(0)).cast("long") for c in ("n_train", "n_now", "nulls_train", "nulls_now")}
    rows = rows.withColumns(filled)

    def null_share(side: str):
        return F.try_divide(F.col(f"nulls_{side}"), F.col(f"n_{side}") + F.col(f"nulls_{side}"))

    return rows.select(
        "feature", "n_train", "n_now", null_share("train").alias("null_train"), null_share("now").alias("null_now"),
        F.when(F.col("distance") > 1, 1.0).otherwise(F.col("distance")).alias("distance"),  # rounding
    )
