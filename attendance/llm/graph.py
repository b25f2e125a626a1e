"""Connected components of a link table, computed by joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from attendance.sources.storage import checkpoint


def components(links: DataFrame) -> DataFrame:
    """Label every node of ``links`` (a long, b long) with its component.

    Returns (node, component): one row per node that has a link, where
    ``component`` is the smallest node it can reach. An empty table gives an
    empty result; nulls take no part; repeated links and loops do no harm.

    Each pass hangs every node's larger neighbours, then its smaller ones, on
    the smallest node in sight, which halves the depth of long chains. Edges
    stay in Spark; the driver sees only two totals per pass.
    """
    edges = checkpoint(
        links.where("a is not null and b is not null and a <> b")
        .select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
        .distinct()
    )
    before = None
    while True:
        both = edges.union(edges.select("v", "u"))
        low = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.join(low, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        low = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(low, "u")
        small = small.select(F.col("v").alias("u"), F.col("m").alias("v")).union(low.select("u", "m"))
        edges = checkpoint(small.where("u <> v").distinct())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
        edges.select("v", "v").distinct()
    )
