"""Mixing sources to target weights with a low-discrepancy schedule.

Every source is shuffled and cut into blocks of equal words. Slot i of the
schedule takes the i-th golden-ratio point; cumulative weights map it to a
source, and the slot's rank within that source names the block to read. Any
stretch of the schedule therefore holds the sources in nearly their target
shares. A source whose target exceeds its size is read again from its start.
"""

from __future__ import annotations

import itertools
import re

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from attendance.llm.running import running_total, spread

WORDS = r"[^\x20\x09-\x0D]+"
GOLDEN = 0x9E3779B97F4A7C15


def targets(sizes: dict, weights: dict, repeats: int = 3) -> dict:
    """Words to take from each source: all words shared by weight, none above
    ``repeats`` times its size; what goes beyond is shared again by weight."""
    left, open_, found = float(sum(sizes.values())), dict(weights), {}
    while open_:
        unit = left / sum(open_.values())
        full = [s for s, w in open_.items() if w * unit > repeats * sizes[s]]
        if not full:
            return found | {s: w * unit for s, w in open_.items()}
        for s in full:
            found[s] = float(repeats * sizes[s])
            left -= found[s]
            del open_[s]
    return found


def cycling_weights(sources) -> dict:
    """Weights 1, 2, 3, repeating, over the sources by code point, null last."""
    ordered = sorted(sources, key=lambda s: (s is None, s or ""))
    return {s: i % 3 + 1 for i, s in enumerate(ordered)}


def sized(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add _size, the number of words of each text (null: 0)."""
    return docs.withColumn("_size", F.coalesce(F.regexp_count(text_col, F.lit(WORDS)), F.lit(0)).cast("long"))


def mix_sources(
    docs: DataFrame, weights=cycling_weights, id_col: str = "doc_id", source_col: str = "source", repeats: int = 3, block: int = 64
) -> DataFrame:
    """Decide how many words of each document a mix takes.

    ``weights`` maps the list of sources to weights. Returns one row per input
    row: id, size, source_size, target (its source's, in words) and taken (words
    of it in the mix, repeats counted, at most ``repeats`` times its size). A
    document taken in part gives its first words. Null sources form a source of
    their own; documents without words take part with 0; repeated rows count
    each; an empty table gives an empty result. Sources are few: their totals,
    one row each, are held by the driver.
    """
    spark = docs.sparkSession
    rows = sized(docs).select(F.col(id_col).alias("_id"), F.col(source_col).cast("string").alias("_source"), "_size")
    sizes = {r._source: r.n for r in rows.groupBy("_source").agg(F.sum("_size").alias("n")).collect()}
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    goal = targets(sizes, weights(order), repeats) if sum(sizes.values()) else dict.fromkeys(order, 0.0)
    blocks = {s: -(-sizes[s] // block) for s in order}
    quota = {s: min(repeats * blocks[s], round(goal[s] * blocks[s] / sizes[s])) if sizes[s] else 0 for s in order}

    facts = spark.createDataFrame(
        [(i, s, sizes[s], float(goal[s]), blocks[s]) for i, s in enumerate(order)],
        "_n int, _name string, source_size long, target double, _blocks long",
    )
    rows = rows.join(F.broadcast(facts), F.col("_source").eqNullSafe(F.col("_name"))).drop("_source", "_name")
    placed = running_total(rows.where("_size > 0"), "_n", spread("_id", "_size", F.lit(7)), F.col("_size"), "_start")

    first = F.expr("((_start + 1) * _blocks - 1) div source_size")
    last = F.expr("((_start + _size) * _blocks - 1) div source_size")
    pieces = placed.withColumn("_block", F.explode(F.sequence(first, last)))
    # block b holds the source's words from ceil(b * size / blocks) on
    begin = "((_block) * source_size + _blocks - 1) div _blocks"
    end = "((_block + 1) * source_size + _blocks - 1) div _blocks"
    pieces = pieces.withColumn("_words", F.expr(f"least({end}, _start + _size) - greatest({begin}, _start)")).where("_words > 0")

    slots = schedule(spark, [quota[s] for s in order])
    uses = slots.join(F.broadcast(facts.select("_n", "_blocks")), "_n").select("_n", F.expr("_rank % _blocks").alias("_block"))
    uses = uses.groupBy("_n", "_block").agg(F.count("*").alias("_uses"))
    keys = ["_n", "_start", "_id", "_size", "source_size", "target"]
    taken = pieces.join(uses, ["_n", "_block"], "left").groupBy(*keys).agg(F.coalesce(F.sum(F.expr("_words * _uses")), F.lit(0)).alias("taken"))
    empty = rows.where("_size = 0").withColumn("taken", F.lit(0).cast("long"))
    columns = [F.col("_id").alias(id_col), F.col("_size").alias("size"), "source_size", "target", "taken"]
    return taken.select(*columns).union(empty.select(*columns))


def schedule(spark, quotas: list[int]) -> DataFrame:
    """Slots (_slot, _n, _rank) that read ``quotas[n]`` blocks of each source n.

    Golden-ratio points come within a few slots of each quota; ranks beyond a
    quota are left out, and missing ones follow at the end.
    """
    total = sum(quotas)
    edges = np.cumsum(quotas) / max(1, total)

    def point(batches):
        for batch in batches:
            slot = batch.column(0).to_numpy()
            at = (slot.astype(np.uint64) * np.uint64(GOLDEN) >> np.uint64(11)) / float(1 << 53)
            n = np.minimum(np.searchsorted(edges, at, "right"), len(edges) - 1)
            yield pa.RecordBatch.from_arrays([pa.array(slot), pa.array(n, pa.int32())], ["_slot", "_n"])

    points = spark.range(total).mapInArrow(point, "_slot long, _n int")
    step = max(1, ((1 << 63) - 1) // max(1, total))
    ranked = running_total(points, "_n", F.col("_slot") * F.lit(step), F.lit(1), "_rank")
    limits = spark.createDataFrame(list(enumerate(quotas)), "_n int, _quota long")
    had = limits.join(points.groupBy("_n").agg(F.count("*").alias("_had")), "_n", "left").fillna(0, ["_had"])
    missing = had.where("_had < _quota").select("_n", F.explode(F.expr("sequence(_had, _quota - 1)")).alias("_rank"))
    kept = ranked.join(F.broadcast(limits), "_n").where("_rank < _quota").select("_slot", "_n", "_rank")
    return kept.union(missing.select((F.lit(total) + F.col("_rank")).alias("_slot"), "_n", "_rank"))


def mixed_documents(docs: DataFrame, weights=cycling_weights, repeats: int = 3) -> DataFrame:
    """The documents of the mix, with the columns of ``docs``.

    A document taken more than once has a row for each time; one taken in part
    keeps its first words. Documents without words are kept as they are. Rows
    that share an id are all taken as often as the most taken of them.
    """
    taken = mix_sources(docs, weights, repeats=repeats).groupBy("doc_id").agg(F.max("size").alias("size"), F.max("taken").alias("taken"))
    times = "transform(sequence(1L, (taken + size - 1) div size), k -> if(k * size <= taken, 0L, taken % size))"
    copies = taken.where("taken > 0 or size = 0").select(
        F.col("doc_id").alias("id"), F.explode(F.expr(f"if(size = 0, array(0L), {times})")).alias("words")
    )
    rows = docs.select(F.struct(*docs.columns).alias("row")).join(copies, F.col("row.doc_id").eqNullSafe(F.col("id")))
    part = first_words(F.when(F.col("words") > 0, F.col("row.text")), F.col("words"))
    cut = F.col("row").withField("text", part)
    if "n_chars" in docs.columns:
        cut = cut.withField("n_chars", F.length(part).cast(docs.schema["n_chars"].dataType))
    whole = rows.where("words = 0").select("row.*")
    return whole.union(rows.where("words > 0").select(cut.alias("row")).select("row.*"))


@F.pandas_udf(StringType())
def first_words(texts: pd.Series, counts: pd.Series) -> pd.Series:
    """The texts up to the end of their first so many words."""

    def cut(text, count):
        word = next(itertools.islice(re.finditer(WORDS, text), int(count) - 1, None), None) if text else None
        return text[: word.end()] if word else text

    return pd.Series([cut(t, n) for t, n in zip(texts, counts)], dtype=object)
