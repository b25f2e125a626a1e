"""Packing tokenized documents into fixed-length sequences by cutting stock.

Whole sequences are cut off long documents first. What is left of each document
is a piece shorter than a sequence; their lengths, rounded up to a few hundred
classes, form a histogram. A linear program over patterns (which classes share a
sequence) is solved by column generation, with a knapsack that prices new
patterns. Its rounded solution says how often each pattern is used; the pieces
of each class are then ranked and dealt to the places of the patterns.
"""

from __future__ import annotations

import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from attendance.llm.running import running_total, spread
from attendance.llm.tokens import word_tokens
from attendance.sources.storage import checkpoint


def best_pattern(prices: np.ndarray, lengths: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """Unbounded knapsack: the counts per length that fit and are worth most."""
    worth = np.zeros(capacity + 1)
    pick = np.full(capacity + 1, -1)
    for room in range(1, capacity + 1):
        fits = np.searchsorted(lengths, room, "right")
        worth[room] = worth[room - 1]
        if fits:
            gains = worth[room - lengths[:fits]] + prices[:fits]
            top = int(np.argmax(gains))
            if gains[top] > worth[room] + 1e-12:
                worth[room], pick[room] = gains[top], top
    counts, room = np.zeros(len(lengths)), capacity
    while room > 0:
        if pick[room] < 0:
            room -= 1
        else:
            counts[pick[room]] += 1
            room -= lengths[pick[room]]
    return float(worth[capacity]), counts


def cutting_stock(demand: dict[int, int], capacity: int, tolerance: float = 1e-3) -> list[tuple[int, dict[int, int]]]:
    """Patterns (times used, {length: count}) that together hold every demanded item.

    Solves the linear program until its value is proven to lie within
    ``tolerance`` of the optimum, takes the whole part of each pattern, and packs
    the few items left by first fit, longest first.
    """
    lengths = np.array(sorted(x for x, n in demand.items() if n > 0))
    if not len(lengths):
        return []
    need = np.array([demand[int(x)] for x in lengths], float)
    basis = np.diag((capacity // lengths).astype(float))
    for _ in range(50 * len(lengths) + 200):
        prices = np.linalg.solve(basis.T, np.ones(len(lengths)))
        value, column = best_pattern(prices, lengths, capacity)
        if value <= 1 + tolerance:
            break
        use = np.maximum(np.linalg.solve(basis, need), 0)
        change = np.linalg.solve(basis, column)
        ratio = np.where(change > 1e-9, use / np.where(change > 1e-9, change, 1), np.inf)
        basis[:, int(np.argmin(ratio))] = column
    use = np.floor(np.maximum(np.linalg.solve(basis, need), 0) + 1e-9).astype(np.int64)
    left = need.astype(np.int64)
    found = []
    for times, column in zip(use, basis.T.astype(np.int64)):
        times = int(min([times, *(left[column > 0] // column[column > 0])]))
        if times > 0:
            left -= times * column
            found.append((times, {int(x): int(c) for x, c in zip(lengths, column) if c}))
    bins: list[tuple[int, Counter]] = []
    for x, n in zip(lengths[::-1].tolist(), left[::-1].tolist()):
        for _ in range(n):
            at = next((i for i, (room, _) in enumerate(bins) if room >= x), None)
            if at is None:
                bins.append((capacity, Counter()))
                at = len(bins) - 1
            room, items = bins[at]
            items[x] += 1
            bins[at] = (room - x, items)
    return found + [(1, dict(items)) for _, items in bins]


def token_pieces(docs: DataFrame, tokenizer_file: str, end_id: int, length: int, id_col: str, text_col: str, with_ids: bool) -> DataFrame:
    """Each document's ids with ``end_id`` after them, cut every ``length`` ids."""

    def cut(batches):
        encoder = word_tokens(tokenizer_file)
        for batch in batches:
            rows = []
            for i, ids in enumerate(encoder.encode(batch.column(1))):
                ids = np.append(ids, np.uint32(end_id)).astype("<u4")
                for at in range(0, len(ids), length):
                    part = ids[at : at + length]
                    rows.append((i, at, len(part), zlib.crc32(part), len(ids), part.tobytes() if with_ids else None))
            which, *columns = zip(*rows) if rows else [()] * 6
            kinds = [pa.int64()] * 4 + [pa.binary()]
            arrays = [batch.column(0).take(pa.array(which, pa.int64())), *(pa.array(c, k) for c, k in zip(columns, kinds))]
            arrays, names = (arrays, NAMES) if with_ids else (arrays[:-1], NAMES[:-1])
            yield pa.RecordBatch.from_arrays(arrays, names)

    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = f"id {docs.schema['id'].dataType.simpleString()}, start long, length long, ids_crc32 long, doc_tokens long"
    return docs.mapInArrow(cut, schema + (", ids binary" if with_ids else ""))


NAMES = ["id", "start", "length", "ids_crc32", "doc_tokens", "ids"]


def pack(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int = 2,
    length: int = 4096,
    step: int = 16,
    id_col: str = "doc_id",
    text_col: str = "text",
    with_ids: bool = False,
) -> DataFrame:
    """Pack every document into sequences of at most ``length`` tokens.

    Returns one row per piece of a document: id, start (its document's ids
    before it), length, ids_crc32 (of the ids as little-endian 32-bit numbers),
    doc_tokens, sequence_id and offset within that sequence, gapless from 0;
    ``with_ids`` adds the ids themselves as bytes. A null or empty text is a
    document of ``end_id`` alone. Repeated rows are packed each, null ids too;
    an empty table gives an empty result; other columns are ignored. ``step`` is
    the width of the length classes: smaller ones pad less and take longer to
    solve. ``length`` must be a multiple of it.
    """
    spark = docs.sparkSession
    pieces = token_pieces(docs, tokenizer_file, end_id, length, id_col, text_col, with_ids)
    pieces = checkpoint(pieces.withColumn("size", F.expr(f"cast((length + {step - 1}) div {step} as int)")))
    demand = {r["size"]: r["count"] for r in pieces.groupBy("size").count().collect()}

    places, base = [], 0
    dealt: Counter = Counter()
    for times, items in cutting_stock(demand, length // step):
        at = 0
        for size, count in items.items():
            places.append((size, dealt[size], dealt[size] + times * count, base, times, at))
            dealt[size] += times * count
            at += count
        base += times
    places = spark.createDataFrame(places, "of int, low long, high long, base long, times long, at int")

    order = spread("id", "start", "ids_crc32")
    ranked = running_total(pieces, "size", order, F.lit(1), "rank")
    here = (F.col("size") == F.col("of")) & (F.col("rank") >= F.col("low")) & (F.col("rank") < F.col("high"))
    dealt_out = ranked.join(F.broadcast(places), here).select(
        *pieces.columns,
        F.expr("base + (rank - low) % times").alias("sequence_id"),
        F.expr("at + (rank - low) div times").alias("place"),
    )
    before = Window.partitionBy("sequence_id").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    return dealt_out.withColumn("offset", F.coalesce(F.sum("length").over(before), F.lit(0))).select(
        F.col("id").alias(id_col), "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", *(["ids"] if with_ids else [])
    )
