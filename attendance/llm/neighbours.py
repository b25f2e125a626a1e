"""Nearest neighbours by inner product, through randomly rotated one-bit codes.

Every vector is rotated by one random rotation and kept as the signs of its
components, with a scalar that corrects the estimate and one that bounds its
error. A block of queries meets a block of codes at once, twice: first the
likeliest vectors of each block are measured exactly, which sets a bar for each
query; then every vector whose upper bound reaches that bar is.
"""

from __future__ import annotations

from typing import Any

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from attendance.sources.storage import checkpoint

BLOCK = 4096
QUERY_BLOCK = 1024
CERTAINTY = 2.5


def rotation(dimension: int) -> np.ndarray:
    """The random rotation that all codes of a dimension share."""
    q, r = np.linalg.qr(np.random.default_rng(dimension).standard_normal((dimension, dimension)))
    return q * np.sign(np.diag(r))


def encode(vectors: np.ndarray, turn: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Packed signs, correction and error scale of each vector.

    With x the code as a unit vector, <v, q> is estimated by <x, Rq> times
    |v| / <v/|v|, x>; the error grows with the part of v outside x.
    """
    dimension = vectors.shape[1]
    turned = vectors @ turn
    size = np.linalg.norm(vectors, axis=1)
    share = np.abs(turned / size[:, None]).sum(1) / np.sqrt(dimension)
    spread = np.sqrt(np.maximum(0, 1 - share**2)) / share / np.sqrt(max(1, dimension - 1))
    return np.packbits(turned > 0, axis=1), size / share, size * spread * CERTAINTY


def estimates(queries, query_ids, ids, codes, scale, turn) -> np.ndarray:
    """Estimated inner products of queries and codes; -inf for a query's own id."""
    dimension = queries.shape[1]
    signs = np.unpackbits(codes, axis=1, count=dimension).astype(np.float32) * 2 - 1
    turned = (queries @ turn).astype(np.float32) / np.float32(np.sqrt(dimension))
    about = (turned @ signs.T) * scale.astype(np.float32)
    about[query_ids[:, None] == ids[None, :]] = -np.inf
    return about


def likeliest(about, queries, vectors, k: int):
    """Exact scores of the k vectors that look best to each query: (query row, vector row, score)."""
    keep = min(k, about.shape[1])
    column = np.argpartition(about, about.shape[1] - keep, axis=1)[:, about.shape[1] - keep :]
    row = np.repeat(np.arange(len(queries)), keep)
    seen = np.isfinite(np.take_along_axis(about, column, 1)).ravel()
    row, column = row[seen], column.ravel()[seen]
    return row, column, np.einsum("ij,ij->i", queries[row], vectors[column])


def above(about, queries, vectors, error, bars):
    """Every vector that reaches its query's bar: (query row, vector row, score).

    Vectors whose upper bound stays below the bar are not measured.
    """
    slack = error.astype(np.float32)
    rows, columns = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for i, (query, size, bar) in enumerate(zip(queries, np.linalg.norm(queries, axis=1), bars - 1e-6)):
        maybe = np.flatnonzero((about[i] + slack * np.float32(size) >= bar - 1e-6) & (about[i] > -np.inf))
        maybe = maybe[vectors[maybe] @ query >= bar]
        rows.append(np.full(len(maybe), i))
        columns.append(maybe)
    row, column = np.concatenate(rows), np.concatenate(columns)
    # equal vectors must score alike, which a matrix product does not promise
    return row, column, np.einsum("ij,ij->i", queries[row], vectors[column])


def nearest(
    vectors: DataFrame, every: int = 20, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """The k vectors of largest inner product for each query.

    Queries are the rows whose id is divisible by ``every``; candidates are all
    rows but the query's own id. Returns query_id, rank (from 1), vec_id and
    score, nearest first, ties to the smaller id. Vectors that are null, zero, of
    another length than the longest, or hold null or non-finite components take
    no part, nor do null ids; repeated rows take part once; an empty table gives
    an empty result. Error bounds hold with near certainty, so results are those
    of an exhaustive search but for rare misses.
    """
    component = F.col("vector")
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    whole = F.forall(component, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = rows.where(F.col("id").isNotNull() & whole & F.exists(component, lambda x: x != 0))
    facts = rows.agg(F.max(F.size("vector")).alias("d"), F.sum(F.when(F.col("id") % every == 0, 1)).alias("q"), F.count("*").alias("n")).first()
    dimension, groups, parts = facts.d or 1, -(-(facts.q or 1) // QUERY_BLOCK), -(-max(1, facts.n) // BLOCK)
    rows = rows.where(F.size("vector") == dimension).dropDuplicates(["id"])
    turn = rotation(dimension)

    def gather(key: tuple[Any, ...], pdf: pd.DataFrame) -> pd.DataFrame:
        found = np.stack(pdf["vector"].to_numpy())
        codes, scale, error = encode(found, turn)
        values = [key[0], *(np.ascontiguousarray(x).tobytes() for x in (pdf["id"].to_numpy(np.int64), found, codes, scale, error))]
        return pd.DataFrame([values], columns=["part", "ids", "vectors", "codes", "scale", "error"])

    def part(count):
        return F.pmod(F.xxhash64("id"), F.lit(count)).alias("part")

    schema = "part long, ids binary, vectors binary, codes binary, scale binary, error binary"
    blocks = checkpoint(rows.select(part(parts), "id", "vector").groupBy("part").applyInPandas(gather, schema).drop("part"))
    met = blocks.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(groups - 1)).cast("array<long>")))
    queries = rows.where(F.col("id") % every == 0).select(part(groups), "id", "vector")

    def group(key: tuple[Any, ...], pdf: pd.DataFrame) -> pd.DataFrame:
        values = [pdf["id"].to_numpy(np.int64), np.stack(pdf["vector"].to_numpy()), pdf["bar"].to_numpy(float)]
        return pd.DataFrame([[key[0], *(x.tobytes() for x in values)]], columns=["part", "query_ids", "queries", "bars"])

    def scores(wanted: DataFrame, exhaustive: bool) -> DataFrame:
        def search(batches):
            for batch in batches:
                for r in batch.to_pylist():
                    ids, query_ids = np.frombuffer(r["ids"], np.int64), np.frombuffer(r["query_ids"], np.int64)
                    data, asked = (np.frombuffer(r[c]).reshape(-1, dimension) for c in ("vectors", "queries"))
                    codes = np.frombuffer(r["codes"], np.uint8).reshape(len(ids), -1)
                    about = estimates(asked, query_ids, ids, codes, np.frombuffer(r["scale"]), turn)
                    if exhaustive:
                        row, column, score = above(about, asked, data, np.frombuffer(r["error"]), np.frombuffer(r["bars"]))
                    else:
                        row, column, score = likeliest(about, asked, data, k)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(query_ids[row]), pa.array(ids[column]), pa.array(score)], ["query_id", "vec_id", "score"]
                    )

        asked = wanted.groupBy("part").applyInPandas(group, "part long, query_ids binary, queries binary, bars binary")
        return best(met.join(asked, "part").drop("part").mapInArrow(search, "query_id long, vec_id long, score double"))

    def best(found: DataFrame) -> DataFrame:
        order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    # no vector below the k-th best of those measured first can be among the k best
    first = checkpoint(scores(queries.withColumn("bar", F.lit(0.0)), exhaustive=False))
    bars = first.where(F.col("rank") == k).select(F.col("query_id").alias("id"), F.col("score").alias("bar"))
    barred = queries.join(bars, "id", "left").withColumn("bar", F.coalesce("bar", F.lit(float("-inf"))))
    # those measured first stay in, also where their error bound failed
    both = first.unionByName(scores(barred, exhaustive=True)).drop("rank").dropDuplicates(["query_id", "vec_id"])
    return best(both).select("query_id", "rank", "vec_id", "score")
