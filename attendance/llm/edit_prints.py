"""Fingerprints that keep edit distance: texts a few edits apart get fingerprints
that differ in few places.

All texts are read by the same random walk: at step j the walk notes the
character under it, then stays or moves on by a coin that depends only on j and
that character. After an edit, two walks soon fall into step again, so edit
distance becomes Hamming distance between the notes. The fingerprint keeps the
notes of fixed random steps, equally many for every doubling of the walk.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from attendance.sources.storage import checkpoint

SAMPLES = 64
_FIRST = 6  # walks up to 2**6 steps are noted in full
_COINS = np.random.default_rng(17).integers(0, 2, (1 << 12, 256), np.uint8)


def noted_steps(upto: int) -> np.ndarray:
    """The steps whose notes are kept, in order, below ``upto``."""
    steps = [np.arange(1 << _FIRST)]
    for octave in range(_FIRST, max(_FIRST, int(upto).bit_length())):
        chosen = np.random.default_rng(octave).choice(1 << octave, SAMPLES, replace=False)
        steps.append(np.sort(chosen) + (1 << octave))
    steps = np.concatenate(steps)
    return steps[steps < upto]


def walks(texts: list[np.ndarray]) -> list[bytes]:
    """Notes of every text's walk at the noted steps, until its walk ends.

    ``texts`` are code points hashed to 1 to 255. All texts walk together, the
    longest first, so that those still walking are always the first rows.
    """
    size = np.array([len(t) for t in texts], np.int64)
    order = np.argsort(-size, kind="stable")
    size = size[order]
    begin = np.concatenate([[0], np.cumsum(size)])[:-1]
    data = np.concatenate([*(texts[i] for i in order), np.zeros(1, np.uint8)])
    at, end = begin.copy(), begin + size
    who = np.arange(len(texts))[size > 0]
    at, end = at[: len(who)], end[: len(who)]
    steps = noted_steps(4 * int(size.max(initial=0)) + 4096)
    notes = np.zeros((len(texts), len(steps)), np.uint8)
    length = np.zeros(len(texts), np.int64)
    step = next_note = 0
    while len(who):
        # no walk can end sooner than its rest is long
        for _ in range(max(1, int((end - at).min()))):
            seen = data[at]
            if next_note < len(steps) and steps[next_note] == step:
                notes[who, next_note] = seen
                next_note += 1
            at += _COINS[step & 4095][seen]
            step += 1
        live = at < end
        if not live.all():
            length[who[~live]] = step
            who, at, end = who[live], at[live], end[live]
    out: list[bytes] = [b""] * len(texts)
    for row, i in enumerate(order):
        out[i] = notes[row, : np.searchsorted(steps, length[row])].tobytes()
    return out


def _codes(text: str) -> np.ndarray:
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    return (points % 251 + 1).astype(np.uint8)


def fingerprints(texts: list[str]) -> list[bytes]:
    """The fingerprint of each text; empty for empty texts."""
    return walks([_codes(t) for t in texts])


_WEIGHTS = np.concatenate([np.ones(1 << _FIRST), *(np.full(SAMPLES, 2.0**octave / SAMPLES) for octave in range(_FIRST, 60))])


def likeness(a: bytes, b: bytes) -> float:
    """Share of the walks, from 0 to 1, over which two fingerprints agree."""
    if a == b:
        return 1.0
    n, most = min(len(a), len(b)), max(len(a), len(b))
    same = np.frombuffer(a, np.uint8)[:n] == np.frombuffer(b, np.uint8)[:n]
    return float(_WEIGHTS[:n][same].sum() / _WEIGHTS[:most].sum())


def with_tail_of_next(text: str, following: str) -> str:
    """``text`` with its last third replaced by the start of ``following``."""
    third = len(text) // 3
    return text[: len(text) - third] + following[:third]


def fingerprint_edits(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint every text, and a copy of it that ends in the next document.

    The next document is the one of the next smaller id; after the last comes the
    first. In the edited text, the last third of the characters is replaced by
    as many from the start of the next. Returns one row per input row: id,
    n_chars, edited_sha256, fingerprint and edited_fingerprint (hex), and the
    likeness of the fingerprint to the edited text's (near_edited) and to the next
    document's (near_next). Null texts count as empty; null ids come last; rows of
    one id follow each other by text. Other columns are ignored.

    Documents are dealt to tasks by ranges of ids, and each range also gets the
    first document of the one after it.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    place = F.coalesce(F.col("id").cast("double"), F.lit(float("-inf")))
    count = int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = sorted(set(rows.select(F.col("id").cast("double").alias("id")).approxQuantile("id", [i / count for i in range(1, count)], 0.2 / count)))
    range_ = F.size(F.filter(F.array(*(F.lit(c) for c in cuts)), lambda c: c < place)) if cuts else F.lit(0)
    rows = rows.withColumn("range", range_)

    tops = {r["range"]: r.top for r in rows.groupBy("range").agg(F.max("id").alias("top")).collect()}
    filled = sorted(tops)
    before = spark.createDataFrame([(r, filled[(i + 1) % len(filled)]) for i, r in enumerate(filled)], "range int, to int")
    known = [top for top in tops.values() if top is not None]
    first = F.col("id").isin(known) | (F.col("id").isNull() if len(known) < len(tops) else F.lit(False))
    heads = rows.where(first).withColumn("n", F.row_number().over(Window.partitionBy("range").orderBy(F.desc("id"), "text"))).where("n = 1")
    heads = heads.join(F.broadcast(before), "range").select("id", "text", F.col("to").alias("range"), F.lit(1).alias("head"))
    dealt = rows.withColumn("head", F.lit(0)).unionByName(heads).repartition(count, "range")
    dealt = dealt.sortWithinPartitions("range", "head", F.desc_nulls_last("id"), "text").select("id", "text", "head")

    def describe(batches):
        kept = None
        for batch in batches:
            for at in range(0, len(batch), 2048):
                part = pa.Table.from_batches([batch.slice(at, 2048)])
                part = pa.concat_tables([kept, part]) if kept is not None else part
                kept = part.slice(len(part) - 1)
                if len(part) > 1:
                    yield _described(part)

    schema = "id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    schema = schema.replace("id long", f"id {rows.schema['id'].dataType.simpleString()}", 1)
    return dealt.mapInArrow(describe, schema).withColumnRenamed("id", id_col)


def _described(part: pa.Table) -> pa.RecordBatch:
    """Results for all rows but the last and the heads of other ranges."""
    texts = part["text"].to_pylist()
    prints = fingerprints(texts)
    own = np.flatnonzero(np.array(part["head"].to_pylist()[:-1]) == 0)
    edited = [with_tail_of_next(texts[i], texts[i + 1]) for i in own]
    changed = fingerprints(edited)
    columns = {
        "id": part["id"].combine_chunks().take(pa.array(own)),
        "n_chars": pa.array([len(texts[i]) for i in own], pa.int64()),
        "edited_sha256": pa.array([hashlib.sha256(t.encode()).hexdigest() for t in edited], pa.string()),
        "fingerprint": pa.array([prints[i].hex() for i in own], pa.string()),
        "edited_fingerprint": pa.array([p.hex() for p in changed], pa.string()),
        "near_edited": pa.array([likeness(prints[i], p) for i, p in zip(own, changed)], pa.float64()),
        "near_next": pa.array([likeness(prints[i], prints[i + 1]) for i in own], pa.float64()),
    }
    return pa.RecordBatch.from_pydict(columns)


BANDS, BAND_NOTES = 12, 5


def near_edits(prints: DataFrame, least: float = 0.8, id_col: str = "doc_id") -> DataFrame:
    """Link texts whose fingerprints are alike: (id, earlier, likeness).

    ``prints`` has an id and a hex fingerprint. A fingerprint is cut into bands
    of a few sampled notes, for each of its two last full doublings of the walk;
    under each band it is compared with the smallest id there, so that groups of
    any size take as many comparisons as they have members.
    """
    rows = prints.where(F.length("fingerprint") > 0).select(F.col(id_col).alias("id"), F.unhex("fingerprint").alias("print"))

    def band(batches):
        picks = [np.random.default_rng(100 + b).choice(SAMPLES, BAND_NOTES, replace=False) for b in range(BANDS)]
        for batch in batches:
            which, keys = [], []
            for i, notes in enumerate(batch.column(1).to_pylist()):
                full = len(notes) // SAMPLES
                for octave in {max(0, full - 1), max(0, full - 2)}:
                    part = notes[octave * SAMPLES : (octave + 1) * SAMPLES]
                    part = np.frombuffer(part.ljust(SAMPLES, b"\0"), np.uint8)
                    which += [i] * BANDS
                    keys += [bytes([octave, b]) + part[pick].tobytes() for b, pick in enumerate(picks)]
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(which, pa.int64())), pa.array(keys, pa.binary())], ["id", "band"])

    kind = rows.schema["id"].dataType.simpleString()
    bands = rows.mapInArrow(band, f"id {kind}, band binary")
    firsts = bands.groupBy("band").agg(F.min("id").alias("earlier"), F.max("id").alias("last")).where("earlier < last")
    pairs = checkpoint(bands.join(firsts, "band").where("earlier < id").select("id", "earlier").distinct())

    def compare(batches):
        for batch in batches:
            found = [likeness(a, b) for a, b in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist())]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(found, pa.float64())], ["id", "earlier", "likeness"])

    other = rows.select(F.col("id").alias("earlier"), F.col("print").alias("other"))
    compared = pairs.join(rows, "id").join(other, "earlier").select("id", "earlier", "print", "other")
    return compared.mapInArrow(compare, f"id {kind}, earlier {kind}, likeness double").where(F.col("likeness") >= least)
