"""Near-duplicate documents: an exact Jaccard join on word n-grams.

Texts are compared by their sets of distinct n-word shingles. Each set is
ordered with rare shingles first, and only a prefix of it is indexed: rare
shingles alone, frequent ones as pairs. A prefix is extended until two sets that
reach the threshold must agree in at least one indexed key, so no link is lost
and common passages alone make no candidates. Candidates are then verified on
the whole sets.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from attendance.llm.counting import KeyFilter, bucket_counts
from attendance.llm.graph import components
from attendance.llm.words import blocks, mix
from attendance.sources.storage import checkpoint

CLASS_BITS = 22
REMEMBERED = 100_000
SALTS = 16
SHORT_BITS = 256
EARLIER = 8
_SEEDS = np.random.default_rng(5).integers(1, 2**63, 64, np.uint64) | np.uint64(1)

_COMMON = np.uint64(1)
_CLASS_SHIFT = np.uint64(64 - CLASS_BITS)


def shingle_sets(column: pa.Array, words: int):
    """Yield each text's sorted distinct shingle hashes, in row order.

    Fewer words than ``words`` make one shingle of the whole text; none make an
    empty set.
    """
    for block in blocks(column):
        starts, ends, text = block.words()
        h = block.hashes(starts, ends)
        grams = np.zeros(max(0, len(h) - words + 1), np.uint64)
        for k in range(words):
            grams += h[k : k + len(grams)] * _SEEDS[k]
        grams = mix(grams)
        edges = np.searchsorted(text, np.arange(len(block) + 1))
        for i in range(len(block)):
            a, b = edges[i], edges[i + 1]
            if b - a >= words:
                found = np.sort(grams[a : b - words + 1])
                keep = np.ones(len(found), bool)
                np.not_equal(found[1:], found[:-1], out=keep[1:])
                yield found[keep]
            elif b > a:
                yield mix(np.sum(h[a:b] * _SEEDS[: b - a], keepdims=True) + np.uint64(b - a))
            else:
                yield np.zeros(0, np.uint64)


def set_key(shingles: np.ndarray) -> int:
    """One 63-bit key per distinct set; equal sets have equal keys."""
    total = np.sum(mix(shingles + np.uint64(11))) + np.uint64(len(shingles))
    return int(mix(np.array([total], np.uint64))[0] >> np.uint64(1))


def size_bands(ratio: float, most: int = 1 << 31) -> np.ndarray:
    """Smallest set sizes of bands such that linked sets lie at most one band apart."""
    low = [1]
    while low[-1] < most:
        low.append(max(low[-1] + 1, int(np.ceil(low[-1] * ratio))))
    return np.array(low)


def index_keys(shingles: np.ndarray, frequent: np.ndarray, percent: int, bands: np.ndarray) -> tuple[np.ndarray, int]:
    """Keys under which a set is indexed, and how many rare shingles its prefix holds.

    A linked set misses at most ``spare`` of these shingles. The prefix is long
    enough that, were no key shared, more than that would be missing: every rare
    shingle counts as one, and of the frequent ones in the same group all but
    one. Groups are as many as a quarter of the band's smallest set, so pairs in
    a group stay few. A set is indexed for its own band and the next. The lowest
    bit of a key tells whether it is made of frequent shingles. Keys of rare
    shingles come first, in the order that all sets share.
    """
    n = len(shingles)
    spare = n - -(-percent * n // 100)
    common = frequent[(shingles >> _CLASS_SHIFT).astype(np.int64)]
    rare, often = shingles[~common], shingles[common]
    if len(rare) > spare:
        return rare[: spare + 1] & ~_COMMON, spare + 1
    band = int(np.searchsorted(bands, n, "right")) - 1
    keys = [np.zeros(0, np.uint64)]
    for at in (band, band + 1):
        groups = int(bands[at]) // 4
        if groups < 4:
            keys.append(often[: spare + 1 - len(rare)] | _COMMON)
            continue
        group = (often % np.uint64(groups)).astype(np.int64)
        order = np.argsort(group, kind="stable")
        ranked = group[order]
        first = np.ones(len(often), bool)
        first[1:] = ranked[1:] != ranked[:-1]
        counts = np.ones(len(often), np.int64)
        counts[order[first]] = 0
        short = spare + 1 - len(rare)
        to = min(int(np.searchsorted(np.cumsum(counts), short)) + 1, len(often))
        order = order[order < to]
        ranked, chosen = group[order], often[order]
        for step in range(1, len(chosen)):
            same = np.flatnonzero(ranked[step:] == ranked[:-step])
            if not len(same):
                break
            low, high = chosen[same], chosen[same + step]
            pair = mix(np.minimum(low, high) * _SEEDS[60] + np.maximum(low, high) * _SEEDS[61] + np.uint64(at))
            keys.append(pair | _COMMON)
    return np.concatenate([rare & ~_COMMON, np.unique(np.concatenate(keys))]), len(rare)


def sketch(shingles: np.ndarray) -> bytes:
    """Parities of a set's hashes over about one bit per shingle."""
    cells = max(64, 1 << (len(shingles) - 1).bit_length())
    counts = np.bincount((shingles & np.uint64(cells - 1)).astype(np.int64), minlength=cells)
    return np.packbits((counts & 1).astype(bool)).tobytes()


def short_sketch(shingles: np.ndarray) -> np.ndarray:
    """Parities of a set's hashes over ``SHORT_BITS`` cells, as 64-bit numbers. Two sets
    differ in at least as many shingles as their sketches do in bits."""
    counts = np.bincount((shingles & np.uint64(SHORT_BITS - 1)).astype(np.int64), minlength=SHORT_BITS)
    return np.packbits((counts & 1).astype(bool)).view(np.int64)


def may_link(a: bytes, b: bytes, na: int, nb: int, percent: int) -> bool:
    """False only if the sketches prove too many differences between two sets."""
    a, b = np.frombuffer(a, np.uint8), np.frombuffer(b, np.uint8)
    while len(a) != len(b):
        if len(a) < len(b):
            a, b = b, a
        a = a[: len(a) // 2] ^ a[len(a) // 2 :]
    differ = int(np.bitwise_count(a ^ b).sum())
    return differ * (100 + percent) <= (na + nb) * (100 - percent)


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5, percent: int = 80
) -> DataFrame:
    """Group documents whose shingle sets reach a Jaccard similarity of ``percent`` / 100.

    Returns one row per input row: ``id_col``, n_shingles (size of the set),
    set_key (equal for equal sets) and component_id, the smallest id reachable
    over links, itself included. Texts that are null, empty or without words
    have no shingles and link with nothing. Repeated ids keep their rows; rows
    with a null id still link others, and get a null component if alone. Other
    columns of ``docs`` are ignored. Sets are told apart by 64-bit hashes.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    texts = docs.select("text")
    bands = size_bands(100 / percent)

    def cells(batch):
        for found in shingle_sets(batch.column(0), words):
            yield (found >> _CLASS_SHIFT).astype(np.int64)

    def gathered(batch):
        some = []
        for found in cells(batch):
            some.append(found)
            if sum(map(len, some[-64:])) > 1 << 20 or len(some) >= 4096:
                yield np.concatenate(some)
                some = []
        if some:
            yield np.concatenate(some)

    counts = bucket_counts(texts, gathered, 1 << CLASS_BITS)
    usual = counts.mean()
    frequent = counts > usual + 3 * np.sqrt(usual) + 5

    def describe(batches):
        seen: set[int] = set()
        for batch in batches:
            rows = []
            for found in shingle_sets(batch.column(1), words):
                key = set_key(found) if len(found) else None
                if key is None or key in seen:
                    rows.append((len(found), key, None, None, None, None))
                    continue
                if len(seen) < REMEMBERED:
                    seen.add(key)
                keys, rare = index_keys(found, frequent, percent, bands)
                rows.append((len(found), key, rare, sketch(found), short_sketch(found), keys.view(np.int64)))
            kinds = [pa.int64(), pa.int64(), pa.int32(), pa.binary(), pa.list_(pa.int64()), pa.list_(pa.int64())]
            columns = (pa.array(c, k) for c, k in zip(zip(*rows) if rows else [()] * 6, kinds))
            names = ["id", "n_shingles", "set_key", "rare", "sketch", "bits", "keys"]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names)

    id_type = docs.schema["id"].dataType.simpleString()
    schema = f"id {id_type}, n_shingles long, set_key long, rare int, sketch binary, bits array<long>, keys array<long>"
    described = checkpoint(docs.mapInArrow(describe, schema))
    first = F.first(F.struct("n_shingles", "rare", "keys")).alias("s")
    indexed = described.where("keys is not null").groupBy("set_key").agg(first).select("set_key", "s.*")
    shared = _shared(indexed.select("set_key", "n_shingles", "rare", F.posexplode("keys").alias("place", "key")))
    sketches = checkpoint(
        described.where("keys is not null")
        .select("set_key", "n_shingles", "sketch", "bits")
        .join(shared.select("set_key").distinct(), "set_key", "left_semi")
        .dropDuplicates(["set_key"])
    )

    def linked(pairs):
        pairs = _possible(pairs, sketches, percent)
        wanted = pairs.select(F.explode(F.array("a", "b")).alias("set_key")).distinct()
        return _verified(pairs, _sets_of(texts, wanted, words), percent)

    links = linked(shared.where("set_key <> hub").select(F.col("hub").alias("a"), F.col("set_key").alias("b")))
    labels = components(links)
    labels = components(links.union(linked(_across(shared, labels, sketches, percent))))

    return _labelled(described, labels).withColumnRenamed("id", id_col)


def _shared(indexed: DataFrame) -> DataFrame:
    """Rows of index keys that several sets share, each with its key's hub: the
    set with the fewest rare shingles, which is the likeliest to resemble the others.

    Keys of frequent shingles may hold a large share of all sets; their rows are
    dealt to ``SALTS`` tasks each, whose hubs are then compared.
    """
    salt = F.when(F.col("key").bitwiseAND(F.lit(1)) == 1, F.pmod("set_key", F.lit(SALTS)) + 1).otherwise(0)
    dealt = indexed.select("key", salt.cast("int").alias("salt"), "set_key", "n_shingles", "rare", "place").repartition("key", "salt")
    hub = F.min_by("set_key", F.col("rare").cast("long") * F.lit(1 << 44) + F.shiftrightunsigned("set_key", 20))
    some = dealt.groupBy("key", "salt").agg(
        F.min("set_key").alias("low"), F.max("set_key").alias("high"), hub.alias("hub"), F.min("rare").alias("rare")
    )
    salted = some.where("salt > 0")
    whole = salted.groupBy("key").agg(F.min("low").alias("low"), F.max("high").alias("high"), F.min_by("hub", F.struct("rare", "hub")).alias("hub"))
    whole = whole.where("low <> high").select("key", F.explode(F.sequence(F.lit(1), F.lit(SALTS))).alias("salt"), "hub")
    hubs = some.where("salt = 0 and low <> high").select("key", "salt", "hub").union(whole)
    return checkpoint(dealt.join(hubs, ["key", "salt"]).select("key", "set_key", "hub", "n_shingles", "rare", "place"))


def _possible(pairs: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """Pairs that their sizes and sketches do not rule out."""

    def compare(batches):
        for batch in batches:
            columns = [batch.column(i).to_pylist() for i in range(2, 6)]
            keep = [may_link(a, b, na, nb, percent) for a, b, na, nb in zip(*columns)]
            yield pa.RecordBatch.from_arrays(batch.columns[:2], ["a", "b"]).filter(pa.array(keep, pa.bool_()))

    left = sketches.select(F.col("set_key").alias("a"), F.col("sketch").alias("sa"), F.col("n_shingles").alias("na"))
    right = sketches.select(F.col("set_key").alias("b"), F.col("sketch").alias("sb"), F.col("n_shingles").alias("nb"))
    joined = pairs.distinct().join(left, "a").join(right, "b")
    joined = joined.where((F.col("na") * 100 >= F.col("nb") * percent) & (F.col("nb") * 100 >= F.col("na") * percent))
    return checkpoint(joined.select("a", "b", "sa", "sb", "na", "nb").mapInArrow(compare, "a long, b long"))


def _sets_of(texts: DataFrame, wanted: DataFrame, words: int) -> DataFrame:
    """Whole sets of the wanted keys. A fixed-size filter of their hashes spares
    most other texts the join."""

    maybe = KeyFilter(wanted)

    def pick(batches):
        for batch in batches:
            found = {set_key(s): s for s in shingle_sets(batch.column(0), words) if len(s)}
            hits = maybe(np.fromiter(found, np.int64, len(found)))
            rows = {key: found[key].tobytes() for key, hit in zip(found, hits) if hit}
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(list(rows), pa.int64()), pa.array(list(rows.values()), pa.binary())], ["set_key", "shingles"]
                )

    found = texts.mapInArrow(pick, "set_key long, shingles binary").groupBy("set_key").agg(F.first("shingles").alias("shingles"))
    return checkpoint(found.join(wanted, "set_key", "left_semi"))


def _across(shared: DataFrame, labels: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """Candidate pairs that the hubs left open: sets under one key in different
    components. At least one of the two lies outside the hub's component.

    Two such sets often share many keys, those of a common passage, but need to
    meet only under the first. So each row carries up to ``EARLIER`` keys that come
    before its own, and two rows that have one of these in common do not meet again.

    Under a key of frequent shingles, both prefixes hold all rare shingles of
    their sets. If the two had one in common they would meet under it as well,
    so here all of them count as differences. Likewise, under the first rare
    shingle that two sets share, all that come before it in either differ.
    Short sketches rule out most of the sets that have only a common passage.
    """
    label = labels.select(F.col("node").alias("set_key"), "component")
    hub = labels.select(F.col("node").alias("hub"), F.col("component").alias("hub_component"))
    before = Window.partitionBy("set_key").orderBy("place").rowsBetween(-EARLIER, -1)
    rows = (
        shared.join(sketches.select("set_key", "bits"), "set_key")
        .join(label, "set_key", "left")
        .join(hub, "hub", "left")
        .withColumn("component", F.coalesce("component", "set_key"))
        .withColumn("hub_component", F.coalesce("hub_component", "hub"))
        .withColumn("earlier", F.collect_list("key").over(before))
        .withColumn("outside", F.col("component") != F.col("hub_component"))
        .where("set_key <> hub")
    )

    def side(name):
        columns = ("component", "n_shingles", "rare", "place", "bits", "earlier", "outside")
        return [F.col("set_key").alias(name), *(F.col(c).alias(name + c[0]) for c in columns)]

    alike = f"ac <> bc and an * 100 >= bn * {percent} and bn * 100 >= an * {percent}"
    known = "if(key % 2 = 0, ap + bp, ar + br)"
    seen = " + ".join(f"bit_count(ab[{i}] ^ bb[{i}])" for i in range(SHORT_BITS // 64))
    few = f"greatest({known}, {seen}) * {100 + percent} <= (an + bn) * {100 - percent}"
    once = "(a < b or not bo) and not arrays_overlap(ae, be)"
    met = rows.where("outside").select("key", *side("a")).join(rows.select("key", *side("b")), "key")
    met = met.where(f"{alike} and {few} and {once}")
    return met.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs whose whole sets reach the threshold."""

    def verify(batches):
        for batch in batches:
            a, b, left, right = (batch.column(i).to_pylist() for i in range(4))
            keep = []
            for x, y in zip(left, right):
                x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
                both = np.concatenate([x, y])
                both.sort()
                same = int(np.count_nonzero(both[1:] == both[:-1]))
                keep.append(100 * same >= percent * (len(both) - same))
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"]).filter(pa.array(keep, pa.bool_()))

    left = sets.select(F.col("set_key").alias("a"), F.col("shingles").alias("left"))
    right = sets.select(F.col("set_key").alias("b"), F.col("shingles").alias("right"))
    joined = pairs.join(left, "a").join(right, "b").select("a", "b", "left", "right")
    return checkpoint(joined.mapInArrow(verify, "a long, b long"))


def _labelled(described: DataFrame, labels: DataFrame) -> DataFrame:
    """Each document with the smallest id of its component."""
    classes = described.where("set_key is not null").groupBy("set_key").agg(F.min("id").alias("low"))
    classes = classes.join(labels.withColumnRenamed("node", "set_key"), "set_key", "left")
    classes = classes.withColumn("component", F.coalesce("component", "set_key"))
    lowest = classes.groupBy("component").agg(F.min("low").alias("component_id"))
    classes = classes.join(lowest, "component").select("set_key", "component_id")
    return (
        described.join(classes, "set_key", "left")
        .select("id", "n_shingles", "set_key", F.coalesce("component_id", "id").alias("component_id"))
    )


def drop_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each group of near duplicates, that of the
    smallest doc_id; same columns. Texts without words all stay, and so do rows
    without a doc_id; rows that share one stay or go together."""
    found = near_duplicates(docs, words=words, percent=percent)
    gone = checkpoint(found.where("component_id <> doc_id").select("doc_id").distinct())
    maybe, rest = KeyFilter(gone).split(docs, "doc_id")
    return rest.union(maybe.join(gone, "doc_id", "left_anti").select(*docs.columns))
