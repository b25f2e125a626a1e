"""Cheapest repair of conversations whose turns are missing, empty, doubled or cut off.

A whole conversation is an optional system turn, then user and assistant in turn. A
grammar in Chomsky normal form derives every edited conversation of that shape: its
symbol ``(p, q)`` stands for a span of turns that leads from state ``p`` of the shape
to ``q``, and its rules are ``(p, q) -> (p, r) (r, q)``. Each cell of a span keeps the
cheapest edits; ties take the ASCII-least letters. The rules hold wherever a span is
cut, so spans are joined in halves, bottom up, and a long conversation is parsed in
blocks by many tasks.

Edits: K keeps a turn, R gives it the role that the shape asks for (1), D deletes it (2),
I inserts an empty turn (5). Keeping a truncated turn costs 5 more.
"""

from __future__ import annotations

import hashlib
from functools import lru_cache
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from attendance.llm.tables import written
from attendance.operators.ranking import rank_within_groups

BLANKS = " \t\n\x0b\x0c\r"
BLOCK = 1024

# States of the shape: nothing yet, after the system turn, after a user, after an assistant.
STATES = range(4)
COMPLETE = (0, 3)
NEXT_ROLE = ("user", "user", "assistant", "user")
AFTER_ROLE = (2, 2, 3, 2)
REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5

# A turn is one letter: its role's initial (o for others), in upper case if it is
# truncated, or the digit below if it has to go.
INITIALS = "suao"
REMOVED = "0123"
LEGAL = ("su", "ua", "au")


@lru_cache(maxsize=None)
def insertions(state: int) -> tuple[tuple[int, int, str], ...]:
    """(state reached, cost, edits) by inserting up to two turns; more lead in circles."""
    one = AFTER_ROLE[state]
    return (state, 0, ""), (one, INSERT, "I"), (AFTER_ROLE[one], 2 * INSERT, "II")


@lru_cache(maxsize=None)
def turn_cells(turn: str) -> dict[tuple[int, int], tuple[int, str]]:
    """Cells of one turn with the insertions before it."""
    cells: dict[tuple[int, int], tuple[int, str]] = {}

    def offer(start, end, cost, edits):
        cells[start, end] = min(cells.get((start, end), (cost, edits)), (cost, edits))

    for start in STATES:
        for state, cost, edits in insertions(start):
            offer(start, state, cost + DELETE, edits + "D")
            if turn in REMOVED:
                continue
            cost += TRUNCATED if turn.isupper() else 0
            role = turn.lower()
            offer(start, AFTER_ROLE[state], cost + REROLE, edits + "R")
            if role == NEXT_ROLE[state][0]:
                offer(start, AFTER_ROLE[state], cost, edits + "K")
            elif role == "s" and state == 0:
                offer(start, 1, cost, edits + "K")
    return cells


def joined(left: dict, right: dict) -> dict[tuple[int, int], tuple[int, str]]:
    """Cells of two neighbouring spans taken together."""
    cells: dict[tuple[int, int], tuple[int, str]] = {}
    for (start, middle), (cost, edits) in left.items():
        for end in STATES:
            if (middle, end) in right:
                more, rest = right[middle, end]
                found = (cost + more, edits + rest)
                if (start, end) not in cells or found < cells[start, end]:
                    cells[start, end] = found
    return cells


def all_joined(spans: list[dict]) -> dict[tuple[int, int], tuple[int, str]]:
    """Join neighbours until one span is left."""
    while len(spans) > 1:
        pairs = [joined(a, b) for a, b in zip(spans[::2], spans[1::2])]
        spans = pairs + spans[2 * len(pairs) :]
    return spans[0]


@lru_cache(maxsize=50_000)
def _short_span(turns: str) -> dict:
    return all_joined([turn_cells(t) for t in turns])


def span_cells(turns: str) -> dict:
    """Cells of a span of turns; short spans recur and are remembered."""
    return all_joined([_short_span(turns[i : i + 8]) for i in range(0, len(turns), 8)])


def cheapest(cells: dict) -> tuple[int, str]:
    """Cost and edits of a whole conversation, with insertions after its last turn."""
    return min(
        (cost + more, edits + rest)
        for (start, end), (cost, edits) in cells.items()
        if start == 0
        for state, more, rest in insertions(end)
        if state in COMPLETE
    )


def repaired_lines(turns, edits: str):
    """The ``role:text`` lines that ``edits`` make of ``turns``, pairs of role and text."""
    state, at = 0, 0
    for role, text in turns:
        while edits[at] == "I":
            yield f"{NEXT_ROLE[state]}:"
            state, at = AFTER_ROLE[state], at + 1
        edit, at = edits[at], at + 1
        if edit == "D":
            continue
        if edit == "K" and state == 0 and role[:1] == "s":
            state = 1
        else:
            role = NEXT_ROLE[state] if edit == "R" else role
            state = AFTER_ROLE[state]
        yield f"{role}:{text}"
    for _ in edits[at:]:
        yield f"{NEXT_ROLE[state]}:"
        state = AFTER_ROLE[state]


def _same(left: DataFrame, right: DataFrame, *columns: str) -> Column:
    condition = F.lit(True)
    for c in columns:
        condition = condition & left[c].eqNullSafe(right[f"_{c}"])
    return condition


def _marked(turns: DataFrame) -> DataFrame:
    """Distinct turns of each conversation with their number of copies, the letters
    that stand for them, and their faults."""
    solid = F.rtrim("text", F.lit(BLANKS))
    distinct = turns.groupBy("conv", "turn", "role", "mark").agg(
        F.count(F.lit(1)).alias("copies"),
        F.first(solid == "").alias("is_blank"),
        F.first(~F.right(solid, F.lit(1)).isin(".", "!", "?")).alias("is_open"),
    )
    order = F.struct(F.col("turn").isNotNull(), F.col("turn"))
    earliest = distinct.groupBy(*[F.col(c).alias(f"_{c}") for c in ("conv", "role", "mark")]).agg(F.min(order).alias("_first"))
    marked = distinct.join(earliest, _same(distinct, earliest, "conv", "role", "mark"))
    new = ~F.col("is_blank") & (F.col("_first") == order)
    cut = new & F.col("is_open")
    initial = F.left("role", F.lit(1))
    initial = F.when(initial.isin(*INITIALS[:3]), initial).otherwise(F.lit("o"))
    removed = F.translate(initial, INITIALS, REMOVED)
    letters = F.concat(
        F.when(cut, F.upper(initial)).when(new, initial).otherwise(removed), F.repeat(removed, (F.col("copies") - 1).cast("int"))
    )
    return marked.select(
        "conv", "turn", "role", "mark", letters.alias("letters"),
        F.when(F.col("is_blank"), F.col("copies")).otherwise(F.lit(0)).alias("blank"),
        F.when(F.col("is_blank"), F.lit(0)).otherwise(F.col("copies") - new.cast("int")).alias("duplicate"),
        cut.cast("long").alias("truncated"),
    )


def _parse_blocks(batches):
    """Blocks of turns -> their cells, ends, and wrong neighbours."""
    for batch in batches:
        found = []
        for turns in batch.column(3).to_pylist():
            plain = turns.lower().translate(str.maketrans(REMOVED, INITIALS))
            wrong = sum(a + b not in LEGAL for a, b in zip(plain, plain[1:]))
            cells = [{"start": s, "end": e, "cost": c, "edits": t} for (s, e), (c, t) in span_cells(turns).items()]
            found.append({"first": plain[0], "last": plain[-1], "wrong": wrong, "cells": cells})
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), batch.column(2), pa.array(found, _PARSED)],
                                         ["conv", "place", "faults", "parsed"])


_CELL = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("cost", pa.int64()), ("edits", pa.string())])
_PARSED = pa.struct([("first", pa.string()), ("last", pa.string()), ("wrong", pa.int64()), ("cells", pa.list_(_CELL))])
_PARSED_DDL = (
    "struct<first: string, last: string, wrong: long, cells: array<struct<start: int, end: int, cost: long, edits: string>>>"
)


def _join_blocks(batches):
    """Parsed blocks of each conversation -> its wrong neighbours, cost and edits."""
    for batch in batches:
        wrong, cost, audit = [], [], []
        for blocks in batch.column(1).to_pylist():
            parsed = [b["parsed"] for b in blocks]
            cells = all_joined([{(c["start"], c["end"]): (c["cost"], c["edits"]) for c in p["cells"]} for p in parsed])
            found = cheapest(cells)
            cost.append(found[0])
            audit.append(found[1])
            between = sum(a["last"] + b["first"] not in LEGAL for a, b in zip(parsed, parsed[1:]))
            wrong.append(between + sum(p["wrong"] for p in parsed))
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(wrong, pa.int64()), pa.array(cost, pa.int64()),
                                          pa.array(audit, pa.string())], ["conv", "illegal", "cost", "audit"])


def _hash_lines(batches):
    """Rows sorted by conversation, its edits first -> hash of its repaired lines. One
    line is held at a time."""
    rows = ((c, first, r, t) for batch in batches for c, first, r, t in zip(*(col.to_pylist() for col in batch.columns[:4])))
    convs, hashes = [], []
    for conv, lines in groupby(rows, key=lambda row: row[0]):
        edits = next(lines)[3]
        digest, between = hashlib.sha256(), b""
        for line in repaired_lines(((role, text) for _, _, role, text in lines), edits):
            digest.update(between + line.encode())
            between = b"\n"
        convs.append(conv)
        hashes.append(digest.hexdigest())
        if len(convs) == 10_000:
            yield pa.RecordBatch.from_pydict({"conv": convs, "repaired_sha256": hashes})
            convs, hashes = [], []
    if convs:
        yield pa.RecordBatch.from_pydict({"conv": convs, "repaired_sha256": hashes})


def repair_conversations(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per ``conv_id`` of ``turns``, and of ``conversations`` if given.

    Columns: ``gaps``, the missing numbers between the first and last turn; turns that
    are ``blank``, else ``duplicate`` (role and text seen earlier), else ``truncated``
    (the last character is no sentence end); ``illegal``, neighbours whose roles do not
    follow each other; ``cost`` and ``audit`` of the cheapest edits; and
    ``repaired_sha256`` of the repaired lines. Turns come by number, nulls first, then by role and text hash.

    A null role or text counts as one space. Null ids are one conversation. Without
    turns, a conversation has zeros, no edits and the hash of an empty text. Other
    columns are ignored.
    """
    turns = turns.select(
        F.col("conv_id").alias("conv"), F.col("turn").cast("long").alias("turn"),
        F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"),
    ).withColumn("mark", F.md5(F.col("text").cast("binary")))
    conv_type = turns.schema["conv"].dataType.simpleString()
    marked = written(_marked(turns), "turns")

    placed = rank_within_groups(marked, "conv", "turn", [F.desc("role"), F.desc("mark")], "back")
    faults = ("blank", "duplicate", "truncated")
    blocks = placed.groupBy("conv", (-F.floor(F.col("back") / BLOCK)).alias("place")).agg(
        F.struct(*[F.sum(c).alias(c) for c in faults]).alias("faults"),
        F.array_join(
            F.transform(F.sort_array(F.collect_list(F.struct((-F.col("back")).alias("at"), "letters"))), lambda t: t["letters"]), ""
        ).alias("letters"),
    )
    fault_ddl = "struct<blank: long, duplicate: long, truncated: long>"
    parsed = blocks.mapInArrow(_parse_blocks, f"conv {conv_type}, place long, faults {fault_ddl}, parsed {_PARSED_DDL}")
    parsed = written(parsed, "parsed")
    sums = parsed.groupBy("conv").agg(*[F.sum(f"faults.{c}").alias(c) for c in faults])
    edits = parsed.groupBy("conv").agg(F.sort_array(F.collect_list(F.struct("place", "parsed"))).alias("blocks"))
    edits = written(edits.mapInArrow(_join_blocks, f"conv {conv_type}, illegal long, cost long, audit string"), "edits")

    numbers = marked.groupBy("conv", "turn").agg(F.lit(1)).groupBy("conv").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count("turn"), F.lit(0)).alias("gaps")
    )
    lines = turns.select("conv", F.lit(1).alias("kind"), "role", "text", "turn", "mark").unionByName(
        edits.select("conv", F.lit(0).alias("kind"), F.col("audit").alias("text")), allowMissingColumns=True
    )
    hashes = (
        lines.repartition("conv")
        .sortWithinPartitions("conv", "kind", F.asc_nulls_first("turn"), "role", "mark")
        .select("conv", "kind", "role", "text")
        .mapInArrow(_hash_lines, f"conv {conv_type}, repaired_sha256 string")
    )
    found = turns.select("conv").distinct() if conversations is None else conversations.select(F.col("conv_id").alias("conv")).distinct()
    for part in (numbers, sums, edits, hashes):
        part = part.withColumnRenamed("conv", "_conv")
        found = found.join(part, _same(found, part, "conv"), "left").drop("_conv")
    zeros = {c: F.coalesce(c, F.lit(0)).cast("long") for c in ("gaps", *faults, "illegal", "cost")}
    return found.select(
        F.col("conv").alias("conv_id"), *[v.alias(c) for c, v in zeros.items()], F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("repaired_sha256", F.lit(hashlib.sha256().hexdigest())).alias("repaired_sha256"),
    )
