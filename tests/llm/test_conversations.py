"""Conversation repair against a plain search over whole edited conversations."""

import hashlib
import random

from attendance.llm.conversations import all_joined, cheapest, repair_conversations, span_cells

NEXT = {"": "u", "s": "u", "u": "a", "a": "u"}
ROLE = {"u": "user", "a": "assistant"}


def _inserted(best):
    for _ in range(3):
        for last, (cost, edits, lines) in list(best.items()):
            role = NEXT[last]
            found = (cost + 5, edits + "I", (*lines, f"{ROLE[role]}:"))
            if role not in best or found[:2] < best[role][:2]:
                best[role] = found
    return best


def _plain(rows):
    """Faults and cheapest repair of turns in order: (turn, role, text)."""
    seen, faults = set(), []
    for _, role, text in rows:
        solid = text.strip(" \t\n\x0b\x0c\r")
        faults.append("blank" if not solid else "duplicate" if (role, text) in seen else "" if solid[-1] in ".!?" else "truncated")
        seen.add((role, text))
    best = {"": (0, "", ())}
    for (_, role, text), fault in zip(rows, faults):
        new = {}
        for last, (cost, edits, lines) in _inserted(best).items():
            offers = [(last, (cost + 2, edits + "D", lines))]
            if fault in ("", "truncated"):
                cost += 5 if fault else 0
                to = NEXT[last]
                offers.append((to, (cost + 1, edits + "R", (*lines, f"{ROLE[to]}:{text}"))))
                if role[:1] == to or (role[:1], last) == ("s", ""):
                    offers.append((role[:1], (cost, edits + "K", (*lines, f"{role}:{text}"))))
            for last_role, found in offers:
                if last_role not in new or found[:2] < new[last_role][:2]:
                    new[last_role] = found
        best = new
    cost, edits, lines = min((v for k, v in _inserted(best).items() if k in ("", "a")), key=lambda v: v[:2])
    turns = [t for t, _, _ in rows if t is not None]
    gaps = max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0
    wrong = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    counts = [faults.count(f) for f in ("blank", "duplicate", "truncated")]
    return gaps, *counts, wrong, cost, edits, hashlib.sha256("\n".join(lines).encode()).hexdigest()


def test_repair_equals_plain_search(spark):
    """The turns are made up: random roles and texts, nulls, copies and one long conversation."""
    rng = random.Random(3)
    roles = ["user", "assistant", "user", "assistant", "system", None, "tool"]
    texts = ["Yes.", "No!", "And then", "", " \n", None, "Sure?", "One.  ", "Two."]
    rows = [
        (conv if conv else None, rng.choice([None, *range(9)]), rng.choice(roles), rng.choice(texts) and f"{rng.choice(texts)}")
        for conv in range(150) for _ in range(rng.randrange(1, 9))
    ]
    rows += [(900, t, rng.choice(roles[:5]), f"{t % 700} {rng.choice(['goes on', 'ends.'])}") for t in range(2600)]
    rows += rows[:40]
    turns = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn long, role string, text string, mark string")
    every = spark.createDataFrame([(r[0],) for r in rows] + [(901,)], "conv_id long")
    by_conv = {901: []}
    for conv, turn, role, text in rows:
        by_conv.setdefault(conv, []).append((turn, " " if role is None else role, " " if text is None else text))

    def order(row):
        return row[0] is not None, row[0] or 0, row[1], hashlib.md5(row[2].encode()).hexdigest()

    want = {conv: _plain(sorted(found, key=order)) for conv, found in by_conv.items()}
    found = {r["conv_id"]: tuple(r)[1:] for r in repair_conversations(turns.repartition(5), every).collect()}
    assert found == want
    assert repair_conversations(turns.limit(0)).count() == 0


def test_cells_do_not_depend_on_the_cuts():
    rng = random.Random(5)
    for _ in range(50):
        turns = "".join(rng.choices("uasoUA01", k=rng.randrange(1, 40)))
        whole = {}
        for cut in (0, 3, len(turns) // 2):
            parts = [p for p in (turns[:cut], turns[cut:]) if p]
            whole[cut] = cheapest(all_joined([span_cells(p) for p in parts]))
        assert len(set(whole.values())) == 1
