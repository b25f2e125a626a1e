"""The line field: exact sums on short chains, and held-out accuracy."""

import itertools
import random

import numpy as np
import pytest

from attendance.llm.line_quality import marginals, quarter, score_quality, train_quality


def test_marginals_equal_all_labellings():
    rng = np.random.default_rng(1)
    text = np.array([0, 0, 0, 0, 2, 3, 3])
    potential, switch = rng.normal(size=7), rng.normal(size=(2, 2))
    good, pairs = marginals(potential, text, switch)
    want, want_pairs = np.zeros(7), np.zeros((2, 2))
    for t in np.unique(text):
        at = np.flatnonzero(text == t)
        total, part, part_pairs = 0.0, np.zeros(len(at)), np.zeros((2, 2))
        for labels in itertools.product((0, 1), repeat=len(at)):
            weight = np.exp(sum(potential[at] * labels) + sum(switch[a, b] for a, b in zip(labels, labels[1:])))
            total += weight
            part += weight * np.array(labels)
            for a, b in zip(labels, labels[1:]):
                part_pairs[a, b] += weight
        want[at] = part / total
        want_pairs += part_pairs / total
    assert good == pytest.approx(want) and pairs == pytest.approx(want_pairs)


def _documents(count, rng):
    """Made-up documents: sentences, or lines of shouting, symbols and repeats."""
    rows = []
    for i in range(count):
        words = [rng.choice(["river", "of", "stone", "and", "light", "casa", "über"]) for _ in range(120)]
        kind = rng.choice(["good", "good", "shout", "marks", "repeat"])
        if kind == "shout":
            words = [w.upper() + "!!" for w in words]
        elif kind == "marks":
            words = [w + rng.choice(["###", "%%%"]) for w in words]
        elif kind == "repeat":
            words = [w for w in words[:12] for _ in range(10)]
        else:
            words = [w + "." if rng.random() < 0.1 else w for w in words]
        rows.append((i, "\n".join(" ".join(words[j : j + 20]) for j in range(0, 120, 20)), int(kind == "good")))
    return rows


def test_held_out_documents_and_odd_rows(spark):
    rows = _documents(400, random.Random(2))
    docs = spark.createDataFrame([(i, t, "x") for i, t, _ in rows], "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, q, None) for i, _, q in rows] + [(9999, 1, 0), (None, 0, 0)], "doc_id long, quality int, toxic int")
    model = train_quality(docs, labels)
    held = {r["doc_id"] for r in docs.where(quarter("doc_id") == 2).collect()}
    found = {r["doc_id"]: r["predicted"] for r in score_quality(docs.repartition(3), model).collect()}
    assert sum(found[i] == q for i, _, q in rows if i in held) / len(held) > 0.95
    odd = spark.createDataFrame([(1, None), (2, ""), (3, " \n\t\n"), (4, rows[0][1] * 300), (None, "a"), (None, "a")], docs.schema.fieldNames()[:2])
    scores = [r["score"] for r in score_quality(odd, model).collect()]
    assert len(scores) == 6 and all(0 <= s <= 1 for s in scores) and scores[0] == scores[1] == scores[2] and scores[4] == scores[5]
    assert score_quality(docs.limit(0), model).count() == 0
    alone = train_quality(docs, labels.where("quality = 1"))
    assert score_quality(docs, alone).select("score").distinct().count() == 1
